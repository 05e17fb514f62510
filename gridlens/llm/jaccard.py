"""Near-duplicate documents by an exact Jaccard join on word shingles, indexed by token combinations.

All shingles have one global order: rare ones first, then frequent ones by how
frequent they are. Let ``e`` be how many of its ``n`` shingles a text may have
that a similar text lacks. Two similar texts share

* a rare shingle among their first ``e + 1``, which is an index key alone, or
* only frequent ones there. At most ``e`` shingles of each text then stand
  between shared ones, so that among their first ``2 e + n / 4 + 2`` shingles two
  shared ones follow each other in both texts. Such pairs of neighbours are keys.

Texts under one key are first linked in a chain, which joins a group of copies
with as many checks as it has members. Under a crowded key, all texts are then
compared with the one that has the fewest shingles of its own, those that no
other text under such keys has. A text whose own shingles are too many for any
partner is left out. What is still in different groups under one key is
compared with each other, once for each pair however many keys it shares.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from gridlens.llm.common import read, run_folder, staged

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
# A shingle is frequent if it is in this share of some batch's documents; at most so many are kept apart.
FREQUENT_SHARE = 1 / 4000
MOST_FREQUENT = 250_000
# Shingles counted together before the frequent ones are reported.
_COUNTED = 4_000_000
# Sets are first compared by how many shingles they have in each of so many bins, which bounds what they share.
SKETCH_BINS = 256
# Before that, by one bit for each of so many bins: whether the number of shingles in it is odd.
PARITY_BITS = 512
# A key is crowded if more sets than this are under it.
CROWD = 32
# A pair is left to an earlier key if both sets have it among so many keys before the present one.
KEYS_BEFORE = 4
# Texts to read again are marked in a table of fixed size, by a hash of their id; others with the same mark do no harm.
MARKS = 1 << 23
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD], dtype=np.uint64)


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of the text's shingles; fewer words than one shingle has count as one together."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, dtype=np.int64)
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    width = min(SHINGLE_WORDS, len(codes))
    windows = len(codes) - width + 1
    mixed = np.full(windows, width, dtype=np.uint64)
    with np.errstate(over="ignore"):
        for j in range(width):
            mixed += (codes[j : j + windows] ^ (codes[j : j + windows] >> np.uint64(29))) * _FACTORS[j]
        mixed ^= mixed >> np.uint64(32)
        mixed *= _FACTORS[0]
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed.view(np.int64))


def may_lack(n: int) -> int:
    """How many of ``n`` shingles a similar text may lack."""
    return n - -(-SIMILAR_PERCENT * n // 100)


def index_keys(tokens: np.ndarray, frequent: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Index keys of a text's sorted shingles; ``frequent`` is sorted, ``rank`` its order from the least frequent."""
    n, lacks = len(tokens), may_lack(len(tokens))
    if 100 * n < SIMILAR_PERCENT * (n + 1):
        return tokens[:0]  # one more shingle is too many, so similar texts are equal, and those are found by their whole sets
    at = np.minimum(np.searchsorted(frequent, tokens), max(0, len(frequent) - 1))
    known = frequent[at] == tokens if len(frequent) else np.zeros(n, dtype=bool)
    rare = tokens[~known]
    keys = rare[: lacks + 1]
    if len(rare) <= lacks:
        common = tokens[known][np.argsort(rank[at[known]], kind="stable")]
        common = common[: max(0, 2 * lacks + n // 4 + 3 - len(rare))].view(np.uint64)
        with np.errstate(over="ignore"):
            pairs = common[:-1] * _FACTORS[1] + (common[1:] ^ (common[1:] >> np.uint64(31))) * _FACTORS[2]
        keys = np.concatenate([keys, pairs.view(np.int64)])
    return keys


def frequent_shingles(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Frequent shingles, sorted, and their ranks from the least frequent.

    A shingle in a given share of all documents has that share in some batch
    too, so no batch reports more than ``1 / share`` times its mean set size.
    The list only orders the index; what it lacks costs time, never a link.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sets, held = [], 0

        def report() -> pd.DataFrame:
            least = max(2, FREQUENT_SHARE * len(sets))
            tokens = np.concatenate(sets)
            sets.clear()
            tokens.sort()
            starts = np.flatnonzero(np.concatenate([[True], tokens[1:] != tokens[:-1]])) if len(tokens) else np.zeros(0, dtype=np.int64)
            n = np.diff(starts, append=len(tokens))
            return pd.DataFrame({"token": tokens[starts[n >= least]], "n": n[n >= least]})

        for batch in batches:
            for text in batch["text"]:
                sets.append(shingles(text))
                held += len(sets[-1])
                if held > _COUNTED:
                    yield report()
                    held = 0
        if sets:
            yield report()

    counted = texts.select("text").mapInPandas(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    found = counted.orderBy(F.desc("n"), "token").limit(MOST_FREQUENT).toArrow().to_pandas().sort_values("token")  # for rows, the driver would take the first of every task
    order = np.lexsort((found["token"], found["n"]))
    rank = np.empty(len(found), dtype=np.int64)
    rank[order] = np.arange(len(found))
    return found["token"].to_numpy(dtype=np.int64), rank


def _set_key(tokens: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(tokens.tobytes()) - 2**63


def sketch(tokens: np.ndarray) -> np.ndarray | None:
    """How many shingles fall in each bin; None for texts so long that a bin overflows, where it would bound nothing."""
    counts = np.bincount(tokens & (SKETCH_BINS - 1), minlength=SKETCH_BINS)
    return counts.astype(np.int8) if counts.max() <= 127 else None


def index_documents(texts: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key``, ``n`` (shingles), ``node`` (a hash of the whole set) and index ``keys`` of every document."""
    context = texts.sparkSession.sparkContext
    shared = context.broadcast(frequent_shingles(texts))

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frequent, rank = shared.value
        for batch in batches:
            sets = [shingles(t) for t in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "text_key": batch["text_key"], "n": [len(s) for s in sets], "node": [_set_key(s) for s in sets],
                "keys": [index_keys(s, frequent, rank) for s in sets],
                "sketch": [sketch(s) for s in sets],
                "parity": [np.packbits(np.bincount((s >> 8) & (PARITY_BITS - 1), minlength=PARITY_BITS) & 1).view(np.int64) for s in sets],
            })

    return texts.mapInPandas(index, "doc_id long, text_key long, n long, node long, keys array<long>, sketch array<tinyint>, parity array<long>")


def _similar_size(a: str, b: str):
    return 100 * F.least(a, b) >= SIMILAR_PERCENT * F.greatest(a, b)


def _similar(shared, sizes):
    return 100 * shared >= SIMILAR_PERCENT * (sizes - shared)


def sets_of(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """``node`` and shingle ``tokens`` of the wanted ``doc_id``, and of a few others, without moving any text."""
    mark = F.pmod(F.xxhash64("doc_id"), F.lit(MARKS)).alias("mark")
    marks = np.zeros(MARKS, dtype=bool)
    marks[wanted.select(mark).distinct().toPandas()["mark"].to_numpy(dtype=np.int64)] = True
    shared = texts.sparkSession.sparkContext.broadcast(np.packbits(marks))

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        marked = np.unpackbits(shared.value).astype(bool)
        for batch in batches:
            sets = [shingles(t) for t in batch["text"][marked[batch["mark"].to_numpy(dtype=np.int64)]]]
            if sets:  # Arrow takes an empty column for one of numbers
                yield pd.DataFrame({"node": [_set_key(s) for s in sets], "tokens": sets})

    return texts.select("text", mark).mapInPandas(build, "node long, tokens array<long>")


def verified(pairs: DataFrame, texts: DataFrame, nodes: DataFrame, folder: str, name: str) -> DataFrame:
    """Those of the distinct pairs ``(a, b)`` of nodes whose shingle sets are similar."""
    bounds = pairs.join(nodes.select(F.col("node").alias("a"), F.col("sketch").alias("x"), F.col("doc_id").alias("id_a")), "a")
    bounds = bounds.join(nodes.select(F.col("node").alias("b"), F.col("sketch").alias("y"), F.col("doc_id").alias("id_b")), "b")
    most = F.reduce(F.zip_with("x", "y", lambda x, y: F.least(x, y)), F.lit(0), lambda total, n: total + n)
    sizes = F.reduce(F.concat("x", "y"), F.lit(0), lambda total, n: total + n)
    likely = staged(bounds.where(F.coalesce(_similar(most, sizes), F.lit(True))).select("a", "b", "id_a", "id_b"), folder, f"{name}-pairs")
    wanted = likely.select("a", "id_a").union(likely.select("b", "id_b")).toDF("node", "doc_id")
    return staged(similar_pairs(likely, shingle_sets(texts, wanted, folder, name)), folder, f"{name}-links")


def shingle_sets(texts: DataFrame, wanted: DataFrame, folder: str, name: str) -> DataFrame:
    """``node`` and ``tokens`` of the wanted ``(node, doc_id)``."""
    return staged(sets_of(texts, wanted.select("doc_id")).join(wanted.select("node").distinct(), "node", "left_semi"), folder, f"{name}-sets")


def similar_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of the pairs ``(a, b)`` whose sets are similar."""
    both = pairs.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b")
    counted = both.select("a", "b", F.size(F.array_intersect("x", "y")).alias("shared"), (F.size("x") + F.size("y")).alias("sizes"))
    return counted.where(_similar(F.col("shared"), F.col("sizes"))).select("a", "b").distinct()


def _joined_locally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replace each batch's links by links to the smallest node that they connect."""
    for batch in batches:
        root: dict[int, int] = {}

        def find(x: int) -> int:
            while root.setdefault(x, x) != x:
                root[x] = x = root[root[x]]
            return x

        for a, b in zip(batch["a"].tolist(), batch["b"].tolist()):
            a, b = find(a), find(b)
            root[max(a, b)] = min(a, b)
        nodes = list(root)
        yield pd.DataFrame({"a": nodes, "b": [find(x) for x in nodes]}, dtype="int64")


def components(links: DataFrame, folder: str, name: str) -> DataFrame:
    """``node`` and ``label``, the smallest node that links reach from it, for every node with a link."""
    links = links.mapInPandas(_joined_locally, "a long, b long").where("a <> b")
    both = staged(links.union(links.select("b", "a")).distinct().toDF("node", "other"), folder, f"{name}-both")
    labels = staged(both.groupBy("node").agg(F.least("node", F.min("other")).alias("label")), folder, f"{name}-labels-0")
    step, moved = 0, True
    while moved:
        step += 1
        near = both.join(labels.toDF("other", "label"), "other").groupBy("node").agg(F.min("label").alias("near"))
        least = labels.join(near, "node").select("node", "label", F.least("label", "near").alias("near"))
        jump = labels.toDF("near", "further")
        after = least.join(jump, "near", "left").select("node", F.col("label").alias("was"), F.least("near", "further").alias("label"))
        after = staged(after, folder, f"{name}-labels-{step}")
        moved = not after.where("was <> label").isEmpty()
        labels = after.select("node", "label")
    return labels


def still_apart(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``(key, node, ...)`` whose key has nodes of several components, with each node's ``label``.

    Long texts share many keys. Of keys with the same nodes, told by their
    number and two sums of hashes, only one is kept.
    """
    grouped = rows.drop("label").join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    same = [F.count(F.lit(1)).alias("members"), F.bit_xor(F.xxhash64("node")).alias("mixed"), F.sum(F.xxhash64(F.lit(1), "node").cast("decimal(38,0)")).alias("total")]
    keys = grouped.groupBy("key").agg(F.min("label").alias("least"), F.max("label").alias("most"), *same).where("least <> most")
    return grouped.join(keys.groupBy("members", "mixed", "total").agg(F.min("key").alias("key")).select("key"), "key", "left_semi")


def _may_match(n: str, own: str, other_own: str) -> Column:
    """Whether a text with ``own`` shingles that no partner has can be similar to one with ``other_own`` of that kind."""
    return (100 - SIMILAR_PERCENT) * (F.col(n) - F.col(own)) >= SIMILAR_PERCENT * (F.col(own) + F.col(other_own))


def thin_crowds(apart: DataFrame, links: DataFrame, texts: DataFrame, nodes: DataFrame, folder: str) -> tuple[DataFrame, DataFrame | None]:
    """Link texts under crowded keys and leave out rows that can't have a partner under their key.

    Returns the rows of ``apart`` that still need pairs, with the number of
    each text's ``own`` shingles (0 where keys aren't crowded), and all links
    if there are new ones.
    """
    crowds = apart.groupBy("key").agg(F.count(F.lit(1)).alias("members")).where(F.col("members") > CROWD).select("key")
    crowded = staged(apart.join(crowds, "key", "left_semi"), folder, "crowded")
    if crowded.isEmpty():
        return apart.withColumn("own", F.lit(0).cast("long")), None
    members = crowded.select("node").distinct().join(nodes.select("node", "doc_id"), "node")
    sets = shingle_sets(texts, members, folder, "crowded").dropDuplicates(["node"])
    holders = sets.select("node", F.explode("tokens").alias("token")).groupBy("token").agg(F.count(F.lit(1)).alias("n"), F.min("node").alias("node"))
    own = staged(holders.where("n = 1").groupBy("node").agg(F.count(F.lit(1)).alias("own")), folder, "own")
    crowded = crowded.join(own, "node", "left").fillna(0, ["own"])

    heads = crowded.groupBy("key").agg(F.min(F.struct("own", "node", "label")).alias("head"))
    pairs = crowded.join(heads, "key").withColumn("head_own", F.col("head.own")).where("label <> head.label").where(_may_match("n", "own", "head_own"))
    pairs = pairs.select(F.least("node", "head.node").alias("a"), F.greatest("node", "head.node").alias("b")).distinct()
    found = staged(similar_pairs(pairs, sets), folder, "crowded-links")
    more = None if found.isEmpty() else staged(links.union(found), folder, "links")
    if more is not None:
        crowded = still_apart(crowded, components(more, folder, "crowded"))
    crowded = staged(crowded.select("key", "node", "n", "label", "own"), folder, "crowded-apart")

    # The fewest own shingles among the texts of each other component under the key.
    best = crowded.groupBy("key", "label").agg(F.min("own").alias("own"))
    first = best.groupBy("key").agg(F.min(F.struct("own", "label")).alias("first"))
    second = best.join(first, "key").where("label <> first.label").groupBy("key").agg(F.min("own").alias("second"))
    needed = crowded.join(first.join(second, "key"), "key").withColumn("other", F.when(F.col("label") == F.col("first.label"), F.col("second")).otherwise(F.col("first.own")))
    needed = needed.where(_may_match("n", "own", "other")).select("key", "node", "n", "label", "own")
    few = apart.join(crowds, "key", "left_anti").select("key", "node", "n", "label", F.lit(0).cast("long").alias("own"))
    return few.union(needed), more


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Every row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id reachable by links between similar texts.

    ``text_key`` tells texts under one id apart, and ``component_key`` is the same
    throughout a component, NULL for texts without words.

    Texts are similar when their sets of 5-word shingles (A to Z in lower case)
    have a Jaccard index of 0.8 or more. NULL texts and those without words have
    no shingles and are linked with nothing. Equal texts always share a
    component, repeated rows too; a row without an id gets the component of the
    equal texts that have one, or NULL.
    """
    folder = run_folder(documents.sparkSession, "near-duplicates")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"))
    index = staged(index_documents(texts), folder, "index")
    nodes = staged(index.where("n > 0").groupBy("node").agg(F.min(F.struct("doc_id", "sketch", "parity")).alias("first")).select("node", "first.*"), folder, "nodes")

    rows = index.select("node", "n", F.explode("keys").alias("key"))
    under = W.partitionBy("key").orderBy("n", "node")
    chained = rows.withColumns({"head": F.first("node").over(under), "after": F.lead("node").over(under), "n_after": F.lead("n").over(under)})
    # The last row of each node under a key, if the key has other nodes too.
    chained = staged(chained.where("after <> node OR (after IS NULL AND head <> node)").drop("head"), folder, "chained")
    pairs = chained.where("after IS NOT NULL").where(_similar_size("n", "n_after"))
    pairs = pairs.select(F.least("node", "after").alias("a"), F.greatest("node", "after").alias("b")).distinct()
    links = verified(pairs, texts, nodes, folder, "chain")
    labels = components(links, folder, "chain")

    apart = staged(still_apart(chained.select("key", "node", "n"), labels).select("key", "node", "n", "label"), folder, "apart")
    apart, with_crowds = thin_crowds(apart, links, texts, nodes, folder)
    links = links if with_crowds is None else with_crowds
    keys = W.partitionBy("node").orderBy("key")
    before = F.array_compact(F.array(*[F.lag("key", k + 1).over(keys) for k in range(KEYS_BEFORE)]))
    apart = apart.join(nodes.select("node", "parity").hint("merge"), "node").select("key", "node", "n", "label", "own", "parity", before.alias("before"))
    x, y = (apart.toDF("key", *[f"{c}_{side}" for c in apart.columns[1:]]).withColumnRenamed(f"node_{side}", side) for side in "ab")
    # Each bit that differs takes a shingle that only one text has, and similar texts have few of those.
    different = sum((F.bit_count(F.col("parity_a")[i].bitwiseXOR(F.col("parity_b")[i])) for i in range(PARITY_BITS // 64)), F.lit(0))
    few = (100 + SIMILAR_PERCENT) * different <= (100 - SIMILAR_PERCENT) * (F.col("n_a") + F.col("n_b"))
    near = (x["key"] == y["key"]) & (F.col("a") < F.col("b")) & (F.col("label_a") != F.col("label_b")) & _similar_size("n_a", "n_b") & few
    near &= _may_match("n_a", "own_a", "own_b") & _may_match("n_b", "own_b", "own_a") & ~F.arrays_overlap("before_a", "before_b")
    more = verified(x.join(y, near).select("a", "b").distinct(), texts, nodes, folder, "rest")
    if with_crowds is not None or not more.isEmpty():
        labels = components(links.union(more), folder, "all")

    members = index.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    least = members.where("n > 0").groupBy("label").agg(F.min("doc_id").alias("least"))
    joined = members.join(least, "label", "left")
    return joined.select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("least")).otherwise(F.col("doc_id")).alias("component_id"),
        "text_key", F.when(F.col("n") > 0, F.col("label")).alias("component_key"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of every document of a folder."""
    return near_duplicates(read(spark, data_dir, "documents")).select("doc_id", "n_shingles", "component_id")
