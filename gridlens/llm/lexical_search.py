"""Ranked lexical search that groups documents by which of an item's terms they hold.

Every document is indexed once by the terms that some item asks for. Within a
batch of documents, each term's bitmap sets one bit in the masks of the
documents that hold it. Documents with the same mask can't score more than the
sum of what its terms give at most, so masks are scored from the highest such
sum down, and the rest is left out once it can't reach the item's best ten.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from gridlens.llm.common import read, run_folder, staged

BEST = 10
# Items are searched for in blocks of about so many bytes of text, which bounds what each task has to know of them.
BLOCK_BYTES = 8 << 20
# Each item's candidates first compete in so many groups, so that no task gets those of all tasks.
FIRST_ROUND_GROUPS = 64
# All ASCII but letters and digits separates terms; only A to Z are lower-cased.
_SEPARATORS = bytes(c for c in range(128) if chr(c) not in string.ascii_letters + string.digits)
_PLAIN = bytes.maketrans(_SEPARATORS + string.ascii_uppercase.encode(), b" " * len(_SEPARATORS) + string.ascii_lowercase.encode())
# Stands for a missing document id while scores are compared; it comes last among equals.
_NO_ID = 2**63 - 1


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text in order."""
    return (text or b"").translate(_PLAIN).split()


def index_documents(documents: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``n`` (terms with repeats), and the numbers of the ``found`` terms of the vocabulary with their ``counts``."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value
        for batch in batches:
            lengths, ends, found, counts = [], [0], [], []
            for text in batch.column("text").to_pylist():
                words = terms(text)
                lengths.append(len(words))
                for word, n in Counter(words).items():
                    if word in number:
                        found.append(number[word])
                        counts.append(n)
                ends.append(len(found))
            ends = pa.array(ends, pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(x, pa.int32())) for x in (found, counts)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(lengths, pa.int64()), *lists], ["doc_id", "n", "found", "counts"])

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(index, "doc_id long, n long, found array<int>, counts array<int>")


class Postings:
    """A batch of indexed documents with what each term adds to the score of each document."""

    def __init__(self, batch: pa.RecordBatch, weights: np.ndarray, n_documents: int, n_terms: int):
        self.ids = batch.column("doc_id").fill_null(_NO_ID).to_numpy()
        found, counts = batch.column("found"), batch.column("counts")
        self.terms, repeats = found.flatten().to_numpy(), counts.flatten().to_numpy().astype(np.int64)
        self.sizes = found.value_lengths().to_numpy().astype(np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        long = np.array([100 - 90 + 90 * n * n_documents // n_terms for n in batch.column("n").to_pylist()], dtype=np.int64)
        documents = np.repeat(np.arange(len(self.ids)), self.sizes)
        self.adds = weights[self.terms] * (1_000_000_000 * repeats // (1000 * repeats + 8 * long[documents]))
        by_term = np.argsort(self.terms, kind="stable")
        present, first = np.unique(self.terms[by_term], return_index=True)
        self.holders = dict(zip(present.tolist(), np.split(documents[by_term], first[1:])))
        self.most = dict(zip(present.tolist(), np.maximum.reduceat(self.adds[by_term], first).tolist() if len(first) else []))

    def masks(self, wanted: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """The mask of each document as a number, and the highest score that each mask allows."""
        group, limit = np.zeros(len(self.ids), dtype=np.int64), np.zeros(1, dtype=np.int64)
        held = [t for t in wanted if t in self.holders]
        for at in range(0, len(held), 64):
            bits, part = np.zeros(len(self.ids), dtype=np.uint64), held[at : at + 64]
            for k, term in enumerate(part):
                bits[self.holders[term]] |= np.uint64(1 << k)
            distinct, own = np.unique(bits, return_inverse=True)
            allows = sum((((distinct >> np.uint64(k)) & np.uint64(1)).astype(np.int64) * self.most[t] for k, t in enumerate(part)))
            pairs, group = np.unique(group * len(distinct) + own, return_inverse=True)
            limit = limit[pairs // len(distinct)] + allows[pairs % len(distinct)]
        return group, limit

    def scores(self, chosen: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """Scores of the chosen documents; ``wanted`` says of every term whether it counts."""
        sizes = self.sizes[chosen]
        ends = np.cumsum(sizes)
        at = np.repeat(self.starts[chosen] - (ends - sizes), sizes) + np.arange(ends[-1])
        total = np.concatenate([[0], np.cumsum(np.where(wanted[self.terms[at]], self.adds[at], 0))])
        return total[ends] - total[ends - sizes]


def best_of(batch: Postings, wanted: list[int], is_wanted: np.ndarray, best: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The best scores and ids so far, after this batch."""
    group, limit = batch.masks(wanted)
    masks = np.argsort(-limit, kind="stable")
    place = np.empty_like(masks)
    place[masks] = np.arange(len(masks))
    members = np.argsort(place[group], kind="stable")
    ends = np.cumsum(np.bincount(place[group], minlength=len(masks)))
    done, step = 0, BEST
    while done < len(masks):
        least = best[0][-1] if len(best[0]) == BEST else 1
        after = min(len(masks), done + step, int(np.searchsorted(-limit[masks], -least, side="right")))
        if after <= done:
            break
        chosen = members[ends[done - 1] if done else 0 : ends[after - 1]]
        scores, ids = np.concatenate([best[0], batch.scores(chosen, is_wanted)]), np.concatenate([best[1], batch.ids[chosen]])
        order = np.lexsort((ids, -scores))[:BEST]
        order = order[scores[order] > 0]
        best, done, step = (scores[order], ids[order]), after, 2 * step
    return best


def _search_block(documents: DataFrame, items: DataFrame, folder: str, name: str) -> DataFrame:
    """Each task's best documents ``(item_id, doc_id, score)`` for the items of one block."""
    asked: dict[int | None, set[bytes]] = {}
    for row in items.collect():
        asked.setdefault(row["item_id"], set()).update(terms(row["text"]))
    vocabulary = {term: k for k, term in enumerate(sorted(set().union(*asked.values())))}
    wanted = {item: sorted(vocabulary[t] for t in own) for item, own in asked.items() if own}
    index = staged(index_documents(documents, vocabulary), folder, f"index-{name}").where("n > 0")
    n_documents, n_terms = index.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(vocabulary), dtype=np.int64)
    for term, holders in index.select(F.explode("found").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * n_documents + 2) / (2 * holders + 1)))
    shared = documents.sparkSession.sparkContext.broadcast((wanted, weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, weights = shared.value
        none = np.zeros(0, dtype=np.int64)
        best = dict.fromkeys(wanted, (none, none))
        for batch in batches:
            postings, is_wanted = Postings(batch, weights, n_documents, n_terms), np.zeros(len(weights), dtype=bool)
            for item, own in wanted.items():
                is_wanted[own] = True
                best[item] = best_of(postings, own, is_wanted, best[item])
                is_wanted[own] = False
        item_ids = [item for item, (scores, _) in best.items() for _ in scores]
        scores, ids = (np.concatenate([none, *(found[k] for found in best.values())]) for k in (0, 1))
        columns = [pa.array(item_ids, pa.int64()), pa.array(ids, pa.int64(), mask=ids == _NO_ID), pa.array(scores, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["item_id", "doc_id", "score"])

    return index.mapInArrow(search, "item_id long, doc_id long, score long")


def ranked_search(documents: DataFrame, items: DataFrame) -> DataFrame:
    """The ten best documents ``(item_id, rank, doc_id, score)`` of every item; fewer if fewer score above 0.

    A term weighs more the fewer documents hold it; repeats within a document
    count less and less, and the less the longer the document is. Equal scores
    rank by ``doc_id``, documents without an id last. Rows of ``items`` with one
    id, NULL included, are one item with the terms of all. NULL and empty texts
    have no terms: such items find nothing and such documents aren't found.
    Repeated documents rank each. Other columns are left aside.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "lexical-search")
    items = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("binary").alias("text"))
    size = items.agg(F.coalesce(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 16), F.lit(0))).first()[0]
    blocks = max(1, -(-size // BLOCK_BYTES))
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    found = reduce(DataFrame.union, [_search_block(documents, items.where(block == k), folder, str(k)) for k in range(blocks)])
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    first_round = W.partitionBy("item_id", "group").orderBy(*order)
    found = found.withColumn("group", F.pmod(F.xxhash64("doc_id"), F.lit(FIRST_ROUND_GROUPS)))
    found = found.withColumn("rank", F.row_number().over(first_round)).where(F.col("rank") <= BEST)
    found = found.withColumn("rank", F.row_number().over(W.partitionBy("item_id").orderBy(*order))).where(F.col("rank") <= BEST)
    return found.select("item_id", "rank", "doc_id", "score")


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best documents of a folder for every benchmark item."""
    return ranked_search(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
