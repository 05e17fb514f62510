"""Language-model scores from a hierarchical Pitman-Yor model.

Each word is the context of a restaurant whose customers are the words that follow
it. A new table there sends a customer to one restaurant of all words, the parent
of all contexts. A new table of that one draws its word from a spelling model:
restaurants of bytes, one for each context of two bytes. Contexts that end in the
same byte share a parent, and those parents share the root. Seatings are sampled
by Gibbs sweeps: the customers of one dish are seated again given the tables of all
others. The sweeps' tables or predictive probabilities are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from gridlens.llm.common import Scratch, fold, read

END = b"\n"  # stands for the end of a text, as no word has it
HELD_OUT_FOLD = 1
SWEEPS, BURN_IN = 3, 1
CONCENTRATION = 1.0
# Tokens of the documents that share one list of words; bounds the memory of a task.
CHUNK_TOKENS = 4_000_000
# Tokens whose word pairs are seated in one task; contexts with more customers than that are dealt over several.
SEATED_TOGETHER = 2_000_000
# Bits of a word's hash that tell the words of one context apart.
WORD_BITS = (1 << 40) - 1


def seat(customers: np.ndarray, weight: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Tables of each dish after seating its ``customers``; ``weight`` is the mass of a new table.

    Customers come one by one at first, later an eighth of those seated at once,
    over which the chance of a new table hardly changes.
    """
    order = np.argsort(-customers, kind="stable")
    left, mass = customers[order].astype(np.int64), weight[order]
    tables = np.minimum(left, 1).astype(np.float64)
    seated = 1
    while (n := int(np.searchsorted(-left, -seated, side="left"))) > 0:
        coming = np.minimum(max(1, seated // 8), left[:n] - seated)
        chance = mass[:n] / (mass[:n] + np.maximum(seated - discount * tables[:n], 1e-9))
        tables[:n] += rng.binomial(coming, chance)
        seated += max(1, seated // 8)
    out = np.empty_like(tables)
    out[order] = tables
    return out


def discount_of(counts: np.ndarray) -> float:
    """The usual estimate from how many dishes have one and two customers."""
    once, twice = float((counts == 1).sum()), float((counts == 2).sum())
    return min(0.95, max(0.1, once / max(1.0, once + 2 * twice)))


class Spelling(NamedTuple):
    """Predictive probabilities of bytes: own part of each three-byte sequence, what a context leaves to its parent, the parent's."""

    grams: np.ndarray
    own: np.ndarray
    rest: np.ndarray
    parent: np.ndarray

    def log10(self, words: list[bytes]) -> np.ndarray:
        """Log probability of each word's bytes and the space that ends it."""
        codes, ends = grams_of(words)
        at = np.minimum(np.searchsorted(self.grams, codes), max(0, len(self.grams) - 1))
        own = np.where(self.grams[at] == codes, self.own[at], 0.0) if len(self.grams) else 0.0
        logs = np.log10(own + self.rest[codes >> 8] * self.parent[codes & 0xFFFF])
        return np.add.reduceat(logs, np.concatenate([[0], ends[:-1]]))


def grams_of(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Three-byte sequences of all words, each between spaces, and where each word's end in the list."""
    text = np.frombuffer(b"  " + b"  ".join(words) + b" ", dtype=np.uint8).astype(np.int64)
    codes = (text[:-2] << 16) | (text[1:-1] << 8) | text[2:]
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1
    ends = np.cumsum(lengths)
    predicted = np.ones(len(codes), dtype=bool)
    predicted[ends[:-1] + np.arange(len(words) - 1)] = False  # the second space between two words
    return codes[predicted], ends


def sample_spelling(grams: np.ndarray, counts: np.ndarray, sweeps: int, rng: np.random.Generator) -> Spelling:
    """Gibbs sweeps over the restaurants of bytes, from counts of three-byte sequences; probabilities are averaged."""
    context, tail = grams >> 8, grams & 0xFFFF
    d = discount_of(counts)
    customers = np.bincount(context, counts, minlength=65536)
    parent = np.full(65536, 1 / 256)
    own, rest, averaged = np.zeros(len(grams)), np.zeros(65536), np.zeros(65536)
    tables = np.ones(len(grams))
    for _ in range(sweeps):
        open_ = CONCENTRATION + d * np.bincount(context, tables, minlength=65536)
        tables = seat(counts, open_[context] * parent[tail], d, rng)
        open_ = CONCENTRATION + d * np.bincount(context, tables, minlength=65536)
        middle = np.bincount(tail, tables, minlength=65536)
        by_last = middle.reshape(256, 256)
        root = np.minimum(by_last, 1).sum(0)
        root = (root + 1 / 256) / (root.sum() + 1)
        held = seat(middle, (CONCENTRATION + d * np.minimum(by_last, 1).sum(1))[np.arange(65536) >> 8] * root[np.arange(65536) & 255], d, rng).reshape(256, 256)
        total = CONCENTRATION + by_last.sum(1, keepdims=True)
        parent = ((np.maximum(by_last - d * held, 0) + (CONCENTRATION + d * held.sum(1, keepdims=True)) * root) / total).ravel()
        own += np.maximum(counts - d * tables, 0) / (CONCENTRATION + customers[context]) / sweeps
        rest += open_ / (CONCENTRATION + customers) / sweeps
        averaged += parent / sweeps
    return Spelling(grams, own, rest, averaged)


def packed(values: np.ndarray) -> bytes:
    """Compressed numbers, their first bytes together, then their second ones, and so on."""
    return zstandard.compress(values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes(), 1)


def unpacked(data: bytes, dtype: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), dtype=np.uint8).reshape(np.dtype(dtype).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(dtype).ravel()


def hashes_of(words: list[bytes]) -> np.ndarray:
    """56-bit hashes, which tell words apart in all chunks."""
    return np.fromiter((xxhash.xxh3_64_intdigest(w) >> 8 for w in words), dtype=np.int64, count=len(words))


def rounded(values: np.ndarray) -> np.ndarray:
    """Numbers with 12 significant bits, which compress to about half; a token's log probability changes by 0.0001 at most."""
    return ((values.astype(np.float32).view(np.int32) + 0x800) & ~0xFFF).view(np.float32)


def parts_of(totals: np.ndarray) -> np.ndarray:
    """Over how many groups the pairs of contexts with so many customers are dealt."""
    return 1 + totals // SEATED_TOGETHER


class Frequent(NamedTuple):
    """How frequent words are in training: counts by the sorted ``WORD_BITS`` of their hashes, and of all words together."""

    hashes: np.ndarray
    counts: np.ndarray
    total: int

    def count(self, words: np.ndarray) -> np.ndarray:
        """The words' counts, 0 for those that aren't listed."""
        if not len(self.hashes):
            return np.zeros(len(words), dtype=np.int64)
        words = words & WORD_BITS
        at = np.minimum(np.searchsorted(self.hashes, words), len(self.hashes) - 1)
        return np.where(self.hashes[at] == words, self.counts[at], 0)

    def parts(self, contexts: np.ndarray) -> np.ndarray:
        """Over how many groups the pairs of each context are dealt."""
        return parts_of(self.count(contexts))


class Pairs(NamedTuple):
    """A chunk's distinct pairs of a word and the one before it, by group and context: numbers of both and training count; ``at`` has each token's pair.

    ``hashes`` and ``totals``, the counts in all training texts, are those of the chunk's words by their numbers.
    """

    context: np.ndarray
    word: np.ndarray
    n: np.ndarray
    group: np.ndarray
    at: np.ndarray
    hashes: np.ndarray
    totals: np.ndarray


def pairs_of(chunk, train_tokens: int) -> Pairs:
    """Pairs of a row of ``chunk_documents`` with its ``word_totals``. The first word of a text comes after the end of another."""
    numbers, hashes = unpacked(chunk.numbers, np.int32), hashes_of(list(map(bytes, chunk.words)))
    totals = np.empty(len(hashes), dtype=np.int64)
    totals[chunk.number] = chunk.total
    # A chunk has millions of tokens, so numbers are kept in 32 bits and tables as few as can be.
    codes = np.roll(numbers, 1).astype(np.int64)
    codes *= len(hashes)
    codes += numbers
    codes, at = np.unique(codes, return_inverse=True)
    at = at.astype(np.int32)
    context, word = (x.astype(np.int32) for x in np.divmod(codes, len(hashes)))
    n = np.bincount(at[np.repeat(~np.asarray(chunk.held_out, dtype=bool), chunk.lengths)], minlength=len(codes)).astype(np.int32)
    del codes
    groups = 1 + train_tokens // SEATED_TOGETHER
    group = ((hashes[context] + (hashes[word] & WORD_BITS) % parts_of(totals)[context]) % groups).astype(np.int32)
    order = np.argsort(group, kind="stable").astype(np.int32)
    place = np.empty_like(order)
    place[order] = np.arange(len(order), dtype=np.int32)
    return Pairs(context[order], word[order], n[order], group[order], place[at], hashes, totals)


def seat_pairs(context: np.ndarray, word: np.ndarray, n: np.ndarray, frequent: Frequent, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray, float]:
    """Customers of each given pair in its context's restaurant, tables for each of them, and the discount. Pairs may be given several times."""
    with np.errstate(over="ignore"):
        codes = context.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + word.view(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
    _, first, at = np.unique(codes, return_index=True, return_inverse=True)
    customers = np.bincount(at, n).astype(np.int64)
    discount, parts = discount_of(customers), frequent.parts(context[first])
    drawn = np.maximum(1, frequent.count(word[first])) / max(1, frequent.total)
    room = np.unique(context[first], return_inverse=True)[1]
    tables, averaged = np.minimum(customers, 1).astype(np.float64), np.zeros(len(first))
    several = np.flatnonzero(customers > 1)  # one customer has one table
    for sweep in range(SWEEPS):
        new = (CONCENTRATION + discount * parts * np.bincount(room, tables)[room]) * drawn
        tables[several] = seat(customers[several], new[several], discount, rng)
        averaged += tables / (SWEEPS - BURN_IN) if sweep >= BURN_IN else 0.0
    return customers[at], (averaged / np.maximum(1, customers))[at], discount


def seat_contexts(chunks: DataFrame, totals: DataFrame, train_tokens: int, scratch: Scratch) -> DataFrame:
    """What the contexts' restaurants say of each chunk, given its ``word_totals``.

    ``own`` has, for each token, its customers in its context without their tables'
    discounts. ``tables`` and ``lost`` have, for each word of the chunk, its share of
    the tables that contexts have of it, and of the discounts in the word's own restaurant.
    """

    # Chunks are large, so tasks take them one by one.
    def deal(rows: pd.DataFrame) -> pd.DataFrame:
        chunk, dealt = next(rows.itertuples(index=False)), []
        pairs = pairs_of(chunk, train_tokens)
        groups, starts = np.unique(pairs.group, return_index=True)
        for group, i, j in zip(groups, starts, [*starts[1:], len(pairs.group)]):
            context = pairs.context[i:j]
            first = np.flatnonzero(np.diff(context, prepend=-1))  # a context's pairs are together, so it is sent once
            word, at = np.unique(pairs.word[i:j], return_inverse=True)  # and so is a word of several contexts
            dealt.append({
                "group": group, "chunk": chunk.chunk, "context": packed(pairs.hashes[context[first]]), "words": packed(np.diff(first, append=len(context))),
                "context_total": packed(pairs.totals[context[first]]), "word": packed(pairs.hashes[word] & WORD_BITS),
                "word_total": packed(pairs.totals[word]), "at": packed(at), "n": packed(pairs.n[i:j].astype(np.int64)),
            })
        return pd.DataFrame(dealt)

    def seated(rows: pd.DataFrame) -> pd.DataFrame:
        columns = ("context", "words", "context_total", "word", "word_total", "at", "n")
        context, words, context_total, word, word_total, at, n = ([unpacked(x, np.int64) for x in rows[c]] for c in columns)
        ends, context = np.cumsum([len(x) for x in n])[:-1], np.concatenate(context)
        listed, first = np.unique(np.concatenate([context & WORD_BITS, *word]), return_index=True)
        frequent = Frequent(listed, np.concatenate([*context_total, *word_total])[first], train_tokens)
        context, word = np.repeat(context, np.concatenate(words)), np.concatenate([x[i] for x, i in zip(word, at)])
        customers, tables, discount = seat_pairs(context, word, np.concatenate(n), frequent, np.random.default_rng([11, int(rows["group"].iloc[0])]))
        return pd.DataFrame({
            "group": rows["group"], "chunk": rows["chunk"], "customers": [packed(x) for x in np.split(customers, ends)],
            "tables": [packed(x) for x in np.split(tables.astype(np.float32), ends)], "discount": discount,
        })

    def gather(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or answers.empty:
            return pd.DataFrame({"chunk": [], "own": [], "tables": [], "lost": []})
        chunk = next(rows.itertuples(index=False))
        pairs = pairs_of(chunk, train_tokens)
        own, tables, lost = (np.empty(len(pairs.n), dtype=x) for x in (np.float32, np.float32, np.float64))
        start = 0
        for a in answers.sort_values("group").itertuples(index=False):
            customers, shares = unpacked(a.customers, np.int64), unpacked(a.tables, np.float32).astype(np.float64)
            at = slice(start, start := start + len(customers))
            tables[at], lost[at], own[at] = shares, shares * a.discount, rounded(customers * (1 - shares * a.discount))
        return pd.DataFrame({
            "chunk": [chunk.chunk], "own": [packed(own[pairs.at])], "tables": [np.bincount(pairs.word, pairs.n * tables, minlength=len(chunk.words))],
            "lost": [np.bincount(pairs.context, pairs.n * lost, minlength=len(chunk.words))],
        })

    given = chunks.select("chunk", "held_out", "lengths", "numbers", "words").join(totals.select("chunk", "number", "total").hint("merge"), "chunk").groupBy("chunk")
    dealt = given.applyInPandas(deal, "group long, chunk long, context binary, words binary, context_total binary, word binary, word_total binary, at binary, n binary")
    answers = scratch.write(dealt.groupBy("group").applyInPandas(seated, "group long, chunk long, customers binary, tables binary, discount double"), "pairs")
    contexts = scratch.write(given.cogroup(answers.groupBy("chunk")).applyInPandas(gather, "chunk long, own binary, tables array<double>, lost array<double>"), "contexts")
    scratch.drop("pairs")
    return contexts


def chunk_documents(texts: DataFrame) -> DataFrame:
    """Documents in chunks: their ids, lengths and words as numbers in the chunk's list of ``words``, with training counts."""

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, made = TaskContext.get().partitionId(), 0
        known: dict[bytes, int] = {}
        numbers, rows, tokens = [], [], 0

        def chunk() -> pd.DataFrame:
            everything = np.concatenate(numbers)
            lengths = np.fromiter(map(len, numbers), dtype=np.int64, count=len(numbers))
            trains = np.repeat([not held for _, held in rows], lengths)
            return pd.DataFrame({
                "chunk": [(task << 24) | made], "doc_ids": [[None if pd.isna(i) else int(i) for i, _ in rows]], "held_out": [[held for _, held in rows]],
                "lengths": [lengths], "numbers": [packed(everything)], "words": [list(known)], "counts": [np.bincount(everything[trains], minlength=len(known))],
            })

        for batch in batches:
            for doc_id, held, text in zip(batch["doc_id"], batch["held_out"], batch["text"]):
                words = (text or "").encode("utf-8", "surrogatepass").lower().split()
                words.append(END)
                numbers.append(np.fromiter([known.setdefault(w, len(known)) for w in words], dtype=np.int32, count=len(words)))
                rows.append((doc_id, bool(held)))
                tokens += len(words)
                if tokens >= CHUNK_TOKENS:
                    yield chunk()
                    known, numbers, rows, tokens, made = {}, [], [], 0, made + 1
        if rows:
            yield chunk()

    return texts.select("doc_id", "held_out", "text").mapInPandas(
        build, "chunk long, doc_ids array<long>, held_out array<boolean>, lengths array<long>, numbers binary, words array<binary>, counts array<long>",
    )


def word_totals(chunks: DataFrame) -> DataFrame:
    """Training counts over all chunks: each chunk has, for the ``number`` of each of its words, the ``total``.

    ``tokens`` are those of the chunk's own training texts, ``kinds`` the words of
    training that no chunk with a smaller number has.
    """
    each = chunks.select("chunk", F.posexplode(F.arrays_zip("words", "counts")).alias("number", "w")).select("chunk", "number", "w.words", F.col("w.counts").alias("n"))
    same = W.partitionBy("words")
    each = each.select("chunk", "number", "n", F.sum("n").over(same).alias("total"), F.min("chunk").over(same).alias("first"))
    found = each.groupBy("chunk").agg(
        F.collect_list(F.struct("number", "total")).alias("t"), F.sum("n").alias("tokens"), F.count_if((F.col("first") == F.col("chunk")) & (F.col("total") > 0)).alias("kinds"),
    )
    return found.select("chunk", F.col("t.number").alias("number"), F.col("t.total").alias("total"), "tokens", "kinds")


def _spelled(words: DataFrame, tables: str) -> tuple[np.ndarray, np.ndarray]:
    """Counts of three-byte sequences over the tables' words. There can't be more than 2**24 of them, whatever the corpus."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            codes, ends = grams_of(list(map(bytes, batch["word"])))
            found, at = np.unique(codes, return_inverse=True)
            weights = np.repeat(batch[tables].to_numpy(dtype=np.float64), np.diff(ends, prepend=0))
            yield pd.DataFrame({"gram": found, "n": np.bincount(at, weights)})

    found = words.where("c > 0").select("word", tables).mapInPandas(count, "gram long, n double").groupBy("gram").agg(F.sum("n").alias("n"))
    found = found.toArrow().to_pandas().sort_values("gram")  # as Arrow, since the driver would need several times the memory for rows
    return found["gram"].to_numpy(dtype=np.int64), found["n"].to_numpy(dtype=np.int64)


def word_probabilities(words: DataFrame, total: int, kinds: int, discount: float, scratch: Scratch) -> DataFrame:
    """Add ``p``, the averaged predictive probability, to words with ``c`` customers.

    Words that training hasn't seen are one word, the unknown one: it has what
    the spelling model leaves after all known words.
    """
    given = words.columns
    words = words.withColumns({x: F.lit(v).cast("float") for x, v in (("tables", 1), ("drawn", 0), ("p", 0))})
    unknown = 0.0
    rng = np.random.default_rng(7)
    everywhere = float(kinds)
    for sweep in range(SWEEPS):
        spelling = sample_spelling(*_spelled(words, "tables"), SWEEPS, rng)
        shared = words.sparkSession.sparkContext.broadcast(spelling)
        kept, new = sweep >= BURN_IN, CONCENTRATION + discount * everywhere

        def seated(batches: Iterator[pd.DataFrame], shared=shared, kept=kept, new=new) -> Iterator[pd.DataFrame]:
            own = np.random.default_rng([sweep, TaskContext.get().partitionId()])
            for batch in batches:
                drawn = 10.0 ** shared.value.log10(list(map(bytes, batch["word"])))
                c = batch["c"].to_numpy(dtype=np.int64)
                tables = seat(c, new * drawn, discount, own)
                p = (np.maximum(c - discount * tables, 0) + new * drawn) / (CONCENTRATION + total)
                yield batch.assign(tables=tables, drawn=drawn, p=batch["p"] + (p / (SWEEPS - BURN_IN) if kept else 0.0)).astype({x: "float32" for x in ("tables", "drawn", "p")})

        words = scratch.write(words.mapInPandas(seated, words.schema), f"words-{sweep}")
        scratch.drop("words", f"words-{sweep - 1}")
        seen = words.where("c > 0").agg(F.sum("tables"), F.sum("drawn")).first()
        everywhere, spelled = seen[0] or 0.0, seen[1] or 0.0
        unknown += new * max(1e-9, 1 - spelled) / (CONCENTRATION + total) / (SWEEPS - BURN_IN) if kept else 0.0
    return words.select(*given, F.when(F.col("c") > 0, F.col("p")).otherwise(unknown).alias("p"))


def score_texts(documents: DataFrame) -> DataFrame:
    """Scores of every document by a model of those outside the held-out fold.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and one end), ``n_known``
    (seen in training), ``train_tokens``, ``base_score`` (a smoothed word count
    model) and ``score``, both log10 probabilities of the whole text. A NULL text
    counts as empty and has one token, its end. Repeated rows count and are
    scored each. Words that training hasn't seen count as one unknown word.
    """
    scratch = Scratch(documents.sparkSession, "pitman-yor")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), (fold(F.col("doc_id")) == HELD_OUT_FOLD).alias("held_out"), "text")
    chunks = scratch.write(chunk_documents(texts), "chunks")
    totals = scratch.write(word_totals(chunks), "totals")
    train_tokens, seen = totals.agg(*[F.coalesce(F.sum(x), F.lit(0)) for x in ("tokens", "kinds")]).first()
    contexts = seat_contexts(chunks, totals, train_tokens, scratch)
    scratch.drop("totals")

    listed = chunks.select("chunk", "words", "counts").join(contexts.select("chunk", "tables", "lost").hint("merge"), "chunk")
    listed = listed.select("chunk", F.posexplode(F.arrays_zip("words", "counts", "tables", "lost")).alias("number", "w"))
    words = listed.groupBy(F.col("w.words").alias("word")).agg(F.sum("w.counts").alias("n"), F.round(F.sum("w.tables")).cast("long").alias("c"), F.sum("w.lost").cast("float").alias("lost"))
    words = scratch.write(words, "words")
    stats = words.agg(*[F.coalesce(F.sum(x), F.lit(0)) for x in (F.col("c"), (F.col("c") > 0).cast("long"), (F.col("c") == 1).cast("long"), (F.col("c") == 2).cast("long"))]).first()
    total, kinds, once, twice = stats
    discount = min(0.95, max(0.1, once / max(1, once + 2 * twice)))
    known = word_probabilities(words, total, kinds, discount, scratch)
    numbered = chunks.select("chunk", F.posexplode("words").alias("number", "word"))
    values = F.struct("number", F.col("p").cast("float").alias("p"), "n", "lost")
    answers = numbered.join(known.hint("merge"), "word").groupBy("chunk").agg(F.collect_list(values).alias("v"))
    answers = scratch.write(answers.select("chunk", *[F.col(f"v.{x}").alias(f"v_{x}") for x in ("number", "p", "n", "lost")]), "answers")
    scratch.drop(f"words-{SWEEPS - 1}")

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                numbers = unpacked(row.numbers, np.int32)
                lengths = np.asarray(row.lengths, dtype=np.int64)
                order, starts = np.argsort(row.v_number), np.cumsum(lengths) - lengths
                n, p, lost = (np.asarray(v)[order] for v in (row.v_n, row.v_p, row.v_lost))
                base = np.log10((n + 0.5) / (train_tokens + 0.5 * (seen + 1)))
                left, customers = (CONCENTRATION + lost.astype(np.float64)), CONCENTRATION + n
                before = np.roll(numbers, 1)
                score = np.log10((unpacked(row.own, np.float32) + left[before] * p[numbers]) / customers[before])
                sums = [np.add.reduceat(v, starts) for v in ((n > 0).astype(np.int64)[numbers], base[numbers], score)]
                yield pd.DataFrame({
                    "doc_id": pd.array(list(row.doc_ids), dtype="Float64" if len(row.doc_ids) == 0 else "Int64"), "held_out": list(row.held_out), "n_tokens": lengths,
                    "n_known": sums[0], "train_tokens": train_tokens, "base_score": sums[1], "score": sums[2],
                })

    return chunks.drop("words", "counts").join(contexts.select("chunk", "own").hint("merge"), "chunk").join(answers.hint("merge"), "chunk").mapInPandas(
        add_up, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of every document of a folder."""
    return score_texts(read(spark, data_dir, "documents"))
