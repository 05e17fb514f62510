"""Quality rule on repetition: how many characters of a text lie in duplicated n-grams and duplicated lines."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm.common import SPACES, read

# Largest share of a text's word characters that may lie in duplicated n-grams, by n; n rises from 5.
MAX_DUPLICATE_SHARE = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
# Largest share of characters in lines that repeat an earlier line.
MAX_DUPLICATE_LINE_SHARE = 0.2
SYMBOLS = "#*$%&|<>"
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
REPORT = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "dup_line_share double, dup_share array<double>"
)


def duplicated_words(ids: np.ndarray, n: int) -> np.ndarray:
    """Marks the words inside any ``n``-word window that occurs at least twice.

    Windows are compared by a polynomial hash, summed over all windows at once.
    """
    windows = len(ids) - n + 1
    marked = np.zeros(len(ids), dtype=bool)
    if windows < 2:
        return marked
    with np.errstate(over="ignore"):
        powers = np.cumprod(np.full(n, _BASE, dtype=np.uint64))
        rolled = np.zeros(windows, dtype=np.uint64)
        for j in range(n):
            rolled += ids[j : j + windows] * powers[j]
    order = np.argsort(rolled, kind="stable")
    ranked = rolled[order]
    equal = ranked[1:] == ranked[:-1]
    if not equal.any():
        return marked
    repeated = order[np.append(equal, False) | np.append(False, equal)]
    edges = np.zeros(len(ids) + 1, dtype=np.int64)
    edges[repeated] += 1
    edges[repeated + n] -= 1
    return np.cumsum(edges[:-1]) > 0


def measure(text: str) -> tuple:
    """The figures of one text, in the order of :data:`REPORT` after ``doc_id``."""
    words = text.encode("utf-8", "surrogatepass").split()
    word_chars = len(text) - sum(text.count(c) for c in SPACES)
    seen: set[str] = set()
    dup_lines = dup_line_chars = 0
    for line in text.split("\n"):
        if line.strip(SPACES):
            if line in seen:
                dup_lines += 1
                dup_line_chars += len(line)
            seen.add(line)
    shares, repeat_words = [0.0] * len(MAX_DUPLICATE_SHARE), 0
    if words:
        known: dict[bytes, int] = {}
        ranks = np.fromiter((known.setdefault(w, len(known) + 1) for w in words), dtype=np.uint64, count=len(words))
        with np.errstate(over="ignore"):
            ids = ranks * np.uint64(0xBF58476D1CE4E5B9)
            ids ^= ids >> np.uint64(31)
            ids *= np.uint64(0x94D049BB133111EB)
        sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        for k, n in enumerate(MAX_DUPLICATE_SHARE):
            marked = duplicated_words(ids, n)
            if not marked.any():
                break  # a longer n-gram repeats only where this one does
            shares[k] = float(sizes[marked].sum() / sizes.sum())
            if n == 5:
                repeat_words = int(marked.sum())
    symbols = sum(text.count(c) for c in SYMBOLS)
    return len(words), word_chars, symbols, dup_lines, repeat_words, dup_line_chars / max(1, len(text)), shares


def _measure_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [field.split()[0] for field in REPORT.split(", ")]
    for batch in batches:
        rows = [(i, *measure(t or "")) for i, t in zip(batch["doc_id"].astype("object"), batch["text"])]
        yield pd.DataFrame(rows, columns=names).astype({"doc_id": "Int64"})


def repetition_coverage(documents: DataFrame) -> DataFrame:
    """Repetition figures and a verdict for every document.

    ``dup_share`` has, for each n-gram length from 5 to 10, the share of word bytes inside
    n-grams found more than once; ``dup_line_share`` the share of characters in
    lines equal to an earlier one. ``kept`` is false for texts of fewer than 10
    words, with over 20 % of words in repeated 5-word windows, or beyond any
    limit of this module. A NULL text counts as empty and isn't kept. Repeated
    rows are measured each; other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    figures = texts.mapInPandas(_measure_batches, REPORT)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    within = F.col("dup_line_share") <= MAX_DUPLICATE_LINE_SHARE
    for k, most in enumerate(MAX_DUPLICATE_SHARE.values()):
        within = within & (F.col("dup_share")[k] <= most)
    return figures.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & within)


def repetition_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The repetition verdict on every document of a folder."""
    return repetition_coverage(read(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "dup_line_share", "dup_share",
    )
