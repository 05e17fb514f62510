"""Quality classifier by compression: a text is as good as it compresses with a dictionary of good text."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm.common import calibrated, fit_calibration, fold, labelled_sample, read, run_folder, staged

# At most so many labelled rows teach the classifier.
MAX_TRAINING_ROWS = 20_000
DICTIONARY_BYTES = 64 * 1024
# Training texts are cut into pieces of so many bytes, because dictionary training weighs each piece alike.
PIECE_BYTES = 2048
CALIBRATION_FOLD = 1


def _pieces(text: bytes) -> list[bytes]:
    return [text[at : at + PIECE_BYTES] for at in range(0, len(text), PIECE_BYTES)]


def _train(rows: pd.DataFrame) -> pd.DataFrame:
    """One dictionary from the texts of one label; too little text serves as the dictionary itself."""
    pieces = [p for t in rows.sort_values("doc_id")["text"] for p in _pieces(t.encode("utf-8", "replace")) if p]
    try:
        content = zstandard.train_dictionary(DICTIONARY_BYTES, pieces).as_bytes()
    except (zstandard.ZstdError, ValueError):
        content = b"".join(pieces)[-DICTIONARY_BYTES:]
    return pd.DataFrame({"label": [rows["label"].iloc[0]], "content": [content]})


def train_dictionaries(training: DataFrame) -> dict[float, bytes]:
    """A dictionary for each label, at most :data:`DICTIONARY_BYTES` long, from ``(doc_id, text, label)``."""
    rows = training.select("doc_id", "text", "label").groupBy("label").applyInPandas(_train, "label double, content binary").collect()
    return {r["label"]: bytes(r["content"]) for r in rows}


def compression_margin(texts: DataFrame, good: bytes, bad: bytes) -> DataFrame:
    """Add ``raw``: how much smaller the good dictionary makes the text than the bad one, by the text's bytes.

    An empty text has 0. Takes and returns ``doc_id``, plus ``label`` if there is one.
    """
    keep = [c for c in ("doc_id", "label") if c in texts.columns]

    def margins(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        packers = []
        for content in (good, bad):
            known = zstandard.ZstdCompressionDict(content) if content else None
            packers.append(zstandard.ZstdCompressor(level=3, dict_data=known, write_content_size=False))
        for batch in batches:
            raw = []
            for text in batch["text"]:
                data = (text or "").encode("utf-8", "replace")
                by_good, by_bad = (len(p.compress(data)) for p in packers)
                raw.append((by_bad - by_good) / max(32, len(data)))
            yield batch[keep].assign(raw=raw)

    schema = ", ".join(f"{c} {'long' if c == 'doc_id' else 'double'}" for c in [*keep, "raw"])
    return texts.select(*keep, "text").mapInPandas(margins, schema)


def compression_quality(documents: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """Score every document from 0 to 1: how likely it is labelled as good (1 in ``labels.quality``).

    At most ``max_rows`` labelled rows outside fold 0 are learned from: one fold
    calibrates the score, the rest build the dictionaries. NULL texts count as
    empty and get the score of a text that neither dictionary favours. Without
    labels every score is 0.5. Repeated rows are scored each.
    """
    folder = run_folder(documents.sparkSession, "compression-quality")
    training = labelled_sample(documents, labels, "quality", max_rows, folder)
    known = train_dictionaries(training.where(F.col("fold") != CALIBRATION_FOLD))
    good, bad = known.get(1.0, b""), known.get(0.0, b"")
    margins = staged(compression_margin(training.where(F.col("fold") == CALIBRATION_FOLD), good, bad), folder, "margins")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return calibrated(compression_margin(texts, good, bad), fit_calibration(margins))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of every document of a folder; ``predicted`` is 1 from a score of 0.3."""
    scored = compression_quality(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))
    return scored.select(
        "doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"), F.col("raw").alias("margin"),
    )
