"""Benchmark decontamination by winnowing.

Of the hashes of all ``GRAM``-word sequences in a stretch of ``SPAN`` words, the
smallest is kept as a fingerprint. Two texts that share ``SPAN`` words in a row
then share a fingerprint, so joining fingerprints misses no shared span. Each
hit is checked word by word and extended to both sides.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm.common import ascii_lower, read, run_folder, staged

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SPAN = 13
GRAM = 8
# A fingerprint has its position in its low bits, so the smallest one of a stretch says where it is.
_POSITION_BITS = 30
_POSITION = (1 << _POSITION_BITS) - 1


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """Words of a text, A to Z in lower case; none for NULL."""
    return F.regexp_extract_all(ascii_lower(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))


def fingerprints(words: Column, span: int) -> Column:
    """Positioned fingerprints that guarantee to find every shared ``span`` of words; none for a shorter text."""
    gram = min(GRAM, span)
    last = F.size(words) - span

    def smallest(grams: Column) -> Column:
        return F.array_distinct(F.transform(F.sequence(F.lit(1), last + 1), lambda at: F.array_min(F.slice(grams, at, span - gram + 1))))

    hashed = F.transform(
        F.sequence(F.lit(0), F.size(words) - gram),
        lambda at: F.xxhash64(F.slice(words, at + 1, gram)).bitwiseAND(F.lit(~_POSITION)).bitwiseOR(at.cast("long")),
    )
    return F.when(last >= 0, let(hashed, smallest)).otherwise(F.array().cast("array<long>"))


def exploded_fingerprints(rows: DataFrame, keys: list[str], spans: list[int]) -> DataFrame:
    """``keys``, ``span``, ``hash`` and ``at`` (from 0) of every fingerprint of ``text``."""
    by_span = lambda words: F.flatten(F.array(*[
        F.transform(fingerprints(words, span), lambda f: F.struct(F.lit(span).alias("span"), f.alias("f"))) for span in spans
    ]))
    found = rows.select(*keys, F.explode(let(words_of(F.col("text")), by_span)).alias("f")).select(*keys, "f.*")
    return found.select(*keys, "span", F.shiftright("f", _POSITION_BITS).alias("hash"), F.col("f").bitwiseAND(F.lit(_POSITION)).cast("int").alias("at"))


def _run(context: Column, words: Column, here: Column, there: Column, step: int, most: Column) -> Column:
    """How many words in a row agree from ``here`` and ``there`` on (both from 0), in direction ``step``, up to ``most``."""
    same = lambda n: F.get(context, here + step * n) == F.get(words, there + step * n)
    return F.reduce(F.sequence(F.lit(0), most), F.lit(0), lambda n, i: F.when((n == i) & (i < most) & F.coalesce(same(i), F.lit(False)), n + 1).otherwise(n))


def contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: ``n_words``, the words ``hit`` by benchmark items, and the ``items`` found.

    A word is hit inside any run of ``SPAN`` words that an item also has, or
    inside a whole item of fewer words. ``hit`` counts such words; ``items`` is
    the sorted array of item ids. NULL texts have no words, and neither hit nor
    are hit. Items with equal words are looked for once. Repeated rows get a
    result each; ``text_key`` tells texts under one id apart.
    """
    folder = run_folder(documents.sparkSession, "decontamination")
    items = benchmark.select(words_of(F.col("text")).alias("words"), F.col("item_id").cast("string").alias("item_id"), "text")
    items = items.where(F.size("words") > 0).groupBy("words").agg(F.min("text").alias("text"), F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    items = items.withColumn("item", F.xxhash64("words")).withColumn("span", F.least(F.lit(SPAN), F.size("words")))
    items = staged(items, folder, "items")
    spans = sorted(r["span"] for r in items.select("span").distinct().collect()) or [SPAN]
    wanted = exploded_fingerprints(items.withColumnRenamed("span", "own"), ["item", "own"], spans).where("own = span").drop("own")
    wanted = staged(wanted.withColumnRenamed("at", "item_at"), folder, "wanted")

    texts = documents.select("doc_id", "text", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"))
    hits = exploded_fingerprints(texts, ["doc_id", "text_key"], spans).join(wanted, ["span", "hash"]).distinct()
    hits = hits.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("item", "span", "at", "item_at")).alias("hits"))
    hits = staged(hits, folder, "hits")

    # One row per document, with the words around each hit. Hits grow with the documents, so they are never broadcast.
    around = lambda words: F.struct(F.size(words).cast("long").alias("n_words"), F.transform("hits", lambda h: F.struct(
        h.alias("hit"), F.greatest(F.lit(0), h["at"] - SPAN).alias("from"), F.slice(words, F.greatest(F.lit(0), h["at"] - SPAN) + 1, 3 * SPAN).alias("context"),
    )).alias("hits"))
    same = F.col("t.doc_id").eqNullSafe(F.col("h.doc_id")) & (F.col("t.text_key") == F.col("h.text_key"))
    read_again = texts.alias("t").join(hits.hint("merge").alias("h"), same, "left").select("t.doc_id", "t.text_key", let(words_of(F.col("text")), around).alias("r"))
    read_again = staged(read_again.select("doc_id", "text_key", "r.*"), folder, "read")

    near = read_again.distinct().select("doc_id", "text_key", F.explode("hits").alias("h")).select("doc_id", "text_key", "h.hit.*", "h.from", "h.context")
    near = near.join(items.select("item", "words", "item_ids"), "item")
    gram = F.least(F.lit(GRAM), "span")
    here, more = F.col("at") - F.col("from"), F.col("span") - gram
    near = near.where(F.slice("context", here + 1, gram) == F.slice("words", F.col("item_at") + 1, gram)).withColumns({
        "left": _run(F.col("context"), F.col("words"), here - 1, F.col("item_at") - 1, -1, more),
        "right": _run(F.col("context"), F.col("words"), here + gram, F.col("item_at") + gram, 1, more),
    }).where(F.col("left") + gram + F.col("right") >= F.col("span"))
    near = near.select("doc_id", "text_key", "item_ids", F.sequence(F.col("at") - F.col("left"), F.col("at") + gram + F.col("right") - 1).alias("hit"))
    hit = near.groupBy("doc_id", "text_key").agg(
        F.size(F.array_distinct(F.flatten(F.collect_set("hit")))).cast("long").alias("hit"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias("items"),
    )
    joined = read_again.alias("t").join(hit.alias("h"), same, "left")
    return joined.select(
        "t.doc_id", "t.text_key", "n_words", F.coalesce("hit", F.lit(0)).cast("long").alias("hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def contaminated() -> Column:
    """Whether at least one word in twenty is hit."""
    return (F.col("hit") > 0) & (20 * F.col("hit") >= F.col("n_words"))


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark contamination of every document of a folder."""
    found = contamination(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", F.col("hit").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), contaminated().alias("contaminated"),
    )
