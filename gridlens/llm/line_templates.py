"""Line dedup by a tree of log templates.

Lines are sorted into leaves by their number of tokens and their first tokens;
tokens with digits count as variable fields. Within a leaf, the tokens that
most lines have in each place make its first template, and lines that agree with
enough of it belong to it, whatever stands in the other places. Each other line
joins the first earlier one that it agrees with, or else starts a template. A
template found in several documents stays in the first of them and is dropped
from the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from gridlens.llm.common import read, run_folder, staged

FIELD = "<*>"
LEADING_TOKENS = 3
# Shorter lines recur by chance and are left alone.
MIN_TOKENS = 5
# A line belongs to a template if it has this share of its tokens.
AGREEMENT = 0.7
TOKENS = r"[\x20\x09\x0B-\x0D]+"
# Few lines have such white space, so the rest needn't be rewritten.
UNEVEN = r"[\x09\x0B-\x0D]|\x20\x20"


def masked_line(content: Column) -> Column:
    """A line with single spaces between its tokens and ``FIELD`` for tokens with digits."""
    even = F.trim(F.when(content.rlike(UNEVEN), F.regexp_replace(content, TOKENS, " ")).otherwise(content))
    return F.when(content.rlike("[0-9]"), F.regexp_replace(even, r"[^ 0-9]*+[0-9][^ ]*+", FIELD)).otherwise(even)


def parsed_lines(documents: DataFrame) -> DataFrame:
    """``(doc_id, text_key, line, masked, own, leaf)`` of every line with enough tokens; ``line`` counts from 0."""
    # Lines are masked before they become rows, as expressions on rows would be computed again for each use.
    masked = F.transform(F.split("text", "\n", -1), masked_line)
    lines = documents.select("doc_id", "text_key", F.posexplode(masked).alias("line", "masked"))
    lines = lines.withColumn("n", F.length("masked") - F.length(F.replace("masked", F.lit(" "), F.lit(""))) + 1).where(F.col("n") >= MIN_TOKENS)
    leaf = F.xxhash64("n", F.substring_index("masked", " ", LEADING_TOKENS))
    return lines.select("doc_id", "text_key", "line", "masked", F.xxhash64("masked").alias("own"), leaf.alias("leaf"))


def _agree(a: Column, b: Column) -> Column:
    same = F.aggregate(F.zip_with(a, b, lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, one: n + one)
    return same / F.size(a) >= AGREEMENT


def further_templates(left: DataFrame, folder: str) -> DataFrame:
    """``own`` and ``general``, its template, of lines ``(leaf, own, support, masked)`` that their leaf's first template leaves over."""
    line = F.struct((-F.col("support")).alias("order"), "own", F.split("masked", " ").alias("tokens"))
    leaves = left.groupBy("leaf").agg(F.sort_array(F.collect_list(line)).alias("lines")).where(F.size("lines") > 1)
    started = F.aggregate("lines", F.slice("lines", 1, 1), lambda found, x: F.when(
        F.exists(found, lambda s: _agree(s["tokens"], x["tokens"])), found,
    ).otherwise(F.concat(found, F.array(x))))
    leaves = staged(leaves.withColumn("started", started), folder, "further")
    each = leaves.select("leaf", "started", F.explode("lines").alias("line"))
    first = F.filter("started", lambda s: _agree(s["tokens"], F.col("line.tokens")))[0]
    return each.select("line.own", F.xxhash64("leaf", first["own"]).alias("general"))


def leaf_members(lines: DataFrame, folder: str) -> DataFrame:
    """``own`` and ``general``, its template, of the distinct masked lines that may share one with other lines."""
    kinds = lines.groupBy("leaf", "own").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count(F.lit(1)).alias("lines"))
    kinds = staged(kinds, folder, "kinds")
    shared = kinds.groupBy("leaf").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.count(F.lit(1)).alias("kinds"))
    shared = staged(shared.where("kinds > 1 AND first <> last").select("leaf"), folder, "shared-leaves")
    texts = lines.join(shared, "leaf", "left_semi").groupBy("leaf", "own").agg(F.min("masked").alias("masked"))
    tokens = staged(texts.select("leaf", "own", F.posexplode(F.split("masked", " ")).alias("place", "token")), folder, "tokens")
    again = tokens.groupBy("leaf", "place", "token").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    again = again.withColumn("usual", F.max(F.struct("n", "token")).over(W.partitionBy("leaf", "place"))["token"] == F.col("token"))
    agreeing = tokens.join(again, ["leaf", "place", "token"], "left").groupBy("leaf", "own").agg(
        F.avg(F.coalesce(F.col("usual").cast("double"), F.lit(0.0))).alias("share"),
        F.avg(F.col("n").isNotNull().cast("double")).alias("shared"), F.coalesce(F.sum("n"), F.lit(0)).alias("support"),
    )
    # A line with fewer tokens that other lines have too agrees with none of them.
    agreeing = staged(agreeing.where(F.col("shared") >= AGREEMENT), folder, "agreeing")
    left = agreeing.where(F.col("share") < AGREEMENT).select("leaf", "own", "support")
    left = lines.select("own", "masked").join(left, "own").groupBy("leaf", "own", "support").agg(F.min("masked").alias("masked"))
    return agreeing.where(F.col("share") >= AGREEMENT).select("own", F.col("leaf").alias("general")).union(further_templates(left, folder))


def drop_recurring_lines(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` without recurring lines, ``n_lines`` and ``n_dropped`` of every document.

    The first document with a template, by id, keeps its lines. Lines that recur
    only within one document stay. NULL texts stay NULL and have no lines;
    repeated rows count as one document; lines of documents without an id stay.
    """
    folder = run_folder(documents.sparkSession, "line-templates")
    texts = documents.select("doc_id", "text", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"))
    lines = staged(parsed_lines(texts.where("doc_id IS NOT NULL")), folder, "lines")
    members = staged(leaf_members(lines, folder), folder, "members")
    found = lines.select("doc_id", "text_key", "line", "own").join(members, "own", "left")
    found = staged(found.select("doc_id", "text_key", "line", F.coalesce("general", "own").alias("template")), folder, "templates")
    recurring = found.groupBy("template").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first <> last")
    dropped = found.join(recurring, "template").where(F.col("doc_id") != F.col("first"))
    dropped = staged(dropped.groupBy("doc_id", "text_key").agg(F.collect_set("line").alias("dropped")), folder, "dropped")
    joined = texts.join(dropped, ["doc_id", "text_key"], "left").withColumn("dropped", F.coalesce("dropped", F.array().cast("array<int>")))
    kept = F.filter(F.split("text", "\n", -1), lambda content, line: ~F.array_contains("dropped", line))
    n_lines = F.when(F.col("text").isNull(), 0).otherwise(F.regexp_count("text", F.lit("\n")) + 1)
    return joined.select(
        "doc_id", F.when(F.size("dropped") > 0, F.array_join(kept, "\n")).otherwise(F.col("text")).alias("text"),
        n_lines.cast("long").alias("n_lines"), F.size("dropped").cast("long").alias("n_dropped"),
    )


def documents_without_recurring_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document of a folder without the lines that recur across documents."""
    return drop_recurring_lines(read(spark, data_dir, "documents"))
