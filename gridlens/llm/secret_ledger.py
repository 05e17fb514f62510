"""Secret scans with a ledger of blobs.

A text's address is the hash of its content. The ledger has, for each address,
the rule versions it was scanned with and the spans they found. A scan takes
one text per address and applies only the rules that the ledger lacks; findings
are then joined back to every path that has the content.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from gridlens.llm.common import read, run_folder, staged


class Rule(NamedTuple):
    """A kind of secret: where ``pattern`` matches leftmost, with at least ``least`` characters in ``group``."""

    kind: str
    version: int
    pattern: str
    group: int
    least: int

    @property
    def name(self) -> str:
        return f"{self.kind}.{self.version}"


RULES = (
    Rule("assign", 1, r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", 1, r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", 1, r"[0-9a-f]+", 0, 24),
    Rule("private_key", 1, r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----", 0, 1),
)
BASE_KINDS = ("assign", "access", "hex")
# A run of digits and a to f ends where another character follows, so shorter runs can be passed over by the pattern itself.
_RUNS = {r"[0-9a-f]+": r"[0-9a-f]{%d,}", r"AKIA[A-Z0-9]+": r"AKIA[A-Z0-9]{%d,}"}
NO_SPANS = "array<struct<start:long,kind_order:int,kind:string,end:long>>"


def address(text: Column) -> Column:
    """Content address of a text; NULL has that of the empty text."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def _matches(rule: Rule) -> str:
    """The rule's pattern, without the matches that are too short where that can't change the others."""
    if rule.pattern == r"AKIA[A-Z0-9]+":
        return _RUNS[rule.pattern] % (rule.least - 4)
    return _RUNS[rule.pattern] % rule.least if rule.pattern in _RUNS else rule.pattern


def scan(blobs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Spans found in ``(address, text, known)`` rows: ``(address, start, kind_order, kind, end)``.

    ``known`` lists the rules to pass over. Positions count code points from 0,
    ends excluded. They follow from the lengths of the matches and of the gaps
    between them.
    """
    pieces = []
    for order, rule in enumerate(rules):
        pattern = F.lit(_matches(rule))
        whole, wanted = (F.regexp_extract_all("text", pattern, F.lit(g)) for g in (0, rule.group))
        gaps = F.split("text", _matches(rule), -1)
        rows = F.arrays_zip(gaps.alias("gap"), whole.alias("whole"), wanted.alias("wanted"))
        lengths = F.transform(rows, lambda r: F.struct(
            F.lit(order).alias("kind_order"), F.char_length(r["gap"]).alias("gap"), F.char_length(r["whole"]).alias("whole"), F.char_length(r["wanted"]).alias("wanted"),
        ))
        due = ~F.array_contains("known", rule.name) & F.col("text").rlike(_matches(rule))
        pieces.append(F.when(due, lengths).otherwise(F.array().cast("array<struct<kind_order:int,gap:int,whole:int,wanted:int>>")))
    found = blobs.select("address", F.posexplode(F.concat(*pieces)).alias("i", "m")).select("address", "i", "m.*")
    upward = W.partitionBy("address", "kind_order").orderBy("i").rowsBetween(W.unboundedPreceding, 0)
    found = found.withColumn("end", F.sum(F.col("gap") + F.coalesce("whole", F.lit(0))).over(upward))
    least = F.lit([r.least for r in rules])[F.col("kind_order")]
    kind = F.lit([r.kind for r in rules])[F.col("kind_order")]
    return found.where(F.col("wanted") >= least).select("address", (F.col("end") - F.col("whole")).alias("start"), "kind_order", kind.alias("kind"), "end")


def extend_ledger(versions: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Ledger rows ``(address, rules, spans)`` for what ``ledger`` lacks of ``versions``, ``(path, address, text)``.

    Append them to the ledger. A content with every current rule in the ledger
    isn't read again. One text stands for all its copies.
    """
    names = [r.name for r in rules]
    versions = versions.withColumn("row", F.xxhash64("path"))
    contents = versions.groupBy("address").agg(F.min("row").alias("row"))
    if ledger is None:
        due = contents.withColumn("known", F.array().cast("array<string>"))
    else:
        known = ledger.select("address", F.explode("rules").alias("rule")).groupBy("address").agg(F.collect_set("rule").alias("known"))
        due = contents.join(known, "address", "left").withColumn("known", F.coalesce("known", F.array().cast("array<string>")))
        due = due.where(F.size(F.array_except(F.lit(names), "known")) > 0)
    # Several rows can have the same path and content. They are already together after the join, so texts aren't moved again.
    blobs = versions.select("address", "row", "text").join(due, ["address", "row"]).dropDuplicates(["address", "row"])
    spans = scan(blobs.select("address", "text", "known"), rules)
    spans = spans.groupBy("address").agg(F.array_sort(F.collect_list(F.struct("start", "kind_order", "kind", "end"))).alias("spans"))
    scanned = due.select("address", F.array_except(F.lit(names), "known").alias("rules"))
    return scanned.join(spans, "address", "left").withColumn("spans", F.coalesce("spans", F.array().cast(NO_SPANS)))


def findings(versions: DataFrame, ledger: DataFrame) -> DataFrame:
    """``spans`` of every ``(path, address)``, in order, from all that the ledger has on its content."""
    found = ledger.where(F.size("spans") > 0).groupBy("address").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("spans")))).alias("spans"))
    joined = versions.join(found, "address", "left")
    return joined.withColumn("spans", F.coalesce("spans", F.array().cast(NO_SPANS)))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document of a folder: counts by kind, a digest of the base kinds' spans, and all spans.

    Texts with the same content are scanned once. NULL texts count as empty and
    have no spans; repeated rows each get their content's findings.
    """
    folder = run_folder(spark, "secret-ledger")
    documents = read(spark, data_dir, "documents").select(F.col("doc_id").alias("path"), F.coalesce("text", F.lit("")).alias("text"))
    versions = documents.withColumn("address", address(F.col("text")))
    ledger = staged(extend_ledger(versions), folder, "ledger")
    found = findings(versions.select("path", "address"), ledger)
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    counts = [F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long").alias(f"n_{k}") for k in BASE_KINDS]
    return found.select(F.col("path").alias("doc_id"), *counts, F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))
