"""What the text operators share: reading tables, folds of labelled rows, staged tables, calibration."""

from __future__ import annotations

import os
import string
import uuid

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.session import checkpoint_root

# White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\v\f\r"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder for one run's intermediate tables, on the storage that all executors share."""
    return f"{checkpoint_root(spark).rstrip('/')}/gridlens/llm/{purpose}-{uuid.uuid4().hex}"


def staged(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` below ``folder`` and read it back.

    A lost executor then costs only the tasks that ran on it, and Spark plans
    later joins by the table's real size.
    """
    path, conf = f"{folder}/{name}", df.sparkSession.conf
    # Once the table is written, nothing reads the shuffles behind it; without this they fill the executors' disks.
    before = conf.get(SHUFFLE_CLEANUP)
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(SHUFFLE_CLEANUP, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """The intermediate tables of one run, which can be dropped as soon as no later step reads them."""

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark, self._folder, self._written = spark, run_folder(spark, purpose), set()

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """``df`` as a staged table of this run."""
        table = staged(df, self._folder, name)
        self._written.add(name)
        return table

    def drop(self, *names: str) -> None:
        """Delete tables that this run wrote."""
        for name in self._written.intersection(names):
            path = self._spark._jvm.org.apache.hadoop.fs.Path(f"{self._folder}/{name}")
            path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)
            self._written.remove(name)


def ascii_lower(c: Column) -> Column:
    """Lower-case A to Z only; ``lower`` would also change other letters."""
    return F.translate(c, string.ascii_uppercase, string.ascii_lowercase)


def fold(doc_id: Column, folds: int = 5) -> Column:
    """A stable fold from 0 to ``folds - 1`` by the document's id; a NULL id counts as empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, max_rows: int, folder: str) -> DataFrame:
    """Training rows ``(doc_id, text, label, fold)``: labelled documents outside fold 0, about ``max_rows`` at most.

    Rows are picked by a hash of their id, so reruns pick the same ones. A
    document labelled twice takes its highest label; NULL labels are left out.
    """
    own = labels.select("doc_id", F.col(label).cast("double").alias("label")).where(F.col("label").isNotNull())
    own = own.groupBy("doc_id").agg(F.max("label").alias("label")).withColumn("fold", fold(F.col("doc_id"))).where("fold <> 0")
    own = staged(own, folder, f"labels-{label}")
    share = min(1.0, max_rows / max(1, own.count()))
    own = staged(own.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)), folder, f"picked-{label}")
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return staged(texts.join(own, "doc_id"), folder, f"training-{label}")


def fit_calibration(rows: DataFrame) -> IsotonicRegressionModel | None:
    """Isotonic regression of ``label`` on ``raw``; None without rows."""
    if rows.isEmpty():
        return None
    return IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="score").fit(rows)


def calibrated(rows: DataFrame, model: IsotonicRegressionModel | None) -> DataFrame:
    """Add ``score`` from 0 to 1; 0.5 where there was nothing to calibrate on."""
    if model is None:
        return rows.withColumn("score", F.lit(0.5))
    return model.transform(rows).withColumn("score", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "score")))
