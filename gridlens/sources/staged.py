"""Staged tables: cleaned and derived tables written as Parquet and read back.

Writing a table and reading it back cuts the lineage of a long plan, so a lost
executor recomputes from the staged files instead of from the raw sources.
Writes always overwrite, so rerunning a job after a stop gives the same files.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

BROADCAST_LIMIT = "spark.sql.autoBroadcastJoinThreshold"
RUNTIME_BROADCAST_LIMIT = "spark.sql.adaptive.autoBroadcastJoinThreshold"


@contextmanager
def broadcast_by_runtime_size(spark: SparkSession) -> Iterator[None]:
    """Broadcast only tables whose measured size is below the session's limit.

    Before a query runs, Spark knows a staged table by the size of its files. Ids
    and lists of slots compress fiftyfold there, so a table of a few MB can fill
    the driver. Adaptive execution measures the rows themselves.
    """
    if spark.conf.get("spark.sql.adaptive.enabled") != "true":
        yield
        return
    limit, runtime_limit = spark.conf.get(BROADCAST_LIMIT), spark.conf.get(RUNTIME_BROADCAST_LIMIT, None)
    spark.conf.set(RUNTIME_BROADCAST_LIMIT, runtime_limit or limit)
    spark.conf.set(BROADCAST_LIMIT, "-1")
    try:
        yield
    finally:
        spark.conf.set(BROADCAST_LIMIT, limit)
        if runtime_limit is None:
            spark.conf.unset(RUNTIME_BROADCAST_LIMIT)
        else:
            spark.conf.set(RUNTIME_BROADCAST_LIMIT, runtime_limit)


def write_staged_table(df: DataFrame, path: str, partition_by=None) -> None:
    """Overwrite a staged table at ``path``, optionally partitioned by columns.

    Rows of one partition are brought together first, so its files are as few
    and as large as the session's advisory partition size allows.
    """
    writer = (df.hint("rebalance", *partition_by) if partition_by else df).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with broadcast_by_runtime_size(df.sparkSession):
        writer.parquet(path)


def stage(df: DataFrame, path: str, partition_by=None) -> DataFrame:
    """Write ``df`` to ``path`` (overwriting) and return the table read back.

    The table is read back with the schema and column order it was written
    with, so partition columns keep their type instead of being re-inferred.
    """
    write_staged_table(df, path, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def load_staged_tables(spark: SparkSession, staged_dir: str, names, register_views: bool = True):
    """Read staged tables by name and expose them to SQL as temporary views.

    Returns ``(tables, missing)``: a dict of the tables found and the sorted
    names that are absent, so a caller can report what is missing.
    """
    tables, missing = {}, []
    for name in names:
        path = os.path.join(staged_dir, name)
        try:
            df = spark.read.parquet(path)
        except Exception as exc:  # an absent table surfaces as an analysis error
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
                missing.append(name)
                continue
            raise
        tables[name] = df
        if register_views:
            df.createOrReplaceTempView(name)
    return tables, sorted(missing)


def stage_into(folder: str, partition_by=None):
    """A ``materialize(name, df)`` callback that stages each table as ``<folder>/<name>``."""

    def materialize(name: str, df: DataFrame) -> DataFrame:
        return stage(df, f"{folder}/{name}", (partition_by or {}).get(name))

    return materialize


def checkpointed(name: str, df: DataFrame) -> DataFrame:
    """A ``materialize(name, df)`` callback that checkpoints into the session's checkpoint folder."""
    return df.checkpoint(eager=True)
