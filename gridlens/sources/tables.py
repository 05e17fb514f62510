"""Reading the raw source tables from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from gridlens.sources.schemas import RAW_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Location of one source table: ``<data_dir>/<name>.parquet``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw source table with its declared schema.

    The declared schema pins identifiers to text and lets the scan prune
    columns and push filters without inferring anything from the files.
    """
    schema = RAW_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


class SourceTables:
    """Lazy access to the raw tables of one data folder, by attribute name."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
