"""Readers and writers for landed source files: CSV exports, JSON device documents, CRM tables.

All readers declare their schema, so identifiers stay text (leading zeros
survive) and no inference pass runs over the files. Only empty CSV fields
are NULL; tokens such as ``NA`` stay text. Quoted fields may hold commas,
doubled quotes and line breaks; a backslash is a plain character. Because of
the line breaks one task reads a whole CSV file, so large exports should come
as many files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from gridlens.sources.schemas import (
    CRM_CUSTOMERS,
    CRM_ENROLLMENTS,
    DEVICE_BULK_RESPONSE,
    DR_EVENTS,
    GRID_DEMAND,
    INTERVAL_READS,
    PARTNERS,
    PORTAL_SIGNUPS,
    PROGRAMS,
)

# Columns of a per-event meter-read CSV file, as delivered; some exports add when the file landed.
INTERVAL_FILE_SCHEMA = StructType(
    [f for f in INTERVAL_READS.fields if f.name not in ("source_file", "received_at")]
    + [StructField("received_at", StringType(), True), StructField("source_file", StringType(), True)]
)

CRM_SCHEMAS = {
    "customers": CRM_CUSTOMERS,
    "enrollments": CRM_ENROLLMENTS,
    "partners": PARTNERS,
    "programs": PROGRAMS,
    "dr_events": DR_EVENTS,
}
# Numeric key used to split a parallel JDBC read of each CRM table.
CRM_PARTITION_KEYS = {"enrollments": "enrollment_id", "partners": "partner_id", "programs": "program_id", "dr_events": "event_id"}


def require_files(spark: SparkSession, path: str) -> None:
    """Fail if nothing has landed at ``path`` (a file, folder or pattern); an empty read would report every row missing."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for found in store.globStatus(place) or []:
        files = store.listFiles(found.getPath(), True)
        while files.hasNext():
            if files.next().getPath().getName()[0] not in "_.":
                return
    raise FileNotFoundError(f"no files at {path}")


def _csv(spark: SparkSession, schema: StructType, path: str) -> DataFrame:
    require_files(spark, path)
    table = spark.read.schema(schema).option("header", True).option("multiLine", True).option("quote", '"').option("escape", '"').csv(path)
    texts = {f.name for f in schema.fields if isinstance(f.dataType, StringType)}
    return table.withColumns({name: F.nullif(F.col(name), F.lit("")) for name in texts})


def scan_enrollment_csv(spark: SparkSession, path: str) -> DataFrame:
    """The partner-portal export with every column as declared (the account stays text)."""
    return _csv(spark, PORTAL_SIGNUPS, path)


def scan_crm_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A CSV export of the CRM table ``name``."""
    return _csv(spark, CRM_SCHEMAS[name], path)


def scan_interval_files(spark: SparkSession, path: str) -> DataFrame:
    """Every per-event meter-read CSV under ``path``, tagged with the file it came in.

    That is the name of the file, or of its folder where a delivery has several
    files (``source_file=<name>``). ``received_at`` is the file's own column if
    it has one, else its modification time.
    """
    table = _csv(spark, INTERVAL_FILE_SCHEMA, path).select("*", "_metadata.file_name", "_metadata.file_modification_time")
    landed = F.coalesce(F.col("received_at").try_cast("timestamp_ntz"), F.col("file_modification_time").cast("timestamp_ntz"))
    return table.withColumns({"source_file": F.coalesce("source_file", "file_name"), "received_at": landed}).select(*INTERVAL_READS.fieldNames())


def scan_device_json(spark: SparkSession, path: str, one_per_line: bool = False) -> DataFrame:
    """One nested row per device from landed bulk API responses (``{requested, found, missing, devices}``).

    A response fills a file, in any layout, or with ``one_per_line`` a line;
    lines let several tasks read one large file.
    """
    require_files(spark, path)
    bulk = spark.read.schema(DEVICE_BULK_RESPONSE).option("multiLine", not one_per_line).json(path)
    return bulk.select(F.inline("devices"))


def scan_grid_demand(spark: SparkSession, path: str) -> DataFrame:
    """Daily grid demand CSV with ``period`` as a date."""
    return _csv(spark, GRID_DEMAND, path)


def scan_exports(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Every source table from a folder of landed exports, one file or folder per table, by its raw table's name."""
    return {
        "portal_signups": scan_enrollment_csv(spark, f"{folder}/portal_signups"),
        "crm_customers": scan_crm_csv(spark, f"{folder}/crm_customers", "customers"),
        "crm_enrollments": scan_crm_csv(spark, f"{folder}/crm_enrollments", "enrollments"),
        "thermostat_devices": scan_device_json(spark, f"{folder}/thermostat_devices", one_per_line=True),
        "interval_reads": scan_interval_files(spark, f"{folder}/interval_reads"),
        "grid_demand": scan_grid_demand(spark, f"{folder}/grid_demand"),
    }


def scan_crm_table(spark: SparkSession, source: str, name: str, num_partitions: int = 8, properties=None) -> DataFrame:
    """Load one CRM table whole, from a JDBC URL or a folder of Parquet exports.

    A JDBC read is split on the table's numeric key, so large tables load in
    parallel; customers (text key) are read in one partition.
    """
    schema = CRM_SCHEMAS[name]
    if source.startswith("jdbc:"):
        props = dict(properties or {})
        key = CRM_PARTITION_KEYS.get(name)
        if key is None:
            df = spark.read.jdbc(source, name, properties=props)
        else:
            bounds = spark.read.jdbc(source, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {name}) b", properties=props)
            lo, hi = bounds.first()
            if lo is None:
                df = spark.read.jdbc(source, name, properties=props)
            else:
                df = spark.read.jdbc(
                    source, name, column=key, lowerBound=int(lo), upperBound=int(hi) + 1,
                    numPartitions=num_partitions, properties=props,
                )
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return spark.read.schema(schema).parquet(f"{source.rstrip('/')}/{name}")


def write_grid_cache(df: DataFrame, csv_path: str, parquet_path: str) -> None:
    """Write grid demand both as a headed CSV folder and as Parquet (overwriting)."""
    df.write.mode("overwrite").option("header", True).csv(csv_path)
    df.write.mode("overwrite").parquet(parquet_path)
