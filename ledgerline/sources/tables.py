"""Declared schemas of the raw tables, and small source and sink helpers.

Each raw table is one Parquet dataset named ``<folder>/<table>.parquet``.  Jobs
read them with the schemas below instead of inferring, so a wrong file fails
at read time and the scan only decodes the columns a query uses.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamReader

TXNS_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("status", T.StringType()),
    T.StructField("transaction_date", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("source_system", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

PURCHASES_SCHEMA = T.StructType([
    T.StructField("sale_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("sale_date", T.DateType()),
    T.StructField("status", T.StringType()),
    T.StructField("recorded_at", T.TimestampType()),
])

VIP_LIST_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("added_on", T.DateType()),
])

ENGINEERS_SCHEMA = T.StructType([
    T.StructField("engineer", T.StringType()),
    T.StructField("domain", T.StringType()),
    T.StructField("pipelines_managed", T.LongType()),
])

DATA_PRODUCTS_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("owner", T.StringType()),
    T.StructField("tables", T.ArrayType(T.StringType())),
    T.StructField("sla_hours", T.LongType()),
])

LOAD_JOBS_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("target", T.StringType()),
    T.StructField("schedule", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
])

DATA_CONTRACTS_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("owner", T.StringType()),
    T.StructField("sla_hours", T.StringType()),
    T.StructField("columns", T.ArrayType(T.StringType())),
])

QUALITY_RULES_SCHEMA = T.StructType([
    T.StructField("rule_name", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("check_kind", T.StringType()),
    T.StructField("threshold", T.DoubleType()),
])

LOAD_RUNS_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("load_name", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("ended_at", T.TimestampType()),
    T.StructField("rows_read", T.LongType()),
    T.StructField("rows_written", T.LongType()),
])

CHANNEL_ALIASES_SCHEMA = T.StructType([
    T.StructField("spelling", T.StringType()),
    T.StructField("channel", T.StringType()),
])

# User activity; times are without a zone.
EVENTS_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("props", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "txns": TXNS_SCHEMA,
    "purchases": PURCHASES_SCHEMA,
    "vip_list": VIP_LIST_SCHEMA,
    "engineers": ENGINEERS_SCHEMA,
    "data_products": DATA_PRODUCTS_SCHEMA,
    "load_jobs": LOAD_JOBS_SCHEMA,
    "data_contracts": DATA_CONTRACTS_SCHEMA,
    "quality_rules": QUALITY_RULES_SCHEMA,
    "load_runs": LOAD_RUNS_SCHEMA,
    "channel_aliases": CHANNEL_ALIASES_SCHEMA,
    "events": EVENTS_SCHEMA,
}

# The tables that teams deliver; the run log, the alias list and the activity log are kept by operations.
RAW_TABLES: tuple[str, ...] = tuple(
    name for name in SCHEMAS if name not in ("load_runs", "channel_aliases", "events"))

# Most input that one micro-batch takes, so that a stop loses no more than that.
MAX_BATCH_BYTES = 64 * 1024 ** 3


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_path(path: str) -> str:
    """A glob that matches exactly ``path``, for file-stream sources.

    A file stream source reads a folder or a glob, never a bare file; the glob
    works whether the table is one Parquet file or a folder of them.
    """
    head, _, name = path.rstrip("/").rpartition("/")
    return f"{head}/[{name[0]}]{name[1:]}"


def limit_batches(reader: DataStreamReader, max_files: int | None = None) -> DataStreamReader:
    """Bound each micro-batch by ``max_files``, or else by :data:`MAX_BATCH_BYTES`."""
    if max_files:
        return reader.option("maxFilesPerTrigger", max_files)
    return reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES)


def read_stream(spark: SparkSession, data_dir: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Read raw table ``name`` as a stream of its files, with its declared schema."""
    reader = limit_batches(spark.readStream.schema(SCHEMAS[name]), max_files_per_trigger)
    return reader.parquet(stream_path(table_path(data_dir, name)))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def preview(df: DataFrame, order_by: Sequence[str | Column], n: int = 20) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order (a top-k, not a full sort)."""
    return df.orderBy(*order_by).limit(n)


def preview_rows(purchases: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` raw sales rows by sale id, then record time."""
    return preview(purchases, ["sale_id", "recorded_at"], n)


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One ``(table_name, row_count)`` row per table.

    Each count is a global aggregate over its own scan (no shuffle of data, only
    one partial count per task); the union is a handful of rows.
    """
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


TABLE_ROW_COUNTS_SQL = "\n UNION ALL\n".join(
    f"SELECT '{name}' AS table_name, COUNT(*) AS row_count FROM {name}" for name in RAW_TABLES)

PREVIEW_ROWS_SQL = """
SELECT * FROM purchases ORDER BY sale_id, recorded_at LIMIT 20
"""
