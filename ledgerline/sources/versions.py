"""Keyed tables that grow by appended batches and are compacted from time to time.

A table is a folder.  Each batch is a subfolder ``batch_id=<n>`` with the new
versions of the keys it changed; writing a batch again replaces only that batch.
The current rows are the newest version of every key.

Compaction writes the current rows to a new folder under ``_compacted`` and then
adds one row to the log there.  That row alone makes readers start from the new
folder and skip the batches it covers, so a compaction that stops part-way
changes nothing.  Covered batches and older compacted folders are never read
again; deleting them is left to the storage's own retention.

The same log publishes whole tables (:func:`publish`), where each publication
replaces the one before.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "batch_id"
# A task finds the newest among about so many rows, which it sorts in memory.
ROWS_PER_TASK = 300_000
# Up to so many parts, rows are written straight to each; for more, they are sorted where they are read.
DIRECT_PARTS = 200


def write_batch(rows: DataFrame, table: str, batch_id: int) -> None:
    """Store ``rows`` as batch ``batch_id``; a repeated write replaces that batch."""
    rows.write.mode("overwrite").parquet(f"{table}/{BATCH}={batch_id}")


def dealt_out(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``rows`` by key; a table that grows gets more parts instead of larger ones.

    It gets :data:`DIRECT_PARTS` at most, or as many as the session sets for shuffles.
    """
    spark = rows.sparkSession
    parts = -(-rows.count() // ROWS_PER_TASK)
    if parts <= 1:
        return rows.repartition(*keys)
    most = max(DIRECT_PARTS, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return rows.repartition(min(max(parts, spark.sparkContext.defaultParallelism), most), *keys)


def newest(versions: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Per key, the row that is greatest in ``order``.

    Rows are dealt out by key first.  Reducing them where they are read would sort all
    that a task reads, and few rows of a key are read together.
    """
    others = [c for c in versions.columns if c not in keys and c not in order]
    if not keys:
        return versions.orderBy(*[F.col(c).desc() for c in order]).limit(1)
    best = dealt_out(versions, keys).groupBy(*keys).agg(F.max(F.struct(*order, *others)).alias("__row"))
    return best.select(*[c if c in keys else F.col(f"__row.{c}").alias(c) for c in versions.columns])


def _published(spark: SparkSession, table: str) -> tuple[int, int, str] | None:
    """The last log row of ``table``: its number, the last batch it covers, its folder."""
    try:
        log = spark.read.parquet(f"{table}/_compacted/log")
    except AnalysisException:
        return None
    last = log.orderBy(F.col("number").desc()).first()
    return last and (last["number"], last["upto"], last["folder"])


def publish(rows: DataFrame, table: str, upto: int = -1) -> None:
    """Make ``rows`` the content of ``table``, in place of its batches up to ``upto``."""
    spark = rows.sparkSession
    before = _published(spark, table)
    folder = uuid.uuid4().hex
    rows.write.parquet(f"{table}/_compacted/{folder}")
    number, covered = (before[0] + 1, max(before[1], upto)) if before else (1, upto)
    entry = spark.createDataFrame([(number, covered, folder)],
                                  "number long, upto long, folder string")
    entry.coalesce(1).write.mode("append").parquet(f"{table}/_compacted/log")


def read_published(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """The last published content of ``table``; empty if there is none."""
    last = _published(spark, table)
    if not last:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{table}/_compacted/{last[2]}")


def read_versions(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """Compacted rows and the batches since, each row with its ``batch_id``."""
    with_batch = T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])
    last = _published(spark, table)
    try:
        rows = spark.read.schema(with_batch).parquet(table)
    except AnalysisException:
        rows = spark.createDataFrame([], with_batch)
    if last:
        rows = rows.filter(F.col(BATCH) > last[1]).unionByName(
            read_published(spark, table, with_batch))
    return rows


def read_current(spark: SparkSession, table: str, schema: T.StructType, keys: Sequence[str],
                 order: Sequence[str] = (BATCH,)) -> DataFrame:
    """The newest version of every key, by ``order``."""
    return newest(read_versions(spark, table, schema), keys, order).select(*schema.names)


def compact(spark: SparkSession, table: str, schema: T.StructType, keys: Sequence[str],
            order: Sequence[str] = (BATCH,)) -> None:
    """Keep only the newest version of every key; readers see the same rows as before."""
    versions = read_versions(spark, table, schema)
    upto = versions.agg(F.max(BATCH)).first()[0]
    last = _published(spark, table)
    if upto is not None and (not last or upto > last[1]):
        publish(newest(versions.filter(F.col(BATCH) <= upto), keys, order), table, upto)
