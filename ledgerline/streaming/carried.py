"""Streams whose memory is a table: what one micro-batch leaves open, the next one takes up.

The open rows are written beside the results, in a folder per micro-batch.  A batch
reads those of the batch before it, so running it again after a stop gives the
same rows, and the state is as safe as any other table.  Input must arrive in the
order of its time column, as files of a log do.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators.activity import SESSION_GAP_MINUTES, event_sessions, summarise_sessions
from ledgerline.operators.sales import completed_sales
from ledgerline.sources import versions

SILENT_DAYS = 30

OPEN_EVENTS = "user_id long, ts timestamp_ntz, event_id long, event_type string"
SESSIONS = "user_id long, session_start timestamp_ntz, session_end timestamp_ntz, events long, purchases long"
LAST_SALES = "customer_id long, last_sale_at timestamp"
ALERTS = "customer_id long, last_sale_at timestamp, silent_from timestamp, returned_at timestamp"


def _run(stream: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None]) -> None:
    """Pass micro-batches to ``handle`` until the input is used up."""
    (stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)
     .trigger(availableNow=True).start().awaitTermination())


def _left_by(spark: SparkSession, table: str, batch_id: int, schema: str) -> DataFrame:
    """What batch ``batch_id`` wrote to ``table``; nothing if there was no such batch."""
    try:
        return spark.read.schema(schema).parquet(f"{table}/{versions.BATCH}={batch_id}")
    except AnalysisException:
        return spark.createDataFrame([], schema)


def _left_open(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """What the last batch that left anything wrote to ``table``."""
    fields = T.StructType.fromDDL(schema)
    rows = versions.read_versions(spark, table, fields)
    return rows.filter(F.col(versions.BATCH) == rows.agg(F.max(versions.BATCH)).scalar()).select(*fields.names)


def stream_user_sessions(events: DataFrame, sink: str, checkpoint: str,
                         gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """User sessions from events in time order, each written once no event can join it any more.

    Only the events of sessions that may still grow are carried on.  Returns the
    written sessions and, as they stand, the open ones.
    """
    columns = T.StructType.fromDDL(OPEN_EVENTS).names

    def handle(batch: DataFrame, batch_id: int) -> None:
        left = _left_by(batch.sparkSession, f"{sink}/open", batch_id - 1, OPEN_EVENTS)
        known = batch.union(left).distinct()
        sessions = event_sessions(known, gap_minutes)
        over = (F.col("session_end") + F.make_dt_interval(mins=F.lit(gap_minutes))
                <= known.agg(F.max("ts")).scalar())
        versions.write_batch(sessions.filter(~over).select(*columns), f"{sink}/open", batch_id)
        versions.write_batch(summarise_sessions(sessions.filter(over)), f"{sink}/sessions", batch_id)

    _run(events.filter("ts IS NOT NULL AND user_id IS NOT NULL").select(*columns), checkpoint, handle)
    spark = events.sparkSession
    written = versions.read_versions(spark, f"{sink}/sessions", T.StructType.fromDDL(SESSIONS)).drop(versions.BATCH)
    still_open = _left_open(spark, f"{sink}/open", OPEN_EVENTS)
    return written.unionByName(summarise_sessions(event_sessions(still_open, gap_minutes)))


def stream_silent_customers(purchases: DataFrame, sink: str, checkpoint: str,
                            silent_days: int = SILENT_DAYS) -> DataFrame:
    """An alert for every customer without a completed sale for ``silent_days`` days, once it falls due.

    Each customer's last sale is carried on.  Time is that of the latest row of any
    kind, so alerts don't wait for the customer.  When one comes back, the alert is
    written again with that time, and the newest version counts.
    """
    def later(moment: str) -> Column:
        return F.timestamp_micros(F.unix_micros(moment) + silent_days * 86_400_000_000)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = _left_by(spark, f"{sink}/clock", batch_id - 1, "now timestamp")
        now = batch.select(F.col("recorded_at").alias("now")).union(before).agg(F.max("now").alias("now"))
        versions.write_batch(now, f"{sink}/clock", batch_id)
        sold = completed_sales(batch).filter("customer_id IS NOT NULL").select("customer_id", "recorded_at")
        sold = sold.union(_left_by(spark, f"{sink}/last_sales", batch_id - 1, LAST_SALES))
        # Sales of one UTC day never have a silence between them.
        days = sold.groupBy("customer_id", F.floor(F.unix_micros("recorded_at") / 86_400_000_000).alias("day")).agg(
            F.min("recorded_at").alias("first"), F.max("recorded_at").alias("last_sale_at"))
        following = F.lead("first").over(Window.partitionBy("customer_id").orderBy("day"))
        silences = days.select("customer_id", "last_sale_at", later("last_sale_at").alias("silent_from"),
                               following.alias("returned_at"))
        clock = _left_by(spark, f"{sink}/clock", batch_id, "now timestamp")
        told = F.coalesce(F.col("silent_from") <= before.agg(F.max("now")).scalar(), F.lit(False))
        due = F.coalesce(F.col("returned_at") > F.col("silent_from"),
                         (F.col("silent_from") <= clock.agg(F.max("now")).scalar()) & ~told)
        versions.write_batch(silences.filter(due), f"{sink}/alerts", batch_id)
        versions.write_batch(days.groupBy("customer_id").agg(F.max("last_sale_at").alias("last_sale_at")),
                             f"{sink}/last_sales", batch_id)

    _run(purchases.select("customer_id", "status", "recorded_at"), checkpoint, handle)
    return versions.read_current(purchases.sparkSession, f"{sink}/alerts", T.StructType.fromDDL(ALERTS),
                                 ["customer_id", "last_sale_at"])


# ---- reference SQL (DuckDB dialect): the final result once the input has streamed ----

STREAM_SILENT_CUSTOMERS_SQL = """
WITH sold AS (
  SELECT DISTINCT customer_id, recorded_at AS t FROM purchases WHERE status = 'COMPLETED' AND customer_id IS NOT NULL),
gaps AS (SELECT *, LEAD(t) OVER (PARTITION BY customer_id ORDER BY t) AS next FROM sold)
SELECT customer_id, t, t + INTERVAL 720 HOUR, next FROM gaps
WHERE t + INTERVAL 720 HOUR <= (SELECT MAX(recorded_at) FROM purchases)
  AND (next IS NULL OR next > t + INTERVAL 720 HOUR)"""
