"""The close of each month's sales, and how far late and corrected rows have moved it since."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.expressions import utc_date
from ledgerline.operators.sales import COMPLETED
from ledgerline.plans import ingest
from ledgerline.sources import versions

# A month closes at midnight UTC after this day of the next month.
CLOSE_DAYS = 5
CLOSED_SALES = T.StructType().add("month", "string").add("sale_id", "long").add("amount", "double")
CLOSED_MONTHS = T.StructType().add("month", "string").add("closed_sales", "long").add("closed_revenue", "double")


def closing_day(close_days: int) -> Column:
    """The day that starts when the month of ``sale_date`` closes."""
    return F.date_add(F.add_months(F.trunc("sale_date", "month"), 1), close_days)


def counted_sales(sales: DataFrame) -> DataFrame:
    """The month, sale_id and amount of the good, completed rows of ``sales``."""
    return (ingest.clean_sales(sales).filter(F.col("status") == COMPLETED)
            .select(F.date_format("sale_date", "yyyy-MM").alias("month"), "sale_id", "amount"))


def sales_at_close(rows: DataFrame, after: Column, upto: Column, close_days: int) -> DataFrame:
    """What counted for the months that close after the day ``after`` and by ``upto``.

    A row holds until the next row of its sale is recorded, so a single pass over
    each sale's rows finds the one that held when its own month closed.
    """
    in_time = Window.partitionBy("sale_id").orderBy("recorded_at")
    closing, replaced = closing_day(close_days), utc_date("replaced_at")
    held = (rows.distinct().withColumn("replaced_at", F.lead("recorded_at").over(in_time))
            .filter((closing > after) & (closing <= upto) & (utc_date("recorded_at") < closing)
                    & (replaced.isNull() | (replaced >= closing))))
    return counted_sales(held.drop("replaced_at"))


def apply_delivery(spark: SparkSession, table: str, delivery: DataFrame, batch_id: int,
                   close_days: int = CLOSE_DAYS) -> DataFrame:
    """Add a delivery of raw sales, close the months now due, and report on all closed months.

    Deliveries come in the order of ``recorded_at`` and with rising numbers; applying
    the last one again, also after a stop, replaces its own batch.  Of earlier
    deliveries only the newest row of each sale is needed.  A month's sales
    and figures at close are written by the delivery that reaches its closing time,
    and by no other.
    """
    sales, closed_sales, closed_months = (f"{table}/{name}" for name in ("sales", "closed_sales", "closed_months"))
    last_day = F.max(utc_date("recorded_at"))

    known = versions.newest(versions.read_versions(spark, sales, delivery.schema)
                            .filter(F.col(versions.BATCH) < batch_id), ["sale_id"], ["recorded_at"])
    before = F.coalesce(known.agg(last_day).scalar(), F.lit("0001-01-01").cast("date"))
    # A known row is the oldest of its sale here; if its month has closed, nothing depends on it.
    still_open = known.select(*delivery.columns).filter(closing_day(close_days) > before)
    due = sales_at_close(still_open.unionByName(delivery), before,
                         F.greatest(before, delivery.agg(last_day).scalar()), close_days)
    versions.write_batch(due, closed_sales, batch_id)
    at_close = versions.read_versions(spark, closed_sales, CLOSED_SALES)
    versions.write_batch(
        at_close.filter(F.col(versions.BATCH) == batch_id).groupBy("month")
        .agg(F.count("*").alias("closed_sales"), F.sum("amount").alias("closed_revenue")), closed_months, batch_id)
    versions.write_batch(versions.newest(delivery, ["sale_id"], ["recorded_at"]), sales, batch_id)

    current = versions.read_current(spark, sales, delivery.schema, ["sale_id"], ["recorded_at"])
    return adjustments(
        counted_sales(current.filter(closing_day(close_days) <= current.agg(last_day).scalar())),
        at_close, versions.read_versions(spark, closed_months, CLOSED_MONTHS))


def adjustments(current: DataFrame, at_close: DataFrame, closed_months: DataFrame) -> DataFrame:
    """Per month: the figures at close, those of ``current``, and the sales that differ between the two."""
    now, then = F.col("now"), F.col("then")
    nothing = F.lit(None).cast("double")
    per_sale = (current.select("month", "sale_id", F.col("amount").alias("now"), nothing.alias("then"))
                .unionByName(at_close.select("month", "sale_id", nothing.alias("now"), F.col("amount").alias("then")))
                .groupBy("month", "sale_id").agg(F.max(now).alias("now"), F.max(then).alias("then")))
    months = per_sale.groupBy("month").agg(
        F.count(now).alias("current_sales"), F.coalesce(F.sum(now), F.lit(0.0)).alias("current_revenue"),
        F.count_if(~now.eqNullSafe(then)).alias("adjusted_sales"))
    return months.join(closed_months, "month", "left").select(
        "month", F.coalesce("closed_sales", F.lit(0).cast("long")).alias("closed_sales"),
        F.coalesce("closed_revenue", F.lit(0.0)).alias("closed_revenue"),
        "current_sales", "current_revenue", "adjusted_sales")


# ---- reference SQL (DuckDB dialect) ------------------------------------------------

MONTH_CLOSE_ADJUSTMENTS_SQL = f"""
WITH months AS (
  SELECT DISTINCT date_trunc('month', sale_date) AS month,
    date_trunc('month', sale_date) + INTERVAL 1 MONTH + INTERVAL {CLOSE_DAYS} DAY AS closing
  FROM purchases WHERE closing <= (SELECT MAX(recorded_at) FROM purchases)),
held AS (
  SELECT month, p.*, ROW_NUMBER() OVER (PARTITION BY month, sale_id ORDER BY recorded_at DESC) AS rn
  FROM months JOIN purchases p ON recorded_at < closing),
at_close AS (
  SELECT month, sale_id, amount FROM held
  WHERE rn = 1 AND date_trunc('month', sale_date) = month AND customer_id IS NOT NULL
    AND amount IS NOT NULL AND upper(trim(status, ' \t\n\x0b\f\r')) = 'COMPLETED'),
today AS (
  SELECT month, sale_id, amount
  FROM ({ingest.SILVER_SALES_SQL}) JOIN months ON date_trunc('month', sale_date) = month
  WHERE status = 'COMPLETED')
SELECT strftime(month, '%Y-%m'), COUNT(c.amount), COALESCE(SUM(c.amount), 0), COUNT(t.amount),
  COALESCE(SUM(t.amount), 0), COUNT(*) FILTER (WHERE c.amount IS DISTINCT FROM t.amount)
FROM at_close c FULL JOIN today t USING (month, sale_id) GROUP BY month"""
