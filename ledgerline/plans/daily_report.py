"""The daily job from the raw feeds to the report of completed sales and transactions."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import sales, transactions
from ledgerline.plans import ingest
from ledgerline.sources import versions


def daily_report(silver_sales: DataFrame, silver_transactions: DataFrame) -> DataFrame:
    """Per day: completed rows and revenue of both kinds, and customers over both together.

    Rows are first reduced to one per day and customer, so customers are counted
    without a distinct over the raw rows.
    """
    def part(rows, status, day, is_sale):
        return rows.filter(F.col("status") == status).select(
            F.col(day).alias("report_day"), "customer_id", "amount", F.lit(is_sale).alias("is_sale"))

    both = part(silver_sales, sales.COMPLETED, "sale_date", True).unionByName(
        part(silver_transactions, transactions.COMPLETED, "transaction_date", False))
    is_sale, amount = F.col("is_sale"), F.col("amount")
    sums = ["sales", "sales_revenue", "transactions", "transaction_revenue"]
    per_customer = both.groupBy("report_day", "customer_id").agg(
        F.count_if(is_sale).alias("sales"),
        F.sum(F.when(is_sale, amount).otherwise(0.0)).alias("sales_revenue"),
        F.count_if(~is_sale).alias("transactions"),
        F.sum(F.when(is_sale, 0.0).otherwise(amount)).alias("transaction_revenue"))
    return per_customer.groupBy("report_day").agg(
        *[F.sum(c).alias(c) for c in sums], F.count("customer_id").alias("customers"))


def run_daily_report(spark: SparkSession, sales_path: str, transactions_path: str,
                     base: str) -> DataFrame:
    """Load both silver tables, set bad rows aside, and publish the report at ``<base>/gold``.

    Every run writes its tables and the validation result to a new folder
    ``<base>/run-<id>`` and then publishes a report over all rows received so far
    in place of the last one.  So late rows correct earlier days, and a run that
    stops leaves the last report as it was.
    """
    run = f"{base}/run-{uuid.uuid4().hex}"
    silver_sales = ingest.run_sales_ingest(
        spark, sales_path, f"{run}/sales", f"{run}/sales_quarantine", f"{run}/validation")
    silver_transactions = ingest.run_transactions_ingest(
        spark, transactions_path, f"{run}/transactions", f"{run}/transactions_quarantine")
    report = daily_report(silver_sales, silver_transactions)
    versions.publish(report, f"{base}/gold")
    return versions.read_published(spark, f"{base}/gold", report.schema)


# ---- reference SQL (DuckDB dialect) ------------------------------------------------

GOLD_DAILY_REPORT_SQL = f"""
WITH rows_of_day AS (
  SELECT sale_date AS day, customer_id, amount AS sale, NULL AS txn
  FROM ({ingest.SILVER_SALES_SQL}) WHERE status = 'COMPLETED'
  UNION ALL
  SELECT transaction_date, customer_id, NULL, amount
  FROM ({ingest.INGEST_TRANSACTIONS_SILVER_SQL}) WHERE status = 'completed')
SELECT day, COUNT(sale), COALESCE(SUM(sale), 0), COUNT(txn), COALESCE(SUM(txn), 0),
  COUNT(DISTINCT customer_id)
FROM rows_of_day GROUP BY day"""
