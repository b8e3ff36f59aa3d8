"""Estimates that trade a bounded error for less state: sketches and sampling.

* distinct counts use HyperLogLog++ (``approx_count_distinct``): a few KB of
  state per group however many distinct values it holds;
* quantiles use Spark's mergeable percentile sketch (``percentile_approx``);
* the sampled summary keeps each row independently, by a seeded hash of its place;
* heavy customers are found from exact per-customer counts, which a partial
  aggregate reduces to one row per customer before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import expressions as X
from ledgerline.operators.transactions import completed_transactions

# A row's file and its place there.
FILE_ROW = ("_metadata.file_name", "_metadata.row_index")
# Relative standard deviation asked of the HyperLogLog++ sketch.
DISTINCT_RSD = 0.01
# Accuracy of the percentile sketch: rank error at most 1/accuracy of the rows.
QUANTILE_ACCURACY = 10_000


def approx_daily_distinct_customers(purchases: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per sale day: estimated distinct customers and the exact row count."""
    return (purchases.filter(F.col("sale_date").isNotNull())
            .groupBy("sale_date")
            .agg(F.approx_count_distinct("customer_id", rsd).alias("customers_est"),
                 F.count(F.lit(1)).alias("rows")))


def approx_amount_quantiles_by_tier(txns: DataFrame,
                                    accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per tier of completed transactions: rows and estimated p50, p90, p99 amounts."""
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (completed_transactions(txns).filter(X.is_number("amount"))
            .groupBy(X.amount_tier("amount").alias("tier"))
            .agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
            .select("tier", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def approx_channel_count_by_tier(txns: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Tier summary with an estimated distinct normalised-channel count."""
    return (completed_transactions(txns)
            .groupBy(X.amount_tier("amount").alias("tier"))
            .agg(F.avg(X.risk_score("amount", "channel")).alias("avg_risk"),
                 F.count(F.lit(1)).alias("txn_count"),
                 F.approx_count_distinct(X.normalize_channel("channel"), rsd)
                 .alias("channel_count_est")))


def sampled_tier_summary(txns: DataFrame, fraction: float = 0.1, seed: int = 42,
                         row_id: Sequence[str] = FILE_ROW) -> DataFrame:
    """Per-tier counts and mean risk estimated from a seeded Bernoulli sample.

    A hash of the seed and ``row_id`` decides on each row, so the sample does not
    depend on how the input is split into tasks.  By default a row is known by its
    place in its file; for rows that come from no file, name columns instead.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in row_id]), F.lit(1_000_000))
    sample = completed_transactions(txns).filter(draw < round(fraction * 1_000_000))
    return (sample.groupBy(X.amount_tier("amount").alias("tier"))
            .agg(F.count(F.lit(1)).alias("sampled_rows"),
                 F.avg(X.risk_score("amount", "channel")).alias("avg_risk_est"))
            .select("tier", "sampled_rows",
                    (F.col("sampled_rows") / F.lit(fraction)).alias("txn_count_est"),
                    "avg_risk_est"))


def approx_heavy_customers(txns: DataFrame, share: float = 0.01) -> DataFrame:
    """Customers holding at least ``share`` of all transaction rows, with their counts.

    The total is a scalar subquery that counts rows without reading any column.
    """
    counts = txns.groupBy("customer_id").agg(F.count(F.lit(1)).alias("rows_est"))
    total = txns.agg(F.count(F.lit(1))).scalar()
    return (counts.filter(F.col("customer_id").isNotNull()
                          & (F.col("rows_est") >= F.lit(share) * total)))
