"""Seeded generators of sales and transaction tables, for load tests and demos.

Every field is a pure function of (seed, row id, field name) through a 64-bit
hash, so the output is the same whatever the partitioning or the number of
executors, and rows are produced in parallel from ``spark.range``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Value domains of generated transactions.
STATUSES = ["completed", "pending", "failed"]
CHANNELS = ["retail", "wholesale", "online", "partner"]
# Generated sales statuses: three of five draws are completed.
SALE_STATUSES = ["COMPLETED", "COMPLETED", "COMPLETED", "PENDING", "FAILED"]


def draw(seed: int, row: Column, field: str, low: int, high: int) -> Column:
    """A whole number in ``[low, high]`` fixed by seed, row and field name."""
    h = F.xxhash64(F.lit(seed), row, F.lit(field))
    return (F.pmod(h, F.lit(high - low + 1)) + F.lit(low)).cast("long")


def pick(seed: int, row: Column, field: str, values: list[str]) -> Column:
    """One of ``values``, fixed by seed, row and field name."""
    return F.element_at(F.array(*[F.lit(v) for v in values]),
                        draw(seed, row, field, 1, len(values)).cast("int"))


def date_text(year: Column | int, month: Column, day: Column) -> Column:
    """A zero-padded ``yyyy-MM-dd`` text for the given parts."""
    y = F.lit(year) if isinstance(year, int) else year
    return F.date_format(F.make_date(y, month.cast("int"), day.cast("int")), "yyyy-MM-dd")


def generate_transactions(spark: SparkSession, n: int = 2_000_000, seed: int = 42,
                          num_partitions: int | None = None) -> DataFrame:
    """``n`` transactions with independent uniform fields.

    Customers 1-1000, whole amounts 1-5000, a status, a 2026 date with day
    1-28 as text, and a channel.
    """
    rows = spark.range(0, n, numPartitions=num_partitions) if num_partitions \
        else spark.range(0, n)
    i = F.col("id")
    return rows.select(
        i.alias("transaction_id"),
        draw(seed, i, "customer_id", 1, 1000).alias("customer_id"),
        draw(seed, i, "amount", 1, 5000).cast("double").alias("amount"),
        pick(seed, i, "status", STATUSES).alias("status"),
        date_text(2026, draw(seed, i, "month", 1, 12), draw(seed, i, "day", 1, 28))
        .alias("transaction_date"),
        pick(seed, i, "channel", CHANNELS).alias("channel"),
    )


def generate_sales(spark: SparkSession, days: int = 30, customers: int = 9,
                   start: dt.date = dt.date(2026, 1, 1), seed: int = 42) -> DataFrame:
    """Each day, 2 to 5 distinct customers buy once; amounts 10-500; status 60/20/20.

    Rows start as every (day, customer) pair; a seeded hash orders the
    customers of each day and the first k are kept, k drawn per day.  The
    window per day holds ``customers`` rows, so its size is fixed.
    """
    pairs = spark.range(0, days * customers).select(
        (F.col("id") / customers).cast("long").alias("day"),
        (F.col("id") % customers + 1).alias("customer_id"))
    day, cust = F.col("day"), F.col("customer_id")
    order = Window.partitionBy("day").orderBy(
        F.xxhash64(F.lit(seed), day, cust, F.lit("order")), "customer_id")
    buyers_today = F.least(draw(seed, day, "buyers", 2, 5), F.lit(customers))
    chosen = pairs.withColumn("pos", F.row_number().over(order)).filter(F.col("pos") <= buyers_today)
    pair_key = day * customers + cust
    return chosen.select(
        "customer_id",
        draw(seed, pair_key, "amount", 10, 500).cast("double").alias("amount"),
        F.date_add(F.lit(start), day.cast("int")).alias("sale_date"),
        pick(seed, pair_key, "status", SALE_STATUSES).alias("status"),
    )
