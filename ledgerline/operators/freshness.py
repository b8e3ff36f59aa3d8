"""Whether data products keep their freshness promises, judged by the log of load runs.

A finished run refreshes the target of its load.  A promise of ``sla_hours`` is
broken while any loaded table of the product was last refreshed longer ago.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_MICROS = 3_600_000_000
# A promise longer than a century cannot be broken; the bound keeps times in range.
LONGEST_SLA_HOURS = 1_000_000


def _hours(start: Column, end: Column) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / HOUR_MICROS


def _as_of(load_runs: DataFrame) -> Column:
    """The latest end of any run: the time at which products are judged."""
    return load_runs.agg(F.max("ended_at")).scalar()


def product_freshness_check(products: DataFrame, load_jobs: DataFrame,
                            load_runs: DataFrame) -> DataFrame:
    """Per product with a promise: its least fresh loaded table, and whether it is fresh enough.

    Runs are reduced to the last one per load before any join.
    """
    last_runs = (load_runs.groupBy(F.col("load_name").alias("name"))
                 .agg(F.max("ended_at").alias("refreshed_at")))
    targets = (load_jobs.join(last_runs, "name", "left")
               .groupBy(F.col("target").alias("table_name"))
               .agg(F.max("refreshed_at").alias("refreshed_at"))
               .withColumn("loaded", F.lit(True)))
    per_product = (products.filter(F.col("sla_hours").isNotNull())
                   .select("name", "owner", "sla_hours",
                           F.explode_outer(F.array_distinct("tables")).alias("table_name"))
                   .join(targets, "table_name", "left")
                   .groupBy("name", "owner", "sla_hours")
                   .agg(F.count("loaded").alias("loaded_tables"),
                        F.count_if(F.col("loaded") & F.col("refreshed_at").isNull())
                        .alias("never_refreshed"),
                        F.min("refreshed_at").alias("oldest_refresh"))
                   .withColumn("age_hours", _hours(F.col("oldest_refresh"), _as_of(load_runs))))
    kept = (F.col("never_refreshed") == 0) & (F.col("age_hours") <= F.col("sla_hours"))
    return per_product.withColumn("promise_met", F.when(F.col("loaded_tables") > 0, kept))


def product_sla_breaches(products: DataFrame, load_jobs: DataFrame,
                         load_runs: DataFrame) -> DataFrame:
    """Every period in which some loaded table of a product was older than promised.

    The gaps between refreshes are found once per table; a product then takes the
    gaps longer than its promise, and gaps that overlap or touch are joined up.
    """
    refreshes = (load_runs.filter(F.col("ended_at").isNotNull())
                 .select(F.col("load_name").alias("name"), "ended_at").distinct()
                 .join(load_jobs.select("name", "target"), "name")
                 .select(F.col("target").alias("table_name"), F.col("ended_at").alias("refreshed_at"))
                 .distinct())
    in_time = Window.partitionBy("table_name").orderBy("refreshed_at")
    gaps = refreshes.withColumn("until", F.lead("refreshed_at").over(in_time))
    turns_stale = F.timestamp_micros(
        F.unix_micros("refreshed_at")
        + F.least("sla_hours", F.lit(LONGEST_SLA_HOURS)) * HOUR_MICROS)
    stale = (products.filter(F.col("sla_hours") > 0)
             .select("name", "owner", "sla_hours",
                     F.explode(F.array_distinct("tables")).alias("table_name"))
             .join(gaps, "table_name")
             .withColumn("start", turns_stale)
             .withColumn("as_of", _as_of(load_runs))
             .filter((F.col("start") < F.col("as_of"))
                     & (F.col("until").isNull() | (F.col("until") > F.col("start")))))
    by_start = Window.partitionBy("name").orderBy("start", F.col("until").asc_nulls_last())
    before = by_start.rowsBetween(Window.unboundedPreceding, -1)
    # An open period lasts to the as-of time, which no later period starts after.
    reached = F.max(F.coalesce("until", "as_of")).over(before)
    begins = reached.isNull() | (F.col("start") > reached)
    breaches = (stale.withColumn("begins", begins.cast("int"))
                .withColumn("breach", F.sum("begins").over(by_start))
                .groupBy("name", "owner", "sla_hours", "breach")
                .agg(F.min("start").alias("breach_start"), F.max("until").alias("last_end"),
                     F.bool_or(F.col("until").isNull()).alias("open"),
                     F.first("as_of").alias("as_of")))
    return breaches.select(
        "name", "owner", "sla_hours", "breach_start",
        F.when(~F.col("open"), F.col("last_end")).alias("breach_end"),
        _hours(F.col("breach_start"), F.when(F.col("open"), F.col("as_of"))
               .otherwise(F.col("last_end"))).alias("breach_hours"))


# ---- reference SQL (DuckDB dialect) ------------------------------------------------

PRODUCT_FRESHNESS_CHECK_SQL = """
WITH targets AS (
  SELECT j.target, MAX(r.ended_at) AS refreshed
  FROM load_jobs j LEFT JOIN load_runs r ON r.load_name = j.name GROUP BY 1),
entries AS (SELECT DISTINCT name, unnest(tables) AS target FROM data_products),
found AS (
  SELECT name, COUNT(*) AS loaded, COUNT(*) - COUNT(refreshed) AS never, MIN(refreshed) AS oldest
  FROM entries JOIN targets USING (target) GROUP BY 1),
aged AS (
  SELECT p.name, owner, sla_hours, COALESCE(loaded, 0) AS loaded, COALESCE(never, 0) AS never,
    oldest, (epoch_us((SELECT MAX(ended_at) FROM load_runs)) - epoch_us(oldest)) / 3.6e9 AS age
  FROM data_products p LEFT JOIN found USING (name) WHERE sla_hours IS NOT NULL)
SELECT *, CASE WHEN loaded > 0 THEN never = 0 AND age <= sla_hours END FROM aged"""

# Counts, at each change, how many tables of the product are stale: a breach runs
# from a rise above zero to the next return to zero.
PRODUCT_SLA_BREACHES_SQL = """
WITH clock AS (SELECT MAX(ended_at) AS now FROM load_runs),
refreshes AS (
  SELECT DISTINCT target, ended_at AS t FROM load_runs JOIN load_jobs ON load_name = name
  WHERE ended_at IS NOT NULL),
gaps AS (SELECT *, LEAD(t) OVER (PARTITION BY target ORDER BY t) AS until FROM refreshes),
stale AS (
  SELECT name, t + to_hours(sla_hours) AS s, until
  FROM (SELECT DISTINCT name, sla_hours, unnest(tables) AS target FROM data_products
        WHERE sla_hours > 0) JOIN gaps USING (target), clock
  WHERE t + to_hours(sla_hours) < now AND (until IS NULL OR until > t + to_hours(sla_hours))),
changes AS (
  SELECT name, moment, SUM(step) AS step, SUM(SUM(step)) OVER (PARTITION BY name ORDER BY moment) AS level
  FROM (SELECT name, s AS moment, 1 AS step FROM stale
        UNION ALL SELECT name, until, -1 FROM stale WHERE until IS NOT NULL)
  GROUP BY name, moment),
edges AS (
  SELECT *, COALESCE(LAG(level) OVER (PARTITION BY name ORDER BY moment), 0) AS was FROM changes),
ends AS (
  SELECT name, moment AS s, was, LEAD(moment) OVER (PARTITION BY name ORDER BY moment) AS e
  FROM edges WHERE (level = 0) <> (was = 0))
SELECT name, owner, sla_hours, s, e, (epoch_us(COALESCE(e, now)) - epoch_us(s)) / 3.6e9
FROM ends JOIN data_products USING (name), clock WHERE was = 0"""
