"""Checks of the log of load runs: runs that clash, and runs that read too little.

Rows with one run_id are copies and count once.  A target or load may have a large
share of all runs, so running sums and medians are taken day by day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_MICROS = 86_400_000_000
USUAL_DAYS = 7
LOW_SHARE = 0.5


def _running_sums(moments: DataFrame, *names: str) -> DataFrame:
    """``moments`` (target, day, moment, ...) with, for each column named, its sum over earlier moments.

    Days are summed first, so that no window holds more than a target's day or
    one row for each of its days.
    """
    days = moments.groupBy("target", "day").agg(*(F.sum(name).alias(name) for name in names))
    earlier = Window.partitionBy("target").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("target", "day", *(F.sum(name).over(earlier).alias(f"{name}_by_day") for name in names))
    in_day = Window.partitionBy("target", "day").orderBy("moment").rowsBetween(Window.unboundedPreceding, -1)

    def before(name: str) -> Column:
        return F.coalesce(f"{name}_by_day", F.lit(0)) + F.coalesce(F.sum(name).over(in_day), F.lit(0))

    return moments.join(days, ["target", "day"]).select(
        *moments.columns, *(before(name).alias(f"{name}_before") for name in names))


def load_write_conflicts(load_jobs: DataFrame, load_runs: DataFrame) -> DataFrame:
    """Runs during which another run was loading the same target, with how many and for how long.

    No two runs are joined.  Of the runs that started before one ended, those that
    ended by its start don't clash with it, so two running counts give its number
    of clashes.  A third adds up the time in which two or more runs were under way.
    """
    runs = (load_runs.dropDuplicates(["run_id"]).filter("ended_at > started_at")
            .join(load_jobs.select(F.col("name").alias("load_name"), "target"), "load_name")
            .select("run_id", "load_name", "target", "started_at", "ended_at"))
    ends = runs.select("run_id", "target", F.explode(F.array(
        F.struct(F.unix_micros("started_at").alias("moment"), F.lit(1).alias("started"), F.lit(0).alias("ended")),
        F.struct(F.unix_micros("ended_at").alias("moment"), F.lit(0).alias("started"), F.lit(1).alias("ended"))
    )).alias("end")).select("run_id", "target", "end.*")
    moments = ends.groupBy("target", "moment").agg(
        F.sum("started").alias("started"), F.sum("ended").alias("ended")).withColumn(
        "day", F.floor(F.col("moment") / DAY_MICROS))
    counted = _running_sums(moments, "started", "ended")

    first = counted.groupBy("target", "day").agg(F.min("moment").alias("first"))
    next_day = first.select("target", "day", F.lead("first").over(
        Window.partitionBy("target").orderBy("day")).alias("next_day"))
    under_way = F.col("started_before") + F.col("started") - F.col("ended_before") - F.col("ended")
    until = F.coalesce(F.lead("moment").over(Window.partitionBy("target", "day").orderBy("moment")), "next_day")
    shared = counted.join(next_day, ["target", "day"]).withColumn(
        "shared", F.when(under_way > 1, until - F.col("moment")).otherwise(0)).drop("next_day")
    timeline = _running_sums(shared, "shared").select(
        "target", "moment", "started_before", (F.col("ended_before") + F.col("ended")).alias("ended_by"), "shared_before")

    def at(end: str, name: str) -> Column:
        return F.max(F.when(F.col(end) == 1, F.col(name)))

    clashes = (ends.join(timeline, ["target", "moment"]).groupBy("run_id").agg(
        (at("ended", "started_before") - at("started", "ended_by") - 1).alias("conflicting_runs"),
        ((at("ended", "shared_before") - at("started", "shared_before")) / 1e6).alias("overlap_seconds"))
        .filter("conflicting_runs > 0"))
    return runs.join(clashes, "run_id")


def load_volume_alerts(load_runs: DataFrame, days: int = USUAL_DAYS, share: float = LOW_SHARE) -> DataFrame:
    """Finished runs that read less than ``share`` of what the load usually read in the ``days`` before.

    Usual is the median.  Each run is compared within its own day, to which the
    runs of the days before are copied.
    """
    judged = (load_runs.dropDuplicates(["run_id"]).filter("ended_at IS NOT NULL AND rows_read IS NOT NULL")
              .withColumn("moment", F.unix_micros("started_at"))
              .withColumn("own_day", F.floor(F.col("moment") / DAY_MICROS)))
    copied = judged.withColumn("day", F.explode(F.sequence("own_day", F.col("own_day") + days)))
    earlier = (Window.partitionBy("load_name", "day").orderBy("moment")
               .rangeBetween(-days * DAY_MICROS, -1))
    return (copied.withColumn("usual_rows", F.percentile("rows_read", F.lit(0.5)).over(earlier))
            .withColumn("earlier_runs", F.count("*").over(earlier))
            .filter((F.col("day") == F.col("own_day")) & (F.col("rows_read") < share * F.col("usual_rows")))
            .select("run_id", "load_name", "started_at", "rows_read", "usual_rows", "earlier_runs"))


# ---- reference SQL (DuckDB dialect) ------------------------------------------------

LOAD_WRITE_CONFLICTS_SQL = """
WITH r AS (
  SELECT DISTINCT run_id, load_name, target, started_at, ended_at, epoch_us(started_at) AS s, epoch_us(ended_at) AS e
  FROM load_runs JOIN load_jobs ON name = load_name WHERE ended_at > started_at),
pairs AS (
  SELECT a.run_id, b.run_id AS other, GREATEST(a.s, b.s) AS s, LEAST(a.e, b.e) AS e
  FROM r a JOIN r b ON a.target = b.target AND a.run_id <> b.run_id AND a.s < b.e AND b.s < a.e),
joined AS (
  SELECT *, MAX(e) OVER (PARTITION BY run_id ORDER BY s, other ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM pairs)
SELECT run_id, load_name, target, started_at, ended_at, n, secs FROM r JOIN (
  SELECT run_id, COUNT(*) AS n, SUM(GREATEST(0, e - GREATEST(s, COALESCE(seen, s)))) / 1e6 AS secs
  FROM joined GROUP BY 1) USING (run_id)"""

LOAD_VOLUME_ALERTS_SQL = """
WITH r AS (
  SELECT DISTINCT run_id, load_name, started_at, rows_read FROM load_runs
  WHERE ended_at IS NOT NULL AND rows_read IS NOT NULL)
SELECT a.run_id, a.load_name, a.started_at, a.rows_read, MEDIAN(b.rows_read), COUNT(*)
FROM r a JOIN r b ON a.load_name = b.load_name AND b.started_at < a.started_at
  AND b.started_at >= a.started_at - INTERVAL 168 HOUR
GROUP BY ALL HAVING a.rows_read < 0.5 * MEDIAN(b.rows_read)"""
