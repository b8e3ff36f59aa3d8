"""Who is active when: rolling customer counts, sale attribution, funnels and sessions.

A customer or user may hold a large share of all rows.  Windows over one of them
therefore see at most one row per day or half hour, and joins find the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.sales import completed_sales

ACTIVE_DAYS = 28
FUNNEL_DAYS = 7
SESSION_GAP_MINUTES = 30


def rolling_active_customers(purchases: DataFrame, days: int = ACTIVE_DAYS) -> DataFrame:
    """For every day, the customers with a completed sale in the last ``days`` days, and the changes.

    A sale makes its customer active for ``days`` days.  Each sale day that follows
    a longer pause starts such a period, and each one before a longer pause ends
    it, so the daily count is a running sum of changes.
    """
    sale_days = (completed_sales(purchases).filter("customer_id IS NOT NULL AND sale_date IS NOT NULL")
                 .select("customer_id", F.col("sale_date").alias("day")).distinct())
    by_day = Window.partitionBy("customer_id").orderBy("day")
    near = sale_days.select("day", F.date_diff("day", F.lag("day").over(by_day)).alias("before"),
                            F.date_diff(F.lead("day").over(by_day), "day").alias("after"))
    changes = near.select(F.explode(F.array(
        F.struct("day", F.when(F.coalesce(F.col("before") > days, F.lit(True)), 1).otherwise(0).alias("came"),
                 F.lit(0).alias("went")),
        F.struct(F.date_add("day", days).alias("day"), F.lit(0).alias("came"),
                 F.when(F.coalesce(F.col("after") > days, F.lit(True)), 1).otherwise(0).alias("went"))
    )).alias("change")).select("change.*").groupBy("day").agg(
        F.sum("came").alias("became_active"), F.sum("went").alias("lapsed"))
    calendar = sale_days.agg(F.min("day").alias("first"), F.max("day").alias("last")).filter("first IS NOT NULL").select(
        F.explode(F.sequence("first", "last")).alias("day"))
    # One row per calendar day, so a single ordered window is small.
    counted = calendar.join(changes, "day", "left").fillna(0, ["became_active", "lapsed"])
    active = F.sum(F.col("became_active") - F.col("lapsed")).over(Window.orderBy("day"))
    return counted.select("day", active.alias("active_customers"), "became_active", "lapsed")


def sale_channel_attribution(sales: DataFrame, transactions: DataFrame) -> DataFrame:
    """Every completed sale with the customer's last completed transaction before its day.

    ``sales`` and ``transactions`` are the silver tables.  Only the last transaction
    of a customer and day can be the one, so the search runs over customer-days;
    its result then goes to all sales of the day.
    """
    credited = ["transaction_id", "transaction_date", "channel_norm"]
    sales = sales.filter("status = 'COMPLETED'").select("sale_id", "customer_id", "sale_date", "amount")
    last_of_day = (transactions.filter("status = 'completed' AND customer_id IS NOT NULL")
                   .groupBy("customer_id", F.col("transaction_date").alias("day"))
                   .agg(F.max(F.struct("ingested_at", *credited)).alias("last")))
    days = (sales.select("customer_id", F.col("sale_date").alias("day")).distinct()
            .join(last_of_day, ["customer_id", "day"], "full"))
    before = Window.partitionBy("customer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    found = days.select("customer_id", F.col("day").alias("sale_date"),
                        F.last("last", ignorenulls=True).over(before).alias("last"))
    return sales.join(found, ["customer_id", "sale_date"], "left").select(
        "sale_id", "customer_id", "sale_date", "amount", *(F.col(f"last.{name}") for name in credited),
        F.date_diff("sale_date", "last.transaction_date").alias("days_since"))


def signup_purchase_funnel(events: DataFrame, days: int = FUNNEL_DAYS) -> DataFrame:
    """Per signup day, how many users went on to view, then click, then purchase within ``days`` days.

    A user's first signup counts.  Taking the first event of each step after the
    step before reaches as far as any other choice would.
    """
    events = events.filter("ts IS NOT NULL AND user_id IS NOT NULL").select("user_id", "event_type", "ts")
    users = events.filter("event_type = 'signup'").groupBy("user_id").agg(F.min("ts").alias("signup"))
    steps = ["signup", "view", "click", "purchase"]
    for before, step in zip(steps, steps[1:]):
        in_time = (F.col("ts") > F.col(before)) & (F.col("ts") <= F.col("signup") + F.make_dt_interval(F.lit(days)))
        reached = (events.filter(F.col("event_type") == step).join(users, "user_id").filter(in_time)
                   .groupBy("user_id").agg(F.min("ts").alias(step)))
        users = users.join(reached, "user_id", "left")
    return (users.groupBy(F.to_date("signup").alias("signup_day"))
            .agg(F.count("signup").alias("signed_up"), F.count("view").alias("viewed"),
                 F.count("click").alias("clicked"), F.count("purchase").alias("purchased"))
            .withColumn("purchase_share", F.col("purchased") / F.col("signed_up")))


def event_sessions(events: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """``events`` (user_id, ts and others) with the start and end of the session each belongs to.

    Events of a user less than ``gap_minutes`` apart share a session.  So do all
    events within one time slot of that length, and only slots are put in order.
    """
    gap = gap_minutes * 60_000_000
    micros = F.unix_micros(F.col("ts").cast("timestamp"))
    events = events.withColumn("__slot", F.floor(micros / gap))
    slots = events.groupBy("user_id", "__slot").agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    in_order = Window.partitionBy("user_id").orderBy("__slot")
    pause = (F.unix_micros(F.col("first").cast("timestamp"))
             - F.unix_micros(F.lag("last").over(in_order).cast("timestamp")))
    numbered = (slots.withColumn("starts", F.coalesce(pause >= gap, F.lit(True)).cast("int"))
                .withColumn("session", F.sum("starts").over(in_order)))
    session = Window.partitionBy("user_id", "session")
    bounds = numbered.select("user_id", "__slot", F.min("first").over(session).alias("session_start"),
                             F.max("last").over(session).alias("session_end"))
    return events.join(bounds, ["user_id", "__slot"]).drop("__slot")


def summarise_sessions(sessions: DataFrame) -> DataFrame:
    """One row per session of :func:`event_sessions`: distinct events, and those with a purchase."""
    keys = ["user_id", "session_start", "session_end"]
    return (sessions.groupBy(*keys, "event_id").agg(F.bool_or(F.coalesce(
        F.col("event_type") == "purchase", F.lit(False))).alias("bought"))
        .groupBy(*keys).agg(F.count("event_id").alias("events"),
                            F.count_if(F.col("bought") & F.isnotnull("event_id")).alias("purchases")))


# ---- reference SQL (DuckDB dialect) ------------------------------------------------

ROLLING_ACTIVE_CUSTOMERS_SQL = """
WITH sold AS (
  SELECT DISTINCT customer_id, sale_date AS d FROM purchases
  WHERE status = 'COMPLETED' AND customer_id IS NOT NULL AND sale_date IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(MIN(d), MAX(d), INTERVAL 1 DAY)) AS DATE) AS day FROM sold),
active AS (SELECT DISTINCT day, customer_id FROM days JOIN sold ON d BETWEEN day - 27 AND day),
counted AS (
  SELECT day, COUNT(a.customer_id) AS n, COUNT(*) FILTER (WHERE b.customer_id IS NULL) AS came
  FROM active a LEFT JOIN (SELECT day + 1 AS day, customer_id FROM active) b USING (day, customer_id)
  GROUP BY 1)
SELECT day, COALESCE(n, 0), COALESCE(came, 0),
  COALESCE(LAG(n) OVER (ORDER BY day), 0) + COALESCE(came, 0) - COALESCE(n, 0)
FROM days LEFT JOIN counted USING (day)"""

SIGNUP_PURCHASE_FUNNEL_SQL = """
WITH e AS (SELECT user_id, ts, event_type AS t FROM events WHERE ts IS NOT NULL AND user_id IS NOT NULL),
s AS (SELECT user_id, MIN(ts) AS s0 FROM e WHERE t = 'signup' GROUP BY 1),
f AS (SELECT e.*, s0 FROM e JOIN s USING (user_id) WHERE ts > s0 AND ts <= s0 + INTERVAL 168 HOUR),
reached AS (
  SELECT user_id, s0,
    EXISTS (FROM f v WHERE v.user_id = s.user_id AND v.t = 'view') AS viewed,
    EXISTS (FROM f v JOIN f c USING (user_id) WHERE v.user_id = s.user_id AND v.t = 'view'
            AND c.t = 'click' AND c.ts > v.ts) AS clicked,
    EXISTS (FROM f v JOIN f c USING (user_id) JOIN f p USING (user_id) WHERE v.user_id = s.user_id
            AND v.t = 'view' AND c.t = 'click' AND c.ts > v.ts AND p.t = 'purchase' AND p.ts > c.ts) AS purchased
  FROM s)
SELECT CAST(s0 AS DATE), COUNT(*), COUNT(*) FILTER (WHERE viewed), COUNT(*) FILTER (WHERE clicked),
  COUNT(*) FILTER (WHERE purchased), COUNT(*) FILTER (WHERE purchased) / COUNT(*)
FROM reached GROUP BY 1"""

USER_SESSIONS_SQL = """
WITH e AS (SELECT DISTINCT user_id, ts, event_id, event_type FROM events WHERE ts IS NOT NULL AND user_id IS NOT NULL),
marked AS (
  SELECT *, CASE WHEN ts - LAG(ts) OVER w < INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS new
  FROM e WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id, event_type)),
numbered AS (SELECT *, SUM(new) OVER (PARTITION BY user_id ORDER BY ts, event_id, event_type) AS n FROM marked)
SELECT user_id, MIN(ts), MAX(ts), COUNT(DISTINCT event_id),
  COUNT(DISTINCT event_id) FILTER (WHERE event_type = 'purchase')
FROM numbered GROUP BY user_id, n"""
