"""Bronze-to-silver ingests: current version per key, typed columns, bad rows set aside.

Re-deliveries are resolved with one aggregate per key that keeps the row with
the latest load time (``max`` of a struct led by the load time), after rows are dealt
out by key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.expressions import normalize_channel
from ledgerline.operators.quality import validate_contracts
from ledgerline.session import fresh_path
from ledgerline.sources import versions
from ledgerline.sources.tables import SCHEMAS

# Surrounding whitespace removed from status text: space, tab, newline, vertical
# tab, form feed, carriage return.
_OUTER_SPACE = r"^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def strip_space(c: Column) -> Column:
    return F.regexp_replace(c, _OUTER_SPACE, "")


def latest_per_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order_col``.

    Exact copies collapse; among rows with the same key and load time the
    struct comparison picks one deterministically.
    """
    return versions.newest(df, [key], [order_col])


@dataclass(frozen=True)
class IngestResult:
    """The clean rows and the rejected rows (with their ``reasons``) of one ingest."""

    silver: DataFrame
    quarantine: DataFrame


def _good(flagged: DataFrame) -> DataFrame:
    return flagged.filter(F.size("reasons") == 0).drop("reasons")


def _bad(flagged: DataFrame) -> DataFrame:
    return flagged.filter(F.size("reasons") > 0)


def sale_reasons() -> Column:
    """Every reason a current sale row is rejected, in reporting order."""
    return F.array_compact(F.array(
        F.when(F.col("customer_id").isNull(), F.lit("customer missing")),
        F.when(F.col("amount").isNull(), F.lit("amount missing")),
        F.when(F.col("sale_date").isNull(), F.lit("date missing"))))


def flag_sales(purchases: DataFrame) -> DataFrame:
    """Current sale rows, each with the ``reasons`` it would be quarantined for."""
    return latest_per_key(purchases, "sale_id", "recorded_at").withColumn("reasons", sale_reasons())


def _sales_result(flagged: DataFrame, columns: list[str]) -> IngestResult:
    silver = _good(flagged).withColumn("status", F.upper(strip_space(F.col("status"))))
    return IngestResult(silver.select(*columns), _bad(flagged))


def ingest_sales(purchases: DataFrame) -> IngestResult:
    """Current sale rows with tidy status; rows missing customer, amount or date quarantined."""
    return _sales_result(flag_sales(purchases), purchases.columns)


def clean_sales(current: DataFrame) -> DataFrame:
    """The good ones of rows that already are one per sale, with tidy status."""
    return _sales_result(current.withColumn("reasons", sale_reasons()), current.columns).silver


def parse_iso_date(text: Column, strip: bool = True) -> Column:
    """A real calendar date written ``yyyy-MM-dd``, else NULL.

    With ``strip``, surrounding whitespace is removed first.
    """
    trimmed = strip_space(text) if strip else text
    return F.when(trimmed.rlike(_ISO_DATE), F.try_to_date(trimmed, "yyyy-MM-dd"))


def transaction_reasons() -> Column:
    """Every reason a current transaction row is rejected, in reporting order."""
    amount, date_text = F.col("amount"), F.col("transaction_date")
    return F.array_compact(F.array(
        F.when(amount.isNull(), F.lit("amount missing")),
        F.when(F.isnan(amount), F.lit("amount not a number")),
        F.when(date_text.isNull(), F.lit("date missing")),
        F.when(date_text.isNotNull() & parse_iso_date(date_text).isNull(), F.lit("date invalid"))))


SILVER_TRANSACTION_COLUMNS = ["transaction_id", "customer_id", "amount", "status",
                              "transaction_date", "channel", "channel_norm", "source_system",
                              "ingested_at"]


def flag_transactions(txns: DataFrame) -> DataFrame:
    """Current transaction rows, each with the ``reasons`` it would be quarantined for."""
    return latest_per_key(txns, "transaction_id", "ingested_at").withColumn(
        "reasons", transaction_reasons())


def _typed(rows: DataFrame, date: Column) -> DataFrame:
    """Raw transaction rows in the form of the silver table, dated ``date``."""
    return rows.withColumns({
        "transaction_date": date,
        "status": F.lower(strip_space(F.col("status"))),
        "channel_norm": normalize_channel("channel"),
    }).select(*SILVER_TRANSACTION_COLUMNS)


def _transactions_result(flagged: DataFrame) -> IngestResult:
    return IngestResult(_typed(_good(flagged), parse_iso_date(F.col("transaction_date"))),
                        _bad(flagged))


def ingest_transactions(txns: DataFrame) -> IngestResult:
    """Current transactions, typed and cleaned; bad amounts or dates quarantined."""
    return _transactions_result(flag_transactions(txns))


def quarantine_bad_transactions(txns: DataFrame) -> DataFrame:
    """The rejected current transaction rows, raw, with every reason."""
    return ingest_transactions(txns).quarantine


# ---- jobs that write -------------------------------------------------------------
# Each writes to new folders and fails if one already exists, so a run never
# replaces data it did not write.  The flagged current rows feed two writes, so
# they are written once to the shared folder, where a lost executor cannot take them.

def _written(spark: SparkSession, rows: DataFrame) -> DataFrame:
    path = fresh_path(spark, "flagged")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def run_sales_ingest(spark: SparkSession, source_path: str, silver_path: str,
                     quarantine_path: str, report_path: str) -> DataFrame:
    """Read raw sales with the declared schema, write silver, quarantine and a report.

    The report is one row ``(passed, errors, row_count)``: passed when nothing
    was quarantined, errors the distinct quarantine reasons, row_count the
    number of silver rows.  Returns the written silver table.
    """
    raw = spark.read.schema(SCHEMAS["purchases"]).parquet(source_path)
    result = _sales_result(_written(spark, flag_sales(raw)), raw.columns)
    result.silver.write.parquet(silver_path)
    result.quarantine.write.parquet(quarantine_path)
    silver = spark.read.parquet(silver_path)
    quarantine = spark.read.parquet(quarantine_path)
    tagged = (silver.select(F.lit(None).cast("string").alias("reason"),
                            F.lit(1).alias("is_silver"))
              .unionByName(quarantine.select(F.explode("reasons").alias("reason"),
                                             F.lit(0).alias("is_silver"))))
    report = (tagged.agg(F.coalesce(F.sum("is_silver"), F.lit(0)).cast("long").alias("row_count"),
                         F.array_sort(F.collect_set("reason")).alias("errors"))
              .select((F.size("errors") == 0).alias("passed"), "errors", "row_count"))
    report.write.parquet(report_path)
    return silver


def run_transactions_ingest(spark: SparkSession, source_path: str, silver_path: str,
                            quarantine_path: str) -> DataFrame:
    """Read the raw feed with the declared schema; write silver (by date) and quarantine.

    The silver write is rebalanced on the date so adaptive execution splits a
    heavy day across several files instead of one task.
    """
    raw = spark.read.schema(SCHEMAS["txns"]).parquet(source_path)
    result = _transactions_result(_written(spark, flag_transactions(raw)))
    _write_by_date(result.silver, silver_path)
    result.quarantine.write.parquet(quarantine_path)
    return spark.read.schema(result.silver.schema).parquet(silver_path).select(
        *SILVER_TRANSACTION_COLUMNS)


def _write_by_date(silver: DataFrame, path: str, mode: str = "errorifexists") -> None:
    (silver.hint("rebalance", "transaction_date")
     .write.mode(mode).partitionBy("transaction_date").parquet(path))


def repaired_date(text: Column) -> Column:
    """A real calendar date written ``yyyy/MM/dd`` or ``dd-MM-yyyy``, else NULL."""
    trimmed = strip_space(text)
    return (F.when(trimmed.rlike(r"^[0-9]{4}/[0-9]{2}/[0-9]{2}$"),
                   F.try_to_date(trimmed, "yyyy/MM/dd"))
            .when(trimmed.rlike(r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$"),
                  F.try_to_date(trimmed, "dd-MM-yyyy")))


def silver_rows_of(silver: DataFrame, few: DataFrame) -> DataFrame:
    """Silver rows whose transaction is among ``few``; only the ids of those are held in memory."""
    return silver.join(few.select("transaction_id").hint("shuffle_hash"), "transaction_id", "left_semi")


def replay_quarantined(spark: SparkSession, silver_path: str, quarantine_table: str,
                       quarantine_schema: T.StructType) -> None:
    """Load quarantined transactions whose date can be repaired; keep the others waiting.

    Repaired rows are appended to silver unless their id is there already, then
    the remaining rows are published as the quarantine.  A stop between or within
    the two steps is mended by running again.
    """
    waiting = versions.read_versions(spark, quarantine_table, quarantine_schema).withColumn(
        "repaired", F.when((F.size("reasons") == 1) & (F.col("reasons")[0] == "date invalid"),
                           repaired_date(F.col("transaction_date"))))
    upto = waiting.agg(F.max(versions.BATCH)).first()[0]
    if upto is None:
        return
    repaired = _typed(waiting.filter(F.col("repaired").isNotNull()), F.col("repaired"))
    silver = spark.read.schema(repaired.schema).parquet(silver_path)
    loaded = silver_rows_of(silver.select("transaction_id"), repaired)
    _write_by_date(repaired.join(loaded, "transaction_id", "left_anti")
                   .select(*SILVER_TRANSACTION_COLUMNS), silver_path, mode="append")
    versions.publish(waiting.filter(F.col("repaired").isNull()).drop("repaired"),
                     quarantine_table, upto)


def run_replay(spark: SparkSession, source_path: str, base: str) -> DataFrame:
    """Ingest the raw feed, replay its quarantine, and return the transactions that this saved."""
    silver_path, quarantine = f"{base}/silver", f"{base}/quarantine"
    first = f"{quarantine}/{versions.BATCH}=0"
    silver = run_transactions_ingest(spark, source_path, silver_path, first)
    rejected = spark.read.parquet(first)
    replay_quarantined(spark, silver_path, quarantine, rejected.schema)
    return silver_rows_of(spark.read.schema(silver.schema).parquet(silver_path), rejected).select(
        *SILVER_TRANSACTION_COLUMNS)


def run_contract_validation(spark: SparkSession, source_path: str, valid_path: str,
                            quarantine_path: str) -> DataFrame:
    """Validate submitted contracts; write valid ones and, apart, invalid ones with errors."""
    checked = validate_contracts(spark.read.schema(SCHEMAS["data_contracts"]).parquet(source_path))
    checked = checked.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        checked.filter("valid").write.parquet(valid_path)
        checked.filter(~F.col("valid")).write.parquet(quarantine_path)
    finally:
        checked.unpersist()
    return spark.read.parquet(valid_path).unionByName(spark.read.parquet(quarantine_path))


# ---- reference SQL (DuckDB dialect) ------------------------------------------------

_STRIP = "'^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$'"

CURRENT_SALES_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY sale_id ORDER BY recorded_at DESC) AS rn
  FROM purchases)
WHERE rn = 1"""

SILVER_SALES_SQL = f"""
SELECT sale_id, customer_id, amount, sale_date,
  upper(regexp_replace(status, {_STRIP}, '', 'g')) AS status, recorded_at
FROM ({CURRENT_SALES_SQL})
WHERE customer_id IS NOT NULL AND amount IS NOT NULL AND sale_date IS NOT NULL"""

INGEST_SALES_SILVER_SQL = SILVER_SALES_SQL

_CURRENT_TXNS = f"""
SELECT * EXCLUDE (rn), regexp_replace(transaction_date, {_STRIP}, '', 'g') AS date_text FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) AS rn
  FROM txns)
WHERE rn = 1"""

_REAL_DATE = ("(regexp_matches(date_text, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') "
              "AND TRY_STRPTIME(date_text, '%Y-%m-%d') IS NOT NULL)")

INGEST_TRANSACTIONS_SILVER_SQL = f"""
SELECT transaction_id, customer_id, amount,
  lower(regexp_replace(status, {_STRIP}, '', 'g')) AS status,
  CAST(TRY_STRPTIME(date_text, '%Y-%m-%d') AS DATE) AS transaction_date, channel,
  upper(regexp_replace(trim(channel), '[^a-zA-Z]', '', 'g')) AS channel_norm,
  source_system, ingested_at
FROM ({_CURRENT_TXNS})
WHERE amount IS NOT NULL AND NOT isnan(amount) AND transaction_date IS NOT NULL AND {_REAL_DATE}"""

QUARANTINE_BAD_TRANSACTIONS_SQL = f"""
SELECT * EXCLUDE (reasons), reasons FROM (
  SELECT transaction_id, customer_id, amount, status, transaction_date, channel, source_system,
    ingested_at,
    list_filter([
      CASE WHEN amount IS NULL THEN 'amount missing' END,
      CASE WHEN isnan(amount) THEN 'amount not a number' END,
      CASE WHEN transaction_date IS NULL THEN 'date missing' END,
      CASE WHEN transaction_date IS NOT NULL AND NOT {_REAL_DATE} THEN 'date invalid' END],
      lambda x: x IS NOT NULL) AS reasons
  FROM ({_CURRENT_TXNS}))
WHERE len(reasons) > 0"""

CLEAN_TIER_SUMMARY_SQL = f"""
SELECT CASE WHEN amount > 3000 THEN 'premium' WHEN amount > 1000 THEN 'standard'
            ELSE 'basic' END AS tier,
  AVG(CASE WHEN amount > 3000 AND channel = 'online' THEN 0.9::DOUBLE
           WHEN amount > 1000 THEN 0.5::DOUBLE ELSE 0.1::DOUBLE END) AS avg_risk,
  COUNT(*) AS txn_count, COUNT(DISTINCT channel_norm) AS channel_count
FROM ({INGEST_TRANSACTIONS_SILVER_SQL})
WHERE status = 'completed' GROUP BY 1"""

CHANNEL_DAILY_REVENUE_CHANGE_SQL = f"""
WITH daily AS (
  SELECT channel_norm, transaction_date, SUM(amount) AS revenue, COUNT(*) AS rows
  FROM ({INGEST_TRANSACTIONS_SILVER_SQL}) WHERE status = 'completed' GROUP BY 1, 2),
paired AS (
  SELECT *, LAG(transaction_date) OVER w AS prev_date, LAG(revenue) OVER w AS prev_revenue
  FROM daily WINDOW w AS (PARTITION BY channel_norm ORDER BY transaction_date))
SELECT channel_norm, transaction_date, revenue, rows, prev_date, prev_revenue,
  CAST(ROUND(CAST(CAST((revenue - prev_revenue) / NULLIF(prev_revenue, 0) * 100 AS VARCHAR)
                  AS DECIMAL(38, 18)), 2) AS DOUBLE) AS pct_change
FROM paired"""

# Of the formats that can be repaired, strptime also takes unpadded parts; the
# patterns leave only padded ones.
REPLAY_QUARANTINED_SQL = f"""
SELECT transaction_id, customer_id, amount,
  lower(regexp_replace(status, {_STRIP}, '', 'g')),
  COALESCE(try_strptime(CASE WHEN date_text SIMILAR TO '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}' THEN date_text END, '%Y/%m/%d'),
           try_strptime(CASE WHEN date_text SIMILAR TO '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}' THEN date_text END, '%d-%m-%Y'))::DATE AS fixed,
  channel, upper(regexp_replace(trim(channel), '[^a-zA-Z]', '', 'g')), source_system, ingested_at
FROM ({_CURRENT_TXNS}) WHERE NOT isnan(amount) AND fixed IS NOT NULL"""

SALE_CHANNEL_ATTRIBUTION_SQL = f"""
WITH s AS (SELECT * FROM ({INGEST_SALES_SILVER_SQL}) WHERE status = 'COMPLETED'),
t AS (SELECT * FROM ({INGEST_TRANSACTIONS_SILVER_SQL}) WHERE status = 'completed'),
paired AS (
  SELECT sale_id, transaction_id, transaction_date, channel_norm,
    ROW_NUMBER() OVER (PARTITION BY sale_id ORDER BY transaction_date DESC, ingested_at DESC, transaction_id DESC) AS rn
  FROM s JOIN t ON s.customer_id = t.customer_id AND transaction_date < sale_date)
SELECT sale_id, customer_id, sale_date, amount, transaction_id, transaction_date, channel_norm,
  sale_date - transaction_date
FROM s LEFT JOIN (FROM paired WHERE rn = 1) USING (sale_id)"""

# The eight totals one by one, so that this doesn't rest on the same grouping feature.
TRANSACTION_REVENUE_TOTALS_SQL = f"""
WITH t AS (
  SELECT strftime(transaction_date, '%Y-%m') AS month, channel_norm, amount, customer_id,
    CASE WHEN amount > 3000 THEN 'premium' WHEN amount > 1000 THEN 'standard' ELSE 'basic' END AS tier
  FROM ({INGEST_TRANSACTIONS_SILVER_SQL}) WHERE status = 'completed'),
flags AS (SELECT * FROM (VALUES (true), (false)) a(m), (VALUES (true), (false)) b(c), (VALUES (true), (false)) d(r))
SELECT CASE WHEN NOT m THEN month END, CASE WHEN NOT c THEN channel_norm END, CASE WHEN NOT r THEN tier END,
  m, c, r, COUNT(*), SUM(amount), COUNT(DISTINCT customer_id)
FROM t, flags GROUP BY 1, 2, 3, m, c, r"""
