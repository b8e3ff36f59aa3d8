"""Runnable jobs: each reads the raw tables it needs from ``data_dir`` and returns
its result as a lazy DataFrame.

A job is the operator of the same name applied to freshly read tables with the
default parameters.  Jobs that also write tables (loads, ingests, streams) put
them in a new folder under the session's ``spark.checkpoint.dir``.  Jobs that can
resume take a ``work_dir``: runs with the same one continue where the last stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import (
    activity, approx, catalog, freshness, load_runs, quality, sales, staff, transactions)
from ledgerline.plans import daily_report, history, ingest, loads, month_close, staff_report
from ledgerline.session import fresh_path
from ledgerline.sources import tables
from ledgerline.sources.tables import read_stream, read_table, table_path
from ledgerline.streaming import carried, feeds


def _work_path(spark: SparkSession, name: str, work_dir: str | None) -> str:
    """The job's folder in ``work_dir``, where a later run resumes; a new one if none is given."""
    return f"{work_dir.rstrip('/')}/{name}" if work_dir else fresh_path(spark, name)


def _purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "purchases")


def _vips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vip_list")


# ---- sales ---------------------------------------------------------------

def top_days_with_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's 5 best completed days, with the previous completed day's total and the
    percent change."""
    return sales.top_days_with_change(_purchases(spark, data_dir))


def customer_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every completed sale with the customer's cumulative spend in date, then sale-id, order."""
    return sales.customer_running_total(_purchases(spark, data_dir))


def customer_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers by completed spend: row number, rank with gaps, dense rank."""
    return sales.customer_ranking(_purchases(spark, data_dir))


def active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with more than 3 completed sales and a rounded mean above 100, highest mean
    first."""
    return sales.active_customers(_purchases(spark, data_dir))


def vip_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per customer on / not on the VIP list, all statuses."""
    return sales.vip_activity(_purchases(spark, data_dir), _vips(spark, data_dir))


def non_vip_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per customer on / not on the VIP list, all statuses."""
    return sales.non_vip_activity(_purchases(spark, data_dir), _vips(spark, data_dir))


def vips_without_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed VIPs with no sales, with how often and since when they are listed."""
    return sales.vips_without_sales(_purchases(spark, data_dir), _vips(spark, data_dir))


def customer_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed spend and sales per customer and day."""
    return sales.customer_daily_totals(_purchases(spark, data_dir))


def day_over_day_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer-day against the previous / next completed day."""
    return sales.day_over_day_change(_purchases(spark, data_dir))


def next_active_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer-day against the previous / next completed day."""
    return sales.next_active_day(_purchases(spark, data_dir))


def customer_activity_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive days with completed sales."""
    return sales.customer_activity_streaks(_purchases(spark, data_dir))


def customer_spend_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile row per customer: span, spend, failures, VIP flag."""
    return sales.customer_spend_profile(_purchases(spark, data_dir), _vips(spark, data_dir))


def monthly_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, amount and distinct customers per month and raw status."""
    return sales.monthly_status_summary(_purchases(spark, data_dir))


def vip_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """VIP against non-VIP activity."""
    return sales.vip_segment_summary(_purchases(spark, data_dir), _vips(spark, data_dir))


def failed_share_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each customer's sales that failed."""
    return sales.failed_share_by_customer(_purchases(spark, data_dir))


def late_sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales recorded more than two days late, and the longest delay, per month."""
    return sales.late_sales_by_month(_purchases(spark, data_dir))


def dedupe_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw sales without exact repeats."""
    return sales.dedupe_purchases(_purchases(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 20 raw sales by id."""
    return tables.preview_rows(_purchases(spark, data_dir))


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of every input table."""
    return tables.row_counts({name: read_table(spark, data_dir, name)
                              for name in tables.RAW_TABLES})


# ---- transactions ----------------------------------------------------------

def _txns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "txns")


def enrich_native(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed transactions with tier, risk score, normalised channel and row key, computed
    by built-in columns, row UDFs or pandas UDFs (each keeps its own NULL, NaN and Unicode
    behaviour)."""
    return transactions.enrich_native(_txns(spark, data_dir))


def flag_and_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows flagged above 1500, kept when the trimmed, upper-cased status is COMPLETED."""
    return transactions.flag_and_clean(_txns(spark, data_dir))


def enrich_udf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed transactions with tier, risk score, normalised channel and row key, computed
    by built-in columns, row UDFs or pandas UDFs (each keeps its own NULL, NaN and Unicode
    behaviour)."""
    return transactions.enrich_udf(_txns(spark, data_dir))


def enrich_pandas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed transactions with tier, risk score, normalised channel and row key, computed
    by built-in columns, row UDFs or pandas UDFs (each keeps its own NULL, NaN and Unicode
    behaviour)."""
    return transactions.enrich_pandas(_txns(spark, data_dir))


def tier_summary_native(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean risk, rows and distinct channels per tier for each backend."""
    return transactions.tier_summary_native(_txns(spark, data_dir))


def tier_summary_udf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean risk, rows and distinct channels per tier for each backend."""
    return transactions.tier_summary_udf(_txns(spark, data_dir))


def tier_summary_pandas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean risk, rows and distinct channels per tier for each backend."""
    return transactions.tier_summary_pandas(_txns(spark, data_dir))


def backend_agreement_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every combination of differing backend outputs, with how many rows give it."""
    return transactions.backend_agreement_check(_txns(spark, data_dir))


def channel_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw channel spelling with counts and its normalised form."""
    return transactions.channel_value_profile(_txns(spark, data_dir))


def high_revenue_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of high-revenue rows per normalised channel."""
    return transactions.high_revenue_by_channel(_txns(spark, data_dir))


def channel_tier_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and revenue per normalised channel and tier."""
    return transactions.channel_tier_matrix(_txns(spark, data_dir))


def risk_exposure_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed rows, high-risk rows and risk-weighted amount per customer."""
    return transactions.risk_exposure_by_customer(_txns(spark, data_dir))


def global_amount_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every completed transaction ranked by amount over the whole feed."""
    return transactions.global_amount_rank(_txns(spark, data_dir))


def top_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 largest completed transactions / each customer's 3 largest."""
    return transactions.top_transactions(_txns(spark, data_dir))


def top_transactions_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 largest completed transactions / each customer's 3 largest."""
    return transactions.top_transactions_per_customer(_txns(spark, data_dir))


def duplicate_id_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids delivered more than once, with rows, versions and status changes."""
    return transactions.duplicate_id_report(_txns(spark, data_dir))


# ---- catalog, quality and staff ---------------------------------------------------

def _products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "data_products")


def _loads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "load_jobs")


def critical_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products whose freshness promise is set and at most 4 hours."""
    return catalog.critical_products(_products(spark, data_dir))


def resolve_load_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads with default schedule and tags and the catalog-qualified target."""
    return catalog.resolve_load_jobs(_loads(spark, data_dir))


def product_table_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product table, the loads that write it."""
    return catalog.product_table_lineage(_products(spark, data_dir), _loads(spark, data_dir))


def orphan_load_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load targets no product lists."""
    return catalog.orphan_load_targets(_products(spark, data_dir), _loads(spark, data_dir))


def owner_sla_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per owner: products, critical products, tightest promise, table entries."""
    return catalog.owner_sla_summary(_products(spark, data_dir))


def critical_products_without_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Critical products listing silver or gold tables that no load writes."""
    return catalog.critical_products_without_loads(_products(spark, data_dir),
                                                   _loads(spark, data_dir))


def contract_status_by_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid and invalid contracts per owner and the most common error."""
    return quality.contract_status_by_owner(read_table(spark, data_dir, "data_contracts"))


def _checked_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    # Reads are lazy: only the tables some rule names are ever scanned.
    return {name: read_table(spark, data_dir, name) for name in tables.RAW_TABLES}


def quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every quality rule's value and verdict / one verdict per checked table."""
    return quality.quality_checks(_checked_tables(spark, data_dir),
                                  read_table(spark, data_dir, "quality_rules"))


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every quality rule's value and verdict / one verdict per checked table."""
    return quality.validation_summary(_checked_tables(spark, data_dir),
                                      read_table(spark, data_dir, "quality_rules"))


def staff_seniority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engineers banded by managed loads / totals per domain."""
    return staff.staff_seniority(read_table(spark, data_dir, "engineers"))


def domain_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engineers banded by managed loads / totals per domain."""
    return staff.domain_summary(read_table(spark, data_dir, "engineers"))


# ---- loads and ingests (these write under spark.checkpoint.dir) --------------------

def ingest_sales_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current version per sale with tidy status; rows missing customer, amount or date
    quarantined; a validation report."""
    base = fresh_path(spark, "ingest_sales_silver")
    return ingest.run_sales_ingest(spark, table_path(data_dir, "purchases"), f"{base}/silver",
                                   f"{base}/quarantine", f"{base}/report")


def ingest_transactions_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current version per transaction, typed date, cleaned status and channel, written
    partitioned by date; bad rows quarantined."""
    base = fresh_path(spark, "ingest_transactions_silver")
    return ingest.run_transactions_ingest(spark, table_path(data_dir, "txns"),
                                          f"{base}/silver", f"{base}/quarantine")


def quarantine_bad_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rejected current transactions with every reason."""
    return ingest.quarantine_bad_transactions(_txns(spark, data_dir))


def clean_top_days_with_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best-days and tier reports over the cleaned tables."""
    return sales.top_days_with_change(ingest.ingest_sales(_purchases(spark, data_dir)).silver)


def clean_tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best-days and tier reports over the cleaned tables."""
    return transactions.clean_tier_summary(
        ingest.ingest_transactions(_txns(spark, data_dir)).silver)


def validate_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every submitted contract with its parsed SLA, validity and all errors; valid and invalid
    ones written apart."""
    base = fresh_path(spark, "validate_contracts")
    return ingest.run_contract_validation(spark, table_path(data_dir, "data_contracts"),
                                          f"{base}/valid", f"{base}/quarantine")


def load_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """A copy of the sales table (append, at most 10,000 rows per file)."""
    target = fresh_path(spark, "load_table")
    return loads.load_table(_purchases(spark, data_dir), target)


def restartable_sales_load(spark: SparkSession, data_dir: str,
                           work_dir: str | None = None) -> DataFrame:
    """An incremental copy that resumes after a stop without losing or repeating rows."""
    base = _work_path(spark, "restartable_sales_load", work_dir)
    return loads.restartable_copy(spark, table_path(data_dir, "purchases"),
                                  tables.SCHEMAS["purchases"], f"{base}/target",
                                  f"{base}/checkpoint")


def upsert_latest_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales merged by id, latest recorded version winning."""
    base = fresh_path(spark, "upsert_latest_sales")
    return loads.merge_into(spark, base, _purchases(spark, data_dir), "sale_id", "recorded_at", 0)


def sales_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each sale with the period in which it held, written as a history table."""
    return history.apply_delivery(spark, fresh_path(spark, "sales_version_history"),
                                  _purchases(spark, data_dir), 0)


def month_close_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each closed month's completed sales at close and now, and how many have changed since."""
    return month_close.apply_delivery(spark, fresh_path(spark, "month_close_adjustments"),
                                      _purchases(spark, data_dir), 0)


def replay_quarantined_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined transactions whose date was only written in another format, now loaded."""
    return ingest.run_replay(spark, table_path(data_dir, "txns"),
                             fresh_path(spark, "replay_quarantined_transactions"))


def gold_daily_report(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Completed sales and transactions, their revenue and their customers per day, from the
    raw feeds through both silver tables."""
    return daily_report.run_daily_report(
        spark, table_path(data_dir, "purchases"), table_path(data_dir, "txns"),
        _work_path(spark, "gold_daily_report", work_dir))


def staff_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staff report job: banded staff rows and the domain summary, written per environment."""
    return staff_report.run_staff_report(spark, data_dir, fresh_path(spark, "staff_report_job"))


# ---- streams (sink and checkpoint under spark.checkpoint.dir) ------------------------

def _stream_folders(spark: SparkSession, name: str, work_dir: str | None) -> tuple[str, str]:
    base = _work_path(spark, name, work_dir)
    return f"{base}/sink", f"{base}/checkpoint"


def stream_sales_ingest(spark: SparkSession, data_dir: str,
                        work_dir: str | None = None) -> DataFrame:
    """The first delivery of each sale / transaction."""
    return feeds.stream_sales_ingest(read_stream(spark, data_dir, "purchases"),
                                     *_stream_folders(spark, "stream_sales_ingest", work_dir))


def stream_dedupe_transactions(spark: SparkSession, data_dir: str,
                               work_dir: str | None = None) -> DataFrame:
    """The first delivery of each sale / transaction."""
    return feeds.stream_dedupe_transactions(read_stream(spark, data_dir, "txns"),
                                            *_stream_folders(spark, "stream_dedupe_transactions", work_dir))


def stream_transaction_enrich(spark: SparkSession, data_dir: str,
                              work_dir: str | None = None) -> DataFrame:
    """The enriched completed transactions."""
    return feeds.stream_transaction_enrich(read_stream(spark, data_dir, "txns"),
                                           *_stream_folders(spark, "stream_transaction_enrich", work_dir))


def stream_tier_summary(spark: SparkSession, data_dir: str,
                        work_dir: str | None = None) -> DataFrame:
    """The per-tier summary, with exact distinct channels."""
    return feeds.stream_tier_summary(read_stream(spark, data_dir, "txns"),
                                     *_stream_folders(spark, "stream_tier_summary", work_dir))


def stream_daily_customer_totals(spark: SparkSession, data_dir: str,
                                 work_dir: str | None = None) -> DataFrame:
    """Per customer and day: on-time spend and sales, and rows recorded more than two days late."""
    return feeds.stream_daily_customer_totals(
        read_stream(spark, data_dir, "purchases"),
        *_stream_folders(spark, "stream_daily_customer_totals", work_dir))


def stream_vip_activity(spark: SparkSession, data_dir: str,
                        work_dir: str | None = None) -> DataFrame:
    """Sales per VIP."""
    return feeds.stream_vip_activity(read_stream(spark, data_dir, "purchases"),
                                     _vips(spark, data_dir),
                                     *_stream_folders(spark, "stream_vip_activity", work_dir))


def compact_customer_totals(spark: SparkSession, data_dir: str,
                            work_dir: str | None = None) -> DataFrame:
    """Live completed totals per customer, kept in a table that is compacted."""
    return feeds.compact_customer_totals(
        read_stream(spark, data_dir, "purchases"),
        *_stream_folders(spark, "compact_customer_totals", work_dir))


def stream_quality_monitor(spark: SparkSession, data_dir: str,
                           work_dir: str | None = None) -> DataFrame:
    """The quality rules on transactions."""
    return feeds.stream_quality_monitor(read_stream(spark, data_dir, "txns"),
                                        read_table(spark, data_dir, "quality_rules"),
                                        *_stream_folders(spark, "stream_quality_monitor", work_dir))


def stream_late_arrival_monitor(spark: SparkSession, data_dir: str,
                                work_dir: str | None = None) -> DataFrame:
    """Per load day: rows, dated rows, late rows and the longest delay."""
    return feeds.stream_late_arrival_monitor(read_stream(spark, data_dir, "txns"),
                                             *_stream_folders(spark, "stream_late_arrival_monitor", work_dir))


# ---- estimates ------------------------------------------------------------------------

def approx_daily_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers per day (HyperLogLog)."""
    return approx.approx_daily_distinct_customers(_purchases(spark, data_dir))


def approx_amount_quantiles_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile amount per tier (percentile sketch)."""
    return approx.approx_amount_quantiles_by_tier(_txns(spark, data_dir))


def approx_channel_count_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tier summary with an estimated distinct channel count."""
    return approx.approx_channel_count_by_tier(_txns(spark, data_dir))


def sampled_tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tier counts and mean risk from a seeded 10% sample."""
    return approx.sampled_tier_summary(_txns(spark, data_dir))


def approx_heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers holding at least 1% of all transaction rows."""
    return approx.approx_heavy_customers(_txns(spark, data_dir))


# ---- further reports -----------------------------------------------------------------

def customer_recency_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days since the last completed sale and recent sales and spend (30 and 90 days)."""
    return sales.customer_recency_frequency(_purchases(spark, data_dir))


def channel_daily_revenue_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed revenue per normalised channel and business day against the previous active
    day."""
    return transactions.channel_daily_revenue_change(
        ingest.ingest_transactions(_txns(spark, data_dir)).silver)


def vip_spend_share_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed spend per month and the share made by customers already listed as VIP."""
    return sales.vip_spend_share_by_month(_purchases(spark, data_dir), _vips(spark, data_dir))


def owner_contract_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product owner, products with and without a valid contract of the same name."""
    return quality.owner_contract_coverage(_products(spark, data_dir),
                                           read_table(spark, data_dir, "data_contracts"))


def load_target_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per layer of load targets: targets, loads writing them, and products listing them."""
    return catalog.load_target_layers(_products(spark, data_dir), _loads(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of first purchase: customers who buy again in each later month."""
    return sales.customer_cohort_retention(_purchases(spark, data_dir))


def channel_alias_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed rows and revenue per canonical channel, by the alias list."""
    return transactions.channel_alias_summary(_txns(spark, data_dir),
                                              read_table(spark, data_dir, "channel_aliases"))


def product_freshness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each data product keeps its freshness promise, by the last finished loads."""
    return freshness.product_freshness_check(_products(spark, data_dir), _loads(spark, data_dir),
                                             read_table(spark, data_dir, "load_runs"))


def product_sla_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every period in which a data product broke its freshness promise."""
    return freshness.product_sla_breaches(_products(spark, data_dir), _loads(spark, data_dir),
                                          read_table(spark, data_dir, "load_runs"))


# ---- activity, attribution and the run log -------------------------------------------

def transaction_revenue_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed revenue by month, channel and amount tier, with every subtotal and the grand total."""
    return transactions.transaction_revenue_totals(ingest.ingest_transactions(_txns(spark, data_dir)).silver)


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers who bought within the last 28 days, per day, with those who came and went."""
    return activity.rolling_active_customers(_purchases(spark, data_dir))


def sale_channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every completed sale with the channel of the customer's last transaction before it."""
    return activity.sale_channel_attribution(ingest.ingest_sales(_purchases(spark, data_dir)).silver,
                                             ingest.ingest_transactions(_txns(spark, data_dir)).silver)


def signup_purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """New users per signup day, and how many viewed, clicked and purchased within a week."""
    return activity.signup_purchase_funnel(read_table(spark, data_dir, "events"))


def load_write_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load runs during which another run was loading the same target."""
    return load_runs.load_write_conflicts(_loads(spark, data_dir), read_table(spark, data_dir, "load_runs"))


def load_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finished load runs that read less than half of what the load usually reads."""
    return load_runs.load_volume_alerts(read_table(spark, data_dir, "load_runs"))


def stream_user_sessions(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """User sessions from the activity log, written once they are over."""
    return carried.stream_user_sessions(read_stream(spark, data_dir, "events"),
                                        *_stream_folders(spark, "stream_user_sessions", work_dir))


def stream_silent_customers(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Customers without a completed sale for 30 days, alerted when that falls due."""
    return carried.stream_silent_customers(read_stream(spark, data_dir, "purchases"),
                                           *_stream_folders(spark, "stream_silent_customers", work_dir))
