"""Ingest, load and report jobs against their reference SQL at sf0.01."""

import pytest

from ledgerline import jobs
from ledgerline.operators import quality, staff
from ledgerline.plans import daily_report, ingest, loads, month_close
from tests.compare import assert_same

CASES = [
    ("ingest_sales_silver", ingest.INGEST_SALES_SILVER_SQL),
    ("ingest_transactions_silver", ingest.INGEST_TRANSACTIONS_SILVER_SQL),
    ("quarantine_bad_transactions", ingest.QUARANTINE_BAD_TRANSACTIONS_SQL),
    ("clean_tier_summary", ingest.CLEAN_TIER_SUMMARY_SQL),
    ("validate_contracts", quality.VALIDATE_CONTRACTS_SQL),
    ("load_table", loads.LOAD_TABLE_SQL),
    ("restartable_sales_load", loads.RESTARTABLE_SALES_LOAD_SQL),
    ("upsert_latest_sales", loads.UPSERT_LATEST_SALES_SQL),
    ("replay_quarantined_transactions", ingest.REPLAY_QUARANTINED_SQL),
    ("gold_daily_report", daily_report.GOLD_DAILY_REPORT_SQL),
    ("month_close_adjustments", month_close.MONTH_CLOSE_ADJUSTMENTS_SQL),
    ("staff_report_job", staff.DOMAIN_SUMMARY_SQL),
    ("channel_daily_revenue_change", ingest.CHANNEL_DAILY_REVENUE_CHANGE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, duck, sf_dir, name, sql):
    assert_same(getattr(jobs, name)(spark, sf_dir), duck, sql)
