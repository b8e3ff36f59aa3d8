"""Activity, attribution and run-log jobs against their reference SQL."""

import pytest

from ledgerline import jobs
from ledgerline.operators import activity, load_runs
from ledgerline.plans import ingest
from ledgerline.streaming import carried
from tests.compare import assert_same

CASES = [
    ("rolling_active_customers", activity.ROLLING_ACTIVE_CUSTOMERS_SQL),
    ("sale_channel_attribution", ingest.SALE_CHANNEL_ATTRIBUTION_SQL),
    ("transaction_revenue_totals", ingest.TRANSACTION_REVENUE_TOTALS_SQL),
    ("signup_purchase_funnel", activity.SIGNUP_PURCHASE_FUNNEL_SQL),
    ("load_write_conflicts", load_runs.LOAD_WRITE_CONFLICTS_SQL),
    ("load_volume_alerts", load_runs.LOAD_VOLUME_ALERTS_SQL),
    ("stream_user_sessions", activity.USER_SESSIONS_SQL),
    ("stream_silent_customers", carried.STREAM_SILENT_CUSTOMERS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, duck, sf_dir, name, sql):
    assert_same(getattr(jobs, name)(spark, sf_dir), duck, sql)
