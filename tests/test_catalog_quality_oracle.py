"""Catalog, contract, quality-rule and staff queries against their reference SQL."""

import pytest

from ledgerline import jobs
from ledgerline.operators import catalog, freshness, quality, staff
from tests.compare import assert_same

CASES = [
    ("critical_products", catalog.CRITICAL_PRODUCTS_SQL),
    ("resolve_load_jobs", catalog.RESOLVE_LOAD_JOBS_SQL),
    ("product_table_lineage", catalog.PRODUCT_TABLE_LINEAGE_SQL),
    ("orphan_load_targets", catalog.ORPHAN_LOAD_TARGETS_SQL),
    ("owner_sla_summary", catalog.OWNER_SLA_SUMMARY_SQL),
    ("critical_products_without_loads", catalog.CRITICAL_PRODUCTS_WITHOUT_LOADS_SQL),
    ("contract_status_by_owner", quality.CONTRACT_STATUS_BY_OWNER_SQL),
    ("quality_checks", quality.QUALITY_CHECKS_SQL),
    ("validation_summary", quality.VALIDATION_SUMMARY_SQL),
    ("staff_seniority", staff.STAFF_SENIORITY_SQL),
    ("domain_summary", staff.DOMAIN_SUMMARY_SQL),
    ("owner_contract_coverage", quality.OWNER_CONTRACT_COVERAGE_SQL),
    ("product_freshness_check", freshness.PRODUCT_FRESHNESS_CHECK_SQL),
    ("product_sla_breaches", freshness.PRODUCT_SLA_BREACHES_SQL),
    ("load_target_layers", catalog.LOAD_TARGET_LAYERS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, duck, sf_dir, name, sql):
    assert_same(getattr(jobs, name)(spark, sf_dir), duck, sql)
