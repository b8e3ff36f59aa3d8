"""Grouped reports and catalog queries against rows worked out by hand, with NULLs and repeats."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerline.operators import catalog, quality
from ledgerline.sources.tables import (
    DATA_CONTRACTS_SCHEMA, DATA_PRODUCTS_SCHEMA, LOAD_JOBS_SCHEMA, PURCHASES_SCHEMA, QUALITY_RULES_SCHEMA,
    TXNS_SCHEMA, VIP_LIST_SCHEMA)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def same(df, want):
    assert rows(df) == sorted(want, key=str)


def day(month, n):
    return dt.date(2026, month, n)


@pytest.fixture(scope="module")
def purchases(spark):
    first = (1, 1, 10.0, day(1, 30), "COMPLETED", dt.datetime(2026, 1, 30, 9))
    return spark.createDataFrame([
        first, first,
        (2, 1, 20.0, day(1, 31), "COMPLETED", dt.datetime(2026, 2, 3, 9)),
        (3, 1, None, day(3, 2), "COMPLETED", dt.datetime(2026, 3, 4, 23)),
        (4, 2, 40.0, day(1, 5), "FAILED", dt.datetime(2026, 1, 5, 9)),
        (5, 2, 50.0, day(2, 5), "COMPLETED", dt.datetime(2026, 2, 15, 9)),
        (6, None, 60.0, day(2, 6), "completed", dt.datetime(2026, 2, 6, 9)),
        (7, None, None, None, None, dt.datetime(2026, 2, 6, 9)),
    ], PURCHASES_SCHEMA)


@pytest.fixture(scope="module")
def vips(spark):
    return spark.createDataFrame([(1, day(1, 1)), (1, day(1, 2)), (None, day(1, 1)), (9, day(1, 1))], VIP_LIST_SCHEMA)


@pytest.fixture(scope="module")
def txns(spark):
    given = [(1, 3001.0, "completed", "online"), (1, 3001.0, "completed", "online"), (1, 3000.0, "completed", "online"),
             (1, None, "completed", " On-line "), (2, float("nan"), "completed", "online"), (2, 9000.0, "failed", None),
             (None, 2000.0, " COMPLETED ", None), (3, 1000.0, "completed", None)]
    return spark.createDataFrame([
        (i, c, a, s, "2026-01-01", ch, "pos", dt.datetime(2026, 1, 2)) for i, (c, a, s, ch) in enumerate(given)],
        TXNS_SCHEMA)


@pytest.fixture(scope="module")
def products(spark):
    return spark.createDataFrame([
        ("a", "ann", ["silver.x", "silver.x", "gold.y"], 4), ("b", "ann", [], None), ("c", None, ["raw.z", "gold.n"], 0),
        ("d", "bo", ["gold.n"], 5)], DATA_PRODUCTS_SCHEMA)


@pytest.fixture(scope="module")
def loads(spark):
    return spark.createDataFrame([
        ("l2", "raw.x", "silver.x", None, None), ("l1", "raw.x", "silver.x", "daily", []),
        ("l3", "raw.q", "silver.q", "hourly", ["t"]), ("l4", "raw.y", "gold.Y", None, None)], LOAD_JOBS_SCHEMA)


def test_lineage_and_targets(products, loads):
    same(catalog.product_table_lineage(products, loads), [
        ("a", "silver.x", 2, ["l1", "l2"]), ("a", "gold.y", 0, []), ("c", "raw.z", 0, []), ("c", "gold.n", 0, []),
        ("d", "gold.n", 0, [])])
    same(catalog.orphan_load_targets(products, loads), [("silver.q", 1), ("gold.Y", 1)])
    same(catalog.critical_products_without_loads(products, loads), [
        ("a", "ann", 4, ["gold.y"]), ("c", None, 0, ["gold.n"])])
    same(catalog.load_target_layers(products, loads), [("silver", 2, 3, 1), ("gold", 1, 1, 0)])


def test_owner_summary(products):
    same(catalog.owner_sla_summary(products), [("ann", 2, 1, 4, 3), (None, 1, 1, 0, 2), ("bo", 1, 0, 5, 1)])


def test_contracts_by_owner(spark, products):
    contracts = spark.createDataFrame([
        ("a", "ann", "4.0", ["k"]), ("a", "ann", "4.0", ["k"]), ("b", "ann", "abc", None), (None, None, None, []),
        ("d", "bo", "0", ["k"])], DATA_CONTRACTS_SCHEMA)
    same(quality.contract_status_by_owner(contracts), [
        ("ann", 3, 2, "columns missing"), (None, 1, 0, "name missing"), ("bo", 1, 0, "sla_hours must be positive")])
    same(quality.owner_contract_coverage(products, contracts), [("ann", 2, 1, 1), (None, 1, 0, 1), ("bo", 1, 0, 1)])


def test_quality_verdicts(spark, txns, products):
    rules = spark.createDataFrame([
        ("b_null", "txns", "channel", "null_fraction", 0.25), ("a_status", "txns", "status", "unknown_value_fraction", 0.1),
        ("owner", "data_products", "owner", "null_fraction", 0.25)], QUALITY_RULES_SCHEMA)
    tables = {"txns": txns, "data_products": products}
    same(quality.validation_summary(tables, rules), [
        ("txns", False, ["a_status", "b_null"], 8), ("data_products", True, [], 4)])
    assert rows(quality.quality_checks(tables, rules.limit(0))) == []
    assert rows(quality.validation_summary(tables, rules.limit(0))) == []
