"""Hand-built tables with ties, NULLs, thresholds and dirty text.

Values are made up for the tests; expected results were worked out by hand.
"""

import datetime as dt
import math
import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerline.operators import catalog, quality, staff
from ledgerline.operators.windows import global_rank
from ledgerline.sources.tables import (DATA_CONTRACTS_SCHEMA, DATA_PRODUCTS_SCHEMA,
                                       ENGINEERS_SCHEMA, PURCHASES_SCHEMA, TXNS_SCHEMA,
                                       VIP_LIST_SCHEMA)


def day(n):
    return dt.date(2026, 1, n)


TS = dt.datetime(2026, 1, 10, 12, 0, 0)


@pytest.fixture(scope="module")
def purchases(spark):
    rows = [
        (1, 1, 100.0, day(1), "COMPLETED"), (2, 1, 50.0, day(1), "COMPLETED"),
        (3, 1, 300.0, day(4), "COMPLETED"), (4, 1, 150.0, day(5), "COMPLETED"),
        (5, 1, 999.0, day(6), "FAILED"), (6, 2, 0.0, day(1), "COMPLETED"),
        (7, 2, 200.0, day(2), "COMPLETED"), (8, 2, 400.0, day(3), "COMPLETED"),
        (9, 3, 40.0, day(2), "COMPLETED"), (10, None, 70.0, day(2), "PENDING"),
    ]
    return spark.createDataFrame([r + (TS,) for r in rows], PURCHASES_SCHEMA)


@pytest.fixture(scope="module")
def vips(spark):
    return spark.createDataFrame([(1, day(1)), (1, day(2)), (99, day(3)), (None, day(4))],
                                 VIP_LIST_SCHEMA)


# ---- transactions: the three backends on dirty input -----------------------------

BASE = (1, 7, 3001.0, "completed", "2026-01-05", "online", "src", TS)


def txn(**change):
    names = ["transaction_id", "customer_id", "amount", "status", "transaction_date", "channel",
             "source_system", "ingested_at"]
    row = dict(zip(names, BASE))
    row.update(change)
    return tuple(row[n] for n in names)


CASES = [
    # (row, native (tier, risk, norm, key), udf (tier, risk, norm, key), pandas (tier, norm))
    (txn(), ("premium", 0.9, "ONLINE", "7_20260105_ONL"),
     ("premium", 0.9, "ONLINE", "7_20260105_ONL"), ("premium", "ONLINE")),
    (txn(amount=1000.0), ("basic", 0.1, "ONLINE", "7_20260105_ONL"),
     ("basic", 0.1, "ONLINE", "7_20260105_ONL"), ("basic", "ONLINE")),
    (txn(amount=1001.0), ("standard", 0.5, "ONLINE", "7_20260105_ONL"),
     ("standard", 0.5, "ONLINE", "7_20260105_ONL"), ("standard", "ONLINE")),
    (txn(amount=3000.0), ("standard", 0.5, "ONLINE", "7_20260105_ONL"),
     ("standard", 0.5, "ONLINE", "7_20260105_ONL"), ("standard", "ONLINE")),
    (txn(amount=None), ("basic", 0.1, "ONLINE", "7_20260105_ONL"),
     ("basic", 0.1, "ONLINE", "7_20260105_ONL"), (None, "ONLINE")),
    (txn(amount=math.nan), ("premium", 0.9, "ONLINE", "7_20260105_ONL"),
     ("basic", 0.1, "ONLINE", "7_20260105_ONL"), (None, "ONLINE")),
    (txn(amount=-math.inf), ("basic", 0.1, "ONLINE", "7_20260105_ONL"),
     ("basic", 0.1, "ONLINE", "7_20260105_ONL"), (None, "ONLINE")),
    (txn(channel=None), ("premium", 0.5, None, "7_20260105"),
     ("premium", 0.5, "UNKNOWN", "7_20260105_X"), ("premium", None)),
    (txn(channel=""), ("premium", 0.5, "", "7_20260105_"),
     ("premium", 0.5, "", "7_20260105_X"), ("premium", "")),
    (txn(channel="straße"), ("premium", 0.5, "STRAE", "7_20260105_STR"),
     ("premium", 0.5, "STRASSE", "7_20260105_STR"), ("premium", "STRASSE")),
    (txn(channel="On-line 2"), ("premium", 0.5, "ONLINE", "7_20260105_ON-"),
     ("premium", 0.5, "ONLINE", "7_20260105_ON-"), ("premium", "ONLINE")),
    (txn(channel="\tonline"), ("premium", 0.5, "ONLINE", "7_20260105_\tON"),
     ("premium", 0.5, "ONLINE", "7_20260105_\tON"), ("premium", "ONLINE")),
    (txn(customer_id=None), ("premium", 0.9, "ONLINE", "20260105_ONL"),
     ("premium", 0.9, "ONLINE", "UNKNOWN"), ("premium", "ONLINE")),
    (txn(transaction_date=None), ("premium", 0.9, "ONLINE", "7_ONL"),
     ("premium", 0.9, "ONLINE", "UNKNOWN"), ("premium", "ONLINE")),
]


@pytest.fixture(scope="module")
def dirty_txns(spark):
    rows = [case[0][:0] + (i,) + case[0][1:] for i, case in enumerate(CASES)]
    return spark.createDataFrame(rows, TXNS_SCHEMA)


def _by_id(df, cols):
    return {r["transaction_id"]: tuple(r[c] for c in cols) for r in df.collect()}


# ---- staff, products, contracts ---------------------------------------------------

def test_seniority_bounds(spark):
    df = spark.createDataFrame([("a", "x", 149), ("b", "x", 150), ("c", "x", 249),
                                ("d", "x", 250), ("e", "x", None)], ENGINEERS_SCHEMA)
    got = {r["engineer"]: r["seniority"] for r in staff.staff_seniority(df).collect()}
    assert got == {"a": "Junior", "b": "Mid", "c": "Mid", "d": "Senior", "e": "Junior"}


def test_domain_summary_totals_and_order(spark):
    df = spark.createDataFrame([("p", "serving", 400), ("q", "ingestion", 90), ("r", "ingestion", 110),
                                ("s", None, 10), ("t", "ingestion", None)], ENGINEERS_SCHEMA)
    got = [tuple(r) for r in staff.domain_summary(staff.band_staff(df)).collect()]
    assert got == [("serving", 1, 400, 400.0), ("ingestion", 3, 200, 100.0), (None, 1, 10, 10.0)]


def test_critical_products_and_contracts(spark):
    products = spark.createDataFrame(
        [(f"p{s}", "team", ["silver.a"], s) for s in (-1, 0, 4, 5)] + [("pn", None, [], None)],
        DATA_PRODUCTS_SCHEMA)
    assert {r["name"] for r in catalog.critical_products(products).collect()} == \
        {"p-1", "p0", "p4"}
    texts = ["4", "4.0", " 12 ", "+3", "-1", "0", "4.5", "abc", "1e2", "", None]
    contracts = spark.createDataFrame([(f"c{i}", "o", t, []) for i, t in enumerate(texts)],
                                      DATA_CONTRACTS_SCHEMA)
    got = {r["sla_hours"]: (r["sla_value"], r["valid"], list(r["errors"]))
           for r in quality.validate_contracts(contracts).collect()}
    assert got["4"] == (4, True, []) and got["4.0"] == (4, True, [])
    assert got[" 12 "] == (12, True, []) and got["+3"] == (3, True, [])
    assert got["-1"] == (-1, False, ["sla_hours must be positive"])
    assert got["0"] == (0, False, ["sla_hours must be positive"])
    for bad in ("4.5", "abc", "1e2", ""):
        assert got[bad] == (None, False, ["sla_hours not an integer"])
    assert got[None] == (None, False, ["sla_hours missing"])


# ---- distributed ranking against a single-task window ----------------------------

@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_global_rank_matches_plain_window(spark, partitions):
    values = [None, 5.0, 5.0, 3.0, math.nan, 3.0, 3.0, 1.0, None, 5.0, 2.0, 2.0, 9.0, 0.0]
    rows = [(i % 4 if i % 5 else None, v) for i, v in enumerate(values * 7)]
    df = spark.createDataFrame([(i,) + r for i, r in enumerate(rows)], "id long, k long, v double")
    order = [F.col("v").desc_nulls_last()]
    ties = [F.col("k").asc_nulls_first(), F.col("id").asc()]
    got = {r["id"]: (r["row_num"], r["rank"], r["dense_rank"])
           for r in global_rank(df, order, ["v"], ties, num_partitions=partitions).collect()}
    w_rank = Window.orderBy(*order)
    w_row = Window.orderBy(*order, *ties)
    want = {r["id"]: (r["rn"], r["rk"], r["dr"]) for r in df.select(
        "id", F.row_number().over(w_row).alias("rn"), F.rank().over(w_rank).alias("rk"),
        F.dense_rank().over(w_rank).alias("dr")).collect()}
    assert got == want


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.one_of(st.none(), st.sampled_from([math.nan, -0.0, 0.0, 1.5, 2.0, 7.0])),
                       min_size=1, max_size=60),
       partitions=st.integers(min_value=1, max_value=9))
def test_global_rank_random_tables(spark, values, partitions):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v double")
    order = [F.col("v").asc_nulls_first()]
    got = {r["id"]: (r["row_num"], r["rank"], r["dense_rank"]) for r in
           global_rank(df, order, ["v"], [F.col("id").desc()], num_partitions=partitions).collect()}
    w_rank, w_row = Window.orderBy(*order), Window.orderBy(*order, F.col("id").desc())
    want = {r["id"]: (r["rn"], r["rk"], r["dr"]) for r in df.select(
        "id", F.row_number().over(w_row).alias("rn"), F.rank().over(w_rank).alias("rk"),
        F.dense_rank().over(w_rank).alias("dr")).collect()}
    assert got == want


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(st.sampled_from([None, 1, 2, 3]), st.integers(0, 4),
                               st.one_of(st.none(), st.sampled_from([0.0, 1.0, 2.5, 10.0]))),
                     min_size=1, max_size=60),
       partitions=st.integers(min_value=1, max_value=9))
def test_running_sum_random_tables(spark, rows, partitions):
    from ledgerline.operators.windows import running_sum
    df = spark.createDataFrame([(i,) + r for i, r in enumerate(rows)],
                               "id long, k long, t long, v double")
    order = [F.col("t").asc(), F.col("id").asc()]
    got = {r["id"]: r["running_total"] for r in
           running_sum(df, ["k"], order, "v", num_partitions=partitions).collect()}
    w = Window.partitionBy("k").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    want = {r["id"]: r["s"] for r in df.select("id", F.sum("v").over(w).alias("s")).collect()}
    assert got == want


def test_running_sum_splits_one_hot_key(spark):
    from ledgerline.operators.windows import running_sum
    df = spark.range(5000).select(F.lit(7).alias("k"), F.col("id"),
                                  F.lit(1.0).alias("v"))
    got = running_sum(df, ["k"], [F.col("id").asc()], "v", num_partitions=7)
    values = sorted(r["running_total"] for r in got.collect())
    assert values == [float(i) for i in range(1, 5001)]


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(st.integers(1, 5), st.integers(0, 3),
                               st.sampled_from(["COMPLETED", "PENDING", None])),
                     min_size=1, max_size=40),
       split=st.integers(min_value=0, max_value=40))
def test_latest_version_per_key_random(spark, rows, split):
    from ledgerline.plans.ingest import latest_per_key
    from ledgerline.sources.versions import newest
    # Rows with the same key and time are exact copies, as in the raw feeds.
    full = [(k, 1, float(k), day(1), status, dt.datetime(2026, 1, 1, t))
            for k, t, status in rows]
    by_key_time = {}
    for r in full:
        by_key_time.setdefault((r[0], r[5]), r)
    full = [by_key_time[(r[0], r[5])] for r in full]
    want = {}
    for r in full:
        if r[0] not in want or r[5] > want[r[0]][5]:
            want[r[0]] = r
    df = spark.createDataFrame(full, PURCHASES_SCHEMA)
    got = {r["sale_id"]: tuple(r) for r in latest_per_key(df, "sale_id", "recorded_at").collect()}
    assert got == want
    first = spark.createDataFrame(full[:split], PURCHASES_SCHEMA)
    second = spark.createDataFrame(full[split:], PURCHASES_SCHEMA)
    merged = newest(second.union(newest(first, ["sale_id"], ["recorded_at"])),
                    ["sale_id"], ["recorded_at"])
    assert {r["sale_id"]: tuple(r) for r in merged.collect()} == want


def _half_up(x):
    from decimal import ROUND_HALF_UP, Decimal
    return float(Decimal(repr(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


_SLA_PIECES = ["", " ", "\t", "+", "-", "0", "4", "12", "9223372036854775808", ".", ".0", ".00",
               ".5", "e2", "abc", "1e2"]


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=st.lists(st.lists(st.sampled_from(_SLA_PIECES), min_size=0, max_size=4)
                      .map("".join), min_size=1, max_size=25))
def test_sla_text_parsing_random(spark, texts):
    def expected(text):
        stripped = text.strip(" \t\n\x0b\f\r")
        m = re.fullmatch(r"([+-]?[0-9]+)(\.0*)?", stripped)
        if not m:
            return None
        value = int(m.group(1))
        return value if -2**63 <= value < 2**63 else None

    rows = [(f"c{i}", "o", t, []) for i, t in enumerate(texts)]
    got = {r["name"]: r["sla_value"] for r in
           quality.validate_contracts(spark.createDataFrame(rows, DATA_CONTRACTS_SCHEMA)).collect()}
    assert got == {f"c{i}": expected(t) for i, t in enumerate(texts)}
