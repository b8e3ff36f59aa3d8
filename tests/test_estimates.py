"""Estimating queries checked against exact answers and their allowed error."""

import math

import pytest

from ledgerline import jobs


def _rows(con, sql):
    return con.sql(sql).fetchall()


def test_daily_distinct_customers_within_bound(spark, duck, sf_dir):
    got = {r["sale_date"]: r for r in jobs.approx_daily_distinct_customers(spark, sf_dir).collect()}
    exact = _rows(duck, "SELECT sale_date, COUNT(DISTINCT customer_id), COUNT(*) FROM purchases "
                        "WHERE sale_date IS NOT NULL GROUP BY 1")
    assert len(got) == len(exact)
    for day, distinct, rows in exact:
        assert got[day]["rows"] == rows
        assert abs(got[day]["customers_est"] - distinct) <= 0.05 * distinct + 1


def test_amount_quantiles_within_rank_error(spark, duck, sf_dir):
    got = {r["tier"]: r for r in jobs.approx_amount_quantiles_by_tier(spark, sf_dir).collect()}
    tier = ("CASE WHEN amount > 3000 THEN 'premium' WHEN amount > 1000 THEN 'standard' "
            "ELSE 'basic' END")
    amounts = _rows(duck, f"SELECT {tier}, list_sort(list(amount)) FROM txns "
                          "WHERE status = 'completed' AND amount IS NOT NULL "
                          "AND NOT isnan(amount) GROUP BY 1")
    assert len(got) == len(amounts)
    for name, values in amounts:
        n = len(values)
        row = got[name]
        assert row["rows"] == n
        assert row["p50"] <= row["p90"] <= row["p99"]
        for q, est in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks, f"{est} is not a value of tier {name}"
            assert min(abs(r - target) for r in ranks) <= 0.01 * n


def test_channel_count_within_bound(spark, duck, sf_dir):
    got = {r["tier"]: r for r in jobs.approx_channel_count_by_tier(spark, sf_dir).collect()}
    exact = {r["tier"]: r for r in jobs.tier_summary_native(spark, sf_dir).collect()}
    assert set(got) == set(exact)
    for tier, row in exact.items():
        assert got[tier]["txn_count"] == row["txn_count"]
        assert got[tier]["avg_risk"] == pytest.approx(row["avg_risk"])
        assert abs(got[tier]["channel_count_est"] - row["channel_count"]) \
            <= 0.05 * row["channel_count"] + 1


def test_sampled_summary_within_bound_and_reproducible(spark, sf_dir):
    first = {r["tier"]: r for r in jobs.sampled_tier_summary(spark, sf_dir).collect()}
    again = {r["tier"]: r for r in jobs.sampled_tier_summary(spark, sf_dir).collect()}
    assert first == again
    exact = {r["tier"]: r for r in jobs.tier_summary_native(spark, sf_dir).collect()}
    for tier, row in first.items():
        n, m = exact[tier]["txn_count"], exact[tier]["avg_risk"]
        assert row["txn_count_est"] == row["sampled_rows"] / 0.1
        assert abs(row["txn_count_est"] - n) <= 5 * math.sqrt(9 * n) + 10
        if n >= 1000:
            assert abs(row["avg_risk_est"] - m) <= 0.05


def test_heavy_customers_reported(spark, duck, sf_dir):
    got = {r["customer_id"]: r["rows_est"] for r in jobs.approx_heavy_customers(spark, sf_dir).collect()}
    (total,), = _rows(duck, "SELECT COUNT(*) FROM txns")
    counts = dict(_rows(duck, "SELECT customer_id, COUNT(*) FROM txns "
                              "WHERE customer_id IS NOT NULL GROUP BY 1"))
    for customer, n in counts.items():
        if n >= 0.01 * total:
            assert customer in got
        if n < 0.005 * total:
            assert customer not in got
    for customer, est in got.items():
        assert abs(est - counts[customer]) <= 0.001 * total
