"""Seeded generators: same rows whatever the partitioning, values in their domains."""

import datetime as dt
import re

from pyspark.sql import functions as F

from ledgerline.sources.generate import (CHANNELS, STATUSES, generate_sales,
                                         generate_transactions)


def test_transactions_do_not_depend_on_partitioning(spark):
    one = generate_transactions(spark, n=3000, num_partitions=1).collect()
    seven = generate_transactions(spark, n=3000, num_partitions=7).collect()
    assert sorted(one) == sorted(seven)
    assert generate_transactions(spark, n=3000, seed=7).collect() != one


def test_transaction_domains(spark):
    rows = generate_transactions(spark, n=20000).collect()
    assert [r["transaction_id"] for r in rows] == list(range(20000))
    assert all(1 <= r["customer_id"] <= 1000 for r in rows)
    assert all(1 <= r["amount"] <= 5000 and r["amount"] == int(r["amount"]) for r in rows)
    assert {r["status"] for r in rows} == set(STATUSES)
    assert {r["channel"] for r in rows} == set(CHANNELS)
    for r in rows:
        assert re.fullmatch(r"2026-(0[1-9]|1[0-2])-(0[1-9]|1[0-9]|2[0-8])", r["transaction_date"])
    share = sum(r["status"] == "completed" for r in rows) / len(rows)
    assert abs(share - 1 / 3) < 0.02


def test_sales_shape(spark):
    df = generate_sales(spark, days=200, customers=9)
    rows = df.collect()
    per_day = {}
    for r in rows:
        per_day.setdefault(r["sale_date"], []).append(r["customer_id"])
    assert len(per_day) == 200
    assert min(per_day) == dt.date(2026, 1, 1)
    for buyers in per_day.values():
        assert 2 <= len(buyers) <= 5 and len(set(buyers)) == len(buyers)
        assert all(1 <= c <= 9 for c in buyers)
    assert all(10 <= r["amount"] <= 500 for r in rows)
    completed = sum(r["status"] == "COMPLETED" for r in rows) / len(rows)
    assert abs(completed - 0.6) < 0.06
    assert sorted(df.collect()) == sorted(generate_sales(spark, days=200, customers=9).collect())
    assert df.agg(F.countDistinct("sale_date")).first()[0] == 200
