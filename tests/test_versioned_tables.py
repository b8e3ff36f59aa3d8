"""Tables kept by appended versions, and the jobs built on them, with stops and late rows.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.operators import approx, freshness
from ledgerline.plans import ingest
from ledgerline.sources import versions
from ledgerline.sources.tables import (DATA_PRODUCTS_SCHEMA, LOAD_JOBS_SCHEMA, LOAD_RUNS_SCHEMA,
                                       PURCHASES_SCHEMA, TXNS_SCHEMA)


def at(hour, day=1):
    return dt.datetime(2026, 1, day, hour)


def sale(sale_id, hour, status="COMPLETED", amount=10.0, customer=1):
    return (sale_id, customer, amount, dt.date(2026, 1, 1), status, at(hour))


def txn(txn_id, date, amount=5.0, hour=1):
    return (txn_id, 1, amount, " Completed ", date, "on-line", "app", at(hour))


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_compaction_keeps_current_rows_and_survives_a_stop(spark, tmp_path, monkeypatch):
    table, schema = str(tmp_path / "t"), spark.createDataFrame([], "k long, v string").schema

    def current():
        return rows(versions.read_current(spark, table, schema, ["k"]))

    assert current() == []
    versions.write_batch(spark.createDataFrame([(1, "a"), (None, "n")], schema), table, 0)
    versions.write_batch(spark.createDataFrame([(1, None), (2, "b")], schema), table, 1)
    want = [(1, None), (2, "b"), (None, "n")]
    assert current() == want
    with monkeypatch.context() as stop:
        stop.setattr(versions, "publish", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            versions.compact(spark, table, schema, ["k"])
    assert current() == want
    for _ in range(2):
        versions.compact(spark, table, schema, ["k"])
        assert current() == want
    assert versions.read_versions(spark, table, schema).count() == 3
    versions.write_batch(spark.createDataFrame([(2, "c")], schema), table, 2)
    assert current() == [(1, None), (2, "c"), (None, "n")]


def test_stream_job_resumes_after_a_stop(spark, tmp_path, monkeypatch):
    data, work = str(tmp_path / "in"), str(tmp_path / "work")
    source = spark.createDataFrame([sale(1, 1), sale(2, 2, amount=None), sale(3, 3, customer=None)],
                                   PURCHASES_SCHEMA)
    source.coalesce(1).write.parquet(f"{data}/purchases.parquet")
    write = versions.write_batch

    def write_then_stop(*args):
        write(*args)
        raise RuntimeError("stopped")

    with monkeypatch.context() as stop:
        stop.setattr(versions, "write_batch", write_then_stop)
        with pytest.raises(PySparkException):
            jobs.compact_customer_totals(spark, data, work)
    want = [(1, 2, 10.0, at(2)), (None, 1, 10.0, at(3))]
    assert rows(jobs.compact_customer_totals(spark, data, work)) == want
    spark.createDataFrame([sale(4, 4, amount=2.5)], PURCHASES_SCHEMA).coalesce(1).write.mode(
        "append").parquet(f"{data}/purchases.parquet")
    want[0] = (1, 3, 12.5, at(4))
    assert rows(jobs.compact_customer_totals(spark, data, work)) == want


def test_restartable_load_continues_in_its_work_folder(spark, tmp_path):
    data, work = str(tmp_path / "in"), str(tmp_path / "work")
    for n in (1, 2):
        spark.createDataFrame([sale(n, n)], PURCHASES_SCHEMA).coalesce(1).write.mode(
            "append").parquet(f"{data}/purchases.parquet")
        assert jobs.restartable_sales_load(spark, data, work).count() == n


def test_replay_loads_repairable_dates_once(spark, tmp_path):
    feed = [txn(1, "2026-01-05"), txn(2, " 2026/01/06"), txn(3, "07-01-2026"), txn(4, "2026/02/30"),
            txn(5, "2026/01/06", amount=None), txn(6, "n/a"), txn(7, None), txn(8, "7-1-2026")]
    source, base = str(tmp_path / "txns"), str(tmp_path / "out")
    spark.createDataFrame(feed, TXNS_SCHEMA).write.parquet(source)
    got = rows(ingest.run_replay(spark, source, base))
    assert [(r[0], r[3], str(r[4]), r[6]) for r in got] == [
        (2, "completed", "2026-01-06", "ONLINE"), (3, "completed", "2026-01-07", "ONLINE")]
    schema = spark.read.parquet(f"{base}/quarantine/batch_id=0").schema
    for _ in range(2):
        waiting = versions.read_versions(spark, f"{base}/quarantine", schema)
        assert [r[0] for r in rows(waiting)] == [4, 5, 6, 7, 8]
        assert spark.read.parquet(f"{base}/silver").count() == 3
        ingest.replay_quarantined(spark, f"{base}/silver", f"{base}/quarantine", schema)


def test_larger_tables_are_dealt_out_into_more_parts(spark, monkeypatch):
    monkeypatch.setattr(versions, "ROWS_PER_TASK", 10)
    numbers = spark.range(600).select((F.col("id") % 300).alias("id"), F.col("id").alias("n"))
    found = versions.newest(numbers, ["id"], ["n"])
    assert found.rdd.getNumPartitions() == 60
    assert rows(found) == sorted(((i, i + 300) for i in range(300)), key=str)
    feed = spark.createDataFrame([txn(i, "n/a") for i in range(500)], TXNS_SCHEMA)
    assert ingest.quarantine_bad_transactions(feed).rdd.getNumPartitions() == 50


def test_larger_feeds_of_transactions_are_flagged_in_more_parts(spark, monkeypatch):
    monkeypatch.setattr(versions, "ROWS_PER_TASK", 10)
    feed = spark.createDataFrame([txn(i, "2026-01-05") for i in range(500)], TXNS_SCHEMA)
    assert ingest.flag_transactions(feed).rdd.getNumPartitions() == 50


def test_larger_feeds_of_sales_are_flagged_in_more_parts(spark, monkeypatch):
    monkeypatch.setattr(versions, "ROWS_PER_TASK", 10)
    feed = spark.createDataFrame([sale(i, 1) for i in range(500)], PURCHASES_SCHEMA)
    assert ingest.flag_sales(feed).rdd.getNumPartitions() == 50


def test_ingest_without_a_good_row_is_empty(spark, tmp_path):
    spark.createDataFrame([txn(1, "n/a")], TXNS_SCHEMA).write.parquet(str(tmp_path / "txns"))
    silver = ingest.run_transactions_ingest(spark, str(tmp_path / "txns"), str(tmp_path / "silver"),
                                            str(tmp_path / "bad"))
    assert silver.columns == ingest.SILVER_TRANSACTION_COLUMNS and silver.count() == 0


def test_daily_report_is_replaced_by_later_runs(spark, tmp_path):
    data, work = str(tmp_path / "in"), str(tmp_path / "work")

    def deliver(sales, txns):
        for name, part, schema in (("purchases", sales, PURCHASES_SCHEMA), ("txns", txns, TXNS_SCHEMA)):
            spark.createDataFrame(part, schema).write.mode("append").parquet(f"{data}/{name}.parquet")
        return rows(jobs.gold_daily_report(spark, data, work))

    one = dt.date(2026, 1, 1)
    assert deliver([sale(1, 1), sale(2, 1, customer=2)], [txn(1, "2026-01-01"), txn(2, "2026-01-02")]) == [
        (one, 2, 20.0, 1, 5.0, 2), (dt.date(2026, 1, 2), 0, 0.0, 1, 5.0, 1)]
    # The second transaction turns out to belong to the first day.
    assert deliver([sale(2, 2, "FAILED", customer=2)], [txn(2, "2026-01-01", hour=2)]) == [
        (one, 1, 10.0, 2, 10.0, 1)]


def test_sample_does_not_depend_on_the_split(spark, tmp_path):
    feed = spark.range(5000).select(
        F.col("id").alias("transaction_id"), F.lit(1).alias("customer_id"),
        F.lit(5.0).alias("amount"), F.lit("completed").alias("status"),
        F.lit("2026-01-01").alias("transaction_date"), F.lit("online").alias("channel"))
    feed.coalesce(1).write.option("parquet.block.size", 4096).parquet(str(tmp_path / "t"))

    def sampled(size):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            row, = approx.sampled_tier_summary(spark.read.parquet(str(tmp_path / "t"))).collect()
            return row["sampled_rows"], round(row["avg_risk_est"], 9)
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")

    assert sampled("128m") == sampled("2k")
    assert 350 < sampled("128m")[0] < 650


def test_freshness_and_breaches_by_hand(spark):
    """Product p promises 4 hours on tables a and b; q lists no loaded table; r was never loaded."""
    products = spark.createDataFrame(
        [("p", None, ["s.a", "s.b", "s.a", "x"], 4), ("q", "o", [], 4), ("r", "o", ["s.c"], 4),
         ("none", "o", ["s.a"], None)], DATA_PRODUCTS_SCHEMA)
    loads = spark.createDataFrame([(n, "raw.x", f"s.{n}", None, None) for n in "abc"], LOAD_JOBS_SCHEMA)
    ends = [("a", 0), ("a", 6), ("a", 6), ("a", 10), ("b", 3), ("b", 8), ("c", None), ("gone", 20)]
    runs = spark.createDataFrame([(i, n, at(0), None if h is None else at(h), 1, 1)
                                  for i, (n, h) in enumerate(ends)], LOAD_RUNS_SCHEMA)
    got = {r[0]: tuple(r)[3:] for r in freshness.product_freshness_check(products, loads, runs).collect()}
    assert got == {"p": (2, 0, at(8), 12.0, False), "q": (0, 0, None, None, None),
                   "r": (1, 1, None, None, False)}
    # a is stale from 4 to 6 and from 14; b from 7 to 8 and from 12.
    breaches = freshness.product_sla_breaches(products, loads, runs).orderBy("breach_start")
    assert [tuple(r)[3:] for r in breaches.collect()] == [
        (at(4), at(6), 2.0), (at(7), at(8), 1.0), (at(12), None, 8.0)]
