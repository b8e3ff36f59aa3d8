"""Activity, attribution and run-log operators against rows worked out by hand, all made up."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerline import jobs
from ledgerline.operators import activity, load_runs, quality
from ledgerline.sources import versions
from ledgerline.sources.tables import (
    DATA_CONTRACTS_SCHEMA, EVENTS_SCHEMA, LOAD_JOBS_SCHEMA, LOAD_RUNS_SCHEMA, PURCHASES_SCHEMA)


def day(n):
    return dt.date(2026, 1, 1) + dt.timedelta(n - 1)


def at(days=0, **time):
    return dt.datetime(2026, 1, 1) + dt.timedelta(days, **time)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_whole_numbers_need_a_zero_after_the_point(spark):
    texts = ["4", "4.", "4.0", " +4.00 ", "4.5", ".0", "-0.", None]
    df = spark.createDataFrame([(text, "owner", text, []) for text in texts], DATA_CONTRACTS_SCHEMA)
    found = {r["sla_hours"]: (r["sla_value"], r["errors"][-1:]) for r in quality.validate_contracts(df).collect()}
    wrong = (None, ["sla_hours not an integer"])
    assert found == {"4": (4, []), "4.": wrong, "4.0": (4, []), " +4.00 ": (4, []), "4.5": wrong, ".0": wrong,
                     "-0.": wrong, None: (None, ["sla_hours missing"])}


def test_rolling_active_customers(spark):
    sold = [(1, 1), (1, 1), (1, 4), (2, 2), (1, 8), (None, 3), (3, None)]
    df = spark.createDataFrame([(i, c, 1.0, d and day(d), "COMPLETED", at()) for i, (c, d) in enumerate(sold)]
                               + [(9, 9, 1.0, day(20), "FAILED", at())], PURCHASES_SCHEMA)
    # With 3 days, a sale on day 4 right after the last active day goes on, one on day 8 starts anew.
    assert rows(activity.rolling_active_customers(df, days=3)) == [
        (day(1), 1, 1, 0), (day(2), 2, 1, 0), (day(3), 2, 0, 0), (day(4), 2, 0, 0), (day(5), 1, 0, 1),
        (day(6), 1, 0, 0), (day(7), 0, 0, 1), (day(8), 1, 1, 0)]
    assert rows(activity.rolling_active_customers(df.limit(0))) == []


def test_sales_go_to_the_last_transaction_before_their_day(spark):
    sales = spark.createDataFrame([
        (1, 1, day(5), 10.0, "COMPLETED"), (2, 1, day(5), 20.0, "COMPLETED"), (3, 1, day(2), 5.0, "COMPLETED"),
        (4, 2, day(9), 5.0, "COMPLETED"), (5, 1, day(5), 5.0, "FAILED")],
        "sale_id long, customer_id long, sale_date date, amount double, status string")
    moved = spark.createDataFrame([
        (10, 1, day(2), "A", at(1), "completed"), (11, 1, day(4), "B", at(1), "completed"),
        (12, 1, day(4), None, at(2), "completed"), (13, 1, day(5), "C", at(9), "completed"),
        (14, 1, day(4), "D", at(3), "pending"), (15, None, day(1), "E", at(9), "completed")],
        "transaction_id long, customer_id long, transaction_date date, channel_norm string, "
        "ingested_at timestamp, status string")
    none = (None,) * 4
    assert [r[:1] + r[4:] for r in rows(activity.sale_channel_attribution(sales, moved))] == [
        (1, 12, day(4), None, 1), (2, 12, day(4), None, 1), (3, *none), (4, *none)]


def events(spark, found):
    return spark.createDataFrame([(i, moment, user, kind, None, None) for i, moment, user, kind in found], EVENTS_SCHEMA)


def test_funnel_steps_must_follow_each_other_in_time(spark):
    found = [(1, at(), 1, "signup"), (2, at(1), 1, "view"), (3, at(2), 1, "click"), (4, at(7), 1, "purchase"),
             (5, at(), 2, "signup"), (6, at(1), 2, "click"), (7, at(2), 2, "view"), (8, at(2), 2, "click"),
             (9, at(1), 3, "signup"), (10, at(1), 3, "view"), (11, at(8, seconds=1), 3, "view"), (12, at(), 4, "view"),
             (13, at(1), 5, "signup"), (14, at(3), 5, "signup"), (15, at(8), 5, "view"), (None, None, 5, "view")]
    assert rows(activity.signup_purchase_funnel(events(spark, found + found[:3]))) == [
        (day(1), 2, 2, 1, 1, 0.5), (day(2), 2, 1, 0, 0, 0.0)]


def runs(spark, found):
    return spark.createDataFrame([(i, load, start, end, read, read) for i, load, start, end, read in found], LOAD_RUNS_SCHEMA)


def test_write_conflicts(spark):
    catalog = spark.createDataFrame([("a", "raw.x", "gold.t", None, None), ("b", "raw.y", "gold.t", None, None),
                                     ("c", "raw.y", "gold.u", None, None)], LOAD_JOBS_SCHEMA)
    found = [(1, "a", at(hours=1), at(hours=5), 1), (2, "b", at(hours=2), at(hours=3), 1),
             (3, "a", at(hours=2), at(hours=4), 1), (4, "b", at(hours=5), at(hours=6), 1),
             (5, "a", at(hours=23), at(3), 1), (6, "b", at(2), at(2, hours=1), 1), (7, "c", at(hours=1), at(hours=5), 1),
             (8, "gone", at(hours=1), at(hours=5), 1), (9, "a", at(hours=2), None, 1), (10, "a", at(hours=2), at(hours=2), 1)]
    clashes = load_runs.load_write_conflicts(catalog, runs(spark, found + found[:2]))
    assert {r["run_id"]: (r["conflicting_runs"], r["overlap_seconds"]) for r in clashes.collect()} == {
        1: (2, 7200.0), 2: (2, 3600.0), 3: (2, 7200.0), 5: (1, 3600.0), 6: (1, 3600.0)}


def test_volume_alerts(spark):
    found = [(1, "a", at(), at(1), 100), (2, "a", at(1), at(1), 10), (3, "a", at(7), at(8), 49),
             (4, "a", at(7, seconds=1), at(8), 14), (5, "a", at(20), at(21), 0), (6, "b", at(1), at(1), 0),
             (7, "a", at(1), None, 10**6), (8, "a", at(1), at(2), None)]
    # Run 3 sees runs 1 and 2, with a median of 55; run 4 sees 2 and 3, as run 1 is over a week old.
    assert rows(load_runs.load_volume_alerts(runs(spark, found + found[:3]))) == [
        (2, "a", at(1), 10, 100.0, 1), (4, "a", at(7, seconds=1), 14, 29.5, 2)]


def write(df, folder, number):
    df.coalesce(1).write.mode("append" if number else "errorifexists").parquet(folder)


@pytest.mark.parametrize("stopped", [False, True])
def test_sessions_over_several_deliveries(spark, tmp_path, monkeypatch, stopped):
    found = [(1, at(), 1, "view"), (2, at(minutes=29, seconds=59), 1, "purchase"), (3, at(minutes=59, seconds=59), 1, "view"),
             (4, at(hours=2), 2, "view"), (4, at(hours=2), 2, "view"), (5, at(hours=2, minutes=20), 2, None),
             (6, at(hours=2, minutes=40), 2, "purchase"), (7, at(hours=9), 1, "view"), (8, None, 1, "view")]
    data, work = str(tmp_path / "in"), str(tmp_path / "work")
    for number, part in enumerate((found[:2], found[2:5], found[5:])):
        write(events(spark, part), f"{data}/events.parquet", number)
        if stopped and number == 1:
            with monkeypatch.context() as stop:
                stop.setattr("ledgerline.streaming.carried.summarise_sessions", lambda *_: 1 / 0)
                with pytest.raises(Exception):
                    jobs.stream_user_sessions(spark, data, work)
        result = rows(jobs.stream_user_sessions(spark, data, work))
    late = at(minutes=59, seconds=59)
    assert result == sorted([
        (1, at(), at(minutes=29, seconds=59), 2, 1), (1, late, late, 1, 0),
        (2, at(hours=2), at(hours=2, minutes=40), 3, 1), (1, at(hours=9), at(hours=9), 1, 0)], key=str)
    assert versions.read_versions(spark, f"{work}/stream_user_sessions/sink/open", EVENTS_SCHEMA).where(
        "batch_id = 2").count() == 1


def test_silent_customers_are_told_once_due(spark, tmp_path):
    data, work = str(tmp_path / "in"), str(tmp_path / "work")

    def deliver(number, *sold):
        write(spark.createDataFrame([(i, c, 1.0, None, status, moment) for i, (c, moment, status) in enumerate(sold)],
                                    PURCHASES_SCHEMA), f"{data}/purchases.parquet", number)
        return rows(jobs.stream_silent_customers(spark, data, work))

    done = "COMPLETED"
    assert deliver(0, (1, at(), done), (2, at(), done), (None, at(), done)) == []
    # Exactly 30 days later customer 1 is still in time, and customer 2 falls silent.
    told = deliver(1, (1, at(30), done), (1, at(30), done), (2, at(30), "FAILED"))
    assert told == [(2, at(), at(30), None)]
    assert deliver(2, (3, at(59), done)) == told
    assert deliver(3, (2, at(61), done), (1, at(61), "FAILED")) == [(1, at(30), at(60), None), (2, at(), at(30), at(61))]
