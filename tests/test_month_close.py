"""Month close over made-up sales that come in deliveries, with late and corrected rows."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerline.plans import month_close
from ledgerline.sources import versions
from ledgerline.sources.tables import PURCHASES_SCHEMA


def row(sale_id, sold, recorded, amount=10.0, status="COMPLETED", customer=1):
    def day(month_and_day):
        return month_and_day and dt.date(2026, *month_and_day)
    return sale_id, customer, amount, day(sold), status, dt.datetime(2026, *recorded)


ROWS = [
    row(1, (1, 5), (1, 5)), row(2, (1, 6), (1, 6)), row(2, (1, 6), (1, 6)), row(3, (1, 7), (1, 7), status=" completed "),
    row(4, (1, 8), (1, 8), status="PENDING"), row(5, (1, 9), (1, 9)), row(6, (1, 9), (1, 10), amount=None),
    row(5, (2, 1), (2, 2)),  # moved to February before January closed
    row(7, (1, 31), (2, 5, 23, 59), amount=7.0),
    row(8, (1, 31), (2, 6), amount=8.0),  # as late as the close itself
    row(1, (1, 5), (2, 10), amount=12.0), row(2, (1, 6), (2, 11), status="FAILED"), row(4, (1, 8), (2, 12)),
    row(3, None, (3, 1)), row(9, (2, 3), (3, 5)), row(5, (1, 9), (3, 9)), row(10, (3, 1), (3, 10)),
]
# January closed with sales 1, 2, 3 and 7; now it has 1 (changed), 4, 5, 7 and 8.
JANUARY = ("2026-01", 4, 37.0, 5, 47.0, 6)
# February closed with 5 and 9; then 5 went back to January.
FEBRUARY = ("2026-02", 2, 20.0, 1, 10.0, 1)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("cuts", [[], [3, 9], [8, 9, 10, 14, 15]])
def test_split_into_deliveries_changes_nothing(spark, tmp_path, cuts):
    for number, (start, end) in enumerate(zip([0, *cuts], [*cuts, len(ROWS)])):
        delivery = spark.createDataFrame(ROWS[start:end], PURCHASES_SCHEMA)
        got = rows(month_close.apply_delivery(spark, str(tmp_path), delivery, number))
    assert got == [JANUARY, FEBRUARY]
    again = month_close.apply_delivery(spark, str(tmp_path), delivery, number)
    assert rows(again) == got
    empty = month_close.apply_delivery(spark, str(tmp_path), delivery.limit(0), number + 1)
    assert rows(empty) == got


def test_a_stopped_delivery_is_applied_again(spark, tmp_path, monkeypatch):
    first, second = (spark.createDataFrame(part, PURCHASES_SCHEMA) for part in (ROWS[:9], ROWS[9:]))
    assert rows(month_close.apply_delivery(spark, str(tmp_path), first, 0)) == []
    write = versions.write_batch

    def stop_before_sales(batch, table, batch_id):
        if table.endswith("/sales"):
            raise RuntimeError("stopped")
        write(batch, table, batch_id)

    with monkeypatch.context() as stop:
        stop.setattr(versions, "write_batch", stop_before_sales)
        with pytest.raises(RuntimeError):
            month_close.apply_delivery(spark, str(tmp_path), second, 1)
    assert rows(month_close.apply_delivery(spark, str(tmp_path), second, 1)) == [JANUARY, FEBRUARY]


def test_no_sales_close_no_month(spark, tmp_path):
    assert rows(month_close.apply_delivery(spark, str(tmp_path), spark.createDataFrame([], PURCHASES_SCHEMA), 0)) == []
