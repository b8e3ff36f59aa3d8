"""Customer analytics against rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F
from ledgerline.operators.windows import running_sum
from ledgerline.sources.tables import PURCHASES_SCHEMA


def day(n):
    return dt.date(2026, 3, n)


def purchases(spark):
    rows = [(1, 1, 10.0, 1), (2, 1, 30.0, 1), (3, 1, 50.0, 3), (4, 1, None, 4), (5, 2, 90.0, 2)]
    rows = [(i, c, a, day(d), "COMPLETED", dt.datetime(2026, 3, d)) for i, c, a, d in rows]
    rows.append((6, 2, 500.0, day(1), "FAILED", dt.datetime(2026, 3, 1)))
    return spark.createDataFrame(rows, PURCHASES_SCHEMA)


def test_one_groups_amounts_leave_other_sums_exact(spark):
    rows = [(1, 1, math.nan), (2, 1, 10.25), (2, 2, 0.5), (3, 1, 1e17), (4, 1, 10.25), (4, 2, None)]
    df = spark.createDataFrame(rows, "customer long, place long, amount double")
    got = {(r[0], r[1]): r[3] for r in running_sum(df, ["customer"], [F.col("place")], "amount", "total", 1).collect()}
    assert math.isnan(got.pop((1, 1)))
    assert got == {(2, 1): 10.25, (2, 2): 10.75, (3, 1): 1e17, (4, 1): 10.25, (4, 2): 10.25}
