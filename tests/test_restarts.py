"""Loads and streams stopped and rerun: nothing lost, nothing repeated.

The input rows are made up for the tests.
"""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerline.plans.loads import load_table, merge_into, restartable_copy
from ledgerline.sources.tables import PURCHASES_SCHEMA


def ts(hour):
    return dt.datetime(2026, 1, 1, hour, 0, 0)


def sale(sale_id, hour, status="COMPLETED", amount=10.0):
    return (sale_id, 1, amount, dt.date(2026, 1, 1), status, ts(hour))


@pytest.fixture
def folder():
    return tempfile.mkdtemp(prefix="ledgerline-restart-")


def write_part(spark, folder, name, rows):
    spark.createDataFrame(rows, PURCHASES_SCHEMA).coalesce(1).write.parquet(
        os.path.join(folder, "source", name))


def as_set(df):
    return sorted(tuple(r) for r in df.collect())


def test_load_table_append_doubles_and_limits_file_size(spark, folder):
    write_part(spark, folder, "part=1", [sale(i, 1) for i in range(25)])
    source, target = spark.read.parquet(os.path.join(folder, "source")), os.path.join(folder, "target")
    assert load_table(source, target, rows_per_file=10).count() == 25
    assert load_table(source, target, rows_per_file=10).count() == 50
    counts = spark.read.parquet(target).groupBy(F.input_file_name()).count().collect()
    assert max(r["count"] for r in counts) <= 10
    assert load_table(source, target, mode="overwrite").count() == 25


def test_restartable_copy_resumes_without_repeats(spark, folder):
    source = os.path.join(folder, "source")
    target, checkpoint = os.path.join(folder, "target"), os.path.join(folder, "ck")
    write_part(spark, folder, "a", [sale(1, 1), sale(1, 1), sale(2, 2)])
    write_part(spark, folder, "b", [sale(3, 3)])
    first = restartable_copy(spark, source, PURCHASES_SCHEMA, target, checkpoint,
                             max_files_per_trigger=1)
    assert first.count() == 4
    write_part(spark, folder, "c", [sale(4, 4), sale(2, 5, "FAILED")])
    again = restartable_copy(spark, source, PURCHASES_SCHEMA, target, checkpoint)
    assert as_set(again) == as_set(spark.read.schema(PURCHASES_SCHEMA)
                                   .option("recursiveFileLookup", "true").parquet(source))
    assert restartable_copy(spark, source, PURCHASES_SCHEMA, target, checkpoint).count() == 6


def test_upsert_any_order_and_reapply(spark, folder):
    b1 = spark.createDataFrame([sale(1, 1), sale(2, 2)], PURCHASES_SCHEMA)
    b2 = spark.createDataFrame([sale(1, 3, "FAILED"), sale(3, 1)], PURCHASES_SCHEMA)
    b3 = spark.createDataFrame([sale(1, 2, "PENDING"), sale(1, 3, "FAILED")], PURCHASES_SCHEMA)
    want = [sale(1, 3, "FAILED"), sale(2, 2), sale(3, 1)]
    root = os.path.join(folder, "t1")
    for v, batch in enumerate([b1, b2, b3, b2, b1]):
        merged = merge_into(spark, root, batch, "sale_id", "recorded_at", v)
    assert as_set(merged) == sorted(want)
    root = os.path.join(folder, "t2")
    for v, batch in enumerate([b3, b1, b2]):
        merged = merge_into(spark, root, batch, "sale_id", "recorded_at", v)
    assert as_set(merged) == sorted(want)
