"""What a saved step leaves on disk."""

from __future__ import annotations

import time

from ledgerline.llm.common import SHUFFLE_CLEANUP, saved


def shuffled_files(spark) -> set[str]:
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {path for path in disk.getAllFiles().mkString("\n").split("\n") if "/shuffle_" in path}


def test_saved_steps_leave_nothing_shuffled(spark):
    before, setting = shuffled_files(spark), spark.conf.get(SHUFFLE_CLEANUP)
    counts = saved(spark.range(1000).selectExpr("id % 10 AS k").groupBy("k").count(), "counts")
    end = time.monotonic() + 20
    while shuffled_files(spark) - before and time.monotonic() < end:
        time.sleep(0.1)
    assert not shuffled_files(spark) - before
    assert spark.conf.get(SHUFFLE_CLEANUP) == setting
    assert {tuple(row) for row in counts.collect()} == {(k, 100) for k in range(10)}
