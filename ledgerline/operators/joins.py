"""Membership joins (semi and anti).

Spark chooses the strategy: it broadcasts the keys when their size in bytes is
under its threshold, and otherwise shuffles both sides, where adaptive execution
can split a skewed key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _keys(right: DataFrame, key: str) -> DataFrame:
    return right.select(key).filter(F.col(key).isNotNull())


def semi_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left rows whose ``key`` equals some non-null right key; never multiplies rows."""
    return left.join(_keys(right, key), key, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left rows whose ``key`` equals no right key; NULL left keys are kept."""
    return left.join(_keys(right, key), key, "left_anti")
