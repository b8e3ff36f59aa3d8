"""Staff reports over the ``engineers`` table: seniority bands and domain totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.expressions import seniority_band


def band_staff(engineers: DataFrame) -> DataFrame:
    """Every engineer with ``seniority`` and the upper-cased ``domain_upper``."""
    return engineers.select(
        "engineer", "domain", "pipelines_managed",
        seniority_band("pipelines_managed").alias("seniority"),
        F.upper("domain").alias("domain_upper"))


def staff_seniority(engineers: DataFrame) -> DataFrame:
    """Banded engineers, most managed loads first."""
    return band_staff(engineers).orderBy(F.col("pipelines_managed").desc())


def domain_summary(staff: DataFrame) -> DataFrame:
    """Engineers, total and mean managed loads per raw domain, largest total first.

    Built from the unsorted rows: a sort before an aggregate is wasted work.
    """
    return (staff.groupBy("domain")
            .agg(F.count(F.lit(1)).alias("engineers"),
                 F.sum("pipelines_managed").alias("total_pipelines"),
                 F.avg("pipelines_managed").alias("avg_pipelines"))
            .orderBy(F.col("total_pipelines").desc()))


STAFF_SENIORITY_SQL = """
SELECT engineer, domain, pipelines_managed,
  CASE WHEN pipelines_managed >= 250 THEN 'Senior' WHEN pipelines_managed >= 150 THEN 'Mid'
       ELSE 'Junior' END AS seniority,
  upper(domain) AS domain_upper
FROM engineers ORDER BY pipelines_managed DESC
"""

DOMAIN_SUMMARY_SQL = """
SELECT domain, COUNT(*) AS engineers, CAST(SUM(pipelines_managed) AS BIGINT) AS total_pipelines,
  AVG(pipelines_managed) AS avg_pipelines
FROM engineers GROUP BY domain ORDER BY total_pipelines DESC
"""
