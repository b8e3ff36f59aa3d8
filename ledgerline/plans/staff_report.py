"""The scheduled staff report: band every engineer, then summarise per domain.

One entry point, run as a single job task in a ``dev`` or ``prod`` environment:

    python -m ledgerline.plans.staff_report --data-dir DIR --output DIR [--env prod]

The job name carries the environment; outputs go to a new
``<output>/<env>/run=<time>/`` folder per run.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.staff import band_staff, domain_summary
from ledgerline.sources.tables import read_table

ENVIRONMENTS = ("dev", "prod")
DEFAULT_ENVIRONMENT = "dev"
JOB_NAME = "staff_report_job"


def job_name(environment: str = DEFAULT_ENVIRONMENT) -> str:
    if environment not in ENVIRONMENTS:
        raise ValueError(f"environment must be one of {ENVIRONMENTS}, not {environment!r}")
    return f"[{environment}] {JOB_NAME}"


def run_staff_report(spark: SparkSession, data_dir: str, output_dir: str,
                     environment: str = DEFAULT_ENVIRONMENT) -> DataFrame:
    """Write the banded staff rows and the per-domain summary; return the summary.

    Each run writes into a new ``run=<time>`` folder under
    ``<output_dir>/<environment>``, so earlier runs stay as they were.  The
    summary groups by the raw domain, as written, not the upper-cased one.
    """
    spark.sparkContext.setJobGroup(job_name(environment), "staff report", interruptOnCancel=True)
    try:
        return _write_report(spark, data_dir, output_dir, environment)
    finally:
        for name in ("spark.jobGroup.id", "spark.job.description", "spark.job.interruptOnCancel"):
            spark.sparkContext.setLocalProperty(name, None)


def _write_report(spark: SparkSession, data_dir: str, output_dir: str, environment: str) -> DataFrame:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    root = f"{output_dir.rstrip('/')}/{environment}/run={stamp}"
    banded = band_staff(read_table(spark, data_dir, "engineers"))
    banded.write.parquet(f"{root}/staff_banded")
    summary = domain_summary(spark.read.parquet(f"{root}/staff_banded"))
    summary.write.parquet(f"{root}/domain_summary")
    return spark.read.parquet(f"{root}/domain_summary").orderBy(F.col("total_pipelines").desc())


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--data-dir", required=True)
    parser.add_argument("--output", required=True)
    parser.add_argument("--env", default=DEFAULT_ENVIRONMENT, choices=ENVIRONMENTS)
    args = parser.parse_args(argv)
    from ledgerline.session import build_session
    spark = build_session(job_name(args.env))
    run_staff_report(spark, args.data_dir, args.output, args.env).show(truncate=False)


if __name__ == "__main__":
    main()
