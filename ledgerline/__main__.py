"""Run one job from the command line.

    python -m ledgerline top_days_with_change /data/raw --show 20
    python -m ledgerline ingest_transactions_silver /data/raw --output /data/out/silver
    python -m ledgerline customer_ranking /data/raw --explain
    python -m ledgerline stream_sales_ingest /data/raw --work-dir /data/work
    python -m ledgerline --list

Without ``--output`` the first ``--show`` rows are printed; with it the whole
result is written as Parquet to that folder, which must not exist yet.
Loads and streams resume from ``--work-dir`` when it is given again.
"""

from __future__ import annotations

import argparse
import inspect

from ledgerline import jobs


def job_names() -> list[str]:
    return sorted(name for name, fn in vars(jobs).items()
                  if inspect.isfunction(fn) and not name.startswith("_")
                  and fn.__module__ == jobs.__name__)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m ledgerline", description="Run one job.")
    parser.add_argument("job", nargs="?", help="job name; see --list")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--output", help="write the result to this Parquet folder")
    parser.add_argument("--work-dir", help="folder where loads and streams keep their progress")
    parser.add_argument("--explain", action="store_true",
                        help="print the formatted physical plan instead of running the job")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default from spark-submit")
    args = parser.parse_args(argv)
    if args.list:
        for name in job_names():
            doc = " ".join((getattr(jobs, name).__doc__ or "").split())
            print(f"{name:36} {doc}")
        return
    if args.job not in job_names() or not args.data_dir:
        parser.error("give a job name from --list and a data folder")
    job, options = getattr(jobs, args.job), {}
    if args.work_dir:
        if "work_dir" not in inspect.signature(job).parameters:
            parser.error(f"{args.job} keeps no progress, so it takes no --work-dir")
        options["work_dir"] = args.work_dir
    from ledgerline.session import build_session
    spark = build_session(f"ledgerline {args.job}", master=args.master)
    result = job(spark, args.data_dir, **options)
    if args.explain:
        result.explain(mode="formatted")
    elif args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
