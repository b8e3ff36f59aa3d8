"""The command-line runner lists and runs jobs."""

import contextlib
import io

from ledgerline import __main__ as cli


def test_lists_every_job():
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        cli.main(["--list"])
    names = [line.split()[0] for line in out.getvalue().splitlines()]
    assert "top_days_with_change" in names and "stream_tier_summary" in names
    assert all(not n.startswith("_") for n in names)
    assert all(len(line.split()) > 1 for line in out.getvalue().splitlines())


def test_runs_a_job(spark, sf_dir):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        cli.main(["domain_summary", sf_dir, "--show", "3"])
    assert "total_pipelines" in out.getvalue()


def test_explains_a_job(spark, sf_dir):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        cli.main(["tier_summary_native", sf_dir, "--explain"])
    assert "PushedFilters" in out.getvalue()
