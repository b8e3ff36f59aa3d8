"""Physical plans: what the optimizer must do for the operators to scale."""

import contextlib
import io

from ledgerline import jobs
from ledgerline.plans import ingest
from ledgerline.sources import versions
from ledgerline.sources.tables import read_table


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_native_paths_stay_in_the_jvm(spark, sf_dir):
    for name in ("enrich_native", "tier_summary_native", "flag_and_clean",
                 "channel_tier_matrix", "top_days_with_change"):
        text = plan_text(getattr(jobs, name)(spark, sf_dir))
        assert "EvalPython" not in text, name


def test_python_backends_are_batched_or_row_wise_as_asked(spark, sf_dir):
    assert "ArrowEvalPython" in plan_text(jobs.enrich_pandas(spark, sf_dir))
    assert "BatchEvalPython" in plan_text(jobs.enrich_udf(spark, sf_dir))


def test_status_filter_and_columns_reach_the_scan(spark, sf_dir):
    text = plan_text(jobs.tier_summary_native(spark, sf_dir))
    assert "EqualTo(status,completed)" in text
    assert "ReadSchema: struct<amount:double,status:string,channel:string>" in text


def test_top_n_limits_rows_per_key_before_the_shuffle(spark, sf_dir):
    for name in ("top_days_with_change", "top_transactions_per_customer"):
        text = plan_text(getattr(jobs, name)(spark, sf_dir))
        assert "WindowGroupLimit" in text, name


def test_small_vip_list_is_broadcast(spark, sf_dir):
    text = plan_text(jobs.vip_activity(spark, sf_dir))
    assert "BroadcastHashJoin" in text and "LeftSemi" in text


def test_top_k_does_not_sort_the_whole_table(spark, sf_dir):
    assert "TakeOrderedAndProject" in plan_text(jobs.top_transactions(spark, sf_dir))


def test_split_window_passes_do_not_shuffle_again(spark, sf_dir):
    for name in ("customer_running_total", "global_amount_rank"):
        text = plan_text(getattr(jobs, name)(spark, sf_dir))
        assert "hashpartitioning" not in text and "rangepartitioning" not in text, name
        assert "MapInArrow" in text and "BroadcastExchange" in text, name


def reading_stage(df) -> str:
    """The steps of the plan before rows are first dealt out."""
    return plan_text(df).split("\n\n")[0].rpartition("Exchange")[2]


def test_current_rows_are_found_after_they_are_dealt_out(spark, sf_dir):
    for name in ("transaction_revenue_totals", "duplicate_id_report", "quarantine_bad_transactions"):
        text = reading_stage(getattr(jobs, name)(spark, sf_dir))
        assert "Scan" in text and "Aggregate" not in text and "Sort" not in text, name


def test_silver_transactions_are_flagged_after_they_are_dealt_out(spark, sf_dir):
    text = reading_stage(ingest.flag_transactions(read_table(spark, sf_dir, "txns")))
    assert "Scan" in text and "Aggregate" not in text and "Sort" not in text


def test_silver_sales_are_flagged_after_they_are_dealt_out(spark, sf_dir):
    text = reading_stage(ingest.flag_sales(read_table(spark, sf_dir, "purchases")))
    assert "Scan" in text and "Aggregate" not in text and "Sort" not in text


def test_newest_versions_are_found_after_they_are_dealt_out(spark, sf_dir):
    feed = read_table(spark, sf_dir, "txns")
    text = reading_stage(versions.newest(feed, ["transaction_id"], ["ingested_at"]))
    assert "Scan" in text and "Aggregate" not in text and "Sort" not in text


def test_repaired_transactions_are_found_without_sorting_silver(spark, tmp_path):
    path = str(tmp_path / "silver")
    spark.range(100).withColumnRenamed("id", "transaction_id").write.parquet(path)
    silver = spark.read.parquet(path)
    found = ingest.silver_rows_of(silver, silver.where("transaction_id % 10 = 3"))
    text = plan_text(found)
    assert "ShuffledHashJoin" in text and "Sort" not in text
    assert sorted(r[0] for r in found.collect()) == list(range(3, 100, 10))
