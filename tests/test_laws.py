"""Laws the results must satisfy, checked on the test tables and on clean generated rows."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.plans import ingest
from ledgerline.sources.tables import read_table


def test_vip_and_non_vip_partition_the_sales(spark, sf_dir):
    total = read_table(spark, sf_dir, "purchases").count()
    vip = jobs.vip_activity(spark, sf_dir).agg(F.sum("txns")).first()[0] or 0
    rest = jobs.non_vip_activity(spark, sf_dir).agg(F.sum("txns")).first()[0] or 0
    assert vip + rest == total


def test_last_running_total_is_the_customer_sum(spark, sf_dir):
    running = jobs.customer_running_total(spark, sf_dir)
    last = Window.partitionBy("customer_id").orderBy(
        F.col("sale_date").desc_nulls_last(), F.col("sale_id").desc(),
        F.col("running_total").desc_nulls_last())
    finals = (running.withColumn("n", F.row_number().over(last)).filter("n = 1")
              .select("customer_id", F.col("running_total").alias("final")))
    sums = running.groupBy("customer_id").agg(F.sum("amount").alias("total"))
    joined = finals.join(sums, finals["customer_id"].eqNullSafe(sums["customer_id"]))
    assert joined.count() == sums.count()
    assert joined.filter(~F.col("final").eqNullSafe(F.col("total"))).count() == 0


def test_ranking_laws(spark, sf_dir):
    ranked = jobs.customer_ranking(spark, sf_dir)
    n = ranked.count()
    assert ranked.filter((F.col("rank") > F.col("row_num"))
                         | (F.col("dense_rank") > F.col("rank"))).count() == 0
    assert sorted(r[0] for r in ranked.select("row_num").collect()) == list(range(1, n + 1))
    amounts = jobs.global_amount_rank(spark, sf_dir)
    m = amounts.count()
    stats = amounts.agg(F.min("row_num"), F.max("row_num"), F.countDistinct("row_num")).first()
    assert tuple(stats) == (1, m, m)


def test_ingest_ids_split_into_silver_and_quarantine(spark, sf_dir):
    txns = read_table(spark, sf_dir, "txns")
    result = ingest.ingest_transactions(txns)
    good = result.silver.select("transaction_id")
    bad = result.quarantine.select("transaction_id")
    assert good.intersect(bad).count() == 0
    assert good.union(bad).distinct().count() == txns.select("transaction_id").distinct().count()
    assert good.count() + bad.count() == txns.select("transaction_id").distinct().count()


def test_tier_counts_cover_every_completed_row(spark, sf_dir):
    completed = read_table(spark, sf_dir, "txns").filter(F.col("status") == "completed").count()
    summary = jobs.tier_summary_native(spark, sf_dir)
    assert summary.agg(F.sum("txn_count")).first()[0] == completed
