"""The history table of sales: every recorded version with the period in which it held."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.operators.sales import sales_version_history
from ledgerline.sources import versions


def apply_delivery(spark: SparkSession, table: str, delivery: DataFrame, batch_id: int) -> DataFrame:
    """Add a delivery of raw sales to the history at ``table`` and return the whole history.

    The raw versions are kept beside the history, since a late row can split a
    period that looked unchanged.  Only the sales in the delivery get new history
    rows; for each sale the rows of its last batch count.  Applying a delivery
    again replaces its own batch; later deliveries need higher numbers.
    """
    raw, history = f"{table}/raw", f"{table}/history"
    versions.write_batch(delivery.distinct(), raw, batch_id)
    touched = delivery.select("sale_id").distinct()
    known = versions.read_versions(spark, raw, delivery.schema).drop(versions.BATCH)
    rows = sales_version_history(known.join(touched, "sale_id", "left_semi"))
    versions.write_batch(rows, history, batch_id)
    last = F.max(versions.BATCH).over(Window.partitionBy("sale_id"))
    return (versions.read_versions(spark, history, rows.schema).withColumn("last", last)
            .filter(F.col(versions.BATCH) == F.col("last")).select(*rows.columns))
