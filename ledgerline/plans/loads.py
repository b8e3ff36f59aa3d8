"""Table loads: a plain copy, a restartable incremental copy, and a keyed upsert.

Targets are Parquet folders.  Nothing here replaces existing data unless the
caller asks for it with ``mode="overwrite"``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerline.sources import versions
from ledgerline.sources.tables import limit_batches, stream_path


def load_table(source: DataFrame, target: str, rows_per_file: int = 10_000,
               mode: str = "append") -> DataFrame:
    """Write ``source`` to the Parquet folder ``target`` and return the whole target.

    ``append`` adds to what the target holds, so a second run doubles every
    row; ``overwrite`` replaces it.  No written file holds more than
    ``rows_per_file`` rows.
    """
    source.write.option("maxRecordsPerFile", rows_per_file).parquet(target, mode=mode)
    return source.sparkSession.read.parquet(target)


def restartable_copy(spark: SparkSession, source_path: str, schema: T.StructType,
                     target_path: str, checkpoint_path: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Incrementally copy new source files into the target; safe to stop and rerun.

    A file-source stream with a checkpoint remembers which source files were
    copied, and the file sink commits each batch in its own log, so a run that
    stops part-way leaves no partial batch visible and the next run resumes
    where the last committed batch ended: every source row lands exactly once.
    Each call processes everything available, then returns the target.
    """
    reader = limit_batches(spark.readStream.schema(schema).option("recursiveFileLookup", "true"),
                           max_files_per_trigger)
    query = (reader.parquet(stream_path(source_path))
             .writeStream.format("parquet")
             .option("checkpointLocation", checkpoint_path)
             .trigger(availableNow=True)
             .start(target_path))
    query.awaitTermination()
    return spark.read.schema(schema).parquet(target_path)


def merge_into(spark: SparkSession, target_path: str, updates: DataFrame, key: str,
               order_col: str, batch_id: int) -> DataFrame:
    """Merge ``updates`` into the table at ``target_path`` and return its current rows.

    A merge only appends the batch's newest row per key; what the table holds
    stays as it is, and reading picks the latest ``order_col`` per key.  Merging a
    batch again replaces its own rows.  Run :func:`ledgerline.sources.versions.compact`
    with the same key and order from time to time to keep reads short.
    """
    versions.write_batch(versions.newest(updates, [key], [order_col]), target_path, batch_id)
    return versions.read_current(spark, target_path, updates.schema, [key], [order_col])


# ---- reference SQL (DuckDB dialect) ------------------------------------------------

# A full copy, an incremental copy run to the end, and a merge of every sale all
# hold the same rows as the source: all rows for the copies, the latest
# recorded version per sale for the merge.
LOAD_TABLE_SQL = "SELECT * FROM purchases"

RESTARTABLE_SALES_LOAD_SQL = "SELECT * FROM purchases"

UPSERT_LATEST_SALES_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY sale_id ORDER BY recorded_at DESC) AS rn
  FROM purchases)
WHERE rn = 1"""
