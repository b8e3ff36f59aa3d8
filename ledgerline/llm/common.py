"""What the corpus operators share: reading documents, saved steps, spans of text."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import fresh_path

# ASCII white space as a regular-expression class body.
SPACE = r"\x20\x09-\x0D"


# A column that an operator adds to documents for a while.
SCRATCH = "__content"
# Removes what a query shuffled as soon as it ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table of a folder."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def saved(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written to a new folder under the shared checkpoint folder and read back.

    This cuts the lineage in a way that outlives any executor, and fixes values
    such as row numbers that a recomputation might deal out differently.  What was
    shuffled for it is not needed again, and would stay on disk as long as the session
    remembers the frame.
    """
    spark = frame.sparkSession
    path = fresh_path(spark, name)
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        frame.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(frame.schema).parquet(path)


def whole_text(column: str = "text") -> Column:
    """The text, with NULL as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def row_key(content: Column) -> Column:
    """Names a row by its doc_id, NULL too, and a column that stands for its text."""
    return F.concat_ws(":", content.cast("string"), F.coalesce(F.col("doc_id").cast("string"), F.lit("none")))


def keep_rows(docs: DataFrame, content: Column, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose :func:`row_key` is in ``kept.key``, once each, with all columns."""
    keyed = docs.select(row_key(content).alias("key"), F.struct(*(
        F.col(f"`{name}`") for name in docs.columns if name != SCRATCH)).alias("doc"))
    return keyed.join(kept, "key").dropDuplicates(["key"]).select("doc.*")


def text_groups(batch: pa.RecordBatch, most_bytes: int) -> Iterator[tuple[pa.Array, pa.Array]]:
    """A batch of (id, text) as slices of about ``most_bytes`` of text, NULL texts as empty ones."""
    names, texts = batch.column(0), pc.fill_null(batch.column(1), "")
    if not len(texts):
        return
    part = pc.divide(pc.cumulative_sum(pc.binary_length(texts).cast("int64")), most_bytes)
    runs = pc.run_end_encode(part, run_end_type=pa.int64()).run_ends.to_pylist()
    for start, end in zip([0, *runs], runs):
        yield names[start:end], texts[start:end]
