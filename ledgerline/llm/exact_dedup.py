"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest.  A delivery of documents is
reduced to one row per digest, anti-joined with the index by a sort-merge join,
and what is left is appended, so a text is admitted once however many
deliveries repeat it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import SPACE, keep_rows, read_documents, row_key, saved, whole_text
from ledgerline.session import fresh_path

# Rows of one text are spread over this many keys when its keeper is looked up,
# so that a text that makes up much of the corpus is no single task's work.
SALTS = 256


def normalised(text: Column) -> Column:
    """``text`` with every run of white space replaced by one space.

    The pattern leaves single spaces alone, since replacing them changes nothing.
    """
    return F.regexp_replace(text, rf"[\x09-\x0D][{SPACE}]*|\x20[{SPACE}]+", " ")


def text_digest(text: Column) -> Column:
    """SHA-256 of the normalised text as 32 bytes."""
    return F.unhex(F.sha2(normalised(text), 256))


def index_buckets(spark: SparkSession, index: str, buckets: int | None = None) -> int:
    """The number of buckets of the index at path ``index``, which it keeps for good.

    A new index gets ``buckets``, or else as many as the session has shuffle partitions.
    """
    path = f"{index}/buckets"
    try:
        return spark.read.schema("buckets int").parquet(path).first()["buckets"]
    except AnalysisException:
        count = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        spark.createDataFrame([(count,)], "buckets int").coalesce(1).write.parquet(path)
        return count


@contextmanager
def index_table(spark: SparkSession, index: str, buckets: int | None = None) -> Iterator[str]:
    """The name of a table over the digest index at path ``index``, until the block ends.

    Only the name goes away then; the index stays.
    """
    table = f"digest_index_{uuid.uuid4().hex}"
    spark.sql(f"CREATE TABLE {table} (digest BINARY, keep_id BIGINT) USING parquet "
              f"CLUSTERED BY (digest) SORTED BY (digest) INTO {index_buckets(spark, index, buckets)} BUCKETS "
              f"LOCATION '{index}/digests'")
    try:
        yield table
    finally:
        spark.sql(f"DROP TABLE {table}")


def deduplicate(docs: DataFrame, index: str, buckets: int | None = None) -> DataFrame:
    """Admit ``docs`` to the index at path ``index``, made if need be, and say of every row which document stands for its text.

    Returns one row per input row: doc_id, keep_id (the document that stays),
    group_size (rows of this delivery with the text), kept, text_sha256.  Of
    equal texts the smallest doc_id stays; a NULL doc_id comes last; of rows
    that repeat a doc_id and its text, one is kept.  NULL text counts as empty.
    If an earlier delivery brought the text, its document stays and none of
    this delivery is kept, unless it is that document again: a delivery run a
    second time, say after a stop, gets the same answers.  Other columns are
    ignored; no rows give no rows.
    """
    spark = docs.sparkSession
    rows = saved(
        docs.select("doc_id", text_digest(whole_text()).alias("digest"))
        .withColumn("row", F.monotonically_increasing_id()), "digests"
    ).withColumn("salt", F.pmod("row", F.lit(SALTS)))
    place = F.struct(F.isnull("doc_id").alias("unknown"), "doc_id", "row")
    parts = rows.groupBy("digest", "salt").agg(
        F.min(place).alias("first"), F.count("*").alias("n"))
    groups = saved(parts.groupBy("digest").agg(
        F.min("first").alias("first"), F.sum("n").alias("group_size")), "digest-groups")
    with index_table(spark, index, buckets) as table:
        (groups.select("digest", F.col("first.doc_id").alias("keep_id"))
         .join(spark.table(table).hint("merge"), "digest", "left_anti")
         .write.insertInto(table))
        keepers = saved(parts.select("digest", "salt").join(groups, "digest")
                        .join(spark.table(table).hint("merge"), "digest"), "keepers")
    return rows.join(keepers, ["digest", "salt"]).select(
        "doc_id", "keep_id", "group_size",
        ((F.col("row") == F.col("first.row")) & F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def dedup_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stands for its text, from an index that starts empty."""
    return deduplicate(read_documents(spark, data_dir), fresh_path(spark, "digest-index"))


def unique_documents(docs: DataFrame, index: str) -> DataFrame:
    """The rows of ``docs`` that :func:`deduplicate` keeps, with all their columns."""
    kept = deduplicate(docs, index).where("kept").select(row_key(F.col("text_sha256")).alias("key"))
    return keep_rows(docs, F.sha2(normalised(whole_text()), 256), kept)
