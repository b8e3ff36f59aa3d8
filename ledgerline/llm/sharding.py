"""Sharding by weighted rendezvous hashing.

Every shard draws a score from the record's key, and the best score wins.  A
new shard changes only the records it wins itself, so growing a set of shards
moves the fewest rows possible.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import read_documents, saved, whole_text

DEFAULT_SHARDS = 16
# Each shard's rows are numbered in this many independent blocks.
BLOCKS = 256


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0-based) of ``key``; shard i gets a share in proportion to ``weights[i]``."""
    def score(shard: int, weight: float) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11)
        return -F.log((bits + 0.5) / float(2**53)) / float(weight)

    return F.array_min(F.array(*(
        F.struct(score(i, w).alias("score"), F.lit(i).alias("shard"))
        for i, w in enumerate(weights))))["shard"]


def shard_documents(docs: DataFrame, weights: Sequence[float] = (1.0,) * DEFAULT_SHARDS,
                    new_weight: float = 1.0) -> DataFrame:
    """Every row's shard and its place there.

    Returns doc_id, size (UTF-8 bytes of the text plus 1), text_crc32, law
    ('key': doc_id and the shards alone decide), shard, slot (0, 1, ... within
    the shard) and grown_shard (the shard once one of ``new_weight`` is added).
    NULL text has no bytes.  Rows with a NULL doc_id share one shard, as do
    rows that repeat a doc_id.  Other columns are ignored.
    """
    text = F.encode(whole_text(), "UTF-8")
    placed = saved(docs.select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        rendezvous_shard(F.col("doc_id"), weights).alias("shard"),
        rendezvous_shard(F.col("doc_id"), [*weights, new_weight]).alias("grown_shard"),
    ).withColumn("block", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(BLOCKS))), "shards")
    # One row per shard and block: at most shards x BLOCKS rows.
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "block").count().select(
        "shard", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("shard", "block").orderBy("doc_id", "text_crc32", "size")
    return (placed.withColumn("place", F.row_number().over(within) - 1)
            .join(F.broadcast(starts), ["shard", "block"])
            .select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
                    (F.col("start") + F.col("place")).cast("long").alias("slot"), "grown_shard"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents dealt to 16 equal shards."""
    return shard_documents(read_documents(spark, data_dir))
