"""Importance resampling: draws the documents that look most like a target set.

Runs of words are hashed into buckets.  How much more frequent a bucket is in the
target than in the corpus is its gain, and a document's weight is the mean gain of
its runs.  Random noise added to the weights makes the highest scores a weighted
sample without replacement.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from ledgerline.llm.common import read_documents, saved

# Words are runs of ASCII letters and digits and of any character above ASCII.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"

BUCKETS = 10_000
LONGEST_RUN = 2
LEAST_WORDS = 20
DRAWN_PERCENT = 25
SEED = 7

# Longer texts are read in pieces of about this many characters.
PIECE_CHARS = 1 << 20


def _pieces(text: str) -> Iterator[str]:
    """``text``, in lower case, in pieces that don't cut words."""
    between, start = re.compile(BETWEEN_WORDS), 0
    while start < len(text):
        cut = between.search(text, start + PIECE_CHARS)
        end = cut.end() if cut else len(text)
        yield text[start:end]
        start = end


def run_buckets(text: str, split: Split, longest: int = LONGEST_RUN, buckets: int = BUCKETS) -> np.ndarray:
    """The bucket of every run of 1 to ``longest`` words, joined by single spaces, in ``text``.

    Only A-Z are put in lower case.  A checksum goes on where that of the run
    without its last word ended.
    """
    found, before = [], []
    for piece in _pieces(text.encode().lower().decode()):
        words = before + [b" " + piece[start:end].encode() for _, (start, end) in split.pre_tokenize_str(piece)]
        codes = [crc32(word[1:]) for word in words]
        for length in range(1, longest + 1):
            if length > 1:
                codes = [crc32(word, code) for code, word in zip(codes, words[length - 1:])]
            # Runs within the words carried over were counted before.
            found.append(np.array(codes[max(0, len(before) - length + 1):], np.uint32) % buckets)
        before = words[1 - longest:] if longest > 1 else []
    return np.concatenate(found).astype(np.int32) if found else np.zeros(0, np.int32)


def document_runs(docs: DataFrame, longest: int, buckets: int) -> DataFrame:
    """doc_id and the buckets of all runs of words, for every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = Split(Regex(BETWEEN_WORDS + "+"), behavior="removed")
        for batch in batches:
            held, size, first = [], 0, 0
            for i, text in enumerate(batch["text"]):
                held.append(run_buckets(text.as_py() or "", split, longest, buckets))
                size += len(held[-1])
                if size >= PIECE_CHARS or i == len(batch) - 1:
                    bounds = np.cumsum([0, *map(len, held)]).astype(np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [batch["doc_id"][first:i + 1], pa.ListArray.from_arrays(bounds, np.concatenate(held))],
                        names=["doc_id", "runs"])
                    held, size, first = [], 0, i + 1

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, runs array<int>")


def bucket_counts(runs: DataFrame, buckets: int) -> np.ndarray:
    """How many runs each bucket holds, over all rows; the driver only gets the sums."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            total += np.bincount(batch["runs"].flatten().to_numpy(), minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(total)], names=["bucket", "n"])

    sums = (runs.select("runs").mapInArrow(count, "bucket bigint, n bigint")
            .groupBy("bucket").agg(F.sum("n").alias("n")).collect())
    total = np.zeros(buckets, np.int64)
    for row in sums:
        total[row["bucket"]] = row["n"]
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of each bucket's share in the target over that in the corpus, floored."""
    all_corpus, all_target = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    return np.array([
        math.floor(1000 * math.log((t + 1.0) * all_corpus / ((s + 1.0) * all_target)))
        for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def resample(docs: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT, least_words: int = LEAST_WORDS,
             seed: int = SEED, longest: int = LONGEST_RUN, buckets: int = BUCKETS) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words, preferring those like ``target``.

    ``target`` needs a column text.  Returns one row per row of ``docs``: doc_id,
    n_features (runs of words), weight (their mean gain), score (weight and noise)
    and rank (1 for the highest score drawn; NULL if not drawn).  Noise depends on
    ``seed`` and doc_id only; ties go to the smaller doc_id, NULL last.  NULL and
    empty texts have no runs and weight 0.  Rows that repeat a doc_id are ranked
    one after the other.  Other columns are ignored; no rows give no rows.
    """
    runs = saved(document_runs(docs, longest, buckets), "word-runs")
    wanted = document_runs(target.select(F.lit(None).cast("bigint").alias("doc_id"), "text"), longest, buckets)
    gains = bucket_gains(bucket_counts(runs, buckets), bucket_counts(wanted, buckets))
    # A text with this many runs has least_words words.
    least_runs = sum(max(0, least_words - length + 1) for length in range(1, longest + 1))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["runs"]
            bounds = lists.offsets.to_numpy().astype(np.int64)
            sums = np.concatenate([[0], np.cumsum(gains[lists.flatten().to_numpy()])])
            bounds -= bounds[:1]
            sizes = np.diff(bounds)
            weights = (sums[bounds[1:]] - sums[bounds[:-1]]) // np.maximum(sizes, 1)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes), pa.array(weights)], names=["doc_id", "n_features", "weight"])

    chance = F.conv(F.substring(F.sha2(F.concat_ws(":", F.lit(seed), "doc_id"), 256), 1, 8), 16, 10).cast("long")
    noise = F.floor(-1000 * F.log(-F.log((chance + 0.5) / float(2**32))))
    scored = saved(runs.mapInArrow(weigh, "doc_id bigint, n_features bigint, weight bigint")
                   .withColumn("score", F.col("weight") + noise)
                   .withColumn("enough", F.col("n_features") >= least_runs), "document-scores")

    # Scores are whole numbers within about 100,000 of zero, so there are few distinct
    # ones.  Noise spreads documents over them, copies of one text as well.
    levels = scored.where("enough").groupBy("score").agg(F.count("*").alias("n"))
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    levels = levels.select("score", F.lit(True).alias("enough"), F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("above"),
                           F.floor(F.sum("n").over(everything) * percent / 100).alias("drawn"))
    place = F.row_number().over(Window.partitionBy("enough", "score").orderBy(F.asc_nulls_last("doc_id")))
    rank = F.col("above") + F.col("place")
    return (scored.withColumn("place", place).join(F.broadcast(levels), ["enough", "score"], "left")
            .select("doc_id", "n_features", "weight", "score", F.when(rank <= F.col("drawn"), rank).alias("rank")))


def resample_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of the documents, preferring those that read like the ``benchmark`` table."""
    return resample(read_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
