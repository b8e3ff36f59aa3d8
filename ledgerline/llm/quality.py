"""A quality classifier for texts with graded ratings.

The model is a cumulative-link (ordinal logistic) regression: one set of
weights over hashed features of the text gives a score, and ordered thresholds
turn it into the probability of each grade.  It is fitted on a bounded sample
of rated documents and then grades every document.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import read_documents, saved, text_groups

# At most this many rated documents are fitted on, chosen by a hash of their ids.
MAX_RATED = 16_000
FEATURES = 1 << 20
# Features must lower the grade by this many standard errors to get a weight.
LEAST_EVIDENCE = 3.5
LEAST_DOCUMENTS = 3

STEPS, RATE, DECAY = 1500, 0.05, 1e-6
GROUP_BYTES = 16 << 20
SHARE_LEVELS = 5


@dataclass(frozen=True)
class GradeModel:
    """Weights of the chosen features (ascending) and the thresholds between grades."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def at_least(self, scores: np.ndarray) -> np.ndarray:
        """P(grade >= k) for k = 1, 2, ..., a column each."""
        return 1 - _logistic(self.thresholds[None, :] - scores[:, None])


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def _hashes(words: pa.Array, kind: str) -> np.ndarray:
    return np.array([zlib.crc32((kind + w).encode()) % FEATURES for w in words.to_pylist()], np.int64)


def text_features(texts: pa.Array, chosen: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Which text has which feature, each pair once; with ``chosen``, only those features.

    A text has its words (lower case, without punctuation), the words' first
    four letters, and how large a share of its words has a shape, such as all
    capitals or a trailing symbol, or repeats the word before.
    """
    lists = pc.ascii_split_whitespace(texts)
    coded = lists.flatten().dictionary_encode()
    if not len(coded):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    word = coded.indices.to_numpy().astype(np.int64)
    sizes = np.diff(lists.offsets.to_numpy())
    text = np.repeat(np.arange(len(texts)), sizes)
    found = []

    bare = pc.replace_substring_regex(pc.utf8_lower(coded.dictionary), r"^\PL+|\PL+$", "")
    for kind, part in (("word ", bare), ("start ", pc.utf8_slice_codeunits(bare, 0, 4))):
        codes = _hashes(part, kind)
        if chosen is None:
            found.append(text * FEATURES + codes[word])
        else:
            mine = np.isin(codes, chosen)[word]
            found.append(text[mine] * FEATURES + codes[word[mine]])

    shape = coded.dictionary
    for pattern, letter in ((r"\p{Lu}+", "A"), (r"\p{Ll}+", "a"), (r"\p{N}+", "9")):
        shape = pc.replace_substring_regex(shape, pattern, letter)
    shape = pc.utf8_slice_codeunits(shape, 0, 6).dictionary_encode()
    shapes = len(shape.dictionary) + 1  # the last one: repeats the word before
    again = np.flatnonzero((word[1:] == word[:-1]) & (text[1:] == text[:-1])) + 1
    pairs, counts = np.unique(np.concatenate([
        text * shapes + shape.indices.to_numpy()[word], text[again] * shapes + shapes - 1]),
        return_counts=True)
    level = np.floor(-np.log2(counts / sizes[pairs // shapes])).astype(np.int64)
    codes = np.append(_hashes(shape.dictionary, "shape "), zlib.crc32(b"again") % FEATURES)
    shares = (codes[pairs % shapes] + level * 7919) % FEATURES
    kept = level < SHARE_LEVELS
    if chosen is not None:
        kept &= np.isin(shares, chosen)
    found.append(pairs[kept] // shapes * FEATURES + shares[kept])

    found = np.unique(np.concatenate(found))
    return found // FEATURES, found % FEATURES


def fit_grades(docs: DataFrame, ratings: DataFrame, grades: int) -> GradeModel:
    """Fit a model on rated documents.

    ``ratings`` has doc_id and grade, 0 (worst) to ``grades`` - 1; rows with a
    NULL are ignored, and of several grades of one document the lowest counts.
    At most :data:`MAX_RATED` documents are used.  Without any rated document
    the model gives every text the best grade.
    """
    rated = (ratings.where("doc_id is not null and grade is not null")
             .groupBy("doc_id").agg(F.min("grade").cast("int").alias("grade"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_RATED))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for given, texts in text_groups(batch, GROUP_BYTES):
                text, feature = text_features(texts)
                bounds = np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [given, pa.ListArray.from_arrays(bounds, feature.astype(np.int32))],
                    names=["grade", "features"])

    sample = saved(docs.select("doc_id", "text").join(F.broadcast(rated), "doc_id")
                   .select("grade", "text").mapInArrow(features, "grade int, features array<int>"),
                   "rated-features").withColumn("row", F.monotonically_increasing_id())
    total, mean, spread = sample.agg(
        F.count("*"), F.avg("grade"), F.stddev_pop("grade")).first()
    if not total or not spread:
        return GradeModel(np.zeros(0, np.int64), np.zeros(0), np.full(grades - 1, -35.0))
    evidence = (F.col("sum") - F.col("n") * mean) / (spread * F.sqrt("n"))
    pairs = sample.select("row", "grade", F.explode("features").alias("feature"))
    chosen = (pairs.groupBy("feature").agg(F.count("*").alias("n"), F.sum("grade").alias("sum"))
              .where((F.col("n") >= LEAST_DOCUMENTS) & (evidence < -LEAST_EVIDENCE)).select("feature"))
    # Both sides are bounded by the sample and by the number of features.
    uses = pairs.join(F.broadcast(chosen), "feature").select("row", "feature").toPandas()
    grade = sample.select("row", "grade").toPandas().sort_values("row")
    names, feature = np.unique(uses["feature"].to_numpy(np.int64), return_inverse=True)
    row = np.searchsorted(grade["row"].to_numpy(), uses["row"].to_numpy())
    weights, thresholds = fit_cumulative_link(
        row, feature, grade["grade"].to_numpy(), len(names), grades)
    return GradeModel(names, weights, thresholds)


def fit_cumulative_link(row: np.ndarray, feature: np.ndarray, grade: np.ndarray,
                        features: int, grades: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds by gradient steps on the likelihood; every grade counts alike.

    P(grade <= k) = logistic(threshold k - sum of the weights of the row's
    features); ``row`` and ``feature`` list which row has which feature.
    """
    share = np.bincount(grade, minlength=grades) / len(grade)
    importance = (1 / np.sqrt(np.maximum(share, 1e-9)))[grade]
    importance /= importance.sum()
    start = np.log((np.cumsum(share)[:-1] + 1e-3) / (1 - np.cumsum(share)[:-1] + 1e-3))
    values = np.concatenate([np.zeros(features), start])
    speed, size = np.zeros_like(values), np.zeros_like(values)
    index = np.arange(len(grade))
    for step in range(1, STEPS + 1):
        weights, thresholds = values[:features], np.sort(values[features:])
        score = np.bincount(row, weights=weights[feature], minlength=len(grade))
        below = np.zeros((len(grade), grades + 1))
        below[:, -1] = 1
        below[:, 1:-1] = _logistic(thresholds[None, :] - score[:, None])
        slope = below * (1 - below)
        upper, lower = slope[index, grade + 1], slope[index, grade]
        scale = importance / np.maximum(below[index, grade + 1] - below[index, grade], 1e-9)
        change = np.zeros_like(values)
        change[:features] = np.bincount(
            feature, weights=((upper - lower) * scale)[row], minlength=features) + DECAY * weights
        change[features:] = (np.bincount(grade, weights=-upper * scale, minlength=grades)[:-1]
                             + np.bincount(grade, weights=lower * scale, minlength=grades)[1:])
        speed = 0.9 * speed + 0.1 * change
        size = 0.99 * size + 0.01 * change**2
        values = values - RATE * (speed / (1 - 0.9**step)) / (np.sqrt(size / (1 - 0.99**step)) + 1e-8)
    return values[:features], np.sort(values[features:])


def _grades(texts: pa.Array, model: GradeModel) -> np.ndarray:
    text, feature = text_features(texts, model.features)
    weights = model.weights[np.searchsorted(model.features, feature)]
    return model.at_least(np.bincount(text, weights=weights, minlength=len(texts)))


def grade_documents(docs: DataFrame, model: GradeModel) -> DataFrame:
    """Grade every row's text.

    Returns doc_id, expected_grade, best_probability (of the best grade) and
    selected (whether that is at least one half).  NULL text counts as empty;
    an empty text has no features and gets the grades of an unremarkable text.
    Every row gives one row; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for names, texts in text_groups(batch, GROUP_BYTES):
                reached = _grades(texts, model)
                yield pa.RecordBatch.from_arrays(
                    [names, pa.array(reached.sum(axis=1)), pa.array(reached[:, -1]),
                     pa.array(reached[:, -1] >= 0.5)],
                    names=["doc_id", "expected_grade", "best_probability", "selected"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id bigint, expected_grade double, best_probability double, selected boolean")


def select_documents(docs: DataFrame, model: GradeModel) -> DataFrame:
    """The rows that :func:`grade_documents` selects, with all their columns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(batch))), batch.column("text")], names=["row", "text"])
            for places, texts in text_groups(rows, GROUP_BYTES):
                good = _grades(texts, model)[:, -1] >= 0.5
                yield batch.take(places.filter(pa.array(good)))

    return docs.mapInArrow(run, docs.schema)


def label_grades(labels: DataFrame) -> DataFrame:
    """Ratings from quality and toxicity labels: 0 low quality, 1 toxic, 2 good."""
    return labels.select("doc_id", F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1)
                         .when((F.col("quality") == 1) & (F.col("toxic") == 0), 2).alias("grade"))


def read_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> GradeModel:
    """A model fitted on ``docs`` with the ``labels`` table of a folder."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return fit_grades(docs, label_grades(labels), 3)


def classify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents graded by a model fitted on the labelled ones."""
    docs = read_documents(spark, data_dir)
    return grade_documents(docs, read_model(spark, docs, data_dir))
