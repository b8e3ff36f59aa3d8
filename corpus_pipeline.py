"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept and returns its own
selection or changed texts; the last one returns the packed pieces.  NULL texts count
as empty ones, of which, like of any repeated text, the second stage keeps one.  ``run``
writes every stage's result to the shared folder, so a lost executor costs at
most the stage at hand.
"""

from __future__ import annotations

import os
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm import exact_dedup, jaccard, packing, quality, secrets
from ledgerline.llm.common import read_documents, saved
from ledgerline.session import fresh_path


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Without documents that the quality classifier grades as poor or toxic."""
    return quality.select_documents(docs, quality.read_model(spark, docs, data_dir))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.unique_documents(docs, fresh_path(spark, "digest-index"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares at least 80% of its five-word shingles."""
    return jaccard.one_of_each(docs, words=5, similarity=Fraction(8, 10))


def remove_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with a mark in place of every secret."""
    return secrets.redact_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' tokens in sequences of 4096."""
    return packing.pack(docs, packing.read_tokenizer(os.environ["TOKENIZER_DIR"]))


STAGES = [
    ("quality", keep_good),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("secrets", remove_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed pieces of the ``documents`` table after all stages."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), f"pipeline-{name}")
    return docs
