"""Importance resampling against a plain recomputation over small made-up texts."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib

import pytest
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from ledgerline.llm import resampling

BUCKETS = 50
SCHEMA = "doc_id long, text string, runs string, weight string, rank long"


def runs_of(text, longest=2):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def documents():
    pick = random.Random(8)
    rows = [(i, " ".join(pick.choices(["Apple", "pear!", "ünder", "x2", "É", "fig\n"], k=pick.randint(0, 12))))
            for i in range(60)]
    return [*rows, (60, None), (61, ""), (62, "fig " * 3000), (63, rows[5][1]), (None, "Apple pear fig x2")]


def test_runs_of_long_texts_don_t_depend_on_pieces(monkeypatch):
    split = Split(Regex(resampling.BETWEEN_WORDS + "+"), behavior="removed")
    text = " ".join(t or "" for _, t in documents()[:40])
    for chars in (1, 7, 1 << 20):
        monkeypatch.setattr(resampling, "PIECE_CHARS", chars)
        for longest in (1, 2, 3):
            found = resampling.run_buckets(text, split, longest, BUCKETS)
            assert sorted(found.tolist()) == sorted(
                zlib.crc32(run.encode()) % BUCKETS for run in runs_of(text, longest))


@pytest.mark.parametrize("target", [["apple apple PEAR", None, "fig apple"], []])
def test_resample(spark, target):
    rows = documents()
    docs = spark.createDataFrame([(i, text, "r", "w", 1) for i, text in rows], SCHEMA)
    found = resampling.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"),
                                percent=40, least_words=4, seed=3, buckets=BUCKETS)

    def counts(texts):
        total = [0] * BUCKETS
        for run in (run for text in texts for run in runs_of(text)):
            total[zlib.crc32(run.encode()) % BUCKETS] += 1
        return total

    s, t = counts(text for _, text in rows), counts(target)
    gains = [math.floor(1000 * math.log((b + 1) * (sum(s) + BUCKETS) / ((a + 1) * (sum(t) + BUCKETS))))
             for a, b in zip(s, t)]
    want = {}
    for i, text in rows:
        runs = runs_of(text)
        weight = sum(gains[zlib.crc32(run.encode()) % BUCKETS] for run in runs) // max(len(runs), 1)
        name = "3" if i is None else f"3:{i}"
        chance = (int(hashlib.sha256(name.encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        want[i] = [len(runs), weight, weight + math.floor(-1000 * math.log(-math.log(chance))), None]
    able = sorted((i for i in want if want[i][0] >= 7), key=lambda i: (-want[i][2], i is None, i))
    for rank, i in enumerate(able[:40 * len(able) // 100], 1):
        want[i][3] = rank
    assert {row["doc_id"]: list(row)[1:] for row in found.collect()} == want


def test_nothing_to_resample(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert resampling.resample(nothing, nothing).count() == 0
