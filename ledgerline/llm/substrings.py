"""Removal of long passages that occur before, byte for byte, anywhere in a corpus.

Every string of ``length`` bytes is filed under its least k-gram hash, so equal
strings meet under one key.  Neighbouring strings with one key form a run.  Most
repeats are whole runs and are found by comparing run hashes; only where runs of
one key differ are their texts gathered and their suffixes sorted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import read_documents, saved, text_groups
from ledgerline.llm.hashing import SpanHashes, text_bytes
from ledgerline.llm.suffixes import SuffixOrder

LENGTH = 100
KGRAM = 32
GROUP_BYTES = 1 << 20
# Keys with more runs are compared part against part.
PART_RUNS = 4000
SORTED_BYTES = 1 << 20

NO_ID = -(2**63)
WITHIN = -(2**63)  # stands for the key of strings that occur before in their own run
# A place holds 12 bits of a hash of the text above the start, in case a doc_id repeats.
START_BITS = 48

RUNS = "key bigint, content bigint, id bigint, place bigint, strings int"


def _least_of(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values."""
    blocks = np.full(-(-len(values) // width) * width, np.uint64(2**64 - 1))
    blocks[:len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:len(values) - width + 1], ahead[width - 1:len(values)])


def _runs(starts: np.ndarray, *same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of consecutive ``starts`` with equal ``same`` begin and end, as indexes."""
    new = np.ones(len(starts), bool)
    new[1:] = starts[1:] != starts[:-1] + 1
    for values in same:
        new[1:] |= values[1:] != values[:-1]
    begin = np.flatnonzero(new)
    return begin, np.append(begin[1:], len(starts))


def text_ties(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A few bits that tell texts with one doc_id apart, ready to add to a place."""
    whole = SpanHashes(data).of(bounds[:-1], bounds[1:]) >> np.uint64(52)
    return whole.astype(np.int64) << START_BITS


def string_runs(ids: np.ndarray, texts: pa.Array, length: int) -> pa.RecordBatch:
    """The runs of all strings of ``length`` bytes in ``texts``, without repeats within a run."""
    data, bounds = text_bytes(texts)
    kgram = min(KGRAM, length)
    spans = SpanHashes(data)
    sizes = np.diff(bounds)
    ties = text_ties(data, bounds)
    if len(data) < length:
        return pa.RecordBatch.from_pylist([], schema=_schema())
    places = np.arange(len(data) - kgram + 1)
    grams = spans.of(places, places + kgram)
    # Upper bits of the hash, then the place, so that the first of equal k-grams is least.
    bits = np.uint64(max(28, len(data).bit_length()))
    least = _least_of((grams >> bits << bits) | places.astype(np.uint64), length - kgram + 1)
    fits = np.arange(len(least)) + length <= np.repeat(bounds[1:], sizes)[:len(least)]
    start = np.flatnonzero(fits)
    anchor = (least[start] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    key = grams[anchor].view(np.int64)
    key = np.where(key == WITHIN, 0, key)

    # In a run with several anchors the text may repeat itself.
    begin, end = _runs(start, key)
    several = anchor[begin] != anchor[end - 1]
    run = np.repeat(np.arange(len(begin)), end - begin)
    mine = np.flatnonzero(several[run])
    strings = spans.of(start[mine], start[mine] + length)
    order = np.lexsort((strings, run[mine]))
    again = np.zeros(len(mine), bool)
    again[order[1:]] = ((strings[order[1:]] == strings[order[:-1]])
                        & (run[mine[order[1:]]] == run[mine[order[:-1]]]))
    repeated = np.zeros(len(start), bool)
    repeated[mine[again]] = True

    found = []
    for chosen, keys in ((~repeated, key), (repeated, np.full(len(key), WITHIN))):
        here, keys = start[chosen], keys[chosen]
        begin, end = _runs(here, keys)
        if len(begin):
            first, last = here[begin], here[end - 1]
            text = np.searchsorted(bounds, first, side="right") - 1
            content = spans.of(first, last + length) + (last - first).astype(np.uint64)
            found.append((keys[begin], content.view(np.int64), ids[text],
                          first - bounds[text] + ties[text], (end - begin).astype(np.int32)))
    columns = [np.concatenate(c) for c in zip(*found)] if found else [[]] * 5
    return pa.RecordBatch.from_arrays(
        [pa.array(c, f.type) for c, f in zip(columns, _schema())], schema=_schema())


def _schema() -> pa.Schema:
    return pa.schema([("key", pa.int64()), ("content", pa.int64()), ("id", pa.int64()),
                      ("place", pa.int64()), ("strings", pa.int32())])


def mark_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tell whole repeats from runs to compare, in rows sorted by all columns of a run.

    A row that equals the one before in key and content is a repeat.  Of other
    rows only those stay whose key has several contents.  A key may go on in
    the partition before or after, so the first and the last one here stay too.
    """
    held = None  # the last row that is no repeat, until the next such row is known
    key, content, joined, last = None, None, True, None
    for batch in batches:
        # A repeated row of the input brings the same runs again; they count once.
        rows = np.column_stack([batch[c].to_numpy() for c in ("key", "content", "id", "place")])
        before = np.concatenate([rows[:1] - 1 if last is None else last, rows[:-1]]) if len(rows) else rows
        batch = batch.filter(pa.array((rows != before).any(axis=1)))
        last = rows[-1:] if len(rows) else last
        if not len(batch):
            continue
        keys, contents = batch["key"].to_numpy(), batch["content"].to_numpy()
        before_key = np.concatenate([[keys[0] if key is None else key], keys[:-1]])
        before_content = np.concatenate([[~contents[0] if key is None else content], contents[:-1]])
        within = keys == WITHIN
        repeats = within | ((keys == before_key) & (contents == before_content))
        key, content = keys[-1], contents[-1]
        yield _marked(batch.filter(pa.array(repeats)), True)
        rows = batch.filter(pa.array(~repeats))
        if held is not None:
            rows = pa.Table.from_batches([held, rows]).combine_chunks().to_batches()[0]
        if len(rows):
            keys = rows["key"].to_numpy()
            next_same = np.append(keys[1:] == keys[:-1], False)
            stays = next_same.copy()
            stays[1:] |= next_same[:-1]
            stays[0] |= joined
            joined = bool(stays[-1])
            held = rows.slice(len(rows) - 1)
            yield _marked(rows.slice(0, len(rows) - 1).filter(pa.array(stays[:-1])), False)
    if held is not None:
        yield _marked(held, False)


def _marked(rows: pa.RecordBatch, repeat: bool) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [*rows.columns, pa.array(np.full(len(rows), repeat))], names=[*rows.schema.names, "repeat"])


def _seen_before(strings: np.ndarray, start: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Which strings occur before in their group, without relying on hashes."""
    seen: set[tuple[int, bytes]] = set()
    again = np.zeros(len(start), bool)
    for i, (place, owner) in enumerate(zip(start.tolist(), group.tolist())):
        string = owner, strings[place].tobytes()
        again[i] = string in seen
        seen.add(string)
    return again


def repeated_strings(runs: list[tuple], length: int) -> pa.RecordBatch:
    """Strings that occur before, among runs as (group, id, place, text), as (id, place, bytes).

    Strings of different groups are not compared.
    """
    runs.sort(key=lambda run: run[:3])
    sizes = np.array([len(run[3]) for run in runs])
    data = np.frombuffer(b"".join(run[3] for run in runs), np.uint8)
    offsets = np.cumsum(sizes) - sizes
    counts = sizes - length + 1
    run = np.repeat(np.arange(len(runs)), counts)
    shift = np.arange(len(run)) - np.repeat(np.cumsum(counts) - counts, counts)
    start = offsets[run] + shift
    group = np.cumsum([0] + [a[0] != b[0] for a, b in zip(runs, runs[1:])])[run]
    suffixes = SuffixOrder(data, length)
    order = suffixes.sort(start, group)  # equal strings stay in order of document and place
    a, b = start[order[:-1]], start[order[1:]]
    same = np.flatnonzero((group[order[:-1]] == group[order[1:]])
                          & (suffixes.spans.of(a, a + length) == suffixes.spans.of(b, b + length)))
    again = np.zeros(len(start), bool)
    again[order[same + 1]] = True
    strings = np.lib.stride_tricks.sliding_window_view(data, length)
    if not all((strings[a[part]] == strings[b[part]]).all() for part in np.array_split(same, len(same) // 100_000 + 1)):
        again = _seen_before(strings, start, group)  # two different strings have one hash
    chosen = np.flatnonzero(again)
    begin, end = _runs(chosen, run[chosen])
    first = chosen[begin]
    ids = np.array([r[1] for r in runs], np.int64)
    places = np.array([r[2] for r in runs], np.int64)
    return pa.RecordBatch.from_arrays(
        [pa.array(ids[run[first]]), pa.array(places[run[first]] + shift[first]),
         pa.array(end - begin + length - 1)], names=["id", "place", "bytes"])


def remove_repeats(docs: DataFrame, length: int = LENGTH, with_text: bool = True) -> DataFrame:
    """Remove every byte that a repeated string of ``length`` bytes covers.

    A string is repeated if it also starts earlier: in a document with a smaller
    doc_id or further ahead in the same one.  Texts are UTF-8 bytes, NULL as
    empty; strings don't cross documents and are judged on the input.  Returns
    one row per input row: doc_id, n_bytes, n_removed, n_spans (unbroken removed
    stretches), kept_sha256 and, if asked for, kept (the bytes that stay).  A NULL
    doc_id comes first.  Rows that repeat a doc_id and its text are one document, with equal
    results; other texts with the doc_id are documents of their own.  Other
    columns are ignored; no rows give no rows.
    """
    texts = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), "doc_id", "text")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, group in text_groups(batch, GROUP_BYTES):
                yield string_runs(ids.to_numpy(), group, length)

    order = ["key", "content", "id", "place"]
    marked = saved(
        texts.select("id", "text").mapInArrow(find, RUNS).repartitionByRange(*order)
        .sortWithinPartitions(*order).mapInArrow(mark_runs, f"{RUNS}, repeat boolean"), "repeated-runs")
    whole = marked.where("repeat").select(
        "id", "place", (F.col("strings") + (length - 1)).cast("bigint").alias("bytes"))

    open_ = marked.where("not repeat")
    parts = open_.groupBy("key").agg(F.ceil(F.count("*") / PART_RUNS).cast("int").alias("parts"))
    wanted = (open_.join(parts.where("parts > 0"), "key").groupBy("id").agg(F.collect_list(F.struct(
        "key", "place", "strings", "parts")).alias("runs")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(batch["text"]):
                data = text.as_buffer()
                if data is None:
                    continue
                tie = int(text_ties(np.frombuffer(data, np.uint8), np.array([0, len(data)]))[0])
                runs = batch["runs"][i].values
                places = runs.field("place").to_numpy() - tie
                mine = np.flatnonzero((places >= 0) & (places < 1 << START_BITS))
                ends = places + runs.field("strings").to_numpy() + length - 1
                data = memoryview(data)
                yield pa.RecordBatch.from_arrays([
                    runs.field("key").take(pa.array(mine)), batch["id"].take(pa.array([i] * len(mine), pa.int32())),
                    runs.field("place").take(pa.array(mine)), runs.field("parts").take(pa.array(mine)),
                    pa.array([bytes(data[places[j]:ends[j]]) for j in mine], pa.binary()),
                ], names=["key", "id", "place", "parts", "text"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(
            zip(*(batch[c].to_pylist() for c in ("key", "low", "high"))),
            *(batch[c].to_pylist() for c in ("id", "place", "text"))))
        held, size = {}, 0
        for name, group in groupby(rows, key=lambda row: row[0]):
            for row in group:
                held[row[:3]] = row
                size += len(row[3])
            if size >= SORTED_BYTES:
                yield repeated_strings(list(held.values()), length)
                held, size = {}, 0
        if held:
            yield repeated_strings(list(held.values()), length)

    part = F.pmod(F.hash("id", "place"), "parts")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    partial = (texts.join(wanted, "id").select("id", "text", "runs")
               .mapInArrow(cut, "key bigint, id bigint, place bigint, parts int, text binary")
               .withColumn("part", part).withColumn("other", other).where("parts = 1 or part <> other")
               .select("key", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
                       "id", "place", "text")
               .repartition("key", "low", "high").sortWithinPartitions("key", "low", "high")
               .mapInArrow(compare, "id bigint, place bigint, bytes bigint"))
    spans = whole.union(partial).groupBy("id").agg(F.collect_list(F.struct("place", "bytes")).alias("spans"))

    columns = ("doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
               + ", kept binary" * with_text)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [column.split()[0] for column in columns.split(", ")]
        for batch in batches:
            rows = [_kept(batch["text"][i], batch["spans"][i], with_text) for i in range(len(batch))]
            if rows:
                yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, zip(*rows))], names=names)

    return texts.join(spans, "id", "left").select("doc_id", "text", "spans").mapInArrow(keep, columns)


def _kept(text: pa.Scalar, spans: pa.Scalar, with_text: bool) -> tuple:
    """What :func:`remove_repeats` returns of one document, after its doc_id."""
    text = text.as_buffer()
    data = np.frombuffer(text, np.uint8) if text else np.zeros(0, np.uint8)
    change = np.zeros(len(data) + 1, np.int32)
    if spans.is_valid:
        places, sizes = (spans.values.field(c).to_numpy() for c in ("place", "bytes"))
        places = places - text_ties(data, np.array([0, len(data)]))[0]
        mine = (places >= 0) & (places < 1 << START_BITS)
        np.add.at(change, places[mine], 1)
        np.add.at(change, places[mine] + sizes[mine], -1)
    removed = np.cumsum(change[:-1]) > 0
    kept = data[~removed].tobytes()
    stretches = int(removed[:1].sum()) + int((removed[1:] & ~removed[:-1]).sum())
    return (len(data), len(data) - len(kept), stretches, hashlib.sha256(kept).hexdigest()) + (kept,) * with_text


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document once passages of 100 bytes that occur before are gone."""
    return remove_repeats(read_documents(spark, data_dir), with_text=False)
