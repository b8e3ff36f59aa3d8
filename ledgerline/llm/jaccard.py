"""Exact Jaccard join of documents on word shingles, by vertical partitioning.

The global order of shingles (by hash) is cut into fragments.  Sets of a given
size can only be similar if few shingles differ, fewer than there are
fragments, so similar sets hold the same part of some fragment.  Each set's
rarest fragments point out candidates: enough of them that a similar pair
always meets.  Candidates are gathered into blocks, and there overlaps are
counted fragment by fragment and summed for each pair.

Equal sets are one node throughout, and only links that join components leave
a block, so groups of copies don't multiply into pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ledgerline.llm.common import SCRATCH, keep_rows, read_documents, row_key, saved, text_groups
from ledgerline.llm.components import connected_components
from ledgerline.llm.hashing import mix, shingle_sets

GROUP_BYTES = 1 << 20
# Larger blocks are compared part against part, each of about this size.
PART_SETS = 2000
PART_SHINGLES = 2_000_000
# Shingles whose overlaps are counted at once within a block.
FRAGMENT_COLUMNS = 4096

NO_ID = -(2**63)


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def _nodes(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One id for each set: equal for equal sets."""
    sizes = np.diff(bounds).astype(np.uint64)
    return mix(_sums(mix(shingles + np.uint64(1)), bounds) + sizes).view(np.int64)


def shingle_nodes(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, n_shingles and node (the id of its shingle set) of every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for names, texts in text_groups(batch, GROUP_BYTES):
                shingles, bounds = shingle_sets(texts, words)
                yield pa.RecordBatch.from_arrays(
                    [names, pa.array(np.diff(bounds)), pa.array(_nodes(shingles, bounds))],
                    names=["doc_id", "n_shingles", "node"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, n_shingles bigint, node bigint")


def most_differences(size: np.ndarray | int, similarity: Fraction) -> np.ndarray | int:
    """How many shingles at most differ between similar sets, the smaller one of ``size``.

    With similarity s, the union is at most size / s and the differences are at
    most 1 - s of it.
    """
    rest = (1 - similarity) / similarity
    return size * rest.numerator // rest.denominator


def fragment_keys(shingles: np.ndarray, bounds: np.ndarray, similarity: Fraction,
                  ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What each set holds in each fragment, as (set, key, room).

    Sets meet in size classes that double; the number of fragments belongs to
    the class.  A set near the lower end of its class also joins the class
    below, where its smaller partners are.  Similar sets of d differences share
    all but d fragments, so each needs to look at its d + 1 rarest ones only.
    ``room`` is that number less the number of keys, so a set with u keys of
    its own still looks at room + (keys - u) shared ones.  Fragments without
    shingles count as the most frequent ones and are left out where the others
    suffice.
    """
    sizes = np.diff(bounds)
    own = np.frexp(np.maximum(sizes, 1).astype(float))[1]  # sizes below 2 ** own
    found = []
    for lower in (0, 1):
        level = own - lower
        largest = (1 << level) - 1  # of the smaller set of a pair
        if lower:
            joins = sizes * similarity.numerator <= largest * similarity.denominator
            allowed = most_differences(largest, similarity)
        else:
            joins, allowed = sizes > 0, most_differences(sizes, similarity)
        some = np.flatnonzero(joins & (allowed > 0))
        if not len(some):
            continue
        top = most_differences(largest, similarity)
        fragments = top + 2 + top // 4
        text = np.repeat(some, sizes[some])
        place = np.arange(len(text)) - np.repeat(np.cumsum(sizes[some]) - sizes[some], sizes[some])
        mine = shingles[bounds[text] + place]
        fragment = ((mine >> np.uint64(32)) * fragments[text].astype(np.uint64)) >> np.uint64(32)
        starts = np.ones(len(text), bool)
        starts[1:] = (text[1:] != text[:-1]) | (fragment[1:] != fragment[:-1])
        starts = np.flatnonzero(starts)
        content = _sums(mix(mine + np.uint64(7)), np.append(starts, len(text)))
        text, fragment = text[starts], fragment[starts]
        filled = np.bincount(text, minlength=len(sizes))
        room = allowed + 1 - filled
        for short in some[room[some] > 0]:  # too few fragments hold anything
            empty = np.setdiff1d(np.arange(fragments[short]), fragment[text == short])
            text = np.append(text, np.full(len(empty), short))
            fragment = np.append(fragment, empty.astype(np.uint64))
            content = np.append(content, np.zeros(len(empty), np.uint64))
            room[short] -= len(empty)
        place = fragment * np.uint64(64) + level[text].astype(np.uint64)
        # Keys of empty fragments are even and all others odd, to tell them apart.
        key = (mix(content + mix(place + np.uint64(1))) | np.uint64(1)) ^ (content == 0).astype(np.uint64)
        found.append((text, key.view(np.int64), room[text]))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(part) for part in zip(*found))


def candidate_links(docs: DataFrame, words: int, similarity: Fraction) -> DataFrame:
    """Links (a, b) between nodes such that similar sets are always in one component."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in text_groups(batch, GROUP_BYTES):
                shingles, bounds = shingle_sets(texts, words)
                nodes = _nodes(shingles, bounds)
                text, key, room = fragment_keys(shingles, bounds, similarity)
                first = np.zeros(len(nodes), bool)
                first[np.unique(nodes, return_index=True)[1]] = True
                text, key, room = (part[first[text]] for part in (text, key, room))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key), pa.array(nodes[text]), pa.array(room.astype(np.int32))],
                    names=["key", "node", "room"])

    keys = docs.select("doc_id", "text").mapInArrow(run, "key bigint, node bigint, room int")
    common = keys.groupBy("key").agg(
        F.count("*").alias("n"), F.min("node").alias("least"), F.max("node").alias("most")
    ).where("least <> most").select(
        "key", F.when(F.col("key") % 2 == 0, 2**62).otherwise(F.col("n")).alias("n"))
    # Keys of two size classes with the same room are ranked together, which
    # only looks at more of them.
    last = F.col("room") + F.size("keys")
    picks = saved(
        keys.join(common, "key").groupBy("node", "room")
        .agg(F.array_sort(F.collect_set(F.struct("n", "key"))).alias("keys")).where(last > 0)
        .select("node", F.explode(F.slice("keys", F.lit(1), last)["key"]).alias("key")), "fragment-keys")
    least = picks.groupBy("key").agg(F.min("node").alias("b"), F.max("node").alias("most")).where("b <> most")
    return picks.join(least, "key").select(F.col("node").alias("a"), "b").where("a <> b").distinct()


def similar_links(docs: DataFrame, nodes: DataFrame, blocks: DataFrame, words: int,
                  similarity: Fraction) -> DataFrame:
    """Links (a, b) that join exactly the nodes that similar pairs within ``blocks`` join.

    ``blocks`` has node and component.  One document of each node brings its
    text.  A block of many sets is dealt into parts and every two parts are
    compared, so no task holds more than two.
    """
    members = (nodes.where("n_shingles > 0").groupBy("node")
               .agg(F.min(F.coalesce("doc_id", F.lit(NO_ID))).alias("id"), F.first("n_shingles").alias("size"))
               .join(blocks, "node"))
    sizes = members.groupBy("component").agg(F.greatest(
        F.ceil(F.count("*") / PART_SETS), F.ceil(F.sum("size") / PART_SHINGLES)).cast("int").alias("parts"))
    members = members.join(sizes, "component").select(
        "id", "node", "component", "parts", F.pmod(F.hash("node"), "parts").alias("part"))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = pa.array(np.arange(len(batch)))
            texts = pa.RecordBatch.from_arrays([place, batch.column("text")], names=["place", "text"])
            for places, group in text_groups(texts, GROUP_BYTES):
                shingles, bounds = shingle_sets(group, words)
                rows = batch.select(["component", "parts", "part", "node"]).take(places)
                sets = pa.array([shingles[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())
                rows = pa.RecordBatch.from_arrays([*rows.columns, sets], names=[*rows.schema.names, "shingles"])
                # A repeated doc_id may bring another text than the node's.
                yield rows.filter(pa.array(_nodes(shingles, bounds) == rows["node"].to_numpy()))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(
            zip(*(batch[c].to_pylist() for c in ("component", "low", "high"))),
            batch["node"].to_pylist(), batch["shingles"]))
        for _, group in groupby(rows, key=lambda row: row[0]):
            sets = {node: np.frombuffer(value.as_buffer(), np.uint64) for _, node, value in group}
            a, b = joined_sets(np.array(list(sets), np.int64), list(sets.values()), similarity)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    texts = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), "text")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    return (texts.join(members, "id").select("component", "parts", "part", "node", "text")
            .mapInArrow(gather, "component bigint, parts int, part int, node bigint, shingles binary")
            .withColumn("other", other).where("parts = 1 or part <> other")
            .select("component", F.least("part", "other").alias("low"),
                    F.greatest("part", "other").alias("high"), "node", "shingles")
            .repartition("component", "low", "high").sortWithinPartitions("component", "low", "high")
            .mapInArrow(compare, "a bigint, b bigint"))


def joined_sets(nodes: np.ndarray, sets: list[np.ndarray], similarity: Fraction,
                ) -> tuple[np.ndarray, np.ndarray]:
    """Links from every set to the first one that it reaches over similar pairs.

    The shingles that several sets share are cut into fragments; the overlaps
    within each are counted by a matrix product and added up.
    """
    sizes = np.array([len(s) for s in sets])
    names, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    common = count > 1
    row, column = row[common[column]], (np.cumsum(common) - 1)[column[common[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    overlap = np.zeros((len(sets), len(sets)), np.float32)
    width = min(FRAGMENT_COLUMNS, int(common.sum()))
    for start in range(0, int(common.sum()), max(width, 1)):
        a, b = np.searchsorted(column, [start, start + width])
        held = np.zeros((len(sets), width), np.float32)
        held[row[a:b], column[a:b] - start] = 1
        overlap += held @ held.T
    similar = np.zeros(overlap.shape, bool)
    for i, both in enumerate(overlap.astype(np.int64)):
        similar[i] = both * similarity.denominator >= similarity.numerator * (sizes[i] + sizes - both)
    np.fill_diagonal(similar, True)
    reached, before = np.arange(len(sets)), None
    while before is None or (reached != before).any():
        before = reached
        reached = np.array([before[linked].min() for linked in similar])
        reached = reached[reached]
    moved = reached != np.arange(len(sets))
    return nodes[moved], nodes[reached[moved]]


def jaccard_components(docs: DataFrame, words: int = 5, similarity: Fraction = Fraction(8, 10)) -> DataFrame:
    """Group documents that similar shingle sets link, directly or over others.

    Two rows are linked if the Jaccard similarity of their sets of ``words``-word
    shingles is at least ``similarity``.  Returns one row per input row: doc_id,
    n_shingles, component_id (the smallest doc_id in reach), node (the id of its
    shingle set) and root (the least node in reach).  Rows without
    words (NULL or empty text) are linked with nothing and have their own
    doc_id.  A NULL doc_id never names a component of others.  Other columns are
    ignored; no rows give no rows.
    """
    nodes = saved(shingle_nodes(docs, words), "shingle-nodes")
    blocks = connected_components(candidate_links(docs, words, similarity))
    components = connected_components(similar_links(docs, nodes, blocks, words, similarity))
    first = nodes.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("first"))
    root = first.join(components, "node", "left").select(
        "node", "first", F.coalesce("component", "node").alias("root"))
    named = saved(root.join(root.groupBy("root").agg(F.min("first").alias("component_id")), "root")
                  .select("node", "component_id", "root"), "component-names")
    columns = ["doc_id", "n_shingles", "component_id", "node", "root"]
    found = nodes.where("n_shingles > 0").join(named, "node").select(columns)
    alone = nodes.where("n_shingles = 0").withColumns(
        {"component_id": F.col("doc_id"), "root": F.col("node")}).select(columns)
    return found.union(alone)


def one_of_each(docs: DataFrame, words: int = 5, similarity: Fraction = Fraction(8, 10)) -> DataFrame:
    """The first row by doc_id of each group of :func:`jaccard_components`, with all its columns.

    A NULL doc_id comes last.  Rows without words all stay, but for repeats.
    """
    rows = jaccard_components(docs, words, similarity)
    first = F.min(F.struct(F.isnull("doc_id").alias("unknown"), "doc_id", "node"))
    kept = (rows.where("n_shingles > 0").groupBy("root").agg(first.alias("row")).select("row.doc_id", "row.node")
            .union(rows.where("n_shingles = 0").select("doc_id", "node").distinct()))

    def add_node(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = pa.array(np.arange(len(batch)))
            texts = pa.RecordBatch.from_arrays([place, batch.column("text")], names=["place", "text"])
            for places, group in text_groups(texts, GROUP_BYTES):
                part = batch.take(places)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(_nodes(*shingle_sets(group, words)))],
                    names=[*part.schema.names, SCRATCH])

    with_node = docs.mapInArrow(add_node, StructType([*docs.schema.fields, StructField(SCRATCH, LongType())]))
    return keep_rows(with_node, F.col(SCRATCH), kept.select(row_key(F.col("node")).alias("key")))


def join_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 90% of their three-word shingles."""
    return jaccard_components(read_documents(spark, data_dir), words=3, similarity=Fraction(9, 10))
