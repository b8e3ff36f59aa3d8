"""Packing documents into training sequences of a fixed number of tokens.

Documents keep their order and follow one another in one stream per partition.
Dynamic programming chooses where to cut it: at ends of documents where that
costs little, else at ends of sentences, so that padding plus penalties for cut
documents is least.  The best earlier cut for each place comes from a monotone
queue, so the choice takes linear time.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left
from collections import deque
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm.common import read_documents, text_groups
from ledgerline.llm.tokens import WordEncoder

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 2

# Penalties in tokens of padding: for cutting a document after a sentence, and
# within one.  Places within sentences are open to a cut at every such step.
AFTER_SENTENCE = 8
IN_SENTENCE = 64
STEP = 128

# A stream is cut once it holds this many tokens; what follows its last full
# sequence goes on with the next documents.
STREAM_TOKENS = 1 << 20
# Texts are encoded in groups of about this many bytes.
GROUP_BYTES = 8 << 20

PIECES = ("doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
          "sequence_id bigint, offset bigint")


def choose_cuts(places: np.ndarray, penalties: np.ndarray, size: int) -> list[int]:
    """The cuts among ``places`` that make sequences of at most ``size`` at the least cost.

    ``places`` ascend from 0 to the end of the stream, with no gap above
    ``size``.  Every sequence but the last pays for its padding and for the
    penalty of the place where it ends; the last one is free.
    """
    places, penalties = places.tolist(), penalties.tolist()
    came_from = [0] * len(places)
    worth = [0] * len(places)  # the least cost up to a place, plus the place
    queue = deque([0])  # places in reach, the cheapest first
    last = len(places) - 1
    for j in range(1, last):
        while places[queue[0]] < places[j] - size:
            queue.popleft()
        came_from[j] = queue[0]
        worth[j] = value = worth[queue[0]] + size + penalties[j]
        while queue and worth[queue[-1]] >= value:
            queue.pop()
        queue.append(j)
    reach = [j for j in range(bisect_left(places, places[last] - size), last)]
    came_from[last] = min(reach, key=lambda j: worth[j] - places[j], default=0)
    cuts, j = [], last
    while j:
        cuts.append(places[j])
        j = came_from[j]
    return cuts[::-1]


def powers_of_two(start: int, end: int) -> list[int]:
    """Cuts that split the places from ``start`` to ``end`` into lengths that are powers of two."""
    cuts = []
    while start < end:
        start += 1 << ((end - start).bit_length() - 1)
        cuts.append(start)
    return cuts


class Stream:
    """The documents of one partition as one row of token ids, cut into sequences."""

    def __init__(self, size: int, first_sequence: int):
        self.size, self.sequence = size, first_sequence
        self.ids = np.zeros(0, np.uint32)
        self.sentences = np.zeros(0, np.int64)
        self.names = pa.array([], pa.int64())
        self.starts = np.zeros(0, np.int64)  # of each document here; negative if it began before
        self.tokens = np.zeros(0, np.int64)

    def add(self, names: pa.Array, ids: np.ndarray, starts: np.ndarray, sentences: np.ndarray) -> None:
        """Append documents; ``starts`` has the end of the last one too."""
        at = len(self.ids)
        self.ids = np.concatenate([self.ids, ids])
        self.sentences = np.concatenate([self.sentences, sentences + at])
        self.names = pa.concat_arrays([self.names, names])
        self.starts = np.concatenate([self.starts, starts[:-1] + at])
        self.tokens = np.concatenate([self.tokens, np.diff(starts)])

    def cut(self, ended: bool) -> pa.RecordBatch:
        """The pieces of all sequences that are settled; if the stream has ended, of all."""
        total = len(self.ids)
        ends = self.starts + self.tokens
        penalties = np.full(total + 1, IN_SENTENCE)
        penalties[self.sentences] = AFTER_SENTENCE
        penalties[ends] = 0
        places = np.unique(np.concatenate([
            [0, total], self.sentences, ends, np.arange(0, total, STEP)]))
        cuts = choose_cuts(places, penalties[places], self.size) if total else []
        if cuts and cuts[-1] - (cuts[-2] if len(cuts) > 1 else 0) < self.size:
            cuts.pop()
        settled = cuts[-1] if cuts else 0
        if ended:
            cuts += powers_of_two(settled, total)
            settled = total
        bounds = np.unique(np.concatenate([[0], cuts, self.starts[self.starts > 0]])).astype(np.int64)
        bounds = bounds[bounds <= settled]
        if settled and bounds[-1] < settled:
            bounds = np.append(bounds, settled)
        begin, length = bounds[:-1], np.diff(bounds)
        document = np.searchsorted(self.starts, begin, side="right") - 1
        sequence = np.searchsorted(cuts, begin, side="right")
        opened = np.concatenate([[0], cuts]).astype(np.int64)[sequence]
        sums = [zlib.crc32(self.ids[a:b].astype("<u4", copy=False))
                for a, b in zip(begin.tolist(), bounds[1:].tolist())]
        found = pa.RecordBatch.from_arrays([
            self.names.take(pa.array(document)), pa.array(begin - self.starts[document]),
            pa.array(length), pa.array(sums, pa.int64()), pa.array(self.tokens[document]),
            pa.array(sequence + self.sequence), pa.array(begin - opened),
        ], names=[field.split()[0] for field in PIECES.split(", ")])
        self.sequence += len(cuts)
        open_ = int(np.searchsorted(ends, settled, side="right"))  # documents that go on
        self.ids = self.ids[settled:]
        self.sentences = self.sentences[self.sentences > settled] - settled
        self.names, self.tokens = self.names[open_:], self.tokens[open_:]
        self.starts = self.starts[open_:] - settled
        return found


def pack(docs: DataFrame, tokenizer_json: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack every row's text into sequences of at most ``size`` tokens.

    A document is its text's ids, without special ones, and then
    :data:`END_OF_DOCUMENT`.  Sequences are padded to ``size`` unless their
    length is a power of two; the rest of each partition is cut into such
    lengths.  Returns one row per piece of a document: doc_id, start (its
    document's tokens before it), length, ids_crc32 (of its ids as little-endian
    32-bit numbers), doc_tokens, sequence_id and offset (its place in the
    sequence).  NULL and empty texts are documents of one token; repeated rows
    are packed as often as they come; no rows give no rows.  Other columns are
    ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_json)
        stream = Stream(size, TaskContext.get().partitionId() << 33)
        for batch in batches:
            for names, texts in text_groups(batch, GROUP_BYTES):
                ids, starts, sentences = encoder.encode(texts)
                places = np.arange(len(names))
                ids = np.insert(ids, starts[1:], END_OF_DOCUMENT)
                document = np.searchsorted(starts[1:], sentences, side="left")
                stream.add(names, ids, starts + np.append(places, len(names)), sentences + document)
                if len(stream.ids) >= STREAM_TOKENS:
                    yield stream.cut(ended=False)
        yield stream.cut(ended=True)

    return docs.select("doc_id", "text").mapInArrow(run, PIECES)


_encoders: dict[str, WordEncoder] = {}


def _encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder for each Python worker, so that it remembers words between tasks."""
    if tokenizer_json not in _encoders:
        _encoders.clear()
        _encoders[tokenizer_json] = WordEncoder(tokenizer_json)
    return _encoders[tokenizer_json]


def read_tokenizer(folder: str) -> str:
    """The definition of the tokenizer that :data:`TOKENIZER_FILE` names, which tasks get as text."""
    return Path(folder, TOKENIZER_FILE).read_text(encoding="utf-8")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of 4096 tokens, by the tokenizer in ``TOKENIZER_DIR``."""
    return pack(read_documents(spark, data_dir), read_tokenizer(os.environ["TOKENIZER_DIR"]))
