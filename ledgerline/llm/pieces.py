"""Encoding texts into the pieces of a SentencePiece vocabulary, and back.

Every word gets a lattice: its substrings up to the longest piece are joined to
the piece table, and each match is an edge.  Viterbi's algorithm then folds a
word's edges into the most probable way through.  A task does so for the
distinct words of its texts, for all of them at once; only the piece table,
which the vocabulary bounds, is sent to the tasks.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from ledgerline.llm.common import read_documents, text_groups
from ledgerline.llm.hashing import SpanHashes, text_bytes
from ledgerline.llm.tokens import RememberedWords

MODEL_FILE = "piece_bpe_32k.model"
GROUP_BYTES = 1 << 20
GROUP_PIECES = 1 << 18
SPACE_MARK = "▁"
BYTE_SCORE = -1000.0  # a single byte is only taken where no piece fits


class PieceEncoder(RememberedWords):
    """The piece table of a vocabulary with a piece for every byte.

    Such a file ranks its pieces by when they were merged, so by frequency;
    Zipf's law makes a probability of the rank.
    """

    def __init__(self, model: bytes):
        super().__init__(pa.large_binary())
        processor = SentencePieceProcessor(model_proto=model)
        count = processor.get_piece_size()
        self.bytes_of = [b""] * count
        table = []
        for i in range(count):
            if processor.is_byte(i):
                self.bytes_of[i] = bytes([int(processor.id_to_piece(i)[3:-1], 16)])
                table.append((self.bytes_of[i], BYTE_SCORE, i))
            elif not (processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i)):
                self.bytes_of[i] = processor.id_to_piece(i).replace(SPACE_MARK, " ").encode()
                table.append((self.bytes_of[i], -np.log(i + 1.0), i))
        # By length: hashes in order, with scores and ids.  A character's own
        # piece comes before the byte piece with the same content.
        self.tables = {}
        for size in sorted({len(piece) for piece, _, _ in table}):
            best: dict[bytes, tuple[float, int]] = {}
            for piece, score, i in table:
                if len(piece) == size and best.get(piece, (-np.inf, 0))[0] < score:
                    best[piece] = score, i
            data = np.frombuffer(b"".join(best), np.uint8)
            starts = np.arange(0, len(data), size)
            hashes = SpanHashes(data).of(starts, starts + size)
            order = np.argsort(hashes)
            scores, ids = (np.array(column)[order] for column in zip(*best.values()))
            self.tables[size] = hashes[order], scores, ids
        lengths = np.array([len(piece) for piece in self.bytes_of])
        self.piece_starts = np.cumsum(lengths) - lengths
        self.piece_sizes = lengths
        self.piece_bytes = np.frombuffer(b"".join(self.bytes_of), np.uint8)

    def lattice(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
        """All edges as (start, end, score, id); ``ends`` has the end of the word around each byte."""
        spans = SpanHashes(data)
        found = []
        places = np.arange(len(data))
        for size, (hashes, scores, ids) in self.tables.items():
            places = places[places + size <= ends[places]]
            mine = spans.of(places, places + size)
            row = np.minimum(np.searchsorted(hashes, mine), len(hashes) - 1)
            match = np.flatnonzero(hashes[row] == mine)
            found.append((places[match], places[match] + size, scores[row[match]], ids[row[match]]))
        return tuple(np.concatenate(column) for column in zip(*found))

    def encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, bounds = text_bytes(words)
        sizes = np.diff(bounds)
        word = np.repeat(np.arange(len(words)), sizes)
        start, end, score, piece = self.lattice(data, bounds[1:][word])
        # Edges by how far into their word they end: all words take a step at a time.
        depth = end - bounds[:-1][word[start]]
        order = np.lexsort((end, depth))
        start, end, score, piece, depth = (c[order] for c in (start, end, score, piece, depth))
        best = np.zeros(len(data) + 1 + len(words))  # each word has a place before its first byte
        came = np.zeros(len(best), np.int64)
        source, target = start + word[start], end + word[end - 1]
        steps = np.append(np.flatnonzero(np.diff(depth, prepend=-1)), len(depth))
        for a, b in zip(steps[:-1].tolist(), steps[1:].tolist()):
            value = best[source[a:b]] + score[a:b]
            first = np.flatnonzero(np.diff(target[a:b], prepend=-1))
            most = np.maximum.reduceat(value, first)
            best[target[a:b][first]] = most
            chosen = np.flatnonzero(value == np.repeat(most, np.diff(np.append(first, b - a))))[::-1]
            came[target[a:b][chosen]] = a + chosen
        # Back from the end of every word, one piece of each at a time.
        at, open_ = bounds[1:] + np.arange(len(words)), np.arange(len(words))
        begins = bounds[:-1] + np.arange(len(words))
        taken = []
        while (more := at[open_] > begins[open_]).any():
            open_ = open_[more]
            edge = came[at[open_]]
            taken.append((open_, start[edge], piece[edge]))
            at[open_] = source[edge]
        owner, place, ids = (np.concatenate(c) for c in zip(*taken)) if taken else (np.zeros(0, np.int64),) * 3
        order = np.argsort(place, kind="stable")
        return ids[order].astype(np.uint32), np.bincount(owner, minlength=len(words))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row and where each text's start; a text gets a space in front first."""
        data, bounds = text_bytes(pc.binary_replace_slice(texts, 0, 0, " "))
        space = data == 32
        starts = space & ~np.append(False, space[:-1])  # a word begins with its spaces
        starts[bounds[:-1]] = True
        begins = np.flatnonzero(starts)
        words = pa.Array.from_buffers(pa.large_binary(), len(begins), [
            None, pa.py_buffer(np.append(begins, len(data)).astype(np.int64)), pa.py_buffer(data)])
        ids, places = self.look_up(words.dictionary_encode())
        return ids, places[np.searchsorted(begins, bounds)]

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """The texts whose ids lie between ``bounds``."""
        sizes = self.piece_sizes[ids]
        places = np.concatenate([[0], np.cumsum(sizes)])
        data = self.piece_bytes[np.repeat(self.piece_starts[ids] - places[:-1], sizes) + np.arange(places[-1])]
        texts = pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, [
            None, pa.py_buffer(places[bounds].astype(np.int64)), pa.py_buffer(data)])
        return pc.binary_replace_slice(texts, 0, 1, "").cast(pa.string())


_encoders: dict[bytes, PieceEncoder] = {}


def _encoder(model: bytes) -> PieceEncoder:
    """One encoder for each Python worker, so that it remembers words between tasks."""
    if model not in _encoders:
        _encoders.clear()
        _encoders[model] = PieceEncoder(model)
    return _encoders[model]


def encode_pieces(docs: DataFrame, model: bytes) -> DataFrame:
    """Encode every row's text: doc_id and pieces, the ids of the most probable segmentation.

    NULL and empty texts are a single space piece, since every text gets a
    space in front.  Every row gives one row; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model)
        for batch in batches:
            for names, texts in text_groups(batch, GROUP_BYTES):
                ids, bounds = encoder.encode(texts)
                yield pa.RecordBatch.from_arrays([names, pa.ListArray.from_arrays(
                    bounds.astype(np.int32), ids.astype(np.int32))], names=["doc_id", "pieces"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, pieces array<int>")


def decode_pieces(encoded: DataFrame, model: bytes) -> DataFrame:
    """The texts of what :func:`encode_pieces` returns, byte for byte: doc_id, pieces and text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model)
        for batch in batches:
            if not len(batch):
                continue
            part = batch["pieces"].offsets.to_numpy()[1:] // GROUP_PIECES
            cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(batch)]
            for a, b in zip(cuts, cuts[1:]):
                names, lists = batch["doc_id"][a:b], batch["pieces"][a:b]
                bounds = lists.offsets.to_numpy()
                texts = encoder.decode(lists.flatten().to_numpy(), bounds - bounds[0])
                yield pa.RecordBatch.from_arrays([names, lists, texts], names=["doc_id", "pieces", "text"])

    return encoded.select("doc_id", "pieces").mapInArrow(run, "doc_id bigint, pieces array<int>, text string")


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces of the vocabulary in ``TOKENIZER_DIR``, with the texts decoded from these."""
    model = Path(os.environ["TOKENIZER_DIR"], MODEL_FILE).read_bytes()
    return decode_pieces(encode_pieces(read_documents(spark, data_dir), model), model)
