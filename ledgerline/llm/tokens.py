"""Token ids of many texts at once, for tokenizers that treat words one by one."""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

# Parts into which the tokenizer cuts a text before it merges characters, or the
# space that sets off a word.
WORD_PARTS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+| ")
REMEMBERED_WORDS = 500_000


# The letters by which byte-level tokenizers name bytes: printable ones name
# themselves, the others get letters from 256 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_LETTERS = {b: chr(b) for b in _PRINTABLE} | {
    b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


def _byte_letters(part: str) -> str:
    if part.isascii() and part.isprintable():
        return part
    return "".join(_LETTERS[b] for b in part.encode())


class RememberedWords:
    """Ids of distinct words, each encoded once by ``encode_words``.

    The first :data:`REMEMBERED_WORDS` words or so are remembered between
    batches; that saves time and changes no result.
    """

    def __init__(self, kind: pa.DataType):
        self.words = pa.array([], kind)
        self.starts = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and how many each has."""
        raise NotImplementedError

    def look_up(self, coded: pa.DictionaryArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and where each word's start (with the end last)."""
        known = pc.index_in(coded.dictionary, value_set=self.words)
        row, starts, ids = known.fill_null(0).to_numpy().astype(np.int64), self.starts, self.ids
        missing = pc.is_null(known)
        new = coded.dictionary.filter(missing)
        if len(new):
            new_ids, sizes = self.encode_words(new)
            row[missing.to_numpy(zero_copy_only=False)] = len(self.words) + np.arange(len(new))
            starts = np.concatenate([starts, starts[-1] + np.cumsum(sizes)])
            ids = np.concatenate([ids, new_ids])
            if len(self.words) < REMEMBERED_WORDS:
                self.words = pa.concat_arrays([self.words, new])
                self.starts, self.ids = starts, ids
        word = row[coded.indices.to_numpy()]
        sizes = (starts[1:] - starts[:-1])[word]
        places = np.concatenate([[0], np.cumsum(sizes)])
        return ids[np.repeat(starts[word] - places[:-1], sizes) + np.arange(places[-1])], places


class WordEncoder(RememberedWords):
    """Encodes batches of texts with a tokenizer, each distinct word once.

    It suits a byte-level tokenizer that lowers case, drops white space and cuts
    texts into :data:`WORD_PARTS`: there, a text's ids are its words' ids in a
    row, and a word's those of its parts.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__(pa.string())
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model

    def encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode each distinct part of the words once; words with special tokens as a whole."""
        special = pc.match_substring(words, "<|").to_numpy(zero_copy_only=False)
        text = unicodedata.normalize("NFC", " ".join(words.to_pylist())).replace("Σ", "σ").lower()
        parts = pa.array(WORD_PARTS.findall(text), pa.string()).dictionary_encode()
        found = [[] if part == " " else [token.id for token in self.model.tokenize(_byte_letters(part))]
                 for part in parts.dictionary.to_pylist()]
        counts = np.array([len(ids) for ids in found], np.int64)
        starts = np.cumsum(counts) - counts
        part = parts.indices.to_numpy()
        ids = np.array([i for ids in found for i in ids], np.uint32)
        word = np.cumsum(np.isin(part, pc.index(parts.dictionary, " ").as_py()))
        sizes = np.bincount(word, weights=counts[part], minlength=len(words)).astype(np.int64)
        counts, places = counts[part], np.cumsum(counts[part])
        ids = ids[np.repeat(starts[part] - places + counts, counts) + np.arange(counts.sum())]
        if special.any():
            pieces = np.split(ids, np.cumsum(sizes)[:-1])
            for i in np.flatnonzero(special):
                pieces[i] = np.array(self.tokenizer.encode(
                    words[i].as_py(), add_special_tokens=False).ids, np.uint32)
            ids, sizes = np.concatenate(pieces), np.array([len(piece) for piece in pieces])
        return ids, sizes

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All ids in a row, where each text's start (with the end last), and where sentences end.

        A sentence ends after a word that closes with a full stop, a question
        mark or an exclamation mark.
        """
        lists = pc.ascii_split_whitespace(texts)
        coded = lists.flatten().dictionary_encode()
        if not len(coded):
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64), np.zeros(0, np.int64)
        ids, places = self.look_up(coded)
        closes = pc.match_substring_regex(coded.dictionary, r"[.!?]$").to_numpy(zero_copy_only=False)
        offsets = lists.offsets.to_numpy() - lists.offsets[0].as_py()
        return ids, places[offsets], places[1:][closes[coded.indices.to_numpy()]]
