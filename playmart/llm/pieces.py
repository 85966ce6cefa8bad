"""Encode many texts with a tokenizer by encoding each distinct piece of them once.

Tokenizers that split at white space and between letters, digits and punctuation encode
the pieces in between independently, and corpora repeat the same pieces over and over. So
texts are cut at places where such a tokenizer always splits, each new piece is encoded,
and the ids are put together from there.
"""

from __future__ import annotations

import json
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from playmart.llm.words import NOT_SPACE, Words, text_bytes

# Kinds of ASCII bytes with a sure split between neighbours of different kinds. The
# apostrophe may belong to a short form ('s, 're) and non-ASCII bytes may combine with
# what stands before them, so no cut is made next to those.
_LETTER, _DIGIT, _SIGN, _UNSURE = 1, 2, 3, 0
_KIND = np.array([_UNSURE if b >= 0x80 or b == 0x27 else _LETTER if chr(b).isalpha() else _DIGIT if chr(b).isdigit()
                  else _SIGN for b in range(256)], dtype=np.uint8)


AT_ONCE = 10_000  # pieces given to the tokenizer, whose results take far more room than the ids


class PieceEncoder:
    """Encodes as ``Tokenizer.encode(text, add_special_tokens=False)`` does, for tokenizers that
    split as above. Texts that hold one of the tokenizer's added tokens are encoded whole."""

    def __init__(self, tokenizer: str, most_bytes: int = 48_000_000):
        """``tokenizer``: content of the tokenizer's file. ``most_bytes``: memory for known pieces and their ids."""
        config = json.loads(tokenizer)
        self._tokenizer = Tokenizer.from_str(tokenizer)
        self._added = [t["content"].encode() for t in config["added_tokens"]]
        self._lower = '"Lowercase"' in json.dumps(config["normalizer"])  # then case need not be kept apart
        self.largest_id = max(self._tokenizer.get_vocab(with_added_tokens=True).values())
        self._most_bytes = most_bytes
        self._forget()

    def _forget(self) -> None:
        self._keys = np.zeros(0, dtype=np.uint64)  # fingerprints of all known pieces, ascending
        self._places = np.zeros(0, dtype=np.int32)  # and which of them was learned when, from 1
        self._ids = np.zeros(1 << 16, dtype=np.uint32)  # ids of all known pieces, one after the other
        self._ends = np.zeros(1 << 16, dtype=np.int64)  # where those of the n-th end; the 0-th is empty

    def _learn(self, pieces: list[str]) -> np.ndarray:
        """Add new pieces to the store and return their numbers."""
        n = len(self._keys) + 1
        for first in range(0, len(pieces), AT_ONCE):
            ids = [e.ids for e in self._tokenizer.encode_batch_fast(pieces[first:first + AT_ONCE], add_special_tokens=False)]
            at = n + first
            ends = np.cumsum([len(x) for x in ids]) + self._ends[at - 1]
            self._ends = _room(self._ends, at + len(ids))
            self._ids = _room(self._ids, int(ends[-1]))
            self._ends[at:at + len(ids)] = ends
            self._ids[self._ends[at - 1]:ends[-1]] = np.fromiter(chain.from_iterable(ids), np.uint32)
        return np.arange(n, n + len(pieces), dtype=np.int32)

    def _numbers(self, words: Words) -> np.ndarray:
        """The number of each piece in the store, with new pieces added to it."""
        if self._keys.nbytes + self._places.nbytes + self._ids.nbytes + self._ends.nbytes > self._most_bytes:
            self._forget()
        keys, first, piece = np.unique(words.hashes(), return_index=True, return_inverse=True)
        at = np.searchsorted(self._keys, keys)
        known = np.zeros(len(keys), dtype=np.int32)
        there = np.flatnonzero(at < len(self._keys))
        there = there[self._keys[at[there]] == keys[there]]
        known[there] = self._places[at[there]]
        new = np.flatnonzero(known == 0)
        if len(new):
            data, where = words.data.tobytes(), first[new]
            texts = b" ".join([data[a:b] for a, b in zip(words.start[where].tolist(), words.end[where].tolist(), strict=True)])
            known[new] = self._learn(texts.decode().split(" "))
            self._keys, self._places = np.insert(self._keys, at[new], keys[new]), np.insert(self._places, at[new], known[new])
        return known[piece]

    def encode(self, texts: pa.Array, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and the bounds of each text in it."""
        words = _pieces(texts, self._lower)
        number = self._numbers(words)
        begin = self._ends[number - 1]
        many = self._ends[number] - begin
        ends = np.cumsum(many)
        out = self._ids[np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - many - begin, many)]
        bounds = np.concatenate([[0], ends])[words.bounds]
        data, offsets = text_bytes(texts)
        for row in self._with_added(data.tobytes(), offsets):
            ids = self._whole(data[offsets[row]:offsets[row + 1]].tobytes())
            out = np.concatenate([out[:bounds[row]], ids, out[bounds[row + 1]:]])
            bounds[row + 1:] += len(ids) - (bounds[row + 1] - bounds[row])
        if end_id is not None:
            out = np.insert(out, bounds[1:], end_id)
            bounds = bounds + np.arange(len(bounds))
        return out, bounds

    def _with_added(self, data: bytes, offsets: np.ndarray) -> set[int]:
        rows = set()
        for token in self._added:
            at = data.find(token)
            while at >= 0:
                rows.add(int(np.searchsorted(offsets, at, side="right")) - 1)
                at = data.find(token, at + 1)
        return rows

    def _whole(self, text: bytes) -> np.ndarray:
        return np.array(self._tokenizer.encode(text.decode(), add_special_tokens=False).ids, dtype=np.uint32)


@lru_cache(maxsize=1)
def shared_encoder(tokenizer: str) -> PieceEncoder:
    """One encoder for all tasks of a Python worker. A new one for each task would load the vocabulary again,
    and the threads of the tokenizers library keep some memory for every tokenizer they have worked with."""
    return PieceEncoder(tokenizer)


def _room(x: np.ndarray, n: int) -> np.ndarray:
    """``x`` with room for at least ``n`` values."""
    return x if len(x) >= n else np.concatenate([x, np.zeros(max(n, 2 * len(x)) - len(x), x.dtype)])


def _pieces(texts: pa.Array, lower: bool) -> Words:
    """Words between white space, cut further where the kind of byte changes, and each digit alone."""
    words = Words.of(texts, NOT_SPACE, lower)
    kind = _KIND[words.data]
    cut = (kind[1:] != kind[:-1]) | (kind[1:] == _DIGIT)
    cut &= (kind[1:] != _UNSURE) & (kind[:-1] != _UNSURE)
    inside = NOT_SPACE[words.data]
    at = np.flatnonzero(cut & inside[1:] & inside[:-1]) + 1
    at = at[~np.isin(at, words.offsets)] if len(at) else at
    start, end = np.sort(np.concatenate([words.start, at])), np.sort(np.concatenate([words.end, at]))
    return Words(words.data, words.offsets, start, end, np.searchsorted(start, words.offsets))
