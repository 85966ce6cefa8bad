"""Words and word windows of many texts at once, as numpy arrays.

The functions here run inside Spark tasks on Arrow batches. They work on the UTF-8
bytes of a whole string column: a table of 256 flags says which bytes belong to a
word, words are found where that flag changes, and each word gets a 64-bit
fingerprint from its bytes. Windows of k words are fingerprinted by joining two
overlapping windows of at most half their length plus one, so any k takes log2(k) passes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_SPACES = b" \t\n\x0b\x0c\r"
_MIX_1, _MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _table(keep) -> np.ndarray:
    return np.array([keep(b) for b in range(256)], dtype=bool)


# Bytes that can stand in a word: anything but white space, or letters, digits and non-ASCII.
NOT_SPACE = _table(lambda b: b not in _SPACES)
ALPHANUMERIC = _table(lambda b: b >= 0x80 or chr(b).isalnum())
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)
# Masks that keep the first n bytes of a little-endian 8-byte load.
_FIRST_BYTES = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that each input bit changes about half of the output."""
    x = x ^ (x >> np.uint64(30))
    x *= _MIX_1
    x ^= x >> np.uint64(27)
    x *= _MIX_2
    x ^= x >> np.uint64(31)
    return x


def join_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One fingerprint for each ordered pair of fingerprints."""
    return mix(left * _STEP + right)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(bytes, offsets)`` of a string or binary column; a null text has no bytes."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    wide = column.cast(pa.large_binary())
    if wide.null_count:
        wide = wide.fill_null(b"")
    _, offsets, data = wide.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[wide.offset:wide.offset + len(wide) + 1]
    if data is None or not len(ends) or ends[-1] == ends[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(wide) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[ends[0]:ends[-1]], ends - ends[0]


def slices(batch: pa.RecordBatch, text: str = "text", most: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``most`` bytes of text, one row at least."""
    if not batch.num_rows:
        return
    _, offsets = text_bytes(batch.column(text))
    first = 0
    while first < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[first] + most, side="right")) - 1
        end = min(max(end, first + 1), batch.num_rows)
        yield batch.slice(first, end - first)
        first = end


@dataclass
class Words:
    """Words of a string column in reading order.

    ``start`` and ``end`` are byte positions in ``data``; ``row`` says whose text a
    word stands in; ``bounds[i]:bounds[i + 1]`` are the words of row ``i``.
    """

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array, keep: np.ndarray = NOT_SPACE, lower: bool = False) -> Words:
        data, offsets = text_bytes(column)
        if lower:
            data = _LOWER[data]
        inside = np.zeros(len(data) + 1, dtype=bool)
        inside[:-1] = keep[data]
        change = np.empty(len(data) + 1, dtype=bool)
        change[0] = inside[0]
        np.not_equal(inside[1:], inside[:-1], out=change[1:])
        edges = np.flatnonzero(change)
        start, end = edges[0::2], edges[1::2]
        # Two texts lie side by side: cut a word that runs across their border.
        cuts = np.unique(offsets[1:-1])
        cuts = cuts[(cuts > 0) & (cuts < len(data))]
        cuts = cuts[inside[cuts] & inside[cuts - 1]] if len(cuts) else cuts
        if len(cuts):
            start, end = np.sort(np.concatenate([start, cuts])), np.sort(np.concatenate([end, cuts]))
        return cls(data, offsets, start, end, np.searchsorted(start, offsets))

    @property
    def row(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.bounds))

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """A 64-bit fingerprint of each word's bytes."""
        padded = np.concatenate([self.data, np.zeros(8, dtype=np.uint8)])
        loads = np.ndarray((len(padded) - 7,), dtype="<u8", buffer=padded, strides=(1,))
        left = self.end - self.start
        out = mix((loads[self.start] & _FIRST_BYTES[np.minimum(left, 8)]) + _STEP * left.astype(np.uint64))
        more, at = np.flatnonzero(left > 8), 8
        while len(more):
            rest = np.minimum(left[more] - at, 8)
            out[more] = join_hashes(out[more], loads[self.start[more] + at] & _FIRST_BYTES[rest])
            at += 8
            more = more[left[more] > at]
        return out


def window_hashes(h: np.ndarray, k: int) -> np.ndarray:
    """Fingerprints of the windows ``h[i:i + k]``, for each i at which one fits."""
    if len(h) < k:
        return h[:0]
    have, out = 1, h
    while have < k:
        step = min(have, k - have)
        out = join_hashes(out[:-step], out[step:])
        have += step
    return out


def fits(bounds: np.ndarray, k: int) -> np.ndarray:
    """For each window of k words over a whole column, whether it lies in one text."""
    n = int(bounds[-1])
    ok = np.ones(max(n - k + 1, 0), dtype=bool)
    for back in range(1, k):
        at = bounds[1:-1] - back
        ok[at[(at >= 0) & (at < len(ok))]] = False
    return ok


def running(op, x: np.ndarray, k: int) -> np.ndarray:
    """``op`` (minimum or maximum) of ``x[i:i + k]``, for each i at which k values fit."""
    if len(x) < k:
        return x[:0]
    have, out = 1, x
    while have < k:
        step = min(have, k - have)
        out = op(out[:-step], out[step:])
        have += step
    return out


def anchors(values: np.ndarray, valid: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Pick the least of every k neighbouring values, so equal runs pick equal places.

    ``valid`` flags the runs (by first position) that count. Returns the least value
    of each run, and the positions picked by at least one valid run, ascending.
    """
    least = running(np.minimum, values, k)
    shown = np.zeros(len(values) + k - 1, dtype=values.dtype)
    shown[k - 1:k - 1 + len(least)] = np.where(valid, least, 0)
    picked = running(np.maximum, shown, k) == values
    return least, np.flatnonzero(picked & (values > 0))
