"""Long matches within a set of texts, from a run-length compressed Burrows-Wheeler transform.

Sorted by what follows them, the places of a repetitive text are preceded by long runs of
equal characters. Inside a run, the match of a place with its neighbour in the order is the
match of the place before it in the text, less one character. So match lengths are computed
at the ends of runs alone and streamed through the text from there.
"""

from __future__ import annotations

import numpy as np

END = 0xFF  # never a byte of UTF-8


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Places of ``text`` in the order of what follows them, by doubling the compared length."""
    n = len(text)
    padded = np.concatenate([text, np.zeros(8, dtype=np.uint8)])
    key = np.ndarray((n,), dtype=">u8", buffer=padded, strides=(1,)).astype(np.uint64)
    length = 8
    while True:
        order = np.argsort(key)
        ordered = key[order]
        rank = np.empty(n, dtype=np.int64)
        rank[order] = np.cumsum(np.concatenate([[1], ordered[1:] != ordered[:-1]]))
        if length >= n or rank[order[-1]] == n:
            return order
        key = rank * (n + 1)
        key[:-length] += rank[length:]
        length *= 2


def _match_lengths(text: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many bytes from places ``a`` and ``b`` on are equal."""
    n = len(text)
    padded = np.concatenate([text, np.zeros(16, dtype=np.uint8)])
    loads = np.ndarray((n + 9,), dtype="<u8", buffer=padded, strides=(1,))
    room = n - np.maximum(a, b)
    out, left, at = room.copy(), np.arange(len(a)), 0
    while len(left):
        differ = loads[a[left] + at] ^ loads[b[left] + at]
        unequal = differ != 0
        low = differ[unequal] & (~differ[unequal] + np.uint64(1))
        out[left[unequal]] = at + (np.log2(low.astype(np.float64)) // 8).astype(np.int64)
        at += 8
        left = left[~unequal]
        left = left[room[left] > at]
    return np.minimum(out, room)


def longest_matches(text: np.ndarray) -> np.ndarray:
    """For each place, the length of the longest string from there on that starts elsewhere too.

    ``text`` ends with a byte other than zero.
    """
    n = len(text)
    if n < 2:
        return np.zeros(n, dtype=np.int64)
    order = suffix_order(text)
    before = np.where(order > 0, text[order - 1].astype(np.int16), -1)
    change = before[1:] != before[:-1]
    best = np.zeros(n, dtype=np.int64)
    for place, neighbour in ((order[1:], order[:-1]), (order[:-1], order[1:])):
        # The first place of the text has no predecessor to take a length from.
        ends = change | (place == 0) | (neighbour == 0)
        sample = np.full(n, -1, dtype=np.int64)
        sample[place[ends]] = _match_lengths(text, place[ends], neighbour[ends])
        sample[order[0] if place[0] == order[1] else order[-1]] = 0  # has no neighbour on this side
        last = np.maximum.accumulate(np.where(sample >= 0, np.arange(n), 0))
        best = np.maximum(best, sample[last] - (np.arange(n) - last))
    return best
