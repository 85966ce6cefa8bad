"""Remove long byte strings that occur anywhere else.

1. Of every ``length`` neighbouring bytes, the 64-byte string with the least fingerprint is
   an anchor. Equal strings have equal anchors, so a string can only be repeated if its anchor is.
2. Around each repeated anchor, the stretch of text whose strings share it goes to the
   anchor's task. The stretches of a task are indexed as a run-length compressed
   Burrows-Wheeler transform, which gives the longest match of every place.
3. An anchor with more than about ``BLOCK`` bytes of different surroundings, such as a short
   footer of many documents, would fill one task. Its strings of ``length`` bytes are instead
   dealt to tasks by fingerprints of their own, which only equal strings share.
4. The places with a match of ``length`` bytes go back to their documents.

A task holds about ``BLOCK`` bytes of different stretches at a time; equal stretches count once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmart.llm.repeated_passages import flat_marks, marks_of
from playmart.llm.repeats import keyed_rows
from playmart.llm.run_index import END, longest_matches
from playmart.llm.words import anchors, join_hashes, mix, slices, text_bytes
from playmart.sources.tables import read_table

ANCHOR = 64
SLICE = 1 << 19
BLOCK = 1 << 20
# One in so many different surroundings of an anchor is counted to tell how many there are.
SAMPLE = 1 << 10
_SECOND = np.uint64(0xD6E8FEB86659FD93)


def _string_hashes(data: np.ndarray, size: int = ANCHOR, seed: np.uint64 = np.uint64(0)) -> np.ndarray:
    """Fingerprints of all strings of ``size`` bytes (8 at least)."""
    if len(data) < size:
        return np.zeros(0, dtype=np.uint64)
    h = mix(np.ndarray((len(data) - 7,), dtype="<u8", buffer=data.tobytes(), strides=(1,)).astype(np.uint64) ^ seed)
    have = 8
    while have < size:
        step = min(have, size - have)
        h = join_hashes(h[:-step], h[step:])
        have += step
    return h


def _whole(offsets: np.ndarray, length: int) -> np.ndarray:
    """For each place of a column, whether ``length`` bytes from there on lie in one text."""
    n = int(offsets[-1])
    edge = np.zeros(n + 1, dtype=np.int32)
    sizes = np.diff(offsets)
    long = sizes >= length
    np.add.at(edge, offsets[:-1][long], 1)
    np.add.at(edge, offsets[1:][long] - length + 1, -1)
    return np.cumsum(edge)[:max(n - length + 1, 0)] > 0


def _places(part: pa.RecordBatch, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    data, offsets = text_bytes(part.column("text"))
    valid, hashes = _whole(offsets, length), _string_hashes(data)
    least, picked = anchors(hashes, valid, length - ANCHOR + 1)
    return data, offsets, valid, hashes, least, picked


def _find_anchors(length: int):
    reach = length - ANCHOR

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, most=SLICE):
                _, offsets, _, hashes, _, picked = _places(part, length)
                row = np.searchsorted(offsets, picked, side="right") - 1
                rows = keyed_rows(hashes[picked], part.column("id").to_numpy()[row], "twice")
                # Equal surroundings have equal ends, so copies are all counted or none is.
                left, right = np.maximum(picked - reach, offsets[row]), np.minimum(picked + reach, offsets[row + 1] - ANCHOR)
                counted = join_hashes(hashes[left], hashes[right]) % np.uint64(SAMPLE) == 0
                keys, times = np.unique(hashes[picked[counted]].view(np.int64), return_counts=True)
                sampled = np.zeros(rows.num_rows, dtype=np.int32)
                if len(keys):
                    own = rows.column("key").to_numpy()
                    at = np.minimum(np.searchsorted(keys, own), len(keys) - 1)
                    sampled = np.where(keys[at] == own, times[at], 0).astype(np.int32)
                yield rows.append_column("sampled", pa.array(sampled))

    return find


def _find_stretches(length: int):
    most = length - ANCHOR + 1  # strings that can share one anchor

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, most=SLICE):
                data, offsets, valid, _, least, _ = _places(part, length)
                at = np.flatnonzero(valid & np.isin(least, flat_marks(part.column("marks"))))
                if not len(at):
                    continue
                breaks = np.flatnonzero(np.concatenate([[True], (np.diff(at) != 1) | (least[at[1:]] != least[at[:-1]])]))
                run = np.repeat(breaks, np.diff(np.append(breaks, len(at))))
                begin = np.flatnonzero((np.arange(len(at)) - run) % most == 0)
                start, end = at[begin], at[np.append(begin[1:], len(at)) - 1] + length
                row = np.searchsorted(offsets, start, side="right") - 1
                text = data.tobytes()
                pieces = [text[a:b] for a, b in zip(start.tolist(), end.tolist(), strict=True)]
                # Copies within the batch are settled here; one of them stands for the batch.
                times, shown, keys = Counter(pieces), set(), least[start].view(np.int64).tolist()
                rows = []
                for key, i, a, piece in zip(keys, part.column("id").to_numpy()[row].tolist(), (start - offsets[row]).tolist(), pieces, strict=True):
                    if times[piece] > 1:
                        rows.append((i ^ a, i, a, len(piece), None))
                    if piece not in shown:
                        shown.add(piece)
                        rows.append((key, i, a, len(piece), piece))
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (
                    pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary()), strict=True)], ["key", "id", "at", "size", "piece"])

    return find


def _split_large(length: int):
    """Replace the stretches of large anchors by their strings, each under its own fingerprint."""

    def strings(part: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        data, offsets = text_bytes(part.column("piece"))
        place = np.flatnonzero(_whole(offsets, length))
        first, second = (_string_hashes(data, length, seed)[place] for seed in (np.uint64(0), _SECOND))
        row = np.searchsorted(offsets, place, side="right") - 1
        ids, at = part.column("id").to_numpy()[row], part.column("at").to_numpy()[row] + place - offsets[row]
        order = np.lexsort((second, first))
        new = np.concatenate([[True], (np.diff(first[order]) != 0) | (np.diff(second[order]) != 0)])
        times = np.diff(np.append(np.flatnonzero(new), len(order)))
        # Copies within the batch are settled here, joined where they overlap; one of them stands for the batch.
        twice = np.zeros(len(place), dtype=bool)
        twice[order] = np.repeat(times > 1, times)
        settled = np.flatnonzero(twice)
        if len(settled):
            breaks = np.concatenate([[True], (np.diff(settled) != 1) | (np.diff(row[settled]) != 0)])
            begin = settled[breaks]
            size = np.diff(np.append(np.flatnonzero(breaks), len(settled))) + length - 1
            yield _pieces(ids[begin] ^ at[begin], ids[begin], at[begin], size, pa.nulls(len(begin), pa.binary()))
        one = order[new]
        names = np.stack([first[one], second[one]], axis=1).tobytes()
        ends = np.arange(0, 16 * len(one) + 1, 16, dtype=np.int32)
        yield _pieces(first[one].view(np.int64), ids[one], at[one], np.full(len(one), length),
                      pa.Array.from_buffers(pa.binary(), len(one), [None, pa.py_buffer(ends), pa.py_buffer(names)]))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            large = pc.and_(batch.column("large").is_valid(), batch.column("piece").is_valid())
            yield batch.filter(pc.invert(large)).select(["key", "id", "at", "size", "piece"])
            for part in slices(batch.filter(large), "piece"):
                yield from strings(part)

    return split


def _pieces(key: np.ndarray, ids: np.ndarray, at: np.ndarray, size: np.ndarray, piece: pa.Array) -> pa.RecordBatch:
    return pa.record_batch({"key": pa.array(key), "id": pa.array(ids), "at": pa.array(at.astype(np.int32)),
                            "size": pa.array(size.astype(np.int32)), "piece": piece})


def _index(length: int):
    def matched(rows: list[tuple]) -> pa.RecordBatch:
        times = Counter(r[4] for r in rows if r[4] is not None)
        texts = [p for p in times if len(p) >= length]  # shorter ones are fingerprints of strings
        ends = dict(zip(texts, np.cumsum([len(p) + 1 for p in texts]).tolist(), strict=True))
        text = np.frombuffer(b"".join(p + bytes([END]) for p in texts), dtype=np.uint8)
        long = longest_matches(text) >= length
        out = []
        for _, i, at, size, piece in rows:
            if piece is None or times[piece] > 1:
                out.append((i, at, at + size))
                continue
            if piece not in ends:
                continue
            first = ends[piece] - len(piece) - 1
            flags = np.zeros(size - length + 3, dtype=np.int8)
            flags[1:-1] = long[first:first + size - length + 1]
            edges = np.flatnonzero(np.diff(flags)).tolist()
            out += [(i, at + a, at + b - 1 + length) for a, b in zip(edges[::2], edges[1::2], strict=True)]
        return pa.record_batch([pa.array([r[k] for r in out], t) for k, t in enumerate((pa.int64(), pa.int32(), pa.int32()))], ["id", "begin", "end"])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if size >= BLOCK and row[0] != rows[-1][0]:
                    yield matched(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row[4] or b"") + 16
        if rows:
            yield matched(rows)

    return index


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            data, offsets = text_bytes(part.column("text"))
            removed, spans, kept = [], [], []
            for a, b, found in zip(offsets[:-1], offsets[1:], part.column("found"), strict=True):
                text = data[a:b]
                if not found.is_valid:
                    removed.append(0)
                    spans.append(0)
                    kept.append(text.tobytes())
                    continue
                edge = np.zeros(len(text) + 1, dtype=np.int32)
                np.add.at(edge, found.values.field("begin").to_numpy(), 1)
                np.add.at(edge, found.values.field("end").to_numpy(), -1)
                gone = np.cumsum(edge)[:-1] > 0
                removed.append(int(gone.sum()))
                spans.append(int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()))
                kept.append(text[~gone].tobytes())
            yield pa.record_batch({"doc_id": part.column("doc_id"), "n_bytes": pa.array(np.diff(offsets)),
                                   "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(spans, pa.int64()),
                                   "kept": pa.array(kept, pa.binary())})


def shared_stretches(texts: DataFrame, length: int) -> DataFrame:
    """What the texts (``id``, ``text``) hold around repeated anchors, by the ``key`` under which copies meet.

    ``piece`` is the text from byte ``at`` on, the fingerprints of one string, or null for what is
    known to be repeated.
    """
    group = Window.partitionBy("key")
    found = texts.mapInArrow(_find_anchors(length), "key bigint, id bigint, salt bigint, sampled int")
    # Both uses below need all four columns, so that Spark finds and shuffles the anchors once.
    counted = found.select("*", F.count("id").over(group).alias("n"), F.sum("sampled").over(group).alias("different"))
    repeated = counted.where("salt <> 0 or n > 1 or different > 1")
    # Each has thousands of places, so there are few. What one slice of text holds alone isn't large.
    many = F.col("different") * SAMPLE * (2 * length - ANCHOR) > BLOCK
    large = counted.where("salt = 0 and n > 1").where(many).select("key", F.lit(True).alias("large")).distinct()
    columns = "key bigint, id bigint, at int, size int, piece binary"
    stretches = texts.join(marks_of(repeated), "id", "left").where("marks is not null").mapInArrow(_find_stretches(length), columns)
    return stretches.join(F.broadcast(large), "key", "left").mapInArrow(_split_large(length), columns)


def without_repeated_bytes(docs: DataFrame, length: int = 200) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (UTF-8 bytes left).

    A byte is removed if it lies in ``length`` bytes that also start anywhere else, in this or
    another row; no copy is spared. Strings are judged on the texts as given. ``n_spans`` counts
    the removed stretches. Equal rows are copies of each other; texts shorter than ``length``
    stay whole, a null text is an empty one.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("id")).repartition("id")
    spans = shared_stretches(texts, length).repartition("key").sortWithinPartitions("key").mapInArrow(_index(length), "id bigint, begin int, end int")
    per_text = spans.groupBy("id").agg(F.collect_set(F.struct("begin", "end")).alias("found"))
    return texts.join(per_text, "id", "left").mapInArrow(
        _remove, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def byte_deduplication(spark: SparkSession, folder: str) -> DataFrame:
    """How many bytes of each document stand in long strings found elsewhere, and a checksum of the rest."""
    kept = without_repeated_bytes(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
