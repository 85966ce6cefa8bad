"""Remove passages that an earlier document already holds, found by doubling.

A passage of ``window`` words that occurs twice holds a shorter one, of half the length,
that occurs twice. So documents first report windows of half the length: of every
``window`` words only the one with the least fingerprint, which equal passages agree on.
Only where such a short window occurs in several documents are windows of full length
formed and compared; everything else is done after the first, cheap level. Windows are
compared by 64-bit fingerprint.

Two exchanges of the text are needed at most, and Spark reuses one for both levels.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmart.llm.repeats import keyed_rows
from playmart.llm.words import Words, anchors, fits, mix, slices, window_hashes
from playmart.sources.tables import read_table

_ROWS = "key bigint, id bigint, salt bigint"
_LAST = (1 << 63) - 1


def _short_windows(window: int):
    half = (window + 1) // 2

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = Words.of(part.column("text"))
                short = window_hashes(words.hashes(), half)
                _, at = anchors(short, fits(words.bounds, window), window - half + 1)
                yield keyed_rows(short[at], part.column("id").to_numpy()[words.row[at]], "repeated")

    return find


def flat_marks(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)


def _full_windows(window: int):
    half = (window + 1) // 2

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = Words.of(part.column("text"))
                h, valid = words.hashes(), fits(words.bounds, window)
                least, _ = anchors(window_hashes(h, half), valid, window - half + 1)
                at = np.flatnonzero(valid & np.isin(least, flat_marks(part.column("marks"))))
                yield keyed_rows(window_hashes(h, window)[at], part.column("id").to_numpy()[words.row[at]], "later")

    return find


def covered(starts: np.ndarray, length: int, n: int) -> np.ndarray:
    """Flags of the n places that lie in ``[s, s + length)`` for one of ``starts``."""
    edge = np.zeros(n + length + 1, dtype=np.int32)
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + length, -1)
    return np.cumsum(edge)[:n] > 0


def _remove(window: int):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words, marks = Words.of(part.column("text")), part.column("marks")
                row = np.arange(part.num_rows, dtype=np.uint64)
                own = np.repeat(row, marks.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
                full = window_hashes(words.hashes(), window)
                keys = mix(full ^ mix(words.row[:len(full)].astype(np.uint64) + np.uint64(1)))
                found = np.isin(keys, mix(flat_marks(marks) ^ mix(own + np.uint64(1)))) & fits(words.bounds, window)
                gone = covered(np.flatnonzero(found), window, len(words.start))
                data, texts = words.data.tobytes(), []
                for a, b in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True):
                    stay = a + np.flatnonzero(~gone[a:b])
                    texts.append(b" ".join([data[x:y] for x, y in zip(words.start[stay].tolist(), words.end[stay].tolist(), strict=True)]))
                removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[words.bounds])
                yield pa.record_batch({
                    "id": part.column("id"), "n_words": pa.array(words.counts().astype(np.int64)),
                    "n_removed": pa.array(removed.astype(np.int64)), "kept": pa.array(texts, pa.binary())})

    return remove


def without_repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the words left, joined by spaces.

    A word is removed if it lies in ``window`` neighbouring words that also occur in a
    document with a smaller id. Passages are judged on the texts as given, not on what is
    left of them. Words are split at ASCII white space. Rows without an id come after all
    others; rows that share an id don't count as earlier than each other. Texts shorter
    than a window stay whole.
    """
    texts = docs.select(F.coalesce("doc_id", F.lit(_LAST)).alias("id"), "text").repartition("id")
    group = Window.partitionBy("key")
    short = texts.mapInArrow(_short_windows(window), _ROWS)
    repeated = short.select("*", F.min("id").over(group).alias("low"), F.max("id").over(group).alias("high")).where(
        "salt <> 0 or low < high")
    full = texts.join(marks_of(repeated), "id", "left").where("marks is not null").mapInArrow(_full_windows(window), _ROWS)
    later = full.select("*", F.min("id").over(group).alias("low")).where("salt <> 0 or low < id")
    out = texts.join(marks_of(later), "id", "left").mapInArrow(
        _remove(window), "id bigint, n_words bigint, n_removed bigint, kept binary")
    return out.select(F.nullif("id", F.lit(_LAST)).alias("doc_id"), "n_words", "n_removed", "kept")


def marks_of(rows: DataFrame) -> DataFrame:
    """The keys of each id as one array, which is no longer than the document."""
    return rows.groupBy("id").agg(F.collect_set(F.col("key").bitwiseXOR(F.col("salt"))).alias("marks"))


def passage_deduplication(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document earlier documents already hold, and a checksum of the rest."""
    kept = without_repeated_passages(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
