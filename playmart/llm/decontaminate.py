"""Find benchmark passages in documents.

A benchmark item is cut into windows of ``window`` words; one with fewer words is a
single window. A document word inside any occurrence of a window is hit. This is a
set join in which every word of the window must be there, so its rarest word alone
is a sufficient prefix: only places that hold it are looked at, windows that would
stick out of the document are dropped by length and position, and the others are
compared word by word. Rarity is counted over all documents.

The benchmark goes to the tasks in blocks of at most ``BLOCK_BYTES`` of text. One
block is the usual case; a larger benchmark adds a further look at the same rows for
each block, written to the checkpoint folder in between.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm.words import ALPHANUMERIC, Words, slices
from playmart.session import checkpoint_dir
from playmart.sources.tables import read_table

BLOCK_BYTES = 4 << 20
_FOUND = "n_words bigint, hits array<int>, items array<string>"


@dataclass
class WindowIndex:
    """Windows of some items, sorted by the fingerprint of their rarest word."""

    prefix: np.ndarray    # fingerprint of the rarest word
    offset: np.ndarray    # where it stands in the window
    length: np.ndarray
    words: np.ndarray     # fingerprints, one window a row, padded with zeros
    items: list[tuple[str, ...]]


def _item_windows(rows: list[tuple[str, str]], window: int) -> dict[tuple[int, ...], set[str]]:
    """Each window, as its words' fingerprints, with the items that hold it."""
    found = defaultdict(set)
    words = Words.of(pa.array([text for _, text in rows], pa.string()), ALPHANUMERIC, lower=True)
    h = words.hashes().tolist()
    for (item, _), a, b in zip(rows, words.bounds[:-1], words.bounds[1:], strict=True):
        for i in range(a, max(b - window, a) + 1 if b > a else a):
            found[tuple(h[i:min(i + window, b)])].add(item)
    return found


def _build_index(windows: dict[tuple[int, ...], set[str]], counts: dict[int, int], window: int) -> WindowIndex:
    keys = list(windows)
    rarest = [min(range(len(k)), key=lambda i, k=k: (counts.get(k[i], 0), k[i])) for k in keys]
    prefix = np.array([k[i] for k, i in zip(keys, rarest, strict=True)], dtype=np.uint64)
    order = np.argsort(prefix, kind="stable")
    words = np.zeros((len(keys), window), dtype=np.uint64)
    for row, at in enumerate(order):
        words[row, :len(keys[at])] = keys[at]
    return WindowIndex(prefix[order], np.array(rarest, dtype=np.int64)[order],
                       np.array([len(k) for k in keys], dtype=np.int64)[order], words,
                       [tuple(sorted(x for x in windows[keys[at]] if x is not None)) for at in order])


def _word_counts(docs: DataFrame, vocabulary: np.ndarray) -> dict[int, int]:
    """How often each word of ``vocabulary`` (sorted fingerprints) occurs in ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), dtype=np.int64)
        for batch in batches:
            for part in slices(batch):
                h = Words.of(part.column("text"), ALPHANUMERIC, lower=True).hashes()
                at = np.minimum(np.searchsorted(vocabulary, h), len(vocabulary) - 1)
                total += np.bincount(at[vocabulary[at] == h], minlength=len(vocabulary))
        seen = np.flatnonzero(total)
        yield pa.record_batch({"word": pa.array(seen), "n": pa.array(total[seen])})

    rows = docs.select("text").mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return {int(vocabulary[r["word"]]): r["n"] for r in rows.collect()}


def _matches(words: Words, index: WindowIndex) -> tuple[np.ndarray, np.ndarray]:
    """First words (places in the whole column) and windows of all occurrences."""
    h = words.hashes()
    first = np.searchsorted(index.prefix, h)
    near = np.flatnonzero(index.prefix[np.minimum(first, len(index.prefix) - 1)] == h)
    first = first[near]
    many = np.searchsorted(index.prefix, h[near], side="right") - first
    place = np.repeat(near, many)
    window = np.arange(len(place)) - np.repeat(np.cumsum(many) - many - first, many)
    start, row = place - index.offset[window], words.row[place]
    inside = (start >= words.bounds[row]) & (start + index.length[window] <= words.bounds[row + 1])
    start, window = start[inside], window[inside]
    for i in range(index.words.shape[1]):
        short = index.length[window] <= i
        same = short | (h[np.minimum(start + i, len(h) - 1)] == index.words[window, i])
        start, window = start[same], window[same]
    return start, window


def _look_up(index: WindowIndex, keep_text: bool):
    """Adds what one block finds to the columns of earlier blocks."""

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = Words.of(part.column("text"), ALPHANUMERIC, lower=True)
                start, window = _matches(words, index) if len(index.prefix) and len(words.start) else (np.zeros(0, int),) * 2
                row = words.row[start]
                hits = [set(x or ()) for x in part.column("hits").to_pylist()]
                items = [set(x or ()) for x in part.column("items").to_pylist()]
                for r, s, w in zip(row.tolist(), start.tolist(), window.tolist(), strict=True):
                    s -= int(words.bounds[r])
                    hits[r].update(range(s, s + int(index.length[w])))
                    items[r].update(index.items[w])
                columns = {n: part.column(n) for n in part.schema.names if keep_text or n != "text"}
                yield pa.record_batch(columns | {
                    "n_words": pa.array(words.counts().astype(np.int64)),
                    "hits": pa.array([sorted(x) for x in hits], pa.list_(pa.int32())),
                    "items": pa.array([sorted(x) for x in items], pa.list_(pa.string()))})

    return look


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = 13) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_words``, ``hits`` (places of hit words), ``items`` (their ids).

    Words are runs of digits, letters (A-Z lower-cased) and non-ASCII characters. Items
    or documents without words match nothing; items that share an id are listed once,
    those without an id hit words but are not listed.
    """
    checkpoint_dir(docs.sparkSession)
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.coalesce("text", F.lit("")).alias("text"))
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = -(-size // BLOCK_BYTES) or 1
    found = docs.select("doc_id", "text", F.lit(0).cast("bigint").alias("n_words"),
                        F.array().cast("array<int>").alias("hits"), F.array().cast("array<string>").alias("items"))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        windows = _item_windows([(r["item_id"], r["text"]) for r in rows], window)
        vocabulary = np.array(sorted({w for k in windows for w in k}), dtype=np.uint64)
        counts = _word_counts(docs, vocabulary) if len(vocabulary) else {}
        last = block == blocks - 1
        found = found.mapInArrow(_look_up(_build_index(windows, counts, window), not last),
                                 f"doc_id bigint, {'' if last else 'text string, '}{_FOUND}")
        if not last:
            found = found.checkpoint()
    return found


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document its hit words and items; contaminated if a twentieth of its words is hit."""
    hit = F.size("hits").cast("bigint")
    return benchmark_hits(docs, benchmark).select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort("items")), 256).alias("items_sha256"),
        ((hit > 0) & (hit * 20 >= F.col("n_words"))).alias("contaminated"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and how much of them."""
    return contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the contaminated ones. A row without an id can't be named and stays."""
    found = contamination(docs, benchmark).where("contaminated").select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
