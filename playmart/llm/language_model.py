"""Score texts with a word-pair language model counted over the same corpus.

Texts are dealt to blocks of a few megabytes. A block lists the fingerprints of its words and
word pairs once each, with their counts, and sends each range of fingerprints to the group that
adds up that range over all blocks. The totals come back in the order of the list, so no
fingerprint travels twice. Counts leave out the document itself, so a text is judged by what
the others say. A pair seen elsewhere scores its share of what follows its first word; any other
scores ``BACKOFF`` times the share of its second word among all words ("stupid backoff").
Unknown words count as seen half a time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm.words import Words, fits, join_hashes
from playmart.session import checkpoint_dir
from playmart.sources.tables import read_table

BACKOFF = 0.4
BLOCK_BYTES = 4 << 20  # text that one task counts or scores at a time
RANGE_BYTES = 16 << 20  # text whose fingerprints, about half as large, are added up at a time


def _packed(x: np.ndarray) -> bytes:
    """The first bytes of all numbers, then the second ones and so on: ascending or small numbers compress well that way."""
    return x.view(np.uint8).reshape(len(x), x.itemsize).T.tobytes()


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def _fingerprints(texts: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of each word and then of each word pair of some texts: fingerprint and row; and the places of each pair's two words."""
    words = Words.of(texts.column("text"), lower=True)
    h, row = words.hashes(), words.row
    at = np.flatnonzero(fits(words.bounds, 2))
    pairs = join_hashes(h[at], h[at + 1]) if len(at) else h[:0]
    return np.concatenate([h, pairs]), np.concatenate([row, row[at]]), at, at + 1


def _listed(ranges: int):
    """The sorted fingerprints of a block with their counts, a row for each range of fingerprints."""
    def listed(texts: pa.Table) -> pa.Table:
        keys, n = np.unique(_fingerprints(texts)[0], return_counts=True)
        part = ((keys >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
        parts, first = np.unique(part, return_index=True)
        cut = list(zip(first.tolist(), np.searchsorted(part, parts, side="right").tolist(), strict=True))
        return pa.table({
            "block": pa.array([texts.column("block")[0].as_py()] * len(parts), pa.int64()), "part": pa.array(parts.astype(np.int64)),
            "keys": pa.array([_packed(keys[a:b]) for a, b in cut], pa.binary()),
            "n": pa.array([_packed(n[a:b]) for a, b in cut], pa.binary())})
    return listed


def _totals(lists: pa.Table) -> pa.Table:
    """For each block's list of one range, the counts over all blocks, in the order of the list."""
    keys = [_unpacked(k, np.uint64) for k in lists.column("keys").to_pylist()]
    n = np.concatenate([_unpacked(k, np.int64) for k in lists.column("n").to_pylist()])
    found, place = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.bincount(place, n, len(found)).astype(np.int64)[place]
    return pa.table({"block": lists.column("block"), "part": lists.column("part"),
                     "total": pa.array([_packed(x) for x in np.split(total, np.cumsum([len(k) for k in keys])[:-1])], pa.binary())})


def _scored(texts: pa.Table, totals: pa.Table) -> pa.Table:
    """Sums over the word pairs of each text. Pairs seen nowhere else still lack the number of all words."""
    keys, row, first, second = _fingerprints(texts)
    listed, place = np.unique(keys, return_inverse=True)
    parts = totals.sort_by("part").column("total").to_pylist()
    total = np.concatenate([np.zeros(0, np.int64), *[_unpacked(x, np.int64) for x in parts]])
    _, same, own = np.unique(row * len(listed) + place, return_inverse=True, return_counts=True)
    others = total[place] - own[same]
    words, rows = len(keys) - len(first), texts.num_rows
    pair, rest = others[words:], np.maximum(others[:words], 0.5)
    seen = pair > 0
    score = np.log(np.where(seen, pair / rest[first], BACKOFF * rest[second]))
    of = row[words:]
    return pa.table({
        "id": texts.column("id"), "n_words": pa.array(np.bincount(row[:words], minlength=rows).astype(np.int64)),
        "n_pairs": pa.array(np.bincount(of, minlength=rows).astype(np.int64)),
        "n_new": pa.array(np.bincount(of[~seen], minlength=rows).astype(np.int64)),
        "sum": pa.array(np.bincount(of, score, rows).astype(np.float64))})


def text_scores(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_pairs`` and ``score``, the mean natural logarithm over its word pairs.

    Texts with fewer than two words have no pairs and a null score. Rows with equal id and
    text are one document to the counts of each other's pairs.
    """
    checkpoint_dir(docs.sparkSession)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    texts = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("id"), "text")
    # Dealt by block alone, so that neither copies nor blocks need another exchange of the texts.
    blocks = texts.select(F.pmod("id", F.lit(size // BLOCK_BYTES + 1)).alias("block"), "id", "text").repartition("block").dropDuplicates(
        ["block", "id"])
    totals = blocks.groupBy("block").applyInArrow(
        _listed(size // RANGE_BYTES + 1), "block bigint, part bigint, keys binary, n binary").groupBy("part").applyInArrow(
        _totals, "block bigint, part bigint, total binary")
    sums = blocks.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(
        _scored, "id bigint, n_words bigint, n_pairs bigint, n_new bigint, sum double").checkpoint()
    total = sums.agg(F.sum("n_words")).first()[0] or 1
    score = (F.col("sum") - F.col("n_new") * F.log(F.lit(float(total)))) / F.col("n_pairs")
    return texts.select("doc_id", "id").join(sums, "id", "left").select(
        "doc_id", F.coalesce("n_pairs", F.lit(0)).alias("n_pairs"), F.when(F.col("n_pairs") > 0, score).alias("score"))


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How usual the word pairs of each document are in all others."""
    return text_scores(read_table(spark, folder, "documents"))
