"""Find hard negatives: vectors of another label that score nearly as high as a positive.

Every anchor is held against all rows, but few pairs are scored exactly. Each vector is stored
with the mean and the deviation of its segments. The product of two segments is the product
of their means, give or take that of their deviations, which bounds the score of a pair.
Pairs that can't matter by the bounds over the whole vector are dropped; those left are looked
at again with 4 segments, then 16, and only then multiplied out. Nothing that counts is lost.

Anchors are sent to the tasks in blocks of a fixed size; each block takes two passes over the
stored vectors: for the best positives, then for the negatives just below each of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.session import scratch_path

SEGMENTS = (1, 4, 16)        # of a vector, in the order they are tried
ROWS = 1024                  # vectors in a stored block, and anchors that it is held against at a time
BLOCK_BYTES = 32_000_000     # anchors sent to all tasks at once, with their summaries
_STORED = "n int, ids binary, labels binary, vectors binary, summaries binary"


@dataclass
class Vectors:
    ids: np.ndarray
    labels: np.ndarray
    x: np.ndarray
    summaries: np.ndarray    # for each number of segments: means, then deviations, both times the root of the length

    @classmethod
    def of(cls, rows: list[dict]) -> Vectors:
        """All vectors of some stored blocks."""
        def join(name: str, kind: str, flat: bool = False):
            parts = [np.frombuffer(r[name], kind).reshape((r["n"],) if flat else (r["n"], -1)) for r in rows]
            return np.concatenate(parts)
        return cls(join("ids", "<i8", True), join("labels", "<i8", True), join("vectors", "<i8"), join("summaries", "<f4"))

    def part(self, at) -> Vectors:
        return Vectors(self.ids[at], self.labels[at], self.x[at], self.summaries[at])


def _edges(dims: int, segments: int) -> np.ndarray:
    return np.unique(np.linspace(0, dims, min(segments, dims) + 1).astype(int))


def summaries(x: np.ndarray) -> np.ndarray:
    """Mean and deviation of each vector's segments, for all numbers of segments side by side."""
    out, x = [], x.astype(float)
    for segments in SEGMENTS:
        edges = _edges(x.shape[1], segments)
        total, length = np.add.reduceat(x, edges[:-1], axis=1), np.diff(edges)
        spread = np.add.reduceat(x * x, edges[:-1], axis=1) - total * total / length
        out += [total / np.sqrt(length), np.sqrt(np.maximum(spread, 0))]
    return np.concatenate(out, axis=1).astype("<f4")


def _products(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Exact inner products of integer vectors; with floating-point numbers as long as these hold them."""
    most = float(np.abs(x).max(initial=0)) * float(np.abs(y).max(initial=0)) * x.shape[1]
    return (x.astype(float) @ y.T.astype(float)).astype(np.int64) if most < 2 ** 53 else x @ y.T


def _pairs(rows: Vectors, anchors: Vectors, same: bool, least: np.ndarray, most: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, anchor and score of all pairs with equal (or else different) labels whose score lies between the
    anchor's ``least`` and ``most``."""
    r, a = np.arange(len(rows.ids)), np.flatnonzero((least <= most) & (np.isin(anchors.labels, rows.labels) | (not same)))
    may = (rows.labels[:, None] == anchors.labels[a]) == same
    may &= rows.ids[:, None] != anchors.ids[a]
    at = 0
    for segments in SEGMENTS:
        many = len(_edges(rows.x.shape[1], segments)) - 1
        mean, spread = slice(at, at + many), slice(at + many, at + 2 * many)
        at += 2 * many
        left, right = rows.summaries[r].astype(float), anchors.summaries[a].astype(float)
        middle = left[:, mean] @ right[:, mean].T
        reach = left[:, spread] @ right[:, spread].T
        reach += 1e-5 * (np.abs(left[:, mean]) @ np.abs(right[:, mean]).T + reach) + 1e-3  # what rounding may have lost
        may &= (middle + reach >= least[a]) & (middle - reach <= most[a])
        keep_r, keep_a = may.any(axis=1), may.any(axis=0)
        r, a, may = r[keep_r], a[keep_a], may[np.ix_(keep_r, keep_a)]
    score = _products(rows.x[r], anchors.x[a])
    found = np.nonzero(may & (score >= least[a]) & (score <= most[a]))
    return r[found[0]], a[found[1]], score[found]


class Best:
    """The ``k`` best (score, then least id) of each of ``groups`` groups, so far."""

    def __init__(self, groups: int, k: int):
        self.k, self.least = k, np.full(groups, np.iinfo(np.int64).min)
        self.group = self.score = self.id = np.zeros(0, np.int64)

    def add(self, group: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        if not len(group):
            return
        group, score, ids = (np.concatenate(p) for p in ((self.group, group), (self.score, score), (self.id, ids)))
        order = np.lexsort((ids, -score, group))
        group = group[order]
        place = np.arange(len(group)) - np.searchsorted(group, group)
        order = order[place < self.k]
        self.group, self.score, self.id = group[place < self.k], score[order], ids[order]
        last = place[place < self.k] == self.k - 1
        self.least[self.group[last]] = self.score[last]


def _searched(stored: DataFrame, anchors: Vectors, k: int, same: bool, low: np.ndarray | None = None, high: np.ndarray | None = None) -> DataFrame:
    """For each anchor and each of its score ranges: the ``k`` best rows of ``stored`` that each task has.

    ``low`` and ``high`` hold a row for each anchor, with a range in each column; without them, all scores count.
    """
    if low is None:
        low, high = np.full((len(anchors.ids), 1), -2 ** 62), np.full((len(anchors.ids), 1), 2 ** 62)
    ranges = low.shape[1]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(low.size, k)
        for batch in batches:
            for block in batch.to_pylist():
                rows = Vectors.of([block])
                for first in range(0, len(anchors.ids), ROWS):
                    at = slice(first, first + ROWS)
                    floor = np.maximum(low, best.least.reshape(low.shape))[at]
                    open_ = floor <= high[at]
                    r, a, score = _pairs(rows, anchors.part(at), same, np.where(open_, floor, 2 ** 62).min(axis=1),
                                         np.where(open_, high[at], -2 ** 62).max(axis=1))
                    for i in range(ranges):
                        fits = (score >= floor[a, i]) & (score <= high[at][a, i])
                        best.add((a[fits] + first) * ranges + i, score[fits], rows.ids[r[fits]])
        yield pa.record_batch({"anchor": pa.array(best.group // ranges), "range": pa.array(best.group % ranges),
                               "id": pa.array(best.id), "score": pa.array(best.score)})

    order = Window.partitionBy("anchor", "range").orderBy(F.desc("score"), "id")
    found = stored.mapInArrow(search, "anchor bigint, range bigint, id bigint, score bigint")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _store(rows: DataFrame, folder: str) -> DataFrame:
    """Write the vectors with their summaries, in blocks of rows with few different labels."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                x = part.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, -1)
                data = [part.column("vec_id").to_numpy().astype("<i8"), part.column("label").to_numpy().astype("<i8"), x.astype("<i8"), summaries(x)]
                yield pa.record_batch([pa.array([part.num_rows], pa.int32()), *[pa.array([d.tobytes()], pa.binary()) for d in data]],
                                      ["n", "ids", "labels", "vectors", "summaries"])

    rows.mapInArrow(pack, _STORED).write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def _anchor_blocks(stored: DataFrame) -> Iterator[Vectors]:
    held, size = [], 0
    for row in stored.toLocalIterator():
        held.append(row.asDict())
        size += len(row["vectors"]) + len(row["summaries"])
        if size >= BLOCK_BYTES:
            yield Vectors.of(held)
            held, size = [], 0
    if held:
        yield Vectors.of(held)


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80) -> DataFrame:
    """For each anchor and each of its best ``positives`` (other rows of its label): the best ``negatives``
    (rows of other labels) that score no more than the positive, but at least ``least_percent`` of it.

    ``rows`` has ``vec_id``, ``label`` and ``vector`` (array of bigint, fixed-point numbers); ``is_anchor`` says
    which are anchors. Scores are inner products; equal scores go by the smaller id. Returns ``anchor_id``,
    ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows with a null id or label, or a vector that is null, holds a null or hasn't the most frequent length,
    take no part. Of rows with the same id, the one with the least label and vector does. Anchors without
    positives or negatives give no rows, and so does an empty table. Other columns are not looked at.
    """
    spark = rows.sparkSession
    empty = spark.createDataFrame([], "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint")
    rows = rows.where(~F.exists("vector", lambda c: c.isNull()) & (F.size("vector") > 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    lengths = rows.groupBy(F.size("vector").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).head()
    if not lengths:
        return empty
    rows = rows.where(F.size("vector") == lengths["d"]).select(
        F.col("vec_id").cast("bigint"), F.struct(
            F.col("label").cast("bigint").alias("label"), F.col("vector").cast("array<bigint>").alias("vector"), is_anchor.alias("anchor")).alias("row"))
    rows = rows.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*")
    folder = scratch_path(spark, "negatives")
    rows.write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    order = ["label", "vec_id"]
    stored = _store(rows.drop("anchor").repartitionByRange(*order).sortWithinPartitions(*order), f"{folder}/all")
    chosen = _store(rows.where("anchor").drop("anchor").sortWithinPartitions(*order), f"{folder}/anchors")
    written = 0
    for anchors in _anchor_blocks(chosen):
        low, high = np.full((2, len(anchors.ids), positives), 2 ** 62)
        high[:] = -2 ** 62
        ids = np.zeros_like(low)
        for r in _searched(stored, anchors, positives, True).collect():  # a few for each anchor of the block
            i = r["anchor"], r["rank"] - 1
            ids[i], low[i], high[i] = r["id"], -(-least_percent * r["score"] // 100), r["score"]
        known = spark.createDataFrame(pa.table({
            "anchor": np.repeat(np.arange(len(ids)), positives), "range": np.tile(np.arange(positives), len(ids)),
            "anchor_id": np.repeat(anchors.ids, positives), "positive_id": ids.ravel(), "positive_score": high.ravel()}))
        found = _searched(stored, anchors, negatives, False, low, high)
        found.join(known, ["anchor", "range"]).select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
        ).write.parquet(f"{folder}/found/block={written}")
        written += 1
    return spark.read.schema(empty.schema).parquet(f"{folder}/found/block=*") if written else empty
