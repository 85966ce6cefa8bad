"""Group documents whose word shingles are nearly the same.

1. Each document becomes a set of shingles (two neighbouring words each) and a SetSketch
   of it: every register holds the least of exponentially distributed hash values over
   the set, rounded down to a power of a base close to 1. Sketches of parts can be merged
   register by register, and two registers agree about as often as the sets overlap.
2. Documents with the same set are one class, named by its smallest id.
3. Classes that agree on all registers of a band are candidates. Each is compared with the
   class in the middle of its band first: the overlap is estimated from both sketches by
   maximum likelihood, and what isn't clearly too low is checked on the full sets.
4. The links found so far are joined into components. Classes around one middle are a family.
   Those not linked to their middle are compared with the rest of the family on their full
   sets, some hundred at a time: near copies that each have edits of their own can be alike
   without being like the middle, and sketches are too coarse to tell. So most members of a
   large family cost a comparison or two, and no pair that could join two components is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmart.llm.repeats import SLOTS
from playmart.llm.words import NOT_SPACE, Words, fits, join_hashes, mix, slices, window_hashes
from playmart.operators.graph import connected_components
from playmart.session import checkpoint_dir
from playmart.sources.tables import read_table

# Sets with a similarity of 0.8 differ in all of 26 bands of 5 registers once in 30,000 pairs,
# those with 0.9 once in 10^10.
BANDS, ROWS = 26, 5
REGISTERS = BANDS * ROWS
BASE = 1.001
# The estimate's standard error at 0.8 is 0.035; pairs four times that below the threshold are dropped.
MARGIN = 0.14
# Members and shingles that are compared at once, and shingles that are counted at once.
BLOCK_MEMBERS, BLOCK_SHINGLES, STRIP = 512, 1 << 20, 4096
# A register is stored as its place and value in one number, so equal numbers are equal registers.
_PLACE = (np.arange(REGISTERS, dtype=np.int32) << 16)[None, :]

_factor = mix(np.arange(1, REGISTERS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
_shift = mix(_factor)


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingles of each text, by fingerprint, and the bounds of each text's.

    A text with fewer than ``size`` words has its whole word sequence as the only one.
    """
    words = Words.of(column, NOT_SPACE, lower=True)
    h, n = words.hashes(), words.counts()
    valid = np.flatnonzero(fits(words.bounds, size))
    row, shingle = words.row[valid], window_hashes(h, size)[valid]
    for k in range(1, size):
        short = np.flatnonzero(n == k)
        at = words.bounds[short]
        row = np.concatenate([row, short])
        shingle = np.concatenate([shingle, window_hashes(h, k)[at] ^ np.uint64(k)])
    order = np.lexsort((shingle, row))
    row, shingle = row[order], shingle[order]
    new = np.ones(len(row), dtype=bool)
    new[1:] = (row[1:] != row[:-1]) | (shingle[1:] != shingle[:-1])
    row, shingle = row[new], shingle[new]
    return shingle, np.searchsorted(row, np.arange(len(column) + 1))


def set_sketches(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Registers of each non-empty set; ``starts`` are the places of their first shingles."""
    least = np.empty((len(starts), REGISTERS), dtype=np.float64)
    for i in range(REGISTERS):
        least[:, i] = np.minimum.reduceat(shingles * _factor[i] + _shift[i], starts)
    exponential = -np.log1p(-(least + 1.0) / 2.0**64 * (1 - 1e-15))
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, 65535).astype("<u2")


def _band_keys(sketches: np.ndarray) -> np.ndarray:
    bands = sketches.reshape(-1, BANDS, ROWS).astype(np.uint64)
    key = np.tile(np.arange(BANDS, dtype=np.uint64), (len(bands), 1))
    for i in range(ROWS):
        key = join_hashes(key, bands[:, :, i])
    return key.view(np.int64)


def likely_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Maximum-likelihood Jaccard similarity of sets of known sizes from their registers.

    Uses how many registers are greater in the one, greater in the other, or equal, whose
    probabilities follow from the similarity and the relative sizes. Searched over 100 steps.
    """
    more, less = (a > b).sum(axis=1)[:, None], (a < b).sum(axis=1)[:, None]
    u = (size_a / (size_a + size_b))[:, None]
    v = 1 - u
    j = np.linspace(0, 1, 101)[None, :] * np.minimum(u / v, v / u)

    def chance(x: np.ndarray) -> np.ndarray:
        return -np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE)

    p, q = chance(u - v * j), chance(v - u * j)
    tiny = 1e-12
    score = more * np.log(p + tiny) + less * np.log(q + tiny) + (a.shape[1] - more - less) * np.log(np.maximum(1 - p - q, tiny))
    return j[np.arange(len(j)), score.argmax(axis=1)]


def _describe(size: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                shingles, bounds = shingle_sets(part.column("text"), size)
                n = np.diff(bounds)
                full = np.flatnonzero(n)
                sketches = np.zeros((len(n), REGISTERS), dtype="<u2")
                same = np.zeros((len(n), 2), dtype=np.uint64)
                if len(full):
                    sketches[full] = set_sketches(shingles, bounds[full])
                    same[full, 0] = np.add.reduceat(mix(shingles), bounds[full])
                    same[full, 1] = np.add.reduceat(mix(shingles ^ _factor[0]), bounds[full])
                keys = _band_keys(sketches)
                yield pa.record_batch({
                    "doc_id": part.column("doc_id"), "n": pa.array(n.astype(np.int64)),
                    "set_1": pa.array(np.ascontiguousarray(same[:, 0]).view(np.int64)),
                    "set_2": pa.array(np.ascontiguousarray(same[:, 1]).view(np.int64)),
                    "sketch": pa.ListArray.from_arrays(np.arange(0, sketches.size + 1, REGISTERS, dtype=np.int32),
                                                       pa.array((sketches + _PLACE).ravel())),
                    "bands": pa.ListArray.from_arrays(np.arange(0, keys.size + 1, BANDS, dtype=np.int32), pa.array(keys.ravel()))})

    return describe


def _full_sets(size: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                shingles, bounds = shingle_sets(part.column("text"), size)
                yield pa.record_batch({"rep": part.column("rep"), "members": pa.ListArray.from_arrays(
                    bounds.astype(np.int32), pa.array(shingles.view(np.int64)))})

    return sets


def _drop_unlikely(threshold: float):
    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                a, b = (batch.column(c).flatten().to_numpy().reshape(-1, REGISTERS) for c in ("sketch_a", "sketch_b"))
                j = likely_similarity(a, b, batch.column("n_a").to_numpy(), batch.column("n_b").to_numpy())
                yield batch.select(["a", "b"]).filter(pa.array(j >= threshold - MARGIN))

    return drop


def _check(percent: int):
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for x, y in zip(batch.column("set_a"), batch.column("set_b"), strict=True):
                x, y = x.values.to_numpy(), y.values.to_numpy()
                both = len(np.intersect1d(x, y, assume_unique=True))
                good.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    return check


def _links(pairs: DataFrame, classes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) that are similar enough."""

    def of(x: str) -> DataFrame:
        return classes.select(F.col("rep").alias(x), F.col("n").alias(f"n_{x}"), F.col("sketch").alias(f"sketch_{x}"))

    def full(x: str) -> DataFrame:
        return sets.select(F.col("rep").alias(x), F.col("members").alias(f"set_{x}"))

    likely = pairs.join(of("a"), "a").join(of("b"), "b").mapInArrow(_drop_unlikely(percent / 100), "a bigint, b bigint")
    return likely.join(full("a"), "a").join(full("b"), "b").select("a", "b", "set_a", "set_b").mapInArrow(
        _check(percent), "a bigint, b bigint").distinct().checkpoint()


def _common(sets: list[np.ndarray]) -> np.ndarray:
    """How many values each two of ``sets`` share, as a matrix."""
    n = np.array([len(x) for x in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times > 1
    row, column = np.repeat(np.arange(len(sets)), n)[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), dtype=np.int64)
    np.fill_diagonal(common, n)
    for first in range(0, int(shared.sum()), STRIP):
        at = slice(*np.searchsorted(column, [first, first + STRIP]))
        holds = np.zeros((len(sets), STRIP), dtype=np.float32)
        holds[row[at], column[at] - first] = 1
        both = (holds @ holds.T).astype(np.int64)
        np.fill_diagonal(both, 0)
        common += both
    return common


def _join_members(percent: int):
    def join(block: pa.Table) -> pa.Table:
        """Links between components that have similar enough members in ``block``, no more than there are components."""
        names, own = np.unique(block.column("component").to_numpy(), return_inverse=True)
        common = _common([x.values.to_numpy() for x in block.column("members")])
        n = np.diag(common)
        a, b = np.nonzero(100 * common >= percent * (n[:, None] + n[None, :] - common))
        a, b = own[a], own[b]
        least, before = np.arange(len(names)), None
        while before is None or (least != before).any():
            before = least.copy()
            np.minimum.at(least, a, before[b])
            least = least[least]
        moved = least != np.arange(len(names))
        return pa.table({"a": pa.array(names[moved], pa.int64()), "b": pa.array(names[least[moved]], pa.int64())})

    return join


def _blocks(family: DataFrame) -> DataFrame:
    """Deal each family's members to pairs of blocks, so that any two to compare meet in one.

    ``family``: ``first``, ``rep``, ``n``, ``component`` and ``main`` (whether the member already is in the
    component of ``first``). Members in it needn't meet each other. A block holds about
    ``BLOCK_MEMBERS`` members or ``BLOCK_SHINGLES`` shingles, whichever is less.
    """

    def needed(which: Column) -> Column:
        return F.greatest(F.ceil(F.sum(F.when(which, F.col("many")).otherwise(0)) / BLOCK_MEMBERS),
                          F.ceil(F.sum(F.when(which, F.col("shingles")).otherwise(0)) / BLOCK_SHINGLES))

    # Members meet the sizes of their family by slot, so that a large family is spread over tasks.
    family = family.withColumn("slot", F.pmod(F.xxhash64("rep"), F.lit(SLOTS)))
    parts = family.groupBy("first", "slot", "main").agg(F.count("rep").alias("many"), F.sum("n").alias("shingles"))
    sizes = parts.groupBy("first").agg(needed(F.lit(True)).alias("all"), needed(~F.col("main")).alias("rest"),
                                       needed(F.col("main")).alias("linked")).where("rest > 0")
    sizes = parts.select("first", "slot").distinct().join(sizes, "first")
    one = F.col("all") == 1
    place = F.xxhash64("rep")
    apart = F.col("main") & ~one
    block = F.when(one, 0).when(apart, F.col("rest") + F.pmod(place, "linked")).otherwise(F.pmod(place, "rest"))
    last = F.when(one, 0).when(apart, F.col("rest") - 1).otherwise(F.col("rest") + F.col("linked") - 1)
    return family.join(sizes, ["first", "slot"]).select("first", "rep", "component", block.alias("block"), F.explode(F.sequence(F.lit(0), last.cast("int"))).alias("other")).select(
        "first", "rep", "component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id``, ``kept``.

    Documents are linked when their shingle sets have at least ``percent`` per cent in
    common; ``component_id`` is the smallest id reachable over links, and the document
    of that id is kept. Words are split at ASCII white space, A-Z lower-cased. A text
    without words is linked with nothing. Rows that share an id count as one document.
    Rows without an id are linked with nothing, have no ``component_id`` and are kept.
    """
    checkpoint_dir(docs.sparkSession)
    rows = docs.select("doc_id", "text")
    described = rows.mapInArrow(_describe(shingle_words),
                                "doc_id bigint, n bigint, set_1 bigint, set_2 bigint, sketch array<int>, bands array<bigint>").checkpoint()
    linkable = described.where("doc_id is not null and n > 0").withColumn("slot", F.pmod(F.xxhash64("doc_id"), F.lit(SLOTS)))
    # Thousands of copies of one text meet its smallest id in several tasks.
    parts = linkable.groupBy("set_1", "set_2", "slot").agg(F.min("doc_id").alias("least"))
    same = parts.groupBy("set_1", "set_2").agg(F.min("least").alias("rep"))
    spread = parts.join(same, ["set_1", "set_2"]).drop("least")
    members = linkable.join(spread, ["set_1", "set_2", "slot"]).select("doc_id", "rep", "n", "sketch", "bands")
    classes = members.where("doc_id = rep").drop("doc_id").dropDuplicates(["rep", "n"])

    banded = classes.select("rep", "n", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("rep").alias("many"), F.min("rep").alias("low"),
                                        F.max("rep").alias("high")).where("low < high")
    near = banded.join(shared.select("band", "many"), "band").checkpoint()
    # A class that shares its bands with many others lies in their middle, so most link to it.
    middle = near.groupBy("rep").agg(F.sum("many").alias("near"))
    first = near.join(middle, "rep").groupBy("band").agg(F.max(F.struct("near", -F.col("rep"))).alias("top")).select(
        "band", (-F.col("top.col2")).alias("first"))
    near = near.drop("many").join(first, "band").checkpoint()
    candidates = near.select("rep").distinct()
    classes = classes.join(candidates, "rep", "left_semi").select("rep", "n", "sketch").checkpoint()
    sets = rows.withColumnRenamed("doc_id", "rep").join(candidates, "rep", "left_semi").mapInArrow(
        _full_sets(shingle_words), "rep bigint, members array<bigint>").checkpoint()

    spokes = near.where("rep <> first").select(F.col("first").alias("a"), F.col("rep").alias("b")).distinct()
    links = _links(spokes, classes, sets, percent)
    vertices = candidates.select(F.col("rep").alias("v"))
    groups = connected_components(vertices, links)

    placed = near.where("rep <> first").select("first", "rep", "n").distinct().join(groups.withColumnRenamed("v", "rep"), "rep")
    main = groups.select(F.col("v").alias("first"), F.col("component").alias("main"))
    family = placed.join(main, "first").withColumn("main", F.col("component") == F.col("main")).checkpoint()
    rest = _blocks(family).join(sets, "rep").select("first", "low", "high", "component", "members")
    more = rest.groupBy("first", "low", "high").applyInArrow(_join_members(percent), "a bigint, b bigint").distinct().checkpoint()
    merged = connected_components(groups.select(F.col("component").alias("v")).distinct(), more)

    final = (groups.join(merged.select(F.col("v").alias("component"), F.col("component").alias("whole")), "component")
             .select(F.col("v").alias("rep"), "whole"))
    named = (members.select("doc_id", "rep").join(final, "rep", "left")
             .groupBy("doc_id").agg(F.min(F.coalesce("whole", "rep")).alias("component_id")))
    out = described.select("doc_id", F.col("n").alias("n_shingles")).join(named, "doc_id", "left")
    component = F.coalesce("component_id", "doc_id")
    return out.select("doc_id", "n_shingles", component.alias("component_id"),
                      F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def word_pair_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs, and which one of each to keep."""
    return near_duplicate_groups(read_table(spark, folder, "documents"), shingle_words=2)


def without_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group; of rows that share an id, one stays too."""
    groups = near_duplicate_groups(docs, shingle_words, percent)
    dropped = groups.where("not kept").select("doc_id").distinct()
    columns = docs.columns
    first = F.row_number().over(Window.partitionBy("doc_id").orderBy("text"))
    left = docs.where("doc_id is not null").join(dropped, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in columns], first.alias("_place"))
    return left.where("_place = 1").drop("_place").unionByName(docs.where("doc_id is null"))
