"""Spread rows of a repeated key over tasks before they are grouped."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.words import mix

# Parts that the rows of one key are dealt to where they meet a table with a row per key.
SLOTS = 64


def for_every_slot(keyed: DataFrame) -> DataFrame:
    """Copy each row of ``keyed`` (one row per key) to all slots, to join rows by key and ``slot``."""
    return keyed.withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(SLOTS - 1))))


def keyed_rows(keys: np.ndarray, ids: np.ndarray, settled: str) -> pa.RecordBatch:
    """Distinct (key, id) pairs as rows ``key``, ``id``, ``salt``.

    What a batch already shows needs no look at other batches: a key held by several ids
    is repeated (``settled="repeated"``; with ``settled="twice"`` one id that holds it twice is
    enough), or held by a smaller id (``settled="later"``). Such
    rows get a random ``salt``, and ``key`` is stored XOR ``salt``, so they land in any task.
    One id per key and batch keeps the plain key and stands for the batch, so even a key
    that occurs in a third of all documents has no more plain rows than there are batches.
    """
    order = np.lexsort((ids, keys))
    keys, ids = keys[order], ids[order]
    if not len(keys):
        return _batch(keys, ids, np.zeros(0, np.uint64))
    new_key = np.concatenate([[True], keys[1:] != keys[:-1]])
    new = new_key | np.concatenate([[True], ids[1:] != ids[:-1]])
    many = np.diff(np.append(np.flatnonzero(new_key), len(keys)))[np.cumsum(new_key) - 1][new]
    keys, ids, first = keys[new], ids[new], new_key[new]
    salt = mix(np.arange(1, len(keys) + 1, dtype=np.uint64) ^ keys) | np.uint64(1)
    salt[first] = 0
    if settled != "later":  # the first holder is repeated too, and also stands for the batch
        more = np.flatnonzero(first & (many > 1 if settled == "twice" else ~np.concatenate([first[1:], [True]])))
        keys, ids = np.concatenate([keys, keys[more]]), np.concatenate([ids, ids[more]])
        salt = np.concatenate([salt, mix(keys[len(salt):] + np.uint64(7)) | np.uint64(1)])
    return _batch(keys ^ salt, ids, salt)


def _batch(keys: np.ndarray, ids: np.ndarray, salt: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"key": pa.array(keys.view(np.int64)), "id": pa.array(ids.astype(np.int64)),
                            "salt": pa.array(salt.view(np.int64))})
