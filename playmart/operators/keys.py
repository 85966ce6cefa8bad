"""Surrogate keys: dense integer ids without a global sort.

A global ``row_number()`` would pull every row into one task. Instead the input
is checkpointed to reliable storage, which fixes its partitions and the order of
rows inside them, even when an executor is lost and a partition is recomputed.
Each row's position inside its partition comes from
``monotonically_increasing_id()`` (partition index in the upper bits, row index
in the lower 33 bits); a small table of per-partition row counts, one row per
partition, gives each partition its starting offset. Ids are then
``start, start + 1, ..., start + n - 1`` with no gap and no repeat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.session import checkpoint_dir

_ROW_BITS = 33


def with_dense_ids(df: DataFrame, name: str, start: int = 0, step: int = 1) -> DataFrame:
    """``df`` with a first column ``name`` holding ``start + step * k`` for k in 0..n-1."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    cols = df.columns
    fixed = df.checkpoint(eager=True)
    tagged = fixed.select(
        F.spark_partition_id().alias("_pm_part"),
        F.monotonically_increasing_id().alias("_pm_mono"),
        *cols,
    )
    per_part = tagged.groupBy("_pm_part").agg(F.count(F.lit(1)).alias("_pm_n"))
    # One row per partition, so this window and the broadcast below are bounded
    # by the partition count, not by the data.
    offsets = per_part.select(
        "_pm_part",
        (F.sum("_pm_n").over(Window.orderBy("_pm_part")) - F.col("_pm_n")).alias("_pm_off"),
    )
    local = F.col("_pm_mono") - F.shiftleft(F.col("_pm_part").cast("bigint"), _ROW_BITS)
    ids = F.lit(start).cast("bigint") + F.lit(step).cast("bigint") * (F.col("_pm_off") + local)
    return tagged.join(F.broadcast(offsets), "_pm_part").select(ids.alias(name), *cols)


def next_id_after(existing: DataFrame, name: str) -> int:
    """First id to hand out when appending to a table whose ids are ``name``."""
    top = existing.agg(F.max(name)).first()[0]
    return 0 if top is None else int(top) + 1
