"""Running totals within a key, without putting a whole key into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_total(df: DataFrame, key: str, bucket: str, order: list[str], value: str,
                  out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the earlier rows of the same ``key``.

    ``bucket`` is a coarse slice of ``order`` that never falls along it. Rows are
    summed inside (key, bucket) windows; a table with one row per (key, bucket)
    carries the totals of earlier buckets. ``key`` and ``bucket`` hold no nulls.
    """
    inside = (Window.partitionBy(key, bucket).orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    across = (Window.partitionBy(key).orderBy(bucket)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    per_bucket = df.groupBy(key, bucket).agg(F.sum(value).alias("_sum")).select(
        key, bucket, (F.sum("_sum").over(across) - F.col("_sum")).alias("_before"))
    local = df.withColumn("_local", F.sum(value).over(inside) - F.col(value))
    return (local.join(per_bucket, [key, bucket])
            .withColumn(out, F.col("_local") + F.col("_before")).drop("_local", "_before"))
