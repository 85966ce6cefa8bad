"""Ordered look-backs within a key, without putting a whole key into one task.

A window ``partitionBy(key).orderBy(t)`` sends every row of a key to one task;
a user or session holding a large share of the log would stall that task. Both
operators here work in two levels instead:

1. the look-back runs inside (key, bucket) windows, where ``bucket`` is a
   coarse, order-preserving slice of the ordering (an hour or a day of the
   timestamp), so one key's rows spread over many tasks;
2. rows at the start of a bucket take their value from a summary with one row
   per (key, bucket) — the bucket's last row, or last non-null value — looked
   up through a window over those summaries, which holds one row per bucket.

The result equals the single-window computation whenever ``order`` is a total
order (callers add tie-breaking columns) and ``bucket`` never decreases along it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(xs):
    return [F.col(x) if isinstance(x, str) else x for x in xs]


def with_previous(df: DataFrame, keys: list[str], order: list, bucket: str,
                  values: list[str], prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + v`` for each v in ``values``: its value on the row just
    before this one in ``order`` within ``keys`` (null on a key's first row)."""
    order_c = _cols(order)
    in_bucket = Window.partitionBy(*keys, bucket).orderBy(*order_c)
    local = df.select(
        "*",
        F.row_number().over(in_bucket).alias("_seq_rn"),
        *[F.lag(v).over(in_bucket).alias(prefix + v) for v in values])
    lasts = df.groupBy(*keys, bucket).agg(
        F.max_by(F.struct(*values), F.struct(*order_c)).alias("_seq_last"))
    across = Window.partitionBy(*keys).orderBy(bucket)
    carry = lasts.select(*keys, bucket, F.lag("_seq_last").over(across).alias("_seq_carry"))
    joined = local.join(carry, [*keys, bucket], "left")
    first = F.col("_seq_rn") == 1
    return joined.select(
        *[c for c in df.columns],
        *[F.when(first, F.col("_seq_carry")[v]).otherwise(F.col(prefix + v)).alias(prefix + v)
          for v in values])


def fill_from_earlier(df: DataFrame, keys: list[str], order: list, bucket: str,
                      value: Column, out: str) -> DataFrame:
    """Add ``out``: the latest non-null ``value`` on a row strictly before this one
    in ``order`` within ``keys`` (null when there is none)."""
    order_c = _cols(order)
    tagged = df.withColumn("_seq_v", value)
    in_bucket = (Window.partitionBy(*keys, bucket).orderBy(*order_c)
                 .rowsBetween(Window.unboundedPreceding, -1))
    local = tagged.withColumn("_seq_local", F.last("_seq_v", ignorenulls=True).over(in_bucket))
    per_bucket = tagged.groupBy(*keys, bucket).agg(
        F.max_by(F.col("_seq_v"), F.when(F.col("_seq_v").isNotNull(), F.struct(*order_c)))
        .alias("_seq_last"))
    across = (Window.partitionBy(*keys).orderBy(bucket)
              .rowsBetween(Window.unboundedPreceding, -1))
    carry = per_bucket.select(*keys, bucket,
                              F.last("_seq_last", ignorenulls=True).over(across).alias("_seq_carry"))
    joined = local.join(carry, [*keys, bucket], "left")
    return joined.select(*df.columns,
                         F.coalesce(F.col("_seq_local"), F.col("_seq_carry")).alias(out))
