"""Constraint checks the Parquet tables cannot enforce themselves.

Parquet accepts ``NOT NULL`` in a table's DDL and then stores nulls anyway, and
rejects ``PRIMARY KEY`` outright, so these checks run as ordinary Spark
expressions and aggregations:

* :func:`require_not_null` fails the write that would store a null in a
  required column (the check runs inside the write's own projection, so it adds
  no extra pass over the data);
* :func:`null_counts` counts, per required column, the rows that would fail;
* :func:`repeated_keys` reports declared key values held by several rows;
* :func:`row_counts` counts the rows of several tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def require_not_null(df: DataFrame, columns, table: str = "table") -> DataFrame:
    """Raise an error at run time when a row has a null in one of ``columns``."""
    out = []
    for c in df.columns:
        if c in columns:
            msg = f"NOT NULL violated: {table}.{c} is null"
            out.append(F.when(F.col(c).isNull(), F.raise_error(F.lit(msg)))
                       .otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def null_counts(df: DataFrame, table: str, columns) -> DataFrame:
    """One row per required column: (table_name, column_name, null_count), in one pass."""
    aggs = [F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in columns]
    wide = df.agg(*aggs)
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    return wide.select(
        F.lit(table).alias("table_name"),
        F.expr(f"stack({len(columns)}, {pairs}) as (column_name, null_count)"),
    ).select("table_name", "column_name", F.col("null_count").cast("bigint"))


def repeated_keys(df: DataFrame, key: str, table: str) -> DataFrame:
    """Key values of ``df`` held by two or more rows: (table_name, key_value, row_count).

    Timestamps are rendered as ``yyyy-MM-dd HH:mm:ss.SSS``; other keys as text.
    """
    dtype = dict(df.dtypes)[key]
    return (
        df.groupBy(F.col(key).alias("_k"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
        .select(F.lit(table).alias("table_name"),
                _render(F.col("_k"), dtype).alias("key_value"),
                F.col("row_count").cast("bigint"))
    )


def _render(c, dtype: str):
    if dtype.startswith("timestamp"):
        # Text of a zone-less timestamp doesn't pass through the session's zone.
        text = c.cast("timestamp_ntz").cast("string")
        return F.concat(F.substring(text, 1, 19), F.lit("."), F.rpad(F.substring(text, 21, 3), 3, "0"))
    return c.cast("string")


def row_count(df: DataFrame, table: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
        F.lit(table).alias("table_name"), "row_count")


def row_counts(tables: list[tuple[str, DataFrame]]) -> DataFrame:
    """Row counts of named tables, one row each, in the given order.

    The per-table counts are tiny, so the final ``coalesce(1)`` and ordering
    cost nothing and give a stable report order.
    """
    parts = [row_count(df, name).withColumn("_ord", F.lit(i))
             for i, (name, df) in enumerate(tables)]
    return reduce(DataFrame.unionByName, parts).coalesce(1).orderBy("_ord").drop("_ord")
