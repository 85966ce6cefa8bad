"""Exactly-once bookkeeping for ``foreachBatch`` sinks.

A micro-batch that fails, or a query restarted from its checkpoint, replays
the same batch id with the same input files. Every output here is written to
``<root>/<name>/batch_id=<id>`` with overwrite, so a replay replaces what the
first attempt wrote instead of adding to it. Readers take all batches, or
those before a given id.

The event-time high-water mark is kept the same way: each batch records the
greatest event time seen up to and including it, and batch ``n`` reads the mark
of batch ``n - 1`` — the greatest event time of all earlier input, exactly,
whatever replays happened. Inside a batch the mark rises from file to file.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


FILE = "_file"  # column: the modification time and path of the file a row came from


class BatchLedger:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, name: str, batch_id: int, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(f"{self.path(name)}/batch_id={batch_id}")

    def read(self, name: str, before: int | None = None) -> DataFrame | None:
        try:
            df = self.spark.read.parquet(self.path(name))
        except AnalysisException as exc:
            if exc.getCondition() == "PATH_NOT_FOUND":
                return None
            raise
        return df if before is None else df.where(F.col("batch_id") < before)

    def latest_before(self, name: str, batch_id: int) -> DataFrame | None:
        """The snapshot written by the most recent batch before ``batch_id``."""
        df = self.read(name, before=batch_id)
        if df is None:
            return None
        last = df.agg(F.max("batch_id")).first()[0]
        if last is None:
            return None
        return df.where(F.col("batch_id") == last).drop("batch_id")

    def in_steps(self, batch: DataFrame, batch_id: int, ts: str) -> tuple[DataFrame, int | None]:
        """The rows with the number of their file in the batch (``step``) and the mark before that file
        (``high``), and the mark before the batch. The mark after it is recorded."""
        before = high = self.high_water_before(batch_id)
        steps = []
        for step, (file, latest) in enumerate(sorted(batch.groupBy(FILE).agg(F.max(ts)).collect(), key=lambda r: r[0])):
            steps.append((file["file_path"], step, high))
            high = max((t for t in (high, latest) if t is not None), default=None)
        self.write("high_water", batch_id, self.spark.createDataFrame([(high,)], "max_ts bigint").coalesce(1))
        marks = self.spark.createDataFrame(steps, "_path string, step int, high bigint").coalesce(1)
        return batch.join(F.broadcast(marks), F.col(f"{FILE}.file_path") == F.col("_path")).drop(FILE, "_path"), before

    def high_water_before(self, batch_id: int):
        """Greatest event time of all batches before ``batch_id`` (None for the first).

        Marks are cumulative, so the previous batch's mark is enough; all earlier
        marks are read only when that one is missing (the first batch).
        """
        last = f"{self.path('high_water')}/batch_id={batch_id - 1}"
        try:
            row = self.spark.read.schema("max_ts bigint").parquet(last).first()
            if row is not None:
                return row[0]
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
        df = self.read("high_water", before=batch_id)
        return None if df is None else df.agg(F.max("max_ts")).first()[0]
