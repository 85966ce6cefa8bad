"""Erase users from the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.session import checkpoint_dir
from playmart.warehouse import Warehouse

# Where user ids stand. The events come last: whoever reads the ids from them can run the job again.
USER_COLUMNS = (("songplays", "user_id"), ("users", "user_id"), ("staging_events", "userId"))


def cancelled_users(events: DataFrame) -> DataFrame:
    """Ids of all users who confirmed that they leave."""
    return events.where((F.col("page") == "Cancellation Confirmation") & (F.col("userId") != "")).select(
        F.col("userId").alias("user_id")).distinct()


def erase_users(wh: Warehouse, ids: DataFrame) -> DataFrame:
    """Remove all rows of the users in ``ids`` (``user_id``) from the events, the fact and the users table.

    Each table is written anew without them and switched to the new files at once; then the old
    files are removed if ``wh`` wrote them, and else listed in ``wh.versions.superseded``. All other rows
    keep every value. A run stopped midway leaves each table either as it was or done, and can be run
    again. Tables without such rows are left as they are. Returns for each table ``table_name``,
    ``rows_before``, ``rows_erased`` and ``rows_after``.
    """
    checkpoint_dir(wh.spark)
    ids = ids.select("user_id").distinct().checkpoint()  # may come from a table that is about to change
    report = []
    for name, column in USER_COLUMNS:
        table = wh.table(name)
        before = table.count()
        erased = table.join(ids, table[column] == ids["user_id"], "left_semi").count()
        if erased:
            wh.write(name, table.join(ids, table[column] == ids["user_id"], "left_anti"))
        report.append((name, before, erased, wh.table(name).count()))
    return wh.spark.createDataFrame(report, "table_name string, rows_before bigint, rows_erased bigint, rows_after bigint")
