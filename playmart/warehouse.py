"""The warehouse: seven Parquet tables, their layouts, and the load jobs.

Tables are external catalog tables below ``<location>/<name>`` in one database. A replaced
table is written to a new folder first (:mod:`playmart.versions`), so a write that fails, or
a run stopped midway, leaves the old one readable.
Physical layout follows each table's declaration:

* ``songplays``, ``songs`` and ``artists`` are bucketed on ``artist_id`` with the
  same bucket count, so joins between them on ``artist_id`` need no exchange;
  ``songplays`` is sorted by ``start_time`` inside each bucket;
* ``users`` is sorted by ``level`` and ``time`` by ``weekday`` inside each file,
  so Parquet row-group statistics let equality filters on them skip data.

Writes go through a ``REBALANCE`` hint on the bucket column: AQE splits a
bucket that holds a hot artist over several tasks instead of leaving it to one.

Jobs:

* :meth:`Warehouse.reset` drops and re-creates all seven tables;
* :func:`load_staging` stages the event log, then the song files;
* :func:`load_star` builds the five star tables from staging;
* :func:`run_etl` runs both. ``mode='overwrite'`` (the default) replaces each
  table so a rerun is repeatable; ``mode='append'`` appends as plain
  ``INSERT ... SELECT`` statements would, so a second run grows every table.
"""

from __future__ import annotations

import uuid
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.operators.keys import next_id_after
from playmart.operators.quality import row_counts
from playmart.plans import star
from playmart.session import many_small_files, scratch_path
from playmart.schemas import (ALL_TABLES, LOG_LINES_QUARANTINE, ROW_COUNT_ORDER,
                              SONG_FILES_QUARANTINE, SONGPLAYS, STAGING_EVENTS, STAGING_SONGS,
                              STAR_TABLES, TABLES, TableSpec)
from playmart.sources import raw_json
from playmart.sources.json_files import read_event_files, read_song_files
from playmart.versions import Versions


@dataclass
class Warehouse:
    spark: SparkSession
    location: str
    database: str = "playmart"
    buckets: int = 0

    def __post_init__(self):
        self.location = self.location.rstrip("/")
        if self.buckets <= 0:
            self.buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        self.versions = Versions(self.spark, self.location)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`")

    @classmethod
    def scratch(cls, spark: SparkSession, label: str = "warehouse") -> "Warehouse":
        """A warehouse of its own below the shared checkpoint folder, for one run."""
        loc = scratch_path(spark, label)
        return cls(spark, loc, database="pm_" + loc.rsplit("-", 1)[-1])

    # -- catalog ---------------------------------------------------------
    def fqn(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self.fqn(name))

    def ddl(self, spec: TableSpec) -> str:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spec.schema.fields)
        layout = ""
        if spec.bucket_by:
            layout = f" CLUSTERED BY (`{spec.bucket_by}`)"
            if spec.sort_by:
                layout += f" SORTED BY (`{spec.sort_by}`)"
            layout += f" INTO {self.buckets} BUCKETS"
        return (f"CREATE TABLE IF NOT EXISTS {self.fqn(spec.name)} ({cols}) USING parquet"
                f"{layout} LOCATION '{self.versions.current(spec.name)}'")

    def drop(self, name: str) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.fqn(name)}")

    def create(self, spec: TableSpec) -> None:
        """Register a table's current files, or write it empty if there are none."""
        current = self.versions.current(spec.name)
        if current is None:
            self.write(spec, self.spark.createDataFrame([], spec.schema))
        elif self.exists(spec.name):
            self._switch(spec.name, current)
        else:
            self.spark.sql(self.ddl(spec))

    def _switch(self, name: str, folder: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.fqn(name)} SET LOCATION '{folder}'")
        self.spark.catalog.refreshTable(f"{self.database}.{name}")

    def attach(self, tables=ALL_TABLES) -> None:
        """Register the tables of an existing warehouse folder (or create them empty)."""
        for spec in tables:
            self.create(spec)

    def reset(self, tables=ALL_TABLES) -> None:
        """Drop all tables, then create them empty (their old rows are replaced)."""
        for spec in tables:
            self.drop(spec.name)
        for spec in tables:
            self.write(spec, self.spark.createDataFrame([], spec.schema), "overwrite")

    # -- writes ----------------------------------------------------------
    def write(self, spec: TableSpec | str, df: DataFrame, mode: str = "overwrite",
              compact: bool = False) -> None:
        """Write ``df`` (already in the table's column order) with the table's layout.

        ``compact`` rebalances the rows first so AQE writes files of its advisory
        size: meant for inputs read from very many small files (a catalog with
        one file per song), which would otherwise give one tiny file per split. Each
        task then also reads many of them.
        """
        if isinstance(spec, str):
            spec = TABLES[spec]
        df = df.select(*[F.col(c).cast(f.dataType) for c, f in
                         zip(spec.columns, spec.schema.fields)])
        w = None
        if spec.bucket_by:
            df = df.hint("rebalance", spec.bucket_by)
            w = df.write.format("parquet").bucketBy(self.buckets, spec.bucket_by)
            if spec.sort_by:
                w = w.sortBy(spec.sort_by)
        else:
            if compact:
                df = df.hint("rebalance")
            if spec.sort_by:
                df = df.sortWithinPartitions(spec.sort_by)
            w = df.write.format("parquet")
        reading = many_small_files(self.spark) if compact else nullcontext()
        if mode == "append" and self.exists(spec.name):
            with reading:
                w.mode("append").option("path", self.versions.current(spec.name)).saveAsTable(self.fqn(spec.name))
            return
        old, new = self.versions.current(spec.name), self.versions.following(spec.name)
        draft = f"{spec.name}_{uuid.uuid4().hex[:12]}"
        with reading:
            w.option("path", new).saveAsTable(self.fqn(draft))
        self.drop(draft)  # the files stay
        if self.exists(spec.name):
            self._switch(spec.name, new)
        else:
            self.spark.sql(self.ddl(spec))
        self.versions.replaced(old, new)

    def counts(self, names) -> DataFrame:
        return row_counts([(n, self.table(n)) for n in names])


# -- jobs ------------------------------------------------------------------

def load_staging(wh: Warehouse, log_uri: str, json_paths: list[str], song_uri: str,
                 mode: str = "overwrite") -> DataFrame:
    """Stage the event files, then the song files; returns both staging row counts.

    If the event load fails, the exception propagates before the song load starts.
    """
    wh.write(STAGING_EVENTS, read_event_files(wh.spark, log_uri, json_paths), mode)
    wh.write(STAGING_SONGS, read_song_files(wh.spark, song_uri), mode, compact=True)
    return wh.counts([STAGING_EVENTS.name, STAGING_SONGS.name])


def build_star_tables(wh: Warehouse, mode: str = "overwrite") -> None:
    """Build the five star tables from staging, each written as soon as it is built.

    The builds read only staging, not each other; a failing build leaves the
    tables written before it in place.
    """
    events = wh.table(STAGING_EVENTS.name)
    staged = wh.table(STAGING_SONGS.name)
    first_id = 0
    if mode == "append" and wh.exists(SONGPLAYS.name):
        first_id = next_id_after(wh.table(SONGPLAYS.name), "songplay_id")
    wh.write("songplays", star.songplays(events, staged, first_id=first_id), mode)
    wh.write("users", star.users(events), mode)
    wh.write("songs", star.songs(staged), mode)
    wh.write("artists", star.artists(staged), mode)
    wh.write("time", star.time(events), mode)


def load_star(wh: Warehouse, mode: str = "overwrite") -> DataFrame:
    build_star_tables(wh, mode)
    return wh.counts([t.name for t in STAR_TABLES])


def run_etl(wh: Warehouse, log_uri: str, json_paths: list[str], song_uri: str,
            mode: str = "overwrite") -> DataFrame:
    """Stage, then build the star; returns the row counts of all seven tables."""
    load_staging(wh, log_uri, json_paths, song_uri, mode)
    build_star_tables(wh, mode)
    return wh.counts([t.name for t in ALL_TABLES])


def table_row_counts(wh: Warehouse) -> DataFrame:
    """The post-load check: star table row counts in the order songplays, users,
    artists, songs, time. Empty tables report 0; nothing fails."""
    return wh.counts(list(ROW_COUNT_ORDER))


def stage_log_lines_with_quarantine(wh: Warehouse, lines: DataFrame,
                                    json_paths: list[str]) -> DataFrame:
    """Parse raw log lines; append good ones to staging_events, bad ones to a quarantine.

    The classification is checkpointed once, so both writes and the returned
    rows come from a single parse. Returns the good rows with their file and line.
    """
    classified = raw_json.classify_log_lines(lines, json_paths).checkpoint(eager=True)
    staged = raw_json.staged_from_lines(classified, json_paths)
    wh.write(STAGING_EVENTS, staged.select(*STAGING_EVENTS.columns), "append")
    wh.write(LOG_LINES_QUARANTINE, raw_json.quarantined_lines(classified), "append")
    return staged


def stage_song_files_with_quarantine(wh: Warehouse, files: DataFrame) -> DataFrame:
    """Parse raw song files; append good ones to staging_songs, bad ones to a quarantine."""
    classified = raw_json.classify_song_files(files).checkpoint(eager=True)
    staged = raw_json.staged_from_song_files(classified)
    wh.write(STAGING_SONGS, staged.select(*STAGING_SONGS.columns), "append")
    wh.write(SONG_FILES_QUARANTINE, raw_json.quarantined_song_files(classified), "append")
    return staged
