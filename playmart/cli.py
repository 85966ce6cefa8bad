"""Command-line entry points.

``python -m playmart load`` stages the raw JSON sources and builds the star::

    python -m playmart load --log-data s3a://bucket/log_data \\
        --song-data s3a://bucket/song_data --json-paths s3a://bucket/log_json_path.json \\
        --warehouse s3a://bucket/warehouse [--database playmart] [--mode overwrite|append]

``python -m playmart check`` prints the row counts of the five star tables::

    python -m playmart check --warehouse s3a://bucket/warehouse [--database playmart]

``python -m playmart reset`` drops and re-creates the seven tables.

The JSON path list is either a JSON document ``{"jsonpaths": ["$['artist']", ...]}``
or a Parquet table with columns ``position`` and ``json_path``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from playmart.session import apply_recommended_conf
from playmart.warehouse import Warehouse, run_etl, table_row_counts


def read_json_paths(spark: SparkSession, uri: str) -> list[str]:
    """The log's JSON path list from a ``jsonpaths`` document or a Parquet table."""
    if uri.rstrip("/").endswith(".parquet"):
        rows = spark.read.parquet(uri).orderBy("position").select("json_path").collect()
        return [r[0] for r in rows]
    doc = spark.read.option("multiLine", "true").json(uri)
    return list(doc.select(F.col("jsonpaths")).first()[0])


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="playmart", description=__doc__.split("\n\n")[0])
    sub = p.add_subparsers(dest="command", required=True)
    for name in ("load", "check", "reset"):
        s = sub.add_parser(name)
        s.add_argument("--warehouse", required=True, help="folder holding the tables")
        s.add_argument("--database", default="playmart")
        s.add_argument("--buckets", type=int, default=0,
                       help="bucket count of the artist_id-bucketed tables")
        if name == "load":
            s.add_argument("--log-data", required=True, help="prefix of the event JSON files")
            s.add_argument("--song-data", required=True, help="prefix of the song JSON files")
            s.add_argument("--json-paths", required=True, help="the log's JSON path list")
            s.add_argument("--mode", choices=("overwrite", "append"), default="overwrite")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"playmart-{args.command}").getOrCreate()
    apply_recommended_conf(spark)
    wh = Warehouse(spark, args.warehouse, args.database, args.buckets)
    if args.command == "reset":
        wh.reset()
        return 0
    wh.attach()
    if args.command == "load":
        counts = run_etl(wh, args.log_data, read_json_paths(spark, args.json_paths),
                         args.song_data, mode=args.mode)
    else:
        counts = table_row_counts(wh)
    for row in counts.collect():
        print(f"{row['table_name']}: {row['row_count']}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
