import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["log_events", "song_catalog", "log_lines", "song_files", "log_json_paths"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    root = tmp_path_factory.mktemp("spark")
    session = (SparkSession.builder.master("local[4]")
               .appName("playmart-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.warehouse.dir", str(root / "warehouse"))
               .config("spark.checkpoint.dir", str(root / "checkpoints"))
               .config("spark.driver.memory", "4g")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def duck(small_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{small_dir}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def bag(rows):
    return Counter(tuple(norm(x) for x in r) for r in rows)


def assert_same_rows(df, con, sql):
    got = df.collect()
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    want = res.fetchall()
    assert df.columns == cols
    a, b = bag(got), bag(want)
    assert a == b, (list((a - b).items())[:3], list((b - a).items())[:3])
