"""Tolerant parsing of raw JSON text: audit, key profiling and quarantine.

Unlike the bulk loaders in :mod:`playmart.sources.json_files`, which abort a
load on the first malformed record, these functions classify every line (or
file body) and keep going, entirely with Spark's JSON and variant functions:

* a text is *one JSON object* when, trimmed of white space, wrapping it in
  ``[ ]`` gives an array of exactly one element (trailing content such as a
  second object makes that array invalid or longer) and ``try_parse_json``
  reads that element as an object (duplicate keys make it unreadable);
* each expected key, when present, must hold JSON null or a value of the
  kind its column needs (:data:`LOG_KEY_RULES`, :data:`SONG_KEY_RULES`);
* good texts become typed staging rows through ``variant_get`` with the
  column's JSON path; bad ones go to a quarantine with their raw text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.json import one_json_value, trimmed
from playmart.functions.time import epoch_ms_to_timestamp
from playmart.schemas import STAGING_EVENTS, STAGING_SONGS
from playmart.sources.json_files import top_level_key

# What each activity-log key may hold when present (besides JSON null).
LOG_KEY_RULES = {
    "artist": "text", "auth": "text", "firstName": "text", "gender": "text",
    "itemInSession": "integral", "lastName": "text", "length": "number", "level": "text",
    "location": "text", "method": "text", "page": "text", "registration": "number",
    "sessionId": "integral", "song": "text", "status": "integral", "ts": "integral",
    "userAgent": "text", "userId": "text",
}

# What each catalog key may hold when present (besides JSON null).
SONG_KEY_RULES = {
    "artist_id": "string", "artist_latitude": "number", "artist_location": "string",
    "artist_longitude": "number", "artist_name": "string", "duration": "number",
    "num_songs": "integral", "song_id": "string", "title": "string", "year": "integral",
}

_NUMBER_KIND = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(.*\))$"
_KIND_NAMES = [("STRING", "string"), ("BOOLEAN", "boolean"), ("OBJECT", "object"),
               ("ARRAY", "array")]


def parsed_object(text: Column) -> tuple[Column, Column]:
    """``(variant, is_object)`` for a text that should hold one JSON object."""
    t = trimmed(text)
    v = F.when(one_json_value(t), F.try_parse_json(t))
    is_obj = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    return v, is_obj


def _path(key: str) -> str:
    return "$['" + key.replace("'", "\\'") + "']"


def _member(v: Column, key: str) -> Column:
    return F.try_variant_get(v, _path(key), "variant")


def kind_of_schema(s: Column) -> Column:
    """JSON kind named by a variant type string: string, number, boolean, object,
    array or null."""
    out = F.when(s == "VOID", F.lit("null")).when(s.rlike(_NUMBER_KIND), F.lit("number"))
    for prefix, name in _KIND_NAMES:
        out = out.when(s.startswith(prefix), F.lit(name))
    return out


def value_kind(x: Column) -> Column:
    return kind_of_schema(F.schema_of_variant(x))


def _fits(kind: Column, number: Column, rule: str) -> Column:
    if rule == "string":
        ok = kind == "string"
    elif rule == "text":
        ok = kind.isin("string", "number")
    elif rule == "number":
        ok = kind == "number"
    else:
        ok = (kind == "number") & (number == F.floor(number))
    return kind.isNull() | (kind == "null") | F.coalesce(ok, F.lit(False))


def with_good_flag(df: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Add ``good``: ``o`` (one JSON object in ``v``) and every present key fitting its rule.

    Each key's type is extracted once into its own column, and the checks then
    read those columns, keeping the generated code small.
    """
    keys = list(rules)
    probes = []
    for i, k in enumerate(keys):
        member = _member(F.col("v"), k)
        probes.append(kind_of_schema(F.schema_of_variant(member)).alias(f"_kind{i}"))
        if rules[k] == "integral":
            probes.append(F.try_variant_get(F.col("v"), _path(k), "double").alias(f"_num{i}"))
    probed = df.select("*", *probes)
    checks = [_fits(F.col(f"_kind{i}"), F.col(f"_num{i}") if rules[k] == "integral" else None,
                    rules[k]) for i, k in enumerate(keys)]
    good = F.col("o") & reduce(lambda a, b: a & b, checks)
    return probed.select(*df.columns, good.alias("good"))


def _read_type(dtype, rule: str | None) -> str:
    """What a value is read as before it becomes ``dtype``: whole numbers stay whole, even as text."""
    name = dtype.simpleString()
    if name == "timestamp_ntz":
        return "decimal(18,0)"
    return "decimal(38,0)" if name == "string" and rule == "integral" else name


def _typed(v: Column, path: str, dtype, rule: str | None = None) -> Column:
    value = F.variant_get(v, path, _read_type(dtype, rule))
    return epoch_ms_to_timestamp(value) if dtype.simpleString() == "timestamp_ntz" else value.cast(dtype)


def _in_range(v: Column, path: str, dtype, rule: str | None) -> Column:
    """Whether the value is absent or null, or can be stored as ``dtype``."""
    read = _read_type(dtype, rule)
    if read == "string":
        return F.lit(True)
    member = F.try_variant_get(v, path, "variant")
    return member.isNull() | F.is_variant_null(member) | F.try_variant_get(v, path, read).isNotNull()


# -- activity-log lines ---------------------------------------------------------

def classify_log_lines(lines: DataFrame, json_paths: list[str]) -> DataFrame:
    """``lines`` (source_file, line_no, line) plus ``v``, ``good`` and ``empty``."""
    v, is_obj = parsed_object(F.col("line"))
    keys = [top_level_key(p) or p for p in json_paths]
    rules = {k: LOG_KEY_RULES.get(k, "text") for k in keys}
    parsed = lines.select(
        "source_file", "line_no", "line", v.alias("v"), is_obj.alias("o"),
        (trimmed(F.col("line")) == "").alias("empty"))
    fits = [_in_range(F.col("v"), p.strip(), f.dataType, rules[k])
            for p, k, f in zip(json_paths, keys, STAGING_EVENTS.schema.fields)]
    return with_good_flag(parsed, rules).drop("o").withColumn(
        "good", F.col("good") & reduce(lambda a, b: a & b, fits))


def staged_from_lines(classified: DataFrame, json_paths: list[str]) -> DataFrame:
    """Good lines → staging_events columns (n-th column from the n-th path) + file, line."""
    good = classified.where(F.col("good"))
    cols = [_typed(F.col("v"), p.strip(), f.dataType, LOG_KEY_RULES.get(top_level_key(p) or p)).alias(f.name)
            for p, f in zip(json_paths, STAGING_EVENTS.schema.fields)]
    return good.select(*cols, "source_file", "line_no")


def quarantined_lines(classified: DataFrame) -> DataFrame:
    return classified.where(~F.col("good")).select("source_file", "line_no", "line")


def load_audit(lines: DataFrame, json_paths: list[str]) -> DataFrame:
    """Per raw log file: lines, good, bad and empty lines, and the ts range of good ones."""
    c = classify_log_lines(lines, json_paths)
    ts_path = json_paths[list(STAGING_EVENTS.columns).index("ts")].strip()
    ts = F.when(F.col("good"), F.try_variant_get("v", ts_path, "decimal(18,0)"))
    return (c.groupBy("source_file")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count(F.when(F.col("good"), 1)).alias("good"),
                 F.count(F.when(~F.col("good"), 1)).alias("bad"),
                 F.count(F.when(F.col("empty"), 1)).alias("empty"),
                 F.min(ts).alias("_t0"), F.max(ts).alias("_t1"))
            .select("source_file", "lines", "good", "bad", "empty",
                    epoch_ms_to_timestamp("_t0").alias("min_ts"),
                    epoch_ms_to_timestamp("_t1").alias("max_ts")))


def key_profile(lines: DataFrame, json_paths: list[str]) -> DataFrame:
    """Top-level keys of the lines that hold one JSON object: presence, nulls and kinds.

    Expected keys (those of the JSON paths) that no line carries are listed too.
    """
    v, is_obj = parsed_object(F.col("line"))
    objects = lines.select(v.alias("v"), is_obj.alias("o")).where("o")
    members = objects.select(F.explode(F.col("v").cast("map<string,variant>")).alias("k", "x"))
    kind = value_kind(F.col("x"))
    seen = (members.groupBy(F.col("k").alias("key_name"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count(F.when(kind == "null", 1)).alias("null_values"),
                 F.array_join(F.array_sort(F.collect_set(F.when(kind != "null", kind))), ",")
                 .alias("non_null_types")))
    spark = lines.sparkSession
    expected = spark.createDataFrame(
        [(top_level_key(p) or p,) for p in json_paths], "key_name string").distinct()
    out = seen.join(expected.withColumn("expected", F.lit(True)), "key_name", "full")
    return out.select(
        "key_name", F.coalesce(F.col("expected"), F.lit(False)).alias("expected"),
        F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.col("null_values"), F.lit(0)).cast("bigint").alias("null_values"),
        F.coalesce(F.col("non_null_types"), F.lit("")).alias("non_null_types"))


# -- song file bodies ---------------------------------------------------------------

def classify_song_files(files: DataFrame) -> DataFrame:
    """``files`` (path, body) plus ``v`` and ``good``."""
    v, is_obj = parsed_object(F.col("body"))
    parsed = files.select("path", "body", v.alias("v"), is_obj.alias("o"))
    fits = [_in_range(F.col("v"), _path(f.name), f.dataType, SONG_KEY_RULES.get(f.name))
            for f in STAGING_SONGS.schema.fields]
    return with_good_flag(parsed, SONG_KEY_RULES).drop("o").withColumn(
        "good", F.col("good") & reduce(lambda a, b: a & b, fits))


def staged_from_song_files(classified: DataFrame) -> DataFrame:
    cols = [_typed(F.col("v"), _path(f.name), f.dataType, SONG_KEY_RULES.get(f.name)).alias(f.name)
            for f in STAGING_SONGS.schema.fields]
    return classified.where(F.col("good")).select(*cols, "path")


def quarantined_song_files(classified: DataFrame) -> DataFrame:
    return classified.where(~F.col("good")).select("path", "body")


# -- Reference SQL (DuckDB dialect) over the views log_lines and log_json_paths ------

_DUCK_NUMBER = "('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')"


def _duck_fits(key: str, rule: str) -> str:
    ty = f"json_type(tj, '$.\"{key}\"')"
    if rule == "string":
        ok = f"{ty} IN ('VARCHAR', 'NULL')"
    elif rule == "text":
        ok = f"{ty} IN ('VARCHAR', 'NULL', 'BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')"
    elif rule == "number":
        ok = f"{ty} IN ('NULL', 'BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')"
    else:
        num = f"CAST(json_extract(tj, '$.\"{key}\"') AS DOUBLE)"
        ok = (f"({ty} IN ('NULL', 'BIGINT', 'UBIGINT', 'HUGEINT') "
              f"OR ({ty} = 'DOUBLE' AND {num} = floor({num})))")
    return f"COALESCE({ok}, true)"


_LOG_LINES_CLASSIFIED_SQL = (
    "WITH l AS (SELECT source_file, line_no, trim(line, ' \t\n\r') AS t FROM log_lines),\n"
    "v AS (SELECT *, CASE WHEN json_valid(t) THEN t ELSE 'null' END AS tv FROM l),\n"
    "c AS (SELECT *, json_type(tv) = 'OBJECT' AS obj FROM v),\n"
    "j AS (SELECT *, CASE WHEN obj THEN tv ELSE '{}' END AS tj FROM c),\n"
    "k AS (SELECT *, obj AND "
    + " AND ".join(_duck_fits(k, r) for k, r in LOG_KEY_RULES.items())
    + " AS good FROM j)\n")

DAILY_LOAD_AUDIT_SQL = _LOG_LINES_CLASSIFIED_SQL + """
SELECT source_file, COUNT(*) AS lines, COUNT(*) FILTER (WHERE good) AS good,
       COUNT(*) FILTER (WHERE NOT good) AS bad, COUNT(*) FILTER (WHERE t = '') AS empty,
       epoch_ms(MIN(CASE WHEN good THEN CAST(json_extract(tj, '$.ts') AS BIGINT) END)) AS min_ts,
       epoch_ms(MAX(CASE WHEN good THEN CAST(json_extract(tj, '$.ts') AS BIGINT) END)) AS max_ts
FROM k GROUP BY source_file"""

LOG_KEY_PROFILE_SQL = """
WITH l AS (SELECT trim(line, ' \t\n\r') AS t FROM log_lines),
v AS (SELECT CASE WHEN json_valid(t) THEN t ELSE 'null' END AS t FROM l),
o AS (SELECT t FROM v WHERE json_type(t) = 'OBJECT'),
m AS (SELECT t, unnest(json_keys(t)) AS key_name FROM o),
x AS (SELECT key_name, json_type(json_extract(t, '$."' || key_name || '"')) AS ty FROM m),
s AS (SELECT key_name, COUNT(*) AS lines, COUNT(*) FILTER (WHERE ty = 'NULL') AS null_values,
             COALESCE(string_agg(DISTINCT CASE
               WHEN ty = 'VARCHAR' THEN 'string' WHEN ty = 'BOOLEAN' THEN 'boolean'
               WHEN ty = 'OBJECT' THEN 'object' WHEN ty = 'ARRAY' THEN 'array'
               WHEN ty = 'NULL' THEN NULL ELSE 'number' END, ',' ORDER BY CASE
               WHEN ty = 'VARCHAR' THEN 'string' WHEN ty = 'BOOLEAN' THEN 'boolean'
               WHEN ty = 'OBJECT' THEN 'object' WHEN ty = 'ARRAY' THEN 'array'
               WHEN ty = 'NULL' THEN NULL ELSE 'number' END), '') AS non_null_types
      FROM x GROUP BY key_name),
e AS (SELECT DISTINCT regexp_extract(json_path, '^\\$\\[''(.*)''\\]$', 1) AS key_name
      FROM log_json_paths)
SELECT COALESCE(s.key_name, e.key_name) AS key_name, e.key_name IS NOT NULL AS expected,
       COALESCE(s.lines, 0) AS lines, COALESCE(s.null_values, 0) AS null_values,
       COALESCE(s.non_null_types, '') AS non_null_types
FROM s FULL JOIN e ON s.key_name = e.key_name"""


def _duck_value(key: str, spark_type: str) -> str:
    path = f"'$.\"{key}\"'"
    if spark_type == "string":
        return f"json_extract_string(tj, {path})"
    if spark_type == "double":
        return f"CAST(json_extract(tj, {path}) AS DOUBLE)"
    if spark_type == "timestamp_ntz":
        return f"epoch_ms(CAST(json_extract(tj, {path}) AS BIGINT))"
    return f"CAST(CAST(json_extract(tj, {path}) AS DOUBLE) AS DECIMAL(18,0))"


STAGE_LOG_LINES_WITH_QUARANTINE_SQL = _LOG_LINES_CLASSIFIED_SQL + "SELECT " + ", ".join(
    f"{_duck_value(f.name, f.dataType.simpleString())} AS {f.name}"
    for f in STAGING_EVENTS.schema.fields) + ", source_file, line_no FROM k WHERE good"

_SONG_FILES_CLASSIFIED_SQL = (
    "WITH l AS (SELECT path, trim(body, ' \t\n\r') AS t FROM song_files),\n"
    "v AS (SELECT *, CASE WHEN json_valid(t) THEN t ELSE 'null' END AS tv FROM l),\n"
    "c AS (SELECT *, json_type(tv) = 'OBJECT' AS obj FROM v),\n"
    "j AS (SELECT *, CASE WHEN obj THEN tv ELSE '{}' END AS tj FROM c),\n"
    "k AS (SELECT *, obj AND "
    + " AND ".join(_duck_fits(k, r) for k, r in SONG_KEY_RULES.items())
    + " AS good FROM j)\n")

STAGE_SONG_FILES_WITH_QUARANTINE_SQL = _SONG_FILES_CLASSIFIED_SQL + "SELECT " + ", ".join(
    f"{_duck_value(f.name, f.dataType.simpleString())} AS {f.name}"
    for f in STAGING_SONGS.schema.fields) + ", path FROM k WHERE good"
