"""Loaders for raw tab-separated drops, and the quarantine of lines they reject.

A drop is one file: its lines in ``line_number`` order, line 1 the header.
Fields split on tab only, without quoting; a trailing carriage return belongs
to the line ending. A line is dropped when it is empty, repeats the header, or
has a different field count from the header. Columns are matched by header
name and typed with a declared schema: empty fields are NULL, and values that
do not parse become NULL without dropping their row.

Drops arrive as rows of a ``landing_lines`` table (line_id, drop_name,
line_number, line), or as files read by :func:`lines_from_files`. Parsing is
plain Spark expressions, so every consumer of a loader sees the same rows and
no line is ever judged on a subset of its columns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickscope.sources.tables import PRODUCTS_SCHEMA, SHOP_ORDERS_SCHEMA, SITE_EVENTS_SCHEMA

EVENTS_DROP_SCHEMA = T.StructType([f for f in SITE_EVENTS_SCHEMA.fields if f.name != "received_at"])

# Which declared schema each drop file name (by its ending) is read with.
DROP_KINDS = {
    "events.csv": EVENTS_DROP_SCHEMA,
    "orders.csv": SHOP_ORDERS_SCHEMA,
    "catalog.csv": PRODUCTS_SCHEMA,
}

INTEGER_PATTERN = r"^[+-]?[0-9]+$"
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"

REASONS = ["empty_line", "repeated_header", "field_count", "bad_integer", "bad_number", "bad_timestamp"]


def parse_integer(raw: Column) -> Column:
    """64-bit integer from text that, trimmed of spaces, is an optionally signed decimal integer."""
    t = F.trim(raw)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("long"))


def parse_number(raw: Column) -> Column:
    """Double from decimal or exponent notation."""
    t = F.trim(raw)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def parse_timestamp(raw: Column) -> Column:
    """Instant from ``yyyy-MM-dd'T'HH:mm:ss`` or ``yyyy-MM-dd HH:mm:ss`` with up to six
    fractional digits, read as UTC whatever the session time zone."""
    return F.when(raw.rlike(TIMESTAMP_PATTERN),
                  F.concat(F.regexp_replace(raw, " ", "T"), F.lit("Z")).try_cast("timestamp"))


def _parser(dtype: T.DataType):
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        return (lambda raw: parse_integer(raw).cast(dtype)), "bad_integer"
    if isinstance(dtype, T.DoubleType):
        return parse_number, "bad_number"
    if isinstance(dtype, T.TimestampType):
        return parse_timestamp, "bad_timestamp"
    return (lambda raw: raw), None


def _split_drop_lines(lines: DataFrame, suffix: str) -> DataFrame:
    """Data lines of the drops ending in ``suffix``, with their fields and their drop's header."""
    mine = (lines.where(F.col("drop_name").endswith(suffix))
            .withColumn("_text", F.regexp_replace("line", "\\r\\z", ""))
            .withColumn("_fields", F.split("_text", "\t", -1)))
    headers = (mine.where(F.col("line_number") == 1)
               .select("drop_name", F.col("_text").alias("_header"), F.transform("_fields", F.lower).alias("_hfields")))
    return mine.where(F.col("line_number") != 1).join(headers, "drop_name", "left")


def _checked(lines: DataFrame, suffix: str, schema: T.StructType) -> DataFrame:
    """Every data line with its typed columns, its structural reason (if dropped) and
    its first bad value's reason (if any)."""
    d = _split_drop_lines(lines, suffix)
    # A drop without a header line has no field count to match: its lines are rejected.
    structural = (F.when(F.col("_text") == "", F.lit("empty_line"))
                  .when(F.col("_text") == F.col("_header"), F.lit("repeated_header"))
                  .when(F.col("_hfields").isNull() | (F.size("_fields") != F.size("_hfields")),
                        F.lit("field_count")))
    names = schema.fieldNames()
    # Stage 1: each column's raw text and its position in the header.
    raw_cols = []
    for i, name in enumerate(names):
        pos = F.array_position(F.col("_hfields"), name).cast("int")
        raw = F.when(pos > 0, F.try_element_at(F.col("_fields"), pos))
        raw_cols += [F.when(raw != "", raw).alias(f"_r{i}"), pos.alias(f"_p{i}")]
    staged = d.select("line_id", "drop_name", "line_number", structural.alias("_structural"), *raw_cols)
    # Stage 2: typed values.
    typed, checks = [], []
    for i, f in enumerate(schema.fields):
        parse, reason = _parser(f.dataType)
        typed.append(parse(F.col(f"_r{i}")).alias(f.name))
        if reason:
            checks.append((i, f.name, reason))
    staged = staged.select("*", *typed)
    # Stage 3: the first non-empty field, from the left, whose typed value is NULL.
    bad = {i: F.col(f"_r{i}").isNotNull() & F.col(name).isNull() for i, name, _ in checks}
    first_bad = F.least(*[F.when(bad[i], F.col(f"_p{i}")) for i, _, _ in checks]) if len(checks) > 1 \
        else F.when(bad[checks[0][0]], F.col(f"_p{checks[0][0]}"))
    staged = staged.withColumn("_first_bad", first_bad)
    value_reason = F.coalesce(*[F.when(F.col(f"_p{i}") == F.col("_first_bad"), F.lit(r)) for i, _, r in checks])
    return staged.select("line_id", "drop_name", "line_number", *names, "_structural",
                         value_reason.alias("_value_reason"))


def load_drops(lines: DataFrame, suffix: str, schema: T.StructType | None = None,
               with_position: bool = False) -> DataFrame:
    """Typed rows of the kept lines of every drop whose name ends in ``suffix``;
    ``with_position`` adds each row's drop_name and line_number."""
    schema = schema or DROP_KINDS[suffix]
    c = _checked(lines, suffix, schema)
    extra = ["drop_name", "line_number"] if with_position else []
    return c.where(F.col("_structural").isNull()).select(*schema.fieldNames(), *extra)


def load_events_drops(lines: DataFrame) -> DataFrame:
    return load_drops(lines, "events.csv")


def load_orders_drops(lines: DataFrame) -> DataFrame:
    return load_drops(lines, "orders.csv")


def load_catalog_drops(lines: DataFrame) -> DataFrame:
    return load_drops(lines, "catalog.csv")


def checked_drops(lines: DataFrame) -> dict[str, DataFrame]:
    """Per drop kind, every data line with typed values and reasons (see :func:`quarantine`)."""
    return {suffix: _checked(lines, suffix, schema) for suffix, schema in DROP_KINDS.items()}


def kept_rows(checked: DataFrame, suffix: str) -> DataFrame:
    return checked.where(F.col("_structural").isNull()).select(*DROP_KINDS[suffix].fieldNames())


def quarantined(checked: dict[str, DataFrame]) -> DataFrame:
    parts = [c.select("line_id", "drop_name", "line_number",
                      F.coalesce("_structural", "_value_reason").alias("reason"))
             .where(F.col("reason").isNotNull()) for c in checked.values()]
    return reduce(DataFrame.unionByName, parts)


def line_counts(checked: dict[str, DataFrame]) -> DataFrame:
    parts = [c.groupBy("drop_name").agg(
        F.count_if(F.col("_structural").isNull()).alias("kept_rows"),
        F.count_if(F.coalesce("_structural", "_value_reason").isNotNull()).alias("quarantined_lines"))
        for c in checked.values()]
    return reduce(DataFrame.unionByName, parts)


def quarantine(lines: DataFrame) -> DataFrame:
    """Data lines the loaders drop, or keep with a non-empty field typed to NULL, with
    the first reason that applies."""
    return quarantined(checked_drops(lines))


def drop_line_counts(lines: DataFrame) -> DataFrame:
    """Per drop: rows kept by its loader and lines quarantined."""
    return line_counts(checked_drops(lines))


def raw_lines(text: DataFrame) -> DataFrame:
    """The lines of a text reader or stream with the file and the split of it that they come from."""
    return text.select(F.col("_metadata.file_path").alias("drop_name"), F.col("_metadata.file_block_start").alias("split"),
                       F.col("value").alias("line"))


def number_lines(raw: DataFrame) -> DataFrame:
    """Landing-line rows of :func:`raw_lines`, numbered from 1 in each file, however many tasks read it.

    Every split counts its own lines. The sum over a file's earlier splits is then where
    a split's numbers begin, so no line is moved or sorted to be numbered.
    """
    # Within a split, ids rise by one from line to line.
    placed = raw.withColumn("_id", F.monotonically_increasing_id())
    splits = placed.groupBy("drop_name", "split").agg(F.min("_id").alias("_first"), F.count("*").alias("_lines"))
    earlier = Window.partitionBy("drop_name").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    begins = splits.select("drop_name", "split", (F.coalesce(F.sum("_lines").over(earlier), F.lit(0)) + 1 - F.col("_first")).alias("_begin"))
    numbered = placed.join(begins, ["drop_name", "split"]).withColumn("line_number", F.col("_id") + F.col("_begin"))
    return numbered.select(F.xxhash64("drop_name", "line_number").alias("line_id"), "drop_name", "line_number", "line")


def lines_from_files(spark: SparkSession, path: str) -> DataFrame:
    """Landing-line rows of the tab-separated files under ``path``, each file one drop.

    A file's first line, whatever it names, is its header and has number 1.
    """
    return number_lines(raw_lines(spark.read.option("lineSep", "\n").text(path)))


def read_tsv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Typed rows of tab-separated files, each with a header line of its own.

    Columns of ``schema`` are filled by name, ignoring case. Those that a header
    lacks are NULL, and others are ignored. The loader rules of this module apply
    (malformed lines dropped, unparsable values NULL).
    """
    return load_drops(lines_from_files(spark, path), "", schema)


def load_export(lines: DataFrame, name: str) -> DataFrame:
    """Typed rows of the files in the folder ``name`` (such as ``events.csv``) of an
    export held as rows (file_name, line_number, line)."""
    mine = lines.where(F.col("file_name").startswith(f"{name}/")).withColumnRenamed("file_name", "drop_name")
    return load_drops(mine, "", DROP_KINDS[name])


def _loader_sql(suffix: str, schema: T.StructType, quarantine_only: bool = False) -> str:
    """DuckDB SQL applying the loader rules to the landing_lines view."""
    typed, bads = [], []
    for f in schema.fields:
        pos = f"list_position(hf, '{f.name}')"
        raw = f"nullif(f[{pos}], '')"
        if isinstance(f.dataType, (T.LongType, T.IntegerType)):
            v = (f"CASE WHEN regexp_full_match(trim({raw}, ' '), '[+-]?[0-9]+') "
                 f"THEN TRY_CAST(trim({raw}, ' ') AS BIGINT) END")
            reason = "bad_integer"
        elif isinstance(f.dataType, T.DoubleType):
            v = (f"CASE WHEN regexp_full_match(trim({raw}, ' '), '{NUMBER_PATTERN[1:-1]}') "
                 f"THEN TRY_CAST(trim({raw}, ' ') AS DOUBLE) END")
            reason = "bad_number"
        elif isinstance(f.dataType, T.TimestampType):
            v = (f"CASE WHEN regexp_full_match({raw}, '{TIMESTAMP_PATTERN[1:-1]}') "
                 f"THEN timezone('UTC', TRY_CAST({raw} AS TIMESTAMP)) END")
            reason = "bad_timestamp"
        else:
            v, reason = raw, None
        typed.append(f"{v} AS {f.name}")
        if reason:
            bads.append((f"({raw} IS NOT NULL AND ({v}) IS NULL)", pos, reason))
    base = f"""
WITH l AS (SELECT line_id, drop_name, line_number, regexp_replace(line, '\\r$', '') AS t
           FROM landing_lines WHERE suffix(drop_name, '{suffix}')),
h AS (SELECT drop_name, t AS ht, string_split(t, chr(9)) AS hf FROM l WHERE line_number = 1),
d AS (SELECT l.*, h.ht, h.hf, string_split(l.t, chr(9)) AS f
      FROM l LEFT JOIN h USING (drop_name) WHERE l.line_number <> 1)"""
    if not quarantine_only:
        return base + f"""
SELECT {", ".join(typed)} FROM d WHERE t <> '' AND t <> ht AND len(f) = len(hf)"""
    first = "least(" + ", ".join(f"CASE WHEN {b} THEN {p} END" for b, p, _ in bads) + ")"
    value_reason = "CASE " + " ".join(f"WHEN {b} AND {p} = {first} THEN '{r}'" for b, p, r in bads) + " END"
    return base + f"""
SELECT line_id, drop_name, CAST(line_number AS INTEGER) AS line_number, reason FROM (
  SELECT line_id, drop_name, line_number,
         CASE WHEN t = '' THEN 'empty_line' WHEN t = ht THEN 'repeated_header'
              WHEN hf IS NULL OR len(f) <> len(hf) THEN 'field_count' ELSE {value_reason} END AS reason
  FROM d) WHERE reason IS NOT NULL"""


# Reference SQL (DuckDB): typed rows of the events.csv drops.
LOAD_EVENTS_TSV_SQL = _loader_sql("events.csv", EVENTS_DROP_SCHEMA)

# Reference SQL (DuckDB): typed rows of the orders.csv drops.
LOAD_ORDERS_TSV_SQL = _loader_sql("orders.csv", SHOP_ORDERS_SCHEMA)

# Reference SQL (DuckDB): typed rows of the catalog.csv drops.
LOAD_CATALOG_TSV_SQL = _loader_sql("catalog.csv", PRODUCTS_SCHEMA)

# Reference SQL (DuckDB): quarantined lines of all drops with their first reason.
LANDING_QUARANTINE_SQL = " UNION ALL ".join(
    "SELECT * FROM (" + _loader_sql(s, sch, quarantine_only=True) + ")" for s, sch in DROP_KINDS.items())


def load_events(spark: SparkSession, path: str) -> DataFrame:
    """Typed clickstream rows from tab-separated ``events.csv`` files under ``path``."""
    return read_tsv(spark, path, EVENTS_DROP_SCHEMA)


def load_orders(spark: SparkSession, path: str) -> DataFrame:
    """Typed order rows from tab-separated ``orders.csv`` files under ``path``."""
    return read_tsv(spark, path, SHOP_ORDERS_SCHEMA)


def load_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Typed product rows from tab-separated ``catalog.csv`` files under ``path``."""
    return read_tsv(spark, path, PRODUCTS_SCHEMA)
