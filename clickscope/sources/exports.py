"""What the raw files of an export hold: their columns and the types that values fit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.sources.landing import (
    NUMBER_PATTERN, TIMESTAMP_PATTERN, parse_integer, parse_number, parse_timestamp,
)


def schema_report(lines: DataFrame) -> DataFrame:
    """Per dataset and column: files that name it, filled fields, and how many read as each type.

    ``lines`` are rows (file_name, line_number, line) of files with a header each.
    The loaders' rules decide which lines count. One value that does not fit a type
    rules the type out.
    """
    text = lines.select("file_name", "line_number", F.regexp_replace("line", "\\r\\z", "").alias("text"))
    headers = text.where("line_number = 1").select(
        "file_name", F.col("text").alias("header"), F.split(F.lower("text"), "\t", -1).alias("names"))
    dataset = F.substring_index("file_name", ".csv", 1).alias("dataset")
    named = (headers.select("file_name", dataset, F.explode("names").alias("column_name")).distinct()
             .groupBy("dataset", "column_name").agg(F.count(F.lit(1)).alias("files")))

    fields = F.split("text", "\t", -1)
    kept = (text.where("line_number <> 1").join(headers, "file_name")
            .where((F.col("text") != "") & (F.col("text") != F.col("header")) & (F.size(fields) == F.size("names"))))
    value = F.col("value")
    counts = (kept.select(dataset, F.explode(F.arrays_zip(F.col("names"), fields.alias("fields"))).alias("f"))
              .select("dataset", F.col("f.names").alias("column_name"), F.col("f.fields").alias("value"))
              .where(value != "").groupBy("dataset", "column_name")
              .agg(F.count(F.lit(1)).alias("filled"), F.count(parse_integer(value)).alias("integers"),
                   F.count(parse_number(value)).alias("numbers"), F.count(parse_timestamp(value)).alias("timestamps")))
    totals = [F.coalesce(c, F.lit(0)).alias(c) for c in ("filled", "integers", "numbers", "timestamps")]
    report = named.join(counts, ["dataset", "column_name"], "left").select("dataset", "column_name", "files", *totals)
    fits = (F.when(F.col("filled") == 0, "string").when(F.col("integers") == F.col("filled"), "bigint")
            .when(F.col("numbers") == F.col("filled"), "double").when(F.col("timestamps") == F.col("filled"), "timestamp"))
    return report.withColumn("inferred_type", F.coalesce(fits, F.lit("string")))


# Reference SQL (DuckDB): columns of the exported files and the types that their values fit.
EXPORT_SCHEMA_REPORT_SQL = f"""
WITH l AS (SELECT file_name, split_part(file_name, '.csv', 1) AS dataset, line_number,
                  regexp_replace(line, '\\r$', '') AS t FROM export_lines),
h AS (SELECT file_name, dataset, t AS ht, string_split(lower(t), chr(9)) AS hf FROM l WHERE line_number = 1),
n AS (SELECT dataset, column_name, count(DISTINCT file_name) AS files
      FROM (SELECT file_name, dataset, unnest(hf) AS column_name FROM h) GROUP BY ALL),
v AS (SELECT l.dataset, unnest(hf) AS column_name, unnest(string_split(t, chr(9))) AS v
      FROM l JOIN h USING (file_name)
      WHERE line_number <> 1 AND t <> '' AND t <> ht AND len(string_split(t, chr(9))) = len(hf)),
c AS (SELECT dataset, column_name, count(*) AS filled,
             count(CASE WHEN regexp_full_match(trim(v, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(v, ' ') AS BIGINT) END) AS integers,
             count(CASE WHEN regexp_full_match(trim(v, ' '), '{NUMBER_PATTERN[1:-1]}') THEN TRY_CAST(trim(v, ' ') AS DOUBLE) END) AS numbers,
             count(CASE WHEN regexp_full_match(v, '{TIMESTAMP_PATTERN[1:-1]}') THEN TRY_CAST(v AS TIMESTAMP) END) AS timestamps
      FROM v WHERE v <> '' GROUP BY ALL)
SELECT dataset, column_name, files, coalesce(filled, 0) AS filled, coalesce(integers, 0) AS integers,
       coalesce(numbers, 0) AS numbers, coalesce(timestamps, 0) AS timestamps,
       CASE WHEN filled IS NULL THEN 'string' WHEN integers = filled THEN 'bigint' WHEN numbers = filled THEN 'double'
            WHEN timestamps = filled THEN 'timestamp' ELSE 'string' END AS inferred_type
FROM n LEFT JOIN c USING (dataset, column_name)
"""
