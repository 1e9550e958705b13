"""Years missing inside Tier 2 series, to be checked before the series load.

A series is all lines with one label and one scientific name, case and accents
aside, in whichever landed or incoming files they are.  Lines are reduced to
one row per series and year before a window looks for gaps, so its partitions
hold years, not lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import match_key, parse_int
from ..sources.landed import CSV_FIELDS_SQL
from ..sources.tables import Warehouse
from .tier2 import all_series_lines


def series_gaps(landed: DataFrame) -> DataFrame:
    """One row per series and unbroken run of absent years between its first and last year.

    Lines whose year does not parse play no part.
    """
    years = (all_series_lines(landed).withColumn("year", parse_int("year").cast("bigint")).where("year IS NOT NULL")
             .groupBy(match_key("label").alias("label_key"), match_key("scientific_name").alias("name_key"), "year")
             .agg(F.min("label").alias("label"), F.min("scientific_name").alias("scientific_name")))
    series = Window.partitionBy("label_key", "name_key")
    runs = years.select(F.min("label").over(series).alias("label"),
                        F.min("scientific_name").over(series).alias("scientific_name"),
                        (F.lag("year").over(series.orderBy("year")) + 1).alias("from_year"),
                        (F.col("year") - 1).alias("to_year")).where("from_year <= to_year")
    return runs.select("label", "scientific_name", F.col("from_year").cast("int"), F.col("to_year").cast("int"),
                       F.expr("to_year - from_year + 1").try_cast("int").alias("missing_years"))


def tier2_series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps in the years of all Tier 2 series, loaded or incoming."""
    wh = Warehouse(spark, data_dir)
    columns = ["file_name", "line_no", "line"]
    return series_gaps(wh.incoming_lines.select(*columns).union(wh.landed_lines.select(*columns)))


TIER2_SERIES_GAPS_SQL = f"""
WITH f AS (
  SELECT {CSV_FIELDS_SQL} AS w
  FROM (SELECT file_name, line_no, line FROM incoming_lines UNION ALL SELECT file_name, line_no, line FROM landed_lines)
  WHERE file_name LIKE 'tier2/%' AND line_no > 1),
l AS (
  SELECT coalesce(w[2], '') AS name, coalesce(w[-1], '') AS label,
         CASE WHEN regexp_full_match(trim(w[4]), '[+-]?[0-9]+') THEN TRY_CAST(trim(w[4]) AS INTEGER) END AS year
  FROM f),
s AS (
  SELECT min(label) AS label, min(name) AS scientific_name, list_sort(list(DISTINCT year)) AS years
  FROM l WHERE year IS NOT NULL GROUP BY strip_accents(lower(label)), strip_accents(lower(name))),
p AS (SELECT label, scientific_name, unnest(years[:-2]) AS before, unnest(years[2:]) AS after FROM s WHERE len(years) > 1)
SELECT label, scientific_name, before + 1 AS from_year, after - 1 AS to_year, after - before - 1 AS missing_years
FROM p WHERE after - before > 1
"""
