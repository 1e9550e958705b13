"""Merges Tier 2 series files into one table of catch, effort and index, as input to stock assessments.

Files of different kinds measure different things for the same series, and a year can be
delivered again.  Each measure comes from the newest line that has a number for it.
Lines are reduced to one row per series and year before anything else happens to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import match_key, parse_int, parse_number
from ..sources.landed import CSV_FIELDS_SQL
from .tier2 import SERIES_AREA_CODE, all_series_lines

# Place of each measure among a line's fields, by kind of file.
MEASURES = {"catch": {"catch": 5, "effort": 5, "index": 5, "ideff": 5}, "effort": {"effort": 6, "ideff": 6},
            "index_value": {"index": 6, "ideff": 7}}
LINE_COLUMNS = ["file_name", "line_no", "line", "landed_at"]
NEWEST = ["incoming", "landed_at", "file_name", "line_no"]


def measured_lines(landed: DataFrame, incoming: DataFrame) -> DataFrame:
    """Series lines with a readable year, the numbers that their kind of file has, and what tells newer from older."""
    lines = (landed.select(*LINE_COLUMNS, F.lit(0).alias("incoming"))
             .unionByName(incoming.select(*LINE_COLUMNS, F.lit(1).alias("incoming"))))
    kind = F.regexp_extract("file_name", f"/Area{SERIES_AREA_CODE}_([a-z]+)_[^/]*$", 1)
    split = all_series_lines(lines, more=["catch", "f6", "f7"], keep=["landed_at", "incoming"])
    fields = {5: "catch", 6: "f6", 7: "f7"}

    def measured(name: str):
        value = F.lit(None).cast("string")
        for of_kind, place in MEASURES[name].items():
            value = F.when(kind == of_kind, F.col(fields[place])).otherwise(value)
        return parse_number(value).alias(name)

    return split.select(*NEWEST, "label", "scientific_name", match_key("label").alias("label_key"),
                        match_key("scientific_name").alias("name_key"), parse_int("year").alias("year"),
                        *map(measured, MEASURES)).where("year IS NOT NULL")


def merged_series(lines: DataFrame) -> DataFrame:
    """One row per series and year, each measure from its newest line; a series shows its smallest spelling."""
    def newest(name: str):
        return F.max(F.when(F.col(name).isNotNull(), F.struct(*NEWEST, name)))[name].alias(name)

    years = lines.groupBy("label_key", "name_key", "year").agg(
        F.min("label").alias("label"), F.min("scientific_name").alias("scientific_name"), *map(newest, MEASURES))
    series = Window.partitionBy("label_key", "name_key")
    return years.select(F.min("label").over(series).alias("label"),
                        F.min("scientific_name").over(series).alias("scientific_name"), "year", *MEASURES)


def disagreeing_catches(lines: DataFrame) -> DataFrame:
    """Series and years whose lines give different catches."""
    return (lines.groupBy("label_key", "name_key", "year")
            .agg(F.min("label").alias("label"), F.min("scientific_name").alias("scientific_name"),
                 F.min("catch").alias("least"), F.max("catch").alias("most"))
            .where("least < most").drop("label_key", "name_key"))


MERGE_SERIES_FILES_SQL = f"""
WITH f AS (
  SELECT *, {CSV_FIELDS_SQL} AS w, regexp_extract(file_name, '/Area31_([a-z]+)_[^/]*$', 1) AS kind
  FROM (SELECT 1 AS incoming, file_name, line_no, line, landed_at FROM incoming_lines
        UNION ALL SELECT 0, file_name, line_no, line, landed_at FROM landed_lines)
  WHERE file_name LIKE 'tier2/%' AND line_no > 1),
t AS (
  SELECT incoming, landed_at, file_name, line_no, w[2] AS name, w[-1] AS label,
         CASE WHEN regexp_full_match(trim(w[4]), '[+-]?[0-9]+') THEN TRY_CAST(trim(w[4]) AS INTEGER) END AS year,
         CASE WHEN kind IN ('catch', 'effort', 'index', 'ideff') THEN trim(w[5]) END AS c,
         CASE WHEN kind IN ('effort', 'ideff') THEN trim(w[6]) END AS e,
         CASE kind WHEN 'index' THEN trim(w[6]) WHEN 'ideff' THEN trim(w[7]) END AS i
  FROM f),
n AS (
  SELECT * REPLACE (
    CASE WHEN regexp_full_match(c, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST(c AS DOUBLE) END AS c,
    CASE WHEN regexp_full_match(e, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST(e AS DOUBLE) END AS e,
    CASE WHEN regexp_full_match(i, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST(i AS DOUBLE) END AS i),
    strip_accents(lower(label)) AS kl, strip_accents(lower(name)) AS kn,
    row(incoming, landed_at, file_name, line_no) AS newness
  FROM t WHERE year IS NOT NULL),
s AS (SELECT kl, kn, min(label) AS label, min(name) AS scientific_name FROM n GROUP BY kl, kn)
SELECT s.label, s.scientific_name, n.year, arg_max(c, newness) FILTER (c IS NOT NULL) AS catch,
       arg_max(e, newness) FILTER (e IS NOT NULL) AS effort, arg_max(i, newness) FILTER (i IS NOT NULL) AS index_value
FROM n JOIN s USING (kl, kn) GROUP BY ALL
"""
