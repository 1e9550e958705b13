"""Loads of assessment result files and current-status sources, with their audits.

Result files name the species group by its long name; current-status
sources carry the area and the group's short name in the source file name.
Both resolve species by scientific name *within* the group, with commas and
full stops removed and case and accents ignored, so a name in the wrong
group stays unmatched and is reported.

Scale: landed lines are split with Spark's CSV parser in the JVM and meet
only broadcast dimensions (areas, groups, status codes, name lookups), so
the lines are never shuffled; audits are anti-joins on the same keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import (base_name, match_key, pad_area_code, parse_int, parse_number, source_area,
                              source_group, strip_name_punctuation)
from ..operators.joins import broadcast_checked
from ..operators.lookups import name_lookup, regrouped_name_lookup
from ..sources.landed import (CSV_FIELDS_SQL, RESULT_FIELDS, STATUS_FIELDS, data_lines, lines_of_kind,
                              split_csv)
from ..sources.tables import Warehouse

CURRENT_STATUS_REFERENCE = 453
ASSESSMENT_COLUMNS = ["area_id", "location_id", "stock_id", "stock_update_id", "current_year", "reference_id",
                      "stock_group", "bbmsy", "ffmsy", "result_flag", "status", "tier", "uncertainty"]


def name_key(c):
    """Join key for scientific names: punctuation-stripped, case and accents ignored."""
    return match_key(strip_name_punctuation(c))


def _resolve_in_group(lines: DataFrame, lookup: DataFrame) -> DataFrame:
    """Lines joined to every lookup row with the same name key and group; unmatched lines kept."""
    lk = broadcast_checked(lookup.select(name_key("name").alias("_k_name"), F.col("isscaap").alias("_grp"),
                                         "stock_id", "stock_update_id", F.col("isscaap").alias("stock_group")))
    keyed = lines.withColumn("_k_name", name_key("scientific_name"))
    return keyed.join(lk, ["_k_name", "_grp"], "left")


def unmatched_in_group(lines: DataFrame, lookup: DataFrame) -> DataFrame:
    """Lines whose species has no row in ``lookup`` within their group."""
    lk = broadcast_checked(lookup.select(name_key("name").alias("_k_name"), F.col("isscaap").alias("_grp"))
                           .distinct())
    keyed = lines.withColumn("_k_name", name_key("scientific_name"))
    return keyed.join(lk, ["_k_name", "_grp"], "left_anti")


def _area_ids(areas: DataFrame) -> DataFrame:
    return broadcast_checked(areas.select(F.col("ar_code").alias("_area_code"), F.col("id").alias("area_id")))


# Assessment result files -------------------------------------------------------

def result_lines(landed: DataFrame, groups: DataFrame) -> DataFrame:
    """Data lines of result files with the group id of their long group name."""
    lines = split_csv(data_lines(lines_of_kind(landed, "results")), RESULT_FIELDS)
    g = broadcast_checked(groups.select(match_key("grp_name").alias("_k_grp"), F.col("id").alias("_grp")))
    return lines.withColumn("_k_grp", match_key("group_name")).join(g, "_k_grp", "left")


def resolve_results(lines: DataFrame, areas: DataFrame, lookup: DataFrame) -> DataFrame:
    """Result lines as assessment-history rows, one per matching lookup row."""
    out = _resolve_in_group(lines.withColumn("_area_code", pad_area_code("area_code")), lookup)
    out = out.join(_area_ids(areas), "_area_code", "left")
    return out.select(
        "file_name", "line_no", "area_id", F.lit(None).cast("bigint").alias("location_id"),
        "stock_id", "stock_update_id",
        parse_int("year").alias("current_year"),
        parse_int("reference_id").cast("bigint").alias("reference_id"),
        "stock_group",
        parse_number("bbmsy").alias("bbmsy"), parse_number("ffmsy").alias("ffmsy"),
        F.lit("current").alias("result_flag"), F.col("status"),
        parse_int("tier").alias("tier"), parse_number("uncertainty").alias("uncertainty"),
    )


def load_assessment_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result-file lines resolved to assessment-history rows (area, group by long name, species)."""
    wh = Warehouse(spark, data_dir)
    lines = result_lines(wh.landed_lines, wh.species_groups)
    return resolve_results(lines, wh.fishing_areas, name_lookup(wh.species, wh.species_synonyms))


def unmatched_result_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every result-file line whose species finds no match within its group."""
    wh = Warehouse(spark, data_dir)
    lines = result_lines(wh.landed_lines, wh.species_groups)
    out = unmatched_in_group(lines, name_lookup(wh.species, wh.species_synonyms))
    return out.select("file_name", "line_no", "scientific_name", "group_name")


# Current-status sources --------------------------------------------------------

def status_sources(landed: DataFrame) -> DataFrame:
    """One row per current-status file: source name, area and group parsed from it, data lines."""
    files = lines_of_kind(landed, "status").groupBy("file_name").agg(
        F.count_if(F.col("line_no") > 1).alias("data_lines"))
    src = files.withColumn("source", base_name("file_name"))
    area = source_area("source")
    group = source_group("source")
    return src.select(
        "file_name", "source", pad_area_code(area).alias("area_code"),
        F.coalesce(group, F.lit("")).alias("group_name"),
        (area.isNull() | (F.coalesce(group, F.lit("")) == "")).alias("skipped"),
        "data_lines")


def status_lines(landed: DataFrame, groups: DataFrame, include_skipped: bool = False) -> DataFrame:
    """Data lines of current-status files with their source's area code, group name and group id."""
    lines = split_csv(data_lines(lines_of_kind(landed, "status")), STATUS_FIELDS)
    src = base_name("file_name")
    area = source_area(src)
    group = F.coalesce(source_group(src), F.lit(""))
    lines = lines.withColumn("_area_code", pad_area_code(area)).withColumn("group_name", group)
    if not include_skipped:
        lines = lines.where(area.isNotNull() & (group != ""))
    g = broadcast_checked(groups.select(match_key("srt_name").alias("_k_grp"), F.col("id").alias("_grp")))
    return lines.withColumn("_k_grp", match_key("group_name")).join(g, "_k_grp", "left")


def resolve_status(lines: DataFrame, areas: DataFrame, lookup: DataFrame, codes: DataFrame,
                   reference_id: int = CURRENT_STATUS_REFERENCE, tier: int = 2) -> DataFrame:
    """Current-status lines as current assessment rows: labels recoded, measures routed."""
    out = _resolve_in_group(lines, lookup).join(_area_ids(areas), "_area_code", "left")
    c = broadcast_checked(codes.select(match_key("status_label").alias("_k_label"),
                                       F.col("status_code").alias("_code"))
                          .groupBy("_k_label").agg(F.min("_code").alias("_code")))
    out = out.withColumn("_k_label", match_key("status_label")).join(c, "_k_label", "left")
    variable = F.lower(F.col("variable"))
    mean = parse_number("mean")
    return out.select(
        "file_name", "line_no", "area_id", F.lit(None).cast("bigint").alias("location_id"),
        "stock_id", "stock_update_id", parse_int("year").alias("current_year"),
        F.lit(reference_id).cast("bigint").alias("reference_id"), "stock_group",
        F.when(F.contains(variable, F.lit("bmsy")), mean).alias("bbmsy"),
        F.when(F.contains(variable, F.lit("fmsy")), mean).alias("ffmsy"),
        F.lit("current").alias("result_flag"),
        F.coalesce(F.col("_code"), F.col("status_label")).alias("status"),
        F.lit(tier).cast("int").alias("tier"),
        parse_number("sd").alias("uncertainty"),
    )


def current_status_rows(wh: Warehouse) -> DataFrame:
    lines = status_lines(wh.landed_lines, wh.species_groups)
    lookup = regrouped_name_lookup(wh.species, wh.species_synonyms, wh.group_overrides)
    return resolve_status(lines, wh.fishing_areas, lookup, wh.status_codes)


def load_current_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of all current-status sources, replacing the current assessment set."""
    return current_status_rows(Warehouse(spark, data_dir))


def status_source_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventory of current-status sources with the area and group parsed from each name."""
    return status_sources(Warehouse(spark, data_dir).landed_lines)


def unmatched_status_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current-status lines whose species finds no match within the source's group."""
    wh = Warehouse(spark, data_dir)
    lines = status_lines(wh.landed_lines, wh.species_groups)
    lookup = regrouped_name_lookup(wh.species, wh.species_synonyms, wh.group_overrides)
    return unmatched_in_group(lines, lookup).select("file_name", "line_no", "scientific_name", "group_name")


def status_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status labels of current-status files that the status code map does not recode."""
    wh = Warehouse(spark, data_dir)
    lines = split_csv(data_lines(lines_of_kind(wh.landed_lines, "status")), STATUS_FIELDS)
    per_label = lines.groupBy(F.col("status_label").alias("label")).agg(F.count(F.lit(1)).alias("rows"))
    known = broadcast_checked(wh.status_codes.select(match_key("status_label").alias("_k")).distinct())
    return per_label.join(known, match_key(per_label["label"]) == known["_k"], "left_anti")


# Reference SQL (DuckDB) --------------------------------------------------------

def _f(i: int) -> str:
    return f"coalesce(w[{i}], '')"


_NUM = "CASE WHEN regexp_full_match(trim({0}), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST(trim({0}) AS DOUBLE) END"
_INT = "CASE WHEN regexp_full_match(trim({0}), '[+-]?[0-9]+') THEN TRY_CAST(trim({0}) AS INTEGER) END"
_KEY = "strip_accents(lower(replace(replace({0}, ',', ''), '.', '')))"

NAME_LOOKUP_SQL = """
SELECT coalesce(u.syn_scientific_name, s.scientific_name) AS name, s.id AS stock_id, u.id AS stock_update_id,
       s.isscaap
FROM species s LEFT JOIN species_synonyms u ON u.stock_id = s.id
UNION ALL
SELECT s.scientific_name, s.id, CAST(NULL AS BIGINT), s.isscaap FROM species s
WHERE EXISTS (SELECT 1 FROM species_synonyms u WHERE u.stock_id = s.id AND u.syn_scientific_name IS NOT NULL
              AND strip_accents(lower(u.syn_scientific_name)) <> strip_accents(lower(s.scientific_name)))
"""

REGROUPED_NAME_LOOKUP_SQL = """
WITH so AS (SELECT s.*, coalesce(o.group_id, s.isscaap) AS grp FROM species s
            LEFT JOIN group_overrides o ON o.stock_id = s.id)
SELECT coalesce(u.syn_scientific_name, so.scientific_name) AS name, so.id AS stock_id, u.id AS stock_update_id,
       so.grp AS isscaap
FROM so LEFT JOIN species_synonyms u ON u.stock_id = so.id
UNION ALL
SELECT DISTINCT so.scientific_name, so.id, CAST(NULL AS BIGINT), so.grp FROM so
WHERE EXISTS (SELECT 1 FROM species_synonyms u WHERE u.stock_id = so.id AND u.syn_scientific_name IS NOT NULL
              AND strip_accents(lower(u.syn_scientific_name)) <> strip_accents(lower(so.scientific_name)))
"""

_RESULT_LINES = f"""
SELECT file_name, line_no, {_f(1)} AS area_code, {_f(2)} AS tier, {_f(3)} AS group_name,
       {_f(4)} AS scientific_name, {_f(5)} AS status, {_f(6)} AS ffmsy, {_f(7)} AS bbmsy,
       {_f(8)} AS uncertainty, {_f(9)} AS year, {_f(10)} AS reference_id
FROM (SELECT file_name, line_no, {CSV_FIELDS_SQL} AS w FROM landed_lines
      WHERE file_name LIKE 'results/%' AND line_no > 1)
"""

_RESULTS_KEYED = f"""
SELECT l.*, g.id AS grp FROM ({_RESULT_LINES}) l
LEFT JOIN species_groups g ON strip_accents(lower(g.grp_name)) = strip_accents(lower(l.group_name))
"""

LOAD_ASSESSMENT_RESULTS_SQL = f"""
WITH l AS ({_RESULTS_KEYED}), lk AS ({NAME_LOOKUP_SQL})
SELECT l.file_name, l.line_no, a.id AS area_id, CAST(NULL AS BIGINT) AS location_id, lk.stock_id,
       lk.stock_update_id, {_INT.format('l.year')} AS current_year,
       CAST({_INT.format('l.reference_id')} AS BIGINT) AS reference_id, lk.isscaap AS stock_group,
       {_NUM.format('l.bbmsy')} AS bbmsy, {_NUM.format('l.ffmsy')} AS ffmsy, 'current' AS result_flag,
       l.status, {_INT.format('l.tier')} AS tier, {_NUM.format('l.uncertainty')} AS uncertainty
FROM l LEFT JOIN lk ON {_KEY.format('lk.name')} = {_KEY.format('l.scientific_name')} AND lk.isscaap = l.grp
LEFT JOIN fishing_areas a
  ON a.ar_code = CASE WHEN length(l.area_code) = 1 THEN '0' || l.area_code ELSE l.area_code END
"""

UNMATCHED_RESULT_ROWS_SQL = f"""
WITH l AS ({_RESULTS_KEYED}), lk AS ({NAME_LOOKUP_SQL})
SELECT file_name, line_no, scientific_name, group_name FROM l
WHERE NOT EXISTS (SELECT 1 FROM lk WHERE {_KEY.format('lk.name')} = {_KEY.format('l.scientific_name')}
                  AND lk.isscaap = l.grp)
"""

_SOURCE = "regexp_replace(regexp_extract(file_name, '([^/]*)$', 1), '\\.csv$', '')"

STATUS_SOURCE_NAMES_SQL = f"""
WITH f AS (SELECT file_name, count(*) FILTER (WHERE line_no > 1) AS data_lines FROM landed_lines
           WHERE file_name LIKE 'status/%' GROUP BY file_name),
p AS (SELECT file_name, data_lines, {_SOURCE} AS source FROM f),
q AS (SELECT *, nullif(regexp_extract(source, '^[0-9]+[^0-9]+([0-9]+)', 1), '') AS area,
             regexp_extract(source, '^[0-9]+[^0-9]+[0-9]+([^0-9]*)', 1) AS grp FROM p)
SELECT file_name, source, CASE WHEN length(area) = 1 THEN '0' || area ELSE area END AS area_code,
       coalesce(grp, '') AS group_name, area IS NULL OR coalesce(grp, '') = '' AS skipped, data_lines
FROM q
"""

_STATUS_LINES = f"""
WITH l AS (
  SELECT file_name, line_no, {_f(2)} AS scientific_name, {_f(3)} AS variable, {_f(4)} AS year,
         {_f(5)} AS mean, {_f(6)} AS sd, {_f(9)} AS status_label, {_SOURCE} AS source
  FROM (SELECT file_name, line_no, {CSV_FIELDS_SQL} AS w FROM landed_lines
        WHERE file_name LIKE 'status/%' AND line_no > 1)),
q AS (SELECT *, nullif(regexp_extract(source, '^[0-9]+[^0-9]+([0-9]+)', 1), '') AS area,
             regexp_extract(source, '^[0-9]+[^0-9]+[0-9]+([^0-9]*)', 1) AS group_name FROM l)
SELECT q.*, CASE WHEN length(area) = 1 THEN '0' || area ELSE area END AS area_code, g.id AS grp
FROM q LEFT JOIN species_groups g ON strip_accents(lower(g.srt_name)) = strip_accents(lower(q.group_name))
WHERE area IS NOT NULL AND group_name <> ''
"""

LOAD_CURRENT_STATUS_SQL = f"""
WITH l AS ({_STATUS_LINES}), lk AS ({REGROUPED_NAME_LOOKUP_SQL})
SELECT l.file_name, l.line_no, a.id AS area_id, CAST(NULL AS BIGINT) AS location_id, lk.stock_id,
       lk.stock_update_id, {_INT.format('l.year')} AS current_year, CAST(453 AS BIGINT) AS reference_id,
       lk.isscaap AS stock_group,
       CASE WHEN contains(lower(l.variable), 'bmsy') THEN {_NUM.format('l.mean')} END AS bbmsy,
       CASE WHEN contains(lower(l.variable), 'fmsy') THEN {_NUM.format('l.mean')} END AS ffmsy,
       'current' AS result_flag,
       coalesce((SELECT min(c.status_code) FROM status_codes c
                 WHERE strip_accents(lower(c.status_label)) = strip_accents(lower(l.status_label))),
                l.status_label) AS status,
       2 AS tier, {_NUM.format('l.sd')} AS uncertainty
FROM l LEFT JOIN lk ON {_KEY.format('lk.name')} = {_KEY.format('l.scientific_name')} AND lk.isscaap = l.grp
LEFT JOIN fishing_areas a ON a.ar_code = l.area_code
"""

UNMATCHED_STATUS_NAMES_SQL = f"""
WITH l AS ({_STATUS_LINES}), lk AS ({REGROUPED_NAME_LOOKUP_SQL})
SELECT file_name, line_no, scientific_name, group_name FROM l
WHERE NOT EXISTS (SELECT 1 FROM lk WHERE {_KEY.format('lk.name')} = {_KEY.format('l.scientific_name')}
                  AND lk.isscaap = l.grp)
"""

STATUS_LABEL_AUDIT_SQL = f"""
SELECT label, count(*) AS rows FROM (
  SELECT coalesce(w[9], '') AS label FROM (SELECT {CSV_FIELDS_SQL} AS w FROM landed_lines
                                           WHERE file_name LIKE 'status/%' AND line_no > 1)) l
WHERE NOT EXISTS (SELECT 1 FROM status_codes c
                  WHERE strip_accents(lower(c.status_label)) = strip_accents(lower(l.label)))
GROUP BY label
"""
