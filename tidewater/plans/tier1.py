"""Tier 1 sectioned reports: flattening, location registration and the two Tier 1 loads.

A Tier 1 report lists, per species group section (``ISSCAAP <group>``) and
species label (``Common (Scientific)`` or a bare name), one line per
location.  Flattening carries the section group and the label down to every
location line.  The flat rows then feed the current assessment set (tier 1,
species matched on scientific *or* common name) and the assessment history
by location (joined to locations by place and common name).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import label_common_name, label_scientific_name, location_code, match_key, parse_int, section_group
from ..operators.fill import fill_down
from ..operators.ids import assign_ids, next_id
from ..operators.joins import broadcast_checked
from ..operators.lookups import alias_table
from ..sources.landed import TIER1_FIELDS, CSV_FIELDS_SQL, data_lines, lines_of_kind, split_csv, split_plain
from ..sources.tables import Warehouse

TIER1_AREA_ID = 305
LOCATION_AREA_CODE = "31"
LOCATION_REFERENCE = 454

FLAT_COLUMNS = ["file_name", "line_no", "isscaap", "common", "scientific", "location", "location_id", "status",
                "assessed", "reference_group_id", "year"]


def flatten_report(landed: DataFrame) -> DataFrame:
    """One row per non-header line of Tier 1 reports, with group and species label carried down."""
    lines = split_plain(data_lines(lines_of_kind(landed, "tier1")), TIER1_FIELDS)
    is_header = F.col("label").startswith("ISSCAAP")
    marked = lines.select(
        "*", is_header.alias("_header"),
        F.when(is_header, section_group("label")).alias("_group"),
        F.when(~is_header & (F.col("label") != ""), F.col("label")).alias("_species"))
    filled = fill_down(marked, "file_name", "line_no", {"isscaap": "_group", "species_label": "_species"})
    return filled.where(~F.col("_header")).select(
        "file_name", "line_no", "isscaap",
        label_common_name("species_label").alias("common"),
        label_scientific_name("species_label").alias("scientific"),
        "location",
        parse_int("location_id", "bigint").alias("location_id"),
        "status",
        parse_int("assessed").alias("assessed"),
        parse_int("reference_group_id").alias("reference_group_id"),
        parse_int("year").alias("year"))


def reference_ids(landed: DataFrame) -> DataFrame:
    """First fields of the data lines of landed reference files, as numbers."""
    refs = split_csv(data_lines(lines_of_kind(landed, "references")), ["id"])
    return refs.select(F.trim("id").try_cast("bigint").alias("reference_group_id")).where(
        F.col("reference_group_id").isNotNull()).distinct()


def alias_keys(aliases: DataFrame) -> DataFrame:
    """Alias rows keyed by their name and, when different, by their common name.

    This turns the match on name *or* common name into one equi-join: a
    literal ``OR`` in a join condition would be planned as a nested loop.
    """
    keys = F.array_distinct(F.filter(F.array(match_key("name"), match_key("common_name")), lambda k: k.isNotNull()))
    return aliases.select("*", F.explode(keys).alias("_k_sci"))


def tier1_assessments(flat: DataFrame, landed: DataFrame, locations: DataFrame, species: DataFrame,
                      synonyms: DataFrame, area_id: int = TIER1_AREA_ID) -> DataFrame:
    """Flat Tier 1 rows as distinct tier-1 current assessments."""
    refs = broadcast_checked(reference_ids(landed))
    locs = broadcast_checked(locations.select("location_id").distinct())
    kept = flat.join(refs, "reference_group_id", "left_semi").join(locs, "location_id", "left_semi")
    aliases = broadcast_checked(alias_keys(alias_table(species, synonyms)).select(
        "_k_sci", "stock_id", "stock_update_id", F.col("isscaap").alias("stock_group")))
    matched = kept.withColumn("_k_sci", match_key("scientific")).join(aliases, "_k_sci", "left")
    return matched.select(
        F.lit(area_id).cast("bigint").alias("area_id"), "location_id", "stock_id", "stock_update_id",
        F.col("year").alias("current_year"), F.col("reference_group_id").cast("bigint").alias("reference_id"),
        "stock_group", "status", F.lit(1).alias("tier")).distinct()


def unknown_names(flat: DataFrame, species: DataFrame, synonyms: DataFrame) -> DataFrame:
    aliases = alias_keys(alias_table(species, synonyms).where(F.col("stock_id").isNotNull()))
    keys = broadcast_checked(aliases.select("_k_sci").distinct())
    unknown = flat.withColumn("_k_sci", match_key("scientific")).join(keys, "_k_sci", "left_anti")
    return unknown.groupBy("scientific").agg(F.count(F.lit(1)).alias("rows"))


def new_named_locations(flat: DataFrame, locations: DataFrame, area_id: int = TIER1_AREA_ID,
                        area_code: str = LOCATION_AREA_CODE) -> DataFrame:
    """Locations for (common name, place) pairs not yet known, with generated codes and new ids."""
    known = broadcast_checked(locations.select(match_key("english_name").alias("_k_en"),
                                               match_key("location_name").alias("_k_loc"))
                              .where(F.col("_k_en").isNotNull() & F.col("_k_loc").isNotNull()).distinct())
    pairs = flat.select("common", "location", match_key("common").alias("_k_en"),
                        match_key("location").alias("_k_loc"))
    unknown = pairs.join(known, ["_k_en", "_k_loc"], "left_anti")
    first = unknown.groupBy("_k_en", "_k_loc").agg(F.min("common").alias("english_name"),
                                                    F.min("location").alias("location_name"))
    with_ids = assign_ids(first, "location_id", next_id(locations, "location_id"), ["_k_en", "_k_loc"])
    return with_ids.select(
        "location_id", "location_name",
        location_code(area_code, "english_name", "location_name").alias("location_code"),
        "english_name", F.lit(area_id).cast("bigint").alias("area_id"))


def location_status(flat: DataFrame, locations: DataFrame, areas: DataFrame, species: DataFrame,
                    synonyms: DataFrame, area_code: str = LOCATION_AREA_CODE,
                    reference_id: int = LOCATION_REFERENCE) -> DataFrame:
    """Tier 1 rows joined to locations by (place, common name) as assessment-history rows."""
    locs = broadcast_checked(locations.select("location_id", match_key("location_name").alias("_k_loc"),
                                              match_key("english_name").alias("_k_en")))
    rows = flat.drop("location_id").withColumn("_k_loc", match_key("location")).withColumn("_k_en", match_key("common"))
    rows = rows.join(locs, ["_k_loc", "_k_en"], "inner")
    names = (species.select(F.col("scientific_name").alias("name"), F.col("id").alias("stock_id"),
                            F.lit(None).cast("bigint").alias("stock_update_id"))
             .unionByName(synonyms.select(F.col("syn_scientific_name").alias("name"), "stock_id",
                                          F.col("id").alias("stock_update_id")))
             .distinct().select(match_key("name").alias("_k_sci"), "stock_id", "stock_update_id"))
    rows = rows.withColumn("_k_sci", match_key("scientific")).join(broadcast_checked(names), "_k_sci", "left")
    area = broadcast_checked(areas.select(F.col("ar_code").alias("_ac"), F.col("id").alias("area_id")))
    rows = rows.withColumn("_ac", F.lit(area_code)).join(area, "_ac", "left")
    return rows.select(
        "area_id", "location_id", "stock_id", "stock_update_id", F.col("year").alias("current_year"), "status",
        F.lit(reference_id).cast("bigint").alias("reference_id"), F.lit(None).cast("int").alias("tier"),
        F.lit(None).cast("int").alias("stock_group"), F.lit(None).cast("string").alias("result_flag"))


# Jobs over a warehouse folder -------------------------------------------------

def flatten_tier1_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sectioned Tier 1 reports flattened to one row per location line."""
    return flatten_report(Warehouse(spark, data_dir).landed_lines)


def load_tier1_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat Tier 1 rows to append to the current assessment set as tier 1."""
    wh = Warehouse(spark, data_dir)
    return tier1_assessments(flatten_report(wh.landed_lines), wh.landed_lines, wh.locations, wh.species,
                             wh.species_synonyms)


def unknown_tier1_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tier 1 scientific names matching no species by scientific or common name."""
    wh = Warehouse(spark, data_dir)
    return unknown_names(flatten_report(wh.landed_lines), wh.species, wh.species_synonyms)


def register_named_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """New locations for Tier 1 (common name, place) pairs not yet known."""
    wh = Warehouse(spark, data_dir)
    return new_named_locations(flatten_report(wh.landed_lines), wh.locations)


def load_location_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tier 1 status by location for the assessment history, new locations registered first."""
    wh = Warehouse(spark, data_dir)
    flat = flatten_report(wh.landed_lines)
    locations = wh.locations.unionByName(new_named_locations(flat, wh.locations))
    return location_status(flat, locations, wh.fishing_areas, wh.species, wh.species_synonyms)


# Reference SQL (DuckDB) --------------------------------------------------------

FLATTEN_TIER1_REPORT_SQL = """
WITH l AS (
  SELECT file_name, line_no, string_split(line, ',') AS p FROM landed_lines
  WHERE file_name LIKE 'tier1/%' AND line_no > 1),
f AS (
  SELECT file_name, line_no, coalesce(p[1], '') AS label, coalesce(p[2], '') AS location,
         coalesce(p[3], '') AS location_id, coalesce(p[4], '') AS status, coalesce(p[5], '') AS assessed,
         coalesce(p[6], '') AS reference_group_id,
         CASE WHEN len(p) >= 7 THEN array_to_string(p[7:], ',') ELSE '' END AS year
  FROM l),
m AS (
  SELECT *, starts_with(label, 'ISSCAAP') AS hdr,
         CASE WHEN starts_with(label, 'ISSCAAP') THEN regexp_extract(label, '[0-9:]+', 0) END AS grp,
         CASE WHEN NOT starts_with(label, 'ISSCAAP') AND label <> '' THEN label END AS sp
  FROM f),
c AS (
  SELECT *, last_value(grp IGNORE NULLS) OVER w AS isscaap, last_value(sp IGNORE NULLS) OVER w AS lab
  FROM m WINDOW w AS (PARTITION BY file_name ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT file_name, line_no, isscaap,
  CASE WHEN contains(lab, '(') THEN regexp_extract(lab, '^(.*)\\(', 1) ELSE lab END AS common,
  CASE WHEN contains(CASE WHEN contains(lab, '(') THEN regexp_extract(lab, '^[^(]*\\((.*)$', 1) ELSE lab END, ')')
       THEN regexp_extract(CASE WHEN contains(lab, '(') THEN regexp_extract(lab, '^[^(]*\\((.*)$', 1) ELSE lab END,
                           '^(.*)\\)', 1)
       ELSE CASE WHEN contains(lab, '(') THEN regexp_extract(lab, '^[^(]*\\((.*)$', 1) ELSE lab END END AS scientific,
  location,
  CAST(CASE WHEN regexp_full_match(trim(location_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(location_id) AS INTEGER) END
       AS BIGINT) AS location_id,
  status,
  CASE WHEN regexp_full_match(trim(assessed), '[+-]?[0-9]+') THEN TRY_CAST(trim(assessed) AS INTEGER) END AS assessed,
  CASE WHEN regexp_full_match(trim(reference_group_id), '[+-]?[0-9]+')
       THEN TRY_CAST(trim(reference_group_id) AS INTEGER) END AS reference_group_id,
  CASE WHEN regexp_full_match(trim(year), '[+-]?[0-9]+') THEN TRY_CAST(trim(year) AS INTEGER) END AS year
FROM c WHERE NOT hdr
"""

_ALIAS = """
SELECT DISTINCT * FROM (
  SELECT u.stock_id, u.id AS stock_update_id, u.syn_3code AS code, u.syn_scientific_name AS name,
         u.syn_common_name AS common_name, s.isscaap
  FROM species_synonyms u LEFT JOIN species s ON s.id = u.stock_id
  UNION ALL
  SELECT id, CAST(NULL AS BIGINT), st_code, scientific_name, english_name, isscaap FROM species)
"""

LOAD_TIER1_ASSESSMENTS_SQL = f"""
WITH f AS ({FLATTEN_TIER1_REPORT_SQL}), a AS ({_ALIAS}),
r AS (SELECT DISTINCT TRY_CAST(trim(coalesce(w[1], '')) AS BIGINT) AS id
      FROM (SELECT {CSV_FIELDS_SQL} AS w FROM landed_lines WHERE file_name LIKE 'references/%' AND line_no > 1)),
k AS (SELECT * FROM f WHERE reference_group_id IN (SELECT id FROM r WHERE id IS NOT NULL)
      AND location_id IN (SELECT location_id FROM locations))
SELECT DISTINCT CAST(305 AS BIGINT) AS area_id, k.location_id, a.stock_id, a.stock_update_id,
       k.year AS current_year, CAST(k.reference_group_id AS BIGINT) AS reference_id, a.isscaap AS stock_group,
       k.status, 1 AS tier
FROM k LEFT JOIN a ON strip_accents(lower(a.name)) = strip_accents(lower(k.scientific))
                   OR strip_accents(lower(a.common_name)) = strip_accents(lower(k.scientific))
"""

UNKNOWN_TIER1_NAMES_SQL = f"""
WITH f AS ({FLATTEN_TIER1_REPORT_SQL}), a AS (SELECT * FROM ({_ALIAS}) WHERE stock_id IS NOT NULL)
SELECT scientific, count(*) AS rows FROM f
WHERE NOT EXISTS (SELECT 1 FROM a WHERE strip_accents(lower(a.name)) = strip_accents(lower(f.scientific))
                  OR strip_accents(lower(a.common_name)) = strip_accents(lower(f.scientific)))
GROUP BY scientific
"""

REGISTER_NAMED_LOCATIONS_SQL = f"""
WITH f AS ({FLATTEN_TIER1_REPORT_SQL}),
u AS (SELECT strip_accents(lower(common)) AS ke, strip_accents(lower(location)) AS kl,
             min(common) AS english_name, min(location) AS location_name FROM f
      WHERE NOT EXISTS (SELECT 1 FROM locations l
                        WHERE strip_accents(lower(l.english_name)) = strip_accents(lower(f.common))
                          AND strip_accents(lower(l.location_name)) = strip_accents(lower(f.location)))
      GROUP BY 1, 2)
SELECT (SELECT max(location_id) FROM locations) + row_number() OVER (ORDER BY ke NULLS FIRST, kl NULLS FIRST) AS location_id,
       location_name, 'Area31_' || replace(english_name, ' ', '_') || '_' || replace(location_name, ' ', '_')
         AS location_code, english_name, CAST(305 AS BIGINT) AS area_id
FROM u
"""
