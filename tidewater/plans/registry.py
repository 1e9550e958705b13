"""Importing assessment time series from a manifest of registered sources.

A manifest row registers one source file by name with its area, method,
rating, year, tier, reference and flag.  Every data line of a registered
source is stamped with those values; measures are routed to bbmsy or ffmsy
by the line's variable.  Of several registrations of a source the latest counts.
Re-importing a source replaces its earlier rows and no others:
stored rows lie in one folder per source, and a write replaces the folders of its sources.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import base_name, pad_area_code, parse_int, parse_number
from ..operators.joins import broadcast_checked
from ..operators.lookups import regrouped_name_lookup
from ..sources.landed import STATUS_FIELDS, data_lines, lines_of_kind, split_csv
from ..sources.tables import Warehouse
from .assessments import ASSESSMENT_COLUMNS, LOAD_CURRENT_STATUS_SQL, current_status_rows, resolve_status, status_lines

MANIFEST_COLUMNS = ["area_code", "source", "method", "rating", "year", "tier", "reference_id", "result_flag"]


def latest_registrations(manifest: DataFrame) -> DataFrame:
    """The registration of each source that counts: the one with the highest id."""
    values = F.struct(*[c for c in MANIFEST_COLUMNS if c != "source"])
    return manifest.groupBy("source").agg(F.max_by(values, "registration_id").alias("r")).select("source", "r.*")


def import_sources(manifest: DataFrame, landed: DataFrame, areas: DataFrame) -> DataFrame:
    """Data lines of registered sources, stamped with the manifest's values.

    ``series_year`` keeps the year written on the line; ``current_year`` is
    the manifest's year for the source.
    """
    reg = broadcast_checked(latest_registrations(manifest).withColumn("_area_code", pad_area_code("area_code")))
    registered = (data_lines(lines_of_kind(landed, "status")).withColumn("source", base_name("file_name"))
                  .join(reg.select("source"), "source", "left_semi"))
    lines = (split_csv(registered, STATUS_FIELDS, keep=("file_name", "line_no", "source"))
             .withColumnRenamed("year", "line_year"))
    a = broadcast_checked(areas.select(F.col("ar_code").alias("_area_code"), F.col("id").alias("area_id")))
    rows = lines.join(reg, "source", "inner").join(a, "_area_code", "left")
    variable = F.lower("variable")
    mean = parse_number("mean")
    return rows.select(
        "source", "file_name", "line_no", "area_id", "stock", "scientific_name", "variable",
        F.when(F.contains(variable, F.lit("bmsy")), mean).alias("bbmsy"),
        F.when(F.contains(variable, F.lit("fmsy")), mean).alias("ffmsy"),
        parse_number("sd").alias("uncertainty"), F.col("status_label").alias("status"),
        parse_int("line_year").alias("series_year"),
        F.col("year").cast("int").alias("current_year"), F.col("tier").cast("int").alias("tier"),
        F.col("reference_id").cast("bigint").alias("reference_id"), "result_flag", "method", "rating")


def write_imported(rows: DataFrame, path: str) -> None:
    """Write imported rows, replacing the rows of every source present in ``rows``."""
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("source").parquet(path))


def first_import(wh: Warehouse) -> DataFrame:
    """Current assessments of all status sources, with the name of their ``source``."""
    return current_status_rows(wh).withColumn("source", base_name("file_name"))


def registered_import(wh: Warehouse) -> DataFrame:
    """Current assessments of the registered sources, with the area, year, tier, reference and flag registered."""
    reg = broadcast_checked(latest_registrations(wh.registered_sources).select(
        "source", pad_area_code("area_code").alias("_area"), F.struct(
            F.col("year").cast("int").alias("current_year"), F.col("tier").cast("int").alias("tier"),
            F.col("reference_id").cast("bigint").alias("reference_id"), "result_flag").alias("_set")))
    lines = status_lines(wh.landed_lines, wh.species_groups).join(
        reg.select("source"), base_name("file_name") == F.col("source"), "left_semi")
    lookup = regrouped_name_lookup(wh.species, wh.species_synonyms, wh.group_overrides)
    rows = resolve_status(lines, wh.fishing_areas, lookup, wh.status_codes).withColumn("source", base_name("file_name"))
    areas = wh.fishing_areas.select(F.col("ar_code").alias("_area"), F.col("id").alias("_area_id"))
    stamped = rows.join(reg, "source").join(areas, "_area", "left")
    values = {"area_id": F.col("_area_id")} | {
        name: F.col(f"_set.{name}") for name in ("current_year", "tier", "reference_id", "result_flag")}
    return stamped.select(*(values.get(c, F.col(c)).alias(c) for c in rows.columns))


def sources_without_file(manifest: DataFrame, landed: DataFrame) -> DataFrame:
    """Registered sources of which no file has landed yet."""
    files = lines_of_kind(landed, "status").select(base_name("file_name").alias("source")).distinct()
    return manifest.select("source").distinct().join(files, "source", "left_anti")


def reimport_sources(wh: Warehouse, folder: str) -> DataFrame:
    """Store the current assessments of all sources, import the registered ones again, and read the result."""
    first = first_import(wh)
    write_imported(first, folder)
    write_imported(registered_import(wh), folder)
    return wh.spark.read.schema(first.schema).parquet(folder).select("file_name", "line_no", *ASSESSMENT_COLUMNS)


def import_registered_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines of all registered sources that have landed, with what the register says of them."""
    wh = Warehouse(spark, data_dir)
    return import_sources(wh.registered_sources, wh.landed_lines, wh.fishing_areas)


# Reference SQL (DuckDB) --------------------------------------------------------

REIMPORT_REGISTERED_SOURCES_SQL = f"""
WITH r AS (SELECT *, CASE WHEN length(area_code) = 1 THEN '0' || area_code ELSE area_code END AS padded
           FROM registered_sources QUALIFY row_number() OVER (PARTITION BY source ORDER BY registration_id DESC) = 1)
SELECT s.* REPLACE (CASE WHEN r.source IS NULL THEN s.area_id ELSE a.id END AS area_id,
  CASE WHEN r.source IS NULL THEN s.current_year ELSE r.year END AS current_year,
  CASE WHEN r.source IS NULL THEN s.tier ELSE r.tier END AS tier,
  CASE WHEN r.source IS NULL THEN s.reference_id ELSE r.reference_id END AS reference_id,
  CASE WHEN r.source IS NULL THEN s.result_flag ELSE r.result_flag END AS result_flag)
FROM ({LOAD_CURRENT_STATUS_SQL}) s
LEFT JOIN r ON r.source = regexp_replace(regexp_extract(s.file_name, '([^/]*)$', 1), '\\.csv$', '')
LEFT JOIN fishing_areas a ON a.ar_code = r.padded
"""
