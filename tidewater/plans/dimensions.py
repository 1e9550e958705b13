"""Dimension maintenance from landed files: areas, species, provenance records.

New areas and species are inserted only when their code is not present yet
(ignoring case and accents) and the first line with a code wins, so loading
the same file twice adds nothing.  New ids continue after the largest
stored id.  A provenance record is superseded by a copy with a new id,
citation and URL, the old one being marked ``superseded``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import match_key, parse_int
from ..operators.ids import assign_ids, next_id
from ..operators.joins import broadcast_checked
from ..sources.landed import (AREA_FIELDS, CSV_FIELDS_SQL, REFERENCE_FIELDS, SPECIES_FIELDS, data_lines,
                              kind_of, lines_of_kind, split_csv)
from ..sources.tables import Warehouse

AREA_REFERENCE = 445
SPECIES_REFERENCE = 556


def first_new_per_code(rows: DataFrame, existing_codes: DataFrame, code: str, fields: list[str]) -> DataFrame:
    """The first row (by file and line) of each code not among ``existing_codes``.

    Codes compare ignoring case and accents.  The first row per code is
    found with a ``min`` over (file, line, fields), which combines map-side,
    so a code repeated on many lines costs no more than any other.
    """
    known = broadcast_checked(existing_codes.select(match_key(code).alias("_k")).distinct())
    keyed = rows.withColumn("_k", match_key(code)).join(known, "_k", "left_anti")
    first = keyed.groupBy("_k").agg(F.min(F.struct("file_name", "line_no", *fields)).alias("_r"))
    return first.select("_r.*")


def new_areas(landed: DataFrame, areas: DataFrame, reference_id: int = AREA_REFERENCE) -> DataFrame:
    lines = split_csv(data_lines(lines_of_kind(landed, "areas")), AREA_FIELDS)
    rows = lines.select("file_name", "line_no", F.col("f1").alias("ar_code"), F.col("f2").alias("ar_name"),
                        F.col("f14").alias("ar_group"), F.col("f20").alias("region"))
    first = first_new_per_code(rows, areas.select(F.col("ar_code")), "ar_code",
                               ["ar_code", "ar_name", "ar_group", "region"])
    with_ids = assign_ids(first, "id", next_id(areas), ["file_name", "line_no"])
    return with_ids.select("id", "ar_code", "ar_name", "ar_group", "region",
                           F.lit(reference_id).cast("bigint").alias("reference_id"))


def new_species(landed: DataFrame, species: DataFrame, reference_id: int = SPECIES_REFERENCE) -> DataFrame:
    lines = split_csv(data_lines(lines_of_kind(landed, "species")), SPECIES_FIELDS)
    rows = lines.select("file_name", "line_no", F.col("f1").alias("grp"), F.col("f3").alias("st_code"),
                        F.col("f4").alias("scientific_name"), F.col("f5").alias("english_name"),
                        F.col("f12").alias("family"))
    first = first_new_per_code(rows, species.select("st_code"), "st_code",
                               ["grp", "st_code", "scientific_name", "english_name", "family"])
    with_ids = assign_ids(first, "id", next_id(species), ["file_name", "line_no"])
    return with_ids.select("id", "st_code", "scientific_name", "english_name",
                           parse_int("grp").alias("isscaap"), "family",
                           F.lit(reference_id).cast("bigint").alias("reference_id"))


def reference_records(landed: DataFrame) -> DataFrame:
    """Provenance records from landed reference files, with their file position."""
    lines = split_csv(data_lines(lines_of_kind(landed, "references")), REFERENCE_FIELDS)
    return lines.withColumn("id", F.trim("id").try_cast("bigint"))


def supersede(records: DataFrame, old_id: int, citation: str, url: str) -> DataFrame:
    """Records with ``old_id`` marked superseded, plus its new version with a new id."""
    cols = ["id", "citation", "publication_doi", "contact", "data_doi_url", "status"]
    old = records.where(F.col("id") == old_id)
    first_old = old.groupBy().agg(F.min(F.struct("file_name", "line_no", "publication_doi", "contact",
                                                 "status")).alias("_r")).where(F.col("_r").isNotNull())
    new_id = next_id(records) + 1
    copy = first_old.select(F.lit(new_id).cast("bigint").alias("id"), F.lit(citation).alias("citation"),
                            F.col("_r.publication_doi"), F.col("_r.contact"), F.lit(url).alias("data_doi_url"),
                            F.col("_r.status"))
    marked = records.withColumn("status", F.when(F.col("id") == old_id, F.lit("superseded"))
                                .otherwise(F.col("status"))).select(*cols)
    return marked.unionByName(copy)


def file_inventory(landed: DataFrame) -> DataFrame:
    """One row per landed file: kind, header line, line counts and latest arrival."""
    return landed.groupBy("file_name").agg(
        F.max(F.when(F.col("line_no") == 1, F.col("line"))).alias("header"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if((F.col("line_no") > 1) & (F.col("line") != "")).alias("data_lines"),
        F.max("landed_at").alias("landed_at"),
    ).select("file_name", kind_of("file_name").alias("kind"), "header", "lines", "data_lines", "landed_at")


# Jobs over a warehouse folder -------------------------------------------------

def load_area_file(spark: SparkSession, data_dir: str, reference_id: int = AREA_REFERENCE) -> DataFrame:
    """New fishing areas from the landed areas file, codes already present skipped."""
    wh = Warehouse(spark, data_dir)
    return new_areas(wh.landed_lines, wh.fishing_areas, reference_id)


def load_species_file(spark: SparkSession, data_dir: str, reference_id: int = SPECIES_REFERENCE) -> DataFrame:
    """New species from the landed species list, codes already present skipped."""
    wh = Warehouse(spark, data_dir)
    return new_species(wh.landed_lines, wh.species, reference_id)


def supersede_reference(spark: SparkSession, data_dir: str, old_id: int = 446,
                        citation: str = "Revised stock review", url: str = "https://data.example/revised") -> DataFrame:
    """The provenance table with one record superseded by a new version."""
    return supersede(reference_records(Warehouse(spark, data_dir).landed_lines), old_id, citation, url)


def landed_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventory of landed small files by kind, for routing and arrival checks."""
    return file_inventory(Warehouse(spark, data_dir).landed_lines)


# Reference SQL (DuckDB) --------------------------------------------------------

LANDED_FILE_INVENTORY_SQL = """
SELECT file_name, split_part(file_name, '/', 1) AS kind, max(CASE WHEN line_no = 1 THEN line END) AS header,
       count(*) AS lines, count(*) FILTER (WHERE line_no > 1 AND line <> '') AS data_lines,
       max(landed_at) AS landed_at
FROM landed_lines GROUP BY file_name
"""

SUPERSEDE_REFERENCE_SQL = f"""
WITH r AS (SELECT file_name, line_no, TRY_CAST(trim(coalesce(w[1], '')) AS BIGINT) AS id,
                  coalesce(w[2], '') AS citation, coalesce(w[3], '') AS publication_doi,
                  coalesce(w[4], '') AS contact, coalesce(w[5], '') AS data_doi_url, coalesce(w[6], '') AS status
           FROM (SELECT file_name, line_no, {CSV_FIELDS_SQL} AS w FROM landed_lines
                 WHERE file_name LIKE 'references/%' AND line_no > 1)),
o AS (SELECT * FROM r WHERE id = 446 ORDER BY file_name, line_no LIMIT 1)
SELECT id, citation, publication_doi, contact, data_doi_url,
       CASE WHEN id = 446 THEN 'superseded' ELSE status END AS status FROM r
UNION ALL
SELECT (SELECT max(id) FROM r) + 1, 'Revised stock review', publication_doi, contact,
       'https://data.example/revised', status FROM o
"""

_FIRST_NEW = """
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY strip_accents(lower({code})) ORDER BY file_name, line_no) AS rn
  FROM ({rows}) x
  WHERE strip_accents(lower({code})) NOT IN (SELECT strip_accents(lower({code})) FROM {table}
                                              WHERE {code} IS NOT NULL)) WHERE rn = 1
"""

LOAD_AREA_FILE_SQL = f"""
WITH l AS (SELECT file_name, line_no, coalesce(w[1], '') AS ar_code, coalesce(w[2], '') AS ar_name,
                  coalesce(w[14], '') AS ar_group, coalesce(w[20], '') AS region
           FROM (SELECT file_name, line_no, {CSV_FIELDS_SQL} AS w FROM landed_lines
                 WHERE file_name LIKE 'areas/%' AND line_no > 1)),
f AS ({_FIRST_NEW.format(code='ar_code', rows='SELECT * FROM l', table='fishing_areas')})
SELECT (SELECT max(id) FROM fishing_areas) + row_number() OVER (ORDER BY file_name, line_no) AS id,
       ar_code, ar_name, ar_group, region, CAST(445 AS BIGINT) AS reference_id FROM f
"""

LOAD_SPECIES_FILE_SQL = f"""
WITH l AS (SELECT file_name, line_no, coalesce(w[1], '') AS grp, coalesce(w[3], '') AS st_code,
                  coalesce(w[4], '') AS scientific_name, coalesce(w[5], '') AS english_name,
                  coalesce(w[12], '') AS family
           FROM (SELECT file_name, line_no, {CSV_FIELDS_SQL} AS w FROM landed_lines
                 WHERE file_name LIKE 'species/%' AND line_no > 1)),
f AS ({_FIRST_NEW.format(code='st_code', rows='SELECT * FROM l', table='species')})
SELECT (SELECT max(id) FROM species) + row_number() OVER (ORDER BY file_name, line_no) AS id,
       st_code, scientific_name, english_name,
       CASE WHEN regexp_full_match(trim(grp), '[+-]?[0-9]+') THEN TRY_CAST(trim(grp) AS INTEGER) END AS isscaap,
       family, CAST(556 AS BIGINT) AS reference_id FROM f
"""
