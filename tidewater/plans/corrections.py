"""Corrections of stored tables: reviewed assessments and renamed species.

Both reduce the changes to one row per key first, by a rule that leaves no doubt which
change counts.  So rows never multiply, and applying the same changes again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import match_key, parse_int
from ..operators.joins import broadcast_checked
from ..sources.landed import SPECIES_FIELDS, data_lines, lines_of_kind, split_csv
from .dimensions import SPECIES_REFERENCE

REVIEWED = ["bbmsy", "ffmsy", "status"]


def latest_reviews(reviews: DataFrame) -> DataFrame:
    """The newest review of each area and stock: of the latest year, then with the highest id."""
    newest = F.max_by(F.struct("review_id", "review_year", *REVIEWED), F.struct("review_year", "review_id"))
    return (reviews.where("area_id IS NOT NULL AND stock_id IS NOT NULL AND review_year IS NOT NULL")
            .groupBy("area_id", "stock_id").agg(newest.alias("_review")))


def reviewed_assessments(assessments: DataFrame, reviews: DataFrame) -> DataFrame:
    """All assessments, the current ones corrected by the newest review that isn't older than they are.

    A measure or status that the review lacks stays as it was.  ``review_id`` names the
    review that counted.
    """
    joined = assessments.join(broadcast_checked(latest_reviews(reviews)), ["area_id", "stock_id"], "left")
    applies = F.expr("assessment_set = 'current' AND _review.review_year >= current_year")
    changed = {name: F.when(applies, F.coalesce(f"_review.{name}", name)).otherwise(F.col(name)) for name in REVIEWED}
    changed["current_year"] = F.when(applies, F.col("_review.review_year")).otherwise(F.col("current_year"))
    return joined.select(*(changed.get(c, F.col(c)).alias(c) for c in assessments.columns),
                         F.when(applies, F.col("_review.review_id")).alias("review_id"))


def reviews_without_assessment(assessments: DataFrame, reviews: DataFrame) -> DataFrame:
    """Reviews whose area and stock have no current assessment."""
    current = assessments.where("assessment_set = 'current'").select("area_id", "stock_id").distinct()
    return reviews.join(broadcast_checked(current), ["area_id", "stock_id"], "left_anti")


def shared_codes(species: DataFrame) -> DataFrame:
    """Species codes that several species have, case and accents aside."""
    return (species.where("st_code IS NOT NULL").groupBy(match_key("st_code").alias("code_key"))
            .agg(F.sort_array(F.collect_list("id")).alias("species_ids")).where("size(species_ids) > 1"))


def listed_species(landed: DataFrame) -> DataFrame:
    """The first line of each code in the landed species lists; a value that says nothing is NULL."""
    lines = split_csv(data_lines(lines_of_kind(landed, "species")), SPECIES_FIELDS)
    told = {name: F.when(~F.col(field).isin("", "NA"), F.col(field))
            for name, field in (("scientific_name", "f4"), ("english_name", "f5"), ("family", "f12"))}
    first = F.min_by(F.struct(parse_int("f1").alias("isscaap"), *(value.alias(name) for name, value in told.items())),
                     F.struct("file_name", "line_no"))
    return lines.where("f3 != ''").groupBy(match_key("f3").alias("_key")).agg(first.alias("_new"))


def renamed_species(species: DataFrame, landed: DataFrame, reference_id: int = SPECIES_REFERENCE) -> DataFrame:
    """All species with the names, family and group that the landed species lists give their codes.

    ``old_name`` is the scientific name before, where it changed.  Codes that several species
    share change none.
    """
    listed = listed_species(landed).join(shared_codes(species), F.col("_key") == F.col("code_key"), "left_anti")
    joined = species.withColumn("_key", match_key("st_code")).join(broadcast_checked(listed), "_key", "left")
    found = F.col("_new").isNotNull()
    changed = {name: F.coalesce(f"_new.{name}", name)
               for name in ("scientific_name", "english_name", "family", "isscaap")}
    changed["reference_id"] = F.when(found, F.lit(reference_id).cast("bigint")).otherwise(F.col("reference_id"))
    return joined.select(*(changed.get(c, F.col(c)).alias(c) for c in species.columns),
                         F.when(changed["scientific_name"] != F.col("scientific_name"),
                                F.col("scientific_name")).alias("old_name"))


def replaced_names(species: DataFrame, reference_id: int = SPECIES_REFERENCE) -> DataFrame:
    """A synonym for each scientific name that :func:`renamed_species` replaced, so that it is still found."""
    return species.where("old_name IS NOT NULL").select(
        F.col("scientific_name").alias("list_scientific_name"), F.col("st_code").alias("list_3a_code"),
        F.col("id").alias("stock_id"), F.lit(reference_id).alias("reference_id"),
        F.current_timestamp().alias("date_update"), F.col("english_name").alias("list_common_name"),
        F.col("old_name").alias("syn_scientific_name"))


# Reference SQL (DuckDB) --------------------------------------------------------

APPLY_STOCK_REVIEWS_SQL = """
WITH a AS (SELECT row_number() OVER () AS n, * FROM assessments),
r AS (SELECT a.n, v.* FROM a JOIN stock_reviews v ON v.area_id = a.area_id AND v.stock_id = a.stock_id
      AND v.review_year >= a.current_year WHERE a.assessment_set = 'current'
      QUALIFY row_number() OVER (PARTITION BY a.n ORDER BY v.review_year DESC, v.review_id DESC) = 1)
SELECT a.* EXCLUDE (n) REPLACE (coalesce(r.review_year, a.current_year) AS current_year,
  coalesce(r.bbmsy, a.bbmsy) AS bbmsy, coalesce(r.ffmsy, a.ffmsy) AS ffmsy, coalesce(r.status, a.status) AS status),
  r.review_id
FROM a LEFT JOIN r ON r.n = a.n
"""
