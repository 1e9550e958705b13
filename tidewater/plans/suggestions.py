"""Suggests known species for scientific names that the loads leave unmatched.

A suggestion is a known name that at most two typing errors away begins the unmatched
one, so remarks after a name do not count.  Names are not compared all with all: of three
equal pieces of a known name, two errors leave one whole, at most two places from where it
was.  Names meet under such a piece, and only those that do are compared letter by letter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import match_key, strip_name_punctuation
from ..operators.lookups import alias_table, name_lookup, regrouped_name_lookup
from ..sources.tables import Warehouse
from . import assessments, tier1, tier2

MOST_ERRORS = 2
PIECES = MOST_ERRORS + 1
LONGEST_PIECE = 4
SHORTEST_NAME = 5


def plain_name(name: str) -> Column:
    """A name without case, accents, commas, full stops and outer spaces."""
    return F.trim(match_key(strip_name_punctuation(name)))


def unmatched_names(wh: Warehouse) -> DataFrame:
    """Distinct scientific names without a species in Tier 1 reports, Tier 2 series, status sources or result files."""
    names = name_lookup(wh.species, wh.species_synonyms)
    regrouped = regrouped_name_lookup(wh.species, wh.species_synonyms, wh.group_overrides)
    found = [
        tier1.unknown_names(tier1.flatten_report(wh.landed_lines), wh.species, wh.species_synonyms)
        .select(F.col("scientific").alias("scientific_name")),
        tier2.unknown_names(wh.landed_lines, wh.species, wh.species_synonyms),
        assessments.unmatched_in_group(assessments.status_lines(wh.landed_lines, wh.species_groups), regrouped),
        assessments.unmatched_in_group(assessments.result_lines(wh.landed_lines, wh.species_groups), names)]
    rows = found[0]
    for more in found[1:]:
        rows = rows.unionByName(more.select("scientific_name"))
    return rows.where("scientific_name IS NOT NULL").distinct()


def _piece(name: str, size: Column, place: int, start: Column) -> Column:
    return F.struct(size.alias("size"), F.lit(place).alias("place"), F.substring(F.col(name), start, size).alias("text"))


def suggest_names(unmatched: DataFrame, aliases: DataFrame) -> DataFrame:
    """Per unmatched ``scientific_name``, each species with the nearest, then longest, known name; or one row without.

    Two errors are the most, and known names shorter than five letters are left out.
    """
    known = (aliases.where("stock_id IS NOT NULL AND name IS NOT NULL")
             .select("stock_id", "name", plain_name("name").alias("k")).where(F.char_length("k") >= SHORTEST_NAME).groupBy("k", "stock_id").agg(F.min("name").alias("name")))
    size = F.least(F.lit(LONGEST_PIECE), F.floor(F.char_length("k") / PIECES)).cast("int")
    texts = known.select("k").distinct()
    known_pieces = texts.select("k", F.explode(F.array(
        *(_piece("k", size, i, i * size + 1) for i in range(PIECES)))).alias("piece"))
    found = unmatched.select("scientific_name", plain_name("scientific_name").alias("u"))
    starts = [(n, i, i * n + shift) for n in range(1, LONGEST_PIECE + 1) for i in range(PIECES)
              for shift in range(-MOST_ERRORS, MOST_ERRORS + 1) if i * n + shift >= 0]
    pieces = found.select("u").distinct().select("u", F.explode(F.array_distinct(F.array(
        *(_piece("u", F.lit(n), i, F.lit(start + 1)) for n, i, start in starts)))).alias("piece"))
    met = pieces.join(known_pieces, "piece").select("u", "k").distinct()
    beginnings = [F.levenshtein("k", F.substring(F.col("u"), F.lit(1), F.char_length("k") + more), MOST_ERRORS)
                  for more in range(-MOST_ERRORS, MOST_ERRORS + 1)]
    near = (met.withColumn("distance", F.array_min(F.filter(F.array(*beginnings), lambda d: d >= 0)))
            .where("distance IS NOT NULL"))
    rank = F.struct("distance", -F.char_length("k"))
    best = near.groupBy("u").agg(F.min(rank).alias("best"))
    winners = near.join(best, "u").where(rank == F.col("best")).join(known, "k")
    named = winners.groupBy("u", "stock_id").agg(F.min("name").alias("suggested_name"), F.min("distance").alias("distance"))
    return found.join(named, "u", "left").select("scientific_name", "stock_id", "suggested_name", "distance")


def suggest_species_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The species that each unmatched scientific name most likely means."""
    wh = Warehouse(spark, data_dir)
    return suggest_names(unmatched_names(wh), alias_table(wh.species, wh.species_synonyms))
