"""Species lookups built from the species dimension and its synonyms.

Each loader resolves codes or names through a lookup of the same shape: one
row per (species, synonym) pair with the synonym's value preferred, plus one
row carrying the canonical value for species that some synonym changes.  The
lookups differ in which value they key on and in what counts as a change, and
so give different answers; each is its own function.

All of them are joins between two dimensions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import match_key
from .joins import broadcast_checked


def _species_with_synonyms(species: DataFrame, synonyms: DataFrame) -> DataFrame:
    """Each species joined to each of its synonyms, or once with NULL synonym columns.

    Spark knows the sizes of both tables, so it decides whether to broadcast one.
    """
    s = species.select(
        F.col("id").alias("s_id"), F.col("st_code").alias("s_code"),
        F.col("scientific_name").alias("s_name"), F.col("english_name").alias("s_common"),
        F.col("isscaap").alias("s_isscaap"),
    )
    u = synonyms.where(F.col("stock_id").isNotNull()).select(
        F.col("id").alias("u_id"), F.col("stock_id").alias("u_stock"),
        F.col("syn_3code").alias("u_code"), F.col("syn_scientific_name").alias("u_name"),
        F.col("syn_common_name").alias("u_common"),
    )
    return s.join(u, s["s_id"] == u["u_stock"], "left")


def _differs(a: str, b: str):
    """``a`` is not NULL and differs from ``b`` ignoring case and accents; NULL ``b`` never differs."""
    return F.coalesce(F.col(a).isNotNull() & (match_key(a) != match_key(b)), F.lit(False))


def code_lookup(species: DataFrame, synonyms: DataFrame) -> DataFrame:
    """Code to (species, synonym), used to resolve the codes of capture lines.

    One row per species and synonym with the synonym code preferred; a species
    whose code some synonym changes keeps one more row with its own code.
    Columns: code, stock_id, stock_update_id.
    """
    j = _species_with_synonyms(species, synonyms)
    pairs = j.select(F.coalesce("u_code", "s_code").alias("code"), F.col("s_id").alias("stock_id"),
                     F.col("u_id").alias("stock_update_id"))
    changed = (j.where(_differs("u_code", "s_code")).select("s_id", "s_code").distinct()
               .select(F.col("s_code").alias("code"), F.col("s_id").alias("stock_id"),
                       F.lit(None).cast("bigint").alias("stock_update_id")))
    return pairs.unionByName(changed)


def name_lookup(species: DataFrame, synonyms: DataFrame) -> DataFrame:
    """Scientific name to (species, synonym, group), used by the results load.

    Synonym names are preferred; a species whose name some synonym changes
    keeps one more row with its canonical name.  Columns: name, stock_id,
    stock_update_id, isscaap.
    """
    j = _species_with_synonyms(species, synonyms)
    pairs = j.select(F.coalesce("u_name", "s_name").alias("name"), F.col("s_id").alias("stock_id"),
                     F.col("u_id").alias("stock_update_id"), F.col("s_isscaap").alias("isscaap"))
    changed = (j.where(_differs("u_name", "s_name")).select("s_id", "s_name", "s_isscaap").distinct()
               .select(F.col("s_name").alias("name"), F.col("s_id").alias("stock_id"),
                       F.lit(None).cast("bigint").alias("stock_update_id"),
                       F.col("s_isscaap").alias("isscaap")))
    return pairs.unionByName(changed)


def name_lookup_by_code_change(species: DataFrame, synonyms: DataFrame) -> DataFrame:
    """Scientific name to (species, synonym), used by the Tier 2 series loads.

    Like :func:`name_lookup` without the group, except that the canonical name
    is kept only for species whose *code* some synonym changes: a canonical
    name replaced by a synonym name with the code unchanged is not in it.
    """
    j = _species_with_synonyms(species, synonyms)
    pairs = j.select(F.coalesce("u_name", "s_name").alias("name"), F.col("s_id").alias("stock_id"),
                     F.col("u_id").alias("stock_update_id"))
    changed = (j.where(_differs("u_code", "s_code")).select("s_id", "s_name").distinct()
               .select(F.col("s_name").alias("name"), F.col("s_id").alias("stock_id"),
                       F.lit(None).cast("bigint").alias("stock_update_id")))
    return pairs.unionByName(changed)


def regrouped_name_lookup(species: DataFrame, synonyms: DataFrame, overrides: DataFrame) -> DataFrame:
    """:func:`name_lookup` with the species group replaced by group overrides.

    Each override row of a species gives its own rows (a repeated override
    repeats them); species without an override keep their own group.  Used by
    the current-status load, whose sources name groups that differ from the
    species list.
    """
    o = broadcast_checked(overrides.select(F.col("stock_id").alias("o_stock"), F.col("group_id").alias("o_group")))
    j = _species_with_synonyms(species, synonyms)
    j = j.join(o, j["s_id"] == o["o_stock"], "left").withColumn("grp", F.coalesce("o_group", "s_isscaap"))
    pairs = j.select(F.coalesce("u_name", "s_name").alias("name"), F.col("s_id").alias("stock_id"),
                     F.col("u_id").alias("stock_update_id"), F.col("grp").alias("isscaap"))
    changed = (j.where(_differs("u_name", "s_name")).select("s_id", "s_name", "grp").distinct()
               .select(F.col("s_name").alias("name"), F.col("s_id").alias("stock_id"),
                       F.lit(None).cast("bigint").alias("stock_update_id"), F.col("grp").alias("isscaap")))
    return pairs.unionByName(changed)


def alias_table(species: DataFrame, synonyms: DataFrame) -> DataFrame:
    """Every synonym and every canonical species entry as one distinct alias list.

    Synonyms without a species are kept with a NULL stock id and group.
    Columns: stock_id, stock_update_id, code, name, common_name, isscaap.
    """
    groups = broadcast_checked(species.select(F.col("id").alias("g_id"), F.col("isscaap").alias("g_isscaap")))
    syn = synonyms.join(groups, synonyms["stock_id"] == groups["g_id"], "left").select(
        F.col("stock_id"), F.col("id").alias("stock_update_id"), F.col("syn_3code").alias("code"),
        F.col("syn_scientific_name").alias("name"), F.col("syn_common_name").alias("common_name"),
        F.col("g_isscaap").alias("isscaap"))
    canon = species.select(
        F.col("id").alias("stock_id"), F.lit(None).cast("bigint").alias("stock_update_id"),
        F.col("st_code").alias("code"), F.col("scientific_name").alias("name"),
        F.col("english_name").alias("common_name"), F.col("isscaap"))
    return syn.unionByName(canon).distinct()


def species_view(species: DataFrame, synonyms: DataFrame) -> DataFrame:
    """Species names and codes with synonym values preferred, plus one row per changed code.

    Part one has a row per (species, synonym), or the species alone; part two
    a row per distinct (species, synonym code, synonym common name), compared
    ignoring case and accents, for synonym codes that differ from the
    canonical code, carrying the canonical scientific name.
    """
    j = _species_with_synonyms(species, synonyms)
    part1 = j.select(
        F.col("s_id").alias("species_id"), F.col("u_id").alias("species_update_id"),
        F.coalesce("u_name", "s_name").alias("species_name"),
        F.coalesce("u_common", "s_common").alias("common_name"),
        F.coalesce("u_code", "s_code").alias("alphacode"))
    part2 = (j.where(_differs("u_code", "s_code"))
             .groupBy("s_id", match_key("u_code").alias("k_code"), match_key("u_common").alias("k_common"))
             .agg(F.min("s_name").alias("species_name"), F.min("u_common").alias("common_name"),
                  F.min("u_code").alias("alphacode"))
             .select(F.col("s_id").alias("species_id"), F.lit(None).cast("bigint").alias("species_update_id"),
                     "species_name", "common_name", "alphacode"))
    return part1.unionByName(part2)


def changed_synonyms(species: DataFrame, synonyms: DataFrame) -> DataFrame:
    """Synonyms whose code or scientific name differs from their species' canonical value.

    Differences ignore case and accents; a NULL value never counts as different.
    """
    j = _species_with_synonyms(species, synonyms).where(F.col("u_id").isNotNull())
    code_changed = F.coalesce(match_key("u_code") != match_key("s_code"), F.lit(False))
    name_changed = F.coalesce(match_key("u_name") != match_key("s_name"), F.lit(False))
    return (j.select(
        F.col("s_id").alias("stock_id"), F.col("u_id").alias("stock_update_id"),
        F.col("s_code").alias("st_code"), F.col("u_code").alias("syn_3code"),
        F.col("s_name").alias("scientific_name"), F.col("u_name").alias("syn_scientific_name"),
        code_changed.alias("code_changed"), name_changed.alias("name_changed"))
        .where(F.col("code_changed") | F.col("name_changed")))
