"""Approximate profiles of the capture fact, the full status refresh, and status imputation.

The approximate profiles use mergeable sketches, so each task summarises its
rows and only sketches are shuffled: distinct species per (area, year) from
an HLL sketch, catch quantiles per area from Spark's percentile sketch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import Warehouse
from . import assessments as asm
from . import status as st
from . import tier1 as t1

# HLL sketch size (2^14 buckets): about 0.8% relative standard error, and
# exact counting while a group holds only a few hundred distinct values.
HLL_LG_K = 14
# Rank accuracy of the percentile sketch: rank error at most 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def species_per_area_year(facts: DataFrame) -> DataFrame:
    """Approximate distinct species and exact row count per (area, year)."""
    return facts.groupBy("area_id", "year").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("stock_id", HLL_LG_K)).cast("bigint").alias("species"),
        F.count(F.lit(1)).alias("rows"))


def catch_quantiles(facts: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of positive catches per area."""
    positive = facts.where(F.col("biomass") > 0)
    q = F.percentile_approx("biomass", [0.5, 0.9], QUANTILE_ACCURACY)
    return (positive.groupBy("area_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("area_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def refreshed_current_set(wh: Warehouse) -> DataFrame:
    """The current assessment set rebuilt from current-status sources, then Tier 1 reports."""
    status_rows = asm.current_status_rows(wh).drop("file_name", "line_no")
    tier1_rows = t1.tier1_assessments(t1.flatten_report(wh.landed_lines), wh.landed_lines, wh.locations,
                                      wh.species, wh.species_synonyms)
    current = status_rows.unionByName(tier1_rows, allowMissingColumns=True)
    return current.withColumn("assessment_set", F.lit("current"))


def refresh_status(wh: Warehouse, tier1_adj=None, tier2_adj=None, exclude=st.DEFAULT_EXCLUDE) -> DataFrame:
    history = st.history_rows(wh.assessments)
    rows = history.unionByName(refreshed_current_set(wh), allowMissingColumns=True)
    return st.summary_all_areas(st.counted_rows(st.current_rows(rows), exclude), wh.fishing_areas,
                                tier1_adj, tier2_adj)


# Jobs over a warehouse folder -------------------------------------------------

def approx_species_per_area_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct species caught per area and year."""
    return species_per_area_year(Warehouse(spark, data_dir).capture_facts)


def approx_catch_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of positive catch quantities per area."""
    return catch_quantiles(Warehouse(spark, data_dir).capture_facts)


def refresh_status_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current status percentages per area after reloading current results and Tier 1 reports."""
    return refresh_status(Warehouse(spark, data_dir))
