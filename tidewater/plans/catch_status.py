"""Yearly catch of each area by the status of the stocks it comes from.

The capture fact is summed per area, species and year before it meets the
assessments, so neither a busy area nor a common species crowds one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.status import LETTERS, SCALE, weight_units
from ..operators.joins import broadcast_checked
from ..sources.tables import Warehouse
from .status import CURRENT_ASSESSMENT_ROWS_SQL, SHARE_NAMES, _units_sql, counted_rows, current_rows


def status_parts(assessments: DataFrame) -> DataFrame:
    """Per assessed area and species, the mean weights of its current assessments that have a status."""
    rows = counted_rows(current_rows(assessments)).where("area_id IS NOT NULL AND status IS NOT NULL")
    return rows.groupBy("area_id", "stock_id").agg(
        *[(F.avg(weight_units("status", letter)) / SCALE).alias(f"part_{low}") for low, letter in LETTERS.items()])


def catch_by_status(facts: DataFrame, assessments: DataFrame, areas: DataFrame) -> DataFrame:
    """Catch per area code and year: in total, by status, and of stocks without an assessment.

    A stock of mixed status adds to several amounts.  Null quantities count as 0,
    and null species as not assessed.
    """
    catches = (facts.where("year IS NOT NULL").groupBy("area_id", "stock_id", "year")
               .agg(F.coalesce(F.sum("biomass"), F.lit(0.0)).alias("catch")))
    named = catches.join(broadcast_checked(areas.select(F.col("id").alias("area_id"), F.col("ar_code").alias("area_code"))),
                         "area_id")
    rows = named.join(status_parts(assessments), ["area_id", "stock_id"], "left")
    amounts = [F.sum(F.coalesce(F.col("catch") * F.col(f"part_{low}"), F.lit(0.0))).alias(name)
               for low, name in SHARE_NAMES.items()]
    unassessed = F.sum(F.when(F.col("part_u").isNull(), F.col("catch")).otherwise(0.0)).alias("unassessed")
    return rows.groupBy("area_code", "year").agg(*amounts, unassessed, F.sum("catch").alias("catch"))


def catch_by_stock_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each area's yearly catch from underfished, fully fished, overfished and unassessed stocks."""
    wh = Warehouse(spark, data_dir)
    return catch_by_status(wh.capture_facts, wh.assessments, wh.fishing_areas)


CATCH_BY_STOCK_STATUS_SQL = f"""
WITH p AS (
  SELECT area_id, stock_id, avg({_units_sql('U')}) / 10000 AS u, avg({_units_sql('F')}) / 10000 AS f,
         avg({_units_sql('O')}) / 10000 AS o
  FROM ({CURRENT_ASSESSMENT_ROWS_SQL})
  WHERE area_id IS NOT NULL AND stock_id IS NOT NULL AND status IS NOT NULL AND stock_id <> 8140
  GROUP BY area_id, stock_id)
SELECT a.ar_code AS area_code, c.year, coalesce(sum(c.biomass * p.u), 0) AS underfished,
       coalesce(sum(c.biomass * p.f), 0) AS fullyfished, coalesce(sum(c.biomass * p.o), 0) AS overfished,
       coalesce(sum(c.biomass) FILTER (p.u IS NULL), 0) AS unassessed, coalesce(sum(c.biomass), 0) AS catch
FROM capture_facts c JOIN fishing_areas a ON a.id = c.area_id
LEFT JOIN p ON p.area_id = c.area_id AND p.stock_id = c.stock_id
WHERE c.year IS NOT NULL GROUP BY a.ar_code, c.year
"""
