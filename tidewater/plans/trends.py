"""How the status of stocks developed: shares per area and year.

A stock keeps its latest status until it is assessed again.  The assessments are reduced
to one row per stock and assessed year, each of which stands for the years up to the
next one.  What is spread over years is therefore as small as the lists of stocks and years.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.status import LETTERS, SCALE, weight_units
from ..sources.tables import Warehouse
from .status import SHARE_NAMES, STATUS_WEIGHTS_SQL, counted_rows


def stock_trends(assessments: DataFrame, areas: DataFrame) -> DataFrame:
    """Stocks and their status shares for each area code and year, from the area's first assessment on."""
    codes = areas.select(F.col("id").alias("area_id"), F.col("ar_code").alias("area_code"))
    units = [weight_units("status", letter).alias(low) for low, letter in LETTERS.items()]
    rows = (counted_rows(assessments).join(codes, "area_id")
            .select("area_code", "stock_id", F.col("current_year").alias("year"), *units)
            .where("year IS NOT NULL AND u + f + o > 0"))
    stocks = rows.groupBy("area_code", "stock_id", "year").agg(*(F.avg(low).alias(low) for low in LETTERS))
    following = F.lead("year").over(Window.partitionBy("area_code", "stock_id").orderBy("year"))
    years = stocks.agg(F.collect_set("year").alias("years"))  # one row
    spans = stocks.withColumn("next", following).join(F.broadcast(years), F.lit(True))
    covered = F.explode(F.filter("years", lambda y: (y >= F.col("year")) & (F.col("next").isNull() | (y < F.col("next")))))
    return (spans.select("area_code", covered.alias("year"), *LETTERS).groupBy("area_code", "year")
            .agg(F.count("*").alias("stocks"),
                 *((100 * F.sum(low) / (SCALE * F.count("*"))).alias(SHARE_NAMES[low]) for low in LETTERS)))


def status_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """The yearly status shares of every area's stocks."""
    wh = Warehouse(spark, data_dir)
    return stock_trends(wh.assessments, wh.fishing_areas)


STATUS_TRENDS_SQL = f"""
WITH w AS (SELECT a.ar_code, x.stock_id, x.current_year AS y, x.w_u, x.w_f, x.w_o
           FROM ({STATUS_WEIGHTS_SQL.replace("SELECT assessment_set", "SELECT current_year, assessment_set")}) x
           JOIN fishing_areas a ON a.id = x.area_id
           WHERE x.stock_id <> 8140 AND x.current_year IS NOT NULL AND x.w_u + x.w_f + x.w_o > 0),
s AS (SELECT ar_code, stock_id, y, avg(w_u) AS u, avg(w_f) AS f, avg(w_o) AS o FROM w GROUP BY ALL),
l AS (SELECT s.ar_code, t.y AS year, s.u, s.f, s.o FROM s JOIN (SELECT DISTINCT y FROM w) t ON s.y <= t.y
      QUALIFY row_number() OVER (PARTITION BY s.ar_code, s.stock_id, t.y ORDER BY s.y DESC) = 1)
SELECT ar_code AS area_code, year, count(*) AS stocks, 100 * sum(u) / count(*) AS underfished,
       100 * sum(f) / count(*) AS fullyfished, 100 * sum(o) / count(*) AS overfished
FROM l GROUP BY ar_code, year
"""
