"""Tier-weighted stock-status summaries over the assessment history and current results.

``share(L) = 100 × (tier1_adj × Σ tier-1 weights + tier2_adj × Σ tier-2 weights) / n``
where n counts every row with a status, whatever its tier.  Adjustments
scale only the numerator, so shares need not add up to 100.  The unit is the
assessment row: no year or flag filter applies, and repeats count.

Scale: the summaries aggregate the assessment fact by area id first, so the
shuffle carries one partial row per area and task however skewed the areas
are; area codes are attached afterwards from the broadcast area dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.status import LETTERS, SCALE, weight, weight_units
from ..functions.text import pad_area_code
from ..operators.joins import broadcast_checked
from ..sources.tables import Warehouse

DEFAULT_EXCLUDE = (8140,)
SHARE_NAMES = {"u": "underfished", "f": "fullyfished", "o": "overfished"}
SUMMARY_COLUMNS = ["area_code", "underfished", "fullyfished", "overfished", "totals"]


def counted_rows(assessments: DataFrame, exclude=DEFAULT_EXCLUDE) -> DataFrame:
    """Rows with a species that is not excluded (NULL species are dropped too)."""
    out = assessments.where(F.col("stock_id").isNotNull())
    if exclude:
        out = out.where(~F.col("stock_id").isin(list(exclude)))
    return out


def history_rows(assessments: DataFrame) -> DataFrame:
    return assessments.where(F.col("assessment_set") == "history")


def current_rows(assessments: DataFrame) -> DataFrame:
    """Rows that count as current: Tier 1 history plus every current result."""
    return assessments.where(((F.col("assessment_set") == "history") & (F.col("tier") == 1))
                             | (F.col("assessment_set") == "current"))


def partial_sums(rows: DataFrame, by: list[str]) -> DataFrame:
    """Integer weight sums per tier and letter, and the status count, per ``by`` group."""
    aggs = []
    for low, letter in LETTERS.items():
        units = weight_units("status", letter)
        aggs.append(F.sum(F.when(F.col("tier") == 1, units)).alias(f"t1_{low}"))
        aggs.append(F.sum(F.when(F.col("tier") == 2, units)).alias(f"t2_{low}"))
    aggs.append(F.count("status").alias("totals"))
    return rows.groupBy(*by).agg(*aggs)


def merge_partials(partials: DataFrame, by: list[str]) -> DataFrame:
    cols = [f"t{t}_{low}" for low in LETTERS for t in (1, 2)]
    return partials.groupBy(*by).agg(*[F.sum(c).alias(c) for c in cols], F.sum("totals").alias("totals"))


def shares(sums: DataFrame, tier1_adj: float | None = None, tier2_adj: float | None = None) -> DataFrame:
    """Percent shares from integer sums; NULL when no row has a status."""
    a1 = 1.0 if tier1_adj is None else float(tier1_adj)
    a2 = 1.0 if tier2_adj is None else float(tier2_adj)
    totals = F.coalesce(F.col("totals"), F.lit(0)).cast("bigint")
    out = sums.withColumn("totals", totals)
    for low in LETTERS:
        num = (F.lit(a1) * F.coalesce(F.col(f"t1_{low}"), F.lit(0)).cast("double")
               + F.lit(a2) * F.coalesce(F.col(f"t2_{low}"), F.lit(0)).cast("double"))
        out = out.withColumn(SHARE_NAMES[low], F.try_divide(F.lit(100.0) * num,
                                                            F.lit(float(SCALE)) * totals.cast("double")))
    return out


def summary_for_area(rows: DataFrame, areas: DataFrame, area_code: str, tier1_adj=None, tier2_adj=None) -> DataFrame:
    """One summary row for the area code: shares and totals of its rows."""
    code = pad_area_code(F.lit(area_code))
    ids = broadcast_checked(areas.where(F.col("ar_code") == code).select(F.col("id").alias("area_id")))
    mine = rows.join(ids, "area_id", "left_semi")
    sums = partial_sums(mine, [])
    return shares(sums, tier1_adj, tier2_adj).select(code.alias("area_code"), *SUMMARY_COLUMNS[1:])


def summary_all_areas(rows: DataFrame, areas: DataFrame, tier1_adj=None, tier2_adj=None) -> DataFrame:
    """One summary row per distinct area code, areas without rows included."""
    per_area = partial_sums(rows.where(F.col("area_id").isNotNull()), ["area_id"])
    a = areas.select(F.col("id").alias("area_id"), F.col("ar_code").alias("area_code"))
    joined = a.join(per_area, "area_id", "left")
    return shares(merge_partials(joined, ["area_code"]), tier1_adj, tier2_adj).select(*SUMMARY_COLUMNS)


def weights_per_row(assessments: DataFrame) -> DataFrame:
    """Per assessment row, the weight it adds to each share."""
    return assessments.select("assessment_set", "area_id", "stock_id", "tier", "status",
                              *[weight("status", letter).alias(f"w_{low}") for low, letter in LETTERS.items()])


# Jobs over a warehouse folder -------------------------------------------------

def status_summary(spark: SparkSession, data_dir: str, area_code: str = "37", tier1_adj: float | None = None,
                   tier2_adj: float | None = None, exclude=DEFAULT_EXCLUDE) -> DataFrame:
    """Tier-weighted status percentages over one area's assessment history."""
    wh = Warehouse(spark, data_dir)
    rows = counted_rows(history_rows(wh.assessments), exclude)
    return summary_for_area(rows, wh.fishing_areas, area_code, tier1_adj, tier2_adj)


def current_status_summary(spark: SparkSession, data_dir: str, area_code: str = "37",
                           tier1_adj: float | None = None, tier2_adj: float | None = None,
                           exclude=DEFAULT_EXCLUDE) -> DataFrame:
    """The same percentages over Tier 1 history plus all current results of one area."""
    wh = Warehouse(spark, data_dir)
    rows = counted_rows(current_rows(wh.assessments), exclude)
    return summary_for_area(rows, wh.fishing_areas, area_code, tier1_adj, tier2_adj)


def status_summary_all_areas(spark: SparkSession, data_dir: str, tier1_adj: float | None = None,
                             tier2_adj: float | None = None, exclude=DEFAULT_EXCLUDE) -> DataFrame:
    """Assessment-history status percentages for every fishing area in one pass."""
    wh = Warehouse(spark, data_dir)
    return summary_all_areas(counted_rows(history_rows(wh.assessments), exclude), wh.fishing_areas,
                             tier1_adj, tier2_adj)


def current_status_summary_all_areas(spark: SparkSession, data_dir: str, tier1_adj: float | None = None,
                                     tier2_adj: float | None = None, exclude=DEFAULT_EXCLUDE) -> DataFrame:
    """Current status percentages for every fishing area in one pass."""
    wh = Warehouse(spark, data_dir)
    return summary_all_areas(counted_rows(current_rows(wh.assessments), exclude), wh.fishing_areas,
                             tier1_adj, tier2_adj)


def status_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per assessment row, the weights it adds to the three shares."""
    return weights_per_row(Warehouse(spark, data_dir).assessments)


def current_assessment_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assessment rows that count as current: Tier 1 history plus every current result."""
    return current_rows(Warehouse(spark, data_dir).assessments)


# Reference SQL (DuckDB) --------------------------------------------------------

def _units_sql(letter: str) -> str:
    return (f"CASE WHEN status IS NULL THEN 0 WHEN upper(status) = '{letter}' THEN 10000 "
            f"WHEN contains(upper(status), '{letter}') AND length(replace(status, '-', '')) = 2 THEN 5000 "
            f"WHEN contains(upper(status), '{letter}') AND length(replace(status, '-', '')) = 3 THEN 3333 "
            f"ELSE 0 END")


def _shares_sql(rows: str, group: str) -> str:
    parts = []
    for letter, name in (("U", "underfished"), ("F", "fullyfished"), ("O", "overfished")):
        u = _units_sql(letter)
        parts.append(f"100.0 * (coalesce(sum(CASE WHEN tier = 1 THEN {u} END), 0) + "
                     f"coalesce(sum(CASE WHEN tier = 2 THEN {u} END), 0)) / nullif(10000.0 * count(status), 0) AS {name}")
    return f"SELECT {group}, {', '.join(parts)}, count(status) AS totals FROM ({rows}) r"


_HISTORY = ("SELECT x.*, a.ar_code FROM assessments x LEFT JOIN fishing_areas a ON a.id = x.area_id "
            "WHERE assessment_set = 'history' AND stock_id IS NOT NULL AND stock_id <> 8140")
_CURRENT = ("SELECT x.*, a.ar_code FROM assessments x LEFT JOIN fishing_areas a ON a.id = x.area_id "
            "WHERE ((assessment_set = 'history' AND tier = 1) OR assessment_set = 'current') "
            "AND stock_id IS NOT NULL AND stock_id <> 8140")

STATUS_SUMMARY_SQL = _shares_sql(_HISTORY + " AND a.ar_code = '37'", "'37' AS area_code")
CURRENT_STATUS_SUMMARY_SQL = _shares_sql(_CURRENT + " AND a.ar_code = '37'", "'37' AS area_code")

STATUS_SUMMARY_ALL_AREAS_SQL = f"""
SELECT a.ar_code AS area_code, s.underfished, s.fullyfished, s.overfished, coalesce(s.totals, 0) AS totals
FROM (SELECT DISTINCT ar_code FROM fishing_areas) a
LEFT JOIN ({_shares_sql(_HISTORY, 'ar_code')} GROUP BY ar_code) s ON s.ar_code = a.ar_code
"""

CURRENT_STATUS_SUMMARY_ALL_AREAS_SQL = f"""
SELECT a.ar_code AS area_code, s.underfished, s.fullyfished, s.overfished, coalesce(s.totals, 0) AS totals
FROM (SELECT DISTINCT ar_code FROM fishing_areas) a
LEFT JOIN ({_shares_sql(_CURRENT, 'ar_code')} GROUP BY ar_code) s ON s.ar_code = a.ar_code
"""

STATUS_WEIGHTS_SQL = f"""
SELECT assessment_set, area_id, stock_id, tier, status,
  ({_units_sql('U')}) / 10000.0 AS w_u, ({_units_sql('F')}) / 10000.0 AS w_f, ({_units_sql('O')}) / 10000.0 AS w_o
FROM assessments
"""

CURRENT_ASSESSMENT_ROWS_SQL = """
SELECT * FROM assessments WHERE (assessment_set = 'history' AND tier = 1) OR assessment_set = 'current'
"""
