import math

from pyspark.sql import functions as F

from tidewater.plans import analytics, assessments, status, tier1
from tidewater.sources.tables import Warehouse


def test_species_estimates_within_bounds(spark, sf001):
    facts = Warehouse(spark, sf001).capture_facts
    got = {(r.area_id, r.year): (r.species, r.rows) for r in analytics.species_per_area_year(facts).collect()}
    exact = facts.groupBy("area_id", "year").agg(F.countDistinct("stock_id").alias("d"), F.count(F.lit(1)).alias("n"))
    for r in exact.collect():
        est, rows = got[(r.area_id, r.year)]
        assert rows == r.n
        if r.d <= 100:
            assert est == r.d
        else:
            assert abs(est - r.d) <= math.ceil(0.05 * r.d)


def test_species_estimate_of_all_null_group_is_zero(spark):
    df = spark.createDataFrame([(1, 2000, None), (1, 2000, None), (2, None, 5)],
                               "area_id bigint, year int, stock_id bigint")
    got = {(r.area_id, r.year): r.species for r in analytics.species_per_area_year(df).collect()}
    assert got == {(1, 2000): 0, (2, None): 1}


def test_quantiles_within_rank_error(spark, sf001):
    facts = Warehouse(spark, sf001).capture_facts
    got = {r.area_id: r for r in analytics.catch_quantiles(facts).collect()}
    values = {}
    for r in facts.where(F.col("biomass") > 0).select("area_id", "biomass").collect():
        values.setdefault(r.area_id, []).append(r.biomass)
    assert set(got) == set(values)
    for area, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[area].n == n
        for q, est in ((0.5, got[area].p50), (0.9, got[area].p90)):
            lo = min(max(math.floor((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert vs[lo - 1] <= est <= vs[hi - 1]


def test_refresh_equals_summary_over_rebuilt_current_set(spark, odd):
    wh = Warehouse(spark, odd)
    got = analytics.refresh_status(wh)
    current = (assessments.current_status_rows(wh).drop("file_name", "line_no")
               .unionByName(tier1.tier1_assessments(tier1.flatten_report(wh.landed_lines), wh.landed_lines,
                                                    wh.locations, wh.species, wh.species_synonyms),
                            allowMissingColumns=True)
               .withColumn("assessment_set", F.lit("current")))
    rows = wh.assessments.where("assessment_set = 'history' AND tier = 1").unionByName(current, allowMissingColumns=True)
    want = status.summary_all_areas(status.counted_rows(rows), wh.fishing_areas)
    assert sorted(got.collect()) == sorted(want.collect())
