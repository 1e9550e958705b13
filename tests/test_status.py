import pytest
from pyspark.sql import functions as F

from tidewater.plans import status as st
from oracle import assert_same

CASES = [
    (st.status_summary, st.STATUS_SUMMARY_SQL),
    (st.current_status_summary, st.CURRENT_STATUS_SUMMARY_SQL),
    (st.status_summary_all_areas, st.STATUS_SUMMARY_ALL_AREAS_SQL),
    (st.current_status_summary_all_areas, st.CURRENT_STATUS_SUMMARY_ALL_AREAS_SQL),
    (st.status_weights, st.STATUS_WEIGHTS_SQL),
    (st.current_assessment_rows, st.CURRENT_ASSESSMENT_ROWS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["odd", "sf001"])
def test_matches_reference_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), data_dir, sql)


SCHEMA = "assessment_set string, area_id bigint, stock_id bigint, tier int, status string"


@pytest.fixture()
def hand_case(spark):
    history = [("U", 1, 1), ("F-O", 1, 2), ("U-F-O", 2, 3), ("o", 2, 4), ("F", 3, 5), (None, 1, 6),
               ("O", 1, 8140), ("O", 1, None)]
    current = [("F", 2, 3), ("O", 1, 1)]
    rows = [("history", 1, s, t, v) for v, t, s in history] + [("current", 1, s, t, v) for v, t, s in current]
    assessments = spark.createDataFrame(rows, SCHEMA)
    areas = spark.createDataFrame([(1, "04"), (2, "05")], "id bigint, ar_code string")
    return assessments, areas


def _one(df):
    r = df.collect()
    assert len(r) == 1
    return r[0]


def test_history_shares_by_hand(hand_case):
    assessments, areas = hand_case
    rows = st.counted_rows(st.history_rows(assessments))
    r = _one(st.summary_for_area(rows, areas, "4"))
    assert r.area_code == "04" and r.totals == 5
    assert r.underfished == pytest.approx(26.666) and r.fullyfished == pytest.approx(16.666)
    assert r.overfished == pytest.approx(36.666)
    r = _one(st.summary_for_area(rows, areas, "04", tier2_adj=0.5))
    assert (r.underfished, r.fullyfished, r.overfished) == pytest.approx((23.333, 13.333, 23.333))


def test_current_shares_by_hand(hand_case):
    assessments, areas = hand_case
    r = _one(st.summary_for_area(st.counted_rows(st.current_rows(assessments)), areas, "04"))
    assert r.totals == 4 and (r.underfished, r.fullyfished, r.overfished) == pytest.approx((25.0, 37.5, 37.5))


def test_unknown_area_has_null_shares(hand_case):
    assessments, areas = hand_case
    r = _one(st.summary_for_area(st.counted_rows(st.history_rows(assessments)), areas, "99"))
    assert r.totals == 0 and r.underfished is None and r.overfished is None


def test_all_areas_keeps_empty_areas(hand_case):
    assessments, areas = hand_case
    out = {r.area_code: r for r in st.summary_all_areas(st.counted_rows(st.history_rows(assessments)), areas).collect()}
    assert out["05"].totals == 0 and out["05"].fullyfished is None
    assert out["04"].totals == 5


def test_weights_of_odd_codes(spark):
    codes = ["F", "f-o", "U-F-O", "F?", "F-", None, "U/F", "U-", "NA"]
    df = spark.createDataFrame([(c,) for c in codes], "status string")
    got = [(r.status, r.w) for r in df.select("status", st.weight("status", "F").alias("w")).collect()]
    assert [w for _, w in got] == [1.0, 0.5, 0.3333, 0.5, 0.0, 0.0, 0.3333, 0.0, 0.0]
