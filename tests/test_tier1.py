import pytest

from tidewater.plans import tier1 as t1
from oracle import assert_same

CASES = [
    (t1.flatten_tier1_report, t1.FLATTEN_TIER1_REPORT_SQL),
    (t1.load_tier1_assessments, t1.LOAD_TIER1_ASSESSMENTS_SQL),
    (t1.unknown_tier1_names, t1.UNKNOWN_TIER1_NAMES_SQL),
    (t1.register_named_locations, t1.REGISTER_NAMED_LOCATIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["odd", "sf001"])
def test_matches_reference_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), data_dir, sql)


REPORT = """species,location,location_id,status,assessed,reference,year
ISSCAAP 33,,,,,,
Red fish (Alpha one),North,1,F,1,7,2019
,South,2,O,1,7,2018
ISSCAAP 45,,,,,,
,East,3,U,0,7,2017
Gamma three,West,4,F-O,1,8,2020"""


def landed(spark, text, name="tier1/r.csv"):
    rows = [(name, i + 1, line) for i, line in enumerate(text.split("\n"))]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_carry_down_by_hand(spark):
    got = [(r.isscaap, r.common, r.scientific, r.location)
           for r in t1.flatten_report(landed(spark, REPORT)).orderBy("line_no").collect()]
    assert got == [("33", "Red fish ", "Alpha one", "North"), ("33", "Red fish ", "Alpha one", "South"),
                   ("45", "Red fish ", "Alpha one", "East"), ("45", "Gamma three", "Gamma three", "West")]


def test_carry_down_across_chunks(spark):
    from tidewater.operators.fill import fill_down
    lines = REPORT.split("\n") + [",Far,9,U,1,7,2011"] * 40
    df = landed(spark, "\n".join(lines))
    df = df.selectExpr("file_name", "line_no", "CASE WHEN line_no % 7 = 0 THEN line_no END AS v")
    out = fill_down(df, "file_name", "line_no", {"w": "v"}, chunk_lines=5).orderBy("line_no").collect()
    last = None
    for r in out:
        if r.v is not None:
            last = r.v
        assert r.w == last


def test_labels_with_brackets(spark):
    from pyspark.sql import functions as F
    from tidewater.functions.text import label_common_name, label_scientific_name
    df = spark.createDataFrame([("A (b) (c d)",), ("Plain",), ("Open (x",)], "c string")
    got = [(r.a, r.b) for r in df.select(label_common_name("c").alias("a"), label_scientific_name("c").alias("b")).collect()]
    assert got == [("A (b) ", "b) (c d"), ("Plain", "Plain"), ("Open ", "x")]
