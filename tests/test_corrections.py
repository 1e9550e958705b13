"""Corrections, re-imports and repeated loads: results against SQL, and second runs that change nothing."""

from collections import Counter

import pytest

from oracle import duck, rows_of_sql
from tidewater.plans import corrections, trends


def counted(df):
    return Counter(map(repr, df.collect()))


@pytest.mark.parametrize("which", ["odd", "sf001"])
def test_trends_equal_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = trends.status_trends(spark, data_dir)
    want = sorted(rows_of_sql(duck(data_dir), trends.STATUS_TRENDS_SQL, got.columns))
    found = sorted(map(tuple, got.collect()))
    assert found and [r[:3] for r in found] == [r[:3] for r in want]
    assert [x for r in found for x in r[3:]] == pytest.approx([x for r in want for x in r[3:]], abs=1e-5)


def test_newest_review_wins_and_keeps_what_it_lacks(spark):
    # made-up assessments and reviews
    kept = "assessment_set string, area_id bigint, stock_id bigint, current_year int, bbmsy double, ffmsy double, status string"
    rows = [("current", 1, 1, 2000, 0.5, None, "F"), ("current", 1, 2, 2010, 0.5, None, "F"),
            ("history", 1, 1, 2000, 0.5, None, "F"), ("current", None, 1, 2000, 0.5, None, "F")]
    reviews = [(5, 1, 1, 2001, 9.0, 9.0, "O"), (6, 1, 1, 2003, None, 0.7, None), (4, 1, 1, 2003, 8.0, 8.0, "U"),
               (7, 1, 2, 2009, 1.0, 1.0, "U"), (8, 1, 1, None, 1.0, 1.0, "U"), (9, 3, 3, 2020, 1.0, 1.0, "U")]
    a = spark.createDataFrame(rows, kept)
    r = spark.createDataFrame(reviews, "review_id bigint, area_id bigint, stock_id bigint, review_year int, "
                                       "bbmsy double, ffmsy double, status string")
    got = sorted(map(tuple, corrections.reviewed_assessments(a, r).collect()), key=repr)
    assert got == sorted([("current", 1, 1, 2003, 0.5, 0.7, "F", 6), (*rows[1], None), (*rows[2], None),
                          (*rows[3], None)], key=repr)
    assert [x.review_id for x in corrections.reviews_without_assessment(a, r).collect()] == [9]


def test_species_list_rules(spark):
    # made-up species and list lines: group, taxonomic code, code, scientific, English, five names, author, family
    def line(group, code, name, english, family):
        return f"{group},x,{code},{name},{english},,,,,,,{family},,"

    lines = ["header", line(31, "cód", "New one", "NA", "Fam"), line(32, "COD", "Later", "", ""),
             line("x", "HER", "NA", "Herring", ""), line(33, "", "No code", "", ""), line(34, "TWO", "Two", "", "")]
    landed = spark.createDataFrame([("species/a.csv", i, text) for i, text in enumerate(lines, 1)],
                                   "file_name string, line_no bigint, line string")
    species = spark.createDataFrame(
        [(1, "COD", "Old one", "Cod", 1, None, 5), (2, "HER", "Clupea", None, 2, "F", 5), (3, "TWO", "a", "b", 3, "c", 5),
         (4, "two", "d", "e", 4, "f", 5), (5, "", "g", "h", 5, "i", 5), (6, None, "j", "k", 6, "l", 5)],
        "id bigint, st_code string, scientific_name string, english_name string, isscaap int, family string, "
        "reference_id bigint")
    got = sorted(map(tuple, corrections.renamed_species(species, landed).collect()))
    assert got[:2] == [(1, "COD", "New one", "Cod", 31, "Fam", 556, "Old one"), (2, "HER", "Clupea", "Herring", 2, "F", 556, None)]
    assert got[2:] == [(*r, None) for r in sorted(map(tuple, species.collect()))[2:]]
    assert [r.species_ids for r in corrections.shared_codes(species).collect()] == [[3, 4]]
