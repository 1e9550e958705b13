import pytest
from tidewater.plans import series_gaps


def _lines(spark, *lines):
    return spark.createDataFrame([("tier2/any name.csv", n, line) for n, line in enumerate(("header", *lines), 1)],
                                 "file_name string, line_no bigint, line string")


def test_gaps_join_spellings_and_skip_unreadable_years(spark):
    landed = _lines(spark, "1,Águila,B,2001,5,L", "1,aguila,B, 2004 ,5,l", "1,AGUILA,B,2003.0,5,L", "1,Aguila,B,2005,,L",
                    "1,Other,B,1999,5,L")
    assert [tuple(r) for r in series_gaps.series_gaps(landed).collect()] == [("L", "Aguila", 2002, 2003, 2)]
