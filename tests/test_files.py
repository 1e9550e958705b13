"""Reading landed text files, written here byte by byte with made-up content."""

import csv
import io
import os
import random

import pytest
from pyspark.sql import functions as F

from tidewater.sources.files import read_capture_files, read_delimited, read_numbered_lines


@pytest.fixture()
def small_blocks(spark):
    """Files are read in blocks of 4,000 bytes."""
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def write(path, data):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as out:
        out.write(data)


def test_capture_files_by_position(spark, scratch):
    write(f"{scratch}/a.csv", b"any,header,at,all,is,skipped,here\r\n"
                              b'12,COD,4,t, 2019,"1,5",\r\n\\N,cod ,27,"t ""live""",2020,7,E')
    write(f"{scratch}/b.csv", b'c,s,a,u,p,v,f\n1,HER,04,"two\nlines",2001,3,\\N\n')
    rows = read_capture_files(spark, scratch).select(
        "file_name", "country_code", "species_code", "area_code", "unit", "period", "value", "status").collect()
    assert sorted(map(tuple, rows), key=repr) == sorted([
        ("a.csv", "12", "COD", "4", "t", " 2019", "1,5", ""),
        ("a.csv", None, "cod ", "27", 't "live"', "2020", "7", "E"),
        ("b.csv", "1", "HER", "04", "two\nlines", "2001", "3", None)], key=repr)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_one_large_file_with_line_ends_in_quotes_is_read_by_several_tasks(spark, scratch, small_blocks, end):
    draw = random.Random(7)
    parts = ["a", "b c", ",", '"', "\n", "\r\n", "5\" pipe", "é", " ", "\\", "'"]
    rows = [["".join(draw.choices(parts, k=draw.randrange(5))) or "x" for _ in range(3)] for _ in range(4000)]
    text = io.StringIO()
    csv.writer(text, lineterminator=end).writerows([["two\nlines", "of", "header"], *rows])
    write(f"{scratch}/large.csv", text.getvalue().encode())
    # A quote that does not begin a field is text, also where it would pair up with others.
    write(f"{scratch}/small.csv", b'h,h,h\n5" pipe,x,y\n"a\nb",1" and,"z"\n6" pipe,"",\n\n"c",d\n')
    found = read_delimited(spark, scratch, ["a", "b", "c"])
    got = [tuple(r) for r in found.where("file_name = 'large.csv'").select("a", "b", "c").collect()]
    assert sorted(got) == sorted(map(tuple, rows))
    small = found.where("file_name = 'small.csv'").select("a", "b", "c").collect()
    assert sorted(map(tuple, small)) == [('5" pipe', "x", "y"), ('6" pipe', "", ""), ("a\nb", '1" and', "z"), ("c", "d", "")]
    blocks = spark.read.text(f"{scratch}/large.csv").select(F.spark_partition_id()).distinct().count()
    assert blocks > 10


def test_files_without_such_fields_need_no_shuffle(spark, scratch, small_blocks, capsys):
    lines = [f'{i},"quoted, {i}",5" pipe' for i in range(3000)]
    write(f"{scratch}/a.csv", "\r\n".join(["h,h,h", *lines]).encode())
    found = read_delimited(spark, scratch, ["a", "b", "c"])
    found.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert sorted(map(tuple, found.select("a", "b", "c").collect())) == sorted(
        (str(i), f"quoted, {i}", '5" pipe') for i in range(3000))


def test_numbered_lines_over_several_blocks(spark, scratch, small_blocks):
    long = [f"line {i}" for i in range(1, 5001)]
    write(f"{scratch}/status/a b+c.csv", "\r\n".join(long).encode())
    write(f"{scratch}/tier1/x.csv", b"head\n\nlast\n")
    rows = read_numbered_lines(spark, scratch).orderBy("file_name", "line_no").collect()
    assert [(r.file_name, r.line_no, r.line) for r in rows] == [
        *(("status/a b+c.csv", i, text) for i, text in enumerate(long, 1)),
        ("tier1/x.csv", 1, "head"), ("tier1/x.csv", 2, ""), ("tier1/x.csv", 3, "last")]
