from pyspark.sql import functions as F

from tidewater.functions.text import match_key, parse_int, parse_number
from tidewater.operators.ids import assign_ids


def test_ids_are_distinct_over_many_partitions(spark):
    rows = spark.range(0, 1_500_000, 1, 40).select(F.sha2(F.col("id").cast("string"), 256).alias("k"), F.lit("x" * 50).alias("w"))
    with_ids = assign_ids(rows, "new_id", 10, ["k"]).agg(F.count("*"), F.countDistinct("new_id"), F.min("new_id"))
    n, distinct, least = with_ids.first()
    assert n == distinct == 1_500_000 and least > 10


def test_accents_and_carriage_returns(spark):
    row = spark.createDataFrame([("Ệ é", "2019\r", "5000000000")], "a string, b string, c string").select(
        match_key("a"), parse_int("b"), parse_number("b"), parse_int("c"), parse_int("c", "bigint")).first()
    assert tuple(row) == ("e e", None, None, None, 5_000_000_000)
