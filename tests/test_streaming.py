import os

from pyspark.sql import functions as F

from tidewater.plans import analytics, assessments, status
from tidewater.streaming import captures as scap
from tidewater.streaming import status as sstat
from tidewater.streaming.runs import run_available
from oracle import rows_of_spark

DIMENSIONS = ["fishing_areas", "species", "species_synonyms", "species_groups", "group_overrides",
              "status_codes", "locations", "area_stocks"]


def same(a, b):
    cols = sorted(a.columns)
    ra = sorted(map(repr, rows_of_spark(a.select(*cols))[1]))
    rb = sorted(map(repr, rows_of_spark(b.select(*cols))[1]))
    assert ra == rb, (len(ra), len(rb))


def copy_tables(spark, src, dst, names):
    for n in names:
        spark.read.parquet(f"{src}/{n}.parquet").write.parquet(f"{dst}/{n}.parquet")


def landing(spark, src, dst, table, order, parts):
    """Write ``table`` into ``dst`` as several files in arrival order, the first ``parts`` of them."""
    df = spark.read.parquet(f"{src}/{table}.parquet")
    for i in range(parts):
        chunk = df.where(F.pmod(F.xxhash64(order), F.lit(3)) == i)
        chunk.write.mode("append").parquet(f"{dst}/{table}.parquet")


def test_current_status_stream_matches_full_reload(spark, odd, scratch):
    data, state = f"{scratch}/data", f"{scratch}/state"
    copy_tables(spark, odd, data, DIMENSIONS)
    landing(spark, odd, data, "landed_lines", "file_name", 3)
    got = sstat.current_status_stream_load(spark, data, state)
    again = sstat.current_status_stream_load(spark, data, state)
    want = assessments.load_current_status(spark, odd)
    same(got, want)
    same(again, want)


def test_assessment_stream_matches_batch(spark, odd, scratch):
    data, state = f"{scratch}/data", f"{scratch}/state"
    copy_tables(spark, odd, data, DIMENSIONS)
    landing(spark, odd, data, "assessments", "current_year", 3)
    got = sstat.assessment_stream_status_summary(spark, data, state)
    same(got, status.status_summary_all_areas(spark, odd))


def batches(spark, path):
    return spark.read.parquet(path).select("batch_id").distinct().count()


def test_capture_stream_takes_a_backlog_of_files_in_one_batch(spark, odd, scratch):
    data = f"{scratch}/data"
    copy_tables(spark, odd, data, DIMENSIONS)
    landing(spark, odd, data, "catch_records", "line_no", 3)
    landing(spark, odd, data, "catch_records", "line_no", 1)  # these lines land a second time
    once, many = f"{scratch}/once", f"{scratch}/many"
    got = scap.capture_stream_load(spark, data, once)
    run_available(scap.start_capture_stream(spark, data, many, batch_size=1))
    assert batches(spark, f"{once}/facts") == 1
    assert batches(spark, f"{many}/lines") > 1
    same(got, scap.capture_stream_load(spark, data, many))
    assert batches(spark, f"{once}/unknown_codes") == 1
    same(scap.capture_stream_unknown_codes(spark, data, once), scap.capture_stream_unknown_codes(spark, data, many))


def test_capture_stream_compares_only_lines_near_repeated_ones(spark, odd, scratch):
    data, state = f"{scratch}/data", f"{scratch}/state"
    copy_tables(spark, odd, data, DIMENSIONS)
    one = spark.read.parquet(f"{odd}/catch_records.parquet").limit(1).drop("file_name", "line_no", "species_code")

    def land(numbers):  # made-up lines of one file with an unknown code
        lines = spark.createDataFrame([("a.csv", n, "?!") for n in numbers],
                                      "file_name string, line_no bigint, species_code string")
        lines.crossJoin(one).write.mode("append").parquet(f"{data}/catch_records.parquet")

    land([*range(1000), 5])
    codes = scap.capture_stream_unknown_codes(spark, data, state)
    assert [tuple(r) for r in codes.collect()] == [("?!", 1000)]
    assert spark.read.parquet(f"{state}/lines").count() == 64
    land([999, 1000, 1001, 5000])
    codes = scap.capture_stream_unknown_codes(spark, data, state)
    assert [tuple(r) for r in codes.collect()] == [("?!", 1003)]
    audit = spark.read.parquet(f"{state}/parse_audit").agg(F.sum("lines")).first()[0]
    assert audit == spark.read.parquet(f"{state}/facts").select("line_no").distinct().count() == 1003


def test_current_status_stream_reloads_sources_that_arrive_in_parts(spark, odd, scratch):
    data, state = f"{scratch}/data", f"{scratch}/state"
    copy_tables(spark, odd, data, DIMENSIONS)
    landing(spark, odd, data, "landed_lines", "line_no", 3)
    run_available(sstat.start_current_status_stream(spark, data, state, batch_size=1))
    assert batches(spark, f"{state}/current") > 1
    same(sstat.current_status_stream_load(spark, data, state), assessments.load_current_status(spark, odd))


def test_current_status_stream_stores_many_sources_in_few_files(spark, odd, scratch):
    data, state = f"{scratch}/data", f"{scratch}/state"
    copy_tables(spark, odd, data, DIMENSIONS)
    lines = spark.read.parquet(f"{odd}/landed_lines.parquet").where(F.col("file_name").startswith("status/"))
    copies = spark.range(40).select(F.concat(F.lit("status/copy"), "id", F.lit("/")).alias("folder"))
    more = lines.crossJoin(copies).withColumn("file_name", F.replace("file_name", F.lit("status/"), F.col("folder")))
    more.drop("folder").write.parquet(f"{data}/landed_lines.parquet")
    got = sstat.current_status_stream_load(spark, data, state)
    same(got, assessments.load_current_status(spark, data))
    assert len(got.inputFiles()) < got.select("file_name").distinct().count()


def test_assessment_stream_takes_a_backlog_of_files_in_one_batch(spark, odd, scratch):
    data, state = f"{scratch}/data", f"{scratch}/state"
    copy_tables(spark, odd, data, DIMENSIONS)
    landing(spark, odd, data, "assessments", "current_year", 3)
    sstat.assessment_stream_status_summary(spark, data, state)
    assert spark.read.parquet(f"{state}/totals").select("v").distinct().count() == 1
