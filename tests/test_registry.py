from pyspark.sql import functions as F

from tidewater.plans.registry import import_registered_sources, import_sources, write_imported
from tidewater.sources.tables import Warehouse


def test_every_line_of_registered_sources_is_imported_once(spark, odd):
    wh = Warehouse(spark, odd)
    source = F.regexp_extract("file_name", r"([^/]*)\.csv$", 1)
    expected = (wh.landed_lines.where("line_no > 1 AND file_name LIKE 'status/%'").withColumn("source", source)
                .join(wh.registered_sources, "source", "left_semi").count())
    out = import_registered_sources(spark, odd)
    assert out.count() == expected > 0
    assert out.where("bbmsy IS NOT NULL AND ffmsy IS NOT NULL").count() == 0


def test_latest_registration_counts(spark, odd):
    manifest = spark.createDataFrame(
        [(2, "4", "s", "effort", "high", 2021, 2, 9, "current"), (1, "31", "s", "index", "low", 2020, 1, 8, "previous"),
         (3, "4", "not landed", "index", "low", 2020, 1, 8, "current")],
        "registration_id bigint, area_code string, source string, method string, rating string, year int, tier int, "
        "reference_id bigint, result_flag string")
    landed = spark.createDataFrame([("status/x/s.csv", 1, "header"), ("status/x/s.csv", 2, "a,b,bbmsy,1999,0.5,,,,F")],
                                   "file_name string, line_no bigint, line string")
    row, = import_sources(manifest, landed, Warehouse(spark, odd).fishing_areas).collect()
    assert (row.current_year, row.tier, row.reference_id, row.method, row.series_year) == (2021, 2, 9, "effort", 1999)
    assert row.area_id is not None


def test_reimport_replaces_a_source(spark, odd, tmp_path):
    out, path = import_registered_sources(spark, odd), str(tmp_path / "imported")
    write_imported(out, path)
    one = out.select("source").first()[0]
    write_imported(out.where(F.col("source") == one), path)
    assert spark.read.parquet(path).count() == out.count()
