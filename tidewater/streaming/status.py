"""Continuous status loads: current-status sources as they land, and running status shares.

Current-status lines are staged per batch; every source touched by a batch
is reloaded from all of its staged lines.  Of each source, the rows of its newest
load count, so the current set always equals a full reload of the sources seen so far.
Assessment rows feed a streaming aggregate of integer weight sums per area,
kept in the stream's state store, from which the shares are computed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import broadcast_checked
from ..operators.lookups import regrouped_name_lookup
from ..plans import status as st
from ..plans.assessments import resolve_status, status_lines
from ..sources.landed import lines_of_kind
from ..sources.tables import Warehouse, table_path
from .runs import (BATCH_SIZE, SEEN_SCHEMA, exists, read_stream, run_available, stage_first_arrivals, staged_lines,
                   state_folder, write_batch)


def start_current_status_stream(spark: SparkSession, data_dir: str, state: str, batch_size: int = BATCH_SIZE):
    wh = Warehouse(spark, data_dir)

    def load(batch: DataFrame, batch_id: int) -> None:
        new = stage_first_arrivals(spark, lines_of_kind(batch, "status"), batch_id, state)
        touched = broadcast_checked(new.select("file_name").distinct())
        seen = spark.read.schema(SEEN_SCHEMA).parquet(f"{state}/seen").where(F.col("batch_id") <= batch_id)
        batches = [r["batch_id"] for r in
                   seen.join(touched, "file_name", "left_semi").select("batch_id").distinct().collect()]
        lines = (staged_lines(spark, batch, state).where(F.col("batch_id").isin(batches)).drop("batch_id")
                 .join(touched, "file_name", "left_semi"))
        lookup = regrouped_name_lookup(wh.species, wh.species_synonyms, wh.group_overrides)
        rows = resolve_status(status_lines(lines, wh.species_groups), wh.fishing_areas, lookup, wh.status_codes)
        write_batch(rows, f"{state}/current", batch_id)

    stream = read_stream(spark, table_path(data_dir, "landed_lines"), batch_size)
    return stream.writeStream.foreachBatch(load).option("checkpointLocation", f"{state}/checkpoint")


def current_status_stream_load(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """The current assessment set kept equal to a full reload of the status sources seen."""
    state = state or state_folder(spark, "current_status", os.path.abspath(data_dir))
    run_available(start_current_status_stream(spark, data_dir, state))
    wh = Warehouse(spark, data_dir)
    none = resolve_status(status_lines(wh.landed_lines.where(F.lit(False)), wh.species_groups), wh.fishing_areas,
                          regrouped_name_lookup(wh.species, wh.species_synonyms, wh.group_overrides), wh.status_codes)
    if not exists(spark, f"{state}/current"):
        return none
    rows = spark.read.schema(f"{none.schema.toDDL()}, batch_id bigint").parquet(f"{state}/current")
    newest = rows.groupBy("file_name").agg(F.max("batch_id").alias("batch_id"))
    return rows.join(broadcast_checked(newest), ["file_name", "batch_id"], "left_semi").drop("batch_id")


def start_assessment_stream(spark: SparkSession, data_dir: str, state: str, batch_size: int = BATCH_SIZE):
    rows = read_stream(spark, table_path(data_dir, "assessments"), batch_size)
    counted = st.counted_rows(st.history_rows(rows)).where(F.col("area_id").isNotNull())
    totals = st.partial_sums(counted, ["area_id"])

    def save(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{state}/totals/v={batch_id:012d}")

    return (totals.writeStream.outputMode("complete").foreachBatch(save)
            .option("checkpointLocation", f"{state}/checkpoint"))


def assessment_stream_status_summary(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Status shares per area from running totals over every assessment row that arrived."""
    state = state or state_folder(spark, "assessment_status", os.path.abspath(data_dir))
    run_available(start_assessment_stream(spark, data_dir, state))
    wh = Warehouse(spark, data_dir)
    a = wh.fishing_areas.select(F.col("id").alias("area_id"), F.col("ar_code").alias("area_code"))
    if exists(spark, f"{state}/totals"):
        latest = spark.read.parquet(f"{state}/totals").agg(F.max("v")).first()[0]
        totals = spark.read.parquet(f"{state}/totals/v={latest:012d}")
    else:
        totals = st.partial_sums(st.counted_rows(wh.assessments.where(F.lit(False))), ["area_id"])
    joined = a.join(totals, "area_id", "left")
    return st.shares(st.merge_partials(joined, ["area_code"])).select(*st.SUMMARY_COLUMNS)
