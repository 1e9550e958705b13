"""Continuous capture loads: each landed capture line loaded exactly once, surviving restarts.

Capture lines are read as a stream of Parquet files in arrival order.  Each
micro-batch drops the lines whose (file, line) key an earlier batch already
took, resolves the new ones exactly as the batch load does and appends them
to the capture fact under its batch id.  The same
first-arrival lines feed a running audit of unresolved species codes.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import match_key
from ..operators.joins import broadcast_checked
from ..operators.lookups import code_lookup
from ..plans.captures import resolve_capture_lines, stage_capture_lines
from ..session import cut_lineage
from ..sources.tables import Warehouse, table_path
from .runs import BATCH_SIZE, first_arrivals, read_stream, run_available, staged_lines, state_folder, write_batch


def start_capture_stream(spark: SparkSession, data_dir: str, state: str, batch_size: int = BATCH_SIZE):
    """The capture stream writer: facts, parse audit and unknown-code deltas per batch."""
    wh = Warehouse(spark, data_dir)

    def load(batch: DataFrame, batch_id: int) -> None:
        lookup = code_lookup(wh.species, wh.species_synonyms)
        single, again = first_arrivals(spark, batch, batch_id, state)
        write_batch(again, f"{state}/lines", batch_id)  # which copy counts is settled once
        kept = staged_lines(spark, batch, state).where(F.col("batch_id") == batch_id)
        lines = single.unionByName(kept.drop("batch_id"))
        write_batch(resolve_capture_lines(lines, wh.fishing_areas, lookup), f"{state}/facts", batch_id)
        per_code = cut_lineage(stage_capture_lines(lines).groupBy("species_code").agg(
            F.count_if(F.col("year").isNull()).alias("bad_periods"),
            F.count_if(F.col("biomass").isNull()).alias("bad_values"), F.count(F.lit(1)).alias("rows")))
        audit = {"bad_periods": "bad_periods", "bad_values": "bad_values", "lines": "rows"}
        write_batch(per_code.agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(name) for name, c in audit.items())),
                    f"{state}/parse_audit", batch_id)
        keys = broadcast_checked(lookup.select(match_key("code").alias("_k")).distinct())
        unknown = per_code.join(keys, match_key(per_code["species_code"]) == keys["_k"], "left_anti")
        write_batch(unknown.select("species_code", "rows"), f"{state}/unknown_codes", batch_id)

    stream = read_stream(spark, table_path(data_dir, "catch_records"), batch_size)
    return stream.writeStream.foreachBatch(load).option("checkpointLocation", f"{state}/checkpoint")


def run_capture_stream(spark: SparkSession, data_dir: str, state: str | None = None) -> str:
    state = state or state_folder(spark, "captures", os.path.abspath(data_dir))
    run_available(start_capture_stream(spark, data_dir, state))
    return state


def capture_stream_load(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Capture facts loaded by the stream: each (file, line) once, as the batch load resolves it."""
    state = run_capture_stream(spark, data_dir, state)
    return spark.read.parquet(f"{state}/facts").drop("batch_id")


def capture_stream_unknown_codes(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Running audit of unresolved species codes over the lines the stream has taken."""
    state = run_capture_stream(spark, data_dir, state)
    deltas = spark.read.parquet(f"{state}/unknown_codes")
    return deltas.groupBy("species_code").agg(F.sum("rows").cast("bigint").alias("rows"))
