"""Dense new ids for appended rows, assigned without funnelling rows through one task.

Rows are range-partitioned on their order columns, numbered within each
partition, and shifted by the row count of all earlier partitions.  Only the
per-partition counts (one row per partition) are brought together, and they
are broadcast back; the rows themselves stay spread over the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage


def next_id(existing: DataFrame, id_col: str = "id") -> int:
    """Largest id in ``existing`` (0 when empty); one scalar travels to the driver."""
    row = existing.agg(F.max(id_col).alias("m")).first()
    return int(row["m"] or 0)


def assign_ids(rows: DataFrame, id_col: str, start: int, order_cols: list[str]) -> DataFrame:
    """``rows`` with ``id_col`` = ``start`` + 1, 2, ... in the order of ``order_cols``.

    ``order_cols`` must order the rows totally, so that ids do not depend on
    partitioning and a recomputed partition gets the same ids.
    """
    # Partition numbers are written down before use: computed twice, the rows and the counts could disagree on them.
    ranged = cut_lineage(rows.repartitionByRange(*order_cols).withColumn("_pid", F.spark_partition_id()))
    numbered = ranged.withColumn("_rn", F.row_number().over(Window.partitionBy("_pid").orderBy(*order_cols)))
    counts = numbered.groupBy("_pid").agg(F.max("_rn").alias("_cnt"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"))
    out = numbered.join(F.broadcast(offsets), "_pid")
    return out.withColumn(id_col, (F.lit(start) + F.col("_off") + F.col("_rn")).cast("bigint")).drop(
        "_pid", "_rn", "_off")
