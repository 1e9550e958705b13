"""Carrying values and sums down an ordered text, split across many tasks.

Sectioned reports set a value on one line (a section header, a species
label) that holds for the lines after it.  A window over a whole file would
sort and buffer that file in one task, so the file is cut into chunks of
consecutive line numbers instead: the last value set in each chunk is found
with a grouped aggregate, carried across chunks with a window over the small
per-chunk table, and then carried within each chunk by a window partitioned
by (file, chunk).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CHUNK_LINES = 200_000


def fill_down(df: DataFrame, partition: str, order: str, values: dict[str, str],
              chunk_lines: int = CHUNK_LINES, before: bool = False) -> DataFrame:
    """Add, for each ``out: src`` of ``values``, the last non-NULL ``src`` at or before each row.

    Rows are ordered by the integer ``order`` column within ``partition``.  With
    ``before``, a row's own value does not count.
    """
    chunked = df.withColumn("_chunk", F.floor(F.col(order) / F.lit(chunk_lines)))
    last_in_chunk = chunked.groupBy(partition, "_chunk").agg(
        *[F.max_by(F.col(src), F.when(F.col(src).isNotNull(), F.col(order))).alias(f"_c_{out}")
          for out, src in values.items()])
    earlier = Window.partitionBy(partition).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = last_in_chunk.select(
        partition, "_chunk", *[F.last(f"_c_{out}", ignorenulls=True).over(earlier).alias(f"_in_{out}")
                               for out in values])
    within = Window.partitionBy(partition, "_chunk").orderBy(order).rowsBetween(
        Window.unboundedPreceding, -1 if before else 0)
    out = chunked.join(carried, [partition, "_chunk"], "left")
    for name, src in values.items():
        out = out.withColumn(name, F.coalesce(F.last(F.col(src), ignorenulls=True).over(within),
                                              F.col(f"_in_{name}")))
    return out.drop("_chunk", *[f"_in_{n}" for n in values])


def running_sum(df: DataFrame, partition: str, order: str, value: str, out: str,
                chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """Add ``out``, the sum of ``value`` over all rows of ``partition`` up to each row, in the order of ``order``."""
    chunked = df.withColumn("_chunk", F.floor(F.col(order) / F.lit(chunk_lines)))
    earlier = Window.partitionBy(partition).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    sums = chunked.groupBy(partition, "_chunk").agg(F.sum(value).alias("_own"))
    carried = sums.select(partition, "_chunk", F.coalesce(F.sum("_own").over(earlier), F.lit(0)).alias("_in"))
    within = Window.partitionBy(partition, "_chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return (chunked.join(carried, [partition, "_chunk"])
            .withColumn(out, F.col("_in") + F.sum(value).over(within)).drop("_chunk", "_in"))
