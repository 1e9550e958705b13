"""Join helpers: size-checked broadcasts and NULL-safe key joins.

Dimension lookups (areas, species, synonyms, groups, status codes) are small
and bounded by the reference lists, while facts and landed feeds grow with
the data.  A lookup is broadcast only after its row count has been checked
against a limit; above the limit the join is left to Spark's shuffle joins,
where adaptive execution can still split skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage

# Largest number of rows a side may have to be shipped whole to every task.
BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_checked(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap for a
    large side; a side over the limit is returned unmarked and joined by
    shuffling both sides on the key.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def broadcast_kept(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Like :func:`broadcast_checked`, for a side that is expensive to compute, such as joins of joins.

    It is computed once and written to the shared checkpoint folder, which the
    count and the join both read.  Nothing stays in the executors' memory.
    """
    return broadcast_checked(cut_lineage(df), max_rows)


def null_safe_key(keys: list[str]) -> Column:
    """One join key for several columns, under which two NULLs are equal.

    A struct is never NULL itself.  Joining on it is a plain hash join on one key, where
    ``<=>`` on each column would make Spark build two keys and two runtime filters per column.
    """
    return F.struct(*keys)


def rows_not_in(rows: DataFrame, target: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``rows`` whose ``keys`` match no row of ``target``, NULLs equal.

    ``target`` is first narrowed to the keys present in ``rows`` with a semi-join,
    so a large target is scanned once and never shuffled whole when the batch is
    small.  ``rows`` is computed once; repeats within it survive.
    """
    rows = cut_lineage(rows.withColumn("_key", null_safe_key(keys)))
    batch_keys = broadcast_checked(rows.select("_key").distinct())
    stored = target.select(null_safe_key(keys).alias("_key")).join(batch_keys, "_key", "left_semi")
    return rows.join(broadcast_kept(stored.distinct()), "_key", "left_anti").drop("_key")
