"""Labelled documents to learn from, and those held out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(folds: int, held: int) -> Column:
    """Whether a ``doc_id`` is in the fold kept for testing; false without an id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == held, F.lit(False))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, folds: int, held: int, each: int) -> DataFrame:
    """``doc_id``, ``label`` and ``text`` of up to ``each`` documents with label 1 and as many with 0.

    They come from outside the held-out fold, in the order of a hash of their
    id.  The chosen ids are broadcast, which ``each`` bounds.
    """
    usable = labels.where(~held_out(folds, held)).select("doc_id", (F.col(label) == 1).alias("label"))
    classes = [usable.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(each)
               for value in (True, False)]
    chosen = classes[0].union(classes[1])
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "label", "text")
