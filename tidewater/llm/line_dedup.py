"""Removal of repeated passages: windows of three lines that occur again anywhere in the corpus.

Each document is read as its lines that hold more than white space.  Every
three neighbouring lines form a window; a document of one or two such lines is
one window.  Long passages may stand in fewer lines, so a line of more than
50 words is a window of its own, and so are two neighbouring shorter lines that
have more than 50 together.  The first occurrence of a window, by ``doc_id`` and then by place,
stays.  Later ones are marked, and the lines that marked windows cover are taken
out; overlapping windows so merge to one passage.  Blank lines stay.

Rows without a ``doc_id`` come first in that order, and null texts have no
lines.  Rows that repeat ``doc_id`` and text exactly count as one document and
are treated alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.columns import given
from tidewater.sources.tables import table_path

WINDOW = 3
LONG = 50  # words; passages with more are windows also in one or two lines
FILLED = r"[^\x20\x09-\x0D]"


def _windows(lines: Column) -> Column:
    """First line and number of lines of each window, and two independent hashes of it."""

    def windows(of: Column) -> Column:
        n = F.size(of["one"])

        def window(i: Column, width: Column) -> Column:
            return F.struct((i - 1).alias("first"), width.alias("width"),
                            F.xxhash64(F.slice(of["one"], i, width)).alias("one"),
                            F.xxhash64(F.slice(of["two"], i, width)).alias("two"))

        def long_passage(i: Column) -> Column:
            here, below = of["words"][i - 1], F.get(of["words"], i)
            return (F.when((n > 1) & (here > LONG), window(i, F.lit(1)))
                    .when((n > 2) & (here <= LONG) & (below <= LONG) & (here + below > LONG), window(i, F.lit(2))))

        regular = F.transform(F.sequence(F.lit(1), F.greatest(n - WINDOW + 1, F.lit(1))),
                              lambda i: window(i, F.least(n, F.lit(WINDOW))))
        long = F.filter(F.transform(F.sequence(F.lit(1), n), long_passage), F.isnotnull)
        return F.when(n > 0, F.concat(regular, long))

    filled = F.filter(lines, lambda line: line.rlike(FILLED))
    return given(filled, lambda f: given(F.struct(
        F.transform(f, lambda line: F.xxhash64(line)).alias("one"),
        F.transform(f, lambda line: F.xxhash64(F.lit(1), line)).alias("two"),
        F.transform(f, lambda line: F.regexp_count(line, F.lit(FILLED + "+"))).alias("words")), windows))


def _covered(lines: Column, windows: Column) -> Column:
    """Places, from 0, of the lines that the given windows cover."""
    filled = F.filter(F.sequence(F.lit(0), F.size(lines) - 1), lambda i: lines[i].rlike(FILLED))
    return given(filled, lambda f: F.array_distinct(F.flatten(
        F.transform(windows, lambda w: F.slice(f, w["first"] + 1, w["width"])))))


def remove_repeated_lines(documents: DataFrame, text: str = "text", order: str = "doc_id",
                          count_as: str | None = None) -> DataFrame:
    """``documents`` without their repeated passages, in the same columns.

    ``count_as`` names a column to add with the number of lines taken out.
    """
    rows = documents.select(F.struct(*documents.columns).alias("document"))
    whole, place = F.col("document")[text], F.col("document")[order]
    rows = rows.withColumn("mark", F.struct(F.xxhash64(place, whole).alias("a"), F.xxhash64(whole, place).alias("b")))

    windows = (rows.select(place.alias("place"), "mark", F.explode(given(F.split(whole, "\n"), _windows)).alias("w"))
               .select("w.one", "w.two", F.struct("place", "mark", "w.first", "w.width").alias("at")))
    firsts = windows.groupBy("one", "two").agg(F.min("at").alias("first"), F.max("at").alias("last")).where("first < last")
    later = windows.join(firsts, ["one", "two"]).where("at > first")
    repeats = later.groupBy(F.col("at.mark").alias("mark")).agg(
        F.collect_set(F.struct("at.first", "at.width")).alias("repeats"))

    def without(lines: Column) -> Column:
        return given(_covered(lines, F.col("repeats")), lambda covered: F.struct(
            F.array_join(F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), covered),
                                     lambda i: lines[i]), "\n").alias("text"), F.size(covered).alias("n")))

    cleaned = F.when(F.col("repeats").isNotNull(), given(F.split(whole, "\n"), without))
    out = rows.join(repeats.hint("shuffle_hash"), "mark", "left")
    out = out.select("document", cleaned.alias("cleaned"))
    columns = [F.coalesce("cleaned.text", whole).alias(c) if c == text else F.col("document")[c].alias(c) for c in documents.columns]
    if count_as:
        columns.append(F.coalesce("cleaned.n", F.lit(0)).alias(count_as))
    return out.select(*columns)


def repeated_lines_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without passages that occurred before."""
    documents = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    return remove_repeated_lines(documents, count_as="removed_lines")
