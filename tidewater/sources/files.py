"""Reading landed text files: delimited files by position, and any text as numbered lines.

Both readers accept LF and CRLF, and a last line without a line end.  Both split large
files over several tasks.  A delimited file may hold line ends inside quotes, so a task
that starts in its middle cannot tell whether it is inside a quoted field.  Files with
such fields are found first and take a way of their own, see :func:`_quoted_records`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.fill import fill_down, running_sum
from ..operators.joins import broadcast_checked
from ..session import cut_lineage
from .landed import CSV_OPTIONS

CAPTURE_FIELDS = ["country_code", "species_code", "area_code", "unit", "period", "value", "status"]
NULL_TEXT = "\\N"

# Quoted text up to its closing quote, a whole field, and what leads to a field still open at the end of the line.
_QUOTED = '(?:[^"]++|"")*+'
_FIELD = f'(?:"{_QUOTED}"[^,]*+|[^",][^,]*+|)'
_OPENS = f'(?:{_FIELD},)*+"{_QUOTED}\\z'
# Whether the text after a line is inside quotes, if the text before it is not, or if it is.
OPEN_AFTER_PLAIN = f"^{_OPENS}"
OPEN_AFTER_QUOTED = f'^{_QUOTED}(?:\\z|"[^,]*+,{_OPENS})'


def read_delimited(spark: SparkSession, path: str, fields: list[str]) -> DataFrame:
    """Rows of all comma-separated files below ``path``, as text, with ``file_name`` and ``landed_at``.

    Fields are bound by position and the header line is skipped.  Spaces and line
    ends inside quotes are kept, ``\\N`` is NULL, and a field that is empty or missing is
    the empty text.  Blank lines are skipped.
    """
    lines = (spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(path)
             .select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_name").alias("file_name"),
                     F.col("_metadata.file_block_start").alias("block"),
                     F.col("_metadata.file_modification_time").alias("landed_at"), F.col("value").alias("line")))
    quoted = cut_lineage(lines.where(F.col("line").rlike(OPEN_AFTER_PLAIN)).select("path").distinct())
    schema = ", ".join(f"`{f}` string" for f in fields)
    rows = (spark.read.schema(schema).options(**CSV_OPTIONS, header=True, recursiveFileLookup=True).csv(path)
            .select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_name").alias("file_name"),
                    F.col("_metadata.file_modification_time").alias("landed_at"), *fields))
    if not quoted.isEmpty():
        quoted = broadcast_checked(quoted)
        records = _quoted_records(lines.join(quoted, "path", "left_semi"))
        parsed = records.select("path", "file_name", "landed_at", F.from_csv("record", schema, CSV_OPTIONS).alias("f"))
        rows = rows.join(quoted, "path", "left_anti").unionByName(parsed.select("path", "file_name", "landed_at", "f.*"))
    texts = [F.when(F.col(f).isNull(), "").when(F.col(f) != NULL_TEXT, F.col(f)).alias(f) for f in fields]
    return rows.select("file_name", *texts, "landed_at")


def _quoted_records(lines: DataFrame) -> DataFrame:
    """The records of files with line ends inside quotes, without their headers.

    What a line does to the text after it is one of four things: it leaves it inside or
    outside quotes as it was, it turns that round, or it settles it either way.  So whether
    a line ends inside quotes follows from the last settling line before it and the number
    of turns since.  Both are carried along the file in chunks.
    """
    after_plain = F.col("line").rlike(OPEN_AFTER_PLAIN).cast("int")
    after_quoted = F.col("line").rlike(OPEN_AFTER_QUOTED).cast("int")
    marked = _numbered(lines).withColumns({"_plain": after_plain, "_quoted": after_quoted})
    turned = running_sum(marked.withColumn("_turn", (F.col("_plain") > F.col("_quoted")).cast("int")),
                         "path", "line_no", "_turn", "_turns")
    settled = turned.withColumn("_settled", F.when(F.expr("_plain = _quoted"), F.expr("_plain - _turns")))
    state = fill_down(settled, "path", "line_no", {"_base": "_settled"})
    ended = state.withColumn("_end", F.when(F.expr("pmod(coalesce(_base, 0) + _turns, 2) = 0"), F.col("line_no")))
    owned = (fill_down(ended, "path", "line_no", {"_last": "_end"}, before=True)
             .withColumn("_first", F.coalesce("_last", F.lit(0)) + 1).where("_first > 1"))
    whole = F.expr("_end IS NOT NULL AND _first = line_no")
    parts = F.array_sort(F.collect_list(F.struct("line_no", "line")))
    joined = (owned.where(~whole).groupBy("path", "file_name", "landed_at", "_first")
              .agg(F.array_join(parts["line"], "\n").alias("line")))
    names = ["path", "file_name", "landed_at", "line"]
    record = F.regexp_replace("line", "\r\\z", "")
    return (owned.where(whole).select(*names).unionByName(joined.select(*names))
            .where(F.trim(record) != "").withColumn("record", record))


def read_capture_files(spark: SparkSession, path: str) -> DataFrame:
    """Global capture files in the columns of ``catch_records``; ``line_no`` is NULL."""
    return read_delimited(spark, path, CAPTURE_FIELDS).withColumn("line_no", F.lit(None).cast("bigint"))


def _numbered(lines: DataFrame) -> DataFrame:
    """``lines`` of files read in blocks (``path``, ``block``), with ``line_no`` from 1 in each file.

    A line's number is its place in its block plus the lines of the blocks before,
    so no task needs a whole file.
    """
    placed = cut_lineage(lines.withColumn("place", F.monotonically_increasing_id()))
    blocks = placed.groupBy("path", "block").agg(F.min("place").alias("first"), F.count("*").alias("lines"))
    before = F.expr("sum(lines) OVER (PARTITION BY path ORDER BY block) - lines")
    return (placed.join(blocks.withColumn("before", before), ["path", "block"])
            .withColumn("line_no", F.expr("before + place - first + 1")).drop("block", "place", "first", "lines", "before"))


def read_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the files ``folder/<kind>/<name>`` in the columns of ``landed_lines``."""
    lines = spark.read.text(f"{folder.rstrip('/')}/*/*").select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"),
        F.col("_metadata.file_modification_time").alias("landed_at"), F.col("value").alias("line"))
    # A plus sign in a path stands for itself, not for a space.
    name = F.url_decode(F.replace(F.regexp_extract("path", "[^/]+/[^/]+$", 0), F.lit("+"), F.lit("%2B")))
    return _numbered(lines).select(name.alias("file_name"), "line_no", "line", "landed_at")
