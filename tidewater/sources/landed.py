"""Landed files held as numbered lines, and their positional layouts.

Small source files (areas, species lists, watchlists, references, result
files, current-status sources, Tier 1 reports and Tier 2 series) are kept as
rows ``(file_name, line_no, line, landed_at)``.  Each layout is bound by
position; the header line is skipped, never interpreted.  Splitting uses
Spark's own CSV parser (``from_csv``) so the work stays in the JVM and scales
with the number of lines, not with the number of files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Positional fields of each landed layout, in file order.
AREA_FIELDS = [f"f{i}" for i in range(1, 26)]
SPECIES_FIELDS = [f"f{i}" for i in range(1, 15)]
WATCHLIST_FIELDS = ["area_code", "scientific_name"]
REFERENCE_FIELDS = ["id", "citation", "publication_doi", "contact", "data_doi_url", "status"]
RESULT_FIELDS = ["area_code", "tier", "group_name", "scientific_name", "status",
                 "ffmsy", "bbmsy", "uncertainty", "year", "reference_id"]
STATUS_FIELDS = ["stock", "scientific_name", "variable", "year", "mean", "sd",
                 "lower", "upper", "status_label"]
TIER1_FIELDS = ["label", "location", "location_id", "status", "assessed",
                "reference_group_id", "year"]
TIER2_CATCH_FIELDS = ["stock", "scientific_name", "common_name", "year", "catch", "label"]
TIER2_EFFORT_FIELDS = ["stock", "scientific_name", "common_name", "year", "catch", "effort", "label"]
TIER2_INDEX_FIELDS = ["stock", "scientific_name", "common_name", "year", "catch", "index_value", "label"]
TIER2_IDEFF_FIELDS = ["stock", "scientific_name", "common_name", "year", "catch", "effort",
                      "index_value", "label"]

# CSV dialect of the landed files: comma separated, optional double quotes,
# a doubled quote inside quotes stands for one quote.
CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}


def kind_of(file_name: Column | str) -> Column:
    """Kind of a landed file: the text before the first ``/`` of its path."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.substring_index(c, "/", 1)


def lines_of_kind(landed: DataFrame, kind: str, name_like: str | None = None) -> DataFrame:
    """Lines of landed files under ``kind/``, optionally with a base name matching ``name_like``.

    The filter is on the path column only, so it is pushed to the Parquet scan.
    """
    out = landed.where(F.col("file_name").startswith(kind + "/"))
    if name_like is not None:
        out = out.where(F.regexp_extract("file_name", r"([^/]*)$", 1).like(name_like))
    return out


def data_lines(landed: DataFrame) -> DataFrame:
    """Every line after the header (line 1)."""
    return landed.where(F.col("line_no") > 1)


def split_csv(lines: DataFrame, fields: list[str], keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Split ``line`` into ``fields`` by position as CSV.

    Missing fields and empty fields become the empty text, extra fields are
    dropped, and quoted fields may hold commas and doubled quotes.
    """
    schema = ", ".join(f"`{f}` string" for f in fields)
    parsed = lines.select(*keep, F.from_csv("line", schema, CSV_OPTIONS).alias("_f"))
    return parsed.select(*keep, *[F.coalesce(F.col(f"_f.`{f}`"), F.lit("")).alias(f) for f in fields])


def split_plain(lines: DataFrame, fields: list[str], keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Split ``line`` on commas with no quote handling into at most ``len(fields)`` parts.

    The last part keeps any further commas; missing parts are the empty text.
    """
    parts = F.split(F.col("line"), ",", len(fields))
    return lines.select(*keep, *[F.coalesce(F.get(parts, i), F.lit("")).alias(f)
                                 for i, f in enumerate(fields)])


# Reference SQL (DuckDB) for the same CSV split: a list of fields of ``line``,
# quotes removed and doubled quotes undone.
CSV_FIELDS_SQL = (
    "list_transform(regexp_extract_all(line || ',', '(\"(?:[^\"]|\"\")*\"|[^\",]*),', 1), "
    "lambda f: CASE WHEN f LIKE '\"%\"' AND length(f) >= 2 THEN replace(f[2:-2], '\"\"', '\"') ELSE f END)"
)
