"""Column expressions for cleaning and comparing landed text.

Every function here returns a ``Column`` built from Spark's own SQL functions,
so it stays inside whole-stage code generation and needs no Python worker.
"""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _accent_table() -> tuple[str, str]:
    """Pairs of (accented letter, plain letter) for Latin letters.

    Built by rule rather than listed: every code point of the Latin blocks
    whose canonical decomposition is one ASCII letter followed only by
    combining marks maps to that letter.  Letters such as ``ø`` or ``ł`` that
    do not decompose are kept, as an accent-stripping collation keeps them.
    """
    accented, plain = [], []
    for cp in (*range(0xC0, 0x250), *range(0x1E00, 0x1F00)):
        ch = chr(cp)
        parts = unicodedata.normalize("NFD", ch)
        if (
            len(parts) > 1
            and parts[0].isascii()
            and parts[0].isalpha()
            and all(unicodedata.combining(p) for p in parts[1:])
        ):
            accented.append(ch)
            plain.append(parts[0])
    return "".join(accented), "".join(plain)


ACCENTED, PLAIN = _accent_table()
# Accents that stand as characters of their own; they have no plain letter and so are removed.
COMBINING = "".join(map(chr, range(0x300, 0x370)))


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def match_key(c: Column | str) -> Column:
    """Key under which two texts are equal when they differ only in case or accents.

    Spaces and punctuation still count.  Used as a plain binary join or
    grouping key, so joins on it can be broadcast or hashed like any string.
    Most texts are ASCII, which has no accents, and skip their slow replacement.
    """
    lowered = F.lower(col_of(c))
    return (F.when(F.octet_length(lowered) == F.char_length(lowered), lowered)
            .otherwise(F.translate(lowered, ACCENTED + COMBINING, PLAIN.lower())))


def pad_area_code(c: Column | str) -> Column:
    """Prefix ``0`` to an area code that is exactly one character long.

    Longer codes, empty codes and codes with spaces are left as they are
    (``lpad`` would cut ``123`` to ``12``).
    """
    c = col_of(c)
    return F.when(F.char_length(c) == 1, F.concat(F.lit("0"), c)).otherwise(c)


def strip_name_punctuation(c: Column | str) -> Column:
    """Remove commas and full stops, and nothing else."""
    return F.translate(col_of(c), ",.", "")


_INTEGER = r"^[+-]?[0-9]+\z"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def parse_int(c: Column | str, kind: str = "int") -> Column:
    """Integer from text: optional sign and digits once surrounding spaces go.

    ``2019.0``, the empty text and anything else give NULL instead of failing
    the load; values outside the range of ``kind`` also give NULL.
    """
    t = F.trim(col_of(c))
    return F.when(t.rlike(_INTEGER), t.try_cast(kind))


def parse_number(c: Column | str) -> Column:
    """Number from text: a plain decimal once surrounding spaces go, else NULL.

    ``-``, ``...``, ``1 234``, ``12,5``, ``n/a`` and ``NA`` give NULL, as do
    spellings such as ``NaN`` or ``1e3`` that a plain cast would accept.
    """
    t = F.trim(col_of(c))
    return F.when(t.rlike(_DECIMAL), t.try_cast("double"))


def location_name(label: Column | str, common: Column | str, area_code: str = "31",
                  unit: str = "total landings") -> Column:
    """Place name derived from a series label such as ``Area31_Red_fish_North_total_landings``.

    In order: remove every ``Area<code>``, turn ``_`` into spaces, remove every
    occurrence of the common name, remove the unit, trim.  Replacements are
    case-sensitive and a NULL common name gives NULL.
    """
    s = F.replace(col_of(label), F.lit(f"Area{area_code}"), F.lit(""))
    s = F.replace(s, F.lit("_"), F.lit(" "))
    s = F.replace(s, col_of(common), F.lit(""))
    s = F.replace(s, F.lit(unit), F.lit(""))
    return F.when(col_of(common).isNotNull(), F.trim(s))


def location_code(area_code: str, common: Column | str, place: Column | str) -> Column:
    """``Area<code>_<common>_<place>`` with spaces as ``_``; NULL if a part is NULL."""
    def under(c: Column) -> Column:
        return F.replace(c, F.lit(" "), F.lit("_"))
    return F.concat(F.lit(f"Area{area_code}_"), under(col_of(common)), F.lit("_"), under(col_of(place)))


def label_common_name(c: Column | str) -> Column:
    """Common name of a ``Common (Scientific)`` label: the text before its last ``(``.

    A label without ``(`` is returned whole; a trailing space is kept.
    """
    c = col_of(c)
    return F.when(F.instr(c, "(") > 0, F.regexp_extract(c, r"^(.*)\(", 1)).otherwise(c)


def label_scientific_name(c: Column | str) -> Column:
    """Scientific name of a ``Common (Scientific)`` label.

    The text after the first ``(``, cut at its last ``)``; without a ``(``
    or without a later ``)`` the respective cut is skipped.
    """
    c = col_of(c)
    after = F.when(F.instr(c, "(") > 0, F.regexp_extract(c, r"^[^(]*\((.*)$", 1)).otherwise(c)
    return F.when(F.instr(after, ")") > 0, F.regexp_extract(after, r"^(.*)\)", 1)).otherwise(after)


def section_group(c: Column | str) -> Column:
    """Group code of a section header such as ``ISSCAAP 61``: its first run of digits and colons."""
    c = col_of(c)
    return F.when(c.startswith("ISSCAAP"), F.regexp_extract(c, r"[0-9:]+", 0))


def source_area(source: Column | str) -> Column:
    """Area of a source name ``<digits><non-digits><digits><rest>``: the second digit run."""
    return F.nullif(F.regexp_extract(col_of(source), r"^[0-9]+[^0-9]+([0-9]+)", 1), F.lit(""))


def source_group(source: Column | str) -> Column:
    """Species group of a source name: the non-digits right after the second digit run."""
    return F.regexp_extract(col_of(source), r"^[0-9]+[^0-9]+[0-9]+([^0-9]*)", 1)


def base_name(path: Column | str, suffix: str = ".csv") -> Column:
    """File name without its folders and without a trailing ``suffix``."""
    name = F.regexp_extract(col_of(path), r"([^/]*)$", 1)
    return F.regexp_replace(name, re.escape(suffix) + "$", "") if suffix else name
