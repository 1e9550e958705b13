"""Merged series against SQL, and suggested names against a comparison of all names with all."""

import os
import random
import unicodedata

import pytest
from tidewater.operators.lookups import alias_table
from tidewater.plans import series_merge, suggestions
from tidewater.sources.tables import Warehouse


def test_measures_come_from_the_newest_line_with_a_number(spark):
    # made-up lines of one series, and one whose year cannot be read
    rows = [("tier2/a/Area31_catch_1.csv", 2, "s,Alpha,Red,2000,5,Lab", 1), ("tier2/a/Area31_ideff_1.csv", 2, "s,alpha,Red,2000,NA,7,8,LAB", 2),
            ("tier2/a/Area31_index_1.csv", 2, 's,Alpha,Red,2000,6,"9",Lab', 1), ("tier2/a/other.csv", 2, "s,Alpha,Red,2001,5,Lab", 9),
            ("tier2/a/Area31_catch_2.csv", 3, "s,Alpha,Red,20x,5,Lab", 9)]
    table = spark.createDataFrame(rows, "file_name string, line_no bigint, line string, day int").selectExpr(
        "file_name", "line_no", "line", "timestamp_seconds(day) AS landed_at")
    lines = series_merge.measured_lines(table, table.limit(0))
    assert sorted(map(tuple, series_merge.merged_series(lines).collect())) == [
        ("LAB", "Alpha", 2000, 6.0, 7.0, 8.0), ("LAB", "Alpha", 2001, None, None, None)]
    assert [tuple(r) for r in series_merge.disagreeing_catches(lines).collect()] == [(2000, "LAB", "Alpha", 5.0, 6.0)]
    older = series_merge.merged_series(series_merge.measured_lines(table, table.where("file_name LIKE '%catch%'")))
    assert older.where("year = 2000").first()["catch"] == 5.0


def plain(name):
    letters = unicodedata.normalize("NFD", name.lower())
    return "".join(c for c in letters if not unicodedata.combining(c) and c not in ",.").strip(" ")


def errors_to_a_beginning(known, text):
    """Fewest single-letter changes that turn ``known`` into some beginning of ``text``."""
    row = list(range(len(text) + 1))
    for i, k in enumerate(known, 1):
        row, before = [i], row
        for j, t in enumerate(text, 1):
            row.append(min(before[j] + 1, row[j - 1] + 1, before[j - 1] + (k != t)))
    return min(row)


def plain_suggestions(unmatched, known):
    found = set()
    for text in unmatched:
        near = [(errors_to_a_beginning(plain(n), plain(text)), -len(plain(n)), stock, n) for stock, n in known if len(plain(n)) >= 5]
        best = min((r[:2] for r in near), default=(9,))
        if best[0] > 2:
            found.add((text, None, None, None))
        for stock in {r[2] for r in near if r[:2] == best and best[0] <= 2}:
            found.add((text, stock, min(r[3] for r in near if r[:2] == best and r[2] == stock), best[0]))
    return found


def test_suggestions_equal_comparing_all_names(spark):
    draw = random.Random(3)
    known = [(i % 50, "".join(draw.choices("abcé ,", k=draw.randrange(3, 16)))) for i in range(120)]
    unmatched = {"", "zzzzzzzz"}
    for _, name in known * 3:
        text = list(name)
        for _ in range(draw.randrange(4)):
            at = draw.randrange(len(text) + 1)
            text[at:at + draw.randrange(2)] = draw.choices("abce", k=draw.randrange(2))
        unmatched.add("".join(text) + draw.choice(["", " (a remark)"]))
    got = suggestions.suggest_names(
        spark.createDataFrame([(u,) for u in unmatched], "scientific_name string"),
        spark.createDataFrame([*known, (None, "aaaaaaaa"), (1, None)], "stock_id bigint, name string"))
    assert got.count() == len({tuple(r) for r in got.collect()})
    assert {tuple(r) for r in got.collect()} == plain_suggestions(unmatched, known)


def test_every_unmatched_name_has_a_row(spark, odd):
    wh = Warehouse(spark, odd)
    names = {r[0] for r in suggestions.unmatched_names(wh).collect()}
    got = suggestions.suggest_species_names(spark, odd).collect()
    assert names and {r.scientific_name for r in got} == names and any(r.stock_id for r in got)
    known = {(r.stock_id, r.name) for r in alias_table(wh.species, wh.species_synonyms).collect()}
    assert {(r.stock_id, r.suggested_name) for r in got if r.stock_id} <= known
