import random

from tidewater.llm.line_dedup import remove_repeated_lines


def brute_force(rows):
    """The same clean-up with a dictionary of windows, document by document."""
    seen, out = {}, {}
    for doc_id, text in sorted(rows):
        lines = (text or "").split("\n")
        filled = [i for i, line in enumerate(lines) if line.strip(" \t\n\v\f\r")]
        gone = set()
        n, words = len(filled), [len(lines[i].split()) for i in filled]
        spans = [(s, min(n, 3)) for s in range(max(n - 2, min(n, 1)))]
        spans += [(s, 1) for s in range(n) if n > 1 and words[s] > 50]
        spans += [(s, 2) for s in range(n - 1) if n > 2 and max(words[s:s + 2]) <= 50 < sum(words[s:s + 2])]
        for s, width in spans:
            window = tuple(lines[i] for i in filled[s:s + width])
            if window in seen:
                gone.update(filled[s:s + width])
            seen.setdefault(window, (doc_id, s))
        out[doc_id] = (None if text is None else "\n".join(x for i, x in enumerate(lines) if i not in gone), len(gone))
    return out


def test_matches_brute_force(spark):
    rng = random.Random(3)
    rows = [(n, "\n".join(rng.choice("abcde") * rng.choice([1, 1, 2]) if rng.random() < 0.9 else rng.choice(["", " \t"])
                          for _ in range(rng.choice([1, 2, 3, 7, 30])))) for n in range(150)]
    rows += [(150, None), (151, ""), (152, "\n\n"), (153, "é\n" * 5000), (154, "é\n" * 3)]
    found = remove_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string"), count_as="gone")
    assert {r.doc_id: (r.text, r.gone) for r in found.collect()} == brute_force(rows)


def test_long_passages_in_few_lines(spark):
    rng = random.Random(4)
    passages = [" ".join(rng.choice("abcdefgh") for _ in range(n)) for n in (20, 25, 26, 30, 50, 51, 51, 80)]
    rows = [(n, "\n".join(rng.choice([*passages, "", f"own {n} {k}"]) for k in range(rng.choice([1, 2, 3, 9])))) for n in range(200)]
    found = remove_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string"), count_as="gone")
    assert {r.doc_id: (r.text, r.gone) for r in found.collect()} == brute_force(rows)
    around = [(0, f"first\n{passages[-1]}\nlast"), (1, f"other\n{passages[-1]}\nend"), (2, f"{passages[3]}\n{passages[2]}\nx"),
              (3, f"y\n{passages[3]}\n{passages[2]}"), (4, passages[-1])]
    found = remove_repeated_lines(spark.createDataFrame(around, "doc_id bigint, text string"))
    assert [r.text for r in found.sort("doc_id").collect()] == [around[0][1], "other\nend", around[2][1], "y", ""]


def test_odd_rows(spark):
    schema = "doc_id bigint, text string, mark string, repeats int, document string"
    passage = "one\ntwo\nthree"
    rows = [(4, passage, "x", 1, None), (4, passage, None, None, None), (5, passage, "y", 2, "z"), (None, "own", "n", 3, "m")]
    found = remove_repeated_lines(spark.createDataFrame(rows, schema))
    assert found.columns == ["doc_id", "text", "mark", "repeats", "document"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [rows[0], rows[1], (5, "", "y", 2, "z"), rows[3]], key=str)
    assert remove_repeated_lines(spark.createDataFrame([], schema)).count() == 0
