import random
import re
from collections import Counter

from tidewater.llm.quality_rules import clean_documents, measure_quality

ARTICLE = ("The harbour was rebuilt after the storm, and boats came back within a year. Its new privacy policy "
           "was read out at the town meeting, where most of those present had questions about fees and berths.")


def test_only_lines_made_of_page_notices_fail(spark):
    texts = [ARTICLE, f"{ARTICLE}\nClick here for our Terms of Use.\nAll rights reserved."]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert [r.text for r in clean_documents(rows).orderBy("doc_id").collect()] == [ARTICLE, ARTICLE]


def brute_force(text):
    """Words, their characters, symbols, repeated lines, words in repeated windows, and whether the text fails by these."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated),
            len(words) < 20 or 100 * len(repeated) > 30 * len(words))


def test_measures_match_brute_force(spark):
    rng = random.Random(12)
    texts = [None, "", " \n\t", "\n\n", "é 漢字\u00a0x 🙂", "a b c d e f g h " * 5000, "x" * 100_000, ARTICLE, ARTICLE, f"{ARTICLE}\n{ARTICLE}"]
    texts += ["".join(rng.choice(["a", "b", "né", "#", "<p>", "|"]) + rng.choice([" ", " ", "  ", "\n", "\r\n", ""])
                      for _ in range(rng.choice([3, 30, 300]))) for _ in range(300)]
    schema = "doc_id bigint, text string, kept string, n_words int"
    rows = spark.createDataFrame([(n, t, "x", None) for n, t in enumerate(texts)], schema)
    found = measure_quality(rows).orderBy("doc_id").collect()
    assert [tuple(r)[1:7] for r in found] == [brute_force(t) for t in texts]
    assert not any(r.kept and r.base_failed for r in found)
    kept = clean_documents(rows)
    assert kept.columns == rows.columns and {r.doc_id for r in kept.collect()} == {r.doc_id for r in found if r.kept}
    assert measure_quality(rows.limit(0)).count() == 0 and clean_documents(rows.limit(0)).count() == 0
