import random
import re

from tidewater.llm.minhash_dedup import near_duplicates


def brute_force(rows, percent, size=5):
    """Components by comparing every pair of whole shingle sets."""
    sets = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())
        sets[doc_id] = shingles
    root = {d: d for d in sets}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {(d, len(sets[d]), find(d), find(d) == d) for d in ids}


def edited(words, n, rng):
    words = list(words)
    for _ in range(n):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return words


def test_matches_comparison_of_all_pairs(spark):
    # Made-up documents: chains and stars of near copies, exact copies and odd texts.
    rng = random.Random(5)
    rows, n = [], 0
    for family in range(12):
        words = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([6, 40, 120, 400]))]
        for copy in range(rng.choice([1, 3, 9])):
            text = edited(words, rng.choice([0, 0, 1, 1, 2]), rng)
            rows.append((n, " ".join(text).upper() if copy == 2 else "\n".join(text)))
            words = text if family % 2 else words
            n += 1
    rows += [(n, None), (n + 1, ""), (n + 2, " \t\n"), (n + 3, "one two"), (n + 4, "One  two"), (n + 5, "one"),
             (n + 6, "é " * 30000)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"), min_percent=80)
    assert {tuple(r) for r in found.collect()} == brute_force(rows, 80)


def test_group_with_one_template_is_compared_in_full(spark):
    # Made-up documents that share a long passage, so that many meet under the same keys.
    rng = random.Random(6)
    passage = [f"p{i}" for i in range(150)]
    rows = []
    for n in range(60):
        own = [f"q{rng.randrange(12)}-{i}" for i in range(4)] + [f"u{n // 3}-{i}" for i in range(15)]
        rows.append((n, " ".join(passage + own)))
    found = near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"), min_percent=90)
    assert {tuple(r) for r in found.collect()} == brute_force(rows, 90)


def test_odd_rows(spark):
    schema = "doc_id bigint, text string, component_id string, n_shingles int"
    text = "a b c d e f"
    rows = [(None, text, "x", 1), (7, text, None, None), (7, text, None, None), (9, text, None, None)]
    found = sorted((tuple(r) for r in near_duplicates(spark.createDataFrame(rows, schema)).collect()), key=str)
    assert found == [(7, 2, 7, True), (7, 2, 7, True), (9, 2, 7, False), (None, 2, None, True)]
    assert near_duplicates(spark.createDataFrame([], schema)).count() == 0


def test_pairs_at_the_threshold_link(spark):
    # In each pair, 40 of 50 different words are shared.
    words = lambda n, kinds: " ".join(f"{kind}{n}x{k}" for kind, count in kinds for k in range(count))
    rows = [(2 * n + side, words(n, [("both", 40), (own, 5)])) for n in range(4000) for side, own in enumerate(["left", "right"])]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"), shingle_words=1, min_percent=80)
    assert found.where("kept").count() == 4000
