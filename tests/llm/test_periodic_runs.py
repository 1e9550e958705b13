"""Lyndon words and runs equal those found by trying everything."""

import hashlib
import itertools
import time

import numpy as np

from tidewater.llm.periodic_runs import collapse_runs, find_runs, lyndon_lengths, run_report, window_length


def plain_lyndon(text):
    def longest(i):
        return max(j for j in range(i + 1, len(text) + 1) if all(text[i:j] < text[k:j] for k in range(i + 1, j))) - i
    return [longest(i) for i in range(len(text))]


def plain_runs(words, least_length=6, least_times=4):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(least_length, least_times * period):
                found.setdefault((start, end - start), period)  # the smallest period comes first
            start = max(end - period + 1, start + 1)
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def plain_collapse(words):
    gone = {i for s, n, p in plain_runs(words) for i in range(s + p, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def random_texts(number, seed):
    """Words from small alphabets, half of them with a repeated part."""
    rng = np.random.default_rng(seed)
    for i in range(number):
        words = rng.integers(0, rng.integers(1, 6), rng.integers(0, 60)).tolist()
        if i % 2 and words:
            part = words[:rng.integers(1, 9)]
            at = rng.integers(0, len(words) + 1)
            words[at:at] = (part * 9)[:rng.integers(1, len(part) * 9 + 1)]
        yield words


def test_lyndon_lengths_equal_plain_ones():
    for size in range(8):
        for text in itertools.product(range(3), repeat=size):
            assert lyndon_lengths(list(text)) == plain_lyndon(text)
    for text in random_texts(60, 1):
        assert lyndon_lengths(text) == plain_lyndon(text)


def test_runs_equal_plain_ones():
    for text in random_texts(1500, 2):
        for least in ((6, 4), (1, 3), (7, 3)):
            assert find_runs(np.array(text, int), *least) == plain_runs(text, *least)


def test_every_window_of_a_run_has_an_equal_one():
    for least in ((6, 4), (10, 3), (6, 3), (1, 4)):
        width = window_length(*least)
        for period in range(1, 30):
            for size in range(max(least[0], least[1] * period), 150):
                assert all(t >= period or t + period + width <= size for t in range(size - width + 1))


def test_documents_with_odd_and_repeated_rows(spark):
    texts = [" ".join(map(str, t)) for t in random_texts(200, 3)]
    texts += [None, "", " \n\t", "one", "a b " * 400, "no break " * 7, "x\x0by\x0cz " * 6, texts[1], "é É " * 4]
    rows = [("clash", i, text, "clash") for i, text in enumerate(texts)] + [("clash", None, "a " * 6, ""),
                                                                            ("clash", 0, "b " * 7, "")]
    docs = spark.createDataFrame(rows, "runs string, doc_id int, text string, collapsed string").repartition(4)

    def split(text):
        return [w.decode() for w in (text or "").encode().split()]

    got = sorted((repr(r.doc_id), [tuple(x) for x in r.runs], r.collapsed) for r in collapse_runs(docs).collect())
    assert got == sorted((repr(i), plain_runs(split(t)), plain_collapse(split(t))) for _, i, t, _ in rows)
    assert collapse_runs(docs.limit(0)).collect() == []


def test_report(spark):
    # A run of one word and a longer one of three, then two of equal length.
    docs = spark.createDataFrame([(1, "a a a a a a x " + "b c d " * 4 + "b"), (2, "k " * 6 + "m " * 6), (3, None)],
                                 "doc_id bigint, text string")
    got = {r.doc_id: r for r in run_report(docs).collect()}

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert tuple(got[1])[1:] == (2, 7, 13, 3, 4333, digest("0,6,1\n7,13,3\n"), digest("a x b c d"))
    assert tuple(got[2])[1:6] == (2, 0, 6, 1, 6000)
    assert tuple(got[3])[1:] == (0, None, None, None, None, digest(""), digest(""))


def test_time_grows_with_length():
    def seconds(words):
        begin = time.process_time()
        find_runs(words, 6, 4)
        return time.process_time() - begin

    rng = np.random.default_rng(4)
    for make in (lambda n: np.zeros(n, int), lambda n: np.arange(n), lambda n: np.tile(rng.integers(0, 9, n // 5), 5)):
        assert seconds(make(200_000)) < 12 * max(seconds(make(40_000)), 0.05)
