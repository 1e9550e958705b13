"""Finds stretches of text that repeat themselves, such as a phrase that a generator got stuck on.

A run is a stretch of words with a period: words that far apart are equal, and no
neighbouring word carries the pattern on.  Every run consists of repeats of a Lyndon
word, a word smaller than all its proper endings, under one of the two orders of the
words.  So the longest Lyndon words at all places, under both orders, lead to all runs:

1. Places are grouped by their word.  From the highest group down, each group's places
   look left for the nearest place of a lower group and lengthen the Lyndon word there,
   which moves that place to a new group just above its old one.  This is the first half
   of a suffix sort, and when it ends each group's length is that of its places' longest
   Lyndon words.  No suffix array is needed.
2. Where two Lyndon words of one length meet, they are compared, and the stretch is
   extended to both sides as far as words one period apart agree.

Only words in short windows that occur twice in the document go through this.  A run has
no other words, see :func:`window_length`, so nothing is lost, and ordinary text costs
little more than its splitting into words.

Words are separated by ASCII white space.  A NULL or blank text has no words and no runs.
Documents are treated one by one, so rows that repeat a ``doc_id`` have a result each, and
an empty table gives an empty result.  Other columns are ignored.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_WORDS = 200_000  # words that are treated together, whole documents at a time
RUN_FIELDS = ["start", "length", "period"]
RUNS_TYPE = pa.list_(pa.struct([(name, pa.int64()) for name in RUN_FIELDS]))


def lyndon_lengths(symbols: list[int]) -> list[int]:
    """Length of the longest Lyndon word that starts at each place."""
    alphabet = sorted(set(symbols))
    rank = {symbol: number for number, symbol in enumerate(alphabet)}
    # Place 0 stands before the text and is never settled.
    group = [-1, *(rank[symbol] for symbol in symbols)]
    places: list[list[int]] = [[] for _ in alphabet]
    for place in range(1, len(group)):
        places[group[place]].append(place)
    length = [1] * len(alphabet)
    below, above = list(range(-1, len(alphabet) - 1)), list(range(1, len(alphabet) + 1))
    open_at = list(range(len(group)))  # leads to the nearest place at or before this one that isn't settled
    found = [0] * len(group)
    current = len(alphabet) - 1
    while current >= 0:
        own = [place for place in places[current] if group[place] == current]
        for place in own:
            open_at[place] = place - 1
            found[place] = length[current]
        followers: Counter = Counter()
        for place in own:
            seen = at = place - 1
            while open_at[at] != at:
                at = open_at[at]
            while seen != at:
                open_at[seen], seen = at, open_at[seen]
            if at:
                followers[at] += 1
        moved: dict[tuple[int, int], int] = {}
        for place, times in followers.most_common():  # those followed more often stand higher
            old = group[place]
            new = moved.get((old, times))
            if new is None:
                new = moved[old, times] = len(places)
                places.append([])
                length.append(length[old] + times * length[current])
                below.append(old)
                above.append(above[old])
                below[above[old]] = new
                above[old] = new
            places[new].append(place)
            group[place] = new
        current = below[current]
    return found[1:]


def _agreement(a: np.ndarray, b: np.ndarray) -> int:
    """How many items at the beginning of both arrays are equal."""
    done, step = 0, 64
    while done < min(len(a), len(b)):
        size = min(step, len(a) - done, len(b) - done)
        apart = a[done:done + size] != b[done:done + size]
        if apart.any():
            return done + int(apart.argmax())
        done, step = done + size, 2 * step
    return done


def find_runs(symbols: np.ndarray, least_length: int, least_times: int) -> list[tuple[int, int, int]]:
    """Start, length and period of all runs with ``least_length`` symbols and ``least_times`` periods or more.

    ``least_times`` must be 3 or more, so that two whole Lyndon words meet in every run.
    Symbols below zero are borders: each must occur once.
    """
    runs = set()
    top = int(symbols.max(initial=0)) + 1
    for order in (np.maximum(symbols, -1), np.where(symbols < 0, -1, top - symbols)):
        periods = np.array(lyndon_lengths(order.tolist()), int)
        starts = np.arange(len(symbols))
        second = starts + periods
        fits = (second + periods <= len(symbols)) & (symbols >= 0)
        starts, periods, second = starts[fits], periods[fits], second[fits]
        last = periods - 1
        meets = ((symbols[starts] == symbols[second]) & (symbols[starts + last] == symbols[second + last]))
        reached: dict[int, int] = {}
        for start, period in zip(starts[meets].tolist(), periods[meets].tolist()):
            if start + 2 * period <= reached.get(period, 0):
                continue  # inside the last run of this period
            after = _agreement(symbols[start:], symbols[start + period:])
            if after < period:
                continue
            before = _agreement(symbols[:start][::-1], symbols[:start + period][::-1])
            end = reached[period] = start + period + after
            size = end - (start - before)
            if size >= max(least_length, least_times * period):
                runs.add((start - before, size, period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def window_length(least_length: int, least_times: int) -> int:
    """The most words that a window may have if each window inside a run must have an equal one beside it.

    A window has an equal one a period later or earlier, if that still lies in the run.
    One of them does if the run is at least two periods and the window, less one, long.
    """
    return max(1, min(max(least_length, least_times * p) - 2 * p + 1 for p in range(1, least_length + 1)))


def _candidates(words: np.ndarray, document: np.ndarray, window: int) -> np.ndarray:
    """Which words lie in windows that occur twice or more in their document, or share a hash with such a one."""
    covered = np.zeros(len(words), bool)
    starts = len(words) - window + 1
    if starts < 1:
        return covered
    mixed = document[:starts].astype(np.uint64)
    for place in range(window):
        mixed = (mixed ^ words[place:place + starts].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    order = np.argsort(mixed)
    equal = mixed[order[1:]] == mixed[order[:-1]]
    twice = np.zeros(starts, bool)
    twice[order[1:][equal]] = twice[order[:-1][equal]] = True
    twice &= document[:starts] == document[window - 1:]
    for place in range(window):
        covered[place:place + starts] |= twice
    return covered


def _runs_of_chunk(texts: list[list[bytes]], least_length: int, least_times: int) -> list[list[tuple[int, int, int]]]:
    """The runs of each text, given as words."""
    numbers: defaultdict = defaultdict(count().__next__)
    sizes = np.array([len(text) for text in texts], int)
    words = np.fromiter((numbers[word] for text in texts for word in text), int, sizes.sum())
    document, first = np.repeat(np.arange(len(texts)), sizes), np.cumsum(sizes) - sizes
    kept = np.flatnonzero(_candidates(words, document, window_length(least_length, least_times)))
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    if not len(kept):
        return found
    # Stretches of kept words stand one after another with a border between each two.
    breaks = np.flatnonzero((np.diff(kept) > 1) | (np.diff(document[kept]) > 0)) + 1
    symbols = np.insert(words[kept], breaks, -1 - np.arange(len(breaks)))
    origin = np.insert(kept, breaks, -1)
    for start, length, period in find_runs(symbols, least_length, least_times):
        owner = document[origin[start]]
        found[owner].append((int(origin[start] - first[owner]), length, period))
    return found


def _without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    if runs:
        dropped = np.zeros(len(words), bool)
        for start, length, period in runs:
            dropped[start + period:start + length] = True
        words = [word for word, gone in zip(words, dropped.tolist()) if not gone]
    return b" ".join(words)


def collapse_runs(docs: DataFrame, least_length: int = 6, least_times: int = 4) -> DataFrame:
    """``doc_id``, its ``runs`` and the ``collapsed`` text, which keeps the first period of each run.

    ``runs`` holds start, length and period in words, by start and then by period, of every
    run with at least ``least_length`` words and ``least_times`` periods (3 or more).
    ``collapsed`` has one space between words.
    """
    def collapsed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            begin, held, size = 0, [], 0
            for row, text in enumerate(batch.column(1)):
                held.append((text.as_py() or b"").split())
                size += len(held[-1])
                if size >= CHUNK_WORDS or row == len(batch) - 1:
                    runs = _runs_of_chunk(held, least_length, least_times)
                    texts = pa.array(map(_without_repeats, held, runs), pa.binary())
                    spans = pa.array([[dict(zip(RUN_FIELDS, run)) for run in own] for own in runs], RUNS_TYPE)
                    yield pa.RecordBatch.from_arrays([batch.column(0)[begin:row + 1], spans, texts.cast(pa.string())],
                                                     ["doc_id", "runs", "collapsed"])
                    begin, held, size = row + 1, [], 0

    id_type = docs.schema["doc_id"].dataType.simpleString()
    fields = ", ".join(f"{name}: bigint" for name in RUN_FIELDS)
    return (docs.select("doc_id", F.col("text").cast("binary"))
            .mapInArrow(collapsed, f"doc_id {id_type}, runs array<struct<{fields}>>, collapsed string"))


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: the number of runs, the longest one, and digests of all runs and of the collapsed text."""
    longest = F.array_sort(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("size"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *(r[name] for name in RUN_FIELDS)), F.lit("\n")))
    return (collapse_runs(docs).withColumn("longest", F.get(longest, F.lit(0))).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), F.col("longest.start").alias("start"),
        (-F.col("longest.size")).alias("length"), F.col("longest.period").alias("period"),
        F.expr("-1000 * longest.size div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
