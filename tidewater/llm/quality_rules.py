"""Line-first quality rules: clean every document line by line, then reject those that lose too much.

Each line with a word is held against five rules: it is a row of menu entries,
it is full of signs, it says most words twice in a row, it is short without
closing punctuation, or known page notices make up much of it; a long line that
only mentions one stays.  Lines that fail are taken out.  A document is rejected when the
failed lines held more than a set share of its text, when it has too few words,
or when too many of its words lie in passages that it repeats.

Null texts count as empty, and an empty text is rejected for having no words.
Rows are judged one by one, so repeated rows are treated alike and other
columns, whatever their names, play no part.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from tidewater.llm.textscan import FIRST_BYTE, SPACE, Lines, TextSlice, Words, byte_class, mix, text_slices
from tidewater.sources.tables import table_path

SYMBOLS = byte_class(b"#*$%&|<>")
SIGNS = byte_class(b"#*$%&|<>{}[]\\^~=_@!?")
SEPARATORS = byte_class(b"|>")
CLOSING_MARKS = (".", "!", "?", ":", ";", '"', "'", ")", "…", "”", "’", "»", "。")
CLOSING = byte_class(bytes({mark.encode()[-1] for mark in CLOSING_MARKS}))  # a mark is told by its last byte

# Notices that web pages carry around their text.
PAGE_NOTICES = (
    "accept all cookies", "all rights reserved", "click here", "cookie policy", "enable javascript",
    "lorem ipsum", "privacy policy", "sign up for our newsletter", "skip to content", "terms of use",
)


@dataclass(frozen=True)
class LineRules:
    """Limits of the rules; shares are of 100."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeated: int = 30  # share of words in repeated windows
    max_lost: int = 40  # share of word characters in failed lines
    menu_words: int = 4  # a line with a separator for every so many words is a menu
    max_signs: int = 12  # share of a line's characters that are signs
    max_echoes: int = 30  # share of a line's words that only repeat the word before
    max_notice: int = 20  # share of a line's words in page notices
    open_words: int = 4  # a line of fewer words needs closing punctuation


MEASURES = {"n_words": pa.int64(), "word_chars": pa.int64(), "n_symbols": pa.int64(), "n_dup_lines": pa.int64(),
            "n_repeat_words": pa.int64(), "base_failed": pa.bool_(), "kept": pa.bool_(),
            "n_lines": pa.int64(), "n_failed_lines": pa.int64()}


def _repeated_words(words: Words, size: int) -> np.ndarray:
    """Whether each word lies in a window of ``size`` words that its text has twice or more."""
    at, window = words.windows(size)
    window = mix(window ^ mix(words.text[at].astype(np.uint64) + np.uint64(1)))
    ordered = np.sort(window)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    change = np.zeros(len(words) + 1, np.int64)
    if len(twice):
        found = at[np.isin(window, twice)]
        change[found] += 1
        change[found + size] -= 1
    return np.cumsum(change[:-1]) > 0


def _failed_lines(texts: TextSlice, words: Words, lines: Lines, n_words: np.ndarray, rules: LineRules) -> np.ndarray:
    length = texts.count(~SPACE, lines.starts, lines.ends)
    separators = texts.count(SEPARATORS, lines.starts, lines.ends)
    signs = texts.count(SIGNS, lines.starts, lines.ends)
    place = np.arange(len(texts.data))
    place[SPACE[texts.data]] = -1
    last = np.maximum.accumulate(place) if len(place) else place  # the last visible byte up to each byte
    closed = np.zeros(len(lines), bool)
    visible = n_words > 0
    closed[visible] = CLOSING[texts.data[last[lines.ends[visible] - 1]]]
    menu = (separators > 1) & (separators * rules.menu_words >= n_words)
    noisy = signs * 100 > length * rules.max_signs
    unclosed = ~closed & (n_words < rules.open_words)
    line_of_word = np.repeat(np.arange(len(lines)), n_words)
    echo = (words.hashes[1:] == words.hashes[:-1]) & (line_of_word[1:] == line_of_word[:-1])
    echoes = np.bincount(line_of_word[1:][echo], minlength=len(lines))
    stutter = echoes * 100 > n_words * rules.max_echoes
    text = pa.LargeStringArray.from_buffers(
        len(lines), pa.py_buffer(np.append(lines.starts, len(texts.data)).astype(np.int64)), pa.py_buffer(texts.data))
    notice = np.array(pc.match_substring_regex(text, "|".join(PAGE_NOTICES), ignore_case=True))
    at = np.flatnonzero(notice)
    suspect = text.take(pa.array(at))
    said = sum((len(phrase.split()) * pc.count_substring(suspect, phrase, ignore_case=True).to_numpy(zero_copy_only=False)
                for phrase in PAGE_NOTICES), np.zeros(len(at), np.int64))
    notice[at] = said * 100 > n_words[at] * rules.max_notice
    return visible & (menu | noisy | unclosed | stutter | notice)


def _judge(texts: TextSlice, rules: LineRules) -> tuple[dict[str, np.ndarray], Lines, np.ndarray]:
    """The measures of each text, its lines, and which lines failed."""
    words, lines = Words(texts), Lines(texts)
    n_words = np.diff(words.first)
    line_words = np.diff(np.append(np.searchsorted(words.starts, lines.starts), len(words)))
    characters = FIRST_BYTE[texts.data] & ~SPACE[texts.data]
    word_chars = texts.sums(characters, texts.bounds[:-1], texts.bounds[1:])

    full = np.flatnonzero(line_words > 0)
    key = mix(lines.hashes()[full] ^ mix(lines.text[full].astype(np.uint64) + np.uint64(1)))
    _, first_seen = np.unique(key, return_index=True)
    again = np.ones(len(full), bool)
    again[first_seen] = False

    failed = _failed_lines(texts, words, lines, line_words, rules)
    lost = texts.sums(characters, lines.starts, lines.ends) * failed
    per_text = lambda flags, owner: np.bincount(owner, flags, len(texts)).astype(np.int64)
    repeated = per_text(_repeated_words(words, rules.repeat_window), words.text)
    base_failed = (n_words < rules.min_words) | (100 * repeated > rules.max_repeated * n_words)
    measures = {
        "n_words": n_words, "word_chars": word_chars, "n_symbols": texts.count_per_text(SYMBOLS),
        "n_dup_lines": per_text(again, lines.text[full]), "n_repeat_words": repeated,
        "n_lines": per_text(line_words > 0, lines.text), "n_failed_lines": per_text(failed, lines.text),
        "base_failed": base_failed,
        "kept": ~base_failed & (100 * per_text(lost, lines.text) <= rules.max_lost * word_chars),
    }
    return measures, lines, failed


def measure_quality(documents: DataFrame, key: str = "doc_id", text: str = "text",
                    rules: LineRules = LineRules()) -> DataFrame:
    """``key``, the measures behind the rules, and the verdict ``kept``, one row for each document."""

    def judged(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                measures = _judge(texts, rules)[0]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first_row, len(texts)),
                     *(pa.array(measures[name], kind) for name, kind in MEASURES.items())], [key, *MEASURES])

    kinds = ", ".join(f"{name} {'boolean' if kind == pa.bool_() else 'bigint'}" for name, kind in MEASURES.items())
    rows = documents.select(key, text)
    return rows.mapInArrow(judged, f"`{key}` {rows.schema[0].dataType.simpleString()}, {kinds}")


def clean_documents(documents: DataFrame, text: str = "text", rules: LineRules = LineRules()) -> DataFrame:
    """The documents that pass, with their failed lines taken out; columns as given."""
    place = documents.columns.index(text)

    def cleaned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(place)):
                measures, lines, failed = _judge(texts, rules)
                rows = batch.slice(texts.first_row, len(texts))
                column = rows.column(place)
                touched = np.unique(lines.text[failed])
                if len(touched):
                    values = column.to_pylist()
                    for t in touched[measures["kept"][touched]]:
                        keep = ~failed[lines.first[t]:lines.first[t + 1]]
                        values[t] = "\n".join(line for line, good in zip(values[t].split("\n"), keep) if good)
                    column = pa.array(values, column.type)
                columns = [*rows.columns[:place], column, *rows.columns[place + 1:]]
                yield pa.RecordBatch.from_arrays(columns, schema=batch.schema).filter(pa.array(measures["kept"]))

    return documents.mapInArrow(cleaned, documents.schema)


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    return measure_quality(spark.read.parquet(table_path(data_dir, "documents")))
