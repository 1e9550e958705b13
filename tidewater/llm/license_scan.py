"""License notices in text: MinHash bands over overlapping windows, then exact containment.

Texts and notices are read as words, without regard to case and punctuation, and
as their runs of five words, the shingles.  A text is cut into windows of twice
the longest notice's length that overlap by half, so every notice lies whole
inside one.  Shingle hashes are dealt to bands, and the smallest hash of a band
is its MinHash.  A window retrieves a notice if some band has the same MinHash in
both.  There are 128 times as many bands as shingles in a window, so even a notice
of a single shingle collides with a chance over 99.6 percent.  A retrieved notice
counts if the window contains enough of its shingles.

Only shingles that are MinHashes of a notice can make a band agree, so windows
without any are passed over.  Null texts and texts of fewer than five words match
nothing.  Rows that share a ``doc_id`` count as one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.columns import given
from tidewater.sources.tables import table_path

SHINGLE = 5
BANDS_PER_SHINGLE = 128

# Short notices by which texts name their license.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}


def _shingles(text: Column) -> Column:
    """Hashes of a text's runs of five words, in order."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    starts = lambda w: F.when(F.size(w) >= SHINGLE, F.sequence(F.lit(1), F.size(w) - SHINGLE + 1))
    return given(words, lambda w: F.transform(starts(w), lambda i: F.xxhash64(F.slice(w, i, SHINGLE))))


def _minhashes(window: Column, bands: int) -> Column:
    """The hashes of a window that are the smallest of their band."""
    band = lambda h: F.pmod(h, F.lit(bands))
    return F.filter(window, lambda h: ~F.exists(window, lambda g: (band(g) == band(h)) & (g < h)))


def find_notices(documents: DataFrame, notices: DataFrame, min_percent: int = 80) -> DataFrame:
    """``doc_id``, ``license``, ``percent`` contained at best, and ``word`` near which the first match begins.

    ``notices`` has ``license`` and ``text``; its size bounds what tasks are sent.
    """
    known = notices.select("license", F.array_distinct(_shingles(F.col("text"))).alias("notice")).where("size(notice) > 0")
    longest = known.agg(F.max(F.size("notice"))).first()[0] or 1
    window, bands = 2 * longest, 2 * longest * BANDS_PER_SHINGLE
    known = known.withColumn("minhash", F.explode(_minhashes(F.col("notice"), bands)))
    telling = [r.minhash for r in known.select("minhash").distinct().collect()]

    def windows(shingles: Column) -> Column:
        at = F.filter(F.transform(shingles, lambda h, i: F.when(h.isin(telling), F.floor(i / longest))), F.isnotnull)
        starts = F.array_distinct(F.flatten(F.transform(at, lambda n: F.array(F.greatest(n - 1, F.lit(0)), n))))
        return F.transform(starts, lambda n: F.struct(
            (n * longest).alias("word"), F.slice(shingles, (n * longest + 1).cast("int"), window).alias("shingles")))

    found = documents.select("doc_id", F.explode(given(_shingles(F.col("text")), windows)).alias("w"))
    found = found.select("doc_id", "w.word", "w.shingles")
    agreed = F.filter(_minhashes(F.col("shingles"), bands), lambda h: h.isin(telling))
    retrieved = (found.withColumn("minhash", F.explode(agreed)).join(known, "minhash")
                 .withColumn("percent", 100 * F.size(F.array_intersect("shingles", "notice")) / F.size("notice")))
    return (retrieved.where(F.col("percent") >= min_percent).groupBy("doc_id", "license")
            .agg(F.max("percent").alias("percent"), F.min("word").alias("word")))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses that each document names."""
    notices = spark.createDataFrame(list(NOTICES.items()), "license string, text string")
    return find_notices(spark.read.parquet(table_path(data_dir, "documents")), notices)
