"""Near-duplicate documents: a Hamming join of MinHash signatures, confirmed on whole shingle sets.

A document's set holds its distinct runs of a few words, without regard to the
case of A-Z.  From the set come 40 MinHash values of 14 bits each.  The values
at which two signatures differ are their distance; for sets that share 85 percent
of their union, each value differs with a chance of 0.15.

The signature is cut into 8 chunks of 5 values.  Two signatures at distance 15
or less agree, by the pigeonhole principle, in some chunk up to one value.  So
each signature is filed under every chunk with each one of its values left out,
and all pairs within that distance meet under a common key.  A pair at 85 percent lies
farther apart about once in 10,000 times, one at 80 percent 3 times in 1,000, and
even then it meets unless every chunk has two differences.  Pairs that met are
passed over by their distance only where it all but rules out the similarity.

Documents with equal sets are merged before anything is paired.  Under each key,
members are first paired only with the smallest and the largest id.  Pairs that
the full sets confirm are joined to components, and only members of a key that
are still in different components are compared with each other, inside a
join that passes on hardly any pair but links.  So a group of near copies gives links in
proportion to its size.

Null and wordless texts have an empty set and link with nothing.  A text with
fewer words than a shingle counts as one shingle.  Rows that share a ``doc_id``
form one document with several texts; a row without one links with nothing and
is kept.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.textscan import TextSlice, Words, mix, powers, text_slices
from tidewater.operators.components import link_components
from tidewater.session import cut_lineage
from tidewater.sources.tables import table_path

VALUES, VALUE_BITS = 40, 14
CHUNK = 5  # values in a chunk, of which one may differ
PER_LONG, LANE = 4, VALUE_BITS + 1  # values in a 64-bit number, each below a spare bit

_U = np.uint64
_SHIFTS = mix(np.arange(1, VALUES + 1, dtype=_U))
_FACTORS = mix(np.arange(1001, 1001 + VALUES, dtype=_U)) | _U(1)


def shingle_sets(texts: TextSlice, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of all texts in a row, and where each text's begin."""
    words = Words(texts, ignore_case=True)
    at, hashes = words.windows(size)
    bounds = np.searchsorted(at, words.first)
    sets = []
    for t in range(len(texts)):
        found = hashes[bounds[t]:bounds[t + 1]]
        if not len(found):  # fewer words than a shingle: the whole sequence is one
            all_words = words.hashes[words.first[t]:words.first[t + 1]]
            n = len(all_words)
            found = mix((all_words * powers(n + 1)[1:]).sum(keepdims=True) ^ _U(size - n)) if n else found
        sets.append(np.unique(found))
    return np.concatenate(sets), np.concatenate(([0], np.cumsum([len(s) for s in sets])))


def _signatures(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """MinHash values of each (never empty) set, packed into 64-bit numbers: one row for each set."""
    packed = np.zeros((len(starts), VALUES // PER_LONG), _U)
    for k in range(VALUES):
        smallest = np.minimum.reduceat((shingles ^ _SHIFTS[k]) * _FACTORS[k], starts)
        packed[:, k // PER_LONG] |= (mix(smallest) & _U(2**VALUE_BITS - 1)) << _U(LANE * (k % PER_LONG))
    return packed


def _number_lists(values: np.ndarray) -> pa.Array:
    """A row of lists from the rows of a matrix."""
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.ravel().view(np.int64)))


def _profiles(documents: DataFrame, size: int) -> DataFrame:
    """For each row: the size of its set, a fingerprint of the set and, unless it is empty, the signature."""

    def profile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                shingles, bounds = shingle_sets(texts, size)
                n = np.diff(bounds)
                full = np.flatnonzero(n)
                marks, signatures = np.zeros((2, len(texts)), _U), np.zeros((len(texts), VALUES // PER_LONG), _U)
                if len(full):
                    marks[0, full] = np.add.reduceat(shingles, bounds[full])
                    marks[1, full] = np.bitwise_xor.reduceat(mix(shingles), bounds[full])
                    signatures[full] = _signatures(shingles, bounds[full])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first_row, len(texts)), pa.array(n, pa.int64()),
                     pa.array(marks[0].view(np.int64)),
                     pa.array(marks[1].view(np.int64)), _number_lists(signatures)],
                    ["doc_id", "n_shingles", "mark_a", "mark_b", "signature"])

    return documents.mapInArrow(profile, "doc_id bigint, n_shingles bigint, mark_a bigint, mark_b bigint, "
                                         "signature array<bigint>")


def _chunk_keys(signed: DataFrame) -> DataFrame:
    """``key``, ``id``: every chunk of a signature with each of its values left out."""

    def keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shifts = np.arange(PER_LONG, dtype=_U) * _U(LANE)
        for batch in batches:
            packed = batch.column(1).flatten().to_numpy().view(_U).reshape(-1, VALUES // PER_LONG, 1)
            values = ((packed >> shifts) & _U(2**VALUE_BITS - 1)).reshape(-1, VALUES)
            terms = mix(values + (np.arange(VALUES, dtype=_U) << _U(VALUE_BITS)))
            whole = np.repeat(terms.reshape(-1, VALUES // CHUNK, CHUNK).sum(2), CHUNK, axis=1)
            left_out = mix((whole - terms) ^ np.arange(VALUES, dtype=_U))
            yield pa.RecordBatch.from_arrays(
                [pa.array(left_out.ravel().view(np.int64)), pa.array(np.repeat(batch.column(0).to_numpy(), VALUES))],
                ["key", "id"])

    return signed.select("id", "signature").mapInArrow(keys, "key bigint, id bigint")


def _distance(a: str, b: str) -> str:
    """SQL for the number of values in which two packed signatures differ.

    Adding the largest value to each lane carries into its spare bit unless the lane is 0.
    """
    lanes = [LANE * k for k in range(PER_LONG)]
    largest, spare = sum(2**VALUE_BITS - 1 << k for k in lanes), sum(1 << VALUE_BITS + k for k in lanes)
    return " + ".join(f"bit_count((({a}[{k}] ^ {b}[{k}]) + {largest}) & {spare})" for k in range(VALUES // PER_LONG))


def _farthest(percent: int) -> int:
    """A distance that pairs of the similarity hardly ever exceed: 5.5 standard deviations above their mean."""
    differ = 1 - percent / 100
    return ceil(VALUES * differ + 5.5 * sqrt(VALUES * differ * (1 - differ)))


def _whole_sets(documents: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """``id``, ``shingles`` of the documents named in ``ids``."""

    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                shingles, bounds = shingle_sets(texts, size)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first_row, len(texts)),
                     pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(shingles.view(np.int64)))],
                    ["id", "shingles"])

    return (documents.join(ids.toDF("doc_id").distinct(), "doc_id", "left_semi")
            .mapInArrow(sets, "id bigint, shingles array<bigint>"))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose whole shingle sets reach the similarity."""
    both = (pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
            .withColumn("shared", F.size(F.array_intersect("set_a", "set_b"))))
    return (both.where(100 * F.col("shared") >= percent * (F.size("set_a") + F.size("set_b") - F.col("shared")))
            .select("a", "b"))


def _outlines(sets: DataFrame) -> DataFrame:
    """What tells most dissimilar pairs apart inside a join: ``id``, ``outline``, ``lone`` and ``common``.

    ``lone`` counts the shingles that no other set of ``sets`` has, ``common``
    the others; ``outline`` has all shingles at half their length.
    """
    each = sets.select("id", F.explode("shingles").alias("s"))
    counts = (each.join(each.groupBy("s").agg(F.count("*").alias("n")), "s").groupBy("id")
              .agg(F.count_if(F.col("n") == 1).alias("lone"), F.count_if(F.col("n") > 1).alias("common")))
    return counts.join(sets.select("id", F.expr("transform(shingles, s -> int(s & 2147483647)) outline")), "id")


def _may_link(percent: int) -> str:
    """SQL for whether members ``l`` and ``r`` of a key can reach the similarity, cheapest test first."""
    common = "least(l.common, r.common)"
    shared = "size(array_intersect(l.outline, r.outline))"
    return (f"100 * {common} >= {percent} * ({common} + l.lone + r.lone)"
            f" AND {_distance('l.signature', 'r.signature')} <= {_farthest(percent)}"
            f" AND {100 + percent} * {shared} >= {percent - 1} * (size(l.outline) + size(r.outline))")


def near_duplicates(documents: DataFrame, shingle_words: int = 5, min_percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``doc_id``, ``text``.

    Documents link when their sets share at least ``min_percent`` of their
    union; ``component_id`` is the smallest id reachable over links, and
    ``kept`` marks the document with that id.
    """
    documents = documents.select("doc_id", "text")
    profiles = cut_lineage(_profiles(documents, shingle_words))
    same_set = ["n_shingles", "mark_a", "mark_b"]
    classes = (profiles.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*same_set)
               .agg(F.min("doc_id").alias("id"), F.first("signature").alias("signature")))
    classes = cut_lineage(classes)
    signatures = classes.select("id", "signature")

    keys = _chunk_keys(signatures)
    shared = keys.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high"),
                                     F.count("*").alias("members")).where("low < high")
    members = cut_lineage(keys.join(shared, "key"))
    signed = lambda pairs: (pairs.join(signatures.toDF("a", "signature_a"), "a")
                            .join(signatures.toDF("b", "signature_b"), "b")
                            .where(f"{_distance('signature_a', 'signature_b')} <= {_farthest(min_percent)}").select("a", "b"))
    first = members.select(F.explode(F.array(F.struct(F.col("low").alias("a"), F.col("id").alias("b")),
                                             F.struct(F.col("id").alias("a"), F.col("high").alias("b")))).alias("p"))
    first = cut_lineage(signed(first.select("p.*").where("a < b").distinct()))
    sets = cut_lineage(_whole_sets(documents, members.select("id"), shingle_words))
    links = cut_lineage(_confirmed(first, sets, min_percent))

    # With three members or fewer, the pairs above are all there are.
    component = F.coalesce("component", "id").alias("component")
    rest = (members.where("members > 3").select("key", "id")
            .join(link_components(links).withColumnRenamed("node", "id"), "id", "left").select("key", "id", component))
    divided = rest.groupBy("key").agg(F.min("component").alias("c"), F.max("component").alias("d")).where("c < d")
    rest = cut_lineage(rest.join(divided.select("key"), "key", "left_semi"))
    outlines = _outlines(sets.join(rest.select("id").distinct(), "id", "left_semi"))
    rest = rest.join(signatures.join(outlines, "id"), "id")
    second = (rest.alias("l").join(rest.alias("r"), F.expr(
        f"l.key = r.key AND l.id < r.id AND l.component != r.component AND {_may_link(min_percent)}"))
        .select(F.col("l.id").alias("a"), F.col("r.id").alias("b")).distinct().join(first, ["a", "b"], "left_anti"))
    second = cut_lineage(second)
    links = links.union(_confirmed(second, sets, min_percent))

    class_of = classes.select(*same_set, F.col("id").alias("class_id"))
    # A doc_id with several texts joins their classes.
    several = (profiles.where("n_shingles > 0").join(class_of, same_set).where("doc_id != class_id")
               .select(F.col("doc_id").alias("a"), F.col("class_id").alias("b")))
    groups = link_components(links.union(several))
    return (profiles.join(groups, F.col("doc_id") == F.col("node"), "left")
            .withColumn("component_id", F.coalesce("component", "doc_id"))
            .select("doc_id", "n_shingles", "component_id",
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 percent of their five-word shingles."""
    return near_duplicates(spark.read.parquet(table_path(data_dir, "documents")), min_percent=85)
