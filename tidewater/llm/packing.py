"""Packing of tokenized documents into training sequences of several lengths.

Every document becomes its token ids and an end token.  Whole windows of the
longest context are cut off first and stand alone.  What remains of each
document is routed to a tier, the shortest context that holds it.  Tiers are
packed from the shortest up, each piece going where it leaves the least room.
Windows of a shorter tier that come out exactly full stay at their length; the
pieces of the others are freed to fill gaps in the longest windows, largest
first.  Sequences that are not full are padded to the longest context.

Pieces are packed in groups of bounded size, spread by a hash of the document,
so no task sees more than one group whatever the corpus holds.  Within a group,
sequences are dealt to steps so that the steps hold about equally many tokens.

Null texts count as empty and consist of the end token.  Rows may repeat; each
row is packed.
"""

from __future__ import annotations

import os
import zlib
from array import array
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.wordcache import WordCache
from tidewater.session import cut_lineage
from tidewater.sources.tables import table_path

CONTEXTS = (512, 1024, 2048, 4096)
GROUP_PIECES = 16_384  # pieces packed together, on average
STEP_TOKENS = 1 << 18  # tokens of a training step, about


@lru_cache(maxsize=1)
def _word_ids(definition: str) -> WordCache:
    """The ids of words under a tokenizer; a Python worker keeps them from one task to the next."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    return WordCache(lambda words: [array("I", e.ids).tobytes()
                                    for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)])


def tokenize(documents: DataFrame, tokenizer_file: str, end_id: int, longest: int) -> DataFrame:
    """Pieces of at most ``longest`` tokens: ``doc_id``, ``start``, ``length``, ``ids_crc32``, ``doc_tokens``."""
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()

    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = _word_ids(definition)
        end = end_id.to_bytes(4, "little")
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                # No token spans white space, so words can be encoded one by one.
                ids = b"".join(cache.look_up((text.as_py() or "").replace("\n", " ").split(" "))) + end
                n = len(ids) // 4
                rows += [(doc_id, at, min(longest, n - at), zlib.crc32(ids[4 * at:4 * (at + longest)]), n)
                         for at in range(0, n, longest)]
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                             ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return documents.select("doc_id", "text").mapInArrow(
        pieces, "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint")


def best_fit(lengths: list[int], pieces: Iterable[int], size: int) -> list[list[int]]:
    """Windows of ``size``, as lists of pieces; the longest piece goes first, into the window it fits closest."""
    windows: list[list[int]] = []
    room: list[tuple[int, int]] = []  # of open windows, ascending
    for piece in sorted(pieces, key=lambda p: (-lengths[p], p)):
        at = bisect_left(room, (lengths[piece], -1))
        if at < len(room):
            left, window = room.pop(at)
        else:
            left, window = size, len(windows)
            windows.append([])
        windows[window].append(piece)
        if left > lengths[piece]:
            insort(room, (left - lengths[piece], window))
    return windows


def pack_tiers(lengths: list[int], contexts: tuple[int, ...] = CONTEXTS) -> list[list[int]]:
    """Sequences, as lists of piece numbers, with the tiers packed from the shortest up."""
    *shorter, longest = contexts
    tiers: dict[int, list[int]] = {c: [] for c in contexts}
    for piece, length in enumerate(lengths):
        tiers[contexts[bisect_left(contexts, length)]].append(piece)
    sequences, freed = [], []
    for context in shorter:
        for window in best_fit(lengths, tiers[context], context):
            full = sum(lengths[p] for p in window) == context
            (sequences.append if full else freed.extend)(window)
    return sequences + best_fit(lengths, tiers[longest] + freed, longest)


def balanced_steps(totals: list[int], step_tokens: int = STEP_TOKENS) -> list[int]:
    """A step for each sequence; sequences are dealt to and fro by length, so that steps weigh about the same."""
    steps = max(1, round(sum(totals) / step_tokens))
    out = [0] * len(totals)
    for rank, s in enumerate(sorted(range(len(totals)), key=lambda s: -totals[s])):
        lap, place = divmod(rank, steps)
        out[s] = place if lap % 2 == 0 else steps - 1 - place
    return out


def _pack_group(pieces: pd.DataFrame) -> pd.DataFrame:
    pieces = pieces.sort_values(["doc_id", "start", "doc_tokens", "ids_crc32"], na_position="first", ignore_index=True)
    lengths = pieces["length"].tolist()
    sequences = pack_tiers(lengths)
    steps = balanced_steps([sum(lengths[p] for p in s) for s in sequences])
    number, offset, step = [0] * len(lengths), [0] * len(lengths), [0] * len(lengths)
    for n, sequence in enumerate(sequences):
        at = 0
        for piece in sequence:
            number[piece], offset[piece], step[piece] = n, at, steps[n]
            at += lengths[piece]
    base = pieces["pack"].iloc[0] << 32
    return pieces.assign(sequence_id=[base + n for n in number], offset=offset, step=[base + s for s in step])


def pack_documents(documents: DataFrame, tokenizer_file: str, end_id: int = 2) -> DataFrame:
    """Where each piece of each document goes: ``sequence_id`` and ``offset``, and the ``step`` of the sequence."""
    pieces = cut_lineage(tokenize(documents, tokenizer_file, end_id, CONTEXTS[-1]))
    groups = 1 + pieces.count() // GROUP_PIECES
    # The checksum spreads rows that repeat one doc_id.
    spread = F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups))
    columns = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"
    return (pieces.withColumn("pack", spread).groupBy("pack")
            .applyInPandas(_pack_group, f"{columns}, pack bigint, sequence_id bigint, offset bigint, step bigint")
            .drop("pack"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens."""
    return pack_documents(spark.read.parquet(table_path(data_dir, "documents")),
                          os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
