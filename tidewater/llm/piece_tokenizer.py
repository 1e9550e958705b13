"""SentencePiece encoding and decoding of whole texts, by backtracking over merge-type vocabularies.

Merge-type encoding joins the best-scored neighbouring pieces again and again.
The same pieces can be found from left to right: an Aho-Corasick automaton lists
the pieces that start at each place, the longest is tried first, and it may
follow another piece only if merging the two afresh keeps them apart.  Where no
piece fits, the last one is taken back and the place is struck from a field of
flags, so that it is never tried again.  Time grows in proportion to a text's
length, also where it has no spaces.

Spaces are written as U+2581, and a text starts with one.  No piece holds that
sign after another character, or a line feed, so text falls into chunks that are
encoded alone and remembered.  Characters without a piece become one piece for
each UTF-8 byte.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from tidewater.llm.wordcache import WordCache
from tidewater.sources.tables import table_path

SPACE = "▁"
CHUNKS = re.compile(f"\n+|{SPACE}*[^{SPACE}\n]+|{SPACE}+")
MOST_PAIRS = 2_000_000  # pairs of pieces whose compatibility is remembered


class PieceTokenizer:
    """Encoder and decoder for a merge-type model with byte pieces, given as the bytes of its file."""

    def __init__(self, model: bytes):
        known = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(known.get_piece_size())
        special = {i for i in ids if known.is_control(i) or known.is_unknown(i)}
        self.bytes = {int(known.id_to_piece(i)[3:-1], 16): i for i in ids if known.is_byte(i)}
        self.pieces = {known.id_to_piece(i): i for i in ids if i not in special and not known.is_byte(i)}
        self.scores = {piece: known.get_score(i) for piece, i in self.pieces.items()}
        if len(self.bytes) < 256 or any(SPACE in p.lstrip(SPACE) or "\n" in p for p in self.pieces):
            raise ValueError("the model needs byte pieces, and no piece may reach over a space or a line feed")
        self._text = {i: piece for piece, i in self.pieces.items()}
        self._decoded = {i: piece.replace(SPACE, " ").encode() for piece, i in self.pieces.items()}
        self._decoded |= {i: bytes([b]) for b, i in self.bytes.items()} | {i: b"" for i in special}
        self._automaton = ahocorasick.Automaton()
        for piece, i in self.pieces.items():
            self._automaton.add_word(piece, (len(piece), i))
        self._automaton.make_automaton()
        self._apart: dict[tuple[int, int], bool] = {}

    def merge(self, text: str) -> list[str]:
        """The pieces left after joining best-scored neighbours, the leftmost first among equals."""
        parts: list[str | None] = list(text)
        after = list(range(1, len(parts) + 1))
        before = list(range(-1, len(parts) - 1))
        scores = self.scores

        def joint(left: int) -> list[tuple[float, int, str]]:
            if left < 0 or after[left] >= len(parts):
                return []
            both = parts[left] + parts[after[left]]
            return [(-scores[both], left, both)] if both in scores else []

        queue = [pair for left in range(len(parts)) for pair in joint(left)]
        heapify(queue)
        while queue:
            _, left, both = heappop(queue)
            right = after[left]
            if parts[left] is None or right >= len(parts) or parts[left] + parts[right] != both:
                continue  # one of the two has been merged since
            parts[left], parts[right], after[left] = both, None, after[right]
            if after[left] < len(parts):
                before[after[left]] = left
            for pair in joint(left) + joint(before[left]):
                heappush(queue, pair)
        return [p for p in parts if p is not None]

    def _stay_apart(self, left: int, right: int) -> bool:
        pair = left, right
        if pair not in self._apart:
            if len(self._apart) >= MOST_PAIRS:
                self._apart.clear()
            a, b = self._text[left], self._text[right]
            self._apart[pair] = self.merge(a + b) == [a, b]
        return self._apart[pair]

    def _chunk(self, chunk: str) -> list[int]:
        fits: list[list[tuple[int, int]]] = [[] for _ in chunk]  # by start, from short to long
        for end, piece in self._automaton.iter(chunk):
            fits[end + 1 - piece[0]].append(piece)
        size, at, found = len(chunk), 0, []  # found: start, choice and id of each piece; id -1 for bytes
        open_places = bytearray(b"\1") * (size + 1)
        choice = len(fits[0]) - 1
        while at < size:
            if not fits[at]:
                found.append((at, 0, -1))
                at += 1
                choice = len(fits[at]) - 1 if at < size else 0
                continue
            last = found[-1][2] if found else -1
            while choice >= 0:
                length, piece = fits[at][choice]
                if open_places[at + length] and (last < 0 or self._stay_apart(last, piece)):
                    break
                choice -= 1
            if choice >= 0:
                found.append((at, choice, piece))
                at += length
                choice = len(fits[at]) - 1 if at < size else 0
            else:
                open_places[at] = 0
                at, choice, _ = found.pop()
                choice -= 1
        return [i for start, _, piece in found for i in ((piece,) if piece >= 0 else self._ids(chunk[start]))]

    def _ids(self, piece: str) -> list[int]:
        return [self.pieces[piece]] if piece in self.pieces else [self.bytes[b] for b in piece.encode()]

    @staticmethod
    def chunks(text: str) -> list[str]:
        return CHUNKS.findall(SPACE + text.replace(" ", SPACE)) if text else []

    def encode(self, text: str) -> list[int]:
        return [i for chunk in self.chunks(text) for i in self._chunk(chunk)]

    def decoded(self, ids: Iterable[int]) -> bytes:
        """UTF-8 text of some ids in the middle of a text."""
        return b"".join([self._decoded[i] for i in ids])

    def decode(self, ids: Iterable[int]) -> str:
        return self.decoded(ids).removeprefix(b" ").decode(errors="replace")


@lru_cache(maxsize=1)
def _coded_chunks(model: bytes) -> WordCache:
    """Chunks as decimal ids and as decoded text; a Python worker keeps them from one task to the next."""
    tokenizer = PieceTokenizer(model)

    def code(chunks: list[str]) -> Iterator[tuple[bytes, bytes]]:
        for chunk in chunks:
            ids = tokenizer._chunk(chunk)
            yield "".join([f"{i}," for i in ids]).encode(), tokenizer.decoded(ids)

    return WordCache(code, most_words=1_000_000)


def round_trip(documents: DataFrame, model_file: str) -> DataFrame:
    """Encodes and decodes every text; null counts as empty.

    Returns ``doc_id``, the number of ids, and the SHA-256 of the ids as decimal
    numbers joined by commas and of the decoded text.  Other columns play no part.
    """
    with open(model_file, "rb") as f:
        model = f.read()

    def coded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = _coded_chunks(model)
        for batch in batches:
            rows = []
            for text in batch.column(1):
                parts = cache.look_up(PieceTokenizer.chunks(text.as_py() or ""))
                ids = b"".join([p[0] for p in parts])
                decoded = b"".join([p[1] for p in parts]).removeprefix(b" ")
                rows.append((ids.count(b","), hashlib.sha256(ids[:-1]).hexdigest(), hashlib.sha256(decoded).hexdigest()))
            n, ids_sha256, decoded_sha256 = zip(*rows) if rows else ([], [], [])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(ids_sha256, pa.string()),
                 pa.array(decoded_sha256, pa.string())], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return documents.select("doc_id", "text").mapInArrow(
        coded, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def piece_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's ids and of the text that they decode to."""
    return round_trip(spark.read.parquet(table_path(data_dir, "documents")),
                      os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
