"""Array arithmetic over the bytes of many texts at once.

An Arrow string column stores its texts back to back in one buffer.  The
classes here find words and lines in such a buffer, count characters in them
and hash them with whole-array operations, so that no Python code runs per
word.  Texts are UTF-8, where white space, line ends and ASCII signs are single
bytes that occur in no other character.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text worked on at a time; a longer text forms a slice of its own.
SLICE_BYTES = 1 << 18

_U = np.uint64
_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_tables: dict[int, np.ndarray] = {}


def byte_class(characters: bytes) -> np.ndarray:
    """A table telling for each byte value whether it is in ``characters``."""
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


SPACE = byte_class(b"\x20\x09\x0a\x0b\x0c\x0d")
#: Bytes that begin a character: all but UTF-8 continuation bytes.
FIRST_BYTE = np.array([b & 0xC0 != 0x80 for b in range(256)])
#: Codes from 1 for hashing, with and without regard to the case of A-Z.
_SAME = np.arange(1, 257, dtype=np.uint16)
_LOWER = np.array([b + 33 if 65 <= b <= 90 else b + 1 for b in range(256)], np.uint16)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every output bit depends on all input bits."""
    v = values ^ (values >> _U(30))
    v *= _U(0xBF58476D1CE4E5B9)
    v ^= v >> _U(27)
    v *= _U(0x94D049BB133111EB)
    v ^= v >> _U(31)
    return v


def powers(n: int, base: int = _MULTIPLIER) -> np.ndarray:
    """The first ``n`` powers of an odd number, modulo 2**64."""
    if len(_tables.get(base, ())) < n:
        steps = np.full(max(n, 1024), base, _U)
        steps[0] = 1
        _tables[base] = np.cumprod(steps)
    return _tables[base][:n]


class TextSlice:
    """Some texts of a column: their bytes, and where each begins (``bounds`` ends with the length)."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, first_row: int):
        self.data, self.bounds, self.first_row = data, bounds, first_row

    def hasher(self, ignore_case: bool = False) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """A function that hashes spans of the bytes; equal bytes have equal hashes wherever they stand."""
        codes = (_LOWER if ignore_case else _SAME)[self.data].astype(_U)
        codes *= powers(len(codes))
        total = np.zeros(len(codes) + 1, _U)
        np.cumsum(codes, out=total[1:])
        return lambda starts, ends: mix((total[ends] - total[starts]) * powers(len(total), _INVERSE)[starts])

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def sums(self, per_byte: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Sum of a per-byte flag or number over each span."""
        total = np.zeros(len(per_byte) + 1, np.int64)
        np.cumsum(per_byte, out=total[1:])
        return total[ends] - total[starts]

    def count(self, table: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Number of bytes of a :func:`byte_class` in each span."""
        return self.sums(table[self.data], starts, ends)

    def count_per_text(self, table: np.ndarray) -> np.ndarray:
        return self.count(table, self.bounds[:-1], self.bounds[1:])


class Words:
    """Runs of characters other than white space, in order; text ``t`` has words ``first[t]:first[t + 1]``."""

    def __init__(self, texts: TextSlice, ignore_case: bool = False):
        n = len(texts.data)
        inside = ~SPACE[texts.data]
        before, after = np.zeros(n, bool), np.zeros(n, bool)  # whether the neighbour belongs to the same word
        before[1:], after[:-1] = inside[:-1], inside[1:]
        before[texts.bounds[texts.bounds < n]] = False
        after[texts.bounds[texts.bounds > 0] - 1] = False
        self.starts = np.flatnonzero(inside & ~before)
        self.ends = np.flatnonzero(inside & ~after) + 1
        self.first = np.searchsorted(self.starts, texts.bounds)
        self.text = np.repeat(np.arange(len(texts)), np.diff(self.first))
        self._texts, self._ignore_case = texts, ignore_case

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def hashes(self) -> np.ndarray:
        return self._texts.hasher(self._ignore_case)(self.starts, self.ends)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``size`` words that lies within one text."""
        n = len(self) - size + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, _U)
        each = self.hashes
        combined = np.zeros(n, _U)
        for k, factor in enumerate(powers(size + 1)[1:]):
            combined += each[k:k + n] * factor
        at = np.flatnonzero(self.text[:n] == self.text[size - 1:])
        return at, mix(combined[at])


class Lines:
    """Lines between line feeds, in order; text ``t`` has lines ``first[t]:first[t + 1]``, at least one."""

    def __init__(self, texts: TextSlice):
        at = np.flatnonzero(texts.data == 10)
        per_text = np.diff(np.searchsorted(at, texts.bounds)) + 1
        self.first = np.concatenate(([0], np.cumsum(per_text)))
        self.text = np.repeat(np.arange(len(texts)), per_text)
        self.starts = np.zeros(len(self.text), np.int64)
        self.ends = np.zeros(len(self.text), np.int64)
        opening, closing = np.zeros(len(self.text), bool), np.zeros(len(self.text), bool)
        opening[self.first[:-1]] = True
        closing[self.first[1:] - 1] = True
        self.starts[opening], self.ends[closing] = texts.bounds[:-1], texts.bounds[1:]
        self.starts[~opening], self.ends[~closing] = at + 1, at
        self._texts = texts

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        """A hash of each line's exact bytes."""
        return self._texts.hasher()(self.starts, self.ends)


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """The texts of an Arrow column in order, null as empty, in slices of about ``slice_bytes``."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        last = max(row + 1, int(np.searchsorted(bounds, bounds[row] + slice_bytes, "right")) - 1)
        yield TextSlice(data[bounds[row]:bounds[last]], bounds[row:last + 1] - bounds[row], row)
        row = last
