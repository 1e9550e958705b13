"""A bounded memory of what words encode to."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from typing import TypeVar

T = TypeVar("T")
# Words kept; a task starts afresh beyond this, and frequent words soon return.
MOST_WORDS = 1_500_000


class WordCache:
    """Looks words up, and encodes those not yet seen together."""

    def __init__(self, encode: Callable[[list[str]], Iterable[T]], most_words: int = MOST_WORDS):
        self._encode, self._most, self._known = encode, most_words, {}

    def look_up(self, words: Sequence[str]) -> list[T]:
        known = self._known
        try:
            return [known[w] for w in words]
        except KeyError:
            new = [w for w in dict.fromkeys(words) if w not in known]
        if len(known) > self._most:
            known.clear()
            new = list(dict.fromkeys(words))
        known.update(zip(new, self._encode(new)))
        return [known[w] for w in words]
