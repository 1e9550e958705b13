"""Status codes and the weights they add to underfished, fully fished and overfished shares.

A status is a letter ``U``, ``F`` or ``O`` or a mix such as ``F-O``.  For a
letter L, a row's weight is 1 when its status is L (ignoring case); else,
with n the status's length once hyphens are removed, 0.5 when it contains L
and n is 2, exactly 0.3333 when it contains L and n is 3, and 0 otherwise.
Weights are held as whole ten-thousandths so that sums are exact integers
and a share is a single division.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_of

LETTERS = {"u": "U", "f": "F", "o": "O"}

# Weights in ten-thousandths: whole letter, one of two, one of three.
WHOLE, HALF, THIRD = 10000, 5000, 3333
SCALE = 10000


def weight_units(status: Column | str, letter: str) -> Column:
    """Weight of ``status`` for ``letter`` in ten-thousandths (10000, 5000, 3333 or 0)."""
    s = col_of(status)
    up = F.upper(s)
    n = F.char_length(F.replace(s, F.lit("-"), F.lit("")))
    has = F.contains(up, F.lit(letter))
    return (F.when(s.isNull(), F.lit(0))
            .when(up == F.lit(letter), F.lit(WHOLE))
            .when(has & (n == 2), F.lit(HALF))
            .when(has & (n == 3), F.lit(THIRD))
            .otherwise(F.lit(0)))


def weight(status: Column | str, letter: str) -> Column:
    """Weight of ``status`` for ``letter`` as a number (1, 0.5, 0.3333 or 0)."""
    return weight_units(status, letter) / F.lit(float(SCALE))
