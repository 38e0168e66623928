"""Column expressions for validating numeric strings.

A valid number is an ASCII decimal with an optional sign and exponent that is finite as a 32-bit float.
Spark's own casts are more lenient (they accept ``1d``, ``NaN`` and surrounding whitespace), so text is
matched against the grammar before it is cast.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"

# Fast path for numbers too short to overflow. It covers nearly all values and needs no cast.
SMALL_NUMBER = (
    r"[+-]?(?:[0-9]{1,20}(?:\.[0-9]*)?|\.[0-9]+)(?:[eE](?:-[0-9]+|\+?0?[0-9]))?"
)


def is_number(text: Column) -> Column:
    """Check whether the entire string is a single valid number."""
    return text.rlike(rf"\A{NUMBER}\z") & (F.abs(text.try_cast("float")) < math.inf)


def all_finite_as_float32(tokens: Column) -> Column:
    """Check whether every numeric string in an array is finite as a 32-bit float."""
    values = tokens.try_cast("array<float>")
    overflows = F.arrays_overlap(values, F.expr("array(float('inf'), float('-inf'))"))
    return ~overflows.eqNullSafe(True)


def is_number_list(text: Column, length: int | None = None) -> Column:
    """Check whether the string is numbers separated by single spaces: exactly ``length`` of them, if given."""
    quantifier = "*" if length is None else f"{{{length - 1}}}"

    def matches(number_pattern: str) -> Column:
        # Trying plain integers first is three times as fast on pixel data, and the possessive quantifier
        # prevents a regex stack overflow on long input.
        return text.rlike(
            rf"\A(?:0 |[0-9]{{1,9}}+ |{number_pattern} ){quantifier}+{number_pattern}\z"
        )

    return matches(SMALL_NUMBER) | (
        matches(NUMBER) & all_finite_as_float32(F.split(text, " "))
    )
