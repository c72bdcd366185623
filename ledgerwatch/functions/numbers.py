"""Helpers for working with doubles in SQL expressions."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import pairwise

# Values are multiplied by this factor before squaring so that amounts up to 1e260 do not overflow.
# It is a power of two, so differences above 1e-30 lose no precision.
DOWNSCALE_FACTOR = 2.0**-400


def literal(number: float | None) -> str:
    """Return an exact SQL double literal, or a typed null for ``None``."""
    if number is None:
        return "double(NULL)"
    return f"({float(number)!r}D)" if math.isfinite(number) else f"double('{number}')"


def scale_down(number: str) -> str:
    """Return SQL that scales a number down so it can be squared without overflow."""
    return f"(({number}) * {literal(DOWNSCALE_FACTOR)})"


def scale_up(number: str) -> str:
    """Return SQL that reverses :func:`scale_down`, for a standard deviation of scaled values."""
    return f"(({number}) * {literal(1 / DOWNSCALE_FACTOR)})"


def split_for_exact_sum(number: str, exponents: Sequence[int]) -> list[str]:
    """Return SQL that splits a number at descending powers of two into ``len(exponents) + 1`` parts.

    Each part has few significant bits, so its sums are exact in a double, and subtracting a very
    large value back out of a total leaves no rounding error.
    """
    units = (literal(2.0**exponent) for exponent in exponents)
    rounded = [*(f"rint({number} / {unit}) * {unit}" for unit in units), number]
    return [
        rounded[0],
        *(f"{finer} - {coarser}" for coarser, finer in pairwise(rounded)),
    ]


def finite_or_null(number: str) -> str:
    """Return SQL that casts a number to double, replacing NaN and +/-infinity with null.

    Spark sorts NaN above infinity, so one comparison rules out all three.
    """
    return f"if(abs(double({number})) < double('inf'), double({number}), NULL)"
