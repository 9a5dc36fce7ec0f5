"""Numeric casts and arithmetic that return null instead of failing the job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, shiftrightunsigned, try_divide, when, xxhash64

from lauter.functions import ColumnOrName, to_column

NUMBER_PATTERN = (
    r"\A\s*+(?:[+-]?+(?:(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
    r"|(?i:inf(?:inity)?+))|(?i:nan))\s*+\z"
)


def safe_double(text: ColumnOrName) -> Column:
    """Parse a decimal number, NaN or infinity as a double; return null for anything else.

    The pattern rejects Java-specific literals (`1.5d`, `0x1p3`) and avoids the cost of an exception
    in the cast for every unparsable value.
    """
    text = to_column(text)
    return when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def is_finite(number: ColumnOrName) -> Column:
    """Return true unless the number is NaN or infinite. Spark orders NaN above infinity."""
    return F.abs(number) < float("inf")


def safe_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return `numerator / denominator` as a double, or null if `denominator` is zero."""
    return try_divide(numerator, denominator)


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the ratio as an unrounded percentage, or null if `denominator` is zero."""
    return safe_ratio(100.0 * to_column(numerator), denominator)


def rounded_percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return a percentage for reporting: the ratio times 100, rounded half up to two decimals.

    Dividing before multiplying affects rounding in borderline cases: 23 of 160 gives 14.37.
    """
    return F.round(100 * safe_ratio(numerator, denominator), 2)


def deterministic_uniform(seed: int, *keys: ColumnOrName) -> Column:
    """Return a uniform value in [0, 1) that depends only on the seed and the keys.

    Unlike `rand`, it is stable across row orderings and task retries.
    """
    return shiftrightunsigned(xxhash64(lit(seed), *keys), 11) / float(2**53)
