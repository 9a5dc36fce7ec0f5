"""Row-level flags that are never null, and helpers for labelling and hashing rows."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat_ws,
    isnotnull,
    sha2,
    to_json,
    unhex,
    when,
)

from lauter.functions import ColumnOrName, to_column
from lauter.functions.text import trim_whitespace


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(operator.or_, conditions)


def all_not_null(*columns: ColumnOrName) -> Column:
    """Return true if none of the columns is null. The values are not otherwise validated."""
    return all_of(isnotnull(column) for column in columns)


def non_blank(text: ColumnOrName) -> Column:
    """Return true if the text contains a non-whitespace character."""
    return isnotnull(text) & (trim_whitespace(text) != "")


def is_not_in(column: ColumnOrName, accepted_values: Iterable[str]) -> Column:
    """Return true if the value is non-null and has no exact match in `accepted_values`."""
    return isnotnull(column) & ~to_column(column).isin(*accepted_values)


def concat_true_flags(flags: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the flags that are true, in the given order."""
    return concat_ws(",", *(when(flag, name) for name, flag in flags.items()))


def digest(*columns: ColumnOrName) -> Column:
    """Return a SHA-256 hash of the string columns, distinguishing nulls from empty strings."""
    return unhex(sha2(to_json(array(*columns)), 256))
