"""Trimming, case normalization and match keys for free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
)

from lauter.functions import ColumnOrName

# Every character with the Unicode White_Space property. Spark's `trim` removes only U+0020.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_HOST = r"\A(?:https?://)?+(?:www\.)?+([a-z0-9-]++(?:\.[a-z0-9-]++)++)(?:[/?#:]|\z)"
_LAST_TEN_DIGITS = r"(?!([0-9])\1{9}\z)[0-9]{10}\z"


def trim_whitespace(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def normalized(text: ColumnOrName) -> Column:
    """Trim and lowercase the text, preserving accents and internal whitespace."""
    return lower(trim_whitespace(text))


def text_key(text: ColumnOrName) -> Column:
    """Return the normalized text, or null if it is empty."""
    return _empty_to_null(normalized(text))


def split_words(text: ColumnOrName) -> Column:
    """Split the text into lowercase alphanumeric tokens."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def website_host(url: ColumnOrName) -> Column:
    """Extract a URL's lowercase host without `www.`, or return null if there is none."""
    return _empty_to_null(regexp_extract(normalized(url), _HOST, 1))


def phone_key(phone: ColumnOrName) -> Column:
    """Return a phone number's last ten digits, or null if it has fewer or all ten are identical."""
    digits = regexp_replace(phone, "[^0-9]+", "")
    return _empty_to_null(regexp_extract(digits, _LAST_TEN_DIGITS, 0))


def _empty_to_null(text: Column) -> Column:
    return nullif(text, lit(""))
