"""Strict, lossless parsing of JSON arrays with `from_json`.

By default, `from_json` has three behaviours that are unsuitable for a raw table:

- It ignores text after the first value and returns partial results for malformed input. The text is
  therefore wrapped in an envelope, and is valid only if the whole envelope parses without error.
- It reformats numbers: `1.50` becomes `1.5`. Such numbers are therefore *protected*, that is,
  converted to marker-delimited strings, before parsing. `to_plain_text` removes the markers.
- It returns the same result for the string `"{}"` and the object `{}`. Where that matters, every
  string is prefixed with a space, so that a value's first character identifies its JSON type.

The parser's limits on number length, string length and nesting depth are lifted. Two limits are not
configurable: 50,000 characters for a field name, and 1,000 levels for a value returned as text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_repeat,
    array_size,
    btrim,
    coalesce,
    concat,
    exists,
    from_json,
    get,
    lit,
    map_entries,
    map_keys,
    regexp_replace,
    replace,
    size,
    struct,
    substr,
    to_json,
    transform,
    when,
    zip_with,
)

from lauter.functions import ColumnOrName, to_column, evaluate_once

# A random token that will not appear in a document by accident.
_MARKER = "~4be1c07a9d3f42e8b6a5d0c79e21f835~"
_SENTINEL = f"{_MARKER}end"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
    **dict.fromkeys(["maxNestingDepth", "maxNumLen", "maxStringLen"], str(2**31 - 1)),
}

# Group 1 skips strings, short numbers (which round-trip through `from_json` unchanged) and
# everything between them. Group 2 captures the next number that needs protecting. Java matches
# enumerated digits faster than a range, and this pattern scans every character of every snapshot.
_BETWEEN_LITERALS = r'[^"0123456789-]*'
_STRING = r'"[^"\\]*"|"[^"\\]*(?:\\.[^"\\]*)*+"'
_SHORT_NUMBER = r"-?[1-9](?:[0-9]{0,2}+\.[0-9]{1,9}+(?<!0)|[0-9]{0,17}+)(?![.eE0-9])"
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_NEXT_LOSSY_NUMBER = rf"(?s)\G({_BETWEEN_LITERALS}(?:(?:{_STRING}|{_SHORT_NUMBER}){_BETWEEN_LITERALS})*+)({_NUMBER})(?=\s*+[,\]}}])"


def array_length(text: ColumnOrName) -> Column:
    """Return the element count if the text is exactly one well-formed JSON array, else null."""
    return array_size(_parse_array(text, "string"))


def objects(text: ColumnOrName, field_names: Sequence[str] = ()) -> Column:
    """Parse a JSON array of objects into structs of the given fields; null for any other input.

    Names must match exactly, missing fields are null, and duplicate keys keep the last value.
    Values are protected. Without `field_names`, the text is only validated, which is several times
    faster.
    """
    parser_input = _protect_numbers(text) if field_names else text
    field_names = field_names or [_MARKER]
    return _null_if_any_null(
        _parse_array(parser_input, _string_struct_ddl(field_names), field_names[0])
    )


def elements(text: ColumnOrName) -> Column:
    """Return each element of a well-formed array as compact, protected JSON."""

    def as_json(value: Column, json_type: Column) -> Column:
        quoted = btrim(to_json(array(value)), lit("[]"))
        return when(json_type.isin("string", "null"), quoted).otherwise(value)

    return zip_with(
        _parse_array(_protect_numbers(text), "string"), element_types(text), as_json
    )


def fields(element: ColumnOrName, field_names: Sequence[str]) -> Column:
    """Parse one item from `elements` into a struct as `objects` does; null for a non-object."""
    element = to_column(element)
    return when(
        element.startswith("{"), from_json(element, _string_struct_ddl(field_names))
    )


def to_plain_text(value: ColumnOrName) -> Column:
    """Strip markers from a protected value. Strings are unchanged; other types are compact JSON."""
    # A protected number nested in an array or object is still quoted.
    for marker in (f'"{_MARKER}', f'{_MARKER}"', _MARKER):
        value = replace(value, lit(marker))
    return value


def element_types(text: ColumnOrName) -> Column:
    """Return each element's JSON type, or null if the text is not one well-formed array."""
    object_count = array_size(objects(text))
    return coalesce(
        array_repeat(lit("object"), object_count),
        transform(_parse_array(_pad_strings(text), "string"), _json_type),
    )


def field_types(text: ColumnOrName) -> Column:
    """Return the `name` and JSON type (`kind`) of each field in each element.

    The result is null unless all elements are objects. Duplicate keys keep the last value.
    """

    def describe_field(entry: Column) -> Column:
        name = substr(entry["key"], lit(2))
        return struct(name.alias("name"), _json_type(entry["value"]).alias("kind"))

    def describe_unique_fields(field_map: Column) -> Column:
        keys = map_keys(field_map)
        count = size(field_map)
        entries = map_entries(field_map)
        deduplicated = F.filter(
            entries,
            lambda entry, idx: ~array_contains(
                F.slice(keys, idx + 2, count), entry.key
            ),
        )
        has_unique_keys = size(array_distinct(keys)) == count
        return transform(
            when(has_unique_keys, entries).otherwise(deduplicated), describe_field
        )

    parsed = _parse_array(_pad_strings(text), "map<string,string>")
    return transform(_null_if_any_null(parsed), describe_unique_fields)


def _parse_array(
    text: ColumnOrName, element_type: str, sentinel_key: str = _MARKER
) -> Column:
    """Parse the text inside the envelope `[<text>,[{<sentinel_key>:<sentinel>}]]`.

    The sentinel is the second element only if the text is exactly one JSON value.
    """
    envelope = concat(
        lit(f'{{"{_MARKER}":['), text, lit(f',[{{"{sentinel_key}":"{_SENTINEL}"}}]]}}')
    )
    schema = f"`{_MARKER}` array<array<{element_type}>>, fault string"

    def unwrap(parsed: Column) -> Column:
        pair = parsed[_MARKER]
        has_sentinel = (array_size(pair) == 2) & get(pair, 1).cast("string").contains(
            _SENTINEL
        )
        return when(parsed["fault"].isNull() & has_sentinel, get(pair, 0))

    return evaluate_once(from_json(envelope, schema, _STRICT_JSON_OPTIONS), unwrap)


def _string_struct_ddl(field_names: Sequence[str]) -> str:
    return "struct<" + ", ".join(f"`{name}`: string" for name in field_names) + ">"


def _null_if_any_null(parsed: Column) -> Column:
    return evaluate_once(
        parsed, lambda arr: when(~exists(arr, lambda e: e.isNull()), arr)
    )


def _protect_numbers(text: ColumnOrName) -> Column:
    return regexp_replace(text, _NEXT_LOSSY_NUMBER, f'$1"{_MARKER}$2{_MARKER}"')


def _pad_strings(text: ColumnOrName) -> Column:
    """Prefix every JSON string with a space.

    Escaped backslashes and quotes are first rewritten as Unicode escapes, so that every remaining
    quote is a string delimiter.
    """
    for char in ("\\", '"'):
        text = replace(text, lit(f"\\{char}"), lit(f"\\u{ord(char):04x}"))
    return replace(text, lit('"'), lit('" '))


def _json_type(spaced: Column) -> Column:
    return (
        when(spaced.isNull(), "null")
        .when(spaced.startswith(" "), "string")
        .when(spaced.startswith("{"), "object")
        .when(spaced.startswith("["), "array")
        .when(spaced.isin("true", "false"), "boolean")
        .otherwise("number")
    )
