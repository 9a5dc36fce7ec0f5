"""Snapshot JSON is parsed strictly and losslessly, with Python's JSON parser as the reference.

The malformed documents are synthetic test data.
"""

from __future__ import annotations

import json
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    format_string,
    length,
    substring,
    xxhash64,
)

from lauter.functions import json_text
from lauter.operators.records import (
    validate_files,
    conform_or_reject,
    conform_records,
    explode_elements,
)
from tests.samples import create_df, collect_sorted

FIELDS = ["id", "name"]
TOKENS = [
    *'[]{},: \n"\\',
    *(
        '"id"',
        '"name"',
        '"ID"',
        '"{}"',
        '"1.50"',
        '": 1.50,"',
        '"\\""',
        '"\\\\"',
        '"é"',
        '"a\tb"',
    ),
    *(
        "1",
        "-0",
        "01",
        "1.50",
        "1e-05",
        "1.",
        "44.25",
        "true",
        "null",
        "NaN",
        "'a'",
        "]]}",
        "x",
    ),
]


class JsonNumber(str):
    """A JSON number stored as its original source text."""


def parse_json_array(text: str) -> list | None:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        value = json.loads(
            text,
            parse_int=JsonNumber,
            parse_float=JsonNumber,
            parse_constant=reject_constant,
        )
    except ValueError:
        return None
    return value if isinstance(value, list) else None


def to_json_text(value: object, nested: bool = False) -> str | None:
    if isinstance(value, JsonNumber) or (not nested and isinstance(value, str | None)):
        return value
    if isinstance(value, list):
        return "[" + ",".join(to_json_text(item, True) for item in value) + "]"
    if isinstance(value, dict):
        pairs = (
            f"{to_json_text(name, True)}:{to_json_text(item, True)}"
            for name, item in value.items()
        )
        return "{" + ",".join(pairs) + "}"
    return json.dumps(value, ensure_ascii=False)


def kind(value: object) -> str:
    json_types = {
        JsonNumber: "number",
        str: "string",
        bool: "boolean",
        list: "array",
        dict: "object",
    }
    return json_types.get(type(value), "null")


def create_content_df(spark, texts):
    return create_df(spark, enumerate(texts), "file bigint, content string")


@pytest.fixture(scope="module")
def documents() -> list[str]:
    """Return valid JSON arrays, a copy of each mutated at one position, and fixed edge cases."""
    rng = Random(7)
    scalars = [token for token in TOKENS if parse_json_array(f"[{token}]")]

    def generate_value(depth: int) -> str:
        type_selector = rng.random()
        if depth > 2 or type_selector < 0.6:
            return rng.choice(scalars)
        return (
            generate_array(generate_value, depth)
            if type_selector < 0.8
            else generate_object(depth, allow_duplicate_keys=False)
        )

    def generate_object(depth: int, allow_duplicate_keys: bool = True) -> str:
        sample_keys = rng.choices if allow_duplicate_keys else rng.sample
        names = sample_keys(
            ["id", "name", "ID", 'a\\" b', " ", "\\\\"], k=rng.randrange(4)
        )
        return (
            "{"
            + ", ".join(f'"{name}" : {generate_value(depth + 1)}' for name in names)
            + "}"
        )

    def generate_array(generate_element, depth: int) -> str:
        return (
            "["
            + " ,\n".join(generate_element(depth + 1) for _ in range(rng.randrange(4)))
            + "]"
        )

    valid_docs = [
        generate_array(
            rng.choice([generate_object, generate_object, generate_value]), 0
        )
        for _ in range(1500)
    ]
    mutated_docs = []
    for text in valid_docs:
        offset = rng.randrange(len(text) + 1)
        mutated_docs.append(
            text[:offset]
            + rng.choice(["", *TOKENS])
            + text[offset + rng.randrange(2) :]
        )
    suffixes = ["", " ", "]", ",[]", "]]}", ",[1.0]]}", '],"x":[', "\n[]"]
    return [
        *valid_docs,
        *mutated_docs,
        *(f'[{{"id":1}}]{suffix}' for suffix in suffixes),
        '[{"id":"a\\q,"n":"x"}]',
    ]


def test_validation_results_and_element_counts(spark, documents):
    def get_expected_result(text: str) -> tuple:
        if (elements := parse_json_array(text)) is None:
            return "not_array", None, None
        non_object_count = sum(kind(element) != "object" for element in elements)
        return (
            "bad_element" if non_object_count else "ok" if elements else "empty",
            len(elements),
            non_object_count,
        )

    validated_df = validate_files(create_content_df(spark, documents), FIELDS)
    actual = collect_sorted(
        validated_df, "file", "verdict", "element_count", "bad_elements"
    )
    assert actual == [
        (file, *get_expected_result(text)) for file, text in enumerate(documents)
    ]
    assert {row[1] for row in actual} == {"not_array", "bad_element", "ok", "empty"}

    lengths_df = create_content_df(spark, documents).select(
        "file", json_text.array_length("content")
    )
    assert collect_sorted(lengths_df) == [(file, count) for file, _, count, _ in actual]


def accepted(documents):
    parsed = ((file, parse_json_array(text)) for file, text in enumerate(documents))
    return [
        (file, records)
        for file, records in parsed
        if records is not None and all(isinstance(record, dict) for record in records)
    ]


def test_conformed_records_preserve_source_text(spark, documents):
    expected = [
        (file, record_no, *(to_json_text(record.get(name)) for name in FIELDS))
        for file, records in accepted(documents)
        for record_no, record in enumerate(records, 1)
    ]
    files_df = create_content_df(spark, documents)
    assert collect_sorted(conform_records(files_df, FIELDS, ["file"])) == expected

    result_df = conform_or_reject(files_df, FIELDS, ["file"])
    assert (
        collect_sorted(result_df.filter("record_no IS NOT NULL").drop("reason"))
        == expected
    )
    rejected_df = validate_files(files_df, FIELDS).filter(
        "verdict NOT IN ('ok', 'empty')"
    )
    reasons = collect_sorted(result_df.filter("reason IS NOT NULL"), "file", "reason")
    assert reasons == collect_sorted(rejected_df, "file", "verdict")


def test_explode_elements_returns_json_for_all_element_types(spark, documents):
    rows = collect_sorted(
        explode_elements(create_content_df(spark, documents), ["id"], ["file"])
    )
    actual = {
        (file, position): (to_json_text(parse_json_array(f"[{text}]")), id)
        for file, text, position, id in rows
    }
    assert actual == {
        (file, position): (
            to_json_text([element]),
            to_json_text(element.get("id")) if kind(element) == "object" else None,
        )
        for file, text in enumerate(documents)
        for position, element in enumerate(parse_json_array(text) or [], 1)
    }


def test_field_types(spark, documents):
    field_types_df = create_content_df(spark, documents).select(
        "file", json_text.field_types("content")
    )
    actual = {
        file: [sorted(map(tuple, fields)) for fields in records]
        for file, records in field_types_df.collect()
        if records is not None
    }
    assert actual == {
        file: [
            sorted((name, kind(value)) for name, value in record.items())
            for record in records
        ]
        for file, records in accepted(documents)
    }


def test_preserves_number_formatting(spark):
    digits = substring(F.abs(xxhash64("id")).cast("string"), 2, col("id") % 18 + 1)
    number = concat_ws(".", (col("id") % 2400 - 1200).cast("string"), digits)
    text = format_string('[{"id":%s}]', number)
    parsed = json_text.to_plain_text(json_text.objects(text, ["id"])[0]["id"])
    assert spark.range(200_000).filter(~parsed.eqNullSafe(number)).count() == 0


def test_parses_large_file_without_truncation(spark):
    records = [{"id": 1.5, "name": 'x"\\' * 100_000}] * 10 + [{"id": "last"}] * 100_000
    conformed_df = conform_records(
        create_content_df(spark, [json.dumps(records)]), FIELDS, []
    )
    assert collect_sorted(conformed_df.groupBy("id", length("name")).count()) == [
        ("1.5", 300_000, 10),
        ("last", None, 100_000),
    ]
