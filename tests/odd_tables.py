"""Small input tables sampled from pools of edge-case values to produce many ties and collisions.

All data, including the corrupted text, is synthetic.
"""

from __future__ import annotations

import json
from datetime import UTC, date, datetime, timedelta
from random import Random

from tests.samples import file_row, make_listing, scan

NBSP = "\N{NO-BREAK SPACE}"
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
STATES = [
    None,
    "",
    " ",
    "Oregon",
    "Oregon",
    "Oregon",
    "oregon",
    f"Oregon{NBSP}",
    "Maine",
    "Ōita",
]
STREETS = [
    None,
    "",
    "1 Main St",
    "1 MAIN ST ",
    *(f"{number} Side Rd" for number in range(30)),
]
VALUE_POOLS = {
    "name": [
        *(
            None,
            "",
            " ",
            "Ale",
            "ale ",
            "Alé",
            "Ales",
            "Aels",
            "Pale Ale",
            'The "Best"',
        ),
        *(
            "🍺 Ale",
            "\N{FULLWIDTH LATIN CAPITAL LETTER A}le",
            "a" * 3000,
            "a" * 2999 + "b",
        ),
    ],
    "brewery_type": [
        None,
        "",
        "micro",
        "micro",
        "MICRO",
        " micro\t",
        "closed",
        "taproom",
        "pub",
    ],
    "address_1": STREETS,
    "address_2": [None, None, "Rear"],
    "address_3": [None],
    "city": [
        None,
        "",
        "\n",
        "Bend",
        "Bend",
        "BEND",
        f"{WIDE_SPACE}bend",
        "Bènd",
        "Salem",
    ],
    "state_province": STATES,
    "postal_code": [None, "", "97701", "97701-1", "04101"],
    "country": [
        None,
        "",
        "USA",
        "Ireland",
        f"{NBSP}UNITED STATES\t",
        *["United States"] * 8,
    ],
    "phone": [
        *(None, "", "555-0100", "0000000000", "+1 (202) 555-0100", "2025550100"),
        *(f"20255501{number}" for number in range(10, 70)),
    ],
    "website_url": [
        *(
            None,
            "",
            " \t",
            "n/a",
            "www.ale.example",
            "HTTPS://WWW.Ale.example/a?b",
            "http://www.x",
        ),
        *(
            "ale.example:80",
            "http://ale..example",
            "http://é.example",
            "www.www.ale.example#top",
        ),
    ],
    "state": STATES,
    "street": STREETS,
}
COORDINATES = [
    *(
        (None, None),
        ("44", None),
        ("n/a", "1,5"),
        ("NaN", "1"),
        ("-inf", "1"),
        ("", " "),
    ),
    *(("0", "0"), ("0", "1e1"), ("91", "0"), ("-121.3", "44.0"), (" 44.0", "+121.3 ")),
    *(("-10", "179.999"), ("-10", "-179.998"), ("89.999", "0"), ("89.998", "180")),
    *((f"44.0{step * step:03}", f"-121.3{step:02}") for step in range(25)),
]
UPDATE_TIMES = [
    *(None, "", "soon", 20260101, "2026-02-30", "2026-01-02", "2026-01-02 03:04:05"),
    *(
        "2026-01-02T03:04:05.5Z",
        "2026-01-01T23:00:00-08:00",
        "2026-01-02T25:00:00",
        " 2026-01-02",
    ),
]
MALFORMED_PAYLOADS = [
    "",
    "{}",
    '[{"id": "a"}',
    '[{"id": "a"}] x',
    "{}\n{}",
    "null",
    "[]]",
    "['a']",
]
NON_OBJECT_ELEMENTS = [None, 7, "{}", [], True, [{"id": "a"}]]
LOAD_TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 59, 59, 500_000, tzinfo=UTC),
    *(
        datetime(2026, 4, 20, tzinfo=UTC) + timedelta(hours=hours)
        for hours in (0, 5, 48, 200)
    ),
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Return generated rows for each input table, keyed by table name."""
    rng = Random(seed)
    raw_rows = [_generate_raw_row(rng, LOAD_TIMESTAMPS) for _ in range(700)]
    raw_rows += rng.sample(raw_rows, 60)
    late_rows = [
        _generate_raw_row(rng, [*LOAD_TIMESTAMPS, datetime(2026, 5, 2, tzinfo=UTC)])
        for _ in range(120)
    ]
    pages = [
        page
        for day in (6, 7, 8)
        for feed_id in range(9)
        for page in _generate_feed_pages(rng, feed_id, day)
    ]
    pages += rng.sample(pages, 15)
    rng.shuffle(pages)
    return {
        "raw_breweries": raw_rows,
        "raw_arrivals": late_rows + rng.sample(raw_rows, 30),
        "snapshot_files": [
            file_row(feed_id, _generate_content(rng), date(2026, 5, day))
            for day in (3, 4, 5)
            for feed_id in range(16)
            if rng.random() < 0.85
        ],
        "api_pages": pages,
        "expectation_suites": _make_suite_rows(),
        "declared_assertions": _make_assertion_rows(),
        "match_labels": [
            {
                "pair_id": pair_id,
                "id_a": _generate_id(rng) or "",
                "id_b": _generate_id(rng) or "gone",
            }
            | {"same_brewery": rng.choice([None, True, False])}
            for pair_id in range(150)
        ],
    }


def _generate_id(rng: Random) -> str | None:
    if rng.random() < 0.35:
        return rng.choice([None, "", "A", "a ", "hot", "hot", "hot"])
    return f"b{rng.randrange(130)}"


def _generate_fields(rng: Random) -> dict:
    latitude, longitude = rng.choice(COORDINATES)
    values = {name: rng.choice(pool) for name, pool in VALUE_POOLS.items()}
    return {
        "id": _generate_id(rng),
        **values,
        "latitude": latitude,
        "longitude": longitude,
    }


def _generate_raw_row(rng: Random, load_timestamps: list[datetime]) -> dict:
    return {**_generate_fields(rng), "ingestion_timestamp": rng.choice(load_timestamps)}


def _generate_record(rng: Random) -> dict:
    extra_fields = {
        "updated_at": rng.choice(UPDATE_TIMES),
        "NAME": "x",
        "tags": ["a", {"id": 1}],
    }
    non_string_fields = {
        "phone": 2025550100,
        "latitude": 44.25,
        "address_2": {"unit": 4},
        "city": False,
    }
    record = {**_generate_fields(rng), **extra_fields}
    record.update(rng.sample(sorted(non_string_fields.items()), rng.randrange(2)))
    return {name: value for name, value in record.items() if rng.random() < 0.9}


def _generate_content(rng: Random) -> str | list:
    records = [_generate_record(rng) for _ in range(rng.randrange(1, 12))]
    return rng.choice(
        [
            *[records] * 5,
            *[[make_listing(f"b{rng.randrange(9)}") for _ in records]] * 2,
            [*records, {}],
            [*records, rng.choice(NON_OBJECT_ELEMENTS)],
            rng.choice([*MALFORMED_PAYLOADS, " [ ] "]),
            [],
        ]
    )


def _generate_feed_pages(rng: Random, feed_id: int, day: int) -> list[dict]:
    pages = []
    for attempt in range(1, rng.randrange(2, 4)):
        responses = [_generate_content(rng) for _ in range(rng.randrange(4))]
        responses += rng.choice(
            [[[]], [[]], [[]], [[], 500], [[], [{}]], [503, []], [None], []]
        )
        attempt_pages = scan(
            feed_id, *responses, attempt=attempt, run_date=date(2026, 5, day)
        )
        pages += [page for page in attempt_pages if rng.random() < 0.95]
    return pages


def _make_suite_rows() -> list[dict]:
    def make_entry(type_suffix: str, **kwargs: object) -> dict:
        return {"expectation_type": f"expect_{type_suffix}", "kwargs": kwargs}

    not_null = "column_values_to_not_be_null"
    in_set = "column_values_to_be_in_set"
    between = "table_row_count_to_be_between"
    entries_by_suite = {
        "open": [
            {"expectation_type": f"expect_{between}"},
            make_entry(between, min_value=None),
        ],
        "bounds": [
            make_entry(between, min_value=759.5, max_value=760),
            make_entry(between, max_value=-1),
        ],
        "repeats": [make_entry(not_null, column="id", mostly=0.5)] * 2,
        "sets": [
            make_entry(in_set, column=name, value_set=[])
            for name in ("city", "address_3")
        ],
        "quoted": [
            make_entry(
                in_set, column="name", value_set=['The "Best"', "it's", "", "Alé"]
            )
        ],
        "none": [],
        "cased": [make_entry(not_null, column="ID")],
        "not_text": [make_entry(in_set, column="ingestion_timestamp", value_set=["x"])],
        "numbers": [make_entry(in_set, column="city", value_set=[1])],
        "text_bound": [make_entry(between, min_value="1")],
        "unknown": [make_entry(not_null, column="id"), make_entry("miracles")],
    }
    documents = {
        name: json.dumps({"expectations": entries})
        for name, entries in entries_by_suite.items()
    }
    documents["named"] = json.dumps(
        {"expectation_suite_name": "", "expectations": entries_by_suite["open"]}
    )
    documents |= {"cut_off": documents["open"][:-1], "array": "[]", "blank": ""}
    return [{"suite_file": name, "content": text} for name, text in documents.items()]


def _make_assertion_rows() -> list[dict]:
    columns_by_layer = {
        "raw": ["id", "ingestion_timestamp", "brewery_id"],
        "staged": ["latitude", "brewery_type", "loaded_at"],
        "cleaned": ["has_coordinates", "phone", "PHONE"],
        "summary": ["state", "pct_with_websites"],
        "archive": ["id"],
    }
    checks = [
        *(
            (name, None)
            for name in ("not_null", "unique", "no_duplicate_keys", "not_empty")
        ),
        *(
            ("accepted_values", values)
            for values in (None, [], ["micro", None, "micro", ""])
        ),
    ]
    assertions = [
        {
            "layer": layer,
            "column_name": column,
            "check_name": check,
            "accepted": accepted,
        }
        for layer, columns in columns_by_layer.items()
        for column in columns
        for check, accepted in checks
    ]
    return [
        {"assertion_id": index, **assertion}
        for index, assertion in enumerate(assertions)
    ]
