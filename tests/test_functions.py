"""Edge case tests for column functions and simple projections."""

from __future__ import annotations

import math
from datetime import UTC, date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, corr

from lauter.functions import flags, geo, numbers, text, times
from lauter.operators import columns
from tests.samples import NEW_TIMESTAMP, create_df, collect_sorted


def apply_column_function(spark, function, values, data_type="string"):
    df = create_df(spark, enumerate(values), f"place bigint, value {data_type}")
    return [
        result for _, result in collect_sorted(df.select("place", function("value")))
    ]


def assert_function_outputs(spark, function, cases: dict, data_type="string"):
    assert (
        dict(zip(cases, apply_column_function(spark, function, list(cases), data_type)))
        == cases
    )


def test_trimming_removes_all_and_only_unicode_whitespace(spark):
    separators = "\x1c\x1d\x1e\x1f"
    spaces = "".join(
        c for c in map(chr, range(0x10000)) if c.isspace() and c not in separators
    )
    assert sorted(text.WHITE_SPACE) == sorted(spaces)
    preserved = "\N{ZERO WIDTH SPACE}a\x1f"
    assert_function_outputs(
        spark,
        text.normalized,
        {f"{spaces}É  B{spaces}": "é  b", preserved: preserved, None: None},
    )
    assert_function_outputs(
        spark, flags.non_blank, {spaces: False, "": False, None: False, preserved: True}
    )


def test_safe_double(spark):
    valid = {
        "1": 1.0,
        " -1.5\t": -1.5,
        "+.5": 0.5,
        "2.": 2.0,
        "1E3": 1000.0,
        "999": 999.0,
    }
    infinite = {"inf": math.inf, "-Infinity": -math.inf, "+INF": math.inf}
    invalid = ["", " ", "n/a", "1,5", "1.5d", "0x1p3", "1_0", "-nan"]
    invalid += ["\x011", "\xa01", "١", None]
    assert_function_outputs(
        spark, numbers.safe_double, valid | infinite | dict.fromkeys(invalid)
    )
    assert all(
        map(
            math.isnan,
            apply_column_function(spark, numbers.safe_double, ["NaN", " nan "]),
        )
    )


def test_percentages_divide_first_and_round_half_up(spark):
    fractions_df = create_df(
        spark, [(23, 160), (23, 4000), (1, 8), (2, 3), (1, 0)], "a bigint, b bigint"
    )
    rounded_df = fractions_df.select(numbers.rounded_percent("a", "b").alias("percent"))
    assert collect_sorted(rounded_df, "percent") == [None, 0.58, 12.5, 14.37, 66.67]


def test_deterministic_uniform_is_uniform_and_uncorrelated_across_seeds(spark):
    samples_df = spark.range(20_000).select(
        numbers.deterministic_uniform(1, "id").alias("a"),
        numbers.deterministic_uniform(2, "id").alias("b"),
    )
    minimum, maximum, mean, correlation = samples_df.agg(
        F.min("a"), F.max("a"), avg("a"), corr("a", "b")
    ).first()
    assert (
        0 <= minimum
        and maximum < 1
        and abs(mean - 0.5) < 0.01
        and abs(correlation) < 0.03
    )


@pytest.fixture
def far_from_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    yield
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_time_functions_use_utc_regardless_of_session_time_zone(spark, far_from_utc):
    valid = {
        "2026-01-02": datetime(2026, 1, 2, tzinfo=UTC),
        "2026-01-02 03:04:05": datetime(2026, 1, 2, 3, 4, 5, tzinfo=UTC),
        "2026-01-02T03:04:05.25Z": datetime(2026, 1, 2, 3, 4, 5, 250_000, tzinfo=UTC),
        "2026-01-01T23:00:00-08:00": datetime(2026, 1, 2, 7, tzinfo=UTC),
    }
    invalid = [
        "",
        "2026",
        "2026-02-30",
        "2026-1-2",
        "2026-01-02Z",
        "2026-01-02T24:00:00",
        None,
    ]
    assert_function_outputs(spark, times.safe_timestamp, valid | dict.fromkeys(invalid))

    instant = datetime(1969, 12, 31, 23, 59, 59, 500_000, tzinfo=UTC)
    assert_function_outputs(
        spark, times.utc_date, {instant: date(1969, 12, 31)}, "timestamp"
    )
    assert_function_outputs(
        spark,
        times.utc_hour,
        {instant: datetime(1969, 12, 31, 23, tzinfo=UTC)},
        "timestamp",
    )
    assert_function_outputs(
        spark,
        times.utc_text,
        {instant: "1969-12-31T23:59:59.500000+00:00"},
        "timestamp",
    )


def test_website_host(spark):
    hosts = {
        " HTTPS://WWW.Ale.example/a?b ": "ale.example",
        "www.www.ale.example:80": "www.ale.example",
        "a-1.example#top": "a-1.example",
    }
    invalid_urls = [
        "www.example",
        "ftp://a.example",
        "a..example",
        "a.example.",
        "é.example",
        "",
        None,
    ]
    assert_function_outputs(
        spark, text.website_host, hosts | dict.fromkeys(invalid_urls)
    )


def test_phone_key(spark):
    keys = {"+1 (202) 555-0100": "2025550100", "202.555.0100": "2025550100"}
    assert_function_outputs(
        spark,
        text.phone_key,
        keys | dict.fromkeys(["555-0100", "1 0000000000", "", None]),
    )


def test_distance_km_handles_antimeridian_and_antipodal_points(spark):
    km_per_degree = math.pi * geo.EARTH_RADIUS_KM / 180
    pairs = [(0, 179.5, 0, -179.5), (10, 20, -10, -160), (45, 5, 45, 5)]
    points_df = create_df(spark, pairs, "a double, b double, c double, d double")
    distances_df = points_df.select(geo.distance_km("a", "b", "c", "d").alias("km"))
    assert collect_sorted(distances_df, "km") == pytest.approx(
        [0, km_per_degree, 180 * km_per_degree]
    )


def test_digest_distinguishes_values_that_collide_when_concatenated(spark):
    pairs = [
        (None, "a"),
        ("a", None),
        ("", "a"),
        ("a", ""),
        ("null", "a"),
        ('a","', ""),
    ]
    digests_df = create_df(spark, pairs, "x string, y string").select(
        flags.digest("x", "y")
    )
    assert digests_df.distinct().count() == len(pairs)


def test_conform_strings_selects_requested_columns_case_sensitively(spark):
    df = spark.sql(
        "SELECT 0 AS id, '' AS phone, 'x' AS NAME, named_struct('unit', 4) AS address"
    )
    conformed_df = columns.conform_strings(df, ["id", "name", "phone", "address"])
    assert collect_sorted(conformed_df) == [("0", None, "", '{"unit":4}')]


def test_fixed_timestamp_is_constant_and_query_timestamp_changes_per_read(spark):
    df = columns.add_query_timestamp(
        columns.add_fixed_timestamp(spark.range(100), "once"), "on_read"
    )
    first, second = (df.drop("id").distinct().collect() for _ in range(2))
    assert len(first) == len(second) == 1
    assert first[0].once == second[0].once and first[0].on_read < second[0].on_read
    assert collect_sorted(
        columns.add_fixed_timestamp(spark.range(1), "at", NEW_TIMESTAMP), "at"
    ) == [NEW_TIMESTAMP]


def test_null_in_required_column_fails_job(spark):
    df = create_df(spark, [("a",), (None,)], "id string")
    with pytest.raises(PySparkException, match="id is required"):
        columns.fail_on_null(df, "id").collect()
