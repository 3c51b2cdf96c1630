"""Boundary value tests for column expressions. The malformed strings are synthetic."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from tests.support import make_response_body, rows
from tillworks.functions import clock, draws, money, replies, text


@pytest.fixture
def check(spark):
    """Assert that a single-column expression maps each dict key to its expected value."""

    def assert_expression(expression, data_type: str, expected: dict) -> None:
        df = spark.createDataFrame(
            [(value,) for value in expected], f"value {data_type}"
        )
        results = [result for (result,) in rows(df.select(expression("value")))]
        assert dict(zip(expected, results)) == expected

    return assert_expression


def test_conversion_to_cents_is_exact(check):
    check(
        money.to_cents,
        "double",
        {0.29: 29, 1.15: 115, -19.99: -1999, 1e12: 10**14, None: None},
    )


def test_division_rounds_half_away_from_zero(check):
    def divide_fields(struct_col):
        return money.divide_half_up(f"{struct_col}.total", f"{struct_col}.count")

    expected = {(201, 2): 101, (-201, 2): -101, (1, 3): 0, (2, 3): 1, (5, 0): None}
    check(
        divide_fields,
        "struct<total:long,count:long>",
        expected | {(2**63 - 1, 1): 2**63 - 1},
    )


def test_formats_cents_as_euros(check):
    check(money.euro_text, "long", {123450: "1,234.50 €", 0: "0.00 €", -5: "-0.05 €"})


def test_parses_only_valid_timestamps_in_exact_format(check):
    invalid_timestamps = [
        "2024-02-30 10:00:00",
        "2024-03-04",
        "2024-03-04T10:00:00",
        "2024-03-04 24:00:00",
    ]
    dst_gap_case = {"2024-03-31 02:30:00": datetime(2024, 3, 31, 2, 30)}
    check(
        clock.readable_time, "string", dict.fromkeys(invalid_timestamps) | dst_gap_case
    )


def test_formats_timestamps_without_timezone_shift_or_fractional_seconds(check):
    expected = {datetime(2024, 3, 31, 2, 30, 0, 999_999): "2024-03-31 02:30:00"}
    check(clock.time_text, "timestamp_ntz", expected)


def test_weeks_start_on_monday(check):
    monday = date(2024, 12, 30)
    check(clock.week_start, "date", {monday: monday, date(2025, 1, 5): monday})


def test_handles_unicode_whitespace(check):
    padded = "\xa0\t muy \xa0rico\u2003\r\n"
    check(text.strip_space, "string", {padded: "muy \xa0rico", " \n": "", None: None})
    check(text.word_count, "string", {padded: 2, "\xa0": 0, None: 0})


def test_normalizes_case_and_accents(check):
    check(
        text.fold,
        "string",
        {" PLÁTANO ": "platano", "pla\u0301tano": "platano", None: None},
    )
    check(text.lower_composed, "string", {"PLA\u0301TANO": "plátano"})


def test_response_text_requires_valid_json_and_string_content(check):
    def extract_content(body):
        return replies.first_choice_text(replies.parse_body(body))

    invalid_bodies = [
        make_response_body(7),
        make_response_body("a") + "x",
        make_response_body("a")[:-1],
        "{}",
        None,
    ]
    check(
        extract_content,
        "string",
        {make_response_body("ñ"): "ñ", make_response_body(""): ""}
        | dict.fromkeys(invalid_bodies),
    )


def test_random_integers_are_uniform_and_independent_of_partitioning(spark):
    def compute_histogram(num_partitions: int) -> dict[int, int]:
        df = spark.range(6000, numPartitions=num_partitions)
        return dict(rows(df.groupBy(draws.uniform_integer(1, 6, col("id"))).count()))

    value_counts = compute_histogram(1)
    assert value_counts == compute_histogram(7)
    assert value_counts == pytest.approx(dict.fromkeys(range(1, 7), 1000), rel=0.1)
