"""Tests for the timestamp, money and string column functions."""

from datetime import UTC, date, datetime
from math import inf, nan

from pyspark.sql.functions import col

from eventlake.functions.instants import (
    DAY,
    week_start,
    parse_timestamp,
    add_duration,
    utc_date,
    utc_hour,
)
from eventlake.functions.money import finite_or_null, money_sum
from eventlake.functions.text import decode_utf8
from tests.compare import assert_same_rows, rows_of
from tests.rows import make_dataframe


def utc(*fields: int) -> datetime:
    return datetime(*fields, tzinfo=UTC)


def test_parse_timestamp_returns_utc_or_null_for_invalid_input(spark):
    valid_cases = {
        "2025-03-01T10:00:00+00:00": utc(2025, 3, 1, 10),
        "2025-03-01T10:00:00.123456Z": utc(2025, 3, 1, 10, 0, 0, 123456),
        "2025-03-01T10:00:00.123456789Z": utc(2025, 3, 1, 10, 0, 0, 123456),
        "2025-03-01T10:00:00.5+05:30": utc(2025, 3, 1, 4, 30, 0, 500000),
        "2025-03-01T23:00:00-08:00": utc(2025, 3, 2, 7),
        "2025-03-09T02:30:00": utc(2025, 3, 9, 2, 30),
        "2024-02-29": utc(2024, 2, 29),
    }
    invalid_inputs = [
        None,
        "",
        " ",
        "now",
        "2025",
        "2025-02-29",
        "2025-13-01",
        "1740787200",
    ]
    invalid_inputs += ["10:00:00", "2025-03-01T25:00:00Z", "2025-03-01\n"]
    expected = valid_cases | dict.fromkeys(invalid_inputs)
    df = make_dataframe(spark, "text string", zip(expected))
    assert_same_rows(df.select("text", parse_timestamp(col("text"))), expected.items())


def test_hour_day_and_week_truncation_uses_utc(spark):
    expected = [
        (utc(2025, 3, 3), utc(2025, 3, 3), date(2025, 3, 3), date(2025, 3, 3)),
        (
            utc(2025, 3, 2, 23, 59, 59),
            utc(2025, 3, 2, 23),
            date(2025, 3, 2),
            date(2025, 2, 24),
        ),
        (
            utc(1969, 12, 31, 23, 30),
            utc(1969, 12, 31, 23),
            date(1969, 12, 31),
            date(1969, 12, 29),
        ),
    ]
    df = make_dataframe(spark, "t timestamp", [row[:1] for row in expected])
    day = utc_date("t")
    assert_same_rows(df.select("t", utc_hour("t"), day, week_start(day)), expected)


def test_adding_a_day_adds_24_hours_across_dst_transition(spark):
    before_dst_df = make_dataframe(spark, "t timestamp", [(utc(2025, 3, 8, 12),)])
    assert rows_of(before_dst_df.select(add_duration("t", DAY))) == [
        (utc(2025, 3, 9, 12),)
    ]


def test_money_sum_rounds_half_up_after_summing(spark):
    cases = {
        "rounded last": ([0.004, 0.004], 0.01),
        "half up": ([2.675], 2.68),
        "half away from zero": ([-0.125], -0.13),
        "nulls skipped": ([None, 1.0], 1.0),
        "only nulls": ([None], None),
        "not a number": ([nan, 1.0], nan),
        "infinite": ([inf, 1.0], inf),
        "both infinities": ([inf, -inf], nan),
        "beyond decimals": ([1e300, 1.0], 1e300),
        "no drift": ([1e13, *[0.001] * 1000, -1e13], 1.0),
        "half a cent from many parts": ([0.0001] * 50, 0.01),
        "more cents than a long holds": ([8e13] * 2000, 1.6e17),
        "negative and large": ([-123456789.125, -0.01], -123456789.14),
    }
    rows = [
        (name, amount) for name, (amounts, _) in cases.items() for amount in amounts
    ]
    sums_df = (
        make_dataframe(spark, "name string, amount double", rows)
        .groupBy("name")
        .agg(money_sum("amount"))
    )
    assert_same_rows(sums_df, [(name, total) for name, (_, total) in cases.items()])


def test_non_finite_amounts_become_null(spark):
    df = make_dataframe(spark, "amount double", zip([-1.5, nan, inf, -inf, None]))
    assert_same_rows(
        df.select(finite_or_null("amount")), zip([-1.5, None, None, None, None])
    )


def test_invalid_bytes_become_replacement_characters(spark):
    # The invalid UTF-8 bytes are synthetic.
    df = make_dataframe(
        spark, "data binary", zip([" é\n".encode(), b"a\xffb", b"", None])
    )
    assert_same_rows(
        df.select(decode_utf8(col("data"))), zip([" é\n", "a�b", "", None])
    )
