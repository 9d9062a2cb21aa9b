"""Tests for column expressions and periods."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import col

from tests.support import make_df, collect_rows, parse_utc
from viewtide.functions.instants import (
    format_chart_label,
    floor_timestamp,
    shift_timestamp,
    utc_date,
)
from viewtide.functions.iso8601 import is_valid_timestamp, parse_timestamp
from viewtide.functions.measures import hours_watched
from viewtide.functions.text import normalize_tags, tokenize_words
from viewtide.periods import Period, as_utc
from viewtide.sources.landing import landing_key

VALID_TIMESTAMPS = {
    "2024-03-08T15:30:45Z": "2024-03-08 15:30:45",
    "2024-02-29T23:59:59Z": "2024-02-29 23:59:59",
    "2024-03-08T15:30:45.25Z": "2024-03-08 15:30:45.25",
    "2024-03-08T15:30:45,1234567Z": "2024-03-08 15:30:45.123456",
    "2024-03-08T15:30:45+02:00": "2024-03-08 13:30:45",
    "2024-03-08T15:30-0530": "2024-03-08 21:00",
    "2024-03-08T15+01": "2024-03-08 14:00",
    "2024-03-08T15:30Z": "2024-03-08 15:30",
    "2024-03-10 02:30:00": "2024-03-10 02:30",
    "\t 2024-03-08 \n": "2024-03-08",
}
INVALID_TIMESTAMPS = [
    None,
    "",
    "now",
    "2024",
    "2024-03",
    "2024-3-8",
    "2024-03-08-10",
    "15:30:45",
    "T15:30:45Z",
    "2023-02-29T10:00:00Z",
    "2024-13-01T10:00:00Z",
    "0000-00-00T00:00:00Z",
    "2024-03-08T25:00:00Z",
    "2024-03-08T10:60:00Z",
    "2024-03-08T10:00:00+25:00",
    "2024-03-08T10:00:00 America/Chicago",
    "2024-03-08 or so",
    "２０２４-03-08T15:30:45Z",
]


def evaluate_expression(spark, expression, data_type, values):
    df = make_df(spark, [{"x": value} for value in values], {"x": data_type})
    return [value for (value,) in collect_rows(df.select(expression))]


def test_parses_valid_iso_8601_timestamps(spark):
    parsed = evaluate_expression(
        spark, parse_timestamp("x"), "string", VALID_TIMESTAMPS
    )
    assert parsed == [parse_utc(text) for text in VALID_TIMESTAMPS.values()]
    assert set(
        evaluate_expression(spark, is_valid_timestamp("x"), "string", VALID_TIMESTAMPS)
    ) == {True}


def test_invalid_timestamps_parse_to_null_without_raising(spark):
    assert set(
        evaluate_expression(spark, parse_timestamp("x"), "string", INVALID_TIMESTAMPS)
    ) == {None}
    assert set(
        evaluate_expression(
            spark, is_valid_timestamp("x"), "string", INVALID_TIMESTAMPS
        )
    ) == {False}


def test_hours_watched_rounds_half_away_from_zero(spark):
    viewer_sums = [1, 2, 6, 10, -2, 0, None, 2**62 + 2]
    hours = evaluate_expression(spark, hours_watched(col("x")), "bigint", viewer_sums)
    assert hours == [0, 1, 2, 3, -1, 0, None, 2**60 + 1]


def test_hours_watched_scales_with_poll_interval(spark):
    assert evaluate_expression(
        spark, hours_watched(col("x"), 10), "bigint", [2, 3, 9]
    ) == [0, 1, 2]


def test_dates_time_buckets_and_labels_use_utc(spark):
    timestamps = [
        parse_utc("2024-03-10 02:44:59.999999"),
        parse_utc("1969-12-31 23:59:59.5"),
    ]
    dates = evaluate_expression(spark, utc_date("x"), "timestamp", timestamps)
    buckets = evaluate_expression(
        spark, floor_timestamp("x", timedelta(minutes=15)), "timestamp", timestamps
    )
    labels = evaluate_expression(
        spark, format_chart_label("x"), "timestamp", timestamps
    )
    assert dates == [timestamp.date() for timestamp in timestamps]
    assert buckets == [parse_utc("2024-03-10 02:30"), parse_utc("1969-12-31 23:45")]
    assert labels == ["Mar 10 02:44", "Dec 31 23:59"]


def test_one_day_shift_is_24_hours_across_dst_transition(spark):
    shifted = evaluate_expression(
        spark,
        shift_timestamp("x", timedelta(days=1)),
        "timestamp",
        [parse_utc("2024-03-09 12:00")],
    )
    assert shifted == [parse_utc("2024-03-10 12:00")]


def test_landing_key_uses_local_time_and_unpadded_directories(spark):
    timestamps = [
        parse_utc("2024-03-05 05:59:59.9"),
        parse_utc("2024-03-10 07:59"),
        parse_utc("2024-03-10 08:00"),
    ]
    assert evaluate_expression(spark, landing_key("x"), "timestamp", timestamps) == [
        "2024/3/4/2024-03-04_23-59-59",
        "2024/3/10/2024-03-10_01-59-00",
        "2024/3/10/2024-03-10_03-00-00",
    ]


def test_tokenize_words_extracts_unicode_alphanumeric_tokens(spark):
    tokens = evaluate_expression(
        spark, tokenize_words("x"), "string", ["Go_GO 2x! Ünï 게임🎮", "!?", None]
    )
    assert tokens == [["go", "go", "2x", "ünï", "게임"], [], None]


def test_normalize_tags_trims_lowercases_and_deduplicates(spark):
    tags = [[" Fun", "fun ", None, " "], None]
    assert evaluate_expression(spark, normalize_tags("x"), "array<string>", tags) == [
        ["fun"],
        None,
    ]


def test_timescale_parsing_is_case_insensitive():
    assert [Period.parse(name) for name in ("Hour", "day", Period.WEEK)] == list(Period)


@pytest.mark.parametrize("timescale", ["Month", "", None])
def test_unknown_timescale_is_rejected(timescale):
    with pytest.raises(ValueError, match="Unknown timescale"):
        Period.parse(timescale)


def test_naive_datetime_is_treated_as_utc():
    noon = datetime(2024, 3, 12, 12)
    assert as_utc(noon) == parse_utc("2024-03-12 12:00")
    assert as_utc(noon.replace(tzinfo=timezone(timedelta(hours=2)))) == parse_utc(
        "2024-03-12 10:00"
    )
