"""Tests for date parsing, number parsing and header normalization."""

import datetime

from pyspark.sql import functions as F

from larder.functions.calendar import utc_day, utc_hour
from larder.functions.headers import (
    ALIAS_TO_STANDARD_NAME,
    standard_name,
    standard_names,
)
from larder.functions.parsing import parse_date, parse_number
from tests.support import utc_timestamp


def parse_texts(spark, parser, texts) -> dict:
    """Apply ``parser`` in Spark and return a mapping of each input string to its parsed value."""
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(df.select("text", parser(F.col("text"))).collect())


def test_parse_date_accepts_supported_formats(spark):
    date_strings = [
        "04.11.2024",
        "4.11.2024",
        "2024-11-04",
        "2024-11-4",
        "2024/11/04",
        "  04.11.2024 ",
        "04.11.2024 0:00:00",
        "2024-11-04T23:59:00-11:00",
        "2024-11-04 and\nmore",
    ]
    assert set(parse_texts(spark, parse_date, date_strings).values()) == {
        datetime.date(2024, 11, 4)
    }


def test_parse_date_returns_null_for_invalid_input(spark):
    # Synthetic malformed dates.
    texts = [
        None,
        "",
        "2024",
        "2024-11",
        "2024-11/04",
        "29.02.2023",
        "1.13.2024",
        "04.11.24",
    ]
    texts += [
        "2024.11.04",
        "04/11/2024",
        "4.11.2024\n",
        "\t4.11.2024",
        "2024-11-04t10",
        "0000-1-1",
    ]
    assert set(parse_texts(spark, parse_date, texts).values()) == {None}


def test_parse_date_accepts_additional_formats(spark):
    actual = parse_texts(
        spark, lambda text: parse_date(text, ["M/d/yyyy"]), ["11/4/2024", "4.11.2024"]
    )
    assert set(actual.values()) == {datetime.date(2024, 11, 4)}


def test_parse_number_accepts_only_finite_decimals(spark):
    valid = {"3": 3, " 3.00 ": 3, "-.5": -0.5, "+2.": 2, "1E2": 100, "007": 7}
    invalid = [
        None,
        "",
        ".",
        "n/a",
        "nan",
        "inf",
        "1,5",
        "2d",
        "0x1",
        "1e",
        "1e999",
        "\t1",
        "٣",
    ]
    expected = valid | dict.fromkeys(invalid)
    assert parse_texts(spark, parse_number, expected) == expected


def test_header_normalization_matches_in_python_and_spark(spark):
    expected = {alias.upper(): name for alias, name in ALIAS_TO_STANDARD_NAME.items()}
    expected |= {
        "\t Product ID\xa0": "product_id",
        "Lager ID": "warehouse_id",
        "a  B": "a__b",
    }
    assert {header: standard_name(header) for header in expected} == expected
    assert (
        parse_texts(spark, lambda header: standard_names(F.array(header))[0], expected)
        == expected
    )


def test_header_normalization_is_idempotent():
    assert all(standard_name(name) == name for name in ALIAS_TO_STANDARD_NAME.values())


def test_utc_truncation_ignores_session_time_zone(spark):
    timestamps_df = spark.createDataFrame(
        [(utc_timestamp("2024-03-01T00:45"),)], "at timestamp"
    )
    [actual] = (
        timestamps_df.select(utc_day(F.col("at")), utc_hour(F.col("at")))
        .toArrow()
        .to_pylist()
    )
    assert list(actual.values()) == [
        datetime.date(2024, 3, 1),
        utc_timestamp("2024-03-01T00:00"),
    ]
