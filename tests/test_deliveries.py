"""Tests for parsing raw JSON and CSV response bodies, using Python's parsers as the reference."""

import csv
import io
import json
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from larder.errors import InputError
from larder.functions.csv_text import split_fields, split_records
from larder.plans import deliveries, outside_forecasts
from larder.sources.envelopes import (
    PARSER_LIMIT_EXCEEDED,
    ENVELOPE_KEYS,
    parse_responses,
)
from larder.sources.feeds import Period, unwrap_envelopes
from larder.sources.replies import validate_responses
from larder.storage.store import Store
from tests.support import day, raw_table, rows, write_tables


def split_in_spark(spark, bodies: list[str]) -> list[list[list[str]]]:
    """Split each CSV body into records and fields using Spark."""
    df = spark.createDataFrame(enumerate(bodies), "number int, body string")
    split_df = df.select(
        "number", F.transform(split_records(F.col("body")), split_fields)
    )
    return [records for _, records in rows(split_df)]


def reference_parse_response(response: dict) -> tuple[str | None, list]:
    """Return a response's envelope type and entries using Python's JSON parser."""
    try:
        document = (
            json.loads(response["body"]) if response["http_status"] < 400 else None
        )
    except (TypeError, ValueError):
        return None, []
    if isinstance(document, dict):
        keys = [key for key in ENVELOPE_KEYS if isinstance(document.get(key), list)]
        return (keys[0], document[keys[0]]) if keys else ("object", [document])
    return ("array", document) if isinstance(document, list) else (None, [])


def parse_in_spark(spark, bodies: list[str]) -> list[tuple]:
    """Parse each JSON body with Spark and return its failure reason, envelope type and entries."""
    responses = [
        {"response_id": n, "http_status": 200, "body": body}
        for n, body in enumerate(bodies)
    ]
    parsed_df = parse_responses(
        spark.createDataFrame(raw_table("feed_responses", responses))
    )
    parsed = rows(parsed_df, "response_id", "failure", "envelope", F.to_json("entries"))
    return [
        (failure, envelope, json.loads(text or "null"))
        for _, failure, envelope, text in parsed
    ]


def test_random_csv_files_round_trip(spark):
    rng = random.Random(1)

    def random_field() -> str:
        return "".join(rng.choices('a ,"\n\r\\Ж😀', k=rng.randint(0, 5)))

    files = [
        [[random_field() for _ in range(rng.randint(1, 4))] for _ in range(5)]
        for _ in range(300)
    ]
    bodies = []
    for records in files:
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"])).writerows(records)
        bodies.append(buffer.getvalue())
    assert split_in_spark(spark, bodies) == files


def test_long_quoted_field_is_not_truncated(spark):
    field = 'x"\n' * 300_000
    body = '"{}",end'.format(field.replace('"', '""'))
    assert split_in_spark(spark, [body]) == [[[field, "end"]]]


def test_quote_in_unquoted_field_is_literal(spark):
    assert split_in_spark(spark, ['12" pizza,1\n9" pie,2']) == [
        [['12" pizza', "1"], ['9" pie', "2"]]
    ]


@pytest.mark.parametrize("folder", ["given_dir", "odd_dir", "empty_dir"])
def test_envelope_unwrapping_matches_python_reference(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    expected = {}
    for response in pq.read_table(f"{data_dir}/feed_responses.parquet").to_pylist():
        envelope, entries = reference_parse_response(response)
        for position, entry in enumerate(entries):
            if isinstance(entry, dict):
                metadata = (response["load_id"], response["feed"], envelope)
                expected[response["response_id"], position] = (
                    *metadata,
                    len(entry),
                    entry,
                )
    actual = deliveries.json_envelope_unwrap(spark, data_dir).collect()
    assert len(actual) == len(expected)
    assert {row[:2]: (*row[2:-1], json.loads(row.record)) for row in actual} == expected


def test_body_must_be_exactly_one_json_value(spark):
    # Synthetic malformed bodies.
    invalid = [
        '{"a": 1} x',
        "[1]]",
        "1, 2",
        "[1,]",
        "{'a': 1}",
        "NaN",
        " ",
        '"open',
        '1,"x"',
    ]
    invalid += [
        '[{"a":1}],"end of body"] junk',
        '1,"x":2',
        '1],"x":[2',
        "1}",
        '{"a":"\\q"}',
        "01",
    ]
    valid = ["null", " 12 ", '{"a": 1, "a": 2}', "[\n]"]
    responses_df = spark.createDataFrame(
        [(200, body) for body in invalid + valid], "http_status int, body string"
    )
    failures = dict(
        validate_responses(responses_df).select("body", "failure").collect()
    )
    assert failures == dict.fromkeys(invalid, "invalid JSON") | dict.fromkeys(valid)
    assert [parsed[0] for parsed in parse_in_spark(spark, list(failures))] == [
        *failures.values()
    ]


def test_validation_and_unwrapping_of_random_bodies_match_python_reference(spark):
    rng = random.Random(2)
    values = [
        '[{"a":1},2]',
        "[]",
        "[null]",
        "5",
        "null",
        '""',
        '"[1]"',
        '{"data":[7]}',
        "true",
    ]

    def random_body() -> str:
        keys = rng.sample([*ENVELOPE_KEYS, "x", "Data"], rng.randint(0, 3))
        pairs = ",".join(f'"{key}":{rng.choice(values)}' for key in keys)
        return rng.choice([f"{{{pairs}}}", f" \n{{{pairs}}} ", rng.choice(values)])

    def corrupt(text: str) -> str:
        offset = rng.randint(0, len(text))
        replacement = rng.choice(
            [*'[]{},:" x', "", "],[", "},{", '],"x":[', "]}", ",null"]
        )
        return (
            text[:offset] + replacement + text[offset + rng.choice([0, 1, 99]) :] or "?"
        )

    duplicate_key_bodies = [
        '{"data":[{"a":1}],"data":5}',
        '{"data":5,"data":[1]}',
        '{"data":[1],"data":[2]}',
    ]
    bodies = [
        *duplicate_key_bodies,
        *(random_body() for _ in range(500)),
        *(corrupt(random_body()) for _ in range(2500)),
    ]
    for text, actual in zip(bodies, parse_in_spark(spark, bodies), strict=True):
        try:
            json.loads(text)
        except ValueError:
            assert actual == ("invalid JSON", None, None), text
        else:
            envelope, entries = reference_parse_response(
                {"body": text, "http_status": 200}
            )
            assert actual == (None, envelope or "scalar", entries), text


def test_parses_long_values_and_reports_excessive_nesting(spark):
    large_record = {"note": "x" * 25_000_000}
    nested_json = "[" * 5000 + "]" * 5000
    valid_payloads = [
        [large_record, {"a": 1}],
        {"result": "ok", "data": [large_record, {}]},
        large_record,
    ]
    bodies = [
        *map(json.dumps, valid_payloads),
        f"[0.{'5' * 2000}]",
        nested_json,
        f'{{"data":[{{}},{nested_json}]}}',
    ]
    actual = [
        (failure, entries) for failure, _, entries in parse_in_spark(spark, bodies)
    ]
    entries = [
        [large_record, {"a": 1}],
        [large_record, {}],
        [large_record],
        [pytest.approx(5 / 9)],
    ]
    assert (
        actual
        == [(None, expected) for expected in entries]
        + [(PARSER_LIMIT_EXCEEDED, None)] * 2
    )


def test_response_exceeding_variant_size_limit_yields_all_records(spark):
    note = F.repeat(F.col("id").cast("string"), 50_000)
    record = F.concat(F.lit('{"note":"'), note, F.lit('"},'))
    body = F.concat(F.lit('{"data":['), F.repeat(record, 3000), F.lit("{}]}"))
    constants = {"response_id": 1, "load_id": 1, "feed": "sales", "http_status": 200}
    response_df = spark.range(1, numPartitions=1).select(
        body.alias("body"),
        *(F.lit(value).alias(name) for name, value in constants.items()),
    )
    records_df = unwrap_envelopes(parse_responses(response_df))
    assert records_df.agg(F.count("*"), F.sum(F.length("record"))).first() == (
        3001,
        150_033_002,
    )


def test_invalid_feed_responses_are_reported_with_failure_reason(
    spark, odd_dir, output_dir
):
    deliveries.json_envelope_unwrap(spark, odd_dir, output_dir)
    report_df = Store(spark, output_dir).latest().read("unusable_replies")
    assert rows(report_df, "response_id", "failure") == [
        (0, "HTTP 503"),
        (4, "invalid JSON"),
        (6, "timeout"),
        (7, "invalid JSON"),
        (13, "HTTP 400"),
        (14, "invalid JSON"),
        (15, "empty body"),
    ]


def test_invalid_forecast_responses_produce_no_forecast_points(
    spark, odd_dir, output_dir
):
    points_df = outside_forecasts.external_forecast_scan(spark, odd_dir, output_dir)
    reported_ids = rows(
        Store(spark, output_dir).latest().read("unusable_replies"), "request_id"
    )
    assert reported_ids and len(set(reported_ids)) == len(reported_ids)
    assert set(reported_ids).isdisjoint(rows(points_df, "request_id"))


def test_response_without_forecast_array_is_reported(spark, tmp_path, output_dir):
    bodies = [
        '{"forecast": []}',
        '{"note": "too short"}',
        '{"forecast": {"a": [1]}}',
        "[]",
        "{",
    ]
    responses = [
        {"request_id": n, "http_status": 200, "body": body}
        for n, body in enumerate(bodies)
    ]
    data_dir = write_tables(tmp_path / "input", forecast_responses=responses)
    outside_forecasts.external_forecast_scan(spark, data_dir, output_dir)
    report_df = Store(spark, output_dir).latest().read("unusable_replies")
    expected = [*((n, "no forecast") for n in (1, 2, 3)), (4, "invalid JSON")]
    assert rows(report_df, "request_id", "failure") == expected


def test_period_filters_sales_by_range_and_stock_by_end_date(spark, odd_dir):
    period = Period(day(364), day(365))
    sales_df = deliveries.sales_feed_scan(spark, odd_dir, period)
    stock_df = deliveries.inventory_feed_scan(spark, odd_dir, period)
    assert rows(sales_df, "date", "quantity") == [(day(364), 29.0), (day(365), 30.0)]
    assert rows(stock_df, "date", "quantity") == [(day(365), 1.5)] * 2


@pytest.mark.parametrize("dates", [(None, day(1)), (day(1), None), (day(2), day(1))])
def test_period_rejects_missing_or_reversed_dates(dates):
    with pytest.raises(InputError):
        Period(*dates)
