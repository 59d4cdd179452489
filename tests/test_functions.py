"""Tests for timestamp, name, CSV and JSON column expressions. All malformed input is synthetic."""

import csv
import json
import unicodedata
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from lakeloom.functions import times
from lakeloom.functions.csv_text import (
    split_csv_fields,
    parse_csv_header,
    split_csv_lines,
    unquote,
)
from lakeloom.functions.json_text import json_field_types, parse_json_records
from lakeloom.functions.text import (
    name_without_formatting,
    name_without_order,
    plain_word,
    repaired_id,
)
from lakeloom.schemas import STRING, WEATHER_RECORD_SCHEMA, make_schema
from tests.odd_tables import RESPONSE_BODIES
from tests.support import utc_timestamp, records, table


@pytest.fixture
def evaluate(spark):
    """Return a helper that applies a column expression to strings and maps each input to its result."""

    def apply(expression, inputs):
        df = table(spark, "text string", *[(text,) for text in inputs])
        return {
            row["text"]: row["value"]
            for row in records(df.withColumn("value", expression(F.col("text"))))
        }

    return apply


def test_parse_time_accepts_supported_formats(evaluate):
    expected = {
        "2024-02-29": utc_timestamp("2024-02-29"),
        "  2024-01-05 10:00:00 ": utc_timestamp("2024-01-05 10:00"),
        "2024-01-05T10:00:00.000001Z": utc_timestamp("2024-01-05 10:00:00.000001"),
        "2024-01-02T23:30:00-05:00": utc_timestamp("2024-01-03 04:30"),
        "2024-01-05 10:00:00.5+05:45": utc_timestamp("2024-01-05 04:15:00.5"),
        # This time falls in the session time zone's DST gap.
        "2024-03-10 02:30:00": utc_timestamp("2024-03-10 02:30"),
        "1969-12-31 23:59:59": utc_timestamp("1969-12-31 23:59:59"),
    }
    assert evaluate(times.parse_time, expected) == expected


def test_parse_time_returns_null_for_invalid_input(evaluate):
    inputs = [
        None,
        "",
        "now",
        "epoch",
        "12:30",
        "T12:30:00",
        "05-01-2024",
        "2023-02-29",
        "2024-13-01",
        "0000-01-01",
    ]
    inputs += [
        "2024-01-05 24:00:00",
        "2024-01-05 10:00:60",
        "2024-01-05 10:00:00+25:00",
        "2024-01-05\n",
        "٢٠٢٤-٠١-٠٥",
    ]
    assert evaluate(times.parse_time, inputs) == dict.fromkeys(inputs)


def test_date_truncation_uses_utc_before_and_after_epoch(evaluate):
    def truncate_to_periods(text):
        timestamp = times.parse_time(text)
        return F.array(
            times.utc_day(timestamp),
            times.utc_week(timestamp),
            times.utc_month(timestamp),
        )

    assert evaluate(
        truncate_to_periods, ["2024-04-01 00:00:00", "1969-12-31 23:59:59.999999"]
    ) == {
        "2024-04-01 00:00:00": [date(2024, 4, 1)] * 3,
        "1969-12-31 23:59:59.999999": [
            date(1969, 12, 31),
            date(1969, 12, 29),
            date(1969, 12, 1),
        ],
    }


def test_hour_truncation_and_shifts_ignore_session_time_zone(evaluate):
    def shift_and_truncate(text):
        return times.utc_hour(
            times.shift_timestamp(times.parse_time(text), timedelta(days=1))
        )

    assert evaluate(shift_and_truncate, ["2024-03-09 12:45:00"]) == {
        "2024-03-09 12:45:00": utc_timestamp("2024-03-10 12:00")
    }


def test_name_normalization_follows_unicode_rules(evaluate):
    names = [
        "  ana   ruiz ",
        "Jose\u0301",
        "Straße",
        "istanbul",
        "σοφός",
        "tab\there",
        "no\u00a0break",
        "",
    ]
    expected = {
        n: " ".join(filter(None, unicodedata.normalize("NFC", n).upper().split(" ")))
        for n in names
    }
    assert evaluate(name_without_formatting, [None, *names]) == {None: None, **expected}


def test_name_normalization_ignores_word_order(evaluate):
    assert set(
        evaluate(name_without_order, ["Ruiz, Ana", "ana  ruiz", ",RUIZ,,ANA"]).values()
    ) == {"ANA RUIZ"}


def test_id_normalization_is_correct_and_idempotent(evaluate):
    expected = {" 007.0 ": "7", "000": "0", "10": "10", "0" + "9" * 40: "9" * 40}
    expected |= dict.fromkeys(
        [None, "", ".0", "7.00", "7.0.0", "-7", "7\n", "7 7", "N/A", "٧"]
    )
    assert evaluate(repaired_id, expected) == expected
    assert evaluate(lambda text: repaired_id(repaired_id(text)), expected) == expected


def test_only_ascii_letters_are_lowercased(evaluate):
    assert evaluate(plain_word, [" ÉCLAIRS "]) == {" ÉCLAIRS ": "Éclairs"}


def test_csv_field_parsing_matches_standard_library(evaluate):
    lines = [
        "a",
        ",",
        "a,, b ,",
        '"x,y","","""",z',
        '"say ""a,b""",end',
        '"' + 'long, "" ' * 20_000 + '",1',
    ]
    expected = {
        line: [field or None for field in next(csv.reader([line]))]
        for line in lines[:-1]
    }
    expected[lines[-1]] = ['long, " ' * 20_000, "1"]
    assert (
        evaluate(lambda line: F.transform(split_csv_fields(line), unquote), lines)
        == expected
    )


def test_csv_header_is_first_non_empty_line(evaluate):
    expected = {'\ufeff\r\n"a",,b\r\n1,2,3': ["a", "", "b"], "\n\n": None}
    assert (
        evaluate(lambda content: parse_csv_header(split_csv_lines(content)), expected)
        == expected
    )


def test_json_body_must_be_a_valid_array_of_objects(evaluate):
    def count_expected_records(body):
        try:
            value = json.loads(body or "")
        except ValueError:
            return None
        return (
            len(value)
            if isinstance(value, list) and all(isinstance(item, dict) for item in value)
            else None
        )

    # Mutate a synthetic response at every position by deleting a character or inserting a JSON syntax character.
    valid_body = '[{"flight_id": "F\\"\\u00e9", "readings": {"wind_knots": -1.5e1}, "alerts": ["A"], "x": [{}]}, {}]'
    mutated_bodies = [
        valid_body[:i] + valid_body[i + 1 :] for i in range(len(valid_body))
    ]
    mutated_bodies += [
        valid_body[:i] + char + valid_body[i:]
        for i in range(len(valid_body) + 1)
        for char in '[]{}",:\\0\n'
    ]
    bodies = [
        *RESPONSE_BODIES,
        *mutated_bodies,
        "[{}],[{}]",
        "[{}],[{}]]",
        "[{},]",
        '""',
        '[{"other": [1, }]',
    ]
    record_counts = evaluate(
        lambda body: F.array_size(parse_json_records(body, WEATHER_RECORD_SCHEMA)),
        bodies,
    )
    assert record_counts == {body: count_expected_records(body) for body in bodies}


def test_whole_number_in_string_field_parses_as_integer_string(evaluate):
    body = '[{"id": 7}, {}, {"id": 7.0}, {"id": 7e2}, {"id": "7.0"}, {"id": 12345678901234567890}, {"id": null}]'
    ids = evaluate(
        lambda text: parse_json_records(text, make_schema(id=STRING))["id"], [body]
    )
    assert ids[body] == ["7", None, "7", "700", "7.0", "12345678901234567890", None]


def test_type_mismatch_nulls_only_the_affected_field(evaluate):
    body = '[{"forecast": [], "alerts": 3, "flight_id": "FL1", "readings": {"wind_knots": 4}}]'
    (record,) = evaluate(
        lambda text: parse_json_records(text, WEATHER_RECORD_SCHEMA), [body]
    )[body]
    assert (record["flight_id"], record["forecast"], record["alerts"]) == (
        "FL1",
        None,
        None,
    )
    assert record["readings"] == {"wind_knots": 4.0, "visibility_m": None}


def test_infers_json_types_using_last_value_for_duplicate_keys(evaluate):
    body = '[{"a": "7", "b": 7, "c": "true", "d": false, "e": "{}", "f": {"x": 1}, "g": [], "h": 1, "\\u0068": null}]'
    fields = evaluate(json_field_types, [body])[body]
    expected_types = [
        "string",
        "number",
        "string",
        "boolean",
        "string",
        "object",
        "array",
        "null",
    ]
    assert sorted(
        (field["field_name"], field["json_type"]) for field in fields
    ) == list(zip("abcdefgh", expected_types))
