"""Tests for column expressions on hand-picked inputs. The malformed inputs are synthetic."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from milepost.functions import clock, csv_text, geo, numbers, parsing
from milepost.sources.tables import create_local_df


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(spark, set_conf, request):
    set_conf("spark.sql.ansi.enabled", request.param)

    def assert_evaluates_to(
        expression, expected: dict, data_type: str = "string"
    ) -> None:
        input_df = create_local_df(spark, zip(expected), f"value {data_type}")
        assert [
            row[0] for row in input_df.select(expression(col("value"))).collect()
        ] == list(expected.values())

    return assert_evaluates_to


def test_timestamp_parsing_truncates_fractional_seconds_and_ignores_session_timezone(
    check,
):
    new_york_dst_gap_time = datetime(2023, 3, 12, 2, 30)
    valid_inputs = ["2023-03-12 02:30:00", " 2023-03-12 02:30:00.999999999  "]
    invalid_inputs = [
        None,
        "",
        "2023",
        "2023-02-30 08:15:00",
        "2023-03-12 02:30:00 UTC",
        "2023-03-12 02:30:00\n",
    ]
    check(
        parsing.parse_time,
        dict.fromkeys(valid_inputs, new_york_dst_gap_time)
        | dict.fromkeys(invalid_inputs),
    )
    check(
        parsing.parse_date,
        {"2024-02-29 23:59:59": date(2024, 2, 29), "2024-02-29 25:00:00": None},
    )


def test_parse_number_accepts_only_plain_decimals(check):
    invalid_inputs = [None, "", "61F", "1d", "80%", "38,5", "0x10", "Infinity"]
    check(
        parsing.parse_number,
        {" -4.50 ": -4.5, "+.5": 0.5, "7.": 7.0} | dict.fromkeys(invalid_inputs),
    )


def test_parse_integer_truncates_toward_zero_within_int32_range(check):
    truncated = {
        "2.7": 2,
        "-2.7": -2,
        "-.5": 0,
        " 3 ": 3,
        "2.99999999999999999999": 2,
        "-2147483648.9": -(2**31),
    }
    check(
        parsing.parse_integer,
        truncated | dict.fromkeys(["2147483648", "high", "", "-", None]),
    )


def test_timestamps_round_trip_through_seconds(check):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59),
        datetime(2023, 11, 5, 1, 30),
        datetime(9999, 12, 31),
    ]
    check(
        lambda ts: clock.from_seconds(clock.to_seconds(ts)),
        dict(zip(timestamps, timestamps)),
        "timestamp_ntz",
    )


def test_is_weekend_is_false_for_null_date(check):
    days = {
        date(2024, 1, 5): False,
        date(2024, 1, 6): True,
        date(2024, 1, 7): True,
        date(2024, 1, 8): False,
    }
    check(clock.is_weekend, days | {None: False}, "date")


def test_bin_start_rounds_down(check):
    bin_starts = {
        -3.0: -10.0,
        -10.0: -10.0,
        9.99: 0.0,
        -1e-20: -10.0,
        2.0**70 * 10: 2.0**70 * 10,
    }
    null_cases = dict.fromkeys([float("nan"), float("-inf"), None])
    check(lambda value: numbers.bin_start(value, 10), bin_starts | null_cases, "double")


def test_point_on_cell_boundary_belongs_to_upper_cell(check):
    check(
        lambda text: geo.cell_index(geo.parse_degrees(text)),
        {"0.58": 29, "0.5799999999999999999": 28, "-0.001": -1},
    )


def test_header_name_cleaning_is_idempotent(check):
    cleaned = {
        "Humidity(%)": "Humidity_pct_",
        "{Crew;No.}": "CrewNo_",
        "[Città]: x": "Città_x",
        "": "",
    }
    check(csv_text.clean_name, cleaned | {name: name for name in cleaned.values()})


def test_headers_split_at_commas_outside_quotes(check):
    check(
        csv_text.header_fields,
        {"": [], 'a,"b,""c""", d,': ["a", 'b,"c"', " d", ""], 'a,"b,c': ["a", '"b,c']},
    )


def test_counts_fields_in_long_lines_and_detects_unclosed_quotes(check):
    check(csv_text.field_count, {'"a,""b""",' * 50_000: 50_001, 'a,"open,quote': 2})
    check(csv_text.has_open_quote, {'a,"open': True, 'a,"say ""hi"""': False})


def test_classifies_file_names_as_dated_bad_name_or_ignored(check):
    bad_names = dict.fromkeys(
        ["31-11-2023.csv", "2024-01-09.csv", "31-12-2023_copy.csv"], "bad_name"
    )
    ignored_names = dict.fromkeys(
        ["notes.csv", "08-01-2024.CSV", "07-01-2024.csv.tmp"], "ignored"
    )
    check(
        csv_text.file_name_status,
        {"29-02-2024.csv": "dated"} | bad_names | ignored_names,
    )
