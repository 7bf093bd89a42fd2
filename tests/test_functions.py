"""Tests for column functions. The malformed inputs are synthetic."""

from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, repeat

from fieldwright.functions import payloads, text, times
from tests.support.fixtures import configured
from tests.support.world import create_df


@pytest.fixture
def check(spark):
    def assert_outputs(function, expected, sql_type="string"):
        df = create_df(spark, f"x {sql_type}", [(value,) for value in expected])
        assert dict(df.select("x", function("x")).collect()) == expected

    return assert_outputs


def answers(column):
    return payloads.parse_payload(column)["answers"]


def test_payload_must_be_single_valid_json_object(check):
    valid = ["{}", ' {"GUID":"a"}\n', '{"Values":"text"}', '{"closed":false}']
    invalid = [
        None,
        "",
        "null",
        "[]",
        '[{"GUID":"a"}]',
        '{"GUID":"a"',
        '{"GUID":"a"} x',
        "{}{}",
    ]
    invalid += ["{}}", "{'GUID':'a'}", '{"GUID":NaN}', '{"GUID":"a",}', "<html></html>"]
    invalid += ['{},"x":1', '{},"closed":true}<html>', "{},{}", '{},{"_seal":""}]']
    invalid += ['""', "7", '"{}"']
    invalid += [
        "{1:2}",
        '{"a":01}',
        '{"a":1.}',
        '{"a":-}',
        '{"a":1 2}',
        '{"a":+1}',
        '{"a":"\x00"}',
    ]
    check(
        lambda x: payloads.parse_payload(x).isNotNull(),
        dict.fromkeys(valid, True) | dict.fromkeys(invalid, False),
    )


def test_get_slot_text(check):
    check(
        lambda x: payloads.get_slot_text(answers(x), 1),
        {
            '{"Values":[7,{"Value":"\\u00f1"}]}': "ñ",
            '{"Values":[{},{"Value":12}]}': "12",
            '{"Values":[{},{"Value":[ {"Value": "\\ud83d\\udd27\\/"} ]}]}': '[{"Value":"🔧/"}]',
            '{"Values":[{},{"Value":null}]}': None,
            '{"Values":[{},{"value":"wrong case"}]}': None,
            '{"Values":[{}]}': None,
        },
    )


def test_answer_over_twenty_million_characters_is_not_truncated(spark):
    length = 21_000_000
    value_template = '[{"Value":[{"Value":"%s"}]}]'
    payload_template = '{"Values":[7,{"Value":' + value_template + "}]}"
    payload = format_string(payload_template, repeat(col("id").cast("string"), length))
    parsed_df = spark.range(1).select(answers(payload).alias("answers"))
    name = payloads.product_lines(payloads.get_slot_value("answers", 1))[0][
        "product_name"
    ]
    (row,) = parsed_df.select(
        F.length(name), F.length(payloads.get_slot_text("answers", 1))
    ).collect()
    assert tuple(row) == (length, length + len(value_template % ""))


def test_strings_and_objects_are_not_parsed_as_arrays(check):
    non_arrays = [
        '{"Values":"[]"}',
        '{"Values":" []"}',
        '{"Values":"\\u005b]"}',
        '{"Values":{}}',
    ]
    check(
        lambda x: answers(x).isNotNull(),
        {'{"Values":[]}': True} | dict.fromkeys(non_arrays, False),
    )


def test_numbers_and_arrays_preserve_original_literals(check):
    unchanged = [
        "2.50",
        "2.0",
        "120.10",
        "1e3",
        "-0",
        "9" * 40,
        "true",
        '{"a":1.0}',
        "[]",
    ]
    unchanged += [
        '[{"z":1.50,"a":"1.50","z":null}]',
        r'["[","\u0000","\"\u00001","\\uD83D\n"]',
    ]
    strings = {
        '"[1.0, 2]"': "[1.0, 2]",
        '"{"': "{",
        r'"\u00001"': "\x001",
        r'"\" 1.0,"': '" 1.0,',
    }
    expected = (
        {value: value for value in unchanged}
        | strings
        | {"[ 1.0 ,\n 2E+1 ]": "[1.0,2E+1]"}
    )
    check(
        lambda x: payloads.get_slot_text(answers(x), 0),
        {
            f'{{"Values":[{{"Value":{value}}}]}}': output
            for value, output in expected.items()
        },
    )


def test_long_answer_with_many_escapes_is_not_truncated(check):
    payload = (
        '{"Values":[{"Value":"' + "a\\n" * 200_000 + '"}],"n":[' + "1," * 50_000 + "1]}"
    )
    check(lambda x: payloads.get_slot_text(answers(x), 0), {payload: "a\n" * 200_000})


def test_list_entries_requires_valid_json_array(check):
    check(
        lambda x: payloads.list_entries(x)["GUID"],
        {
            '[{"GUID":"a"},3,{}]': ["a", None, None],
            "[]": [],
            '{"GUID":"a"}': None,
            "[{}": None,
        },
    )
    check(
        lambda x: payloads.list_entries(x)["Consecutive"],
        {
            '[{"Consecutive":7.0},"{}",[]]': ["7.0", None, None],
            "[],[]": None,
            '"[]"': None,
        },
    )


def test_flag_emergency_requires_exact_match(check):
    check(
        payloads.flag_emergency,
        {"Emergencia": 1, "emergencia": 0, "Emergencia ": 0, None: 0},
    )


def test_cast_number_accepts_only_plain_decimals(check):
    valid = {"2": 2, " -1 ": -1, "+0.75": Decimal("0.75")}
    valid |= {"0" * 50 + "7": 7, "9" * 14: 10**14 - 1}
    invalid = [
        "1,5",
        "1/2",
        "NaN",
        "",
        "1e3",
        "1.",
        ".5",
        "0.00001",
        "\t1",
        "1\n",
        "٣",
        "9" * 15,
    ]
    check(text.cast_number, valid | dict.fromkeys(invalid))


def test_name_normalization(check):
    check(text.collated_name, {" Añ  B  ": " añ  b"})
    check(text.folded_name, {" Añ  B\t ": "añ  b\t"})
    check(text.clean_name, {" Añ   B ": "añ b", "  ": None, None: None})


def test_format_line_does_not_skip_nulls(check):
    check(
        lambda x: text.format_line([x, x], " - "),
        {1: "1 - 1", None: "null - null"},
        "int",
    )


def test_creation_timestamp_parsing(check):
    expected = datetime(2019, 9, 5, 12, 30, 7)
    valid = ["2019-09-05T12:30:07", "2019-09-05T12:30:07.999-06:00"]
    invalid = [
        "2019",
        "",
        "2019-09-05 12:30:07",
        "2019-09-31T12:30:07",
        "2019-09-05T24:00:00",
        None,
    ]
    check(
        times.parse_created_on, dict.fromkeys(valid, expected) | dict.fromkeys(invalid)
    )
    check(times.time_suffix, {"2019-09-05T14:59:07": "9:07", "ab": "ab"})


def test_floor_and_ceil_to_period(check):
    period = timedelta(seconds=30)
    boundary = datetime(1969, 12, 31, 23, 59, 30)
    just_after = boundary + timedelta(microseconds=1)
    check(
        lambda x: times.floor_to_period(x, period),
        {boundary: boundary, just_after: boundary},
        "timestamp_ntz",
    )
    rounded_up = {boundary: boundary, just_after: boundary + period}
    check(lambda x: times.ceil_to_period(x, period), rounded_up, "timestamp_ntz")


def test_timestamps_in_dst_gap_are_not_shifted(spark, check):
    gap_time = datetime(2019, 4, 7, 2, 30, 0, 5)
    midnight = times.timestamp_ntz_lit(datetime(2019, 4, 7))
    with configured(spark, {"spark.sql.session.timeZone": "America/Mexico_City"}):
        for function, expected in [
            (times.format_timestamp, "2019-04-07 02:30:00"),
            (times.format_clock, "02:30:00"),
            (times.week_of, date(2019, 4, 1)),
            (lambda x: times.whole_units_between(midnight, x, times.SECOND), 9000),
        ]:
            check(function, {gap_time: expected}, "timestamp_ntz")


def test_timezone_aware_datetime_is_rejected():
    with pytest.raises(ValueError, match="without a zone"):
        times.timestamp_ntz_lit(datetime(2019, 1, 1, tzinfo=timezone.utc))
