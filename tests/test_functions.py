"""Edge-case tests for column expressions."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillhouse import schemas
from tillhouse.functions import documents, times
from tillhouse.functions.numbers import numeric_id
from tillhouse.functions.text import normal_phrase, script_runs

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def check(spark):
    """Return a helper that asserts an expression maps each dict key to its expected value."""

    def assert_maps(expression, expected, input_type="string"):
        df = spark.createDataFrame(
            [(value,) for value in expected], f"given {input_type}"
        )
        assert (
            dict(df.select("given", expression(F.col("given"))).collect()) == expected
        )

    return assert_maps


def test_array_elements_are_parsed_once_for_all_fields(spark, capsys):
    raw_df = spark.createDataFrame(
        [('{"displays":[{"item":7,"order":"2"}]}',)], "record string"
    )
    parsed_df = documents.with_json_fields(raw_df, "record", schemas.PAGE_EVENT)
    parsed_df.explain()
    assert capsys.readouterr().out.count("from_json(") == 2
    assert parsed_df.first().displays == [(None, "7", None, 2, None)]


def test_epoch_ms_parses_only_valid_timestamps_in_exact_format(check):
    invalid_timestamps = [
        *(
            "",
            "2023-02-29 00:00:00",
            "2024-02-29 24:00:00",
            "2024-02-29 23:59:60",
            None,
        ),
        *(
            "2024-2-29 00:00:00",
            "2024-02-29T00:00:00",
            "2024-02-29 00:00:00\n",
            "2024-02-29",
        ),
        *("0000-01-01 00:00:00", "２０２４-02-29 00:00:00"),
    ]
    check(
        times.epoch_ms,
        {"2024-03-10 02:30:00": 1710037800000, **dict.fromkeys(invalid_timestamps)},
    )


def test_windows_and_days_are_utc_and_never_overflow(check):
    window_starts = {
        4_999: "1970-01-01 00:00:00",
        5_000: "1970-01-01 00:00:05",
        -1: "1969-12-31 23:59:55",
        1710037800000: "2024-03-10 02:30:00",
        2**63 - 1: None,
        -(2**63): None,
    }
    check(
        lambda ms: times.format_timestamp(times.floor_to_window(ms, 5_000)),
        window_starts,
        "long",
    )
    check(
        times.day_of,
        {-1: date(1969, 12, 31), 86_399_999: date(1970, 1, 1), 2**62: None},
        "long",
    )


def test_age_uses_365_day_years_and_truncates_toward_zero(check):
    ages = {
        "2000-01-01": 21,
        "2021-06-01": 0,
        "2022-06-01": -1,
        "2001-02-30": None,
        "": None,
    }
    check(lambda birthday: times.age_in_years(birthday, F.lit("2020-12-27")), ages)


def test_numeric_ids_are_up_to_eighteen_ascii_digits(check):
    invalid_ids = ["", "-1", " 1", "1\n", "1.0", "１", "1" * 19]
    check(numeric_id, {"007": 7, "9" * 18: 10**18 - 1, **dict.fromkeys(invalid_ids)})


def test_words_split_at_script_changes_and_separators(check):
    check(
        script_runs,
        {
            "Red red-2.5L": ["red", "red", "2", "5l"],
            "a中𠀀b😀Ａ": ["a", "中𠀀", "b", "ａ"],
        },
    )
    check(normal_phrase, {" A中b,\tc ": "a中b c", "…": ""})


def test_json_parsing_accepts_only_a_single_object(spark):
    # Synthetic malformed messages.
    malformed = [
        None,
        "",
        "1",
        "[{}]",
        "null",
        "{} x",
        "{},{}",
        "{}]",
        "{'a':1}",
        '{"a":NaN}',
        '{"a"',
    ]
    raw_df = spark.createDataFrame(
        [(text,) for text in [" {} ", *malformed]], "message string"
    )
    parsed_df = documents.with_parsed_json(raw_df).select(
        "message", F.col("doc").isNotNull()
    )
    assert dict(parsed_df.collect()) == {
        " {} ": True,
        **dict.fromkeys(malformed, False),
    }


def test_json_values_are_coerced_to_target_type_or_null(check):
    def as_type(data_type):
        return lambda text: documents.get_typed_value(
            F.parse_json(text), "$", data_type
        )

    invalid_numbers = dict.fromkeys(
        ['"x"', '""', "true", "null", "[1]", "{}", "1" * 20]
    )
    integer_cases = {"7": 7, '"7"': 7, '"-7"': -7, "7.5": None, '" 7"': None}
    check(as_type(schemas.LONG), integer_cases | invalid_numbers)
    large_amount = "12345678901234567.89"
    check(
        as_type(schemas.MONEY),
        {
            large_amount: Decimal(large_amount),
            '"1.5"': Decimal("1.50"),
            **invalid_numbers,
        },
    )
    check(
        as_type(schemas.TEXT),
        {"7": "7", '""': "", '"\\u00e9"': "é", '"{}"': "{}", "{}": None},
    )


def test_json_numbers_are_formatted_in_plain_decimal_notation(check):
    expected = {
        "10.50": "10.5",
        "100.0": "100",
        "1e3": "1000",
        "25e-9": "0.000000025",
        '"1e3"': "1e3",
    }
    check(
        lambda text: documents.to_plain_text(F.parse_json(text)),
        {**expected, "[1, true]": "[1,true]"},
    )


def test_type_mismatch_does_not_affect_other_fields(spark):
    text = '{"displays":[7,{"order":"2"},[1]],"page":{"during_time":{"a":1}},"ts":"5","_seq":9}'
    raw_df = spark.createDataFrame([(text,)], "record string")
    parsed_df = documents.with_json_fields(raw_df, "record", schemas.PAGE_EVENT)
    row = parsed_df.select(
        "seq", "ts", "page.during_time", "displays.display_order"
    ).first()
    assert tuple(row) == (9, 5, None, [None, 2, None])
