"""Tests for the column functions, using synthetic strings that include deliberately malformed values."""

import random
from datetime import date, datetime
from decimal import Decimal
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tests.support import create_df
from tillhouse.functions import numbers, text, times


@pytest.fixture(params=["true", "false"], ids=["ansi", "not ansi"])
def check(spark, request):
    """Provide a helper asserting that a column function maps each dict key to its expected value."""
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", request.param)

    def assert_outputs(column_fn, expected: dict) -> None:
        df = create_df(session, "raw string", [(raw,) for raw in expected])
        assert dict(df.select("raw", column_fn(F.col("raw"))).collect()) == expected

    return assert_outputs


def random_texts(alphabet: str) -> list[str]:
    rng = random.Random(1)
    return ["".join(rng.choices(alphabet, k=rng.randint(0, 7))) for _ in range(3000)]


def test_null_tokens_are_case_and_whitespace_sensitive(check):
    preserved = [" NA", "na", " ", "NONE", "0"]
    missing = [None, "", "NA", "#N/A N/A", "-nan", "<NA>"]
    check(
        text.null_if_missing,
        {**dict.fromkeys(missing), **{value: value for value in preserved}},
    )


def test_trim_matches_python_strip(check):
    texts = random_texts(text.WHITESPACE + "a~!é\u200b\0à👍" * 4)
    check(text.trim, {value: value.strip() for value in texts})


def test_title_case_capitalises_every_run_of_letters(check):
    def reference_title_case(value: str) -> str:
        runs = ["".join(run) for _, run in groupby(value, str.isalpha)]
        return "".join(
            run[0].upper() + run[1:].lower() if run.isalpha() else run for run in runs
        )

    expected = {
        value: reference_title_case(value)
        for value in random_texts("aZéÇãжЖ  '-2_\u0301\tⅧ")
    }
    check(
        text.title_case, {**expected, "vila d'ém-KA 2a": "Vila D'Ém-Ka 2A", None: None}
    )


def test_category_labels_are_never_null(check):
    check(
        text.category_label,
        {"3d_print_GEAR ": "3D Print Gear", None: "Unknown", "  ": "", "_a": " A"},
    )


def test_to_number_accepts_only_decimal_formats(check):
    def reference_to_number(value: str) -> float | None:
        try:
            return float(value)
        except ValueError:
            return None

    invalid = [
        "inf",
        "NaN",
        "Infinity",
        "1d",
        "1f",
        "0x1p3",
        "12,50",
        "$5",
        "٣",
        "1_0",
        "\x011",
        "1\x01",
    ]
    expected = {
        value: reference_to_number(value) for value in random_texts("0119..+-eE ")
    }
    check(numbers.to_number, {**expected, **dict.fromkeys(invalid)})


def test_to_integer_accepts_only_whole_numbers_in_int32_range(check):
    valid = {
        "007": 7,
        "225.0": 225,
        "\xa01e2 ": 100,
        "-2147483648": -(2**31),
        "2147483647": 2**31 - 1,
    }
    check(
        numbers.to_integer,
        {**valid, **dict.fromkeys(["1.5", "2147483648", "1e999", "A1", " "])},
    )


def test_numeric_checks_are_exact_beyond_double_precision(check):
    check(
        numbers.to_integer,
        {
            "1.00000000000000001": None,
            "1e-400": None,
            "1.00000000000000000": 1,
            "0e-400": 0,
        },
    )
    check(
        lambda price: numbers.is_at_least(price, 0),
        {"-1e-400": False, "-0.00": True, "1e-400": True, "-0e-1": True},
    )


def test_timestamp_parser_accepts_only_configured_format(check):
    unparseable = [
        "9/03/2024 17:05",
        "2024-03-09",
        "30/02/2024 10:00",
        "01/01/0000 10:00",
        "01/01/2024 24:00",
    ]
    expected = {
        " 09/03/2024 17:05\n": datetime(2024, 3, 9, 17, 5),
        "15/10/2017 00:30": datetime(2017, 10, 15, 0, 30),
    }
    check(
        times.make_timestamp_parser("dd/MM/yyyy HH:mm"),
        expected | dict.fromkeys(unparseable),
    )
    for invalid_format in ("MM/yyyy", "dd MMM yyyy", "dd/MM/yyyy dd"):
        with pytest.raises(ValueError, match="must have yyyy"):
            times.make_timestamp_parser(invalid_format)


def test_money_is_rounded_half_to_even_after_scaling(check):
    valid = {
        "0.125": "0.12",
        "1.015": "1.01",
        "0.135": "0.14",
        "-4.5": "-4.50",
        "99999999.99": "99999999.99",
    }
    too_large = ["99999999.999", "1e30", "1e999"]
    check(
        numbers.to_money,
        {**{k: Decimal(v) for k, v in valid.items()}, **dict.fromkeys(too_large)},
    )


def test_to_time_parses_strict_iso_formats_and_truncates_to_seconds(check):
    valid = {
        " 2024-02-29\n": datetime(2024, 2, 29),
        "2024-01-31T23:59:59.9999999": datetime(2024, 1, 31, 23, 59, 59),
        "0001-01-01 00:00:00": datetime(1, 1, 1),
        "9999-12-31 23:59:59": datetime(9999, 12, 31, 23, 59, 59),
    }
    invalid = [
        "2023-02-29",
        "0000-01-01",
        "2024-1-5",
        "2024",
        "2024-01-01 10:00",
        "2024-01-01 24:00:00",
        "2024-01-01 10:00:60",
        "2024-01-01 10:00:00Z",
        "2024-01-01 10:00:00.",
        "2024-01-01.5",
        "now",
    ]
    check(times.to_time, {**valid, **dict.fromkeys(invalid)})


def test_timestamp_in_session_time_zone_dst_gap_is_not_shifted(check):
    dst_gap_timestamp = "2017-10-15 00:30:00"
    day_before = times.timestamp_ntz_literal(date(2017, 10, 14))
    check(
        lambda raw: times.format_timestamp(times.to_time(raw)),
        {dst_gap_timestamp: dst_gap_timestamp},
    )
    check(
        lambda raw: times.seconds_between(day_before, times.to_time(raw)),
        {"2017-10-16": 2 * 86_400},
    )


def test_days_are_rounded_half_away_from_zero(check):
    start = times.timestamp_ntz_literal(datetime(2026, 6, 24, 10))
    expected = {
        "2026-06-26 12:00:00": Decimal("2.08"),
        "2026-06-24 10:07:12": Decimal("0.01"),
        "2026-06-24 10:07:11": Decimal("0.00"),
        "2026-06-24 09:52:48": Decimal("-0.01"),
        None: None,
    }
    check(lambda raw: times.days_between(start, times.to_time(raw)), expected)


def test_calendar_attributes(check):
    def build_calendar_struct(raw):
        return F.struct(*times.calendar_attributes(raw.cast("date")).values())

    expected = {
        "2026-06-24": (20260624, date(2026, 6, 24), 2026, 6, 24, 2, 3, "Wednesday", 0),
        "2023-12-31": (20231231, date(2023, 12, 31), 2023, 12, 31, 4, 7, "Sunday", 1),
        None: (None,) * 9,
    }
    check(build_calendar_struct, expected)


def test_exact_mean_rounds_only_once(check):
    def compute_mean(total):
        return numbers.exact_mean(total.cast("decimal(20,2)"), F.lit(100_000_000))

    expected = {"499999.99": "0.00", "500000.00": "0.01", "-500000.00": "-0.01"}
    check(compute_mean, {total: Decimal(mean) for total, mean in expected.items()})
