"""Edge-case tests for the parsing, rounding and formatting functions."""

from datetime import date
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from studylake.functions import dates, labels, parsing, rates
from studylake.settings import (
    RiskWeights,
    Settings,
    load_packaged_profiles,
    parse_profiles,
)


def assert_column_function(
    spark, function, cases: dict, data_type: str = "string"
) -> None:
    input_df = spark.createDataFrame(
        [(value,) for value in cases], f"value {data_type}"
    )
    assert dict(input_df.select("value", function(F.col("value"))).collect()) == cases


def test_parse_date_accepts_only_valid_iso_dates(spark):
    invalid = [
        "2025-02-30",
        "2023-02-29",
        "2025-1-02",
        "2025-01-2 ",
        " 2025-01-02",
        "2025-01-02\n",
        "2025",
        "",
    ]
    invalid += [
        "2025-01-02 approx",
        "2025-01-02T00:00",
        "20250102",
        "0000-01-01",
        "+2025-01-02",
        None,
    ]
    valid = {
        "2024-02-29": date(2024, 2, 29),
        "0001-01-01": date(1, 1, 1),
        "1582-10-10": date(1582, 10, 10),
    }
    assert_column_function(
        spark, parsing.parse_date, {**dict.fromkeys(invalid), **valid}
    )


def test_parse_date_falls_back_to_extra_formats(spark):
    cases = {
        "17/03/2024": date(2024, 3, 17),
        "2024-03-18": date(2024, 3, 18),
        "31/02/2024": None,
    }
    assert_column_function(
        spark, lambda col: parsing.parse_date(col, ["dd/MM/yyyy"]), cases
    )


@pytest.mark.parametrize("known", [(), ("missed",)])
def test_normalize_status_trims_unicode_whitespace_and_lowercases(spark, known):
    cases = {
        "missed": "missed",
        "\t Missed\N{NO-BREAK SPACE}": "missed",
        "\N{EM SPACE}MANQUÉ\n": "manqué",
    }
    assert_column_function(
        spark,
        lambda col: parsing.normalize_status(col, known),
        {**cases, " a b ": "a b", " ": "", None: None},
    )


def test_parse_late_flag_accepts_only_case_insensitive_true(spark):
    false_cases = dict.fromkeys([" true", "1", "yes", None], False)
    assert_column_function(
        spark, parsing.parse_late_flag, {"TRUE": True, "tRue": True, **false_cases}
    )


def test_try_cast_int_parses_and_rounds_decimal_strings(spark):
    valid = {
        "18.0": 18,
        "18.5": 19,
        "-2.5": -3,
        "2e1": 20,
        " 40 ": 40,
        "+7": 7,
        ".5": 1,
        "5.": 5,
        "1E-999999999": 0,
    }
    boundary = {
        "0.49999999999999999999": 0,
        "2147483647.4": 2**31 - 1,
        "-2147483648": -(2**31),
        "2147483647.5": None,
    }
    invalid = dict.fromkeys(
        [
            "tbd",
            "1,200",
            "",
            ".",
            "1e",
            "NaN",
            "Infinity",
            "0x10",
            "1d",
            "1e999999999",
            None,
        ]
    )
    assert_column_function(
        spark, parsing.try_cast_int, {**valid, **boundary, **invalid}
    )


def test_null_tokens_match_exactly(spark):
    tokens = dict.fromkeys(["NA", "", "#N/A N/A"])
    assert_column_function(
        spark,
        parsing.null_if_token,
        {**tokens, " NA": " NA", "na": "na", "NONE": "NONE"},
    )


def test_rounded_percentages_match_exact_arithmetic(spark):
    pairs = [
        (count, total)
        for total in (16, 80, 400, 2000, -2000, 7)
        for count in range(2001)
    ]
    df = spark.createDataFrame(pairs, "part long, whole long")
    half_even_col = rates.round_one_decimal_half_even(rates.percent("part", "whole"))
    for count, total, half_up, half_even in df.select(
        "*", rates.safe_pct("part", "whole"), half_even_col
    ).collect():
        tenths = Fraction(1000 * count, total)
        assert abs(half_up) == int(abs(tenths) + Fraction(1, 2)) / 10
        assert half_even == round(tenths) / 10


def test_safe_pct_returns_null_for_zero_or_null_denominator(spark):
    assert_column_function(
        spark,
        lambda total: rates.safe_pct(lit(5), total),
        {16: 31.3, 0: None, None: None},
        "int",
    )


def test_risk_score_uses_unrounded_rates_and_skips_nulls(spark):
    unrounded = [
        rates.percent(lit(count), lit(total))
        for count, total in [(7, 60), (7, 18), (4, 60)]
    ]
    with_nulls = [lit(None).cast("double"), lit(50.0), lit(None).cast("double")]
    scores_df = spark.range(1).select(
        *(rates.risk_score(cols, RiskWeights()) for cols in (unrounded, with_nulls))
    )
    assert tuple(scores_df.first()) == (18.8, 15.0)


def test_percent_labels_round_from_exact_binary_value(spark):
    rounding_cases = {number / 20: f"{number / 20:.1f}%" for number in range(1, 400)}
    edge_cases = {1250.0: "1250.0%", -0.04: "0.0%", -7.5: "-7.5%", None: "N/A"}
    assert_column_function(
        spark, labels.format_percent, {**rounding_cases, **edge_cases}, "double"
    )
    assert_column_function(
        spark,
        labels.format_count,
        {0: "0", 12345: "12,345", 2**53 + 1: f"{2**53 + 1:,}"},
        "long",
    )


def test_weeks_start_on_monday(spark):
    monday = date(2024, 12, 30)
    assert_column_function(
        spark,
        dates.week_start,
        {monday: monday, date(2025, 1, 5): monday, None: None},
        "date",
    )


def test_default_profile_matches_default_settings():
    assert load_packaged_profiles()["default"] == Settings()


def test_profiles_can_set_weights():
    profiles = parse_profiles(
        '{"mine": {"risk_weights": {"overdue": 1, "screen_failure": 0, "deviation": 0}}}'
    )
    assert profiles == {"mine": Settings(risk_weights=RiskWeights(1, 0, 0))}


@pytest.mark.parametrize(
    "profile",
    [
        '{"early_days": 1}',
        '{"early_visit_days": -1}',
        '{"tie_break": "last"}',
        '{"lab_statuses": "complete"}',
    ],
)
def test_invalid_profiles_are_rejected(profile):
    with pytest.raises(ValueError):
        parse_profiles(f'{{"faulty": {profile}}}')
