"""Tests for column expressions."""

import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, explode, lit

from cohortstats.functions import dates, draws, parsing, tails
from cohortstats.functions.bands import (
    CORRELATION_STRENGTH,
    Bands,
    direction,
    grade_label,
)
from cohortstats.functions.columns import nested_literal
from cohortstats.heart import HEART
from cohortstats.session import settings
from tests.support import values


def evaluate(spark, func, inputs, data_type):
    df = spark.range(1).select(
        explode(nested_literal(list(inputs), f"array<{data_type}>")).alias("input")
    )
    return values(df.select(func(col("input")).alias("output")), "output")


def assert_outputs(spark, func, expected: dict, data_type: str) -> None:
    assert dict(zip(expected, evaluate(spark, func, expected, data_type))) == expected


def test_parse_number_accepts_only_ascii_decimals(spark):
    valid = {"212": 212, "007": 7, "+2.": 2, "-.5": -0.5, "1E3": 1000, " \t1\x0b\n": 1}
    valid |= {"1234567890123": 1234567890123, None: None}
    invalid = [
        "",
        " ",
        ".",
        "1e",
        "1,5",
        "1 2",
        "NaN",
        "Infinity",
        "1e999",
        "9" * 400,
        "1d",
        "0x1p3",
        "\x011",
        "٢",
    ]
    assert_outputs(
        spark, parsing.parse_number, valid | dict.fromkeys(invalid), "string"
    )


def test_parse_whole_number_preserves_64_bit_precision(spark):
    valid = {str(2**63 - 1): 2**63 - 1, " -7 ": -7, "+7": 7}
    assert_outputs(
        spark,
        parsing.parse_whole_number,
        valid | dict.fromkeys([str(2**63), "7.5", "\t7", "", None]),
        "string",
    )


def test_parse_flag_accepts_only_case_insensitive_true_or_false(spark):
    flags = {"TRUE": True, "tRuE": True, "FALSE": False, "False": False}
    assert_outputs(
        spark,
        parsing.parse_flag,
        flags | dict.fromkeys([" TRUE", "yes", "1", "t", "", None]),
        "string",
    )
    assert_outputs(
        spark, parsing.parse_flag, {True: True, False: False, None: None}, "boolean"
    )


def test_labels_at_boundary_values(spark):
    risk = HEART.risk
    assert_outputs(
        spark,
        risk.age_bands.label,
        {39.9: "Under 40", 40: "40-49", 69.9: "60-69", 70: "70+", None: "70+"},
        "double",
    )
    assert_outputs(
        spark,
        risk.levels.label,
        {2: "Low", 3: "Medium", 4: "Medium", 5: "High", None: None},
        "int",
    )
    assert_outputs(
        spark,
        CORRELATION_STRENGTH.label,
        {0.1: "Weak", 0.3: "Moderate", 0.5: "Strong", None: "Very Weak"},
        "double",
    )
    assert_outputs(
        spark, direction, {0.01: "Positive", 0: "Negative", None: "Negative"}, "double"
    )
    severities = {0: "None", 1: "Mild", 2: "Moderate"} | dict.fromkeys(
        [3, 1.5, -1, None], "Severe"
    )
    assert_outputs(
        spark, lambda grade: grade_label(grade, risk.severities), severities, "double"
    )


@pytest.mark.parametrize(
    "edges, labels", [((1, 2), ("a", "b")), ((2, 1), ("a", "b", "c"))]
)
def test_invalid_bands_raise_value_error(edges, labels):
    with pytest.raises(ValueError):
        Bands(edges, labels)


@pytest.mark.parametrize(
    "tail, closed_form",
    [
        (
            lambda x: tails.two_sided_t_p_value(x, lit(1)),
            lambda x: 1 - 2 * math.atan(x) / math.pi,
        ),
        (
            lambda x: tails.two_sided_t_p_value(-x, lit(2)),
            lambda x: 1 - x / math.sqrt(2 + x * x),
        ),
        (
            lambda x: tails.two_sided_t_p_value(x, lit(9e7)),
            lambda x: math.erfc(x / math.sqrt(2)),
        ),
        (
            lambda x: tails.two_sided_t_p_value(x, lit(10**13)),
            lambda x: math.erfc(x / math.sqrt(2)),
        ),
        (tails.two_sided_normal_tail, lambda x: math.erfc(x / math.sqrt(2))),
        (
            lambda x: tails.chi_square_p_value(x, lit(4)),
            lambda x: math.exp(-x / 2) * (1 + x / 2),
        ),
        (
            lambda x: tails.f_p_value(x, lit(2), lit(7)),
            lambda x: (1 + 2 * x / 7) ** -3.5,
        ),
    ],
)
def test_tail_probabilities_match_closed_forms_for_small_and_large_dof(
    spark, tail, closed_form
):
    points = [0, 1e-5, 0.5, 1, 1.96, 3, 40, 1e9]
    *actual, null_result = evaluate(spark, tail, [*points, None], "double")
    assert (
        actual == pytest.approx([closed_form(x) for x in points], abs=1e-7)
        and null_result is None
    )


def test_periods_use_utc_regardless_of_session_time_zone(spark):
    week_starts = {
        "2024-01-07T23:59:59Z": date(2024, 1, 1),
        "2024-01-08T00:00:00Z": date(2024, 1, 8),
    }
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        assert_outputs(
            spark,
            lambda ts: dates.utc_period_start(ts, "week"),
            week_starts,
            "timestamp",
        )
        assert_outputs(
            spark,
            dates.utc_date,
            {"1969-12-31T23:59:59.5Z": date(1969, 12, 31)},
            "timestamp",
        )


def test_hash_based_draws_follow_expected_distributions(spark):
    sample = (
        spark.range(50_000)
        .select(draws.uniform_draw(col("id")), draws.normal_draw(col("id")))
        .toPandas()
    )
    uniform, normal = sample.to_numpy().T
    assert np.allclose(
        np.quantile(uniform, [0, 0.25, 0.5, 1]), [0, 0.25, 0.5, 1], atol=0.01
    )
    assert np.allclose(
        np.quantile(normal, [0.025, 0.5, 0.8413]), [-1.96, 0, 1], atol=0.04
    )
