"""Tests for the grading rules and the date and text helpers."""

from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pytest
from pyspark.sql import functions as F

from gradeledger.functions.clock import utc_date, utc_week_start
from gradeledger.functions.grading import (
    DEANS_LIST,
    NO_HONORS,
    PRESIDENTS_LIST,
    academic_level,
    gapless_honors,
    published_honors,
    weighted_average,
)
from gradeledger.functions.text import message_signature
from tests.building import make_df, values


def round_decimal_half_up(value: Decimal, places: int) -> Decimal:
    return value.quantize(Decimal(10) ** -places, ROUND_HALF_UP)


def test_honors_at_band_boundaries(spark):
    expected = [
        (0.999, NO_HONORS, PRESIDENTS_LIST),
        (1.0, PRESIDENTS_LIST, PRESIDENTS_LIST),
        (1.25, PRESIDENTS_LIST, PRESIDENTS_LIST),
        (1.251, NO_HONORS, DEANS_LIST),
        (1.259, NO_HONORS, DEANS_LIST),
        (1.26, DEANS_LIST, DEANS_LIST),
        (1.75, DEANS_LIST, DEANS_LIST),
        (1.751, NO_HONORS, NO_HONORS),
    ]
    averages_df = make_df("average double", [row[:1] for row in expected])
    average_col = F.col("average")
    assert (
        values(
            averages_df,
            average_col,
            published_honors(average_col),
            gapless_honors(average_col),
        )
        == expected
    )


@pytest.mark.parametrize("places", [2, 6])
def test_weighted_average_matches_decimal_arithmetic(spark, places):
    rng = Random(places)
    # Both grades and averages often fall on rounding ties that binary floats cannot represent exactly.
    grades = [1.0, 1.25, 1.75, 5.0, 1.005, 1.255, 2.675, 1.01, 1.0005, 1.0004995, 92.35]
    terms = [
        [(rng.choice([1, 2, 4]), rng.choice(grades)) for _ in range(i % 5 + 1)]
        for i in range(2_000)
    ]

    def compute_expected(term: list[tuple[int, float]]) -> float:
        weighted_sum = sum(
            units * round_decimal_half_up(Decimal(str(grade)), places)
            for units, grade in term
        )
        return float(
            round_decimal_half_up(weighted_sum / sum(units for units, _ in term), 3)
        )

    rows = [
        (term_id, *grade_row)
        for term_id, term in enumerate(terms)
        for grade_row in term
    ]
    grouped = make_df("term int, units int, grade double", rows).groupBy("term")
    averages_df = grouped.agg(weighted_average("grade", places).alias("average"))
    assert values(averages_df, "term", "average") == list(
        enumerate(map(compute_expected, terms))
    )


def test_weighted_average_handles_nulls_overflow_and_zero_units(spark):
    rows = [
        ("absurd", 999_999_999, 999_999_999.0),
        ("no grade", 3, None),
        ("no units", None, 1.0),
        ("one grade missing", 3, None),
        ("one grade missing", 1, 2.0),
        ("too many units", 2_000_000_000, 1.0),
        ("too many units", 2_000_000_000, 1.0),
        ("zero units", 0, 1.0),
    ]
    grouped = make_df("term string, units int, grade double", rows).groupBy("term")
    averages_df = grouped.agg(weighted_average("grade", 2).alias("average")).dropna()
    assert values(averages_df, "term", "average") == [
        ("absurd", 999_999_999.0),
        ("one grade missing", 0.5),
    ]


def test_academic_level_is_null_after_four_years(spark):
    years_df = spark.range(2020, 2026).selectExpr(
        "id AS school_year", "2020 AS first_year"
    )
    assert [
        level for _, level in values(years_df, "school_year", academic_level())
    ] == [1, 2, 3, 4, None, None]


def test_utc_date_and_week_start_ignore_session_time_zone(spark, configure):
    configure("spark.sql.session.timeZone", "Pacific/Auckland")
    timestamps_df = spark.sql(
        "VALUES (timestamp'2026-11-01 23:59:59.9Z'), (timestamp'2026-11-02 00:00:00Z') AS t(at)"
    )
    assert values(timestamps_df, utc_date("at"), utc_week_start("at")) == [
        (date(2026, 11, 1), date(2026, 10, 26)),
        (date(2026, 11, 2), date(2026, 11, 2)),
    ]


def test_message_signature_normalizes_only_ascii(spark):
    # Synthetic error messages.
    messages_df = make_df(
        "message string", [(" HTTP\t502  at 10.0 \r\nTrace 7",), ("ÉCHEC ٣",), (None,)]
    )
    assert values(messages_df, message_signature("message")) == [
        "",
        "http # at #.#",
        "Échec ٣",
    ]
