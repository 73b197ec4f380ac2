"""Tests that approximate metrics stay within their error bounds on inputs larger than the sketch capacity."""

from bisect import bisect_left, bisect_right
from random import Random

import pytest

from gradeledger.layers.gold import AVERAGE_COLUMN
from gradeledger.reports.operations import (
    active_students,
    heavy_accounts,
    weekly_latency,
)
from gradeledger.sources.tables import SEMESTRAL_GRADES, SESSION_LOGS, STUDENT
from tests.building import at, make_table_df, values


def assert_near_quantile(
    estimate: float, sorted_values: list[float], quantile: float, slack: float
) -> None:
    lower_rank = bisect_left(sorted_values, estimate)
    upper_rank = bisect_right(sorted_values, estimate)
    assert lower_rank < upper_rank, "the estimate must be a value that occurs"
    assert (
        lower_rank / len(sorted_values) <= quantile + slack
        and upper_rank / len(sorted_values) >= quantile - slack
    )


def test_approx_distinct_student_counts_are_within_five_percent(spark):
    rng = Random(1)
    session_counts = {0: 30_000, 1: 1, 29: 20_000, 30: 400, 70: 3}
    student_ids = [7] * 45_000 + [i << 33 for i in range(90_000)]
    students_by_day = {
        day: rng.choices(student_ids, k=count) for day, count in session_counts.items()
    }
    logs = [
        {"logged_at": at(days=day), STUDENT: student}
        for day, students in students_by_day.items()
        for student in students
    ]
    estimates_df = active_students(make_table_df(SESSION_LOGS, logs))
    actual = values(
        estimates_df, "log_date", "sessions", "daily_students", "trailing_students"
    )

    assert [row[:2] for row in actual] == [
        (at(days=day).date(), count) for day, count in session_counts.items()
    ]
    for day, (*_, daily_count, trailing_count) in zip(students_by_day, actual):
        trailing_students = {
            student
            for other_day in students_by_day
            if 0 <= day - other_day < 30
            for student in students_by_day[other_day]
        }
        assert daily_count == pytest.approx(len(set(students_by_day[day])), rel=0.05)
        assert trailing_count == pytest.approx(len(trailing_students), rel=0.05)


def test_latency_quantile_rank_error_is_within_half_a_percent(spark):
    rng = Random(2)
    latencies = [rng.lognormvariate(0, 1) for _ in range(60_000)]
    base_log = {
        "logged_at": at(),
        "user_category": "NEW_USER",
        "status": "SUCCESS",
        "portal_latency_sec": 99.0,
    }
    excluded_logs = [
        base_log | {"user_category": "CACHED_USER"},
        base_log | {"status": ""},
        base_log | {"portal_latency_sec": None},
    ]
    logs_df = make_table_df(
        SESSION_LOGS,
        [base_log | {"portal_latency_sec": latency} for latency in latencies]
        + excluded_logs,
    )
    [weekly_row] = weekly_latency(logs_df).collect()
    assert weekly_row.sessions == len(latencies)
    for column, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
        assert_near_quantile(
            weekly_row[column], sorted(latencies), quantile, slack=0.005
        )


def test_heavy_account_threshold_is_one_percent(spark):
    df = spark.range(1_000).selectExpr(
        f"CASE WHEN id < 10 THEN -1 WHEN id < 19 THEN -2 ELSE id END AS {STUDENT}"
    )
    assert values(heavy_accounts(df), STUDENT, "estimated_rows", "total_rows") == [
        (-1, 10, 1_000)
    ]
