"""Tests for reports against hand-computed results, covering edge cases where the rules are easy to misread."""

from collections.abc import Callable
from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeledger.catalog import JOBS
from gradeledger.sources.tables import REJECTED_SEMESTERS, STUDENT
from tests.building import at, login_row, staged_row, stored, values, write_inputs


@pytest.fixture
def run(spark, warehouse, tmp_path) -> Callable[..., DataFrame]:
    return lambda job_name, **rows_by_table: JOBS[job_name](
        spark, write_inputs(tmp_path / "inputs", **rows_by_table), warehouse.path
    )


def collect_all_columns(df: DataFrame) -> list[tuple]:
    """Collect all columns, converting timestamps to seconds since `at()`."""
    base_seconds = int(at().timestamp())
    return values(
        df,
        *(
            F.unix_seconds(name) - base_seconds if dtype == "timestamp" else name
            for name, dtype in df.dtypes
        ),
    )


def student_grade_rows(
    grades_by_term: dict[int, float], student: int = 1, **overrides
) -> list[dict]:
    """Build one grade row per term, with academic levels relative to the earliest term."""
    return [
        stored(
            f"S{term}",
            grade,
            term,
            student=student,
            level=term // 10 - min(grades_by_term) // 10 + 1,
            **overrides,
        )
        for term, grade in grades_by_term.items()
    ]


def session_log_row(
    log_id: int,
    seconds: float,
    category: str = "NEW_USER",
    student: int = 1,
    **overrides,
) -> dict:
    base_fields = {"log_id": log_id, "logged_at": at(seconds), STUDENT: student}
    return {**base_fields, "user_category": category, "status": "SUCCESS", **overrides}


def test_level_corrections_are_idempotent(run):
    legacy_rows = [
        stored("A", 1.0, 20231),
        stored("B", 1.0, 20232),
        stored("C", 1.0, 20251),
    ]
    legacy_rows.append(stored("D", 1.0, 20221, level=2))
    inputs = {
        "legacy_grades": legacy_rows,
        "staged_grades": [staged_row("E", None, 20211)],
    }
    assert collect_all_columns(run("level_corrections", **inputs)) == [
        (1, 2023, 1, 3, 2021, 2),
        (1, 2025, 1, None, 2021, 1),
    ]
    assert run("level_corrections", **inputs).isEmpty()


def test_session_metrics_include_zeros_and_ignore_nulls(run):
    logs = [
        session_log_row(
            n,
            n,
            student=n % 2,
            total_session_sec=float(n),
            portal_latency_sec=float(n % 2),
        )
        for n in range(20)
    ]
    logs += [session_log_row(20, 50, rows_processed=4), session_log_row(21, -1)]
    assert collect_all_columns(run("session_metrics", session_logs=logs)) == [
        (date(2026, 10, 31), "NEW_USER", "SUCCESS", 1, 1, 0, None, None, None, None),
        (date(2026, 11, 1), "NEW_USER", "SUCCESS", 21, 2, 4, 0.5, 1.0, 9.5, 18.0),
    ]


def test_outage_spans_midnight_and_ends_at_empty_time_window(run):
    logs = [
        session_log_row(1, -1, "PORTAL_ERROR"),
        session_log_row(2, 0, "PORTAL_ERROR"),
        session_log_row(3, 599),
        session_log_row(4, 5, "CACHED_USER"),
    ]
    logs += [
        session_log_row(5, 1_200, "PORTAL_ERROR", student=2),
        session_log_row(6, 1_800, "PORTAL_ERROR"),
        session_log_row(7, 1_801),
        session_log_row(8, 1_802),
    ]
    assert collect_all_columns(run("portal_outages", session_logs=logs)) == [
        (-600, 600, 3, 2, 1),
        (1_200, 1_800, 1, 1, 1),
    ]


def test_error_signatures_mask_numbers_and_use_only_first_line(run):
    errors = [
        session_log_row(3, 1, error=" Timeout  after 30s\nTrace"),
        session_log_row(2, 1, error="TIMEOUT after 5s", student=2),
    ]
    errors += [
        session_log_row(1, 9, error="timeout\tafter 7s"),
        session_log_row(4, 0, error=None),
        session_log_row(5, 2, error="\nx"),
    ]
    errors.append(session_log_row(6, 0, error="É"))
    actual = collect_all_columns(run("error_signatures", error_logs=errors))
    assert actual == [
        ("", 2, 1, 0, 2, 4),
        ("timeout after #s", 3, 2, 1, 9, 2),
        ("É", 1, 1, 0, 0, 6),
    ]


def test_error_is_matched_to_covering_session_that_ends_first(run):
    sessions = [
        session_log_row(log_id, end, total_session_sec=duration)
        for log_id, end, duration in [(1, 20, 10.0), (2, 15, 5.0), (3, 30, -4.0)]
    ]
    errors = [
        session_log_row(1, 10),
        session_log_row(2, 20),
        session_log_row(3, 29),
        session_log_row(4, 30),
        session_log_row(5, 12, student=2),
    ]
    result_df = run("session_errors", session_logs=sessions, error_logs=errors)
    expected = [(1, 2, 2), (2, 1, 1), (3, None, 0), (4, 3, 1), (5, None, 0)]
    assert values(result_df, "error_log_id", "session_log_id", "candidates") == expected


def test_fetch_planning_saves_no_calls_for_new_users_and_all_calls_for_cached_users(
    run,
):
    accounts = [{STUDENT: 1, "last_term": "20251"}, {STUDENT: 2, "last_term": "20231"}]
    logins = [
        login_row(1),
        login_row(1),
        login_row(2, 2),
        login_row(3, 2),
        login_row(4, 3),
        login_row(5, 3, connect_error="timeout"),
    ]
    savings_df = run(
        "portal_fetch_savings", student_accounts=accounts, login_requests=logins
    )
    assert collect_all_columns(savings_df.drop("request_date")) == [
        ("CACHED_USER", 1, 1, 10, 0, 1.0),
        ("NEW_USER", 1, 1, 10, 10, 0.0),
        ("RETURNING_USER", 2, 1, 20, 10, 0.5),
    ]


def test_login_is_matched_to_latest_extraction_as_of_request_time(run):
    rows = [
        staged_row("A", 1.0, session=5),
        staged_row("A", 2.0, session=5),
        staged_row("A", 1.0, 20241, session=5),
    ]
    rows.append(staged_row("B", 1.0, 20252, session=4, staged_at=at(5)))
    logins = [
        login_row(session_id, requested_at=at(seconds))
        for session_id, seconds in enumerate([4.9, 5, 7.9])
    ]
    actual = collect_all_columns(
        run("request_record_age", staged_grades=rows, login_requests=logins)
    )
    assert actual == [
        (0, 1, None, None, None, None),
        (1, 1, 5, 0, 20241, 2),
        (2, 1, 5, 2, 20241, 2),
    ]


def test_subject_outcomes_use_latest_version_of_each_attempt(run):
    grades_and_titles = [(1.0, None), (2.0, None), (3.0, "b"), (5.0, "B")]
    version_rows = [
        stored("A", grade, student=n, entry=2, descriptive=title)
        for n, (grade, title) in enumerate(grades_and_titles)
    ]
    version_rows += [
        stored("A", 5.0, student=0, descriptive="b"),
        stored("A", 2.0, student=1),
    ]
    assert collect_all_columns(
        run("subject_outcomes", grade_versions=version_rows)
    ) == [("A", 20231, "B", 4, 1, 2.75, 2.5, 1)]


def test_versions_within_same_term_are_not_counted_as_retakes(run):
    version_rows = [
        stored("A", grade, term)
        for term, grade in {20221: 5.0, 20231: 3.0, 20241: 5.0}.items()
    ]
    version_rows += [stored("B", 5.0, ordinal=2), stored("B", 1.0, ordinal=2, entry=2)]
    version_rows += [stored("C", 5.0, term, ordinal=3) for term in (20221, 20222)]
    assert collect_all_columns(run("retake_outcomes", grade_versions=version_rows)) == [
        (1, "A", 3, 20221, 20241, 5.0, 5.0, 3.0, 20231),
        (1, "C", 2, 20221, 20222, 5.0, 5.0, 5.0, None),
    ]


def test_subject_families_link_by_normalized_title_or_code_and_ignore_blank_titles(run):
    codes_and_titles = [
        ("M2", "Algebra  I"),
        ("M1", "algebra i "),
        ("m1", "Numbers"),
        ("X", ""),
        ("Y", " "),
        ("Z", None),
    ]
    version_rows = [
        stored(code, 1.0, ordinal=n, descriptive=title)
        for n, (code, title) in enumerate(codes_and_titles)
    ]
    result_df = run(
        "subject_families",
        grade_versions=version_rows,
        staged_grades=[staged_row("N9", 1.0, descriptive="NUMBERS")],
    )
    expected_linked = [(code, "M1", 4) for code in ("M1", "M2", "N9", "m1")]
    assert collect_all_columns(result_df) == sorted(
        [*expected_linked, *((code, code, 1) for code in "XYZ")]
    )


def test_cohort_progression_includes_empty_years_and_does_not_count_null_as_program_change(
    run,
):
    version_rows = [
        stored("A", grade, 20221, student=student, program="P")
        for student, grade in ((1, 1.0), (2, 2.0))
    ]
    version_rows += [
        stored("B", 3.0, 20241, program="Q"),
        stored("B", 2.0, 20241, student=2, program=None),
    ]
    assert collect_all_columns(
        run("cohort_progression", grade_versions=version_rows)
    ) == [
        (2022, "P", 2022, 2, 2, 1.0, 0, 1.5),
        (2022, "P", 2023, 2, 0, 0.0, 0, None),
        (2022, "P", 2024, 2, 2, 1.0, 1, 2.5),
    ]
