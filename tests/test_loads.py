"""Tests for end-to-end loads into a persistent warehouse: side outputs, idempotency and failure recovery."""

import pytest
from gradeledger.layers.gold import AVERAGE_COLUMN
from gradeledger.operators.merging import KeyViolationError
from gradeledger.plans import first_write as first_write_jobs
from gradeledger.plans.ingest import error_log_append
from gradeledger.plans.upkeep import warehouse_bootstrap
from gradeledger.sources.tables import (
    ACADEMIC_YEARS,
    BRONZE,
    ERROR_AUDIT,
    FIRST_WRITES,
    LOAD_AUDIT,
    REJECTED_GRADES,
    REJECTED_METRICS,
    REJECTED_PAGE_ROWS,
    REJECTED_SEMESTERS,
    SEMESTRAL_GRADES,
    SESSION_AUDIT,
    SILVER_HISTORY,
    STAGING,
    STUDENT,
    STUDENT_ACCOUNTS,
    STUDENT_HISTORY,
    STUDENT_METRICS,
    UNLEVELED_GRADES,
)
from tests.building import (
    at,
    grade_cells,
    login_row,
    page_body,
    response_row,
    staged_row,
    stored,
    values,
    write_inputs,
)

STORE = [stored("A", 5.0, 20231), stored("A", 1.0, 20231, student=2)]
# A retake adds versions every time it is loaded, which makes a load that was applied twice detectable.
RETAKE = [staged_row("A", 5.0, 20231), staged_row("A", 2.0, 20241)]


def fail(*_: object) -> None:
    raise RuntimeError("made-up failure")


@pytest.fixture
def portal_day(tmp_path) -> str:
    """Write inputs where student 1 is returning, 2 lacks only the latest term, 3 is new, 4 cannot connect and 5 is rejected."""
    previous_log = {"log_id": 41, "logged_at": at(days=-9), STUDENT: 1}
    return write_inputs(
        tmp_path / "inputs",
        grade_versions=STORE,
        legacy_grades=STORE,
        student_accounts=[
            {STUDENT: 1, "last_term": "20231"},
            {STUDENT: 2, "last_term": "20251"},
        ],
        session_logs=[
            previous_log | {"user_category": "NEW_USER", "status": "SUCCESS"}
        ],
        error_logs=[previous_log],
        login_requests=[
            *(login_row(i, i) for i in (1, 1, 2, 3, 5)),
            login_row(4, 4, connect_error="x" * 60),
        ],
        portal_responses=[
            response_row(
                1, page_body(grade_cells(1, "A", "3.00"), grade_cells(2, "B", "INC"))
            ),
            response_row(
                2, page_body(grade_cells(1, "C"), grade_cells(2, "x" * 101)), "t20241"
            ),
            response_row(3, '{"list": "<cut', "t20242"),
            response_row(
                4,
                page_body(grade_cells(1, "A", "1.00")),
                "t20251",
                session=3,
                student=3,
            ),
            response_row(
                5,
                page_body(grade_cells(1, "Z", units="0")),
                "t20252",
                session=3,
                student=3,
            ),
        ],
    )


def test_incremental_job_loads_only_outstanding_terms_and_logs_cached_logins(
    spark, warehouse, portal_day
):
    result_df = first_write_jobs.inverted_end_to_end(spark, portal_day, warehouse.path)
    assert values(result_df, STUDENT, "term_code", AVERAGE_COLUMN, "is_new") == [
        (1, 20231, 5.0, False),
        (1, 20241, 1.5, True),
        (2, 20231, 1.0, False),
        (3, 20251, 1.0, True),
    ]
    assert 20231 not in values(warehouse.read(STAGING), "term_code")
    assert values(warehouse.read(STUDENT_HISTORY), STUDENT, "school_year") == [
        (1, 2024),
        (3, 2025),
    ]
    assert values(warehouse.read(REJECTED_METRICS), STUDENT, "reason") == [
        (3, "no_units")
    ]
    cached_logins_df = warehouse.read(SESSION_AUDIT).filter(
        "user_category = 'CACHED_USER'"
    )
    assert values(
        cached_logins_df,
        "session_id",
        "portal_latency_sec",
        "rows_processed",
        "last_term",
    ) == [(2, 0.0, 1, 20251)]
    assert values(cached_logins_df, "total_session_sec") == [None]


def test_insert_only_tables_are_committed_atomically(spark, warehouse, tmp_path):
    input_dir = write_inputs(
        tmp_path / "inputs", legacy_grades=STORE, staged_grades=RETAKE
    )
    output_tables = (FIRST_WRITES, STUDENT_ACCOUNTS, STUDENT_METRICS, STUDENT_HISTORY)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        RuntimeError, match="made-up"
    ):
        patch.setattr("gradeledger.loads.first_write.record_load", fail)
        first_write_jobs.inverted_transform(spark, input_dir, warehouse.path)
    assert [warehouse.read(table).count() for table in output_tables] == [2, 0, 2, 0]

    for _ in range(2):
        first_write_jobs.inverted_transform(spark, input_dir, warehouse.path)
        assert [warehouse.read(table).count() for table in output_tables] == [
            3,
            1,
            3,
            1,
        ]


def test_bootstrap_commits_nothing_on_duplicate_key(spark, warehouse, tmp_path):
    input_dir = write_inputs(
        tmp_path / "inputs", legacy_grades=[stored("A", 1.0), stored("B", 2.0)]
    )
    with pytest.raises(KeyViolationError, match="legacy_grades"):
        warehouse_bootstrap(spark, input_dir, warehouse.path)
    assert warehouse.version() == 0
