"""Tests for overlapping, duplicate and late batches in a persistent warehouse, and the read cost of a small batch."""

from collections.abc import Callable
from datetime import date
from itertools import count

import pytest
from pyspark.sql import DataFrame

from gradeledger.catalog import JOBS
from gradeledger.layers.gold import AVERAGE_COLUMN
from gradeledger.settings import BUCKETS
from gradeledger.sources.tables import (
    ATTEMPT_VERSIONS,
    BRONZE,
    REJECTED_GRADES,
    SEMESTRAL_GRADES,
    STUDENT,
    STUDENT_ACCOUNTS,
)
from tests.building import at, login_row, staged_row, stored, values, write_inputs

VERSION_COLUMNS = (STUDENT, "code", "entry_number", "equivalent_grade")


@pytest.fixture
def run(spark, warehouse, tmp_path) -> Callable[..., DataFrame]:
    """Run a job against the test warehouse, writing the given rows to a new input directory."""
    run_ids = count()
    return lambda job_name, **rows_by_table: JOBS[job_name](
        spark,
        write_inputs(tmp_path / str(next(run_ids)), **rows_by_table),
        warehouse.path,
    )


def test_stale_or_duplicate_session_does_not_regress_account_watermark(run):
    rows = [
        staged_row("A", 1.0, 20221, session=1),
        *(staged_row("A", 1.0, term, session=2) for term in (20231, 20241)),
    ]
    run("account_upsert", staged_grades=rows[1:])
    assert values(run("account_upsert", staged_grades=rows[:2]), "last_term") == [
        "20241"
    ]


def test_corrected_load_skips_duplicate_sessions_and_quarantines_late_sessions(
    run, warehouse
):
    late_row, first_row, second_row = (
        staged_row("A", grade, session=session)
        for session, grade in enumerate([2.0, 3.0, 1.0])
    )
    run("bronze_load_corrected", staged_grades=[first_row, second_row])
    run("bronze_load_corrected", staged_grades=[late_row, first_row, second_row])
    assert values(warehouse.read(ATTEMPT_VERSIONS), *VERSION_COLUMNS) == [
        (1, "A", 1, 3.0),
        (1, "A", 2, 1.0),
    ]
    assert values(warehouse.read(REJECTED_GRADES), "session_id", "reason") == [
        (0, "overtaken_session")
    ]


def test_corrected_load_for_one_student_reads_only_one_bucket(run, configure, opened):
    configure(BUCKETS.key, 8)
    version_rows = [stored("A", 3.0, student=student) for student in range(60)]
    regrades = [
        staged_row("A", 2.0, student=student, session=student) for student in range(60)
    ]
    assert (
        run(
            "bronze_load_corrected", grade_versions=version_rows, staged_grades=regrades
        ).count()
        == 60
    )

    opened.clear()
    batch = [staged_row("A", 1.0, student=7, session=99)]
    new_versions_df = run("bronze_load_corrected", staged_grades=batch)
    assert values(new_versions_df, *VERSION_COLUMNS, "previous_grade") == [
        (7, "A", 3, 1.0, 2.0)
    ]
    assert [
        len({part.bucket for part in opened[table.name]})
        for table in (BRONZE, ATTEMPT_VERSIONS)
    ] == [1, 1]
    assert run("bronze_load_corrected", staged_grades=batch).isEmpty()


def test_watermark_repair_makes_skipped_terms_outstanding_and_is_idempotent(run):
    inputs = {
        "student_accounts": [
            {STUDENT: 1, "program": "P", "last_term": "20241"},
            {STUDENT: 2, "last_term": "20252.0"},
        ],
        "legacy_grades": [stored("A", 1.0, term) for term in (20221, 20231, 20241)],
        "login_requests": [login_row(1)],
    }
    repaired_df = run("watermark_repair", **inputs)
    assert values(repaired_df, *repaired_df.columns) == [
        (1, "P", "20241", "20221", "reset", 2, [20222, 20232]),
        (2, None, "20252.0", "20252.0", "kept", 0, []),
    ]
    assert values(run("outstanding_terms", **inputs), "term_code") == [
        20222,
        20232,
        20242,
        20251,
        20252,
    ]
    assert values(run("watermark_repair", **inputs), "action") == ["kept", "kept"]
