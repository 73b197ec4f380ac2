"""Tests that loads add little extra shuffling when the student count exceeds the broadcast limit."""

import pytest

from gradeledger.layers.sessions import Backlog
from gradeledger.loads.versioned import append_latest_sessions
from gradeledger.settings import BROADCAST_ROWS
from gradeledger.sources.tables import GRADE_VERSIONS, STAGED_GRADES, STUDENT
from tests.building import make_table_df, staged_row, stored, values

STUDENTS = range(1, 11)


@pytest.fixture
def sessions(configure):
    """Return two staged sessions per student, where the later session changes the grade."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(BROADCAST_ROWS.key, len(STUDENTS) - 1)
    rows = [
        staged_row("A", 1.0 + offset, student=student, session=2 * student + offset)
        for student in STUDENTS
        for offset in (0, 1)
    ]
    return make_table_df(STAGED_GRADES, rows)


def count_shuffled_rows(plan, column):
    """Count the rows written by an executed plan's shuffles that include the given column."""
    shuffles_column = (
        plan.nodeName() == "Exchange" and column in plan.schema().fieldNames()
    )
    records_written = (
        plan.metrics().apply("shuffleRecordsWritten").value() if shuffles_column else 0
    )
    return records_written + sum(
        count_shuffled_rows(plan.children().apply(i), column)
        for i in range(plan.children().size())
    )


def test_filters_versions_to_staged_students_without_shuffling_versions(
    sessions, configure
):
    configure("spark.sql.adaptive.enabled", "false")
    versions_df = make_table_df(
        GRADE_VERSIONS, [stored("A", 1.0, student=student) for student in range(1, 21)]
    )
    filtered_df = Backlog(sessions).narrow(versions_df)
    assert sorted(row[STUDENT] for row in filtered_df.collect()) == list(STUDENTS)
    assert (
        count_shuffled_rows(filtered_df._jdf.queryExecution().executedPlan(), "code")
        == 0
    )


def test_assigns_levels_and_versions_to_latest_sessions_in_one_shuffle(
    sessions, warehouse, writes
):
    with warehouse.begin() as transaction:
        append_latest_sessions(transaction, sessions)
    versions = values(
        warehouse.read(GRADE_VERSIONS), STUDENT, "equivalent_grade", "academic_level"
    )
    assert versions == [(student, 2.0, 1) for student in STUDENTS]
    assert writes.shuffles_of("descriptive", "/grade_versions/") == 1
