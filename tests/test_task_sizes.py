"""Tests that the task count scales with the row count, keeping per-task memory bounded."""

import re

from gradeledger.reports.records import session_differences
from gradeledger.settings import TASK_ROWS
from gradeledger.sources.tables import STAGED_GRADES
from tests.building import make_table_df, staged_row, values


def test_skewed_account_is_compared_in_chunks_without_losing_boundary_sessions(
    configure, capsys
):
    configure(TASK_ROWS.key, 50)
    staged_rows = [
        staged_row("A", 1.0 + session_id % 2, session=session_id)
        for session_id in range(1, 201)
    ]
    differences_df = session_differences(make_table_df(STAGED_GRADES, staged_rows))
    actual = values(
        differences_df,
        "session_id",
        "previous_session_id",
        "added",
        "missing",
        "regraded",
    )
    assert actual == [
        (session_id, session_id - 1, 0, 0, 1) for session_id in range(2, 201)
    ]
    differences_df.explain()
    assert re.search(
        r"hashpartitioning\(student_number#\w+, stretch#\w+, 8\)",
        capsys.readouterr().out,
    )
