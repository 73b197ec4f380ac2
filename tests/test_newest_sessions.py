"""Tests that loading the latest sessions does not shuffle rows from older sessions."""

import re

import pytest

from gradeledger.layers.sessions import Backlog
from gradeledger.settings import BROADCAST_ROWS
from gradeledger.sources.tables import STAGED_GRADES
from tests.building import make_table_df, staged_row, values


@pytest.mark.parametrize("limit", [1, 2])
def test_older_sessions_are_filtered_out_before_any_shuffle(configure, capsys, limit):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(BROADCAST_ROWS.key, limit)
    rows = [
        staged_row("A", 1.0, session=session, student=session % 2)
        for session in range(6)
    ]
    latest_df = Backlog(make_table_df(STAGED_GRADES, rows)).newest_rows()
    latest_df.explain()
    join_to_scan_match = re.search(
        r"BroadcastHashJoin(.*?)Scan", capsys.readouterr().out, re.DOTALL
    )
    assert "Exchange" not in join_to_scan_match[1]
    assert values(latest_df, "session_id", "academic_level") == [(4, 1), (5, 1)]
