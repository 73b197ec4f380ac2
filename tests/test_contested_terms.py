"""Tests that the first-write stream compares rows only in terms that a batch can change."""

import pytest

from gradeledger.layers import first_write
from gradeledger.settings import BROADCAST_ROWS, LARGE_GROUP_ROWS
from gradeledger.sources.tables import FIRST_WRITES, STAGED_GRADES, STUDENT
from gradeledger.streaming.grade_stores import first_write_job
from tests.building import at, make_table_df, staged_row, stored, values, write_inputs


def test_candidate_terms_require_new_or_out_of_range_ordinal_or_early_session():
    streamed_rows = [
        stored("A", 2.0, student=student, session_id=5, staged_at=at(5))
        for student in range(1, 7)
    ]
    batch_rows = [
        staged_row("A", 1.0, student=1, session=6),
        staged_row("A", 1.0, student=2, session=5),
        staged_row("A", 1.0, student=3, session=4),
        staged_row("B", 1.0, student=4, session=6, ordinal=2),
        staged_row("B", 1.0, student=5, session=6, ordinal=65),
        staged_row("A", 1.0, student=7),
        staged_row("A", 1.0, student=8),
    ]
    stored_df = make_table_df(
        FIRST_WRITES, [*streamed_rows, stored("A", 2.0, student=7)]
    )
    candidates_df = first_write.find_candidate_terms(
        stored_df, make_table_df(STAGED_GRADES, batch_rows)
    )
    assert values(candidates_df, STUDENT, "row_count") == [
        (2, 2),
        (3, 2),
        (4, 2),
        (5, 2),
        (8, 1),
    ]


@pytest.mark.parametrize("limit", [1, 100])
def test_updates_academic_level_of_existing_term_when_rest_of_session_arrives(
    spark, tmp_path, configure, writes, limit
):
    configure(BROADCAST_ROWS.key, limit)
    configure(LARGE_GROUP_ROWS.key, limit)
    job = first_write_job(spark, write_inputs(tmp_path / "inputs"))
    second_batch = [
        staged_row("A", 1.0),
        staged_row("A", 3.0, session=2),
        staged_row("B", 3.0, 20241, session=2),
    ]
    for batch in ([staged_row("B", 2.0, 20241)], second_batch):
        with job.warehouse.begin() as transaction:
            job.apply(transaction, make_table_df(STAGED_GRADES, batch))
    grades = values(
        job.warehouse.read(FIRST_WRITES), "code", "equivalent_grade", "academic_level"
    )
    assert grades == [("A", 1.0, 1), ("B", 2.0, 2)]
    assert writes.shuffles_of("descriptive", "/legacy_grades/000002") == 1
