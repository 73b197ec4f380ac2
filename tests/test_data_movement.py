"""Tests for how many times end-to-end jobs shuffle their widest columns."""

import re

import pytest

from gradeledger.catalog import JOBS
from gradeledger.settings import COMPACTED_ROWS
from tests.building import staged_row, stored, values, write_inputs


@pytest.fixture
def run(spark, tmp_path, configure):
    """Run a job using the large-table write path, on inputs containing a regrade and a new term."""
    configure(COMPACTED_ROWS.key, 0)
    existing_rows = [stored("A", 2.0), stored("B", 2.0, student=2)]
    staged_rows = [staged_row("A", 1.0), staged_row("C", 1.5, 20232)]
    input_dir = write_inputs(
        tmp_path / "inputs",
        grade_versions=existing_rows,
        legacy_grades=existing_rows,
        staged_grades=staged_rows,
    )
    return lambda job_name: JOBS[job_name](spark, input_dir)


def test_observations_are_written_without_shuffle(run, writes):
    assert values(run("stream_grade_timeline"), "code", "entry_number") == [
        ("A", 1),
        ("C", 1),
    ]
    assert writes.shuffles_of("code", "/grade_observations/") == 0
