"""Tests that the first-write stream reads only the keys of imported grades when deduplicating."""

import re

from gradeledger.sources.tables import LEGACY_GRADES
from gradeledger.streaming.backfill import backfill
from gradeledger.streaming.grade_stores import first_write_job
from tests.building import staged_row, stored, values, write_inputs


def test_deduplication_keeps_imported_grades_without_reading_their_titles(
    spark, tmp_path, writes
):
    rows = [staged_row("B", 1.0), staged_row("C", 1.0, ordinal=2)]
    input_dir = write_inputs(
        tmp_path / "inputs", legacy_grades=[stored("A", 2.0)], staged_grades=rows
    )
    job = first_write_job(spark, input_dir)
    backfill(job, input_dir, deliveries=1)
    assert values(job.warehouse.read(LEGACY_GRADES), "descriptive") == [
        "Subject A",
        "Subject C",
    ]
    (dedup_plan,) = (
        plan for plan in writes.plans.values() if "WindowGroupLimit" in plan
    )
    scan_filters = re.findall(
        r"(.*)\nReadSchema: .*academic_level.*descriptive", dedup_plan
    )
    assert scan_filters and all(
        "IsNotNull(staged_at)" in pushed_filters for pushed_filters in scan_filters
    )
