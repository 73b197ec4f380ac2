"""Tests for backfilling a stored table in batches."""

import pytest
from pyspark.sql import DataFrameWriter

from gradeledger.sources.tables import STAGED_GRADES
from gradeledger.streaming.backfill import backfill
from gradeledger.streaming.job import StreamJob
from tests.building import staged_row, values, write_inputs


@pytest.mark.parametrize(
    ("size", "slices"), [(0, []), (2, [[0], [1]]), (7, [[0, 1, 2], [3, 4], [5, 6]])]
)
def test_backfill_writes_batches_without_partitioned_write_sort(
    warehouse, tmp_path, monkeypatch, size, slices
):
    monkeypatch.delattr(DataFrameWriter, "partitionBy")
    input_dir = write_inputs(
        tmp_path / "inputs",
        staged_grades=[staged_row("A", 1.0, session=n) for n in range(size)],
    )
    batches = []
    job = StreamJob(
        "watch",
        warehouse,
        (STAGED_GRADES,),
        lambda _, batch_df: batches.append(values(batch_df, "session_id")),
    )
    backfill(job, input_dir)
    assert batches == slices
