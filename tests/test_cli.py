"""Tests for the command-line interface."""

import pyarrow.parquet as pq
import pytest

from gradeledger.catalog import JOBS, STREAMS
from gradeledger.cli import main
from gradeledger.sources.tables import STAGING
from gradeledger.streaming.monitoring import ACCOUNT_WATERMARKS
from tests.building import staged_row, stored, values, write_rows


def test_list_prints_every_job_and_stream_with_description(capsys):
    main(["list"])
    listed_names = {
        line.split()[0]
        for line in capsys.readouterr().out.splitlines()
        if line.endswith(".")
    }
    assert listed_names == {*JOBS, *STREAMS}


def test_follow_ingests_files_from_landing_directory(spark, tmp_path, warehouse):
    write_rows(
        tmp_path / "landing" / "staged_grades" / "day=1" / "rows.parquet",
        STAGING,
        [staged_row("A", 1.0)],
    )
    path_args = [
        "--input",
        str(tmp_path),
        "--warehouse",
        warehouse.path,
        "--landing",
        str(tmp_path / "landing"),
    ]
    main(["follow", "account_watermarks", *path_args])
    assert values(warehouse.read(ACCOUNT_WATERMARKS), "last_term") == [20231]
