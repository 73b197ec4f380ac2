"""Tests for atomic multi-table publishing, input reading, and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from gradeledger.session import run_concurrently
from gradeledger.settings import BUCKETS, MAX_FOLDERS, PERIOD_DAYS
from gradeledger.sources.calendar import MAX_TERMS
from gradeledger.sources.inputs import Inputs
from gradeledger.sources.scratch import (
    CHECKPOINT_DIR,
    discarding_intermediates,
    materialize,
    get_scratch_root,
)
from gradeledger.sources.tables import MissingColumnsError, Table
from gradeledger.sources.warehouse import ConcurrentLoadError, Warehouse
from tests.building import at, make_df, values, write_inputs

NAMES = Table("names", {"id": "bigint", "name": "string"}, ("id",), owner="id")
PETS = Table("pets", {"id": "bigint", "name": "string"}, ("id", "name"), owner=None)
VISITS = Table("visits", {"id": "bigint", "at": "timestamp"}, owner="id", time="at")


def make_names_df(*rows: tuple) -> DataFrame:
    return make_df(NAMES.schema, rows)


def read_table_rows(warehouse: Warehouse, table: Table = NAMES) -> list[tuple]:
    return values(warehouse.read(table), *table.columns)


def test_tables_are_published_atomically(warehouse):
    with warehouse.begin() as load:
        load.replace(NAMES, make_names_df((1, "a")))
        load.append(PETS, make_names_df((1, "cat")))
        assert read_table_rows(warehouse) == read_table_rows(warehouse, PETS) == []
    assert (read_table_rows(warehouse), read_table_rows(warehouse, PETS)) == (
        [(1, "a")],
        [(1, "cat")],
    )


def test_all_write_modes_preserve_snapshot_isolation(warehouse):
    writes = [
        lambda load: load.replace(NAMES, make_names_df((1, "a"), (2, "b"))),
        lambda load: load.upsert(NAMES, make_names_df((2, None), (3, "c"))),
        lambda load: load.replace(
            NAMES,
            make_names_df((3, "C")),
            load.select(make_names_df((1, ""), (3, "")).select("id")),
        ),
        lambda load: load.append(NAMES, make_names_df((1, "back"))),
    ]
    snapshots = [warehouse.snapshot()]
    for write in writes:
        with warehouse.begin() as load:
            write(load)
        snapshots.append(warehouse.snapshot())
    assert [values(snapshot.read(NAMES), "id", "name") for snapshot in snapshots] == [
        [],
        [(1, "a"), (2, "b")],
        [(1, "a"), (2, None), (3, "c")],
        [(2, None), (3, "C")],
        [(1, "back"), (2, None), (3, "C")],
    ]
    assert values(warehouse.read_since(NAMES, 2), "id", "is_new") == [
        (1, True),
        (2, False),
        (3, True),
    ]


def test_upsert_rewrites_only_affected_bucket_using_original_bucket_count(
    warehouse, configure
):
    configure(BUCKETS.key, 8)
    with warehouse.begin() as load:
        load.replace(NAMES, make_names_df(*((row_id, "old") for row_id in range(100))))
    original_parts = set(warehouse.snapshot().parts(NAMES))
    configure(BUCKETS.key, 3)
    with warehouse.begin() as load:
        load.upsert(NAMES, make_names_df((7, "new")))
    assert (
        len(original_parts),
        len(original_parts - set(warehouse.snapshot().parts(NAMES))),
    ) == (8, 1)
    assert read_table_rows(warehouse) == [
        (row_id, "new" if row_id == 7 else "old") for row_id in range(100)
    ]


def test_interrupted_load_reuses_completed_writes_on_resume(spark, warehouse):
    with pytest.raises(ZeroDivisionError), warehouse.begin("night") as load:
        load.append(NAMES, make_names_df((1, "first try")))
        raise ZeroDivisionError
    assert not warehouse.has_published("night") and read_table_rows(warehouse) == []

    with Warehouse(spark, warehouse.path).begin("night") as load:
        load.append(NAMES, make_names_df((1, "second try")))
        load.append(PETS, make_names_df((1, "cat")))
    assert warehouse.has_published("night")
    assert (read_table_rows(warehouse), read_table_rows(warehouse, PETS)) == (
        [(1, "first try")],
        [(1, "cat")],
    )


def test_load_fails_on_concurrent_publish_and_retry_discards_stale_writes(warehouse):
    stale_load = warehouse.begin("slow")
    stale_load.append(NAMES, make_names_df((1, "outdated")))
    with warehouse.begin() as load:
        load.append(NAMES, make_names_df((2, "fast")))
    with pytest.raises(ConcurrentLoadError):
        stale_load.publish()
    assert not warehouse.has_published("slow")

    with warehouse.begin("slow") as load:
        load.append(NAMES, make_names_df((1, "again")))
    assert read_table_rows(warehouse) == [(1, "again"), (2, "fast")]


def test_partition_exceeding_folder_limit_is_compacted_within_its_period(
    warehouse, configure
):
    configure(MAX_FOLDERS.key, 2)
    configure(PERIOD_DAYS.key, 1)
    for load_index in range(4):
        with warehouse.begin() as load:
            load.append(
                VISITS,
                make_df(
                    VISITS.schema,
                    [(1, at(load_index, days)) for days in (-30_000, 0, 1)]
                    + [(1, None)],
                ),
            )
    snapshot = warehouse.snapshot()
    today_df = make_df(VISITS.schema, [(1, at(99))])
    assert len(snapshot.parts(VISITS)) == 2 * 4 and snapshot.read(VISITS).count() == 16
    assert snapshot.beside(VISITS, today_df).count() == 4
    assert snapshot.beside(VISITS, today_df, onward=True).count() == 8


def test_columns_are_written_by_name(spark, warehouse):
    with warehouse.begin() as load:
        with pytest.raises(MissingColumnsError, match="name"):
            load.replace(PETS, spark.range(1))
        load.replace(NAMES, spark.sql("SELECT 7 AS name, true AS extra, '1' AS id"))
        with pytest.raises(ValueError, match="already written"):
            load.append(NAMES, make_names_df())
    assert read_table_rows(warehouse) == [(1, "7")]


def test_rejects_path_traversal_in_load_id(warehouse):
    with pytest.raises(ValueError, match="load id"):
        warehouse.begin("../elsewhere")


def test_task_retry_does_not_write_duplicate_rows(spark, warehouse):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made-up loss of an executor")

    df = spark.range(0, 50_000, numPartitions=2).selectExpr("id", "'a' AS name")
    with warehouse.begin() as load:
        load.append(NAMES, df.mapInArrow(fail_on_first_attempt, df.schema))
    assert tuple(
        warehouse.read(NAMES).selectExpr("count(*)", "count(DISTINCT id)").first()
    ) == (50_000, 50_000)


def test_input_columns_are_matched_by_name_and_missing_columns_raise(spark, tmp_path):
    spark.sql("SELECT 'a' AS name, 0 AS extra, 1L AS id").write.parquet(
        str(tmp_path / "names.parquet")
    )
    assert values(Inputs(spark, str(tmp_path)).read(NAMES), "id", "name") == [(1, "a")]
    with pytest.raises(MissingColumnsError, match="age"):
        Inputs(spark, str(tmp_path)).read(NAMES.extended(age="int"))


def test_rejects_calendar_exceeding_max_terms(spark, tmp_path):
    terms = [
        {"term": str(term_code), "term_code": term_code}
        for term_code in range(MAX_TERMS + 1)
    ]
    with pytest.raises(ValueError, match="more than"):
        Inputs(spark, write_inputs(tmp_path, term_calendar=terms)).calendar()


def test_intermediates_use_checkpoint_dir_and_cleanup_preserves_unrelated_files(
    spark, tmp_path
):
    cluster_session = spark.newSession()
    cluster_session.conf.set(
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false"
    )
    cluster_session.conf.set(CHECKPOINT_DIR, str(tmp_path))
    get_scratch_root(spark)
    (tmp_path / "foreign").touch()
    with discarding_intermediates(cluster_session):
        [df] = run_concurrently(
            cluster_session, lambda: materialize(cluster_session.range(3))
        )
        assert (
            all(str(tmp_path) in file for file in df.inputFiles()) and df.count() == 3
        )
    assert [entry.name for entry in tmp_path.iterdir()] == ["foreign"]


def test_cluster_session_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))


def test_local_session_without_checkpoint_dir_falls_back_to_temp_dir():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    scratch_root = get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))
    assert checkpoint_dirs == [scratch_root] and Path(scratch_root).is_dir()
