"""Jobs that bootstrap a warehouse and migrate it from the insert-only design to the versioned design."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeledger.layers.migration import MIGRATED, find_missing_attempts
from gradeledger.loads.common import open_warehouse
from gradeledger.loads.first_write import insert_facts
from gradeledger.loads.versioned import DERIVED_TABLES, refresh_layers
from gradeledger.operators.merging import check_key
from gradeledger.session import run_concurrently
from gradeledger.sources.inputs import Inputs
from gradeledger.sources.scratch import materialize
from gradeledger.sources.tables import (
    BRONZE,
    GRADE_VERSIONS,
    LEGACY_GRADES,
    STAGING,
    STORED_INPUTS,
    STUDENT,
    STUDENT_HISTORY,
    STUDENT_METRICS,
    UNMIGRATED_GRADES,
    Table,
)
from gradeledger.sources.warehouse import Load, Warehouse

_FACTS = (STUDENT_METRICS, STUDENT_HISTORY)
CORE_TABLES = (*STORED_INPUTS, *DERIVED_TABLES, *_FACTS, STAGING)


def warehouse_bootstrap(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Bootstrap a warehouse: import the source tables, build the derived tables and create the staging table.

    Existing tables are left unchanged. Nothing is committed if an input is missing a column, or if
    a key is duplicated or null. Returns the row and student counts of each table.
    """
    inputs = Inputs(spark, input_dir, warehouse_dir)
    warehouse = Warehouse(spark, warehouse_dir)

    def import_table(load: Load, table: Table) -> None:
        check_key(table, load.replace(table, inputs.read(table)))

    with warehouse.begin() as load:
        missing = {table for table in CORE_TABLES if not load.last_written(table)}
        run_concurrently(
            spark,
            *(
                partial(import_table, load, table)
                for table in missing.intersection(STORED_INPUTS)
            ),
        )
        build_tasks = []
        if missing_layers := missing.intersection(DERIVED_TABLES):
            build_tasks.append(partial(refresh_layers, load, missing_layers))
        if missing.intersection(_FACTS):
            build_tasks.append(partial(insert_facts, load))
        if STAGING in missing:
            build_tasks.append(partial(load.replace, STAGING, STAGING.empty(spark)))
        run_concurrently(spark, *build_tasks)
        built_tables = missing.intersection((*DERIVED_TABLES, *_FACTS))
        run_concurrently(
            spark,
            *(partial(check_key, table, load.read(table)) for table in built_tables),
        )
    return count_table_rows(warehouse, CORE_TABLES)


def count_table_rows(warehouse: Warehouse, tables: Sequence[Table]) -> DataFrame:
    """Return one row per table with its `row_count` and `student_count`."""

    def compute_counts(table: Table) -> DataFrame:
        return warehouse.read(table).agg(
            F.lit(table.name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_distinct(STUDENT).alias("student_count"),
        )

    return reduce(DataFrame.union, map(compute_counts, tables))


def legacy_store_migration(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Migrate attempts that exist only in the insert-only store to the versioned store.

    Attempts with no grade, or whose key collides with another subject's, are quarantined. The job is idempotent.
    Returns both migrated and quarantined attempts, each with its `outcome`.
    """
    inputs = Inputs(spark, input_dir, warehouse_dir)
    with open_warehouse(inputs, GRADE_VERSIONS, LEGACY_GRADES).begin() as load:
        missing = materialize(
            find_missing_attempts(
                load.stored(LEGACY_GRADES), load.stored(GRADE_VERSIONS)
            )
        )
        is_migrated = F.col("outcome") == MIGRATED
        migrated = missing.filter(is_migrated).selectExpr(
            "*", "NULL AS session_id", "NULL AS staged_at"
        )
        rejects = missing.filter(~is_migrated).withColumnRenamed("outcome", "reason")
        run_concurrently(
            spark,
            lambda: load.append(BRONZE, migrated),
            lambda: load.replace(UNMIGRATED_GRADES, rejects),
        )
    return missing
