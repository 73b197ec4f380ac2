"""Write the tables of the insert-only design: grades, accounts, semester metrics and yearly history."""

from pyspark.sql import DataFrame

from gradeledger.layers import first_write
from gradeledger.layers.gold import (
    filter_terms_with_average,
    filter_terms_without_average,
)
from gradeledger.layers.validation import split_valid_invalid
from gradeledger.loads.common import quarantine_grades, record_load, upsert_changes
from gradeledger.operators.dealing import PARTITION_ID_COLUMN, Dealer
from gradeledger.operators.merging import rows_with_new_keys
from gradeledger.session import run_concurrently
from gradeledger.sources.scratch import materialize
from gradeledger.sources.tables import (
    ACCOUNTS,
    FIRST_WRITES,
    LEGACY_GRADES,
    REJECTED_METRICS,
    STUDENT,
    STUDENT_HISTORY,
    STUDENT_METRICS,
    Table,
)
from gradeledger.sources.warehouse import Load, KeySelection, Warehouse


def insert_grades(load: Load, staged: DataFrame) -> DataFrame:
    """Insert valid staged grades with new keys and quarantine invalid ones. Returns the inserted rows."""
    valid, rejected = split_valid_invalid(staged, first_write.VALIDATION_RULES)
    existing = load.before.beside(LEGACY_GRADES, staged)
    inserted, _ = run_concurrently(
        load.spark,
        lambda: load.append(FIRST_WRITES, first_write.get_new_grades(existing, valid)),
        lambda: quarantine_grades(load, rejected),
    )
    return inserted


def upsert_accounts(load: Load, staged: DataFrame) -> None:
    """Upsert each staged student's `last_term` from their latest session, unless a newer session already set it."""
    upsert_changes(
        load,
        ACCOUNTS,
        first_write.compute_account_changes(
            load.before.beside(ACCOUNTS, staged), staged
        ),
    )


def insert_facts(load: Load, students: KeySelection | None = None) -> None:
    """Insert missing metrics and history rows for the selected students, or for all students by default."""
    grades = load.read(LEGACY_GRADES, students)
    terms = materialize(
        first_write.compute_term_results(
            Dealer.for_students(grades).gather(grades)
        ).drop(PARTITION_ID_COLUMN)
    )

    def insert_missing(table: Table, df: DataFrame) -> None:
        load.append(table, rows_with_new_keys(table, load.stored(table, students), df))

    def insert_metrics_and_history() -> None:
        insert_missing(STUDENT_METRICS, filter_terms_with_average(terms))
        insert_missing(
            STUDENT_HISTORY,
            first_write.build_yearly_history(load.read(STUDENT_METRICS, students)),
        )

    run_concurrently(
        load.spark,
        insert_metrics_and_history,
        lambda: load.replace(
            REJECTED_METRICS, filter_terms_without_average(terms), students
        ),
    )


def transform(load: Load, job_name: str, staged: DataFrame) -> None:
    """Load staged rows into all four tables and write an audit record under `job_name`."""
    inserted, _ = run_concurrently(
        load.spark,
        lambda: insert_grades(load, staged),
        lambda: upsert_accounts(load, staged),
    )
    run_concurrently(
        load.spark,
        lambda: insert_facts(load, load.select(inserted.select(STUDENT))),
        lambda: record_load(load, job_name, inserted),
    )


def prepare_facts(warehouse: Warehouse) -> int:
    """Backfill metrics and history if either is older than the grades table. Returns the warehouse version."""
    with warehouse.begin() as load:
        if min(
            map(load.last_written, (STUDENT_METRICS, STUDENT_HISTORY))
        ) < load.last_written(LEGACY_GRADES):
            insert_facts(load)
    return warehouse.version()
