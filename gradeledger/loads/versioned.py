"""Write the four layers of the versioned design: bronze, silver, semesters and years.

Each staged row is processed exactly once, regardless of which job or stream loads it or how batches overlap. Sessions
are applied chronologically: if one arrives late, the student's later sessions are rolled back and replayed.

A derived table is updated in one of two ways. A *merge* upserts using the table's update rule and never
deletes; a *refresh* overwrites all of a student's rows and always matches a full rebuild. Both recompute only
the students whose bronze rows changed.
"""

from collections.abc import Callable, Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeledger.layers import bronze, gold, silver
from gradeledger.layers.replay import replayed_versions
from gradeledger.layers.sessions import Backlog
from gradeledger.loads.common import upsert_changes, write_terms
from gradeledger.loads.receipts import receive_grades
from gradeledger.loads.rewind import overtaking_rows
from gradeledger.operators.dealing import Dealer
from gradeledger.session import run_concurrently
from gradeledger.sources.scratch import materialize
from gradeledger.sources.tables import (
    ACADEMIC_YEARS,
    BRONZE,
    GRADE_VERSIONS,
    RECEIVED_GRADES,
    REJECTED_SEMESTERS,
    SEMESTER_CHANGES,
    SEMESTRAL_GRADES,
    SESSION,
    SILVER_HISTORY,
    STUDENT,
    UNLEVELED_GRADES,
    Table,
)
from gradeledger.sources.warehouse import Load, KeySelection, Warehouse

DERIVED_TABLES = (SILVER_HISTORY, SEMESTRAL_GRADES, ACADEMIC_YEARS)


def append_latest_sessions(load: Load, staged: DataFrame) -> KeySelection:
    """Append the versions of each student's latest session to bronze. Return the students whose versions changed."""

    def assign_versions(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        return bronze.load_latest_sessions(
            existing, incoming, load.before.layout.buckets
        ).added

    return _ingest_new_rows(
        load, materialize(Backlog(staged).newest_as_staged()), assign_versions
    )


def append_all_sessions(load: Load, staged: DataFrame) -> KeySelection:
    """Append the versions of every session chronologically. Return the students whose versions changed."""
    return _ingest_new_rows(
        load,
        staged,
        lambda existing, incoming: replayed_versions(existing, Backlog(incoming)),
    )


def _ingest_new_rows(
    load: Load,
    staged: DataFrame,
    assign_versions: Callable[[DataFrame, DataFrame], DataFrame],
) -> KeySelection:
    """Record previously unseen rows and write the versions that `assign_versions` builds from them."""
    incoming = receive_grades(load, staged)
    existing, later_rows = run_concurrently(
        load.spark,
        lambda: load.before.beside(BRONZE, incoming),
        lambda: overtaking_rows(load, RECEIVED_GRADES, incoming),
    )
    if not later_rows.isEmpty():
        return _replay_sessions(load, existing, Backlog(incoming.union(later_rows)))
    if not load.has_written(BRONZE):
        load.append(BRONZE, assign_versions(existing, incoming))
    return load.select(load.written(BRONZE).select(STUDENT))


def _replay_sessions(load: Load, existing: DataFrame, backlog: Backlog) -> KeySelection:
    """Roll back the versions of backlog sessions that were applied out of order, then replay the backlog in order."""
    # Imported versions have no session. They bypass the joins, which would shuffle them by student alone.
    imported = existing.filter("session_id IS NULL")
    session_versions = existing.filter("session_id IS NOT NULL")
    unaffected = imported.unionByName(
        session_versions.join(backlog.sessions, list(SESSION), "anti")
    )
    replayed, rolled_back = run_concurrently(
        load.spark,
        lambda: replayed_versions(unaffected, backlog),
        lambda: load.select(
            session_versions.join(backlog.sessions, list(SESSION), "semi").select(
                *BRONZE.key
            )
        ),
    )
    written = load.replace(BRONZE, replayed, rolled_back)
    return load.select(written.select(STUDENT).union(rolled_back.keys.select(STUDENT)))


def _read_bronze_store(
    load: Load, students: KeySelection | None
) -> bronze.BucketedStore:
    """Read all of bronze, or materialize the selected students' rows so that bronze is scanned only once."""
    versions = (
        materialize(load.read(GRADE_VERSIONS, students))
        if students
        else load.read(GRADE_VERSIONS)
    )
    return bronze.BucketedStore(
        versions,
        Dealer.for_students(
            versions, load.before.layout.buckets, silver.VERSION_WEIGHT
        ),
    )


def refresh_layers(
    load: Load,
    layers: Collection[Table] = DERIVED_TABLES,
    students: KeySelection | None = None,
) -> None:
    """Rebuild derived tables from bronze, for all students or only for the selected ones."""
    store = _read_bronze_store(load, students)
    current = store.current()

    def refresh_gold() -> None:
        terms, writes = gold.compute_term_results(store), []
        if SEMESTRAL_GRADES in layers:
            terms = materialize(terms)
            counted_terms = store.dealer.deal(terms.filter("is_counted"))
            writes.append(
                lambda: write_terms(
                    load, SEMESTRAL_GRADES, REJECTED_SEMESTERS, counted_terms, students
                )
            )
        if ACADEMIC_YEARS in layers:
            writes.append(
                lambda: load.replace(
                    ACADEMIC_YEARS,
                    gold.roll_up_years(store.dealer.deal(terms)),
                    students,
                )
            )
        run_concurrently(load.spark, *writes)

    steps = (
        [refresh_gold] if SEMESTRAL_GRADES in layers or ACADEMIC_YEARS in layers else []
    )
    if SILVER_HISTORY in layers:
        steps.append(
            lambda: load.replace(
                SILVER_HISTORY, silver.build_nested_history(current), students
            )
        )
        steps.append(
            lambda: load.replace(
                UNLEVELED_GRADES, silver.find_grades_without_level(current), students
            )
        )
    run_concurrently(load.spark, *steps)


def merge_layers(
    load: Load,
    layers: Collection[Table] = DERIVED_TABLES,
    students: KeySelection | None = None,
    average_bronze: bool = False,
) -> None:
    """Merge bronze into silver, then silver into the semester table, then semesters into the yearly table.

    Silver never deletes rows, so a superseded grade can remain and affect averages. With `average_bronze`,
    semester averages are computed from bronze instead. If `students` is given, only those are processed.
    """
    store = _read_bronze_store(load, students)
    current = store.current()

    def merge_table(
        table: Table,
        compute_changes: Callable[[DataFrame, DataFrame], DataFrame],
        source: DataFrame,
    ) -> None:
        # Force a sort-merge join: silver's arrays compress so well that Spark, going by file size, would broadcast gigabytes.
        target = store.dealer.deal(load.stored(table, students)).hint("merge")
        upsert_changes(load, table, compute_changes(target, source))

    def merge_silver() -> None:
        if SILVER_HISTORY in layers:
            run_concurrently(
                load.spark,
                lambda: merge_table(
                    SILVER_HISTORY,
                    silver.history_changes,
                    silver.build_nested_history(current),
                ),
                lambda: load.replace(
                    UNLEVELED_GRADES,
                    silver.find_grades_without_level(current),
                    students,
                ),
            )

    def merge_gold(terms: DataFrame) -> None:
        if SEMESTRAL_GRADES in layers:
            terms = materialize(terms)
            run_concurrently(
                load.spark,
                lambda: merge_table(
                    SEMESTRAL_GRADES,
                    gold.semester_changes,
                    store.dealer.deal(gold.filter_terms_with_average(terms)),
                ),
                lambda: load.replace(
                    REJECTED_SEMESTERS,
                    gold.filter_terms_without_average(terms),
                    students,
                ),
            )
        if ACADEMIC_YEARS in layers:
            years = store.versions.select(STUDENT, "school_year").distinct()
            yearly_rollup = gold.roll_up_merged_semesters(
                load.read(SEMESTRAL_GRADES, students), years, store.dealer
            )
            merge_table(ACADEMIC_YEARS, gold.year_changes, yearly_rollup)

    if average_bronze:
        run_concurrently(
            load.spark,
            merge_silver,
            lambda: merge_gold(gold.compute_term_results(store).filter("is_counted")),
        )
    else:
        merge_silver()
        if SEMESTRAL_GRADES in layers or ACADEMIC_YEARS in layers:
            merge_gold(
                gold.compute_terms_from_history(
                    load.read(SILVER_HISTORY, students), store.versions, store.dealer
                )
            )


def append_semester_changes(
    load: Load, students: KeySelection, month: date | None
) -> None:
    """Append the semester rows upserted by this load to the change feed, with their previous average and honors."""
    join_key = list(SEMESTRAL_GRADES.key)
    old_value_exprs = (
        f"{gold.AVERAGE_COLUMN} AS old_average",
        "academic_honors AS old_honors",
    )
    old_values = load.stored(SEMESTRAL_GRADES, students).selectExpr(
        *join_key, *old_value_exprs
    )
    changes = load.written(SEMESTRAL_GRADES.extended(action="string")).join(
        old_values, join_key, "left"
    )
    load.append(SEMESTER_CHANGES, changes.withColumn("load_month", F.lit(month)))


def prepare_layers(
    warehouse: Warehouse,
    layers: Collection[Table] = DERIVED_TABLES,
    catch_up: Callable[[Load, Collection[Table]], None] = merge_layers,
) -> int:
    """Build missing derived tables and update those that lag behind bronze.

    Return the version before stale tables were updated, which jobs use as the baseline for reporting changes.
    """
    with warehouse.begin() as load:
        if missing_tables := [
            table for table in layers if not load.last_written(table)
        ]:
            refresh_layers(load, missing_tables)
    with warehouse.begin() as load:
        if stale_tables := [
            table
            for table in layers
            if load.last_written(table) < load.last_written(BRONZE)
        ]:
            catch_up(load, stale_tables)
    return load.version - 1
