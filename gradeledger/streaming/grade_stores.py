"""Streaming jobs that load staged rows into the two grade stores and their derived tables.

Each job produces the same final tables regardless of batch boundaries, arrival order or redeliveries.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeledger.layers import bronze, first_write
from gradeledger.layers.gold import filter_terms_without_average
from gradeledger.layers.sessions import summarize_sessions, with_session_level
from gradeledger.layers.validation import split_valid_invalid
from gradeledger.loads.common import (
    append_new_rows,
    open_warehouse,
    quarantine_grades,
    record_load,
)
from gradeledger.loads.first_write import prepare_facts, upsert_accounts
from gradeledger.loads.versioned import (
    append_all_sessions,
    prepare_layers,
    refresh_layers,
)
from gradeledger.operators.dealing import Dealer, copartitioned_join_key
from gradeledger.operators.filtering import KeyBloomFilter
from gradeledger.operators.merging import rows_with_new_keys
from gradeledger.operators.picking import first_per_key
from gradeledger.operators.running import blocks_for_skewed_keys
from gradeledger.reports.records import insert_only_overview
from gradeledger.session import run_concurrently
from gradeledger.sources.inputs import Inputs
from gradeledger.sources.scratch import materialize
from gradeledger.sources.tables import (
    FIRST_WRITES,
    GRADE_VERSIONS,
    LEGACY_GRADES,
    RECEIVED_GRADES,
    REJECTED_METRICS,
    SESSION,
    STAGED_GRADES,
    STUDENT,
    STUDENT_ACCOUNTS,
    STUDENT_HISTORY,
    STUDENT_METRICS,
    STUDENT_TERM,
    Table,
)
from gradeledger.sources.warehouse import Load, Warehouse
from gradeledger.streaming.backfill import backfill
from gradeledger.streaming.job import StreamJob

# The terms seen so far in each session, used to derive its academic levels.
SESSION_TERMS = Table(
    "session_terms",
    STAGED_GRADES.narrowed([*SESSION, "term_code"]).columns,
    time="staged_at",
)
# Streamed rows record their source session, so the stream can update them without touching other rows.
STREAMED_METRICS = STUDENT_METRICS.extended(staged_at="timestamp", session_id="bigint")
STREAMED_HISTORY = STUDENT_HISTORY.extended(session_id="bigint")

_MARKS_FIRST_TIE_BREAK = (
    "code",
    "units",
    "final_average",
    "equivalent_grade",
    "program",
    "descriptive",
    "remarks",
)

# Approximate memory footprint of a grade row, including its string columns, relative to a narrow row.
_GRADE_WEIGHT = 2


def _apply_versioned(load: Load, staged: DataFrame) -> None:
    affected_students = append_all_sessions(load, staged)
    run_concurrently(
        load.spark,
        lambda: refresh_layers(load, students=affected_students),
        lambda: record_load(
            load, "standard_transform_stream", load.written(RECEIVED_GRADES)
        ),
    )


def standard_transform_job(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> StreamJob:
    """Build a job that replays sessions into bronze chronologically and refreshes their students' silver and gold."""
    warehouse = open_warehouse(Inputs(spark, input_dir, warehouse_dir), GRADE_VERSIONS)
    prepare_layers(warehouse, catch_up=refresh_layers)
    return StreamJob(
        "standard_transform", warehouse, (STAGED_GRADES,), _apply_versioned
    )


def _upsert_earliest(
    load: Load, staged: DataFrame, tie_break: Sequence[str] = _MARKS_FIRST_TIE_BREAK
) -> DataFrame:
    """Upsert the earliest row per key. It may replace a row from a later session, but never an imported row.

    An existing row is also rewritten when new rows from its session change its level. Returns the written rows.
    """
    valid, invalid = split_valid_invalid(staged, first_write.VALIDATION_RULES)
    new_terms, known_terms, students, _ = run_concurrently(
        load.spark,
        lambda: append_new_rows(load, SESSION_TERMS, valid),
        lambda: load.before.beside(SESSION_TERMS, valid),
        lambda: load.select(valid.select(STUDENT)),
        lambda: quarantine_grades(load, invalid),
    )
    existing = load.stored(FIRST_WRITES, students).withColumnRenamed(
        "academic_level", "stored_level"
    )
    terms = materialize(first_write.find_candidate_terms(existing, valid))
    term_count, row_count = terms.selectExpr(
        "count(*)", "coalesce(sum(row_count), 0)"
    ).first()
    term_filter = KeyBloomFilter(terms.select(*STUDENT_TERM), term_count)
    matched, unmatched = term_filter.split(
        existing.filter("staged_at IS NOT NULL").withColumn("is_stored", F.lit(True))
    )
    updated_session_rows = KeyBloomFilter(
        new_terms.select(*SESSION), new_terms.count()
    ).passing(unmatched)
    # Imported rows have a null timestamp and sort first. They are never rewritten, so only their keys are needed.
    imported_keys = term_filter.passing(
        existing.filter("staged_at IS NULL").select(*FIRST_WRITES.key)
    )
    existing_candidates = matched.unionByName(updated_session_rows).unionByName(
        imported_keys, allowMissingColumns=True
    )
    candidates = term_filter.passing(valid).unionByName(
        existing_candidates, allowMissingColumns=True
    )
    order_by = [F.asc_nulls_first("staged_at"), "session_id", *tie_break, "is_stored"]
    skew_block = blocks_for_skewed_keys(terms, STUDENT, "term_code", weight="row_count")
    if skew_block is not None:
        # Deduplicate skewed accounts by key first, so that each fits in a single task.
        deduplicated = first_per_key(
            candidates.filter(skew_block.isNotNull()), FIRST_WRITES.key, order_by
        )
        candidates = candidates.filter(skew_block.isNull()).unionByName(deduplicated)
    partitioner = Dealer.for_count(
        load.spark,
        (row_count + updated_session_rows.count()) * _GRADE_WEIGHT,
        load.before.layout.buckets,
    )
    partitioned = partitioner.deal(candidates)
    earliest = first_per_key(
        partitioned, copartitioned_join_key(FIRST_WRITES.key, partitioned), order_by
    ).filter("staged_at IS NOT NULL")
    sessions = partitioner.deal(summarize_sessions(new_terms.union(known_terms)))
    with_level = with_session_level(earliest.hint("shuffle_hash"), sessions)
    return load.upsert(
        FIRST_WRITES,
        with_level.filter(
            "is_stored IS NULL OR academic_level IS DISTINCT FROM stored_level"
        ),
    )


def first_write_job(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> StreamJob:
    """Build a job that loads the first-write store, keeping the earliest staged grade regardless of arrival order."""
    warehouse = open_warehouse(Inputs(spark, input_dir, warehouse_dir), LEGACY_GRADES)
    return StreamJob("first_write", warehouse, (STAGED_GRADES,), _upsert_earliest)


def _recompute_facts(load: Load, written_grades: DataFrame) -> None:
    """Recompute the streamed metrics and history for the students in `written_grades`.

    Each grade records its session, so the grades alone determine what each session would have seen and inserted.
    """
    students = load.select(written_grades.select(STUDENT))
    grades = load.read(FIRST_WRITES, students)
    partitioner = Dealer.for_students(grades, load.before.layout.buckets, _GRADE_WEIGHT)

    def replace_streamed_rows(table: Table, recomputed: DataFrame) -> DataFrame:
        seed_rows = load.stored(table, students).filter("session_id IS NULL")
        new_rows = rows_with_new_keys(
            table, partitioner.deal(seed_rows).hint("merge"), recomputed
        ).select(*seed_rows.columns)
        return load.replace(
            table, partitioner.deal(seed_rows.union(new_rows)), students
        )

    def refresh_metrics_and_history() -> None:
        metrics = replace_streamed_rows(
            STREAMED_METRICS,
            first_write.compute_initial_metrics(partitioner.gather(grades)),
        )
        replace_streamed_rows(
            STREAMED_HISTORY,
            first_write.build_initial_history(partitioner.deal(metrics)),
        )

    without_average = filter_terms_without_average(
        first_write.compute_term_results(grades)
    )
    run_concurrently(
        load.spark,
        refresh_metrics_and_history,
        lambda: load.replace(REJECTED_METRICS, without_average, students),
    )


def _apply_inverted(load: Load, staged: DataFrame) -> None:
    run_concurrently(
        load.spark,
        lambda: _recompute_facts(
            load, _upsert_earliest(load, staged, bronze.TIE_BREAK_COLUMNS)
        ),
        lambda: upsert_accounts(load, staged),
    )


def inverted_transform_job(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> StreamJob:
    """Build a job that maintains insert-only grades, accounts, metrics and history as if sessions arrived in order."""
    warehouse = open_warehouse(
        Inputs(spark, input_dir, warehouse_dir), LEGACY_GRADES, STUDENT_ACCOUNTS
    )
    prepare_facts(warehouse)
    return StreamJob("inverted_transform", warehouse, (STAGED_GRADES,), _apply_inverted)


def stream_inverted_transform(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run the full insert-only transformation as a stream, correcting results for late-arriving sessions.

    Returns each term's metrics, with their source session and the corresponding year and account values.
    """
    job = inverted_transform_job(spark, input_dir, warehouse_dir)
    backfill(job, input_dir)
    report_tables = (STREAMED_METRICS, LEGACY_GRADES, STUDENT_HISTORY, STUDENT_ACCOUNTS)
    return insert_only_overview(*map(job.warehouse.snapshot().read, report_tables))


def streamed_first_writes(warehouse: Warehouse) -> DataFrame:
    """Return the grades that sessions added to the first-write store, each with its source session."""
    streamed_grades = warehouse.read(FIRST_WRITES).filter("staged_at IS NOT NULL")
    grade_columns = ("code", "units", "final_average", "equivalent_grade")
    return streamed_grades.select(
        *FIRST_WRITES.key, *grade_columns, "session_id", "staged_at"
    )
