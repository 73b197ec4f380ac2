"""Jobs for the corrected design, which versions and counts each subject attempt separately."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeledger.layers import corrected
from gradeledger.layers.sessions import Backlog, get_first_years
from gradeledger.layers.validation import split_valid_invalid
from gradeledger.loads.common import (
    load_once,
    open_warehouse,
    quarantine_grades,
    write_terms,
)
from gradeledger.plans.served import corrected_semesters, corrected_versions
from gradeledger.session import run_concurrently
from gradeledger.sources import tables
from gradeledger.sources.inputs import Inputs
from gradeledger.sources.scratch import materialize
from gradeledger.sources.tables import (
    ATTEMPT,
    ATTEMPT_VERSIONS,
    GRADE_VERSIONS,
    SESSION,
    SESSION_ORDER,
    STUDENT,
    VERSIONED_SESSIONS,
)
from gradeledger.sources.warehouse import Load


def _split_late_sessions(
    load: Load, accepted: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into on-time rows, which can extend a student's version history, and late-arriving rows.

    Rows of already versioned sessions older than the student's latest session are excluded from both.
    New on-time sessions are appended to `VERSIONED_SESSIONS`.
    """
    session_key = list(SESSION)
    sort_key = F.struct(*SESSION_ORDER)
    incoming = materialize(accepted.select(session_key).distinct())
    existing = load.before.beside(VERSIONED_SESSIONS, incoming, onward=True)
    watermarks = existing.groupBy(STUDENT).agg(F.max(sort_key).alias("newest"))
    stale = incoming.join(watermarks, STUDENT).filter(sort_key < F.col("newest"))
    load.append(
        VERSIONED_SESSIONS,
        incoming.join(stale, session_key, "anti").join(existing, session_key, "anti"),
    )
    late = accepted.join(stale.join(existing, session_key, "anti"), session_key, "semi")
    return accepted.join(stale, session_key, "anti"), late.withColumn(
        "reason", F.lit("overtaken_session")
    )


def bronze_load_corrected(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Version all staged sessions by student, term and subject, so retakes do not create spurious versions.

    New versions extend the grade store's version history, in a table whose key includes the subject code.
    Replayed sessions add no rows, and late-arriving sessions are quarantined.
    Only the staged students' buckets are read. Returns the appended versions.
    """
    inputs = Inputs(spark, input_dir, warehouse_dir)
    warehouse = open_warehouse(inputs, GRADE_VERSIONS)
    staged = inputs.read(tables.STAGED_GRADES)
    accepted, rejected = split_valid_invalid(staged, corrected.VALIDATION_RULES)
    base_version = warehouse.version()

    def append_versions(load: Load, rows: DataFrame) -> None:
        students = load.select(staged.select(STUDENT))
        stored = corrected.union_versions(
            load.stored(GRADE_VERSIONS, students),
            load.stored(ATTEMPT_VERSIONS, students),
        )
        new_versions = corrected.build_new_attempt_versions(
            stored, Backlog(rows), get_first_years(stored, staged)
        )
        load.append(ATTEMPT_VERSIONS, new_versions)

    def process_batch(load: Load) -> None:
        on_time, late = _split_late_sessions(load, accepted)
        quarantined = rejected.unionByName(late)
        run_concurrently(
            spark,
            lambda: append_versions(load, on_time),
            lambda: quarantine_grades(load, quarantined),
        )

    load_once(warehouse, "attempt-versions", [staged], process_batch)
    return (
        warehouse.snapshot()
        .last_added(ATTEMPT_VERSIONS, after=base_version)
        .select(
            *ATTEMPT,
            "entry_number",
            "equivalent_grade",
            "previous_grade",
            "academic_level",
            "session_id",
            "staged_at"
        )
    )


def bronze_repair(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write a copy of the grade store without the spurious versions caused by retakes and shifted ordinals."""
    inputs = Inputs(spark, input_dir, warehouse_dir)
    with open_warehouse(inputs, GRADE_VERSIONS).begin() as load:
        return load.replace(
            tables.REPAIRED_VERSIONS,
            corrected.repair_versions(load.stored(GRADE_VERSIONS)),
        )


def semestral_grades_corrected(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build semester averages that count every attempt once, cover all years and have no honors gap."""
    inputs = Inputs(spark, input_dir, warehouse_dir)
    with open_warehouse(inputs, GRADE_VERSIONS).begin() as load:
        term_results = materialize(
            corrected.compute_term_results(corrected_versions(inputs))
        )
        write_terms(
            load,
            tables.CORRECTED_SEMESTERS,
            tables.REJECTED_CORRECTED_SEMESTERS,
            term_results,
        )
    return load.written(tables.CORRECTED_SEMESTERS)


def academic_years_corrected(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate corrected semesters by school year, including years that have only a second semester."""
    inputs = Inputs(spark, input_dir, warehouse_dir)
    with open_warehouse(inputs, GRADE_VERSIONS).begin() as load:
        years = corrected.roll_up_years(corrected_semesters(inputs))
        return load.replace(tables.CORRECTED_YEARS, years)
