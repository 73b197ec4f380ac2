"""Streaming job that tracks each attempt's grade changes as versions with validity intervals (SCD Type 2)."""

from pyspark.sql import DataFrame, SparkSession

from gradeledger.layers.corrected import detect_grade_changes
from gradeledger.layers.sessions import Backlog
from gradeledger.loads.rewind import overtaking_rows, with_rewind_point
from gradeledger.session import run_concurrently
from gradeledger.sources.scratch import materialize
from gradeledger.sources.tables import ATTEMPT, SESSION_ORDER, STAGED_GRADES, Table
from gradeledger.sources.warehouse import Load, Warehouse
from gradeledger.streaming.backfill import backfill
from gradeledger.streaming.job import StreamJob

# A late-arriving session can split any run of equal grades, so store every session's grade, not only the changes.
GRADE_OBSERVATIONS = Table(
    "grade_observations",
    STAGED_GRADES.narrowed([*ATTEMPT, *SESSION_ORDER, "equivalent_grade"]).columns,
    time="staged_at",
)
GRADE_TIMELINE = Table(
    "grade_timeline",
    {
        **STAGED_GRADES.narrowed(ATTEMPT).columns,
        "entry_number": "int",
        "equivalent_grade": "double",
        "previous_grade": "double",
        "session_id": "bigint",
        "valid_from": "timestamp",
        "valid_to": "timestamp",
    },
    (*ATTEMPT, "entry_number"),
)


def _rebuild_version_chains(load: Load, staged: DataFrame) -> None:
    """Rebuild each affected student's history from the versions that were valid before the earliest new session.

    Only versions that are new, invalidated or assigned a different `valid_to` are written.
    """
    new_observations = load.append(
        GRADE_OBSERVATIONS,
        staged.filter("equivalent_grade IS NOT NULL"),
        staged.count(),
    )
    stored_versions = with_rewind_point(
        load.before.beside(GRADE_TIMELINE, new_observations), new_observations
    )
    affected_versions, backlog = run_concurrently(
        load.spark,
        lambda: materialize(
            stored_versions.filter("(valid_to < rewind_to) IS NOT TRUE")
        ),
        lambda: Backlog(
            new_observations.union(
                overtaking_rows(load, GRADE_OBSERVATIONS, new_observations)
            )
        ),
    )
    base_versions = affected_versions.filter("valid_from < rewind_to").drop(
        "valid_to", "rewind_to"
    )
    changes = materialize(
        detect_grade_changes(base_versions, backlog).withColumnRenamed(
            "staged_at", "valid_from"
        )
    )

    version_key = list(GRADE_TIMELINE.key)
    end_times = changes.filter("entry_number > 1").selectExpr(
        *ATTEMPT, "entry_number - 1 AS entry_number", "valid_from AS valid_to"
    )
    stale_versions = affected_versions.filter(
        "valid_from >= rewind_to OR valid_to IS NOT NULL"
    )
    to_replace = load.select(
        stale_versions.select(version_key).union(end_times.select(version_key))
    )
    versions = changes.unionByName(
        base_versions.join(to_replace.keys, version_key, "semi")
    )
    load.replace(
        GRADE_TIMELINE, versions.join(end_times, version_key, "left"), to_replace
    )


def grade_timeline_job(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> StreamJob:
    """Build the job that updates the grade timeline from staged rows arriving in any order."""
    return StreamJob(
        "grade_timeline",
        Warehouse(spark, warehouse_dir),
        (STAGED_GRADES,),
        _rebuild_version_chains,
    )


def stream_grade_timeline(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Track every grade change in the extraction stream, applying late-arriving sessions in event-time order."""
    job = grade_timeline_job(spark, input_dir, warehouse_dir)
    backfill(job, input_dir)
    return job.warehouse.read(GRADE_TIMELINE)
