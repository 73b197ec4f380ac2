"""Streaming job that turns raw portal responses directly into current grades and semester averages."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeledger.functions import grading
from gradeledger.functions.clock import utc_date
from gradeledger.layers.gold import AVERAGE_COLUMN, term_metric_aggregates
from gradeledger.layers.pages import PORTAL_SESSION
from gradeledger.layers.staging import CELL_NAMES, usable_rows
from gradeledger.loads.common import record_load, write_terms
from gradeledger.loads.portal import parse_and_classify_responses, quarantine_unreadable
from gradeledger.operators.merging import distinct_new_rows
from gradeledger.operators.picking import first_per_key
from gradeledger.session import run_concurrently
from gradeledger.sources.calendar import Calendar
from gradeledger.sources.inputs import Inputs
from gradeledger.sources.tables import (
    ATTEMPT,
    CORRECTED_SEMESTERS,
    PORTAL_RESPONSES,
    REJECTED_SEMESTERS,
    STAGED_GRADES,
    STUDENT,
    STUDENT_TERM,
    Table,
)
from gradeledger.sources.warehouse import Load, Warehouse
from gradeledger.streaming.backfill import backfill
from gradeledger.streaming.job import StreamJob

_CANDIDATE_COLUMNS = ("session_id", "equivalent_grade", "units")

# The min and max session id seen each day, used for partition pruning. Ids roughly increase with time, so one row
# per day identifies the periods that may hold a session's earlier responses, however long ago they were fetched.
SESSION_DAYS = Table(
    "session_days",
    {"day": "date", "first_id": "bigint", "last_id": "bigint"},
    ("day",),
    owner=None,
)
SESSION_TIMES = Table(
    "session_times",
    PORTAL_RESPONSES.narrowed([*PORTAL_SESSION, "fetched_at"]).columns,
    time="fetched_at",
)
# Deduplicated staged rows. Cells that do not affect the averages are stored only as a hash.
SESSION_GRADES = Table(
    "session_grades",
    {
        **STAGED_GRADES.narrowed([*ATTEMPT, *_CANDIDATE_COLUMNS]).columns,
        "cells_hash": "bigint",
        "fetched_at": "timestamp",
    },
    time="fetched_at",
)
CURRENT_GRADES = Table(
    "current_grades",
    STAGED_GRADES.narrowed([*ATTEMPT, *_CANDIDATE_COLUMNS, "staged_at"]).columns,
    ATTEMPT,
)
CURRENT_SEMESTERS = Table(
    "current_semesters",
    CORRECTED_SEMESTERS.narrowed(
        [*STUDENT_TERM, "subjects", "total_units", AVERAGE_COLUMN, "academic_honors"]
    ).columns,
    STUDENT_TERM,
)
REJECTED_CURRENT_SEMESTERS = Table(
    "rejected_current_semesters", REJECTED_SEMESTERS.columns, STUDENT_TERM
)


def _read_stored_sessions(load: Load, batch_sessions: DataFrame) -> list[DataFrame]:
    """Return the fetch times and the grades that earlier batches stored for this batch's sessions."""
    id_ranges = load.stored(SESSION_DAYS).agg(F.collect_list(F.struct("*"))).scalar()
    matching_days = F.filter(
        "days", lambda day: F.col("session_id").between(day["first_id"], day["last_id"])
    )
    partition_keys = batch_sessions.withColumn("days", id_ranges).select(
        STUDENT, F.explode(matching_days["day"]).alias("day")
    )
    partition_keys = partition_keys.withColumn(
        "fetched_at", F.expr("timestamp_seconds(unix_date(day) * 86400L)")
    )
    readers = (
        partial(load.before.beside, table, partition_keys)
        for table in (SESSION_TIMES, SESSION_GRADES)
    )
    return [
        df.join(batch_sessions, list(PORTAL_SESSION), "semi")
        for df in run_concurrently(load.spark, *readers)
    ]


def _update_session_days(load: Load, batch_sessions: DataFrame) -> None:
    combined = load.stored(SESSION_DAYS).union(
        batch_sessions.select(utc_date("fetched_at"), "session_id", "session_id")
    )
    id_ranges = combined.groupBy("day").agg(
        F.min("first_id").alias("first_id"), F.max("last_id").alias("last_id")
    )
    load.replace(SESSION_DAYS, id_ranges)


def _update_grades(load: Load, updates: DataFrame) -> None:
    """Merge updates into the current grades, keeping the latest per attempt, and recompute the affected terms."""
    affected_terms = load.select(updates.select(*STUDENT_TERM))
    candidates = CURRENT_GRADES.conform(updates).union(
        load.stored(CURRENT_GRADES, affected_terms)
    )
    precedence = [
        F.desc("staged_at"),
        F.desc("session_id"),
        "equivalent_grade",
        F.desc("units"),
    ]
    semesters = (
        load.replace(
            CURRENT_GRADES,
            first_per_key(candidates, ATTEMPT, precedence),
            affected_terms,
        )
        .groupBy(*STUDENT_TERM)
        .agg(F.count("*").alias("subjects"), *term_metric_aggregates())
        .withColumn("academic_honors", grading.gapless_honors(F.col(AVERAGE_COLUMN)))
    )
    write_terms(
        load, CURRENT_SEMESTERS, REJECTED_CURRENT_SEMESTERS, semesters, affected_terms
    )


def _ingest_sessions(load: Load, classified: DataFrame) -> None:
    """Append the new rows of the batch's sessions, then merge all their grades using each session's latest timestamp.

    A late response, even an empty one, advances the timestamp of its whole session. Session timestamps never
    decrease, so a superseded grade only needs re-evaluating when its own session appears in a batch.
    """
    session_key = list(PORTAL_SESSION)
    batch_sessions = load.append(
        SESSION_TIMES,
        classified.groupBy(session_key).agg(F.max("fetched_at").alias("fetched_at")),
    )
    stored_times, stored_grades = _read_stored_sessions(load, batch_sessions)
    batch_grades = SESSION_GRADES.conform(
        usable_rows(classified).withColumn("cells_hash", F.xxhash64(*CELL_NAMES))
    )
    new_grades = distinct_new_rows(
        stored_grades.drop("fetched_at"), batch_grades.drop("fetched_at")
    )
    appended_grades = load.append(
        SESSION_GRADES, new_grades.join(batch_sessions, session_key)
    )
    latest_times = (
        batch_sessions.unionByName(stored_times)
        .groupBy(session_key)
        .agg(F.max("fetched_at").alias("staged_at"))
    )
    run_concurrently(
        load.spark,
        lambda: _update_grades(
            load,
            appended_grades.unionByName(stored_grades).join(latest_times, session_key),
        ),
        lambda: _update_session_days(load, batch_sessions),
        lambda: record_load(load, "responses_to_gold", appended_grades),
    )


def _apply_responses(calendar: Calendar, load: Load, responses: DataFrame) -> None:
    classified = parse_and_classify_responses(responses, calendar)
    run_concurrently(
        load.spark,
        lambda: _ingest_sessions(load, classified),
        lambda: quarantine_unreadable(load, classified),
    )


def responses_to_gold_job(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> StreamJob:
    """Build the job that updates current grades and semester averages from responses arriving in any order."""
    process_batch = partial(_apply_responses, Inputs(spark, input_dir).calendar())
    return StreamJob(
        "responses_to_gold",
        Warehouse(spark, warehouse_dir),
        (PORTAL_RESPONSES,),
        process_batch,
    )


def stream_responses_to_gold(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stream responses into semester averages and honors, tolerating restarts and redelivery."""
    job = responses_to_gold_job(spark, input_dir, warehouse_dir)
    backfill(job, input_dir)
    return job.warehouse.read(CURRENT_SEMESTERS)
