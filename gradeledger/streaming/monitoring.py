"""Monitoring streams for the extraction service: portal health, account watermarks and incomplete requests.

None of them sets an event-time watermark, because late rows must always be counted. The two aggregations hold one
state row per hour or per student; request matching, whose state would grow with traffic, stores it in a table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeledger.functions.clock import MINUTE, time_bucket
from gradeledger.layers.fetching import CACHED_USER, PORTAL_ERROR
from gradeledger.sources.calendar import Calendar
from gradeledger.sources.inputs import Inputs
from gradeledger.sources.scratch import materialize
from gradeledger.sources.tables import (
    LOGIN_REQUESTS,
    PORTAL_RESPONSES,
    SESSION_LOGS,
    STAGED_GRADES,
    STUDENT,
    Table,
)
from gradeledger.sources.warehouse import Load, Warehouse
from gradeledger.streaming.backfill import backfill
from gradeledger.streaming.job import StreamJob

SLOW_SIGN_IN_SECONDS = 10
RESPONSE_TIMEOUT_SECONDS = 5 * MINUTE

PORTAL_HEALTH = Table(
    "portal_health",
    {
        "hour_start": "timestamp",
        "sessions": "bigint",
        "failures": "bigint",
        "cached": "bigint",
        "slow": "bigint",
        "mean_latency_sec": "double",
        "max_latency_sec": "double",
    },
    ("hour_start",),
    owner=None,
    time="hour_start",
)
ACCOUNT_WATERMARKS = Table(
    "account_watermarks",
    {
        STUDENT: "bigint",
        "last_session_id": "bigint",
        "last_staged_at": "timestamp",
        "last_term": "int",
        "highest_term": "int",
        "moved_back": "boolean",
    },
    (STUDENT,),
)
# Login and response events, without response bodies. Login events have a null response_id.
SESSION_EVENTS = Table(
    "session_events",
    {
        "session_id": "bigint",
        STUDENT: "bigint",
        "at": "timestamp",
        "response_id": "bigint",
        "term": "string",
    },
    owner="session_id",
    time="at",
)
REQUEST_COMPLETION = Table(
    "request_completion",
    {
        "session_id": "bigint",
        STUDENT: "bigint",
        "responses": "bigint",
        "terms_answered": "bigint",
        "last_fetched_at": "timestamp",
        "state": "string",
        "requested_at": "timestamp",
    },
    ("session_id",),
    time="requested_at",
)


def portal_health_job(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> StreamJob:
    """Build the job that aggregates session logs into hourly traffic, failure and sign-in latency metrics."""

    def aggregate_by_hour(logs: DataFrame) -> DataFrame:
        latency = F.expr(
            f"if(user_category IN ('{PORTAL_ERROR}', '{CACHED_USER}'), NULL, portal_latency_sec)"
        )
        hourly_metrics = logs.groupBy(F.window("logged_at", "1 hour")).agg(
            F.count("*").alias("sessions"),
            F.count_if(F.col("user_category") == PORTAL_ERROR).alias("failures"),
            F.count_if(F.col("user_category") == CACHED_USER).alias("cached"),
            F.count_if(latency > SLOW_SIGN_IN_SECONDS).alias("slow"),
            F.avg(latency).alias("mean_latency_sec"),
            F.max(latency).alias("max_latency_sec"),
        )
        return hourly_metrics.withColumn("hour_start", F.col("window.start"))

    def upsert_metrics(load: Load, hourly_metrics: DataFrame) -> None:
        load.upsert(PORTAL_HEALTH, hourly_metrics)

    return StreamJob(
        "portal_health",
        Warehouse(spark, warehouse_dir),
        (SESSION_LOGS,),
        upsert_metrics,
        aggregate_by_hour,
        "update",
    )


def account_watermarks_job(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> StreamJob:
    """Build the job that tracks each student's last extracted term from staged rows."""

    def aggregate_by_student(staged: DataFrame) -> DataFrame:
        watermarks = staged.groupBy(STUDENT).agg(
            F.expr("max(struct(staged_at, session_id, term_code)) AS newest"),
            F.max("term_code").alias("highest_term"),
        )
        return watermarks.selectExpr(
            STUDENT,
            "newest.session_id AS last_session_id",
            "newest.staged_at AS last_staged_at",
            "newest.term_code AS last_term",
            "highest_term",
            "newest.term_code < highest_term AS moved_back",
        )

    def upsert_watermarks(load: Load, watermarks: DataFrame) -> None:
        load.upsert(ACCOUNT_WATERMARKS, watermarks)

    warehouse = Warehouse(spark, warehouse_dir)
    return StreamJob(
        "account_watermarks",
        warehouse,
        (STAGED_GRADES,),
        upsert_watermarks,
        aggregate_by_student,
        "update",
    )


def completion_states(events: DataFrame, calendar: Calendar) -> DataFrame:
    """Return each login's completion state, based on the calendar terms with a response within five minutes."""
    # Join each login on its own time bucket and the next, to avoid skew from sessions with very many responses.
    bucketed = events.withColumn("slot", time_bucket("at", RESPONSE_TIMEOUT_SECONDS))
    logins = bucketed.filter("response_id IS NULL").distinct()
    login_buckets = logins.selectExpr(
        "session_id",
        STUDENT,
        "at AS requested_at",
        "explode(array(slot, slot + 1)) AS slot",
    )
    responses = bucketed.filter("response_id IS NOT NULL").drop(STUDENT).distinct()

    within_timeout = F.expr(
        f"at BETWEEN requested_at AND requested_at + INTERVAL {RESPONSE_TIMEOUT_SECONDS} SECONDS"
    )
    answered_term = F.when(
        within_timeout & calendar.code_of("term").isNotNull(), F.col("term")
    )
    sessions = (
        login_buckets.join(responses, ["session_id", "slot"], "left")
        .groupBy("session_id", STUDENT, "requested_at")
        .agg(
            F.count_if(within_timeout).alias("responses"),
            F.size(F.collect_set(answered_term)).alias("terms_answered"),
            F.max(F.when(within_timeout, F.col("at"))).alias("last_fetched_at"),
        )
    )
    state_sql = f"""
        CASE WHEN responses = 0 THEN 'no_response'
             WHEN terms_answered = {len(calendar)} THEN 'complete'
             ELSE 'partial' END"""
    return sessions.withColumn("state", F.expr(state_sql))


def _read_events_in_window(
    load: Load, events: DataFrame, offset_seconds: int
) -> DataFrame:
    """Read all events of the same sessions up to `offset_seconds` after `events`, or before if negative.

    The result may also include events outside that window.
    """
    window_bounds = events.withColumn(
        "at", F.expr(f"explode(array(at, at + INTERVAL {offset_seconds} SECONDS))")
    )
    candidates = load.before.beside(SESSION_EVENTS, window_bounds).union(
        load.written(SESSION_EVENTS)
    )
    return candidates.join(events.select("session_id").distinct(), "session_id", "semi")


def request_completion_job(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> StreamJob:
    """Build the job that updates each login's completion state as logins and responses arrive, in either order."""
    calendar = Inputs(spark, input_dir).calendar()

    def to_session_events(requests: DataFrame, responses: DataFrame) -> DataFrame:
        login_events = requests.filter("connect_error IS NULL").selectExpr(
            "session_id", STUDENT, "requested_at AS at"
        )
        response_events = responses.selectExpr(
            "session_id", STUDENT, "fetched_at AS at", "response_id", "term"
        )
        return response_events.unionByName(login_events, allowMissingColumns=True)

    def update_affected_sessions(load: Load, events: DataFrame) -> None:
        new_events = load.append(SESSION_EVENTS, events)
        logins = materialize(
            _read_events_in_window(load, new_events, -RESPONSE_TIMEOUT_SECONDS).filter(
                "response_id IS NULL"
            )
        )
        responses = _read_events_in_window(
            load, logins, RESPONSE_TIMEOUT_SECONDS
        ).filter("response_id IS NOT NULL")
        load.upsert(
            REQUEST_COMPLETION, completion_states(logins.union(responses), calendar)
        )

    sources = (LOGIN_REQUESTS, PORTAL_RESPONSES)
    return StreamJob(
        "request_completion",
        Warehouse(spark, warehouse_dir),
        sources,
        update_affected_sessions,
        to_session_events,
    )


def stream_portal_health(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stream session logs into hourly metrics for portal traffic, failures and slow sign-ins."""
    job = portal_health_job(spark, input_dir, warehouse_dir)
    backfill(job, input_dir)
    return job.warehouse.read(PORTAL_HEALTH)


def stream_account_watermarks(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stream staged rows into each student's last extracted term, flagging watermarks that moved backwards."""
    job = account_watermarks_job(spark, input_dir, warehouse_dir)
    backfill(job, input_dir)
    return job.warehouse.read(ACCOUNT_WATERMARKS)


def stream_request_completion(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Match the login stream with the response stream to detect incomplete extractions."""
    job = request_completion_job(spark, input_dir, warehouse_dir)
    backfill(job, input_dir)
    return job.warehouse.read(REQUEST_COMPLETION).drop("requested_at")
