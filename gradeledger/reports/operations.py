"""Monitoring reports for the extraction service: load, latency, outages, errors and cache usage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeledger.functions.clock import (
    DAY,
    MINUTE,
    time_bucket,
    utc_date,
    utc_week_start,
)
from gradeledger.functions.text import message_signature
from gradeledger.layers.audit import SUCCESS
from gradeledger.layers.fetching import CACHED_USER, PORTAL_ERROR
from gradeledger.operators.intervals import covering_intervals
from gradeledger.operators.partitioning import prefilter
from gradeledger.operators.ranking import exact_percentile
from gradeledger.operators.running import as_of_join, blocks_for_skewed_keys, running
from gradeledger.sources.calendar import Calendar
from gradeledger.sources.scratch import checkpoint, materialize
from gradeledger.sources.tables import STUDENT

OUTAGE_SLOT = 10 * MINUTE
TRAILING_DAYS = 30
HEAVY_PERCENT = 1

_SLOTS_PER_BLOCK = 30 * DAY // OUTAGE_SLOT
# An HLL sketch with 2 ** 14 registers estimates distinct students with a standard error of 0.8%.
_SKETCH_BITS = 14
_LATENCY_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The rank error of `percentile_approx` is at most the group size divided by this value.
_LATENCY_ACCURACY = 5_000
# Upper bound on the gap between two timestamps. Clamping durations to it avoids overflow without changing results.
_MAX_SPAN_SECONDS = 4e11


def daily_metrics(logs: DataFrame) -> DataFrame:
    """Aggregate session volume, rows processed, latency and duration by UTC day, user category and status."""
    group_cols = ["log_date", "user_category", "status"]
    dated_logs = logs.withColumn("log_date", utc_date("logged_at"))
    metrics = dated_logs.groupBy(group_cols).agg(
        F.count("*").alias("sessions"),
        F.count_distinct(STUDENT).alias("students"),
        F.expr("coalesce(sum(rows_processed), 0) AS rows_processed"),
        F.avg("portal_latency_sec").alias("mean_latency_sec"),
        F.max("portal_latency_sec").alias("max_latency_sec"),
        F.avg("total_session_sec").alias("mean_session_sec"),
    )
    p95_durations = exact_percentile(dated_logs, group_cols, "total_session_sec", 95)
    return metrics.join(
        p95_durations.withColumnRenamed("percentile", "p95_session_sec"),
        group_cols,
        "left",
    )


def outages(logs: DataFrame) -> DataFrame:
    """Detect outages: runs of consecutive ten-minute slots in which at least half of the portal calls failed."""
    calls = logs.filter(F.col("user_category") != CACHED_USER).select(
        time_bucket("logged_at", OUTAGE_SLOT).alias("slot"),
        (F.col("user_category") == PORTAL_ERROR).alias("has_failed"),
        STUDENT,
    )
    slot_counts = calls.groupBy("slot").agg(
        F.count("*").alias("sessions"), F.count_if("has_failed").alias("failures")
    )
    month_block = F.expr(f"slot DIV {_SLOTS_PER_BLOCK}")
    down_slots = running(
        slot_counts.filter("2 * failures >= sessions"),
        [],
        ["slot"],
        month_block,
        totals={"place": "1"},
    )
    # Gaps and islands: the slot number minus its row number is constant across consecutive down slots.
    down_slots = checkpoint(down_slots.withColumn("outage", F.expr("slot - place")))

    outage_periods = down_slots.groupBy("outage").agg(
        F.timestamp_seconds(F.min("slot") * OUTAGE_SLOT).alias("outage_start"),
        F.timestamp_seconds((F.max("slot") + 1) * OUTAGE_SLOT).alias("outage_end"),
        F.sum("sessions").alias("sessions"),
        F.sum("failures").alias("failures"),
    )
    failed_calls = calls.filter("has_failed").distinct().join(down_slots, "slot")
    affected_counts = failed_calls.groupBy("outage").agg(
        F.count_distinct(STUDENT).alias("students_hit")
    )
    return outage_periods.join(affected_counts, "outage").drop("outage")


def summarize_errors(errors: DataFrame) -> DataFrame:
    """Aggregate errors by message signature, ignoring case, whitespace and numbers."""
    return errors.groupBy(message_signature("error").alias("signature")).agg(
        F.count("*").alias("errors"),
        F.count_distinct(STUDENT).alias("students"),
        F.min("logged_at").alias("first_seen"),
        F.max("logged_at").alias("last_seen"),
        F.expr("min(struct(logged_at, log_id)).log_id AS example_log_id"),
    )


def match_errors_to_sessions(errors: DataFrame, logs: DataFrame) -> DataFrame:
    """Match each error to the student's session active at that time, breaking ties by earliest end time."""
    duration_expr = f"least(greatest(total_session_sec, 0), {_MAX_SPAN_SECONDS})"
    session_intervals = logs.selectExpr(
        STUDENT,
        f"unix_micros(logged_at) - bigint(round({duration_expr} * 1000)) * 1000 AS start",
        "unix_micros(logged_at) AS stop",
        "struct(logged_at, log_id, user_category, status) AS label",
    )
    error_events = errors.selectExpr(
        STUDENT, "log_id AS point_id", "unix_micros(logged_at) AS at"
    )
    return covering_intervals(error_events, session_intervals, STUDENT).selectExpr(
        "point_id AS error_log_id",
        STUDENT,
        "label.log_id AS session_log_id",
        "label.user_category",
        "label.status",
        "covering AS candidates",
    )


def fetch_savings(logins: DataFrame, calendar: Calendar) -> DataFrame:
    """Compare the planned portal calls of categorized logins with a full fetch, per UTC day and user category."""
    daily_calls = (
        logins.filter(F.col("user_category") != PORTAL_ERROR)
        .groupBy(utc_date("requested_at").alias("request_date"), "user_category")
        .agg(
            F.count("*").alias("requests"),
            F.count_distinct(STUDENT).alias("students"),
            (F.count("*") * len(calendar)).alias("full_calls"),
            F.sum("terms_to_fetch").alias("planned_calls"),
        )
    )
    return daily_calls.withColumn(
        "saved_share", F.expr("try_divide(full_calls - planned_calls, full_calls)")
    )


def record_ages(requests: DataFrame, staged: DataFrame) -> DataFrame:
    """Return the student's latest extraction as of each login, along with its age.

    The as-of join uses only extraction keys, so subjects need to be counted only for matched extractions.
    """
    logins = requests.selectExpr("session_id", STUDENT, "requested_at AS at")
    grade_rows = staged.selectExpr(
        STUDENT,
        "staged_at AS at",
        "session_id AS staged_session_id",
        "term_code",
        "code",
    )
    extraction_key = [STUDENT, "at", "staged_session_id"]
    extractions = materialize(grade_rows.select(extraction_key).distinct())

    event_times = logins.select(STUDENT, "at").union(extractions.select(STUDENT, "at"))
    block = blocks_for_skewed_keys(event_times, STUDENT, "unix_micros(at)")
    matched = materialize(
        as_of_join(
            logins.distinct(), extractions, [STUDENT], "at", "staged_session_id", block
        ).selectExpr(
            "session_id",
            STUDENT,
            "fact.*",
            "(unix_micros(at) - unix_micros(fact.at)) DIV 1000000 AS age_seconds",
        )
    )
    extraction_stats = (
        prefilter(grade_rows, matched.select(extraction_key), matched.count())
        .groupBy(extraction_key)
        .agg(
            F.max("term_code").alias("last_term"),
            F.count_distinct("term_code", "code").alias("subjects"),
        )
    )
    enriched = matched.join(extraction_stats, extraction_key, "left")
    return enriched.select(
        "session_id",
        STUDENT,
        "staged_session_id",
        "age_seconds",
        "last_term",
        "subjects",
    )


def active_students(logs: DataFrame) -> DataFrame:
    """Estimate distinct students per day and over a trailing 30-day window by merging daily HLL sketches."""
    daily_sketches = logs.groupBy(utc_date("logged_at").alias("seen_on")).agg(
        F.count("*").alias("sessions"),
        F.hll_sketch_agg(STUDENT, _SKETCH_BITS).alias("sketch"),
    )
    exploded = daily_sketches.selectExpr(
        "*", f"explode(sequence(0, {TRAILING_DAYS - 1})) AS age"
    )
    windows = exploded.groupBy(F.date_add("seen_on", "age").alias("log_date")).agg(
        F.expr("max(if(age = 0, sessions, NULL)) AS sessions"),
        F.expr("max(if(age = 0, hll_sketch_estimate(sketch), NULL)) AS daily_students"),
        F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS trailing_students"),
    )
    return windows.filter("sessions IS NOT NULL")


def weekly_latency(logs: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 login latency of successful portal calls, per week and user category."""
    calls = logs.filter(
        f"status = '{SUCCESS}' AND user_category <> '{CACHED_USER}' AND portal_latency_sec IS NOT NULL"
    )
    weekly_stats = calls.groupBy(
        utc_week_start("logged_at").alias("week_start"), "user_category"
    ).agg(
        F.count("*").alias("sessions"),
        F.percentile_approx(
            "portal_latency_sec", list(_LATENCY_QUANTILES.values()), _LATENCY_ACCURACY
        ).alias("found"),
    )
    quantile_exprs = (
        f"found[{index}] AS {name}" for index, name in enumerate(_LATENCY_QUANTILES)
    )
    return weekly_stats.selectExpr(
        "week_start", "user_category", "sessions", *quantile_exprs
    )


def heavy_accounts(staged: DataFrame) -> DataFrame:
    """Return the students who account for at least one percent of the staged rows.

    A session's rows are co-located and aggregated map-side, so exact counts cost no more than a sketch.
    """
    counts = staged.groupBy(STUDENT).agg(F.count("*").alias("estimated_rows"))
    with_total = counts.withColumn("total_rows", staged.agg(F.count("*")).scalar())
    return with_total.filter(f"estimated_rows * 100 >= total_rows * {HEAVY_PERCENT}")
