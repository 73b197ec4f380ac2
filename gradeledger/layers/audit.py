"""Build the audit rows that loads append to the session log and the error log."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradeledger.functions.envelope import MALFORMED
from gradeledger.layers.fetching import (
    CACHED_USER,
    NEW_USER,
    PORTAL_ERROR,
    RETURNING_USER,
)
from gradeledger.layers.staging import BAD_HEADER, UNKNOWN_TERM
from gradeledger.sources.tables import STUDENT

SUCCESS = "SUCCESS"
FAILURE_PREFIX = "Connection Failed: "
FAILURE_TEXT_LENGTH = 50

_NUM_ID_SEQUENCES = 4_096


def to_log_rows(entries: DataFrame, key_col: str, last_id: int) -> DataFrame:
    """Add a `logged_at` timestamp and a `log_id` greater than `last_id` to each entry.

    Ids come from interleaved sequences that are numbered in parallel. They are deterministic for a given set of
    entries, so a retried task assigns the same ids.
    """
    sequence_id = F.pmod(F.xxhash64(key_col), F.lit(_NUM_ID_SEQUENCES))
    row_index = (
        F.row_number()
        .over(Window.partitionBy(sequence_id).orderBy(key_col))
        .cast("bigint")
        - 1
    )
    log_id = row_index * _NUM_ID_SEQUENCES + sequence_id + (last_id + 1)
    return entries.withColumns({"log_id": log_id, "logged_at": F.current_timestamp()})


def build_error_entries(classified_responses: DataFrame) -> DataFrame:
    """Build one entry, with a `reason`, per response that is malformed or has unusable grade rows."""
    message_expr = f"""
        CASE fate WHEN '{UNKNOWN_TERM}' THEN concat('Term is not in the calendar: ', coalesce(term, '(none)'))
                  WHEN '{BAD_HEADER}' THEN concat('Grade table has unexpected headers in term ', term_code)
                  ELSE 'Reply is not a readable JSON envelope' END"""
    failed_responses = classified_responses.filter(
        f"outcome = '{MALFORMED}' OR fate IN ('{UNKNOWN_TERM}', '{BAD_HEADER}')"
    )
    error_exprs = ("coalesce(fate, outcome) AS reason", f"{message_expr} AS error")
    return failed_responses.selectExpr(
        "response_id", STUDENT, "fetched_at", *error_exprs
    ).distinct()


def categorize_uncached_logins(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Deduplicate logins and assign a `user_category` for the versioned design, which always calls the portal."""
    category_expr = f"""
        CASE WHEN connect_error IS NOT NULL THEN '{PORTAL_ERROR}'
             WHEN has_account THEN '{RETURNING_USER}'
             ELSE '{NEW_USER}' END"""
    logins = requests.distinct().join(
        accounts.selectExpr(STUDENT, "true AS has_account"), STUDENT, "left"
    )
    return logins.selectExpr(
        *requests.columns,
        f"{category_expr} AS user_category",
        "CAST(NULL AS int) AS watermark",
    )


def build_session_entries(
    logins: DataFrame, responses: DataFrame, staged: DataFrame, served: DataFrame
) -> DataFrame:
    """Build one entry per categorized login, excluding logins that the portal rejected.

    `staged` contains the rows extracted by the sessions, and `served` the semester rows shown to students.
    No end time is recorded for a login served from stored rows, so its session duration is null.
    """
    end_times = responses.groupBy("session_id").agg(
        F.max("fetched_at").alias("ended_at")
    )
    last_terms = staged.groupBy("session_id").agg(F.max("term_code").alias("last_term"))
    served_counts = served.groupBy(STUDENT).agg(F.count("*").alias("served_rows"))
    is_failed = f"user_category = '{PORTAL_ERROR}'"
    is_cached = f"user_category = '{CACHED_USER}'"
    duration_expr = "(unix_micros(ended_at) - unix_micros(requested_at)) / 1e6"
    return (
        logins.join(end_times, "session_id", "left")
        .filter(f"{is_failed} OR {is_cached} OR ended_at IS NOT NULL")
        .join(last_terms, "session_id", "left")
        .join(served_counts, STUDENT, "left")
        .selectExpr(
            "session_id",
            STUDENT,
            "user_category",
            f"if({is_failed} OR {is_cached}, 0, portal_latency_sec) AS portal_latency_sec",
            f"CASE WHEN {is_failed} THEN 0 WHEN NOT {is_cached} THEN {duration_expr} END AS total_session_sec",
            f"if({is_failed}, 0, coalesce(served_rows, 0)) AS rows_processed",
            f"CASE WHEN {is_failed} THEN 0 WHEN {is_cached} THEN watermark ELSE last_term END AS last_term",
            f"if({is_failed}, '{FAILURE_PREFIX}' || left(connect_error, {FAILURE_TEXT_LENGTH}), '{SUCCESS}') AS status",
        )
    )
