"""Write the session log, the error log and the quarantine table for page rows.

Writes are idempotent: each response and login is recorded once, even if it is redelivered or a job is rerun.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeledger.layers import audit, staging
from gradeledger.layers.pages import parse_responses
from gradeledger.operators.dealing import Dealer
from gradeledger.operators.filtering import filter_by_keys
from gradeledger.operators.merging import rows_with_new_keys
from gradeledger.operators.partitioning import has_large_group
from gradeledger.session import run_concurrently
from gradeledger.sources.calendar import Calendar
from gradeledger.sources.scratch import materialize
from gradeledger.sources.tables import (
    ERROR_AUDIT,
    RECEIVED_RESPONSES,
    REJECTED_PAGE_ROWS,
    SESSION_AUDIT,
    Table,
)
from gradeledger.sources.warehouse import Load

# A row of text cells uses about as much memory as this many narrow rows.
_CELLS_WEIGHT = 3


def parse_and_classify_responses(responses: DataFrame, calendar: Calendar) -> DataFrame:
    """Parse and classify responses, materializing the result for reuse by staging, logging and quarantine."""
    return materialize(staging.classify_rows(parse_responses(responses), calendar))


def register_new_responses(load: Load, classified: DataFrame) -> DataFrame:
    """Mark responses not seen by an earlier load as received, and return their classified rows."""
    incoming = RECEIVED_RESPONSES.conform(staging.responses_of(classified)).distinct()
    existing = load.before.beside(RECEIVED_RESPONSES, incoming)
    new_responses = load.append(
        RECEIVED_RESPONSES, rows_with_new_keys(RECEIVED_RESPONSES, existing, incoming)
    )
    return filter_by_keys(
        classified, new_responses.select("response_id"), new_responses.count(), "semi"
    )


def stage_new_responses(load: Load, classified: DataFrame) -> DataFrame:
    """Register responses not seen by an earlier load and return their staged rows."""
    partitioner = Dealer.for_count(load.spark, classified.count() * _CELLS_WEIGHT)
    all_sessions_small = not has_large_group(classified, "session_id")
    return staging.staged_rows(
        register_new_responses(load, classified),
        partitioner if all_sessions_small else None,
    )


def _append_to_log(
    load: Load, log_table: Table, entries: DataFrame, key_col: str
) -> DataFrame:
    """Append entries not already logged. A counter table tracks the last id, so only the first load scans for it."""
    counter_table = Table(f"{log_table.name}_last_id", {"log_id": "bigint"}, owner=None)
    assigned_ids = load.stored(
        counter_table if load.before.last_written(counter_table) else log_table
    )
    last_id = assigned_ids.agg(F.max("log_id")).first()[0] or 0
    entries = materialize(entries)
    new_entries = entries.join(load.before.beside(log_table, entries), key_col, "anti")
    appended = load.append(log_table, audit.to_log_rows(new_entries, key_col, last_id))
    load.replace(
        counter_table,
        appended.agg(F.coalesce(F.max("log_id"), F.lit(last_id)).alias("log_id")),
    )
    return appended


def log_errors(load: Load, classified: DataFrame) -> DataFrame:
    """Append an error row for every invalid response. Returns the appended rows."""
    return _append_to_log(
        load, ERROR_AUDIT, audit.build_error_entries(classified), "response_id"
    )


def log_sessions(
    load: Load,
    logins: DataFrame,
    responses: DataFrame,
    staged: DataFrame,
    served: DataFrame,
) -> DataFrame:
    """Append an audit row for every processed login. Returns the appended rows."""
    return _append_to_log(
        load,
        SESSION_AUDIT,
        audit.build_session_entries(logins, responses, staged, served),
        "session_id",
    )


def quarantine_unreadable(load: Load, classified: DataFrame) -> None:
    """Log invalid responses and quarantine grade rows that cannot be staged."""

    def quarantine_rows() -> None:
        rejected = staging.rejected_rows(classified)
        existing = load.before.beside(REJECTED_PAGE_ROWS, rejected)
        load.append(
            REJECTED_PAGE_ROWS,
            rows_with_new_keys(REJECTED_PAGE_ROWS, existing, rejected),
        )

    run_concurrently(load.spark, lambda: log_errors(load, classified), quarantine_rows)
