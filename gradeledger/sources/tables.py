"""Schema and key definitions for all input and warehouse tables."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

STUDENT = "student_number"


class MissingColumnsError(ValueError):
    """Raised when data is missing columns required by the table schema."""


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: name, columns with their SQL types, and primary key (empty if it has none).

    The warehouse partitions it by hash bucket of the `owner` column and by period of the `time` column, where set.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    owner: str | None = STUDENT
    time: str | None = None

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"{column} {sql_type}" for column, sql_type in self.columns.items()
        )

    def extended(self, **columns: str) -> "Table":
        """Return a copy of the table definition with the given columns appended."""
        return replace(self, columns={**self.columns, **columns})

    def narrowed(self, columns: Iterable[str]) -> "Table":
        """Return a table definition with only the given columns."""
        return Table(self.name, {column: self.columns[column] for column in columns})

    def require_columns(self, actual_columns: Iterable[str]) -> None:
        """Raise `MissingColumnsError` if any declared column is absent from `actual_columns`."""
        missing = sorted(set(self.columns) - set(actual_columns))
        if missing:
            raise MissingColumnsError(
                f"{self.name} needs the missing columns {', '.join(missing)}"
            )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns from `df` by name, in schema order and cast to their declared types."""
        actual_types = dict(df.dtypes)
        self.require_columns(actual_types)
        return df.selectExpr(
            *(
                (
                    column
                    if actual_types[column] == sql_type
                    else f"CAST({column} AS {sql_type}) AS {column}"
                )
                for column, sql_type in self.columns.items()
            )
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        return spark.sql(
            f"SELECT inline(CAST(NULL AS array<struct<{self.schema}>>)) LIMIT 0"
        )


def _array_of(**fields: str) -> str:
    return f"array<struct<{','.join(f'{name}:{sql_type}' for name, sql_type in fields.items())}>>"


STUDENT_TERM = (STUDENT, "term_code")
STUDENT_SUBJECT = (STUDENT, "code")
# One subject taken in one term. A retake is another attempt; a corrected grade is not.
ATTEMPT = (STUDENT, "term_code", "code")
# One extraction of a student's record. A student's sessions are ordered by the last two columns.
SESSION = (STUDENT, "staged_at", "session_id")
SESSION_ORDER = SESSION[1:]
VERSION_KEY = (
    STUDENT,
    "term_code",
    "subject_number",
    "equivalent_grade",
    "entry_number",
)

_STUDENT_COLUMNS = {STUDENT: "bigint", "program": "string"}
_SESSION_COLUMNS = {"session_id": "bigint", "staged_at": "timestamp"}
_RESPONSE_COLUMNS = {
    "response_id": "bigint",
    "session_id": "bigint",
    STUDENT: "bigint",
    "term": "string",
}
_LOG_COLUMNS = {"log_id": "bigint", "logged_at": "timestamp", STUDENT: "bigint"}
_GRADE_COLUMNS = {
    "subject_number": "int",
    "code": "string",
    "descriptive": "string",
    "units": "int",
    "final_average": "double",
    "equivalent_grade": "double",
    "remarks": "string",
    "semester": "int",
    "school_year": "int",
    "term_code": "int",
}
_LEVELED_GRADE_COLUMNS = {**_STUDENT_COLUMNS, "academic_level": "int", **_GRADE_COLUMNS}
_TERM_RESULT_COLUMNS = {
    **_STUDENT_COLUMNS,
    "year_level": "int",
    "general_weighted_average": "double",
    "total_units": "int",
    "academic_honors": "string",
    "term_code": "int",
    "remarks": "string",
    "semester": "int",
    "school_year": "int",
}
_REJECTED_TERM_COLUMNS = {
    STUDENT: "bigint",
    "term_code": "int",
    "total_units": "int",
    "reason": "string",
}

SUBJECT_STATES = _array_of(
    year_level="int",
    semester="int",
    school_year="int",
    subject_number="int",
    code="string",
    descriptive="string",
    equivalent_grade="decimal(9,2)",
    units="int",
    remarks="string",
    term_code="int",
    entry_number="int",
)
SEMESTER_STATES = _array_of(
    academic_level="int",
    semester="int",
    school_year="string",
    general_weighted_average="decimal(9,2)",
    total_units="int",
    academic_honors="string",
    remarks="string",
)

# Inputs.

PORTAL_RESPONSES = Table(
    "portal_responses",
    {**_RESPONSE_COLUMNS, "fetched_at": "timestamp", "body": "string"},
)
LOGIN_REQUESTS = Table(
    "login_requests",
    {
        "session_id": "bigint",
        STUDENT: "bigint",
        "requested_at": "timestamp",
        "portal_latency_sec": "double",
        "connect_error": "string",
    },
)
TERM_CALENDAR = Table(
    "term_calendar",
    {"term": "string", "semester": "int", "school_year": "int", "term_code": "int"},
    ("term",),
)
STAGED_GRADES = Table(
    "staged_grades", {**_SESSION_COLUMNS, **_STUDENT_COLUMNS, **_GRADE_COLUMNS}
)
GRADE_VERSIONS = Table(
    "grade_versions", {**_LEVELED_GRADE_COLUMNS, "entry_number": "int"}, VERSION_KEY
)
LEGACY_GRADES = Table(
    "legacy_grades", _LEVELED_GRADE_COLUMNS, (*STUDENT_TERM, "subject_number")
)
STUDENT_ACCOUNTS = Table(
    "student_accounts", {**_STUDENT_COLUMNS, "last_term": "string"}, (STUDENT,)
)
SESSION_LOGS = Table(
    "session_logs",
    {
        **_LOG_COLUMNS,
        "user_category": "string",
        "portal_latency_sec": "double",
        "total_session_sec": "double",
        "rows_processed": "int",
        "last_term": "int",
        "status": "string",
    },
    ("log_id",),
)
ERROR_LOGS = Table("error_logs", {**_LOG_COLUMNS, "error": "string"}, ("log_id",))

STORED_INPUTS = (
    GRADE_VERSIONS,
    LEGACY_GRADES,
    STUDENT_ACCOUNTS,
    SESSION_LOGS,
    ERROR_LOGS,
)

# Warehouse schemas of the stored inputs, with lineage columns for the rows that jobs add.

STAGING = Table("staging", STAGED_GRADES.columns, owner=None)
BRONZE = GRADE_VERSIONS.extended(**_SESSION_COLUMNS)
FIRST_WRITES = LEGACY_GRADES.extended(**_SESSION_COLUMNS)
SESSION_AUDIT = SESSION_LOGS.extended(session_id="bigint")
ERROR_AUDIT = replace(
    ERROR_LOGS.extended(response_id="bigint", reason="string", fetched_at="timestamp"),
    time="fetched_at",
)
# Track the sessions that set an account's program and last term, so an older session cannot revert the account.
ACCOUNTS = STUDENT_ACCOUNTS.extended(
    opened_by="struct<staged_at:timestamp,session_id:bigint>",
    moved_by="struct<staged_at:timestamp,session_id:bigint,term_code:int>",
)
LOAD_AUDIT = Table(
    "load_audit",
    {
        "load_id": "string",
        "job": "string",
        "logged_at": "timestamp",
        "rows_loaded": "bigint",
    },
    ("load_id",),
    owner=None,
    time="logged_at",
)

# Ingestion history of the versioned design. Used to deduplicate redelivered rows and responses, and to replay
# a student's subsequent sessions when a late-arriving session changes what they add.

RECEIVED_GRADES = Table("received_grades", STAGED_GRADES.columns, time="staged_at")
# Fingerprints per day and bucket, stored under the lowest student number, for deliveries that contain new rows.
RECEIVED_DAYS = Table(
    "received_days",
    {
        "day": "bigint",
        STUDENT: "bigint",
        "row_count": "bigint",
        "total": "decimal(38,0)",
    },
)
RECEIVED_RESPONSES = Table(
    "received_responses",
    PORTAL_RESPONSES.narrowed(
        ["response_id", "session_id", STUDENT, "fetched_at"]
    ).columns,
    ("response_id",),
    time="fetched_at",
)

# Silver and gold tables of the versioned design.

SILVER_HISTORY = Table(
    "silver_history",
    {
        **_STUDENT_COLUMNS,
        "year_level": "int",
        "semester": "int",
        "student_stats": SUBJECT_STATES,
        "school_year": "int",
    },
    (STUDENT, "year_level", "semester"),
)
SEMESTRAL_GRADES = Table("semestral_grades", _TERM_RESULT_COLUMNS, STUDENT_TERM)
ACADEMIC_YEARS = Table(
    "academic_years",
    {
        **_STUDENT_COLUMNS,
        "year_level": "int",
        "general_weighted_average": "double",
        "cumulative_average": "double",
        "total_units": "int",
        "academic_awards": "string",
        "school_year_status": "string",
        "school_year": "int",
        "academic_level": "string",
    },
    (STUDENT, "year_level"),
)
SEMESTER_CHANGES = Table(
    "semester_changes",
    {
        "load_month": "date",
        STUDENT: "bigint",
        "term_code": "int",
        "action": "string",
        "general_weighted_average": "double",
        "total_units": "int",
        "academic_honors": "string",
        "old_average": "double",
        "old_honors": "string",
    },
)

# Fact tables of the first-write design.

STUDENT_METRICS = Table("student_metrics", _TERM_RESULT_COLUMNS, STUDENT_TERM)
STUDENT_HISTORY = Table(
    "student_history",
    {
        **_STUDENT_COLUMNS,
        "year_level": "int",
        "school_year": "int",
        "general_weighted_average": "double",
        "cumulative_average": "double",
        "semester_status": "string",
        "student_stats": SEMESTER_STATES,
        "academic_level": "string",
    },
    (STUDENT, "school_year"),
)

# The corrected design, which versions and counts grades by attempt.

ATTEMPT_VERSIONS = Table(
    "attempt_versions",
    {**BRONZE.columns, "previous_grade": "double"},
    (*VERSION_KEY, "code"),
)
VERSIONED_SESSIONS = Table(
    "versioned_sessions",
    STAGED_GRADES.narrowed(SESSION).columns,
    SESSION,
    time="staged_at",
)
REPAIRED_VERSIONS = Table(
    "repaired_versions",
    {**GRADE_VERSIONS.columns, "old_entry_number": "int", "merged_rows": "bigint"},
    (*ATTEMPT, "entry_number"),
)
CORRECTED_SEMESTERS = Table(
    "semestral_grades_corrected",
    {
        STUDENT: "bigint",
        "term_code": "int",
        "program": "string",
        "year_level": "int",
        "semester": "int",
        "school_year": "int",
        "general_weighted_average": "double",
        "total_units": "int",
        "academic_honors": "string",
        "subjects": "bigint",
        "failed_subjects": "bigint",
    },
    STUDENT_TERM,
)
CORRECTED_YEARS = Table(
    "academic_years_corrected",
    {
        STUDENT: "bigint",
        "school_year": "int",
        "year_level": "int",
        "general_weighted_average": "double",
        "cumulative_average": "double",
        "weighted_cumulative_average": "double",
        "total_units": "int",
        "academic_awards": "string",
        "school_year_status": "string",
    },
    (STUDENT, "school_year"),
)

# Quarantine tables: rejected records and the reason for each rejection.

REJECTED_PAGE_ROWS = Table(
    "rejected_page_rows",
    {
        **_RESPONSE_COLUMNS,
        "fetched_at": "timestamp",
        "row_index": "int",
        "cells": "array<string>",
        "reason": "string",
    },
    ("response_id", "row_index"),
    time="fetched_at",
)
REJECTED_CELLS = Table(
    "rejected_cells",
    {
        "session_id": "bigint",
        STUDENT: "bigint",
        "term_code": "int",
        "ordinal": "string",
        "code": "string",
        "column_name": "string",
        "raw_value": "string",
    },
)
REJECTED_SESSIONS = Table(
    "rejected_sessions",
    {**PORTAL_RESPONSES.columns, "reason": "string"},
    ("response_id",),
)
REJECTED_GRADES = Table(
    "rejected_grades", {**STAGED_GRADES.columns, "reason": "string"}, time="staged_at"
)
RULE_VIOLATIONS = Table(
    "rule_violations",
    {**STAGED_GRADES.columns, "copies": "bigint", "rules": "array<string>"},
)
UNLEVELED_GRADES = Table(
    "unleveled_grades", {**GRADE_VERSIONS.columns, "reason": "string"}, VERSION_KEY
)
UNMIGRATED_GRADES = Table(
    "unmigrated_grades", {**GRADE_VERSIONS.columns, "reason": "string"}, ATTEMPT
)
REJECTED_SEMESTERS = Table("rejected_semesters", _REJECTED_TERM_COLUMNS, STUDENT_TERM)
REJECTED_METRICS = Table("rejected_metrics", _REJECTED_TERM_COLUMNS, STUDENT_TERM)
REJECTED_CORRECTED_SEMESTERS = Table(
    "rejected_corrected_semesters", _REJECTED_TERM_COLUMNS, STUDENT_TERM
)
