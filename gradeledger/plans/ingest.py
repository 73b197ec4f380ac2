"""Jobs that read landed portal responses, stage their grades and validate staged rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeledger.layers import audit, pages, staging, validation
from gradeledger.loads.common import load_once, open_warehouse
from gradeledger.loads.portal import (
    log_errors,
    log_sessions,
    parse_and_classify_responses,
    quarantine_unreadable,
)
from gradeledger.plans.served import served_semesters
from gradeledger.session import run_concurrently
from gradeledger.sources import tables
from gradeledger.sources.calendar import Calendar
from gradeledger.sources.inputs import Inputs
from gradeledger.sources.scratch import materialize
from gradeledger.sources.tables import STUDENT
from gradeledger.sources.warehouse import Warehouse


def _read_pages(inputs: Inputs) -> DataFrame:
    return pages.parse_responses(inputs.read(tables.PORTAL_RESPONSES)).filter(
        pages.IS_PAGE
    )


def _classify_responses(responses: DataFrame, calendar: Calendar) -> DataFrame:
    return staging.classify_rows(pages.parse_responses(responses), calendar)


def response_envelopes(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Decode each landed response and classify it as a grade page, an empty response or an invalid one."""
    inputs = Inputs(spark, input_dir, warehouse_dir)
    decoded = pages.open_responses(inputs.read(tables.PORTAL_RESPONSES))
    return decoded.select(
        "response_id", *pages.PORTAL_SESSION, "term", "outcome", "fragment"
    ).distinct()


def html_grade_rows(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Extract each page's grade rows as arrays of cell text, before any cleaning."""
    inputs = Inputs(spark, input_dir, warehouse_dir)
    rows = pages.table_rows(pages.delivered_once(_read_pages(inputs))).filter(
        pages.is_grade_row("cells")
    )
    return rows.select(
        "response_id", "row_index", *pages.PORTAL_SESSION, "term", "cells"
    )


def response_headers(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List each page's normalized column headers, to detect schema drift in the portal."""
    inputs = Inputs(spark, input_dir, warehouse_dir)
    headers = _read_pages(inputs).select("response_id", "headers").distinct()
    return headers.withColumns(
        {"missing": pages.missing_headers(), "conforming": pages.headers_conform()}
    )


def session_programs(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Extract each session's degree program from its last fetched page."""
    inputs = Inputs(spark, input_dir, warehouse_dir)
    return pages.portal_sessions(_read_pages(inputs)).drop("staged_at")


def ingest_funnel(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count all HTML table rows per term by the cleaning rule that dropped or kept them."""
    inputs = Inputs(spark, input_dir, warehouse_dir)
    distinct_pages = pages.delivered_once(_read_pages(inputs))
    return staging.count_fates(staging.classify_rows(distinct_pages, inputs.calendar()))


def stage_portal_responses(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the staging table with typed grade rows parsed from the landed responses.

    Unreadable responses go to the error log. Invalid rows are quarantined individually, so they do not
    block the rest of their session. Returns the staging table.
    """
    inputs = Inputs(spark, input_dir, warehouse_dir)
    warehouse = open_warehouse(inputs, tables.ERROR_LOGS)
    classified = parse_and_classify_responses(
        inputs.read(tables.PORTAL_RESPONSES), inputs.calendar()
    )
    with warehouse.begin() as load:
        run_concurrently(
            spark,
            lambda: load.replace(tables.STAGING, staging.staged_rows(classified)),
            lambda: quarantine_unreadable(load, classified),
        )
    return warehouse.read(tables.STAGING).drop("staged_at")


def grade_row_rejects(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine each cell that prevented a posted grade from being staged, so the registrar can fix it.

    Returns the appended rows.
    """
    inputs = Inputs(spark, input_dir, warehouse_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    base_version = warehouse.version()
    responses = inputs.read(tables.PORTAL_RESPONSES)
    cells = staging.rejected_cells(_classify_responses(responses, inputs.calendar()))
    load_once(
        warehouse,
        "rejected-cells",
        [responses],
        lambda load: load.append(tables.REJECTED_CELLS, cells),
    )
    return (
        warehouse.read_since(tables.REJECTED_CELLS, base_version)
        .filter("is_new")
        .drop("is_new")
    )


def strict_session_verdicts(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage only sessions with no invalid values, and quarantine all responses of failed sessions.

    Returns each session's validation result in `verdict`: 'loadable', 'failed' or 'empty'.
    """
    inputs = Inputs(spark, input_dir, warehouse_dir)
    responses = inputs.read(tables.PORTAL_RESPONSES)
    classified = parse_and_classify_responses(responses, inputs.calendar())
    staged = materialize(staging.staged_rows(classified))
    validation_results = materialize(staging.judge_sessions(classified, staged))

    session_key = list(pages.PORTAL_SESSION)
    loadable = validation_results.filter(F.col("verdict") == staging.LOADABLE)
    failed = validation_results.filter(F.col("verdict") == staging.FAILED).selectExpr(
        *session_key, "if(bad_rows > 0, 'bad_rows', 'no_program') AS reason"
    )
    with Warehouse(spark, warehouse_dir).begin() as load:
        run_concurrently(
            spark,
            lambda: load.replace(
                tables.STAGING, staged.join(loadable, session_key, "semi")
            ),
            lambda: load.upsert(
                tables.REJECTED_SESSIONS,
                pages.delivered_once(responses.join(failed, session_key)),
            ),
        )
    return validation_results


def error_log_append(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append one error row per unusable portal response to the error log. Returns the appended rows."""
    inputs = Inputs(spark, input_dir, warehouse_dir)
    classified = _classify_responses(
        inputs.read(tables.PORTAL_RESPONSES), inputs.calendar()
    )
    with open_warehouse(inputs, tables.ERROR_LOGS).begin() as load:
        appended = log_errors(load, classified)
    return appended.select(
        "response_id", "log_id", "logged_at", STUDENT, "reason", "error"
    )


def session_audit_append(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append one audit row per processed login to the session log. Returns the appended rows."""
    inputs = Inputs(spark, input_dir, warehouse_dir)
    responses = inputs.read(tables.PORTAL_RESPONSES)
    logins = audit.categorize_uncached_logins(
        inputs.read(tables.LOGIN_REQUESTS), inputs.read(tables.STUDENT_ACCOUNTS)
    )
    extracted = staging.usable_rows(_classify_responses(responses, inputs.calendar()))
    semesters = served_semesters(inputs)
    with open_warehouse(inputs, tables.SESSION_LOGS).begin() as load:
        appended = log_sessions(load, logins, responses, extracted, semesters)
    return appended.select("session_id", *tables.SESSION_LOGS.columns)


def staged_rule_violations(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Validate staged rows against the warehouse's key constraints, length limits and term list before loading.

    Invalid rows are stored with the rules they violate. Returns the invalid row count per session and rule.
    """
    inputs = Inputs(spark, input_dir, warehouse_dir)
    staged = inputs.read(tables.STAGED_GRADES)
    calendar = inputs.calendar()
    with Warehouse(spark, warehouse_dir).begin() as load:
        invalid_rows = load.replace(
            tables.RULE_VIOLATIONS, validation.find_invalid_rows(staged, calendar)
        )
    violations = invalid_rows.withColumn("rule", F.explode("rules"))
    return violations.groupBy("session_id", STUDENT, "rule").agg(
        F.sum("copies").alias("bad_rows")
    )


def staged_dedup(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the staging table with deduplicated rows. Returns them with their occurrence count in `copies`."""
    inputs = Inputs(spark, input_dir, warehouse_dir)
    staged = inputs.read(tables.STAGED_GRADES)
    with Warehouse(spark, warehouse_dir).begin() as load:
        return load.replace(
            tables.STAGING.extended(copies="bigint"),
            validation.deduplicate_with_counts(staged),
        )
