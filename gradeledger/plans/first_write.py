"""Jobs for the legacy insert-only ("inverted") design, which fetches and stores only missing data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeledger.layers import fetching, first_write, staging
from gradeledger.layers.sessions import filter_by_students, get_distinct_students
from gradeledger.loads.common import (
    load_once,
    open_warehouse,
    read_with_action,
    write_terms,
)
from gradeledger.loads.first_write import (
    insert_grades,
    prepare_facts,
    transform,
    upsert_accounts,
)
from gradeledger.loads.portal import (
    log_sessions,
    parse_and_classify_responses,
    quarantine_unreadable,
)
from gradeledger.reports import operations, students
from gradeledger.session import run_concurrently
from gradeledger.sources import tables
from gradeledger.sources.calendar import Calendar
from gradeledger.sources.inputs import Inputs
from gradeledger.sources.scratch import materialize
from gradeledger.sources.tables import (
    FIRST_WRITES,
    LEGACY_GRADES,
    STAGED_GRADES,
    STUDENT,
    STUDENT_ACCOUNTS,
    STUDENT_HISTORY,
    STUDENT_METRICS,
)
from gradeledger.sources.warehouse import Load


def _fetch_plans(inputs: Inputs, requests: DataFrame, calendar: Calendar) -> DataFrame:
    accounts = inputs.read(STUDENT_ACCOUNTS)
    return fetching.build_fetch_plans(
        requests, accounts, inputs.read(LEGACY_GRADES), calendar
    )


def _categorized_requests(inputs: Inputs, calendar: Calendar) -> DataFrame:
    requests = inputs.read(tables.LOGIN_REQUESTS)
    return fetching.categorize_requests(
        requests, _fetch_plans(inputs, requests, calendar), calendar
    )


def outstanding_terms(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List the terms still to be fetched from the portal for each student with a login request."""
    inputs = Inputs(spark, input_dir, warehouse_dir)
    requests = inputs.read(tables.LOGIN_REQUESTS)
    return fetching.explode_planned_terms(
        _fetch_plans(inputs, requests, inputs.calendar())
    )


def request_categories(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Classify each login as new, returning, cached or failed, and count the portal calls it needs."""
    inputs = Inputs(spark, input_dir, warehouse_dir)
    logins = _categorized_requests(inputs, inputs.calendar())
    return logins.select(
        "session_id", STUDENT, "user_category", "terms_outstanding", "terms_to_fetch"
    )


def portal_fetch_savings(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report the daily portal calls saved by incremental fetching and caching, compared with a full fetch."""
    inputs = Inputs(spark, input_dir, warehouse_dir)
    calendar = inputs.calendar()
    return operations.fetch_savings(_categorized_requests(inputs, calendar), calendar)


def term_backfill_plan(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find terms that have no stored grades and that incremental fetching will never request again."""
    inputs = Inputs(spark, input_dir, warehouse_dir)
    accounts, grades, staged = map(
        inputs.read, (STUDENT_ACCOUNTS, LEGACY_GRADES, STAGED_GRADES)
    )
    return fetching.find_skipped_terms(accounts, grades, staged, inputs.calendar())


def watermark_repair(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rewind each account's watermark just far enough for incremental fetching to backfill its skipped terms.

    Only `last_term` is updated. Returns every account with the `action` taken and the `reopened_terms`.
    """
    inputs = Inputs(spark, input_dir, warehouse_dir)
    grades = inputs.read(LEGACY_GRADES)
    staged = inputs.read(STAGED_GRADES)
    calendar = inputs.calendar()
    with open_warehouse(inputs, STUDENT_ACCOUNTS).begin() as load:
        accounts = load.stored(tables.ACCOUNTS)
        skipped_terms = fetching.find_skipped_terms(accounts, grades, staged, calendar)
        resets = materialize(
            fetching.compute_backfill_watermarks(skipped_terms, grades, calendar)
        )
        load.upsert(
            tables.ACCOUNTS,
            accounts.join(resets, STUDENT).withColumn(
                "last_term", F.col("new_last_term")
            ),
        )
    return accounts.join(resets, STUDENT, "left").selectExpr(
        STUDENT,
        "program",
        "last_term AS old_last_term",
        "coalesce(new_last_term, last_term) AS last_term",
        "if(new_last_term IS NULL, 'kept', 'reset') AS action",
        "coalesce(lost_terms, 0) AS lost_terms",
        "coalesce(reopened_terms, array()) AS reopened_terms",
    )


def first_write_load(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Insert staged grades whose key is not yet in the grade store (first write wins).

    Returns the full grade store, with the `session_id` that inserted each row.
    """
    inputs = Inputs(spark, input_dir, warehouse_dir)
    warehouse = open_warehouse(inputs, LEGACY_GRADES)
    staged = inputs.read(STAGED_GRADES)
    load_once(
        warehouse,
        "first-write-grades",
        [staged],
        lambda load: insert_grades(load, staged),
    )
    return warehouse.read(FIRST_WRITES).drop("staged_at")


def account_upsert(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert each student's last extracted term, the incremental fetch watermark, into the account table.

    Returns the merged table, with the `action` taken on each row.
    """
    inputs = Inputs(spark, input_dir, warehouse_dir)
    warehouse = open_warehouse(inputs, STUDENT_ACCOUNTS)
    staged = inputs.read(STAGED_GRADES)
    base_version = warehouse.version()
    load_once(
        warehouse, "accounts", [staged], lambda load: upsert_accounts(load, staged)
    )
    return read_with_action(warehouse, STUDENT_ACCOUNTS, base_version)


def student_metrics(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the metrics table: weighted semester averages of raw marks, with honors."""
    inputs = Inputs(spark, input_dir, warehouse_dir)
    with open_warehouse(inputs, LEGACY_GRADES).begin() as load:
        term_results = materialize(
            first_write.compute_term_results(load.stored(LEGACY_GRADES))
        )
        write_terms(load, STUDENT_METRICS, tables.REJECTED_METRICS, term_results)
    return load.written(STUDENT_METRICS)


def student_history(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the history table: cumulative semester results and a running average per school year."""
    inputs = Inputs(spark, input_dir, warehouse_dir)
    with open_warehouse(inputs, LEGACY_GRADES).begin() as load:
        metrics = first_write.semester_metrics(load.stored(LEGACY_GRADES))
        return load.replace(STUDENT_HISTORY, first_write.build_yearly_history(metrics))


def level_corrections(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Repair year levels that restarted at 1 because an incremental extraction covered only recent years.

    Only incorrect rows are rewritten. Returns their count per student, year and stored level.
    """
    inputs = Inputs(spark, input_dir, warehouse_dir)
    staged = inputs.read(STAGED_GRADES)
    with open_warehouse(inputs, LEGACY_GRADES).begin() as load:
        recomputed = first_write.recompute_academic_levels(
            load.stored(FIRST_WRITES), staged
        )
        corrected = load.upsert(
            FIRST_WRITES.extended(stored_level="int", first_year="int"),
            recomputed.filter("academic_level IS DISTINCT FROM stored_level"),
        )
    return (
        corrected.withColumnRenamed("academic_level", "true_level")
        .groupBy(STUDENT, "school_year", "stored_level", "true_level", "first_year")
        .agg(F.count("*").alias("wrong_rows"))
    )


def inverted_transform(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load staged rows into the grade, account, metrics and history tables in a single commit.

    Returns the full history table, with an `is_new` flag.
    """
    inputs = Inputs(spark, input_dir, warehouse_dir)
    warehouse = open_warehouse(inputs, LEGACY_GRADES, STUDENT_ACCOUNTS)
    staged = inputs.read(STAGED_GRADES)
    base_version = prepare_facts(warehouse)
    load_once(
        warehouse,
        "first-write-tables",
        [staged],
        lambda load: transform(load, "inverted_transform", staged),
    )
    return warehouse.read_since(STUDENT_HISTORY, base_version)


def inverted_end_to_end(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run the incremental pipeline end to end: plan fetches, skip cached students and load outstanding terms.

    Returns the semester rows of every student who logged in, including cached students, with an `is_new` flag.
    """
    inputs = Inputs(spark, input_dir, warehouse_dir)
    required_tables = (
        LEGACY_GRADES,
        STUDENT_ACCOUNTS,
        tables.SESSION_LOGS,
        tables.ERROR_LOGS,
    )
    warehouse = open_warehouse(inputs, *required_tables)
    responses = inputs.read(tables.PORTAL_RESPONSES)
    requests = inputs.read(tables.LOGIN_REQUESTS)
    calendar = inputs.calendar()
    base_version = prepare_facts(warehouse)

    def process_batch(load: Load) -> None:
        accounts = load.stored(STUDENT_ACCOUNTS)
        grades = load.stored(LEGACY_GRADES)
        classified, fetch_plans = run_concurrently(
            spark,
            lambda: parse_and_classify_responses(responses, calendar),
            lambda: materialize(
                fetching.build_fetch_plans(requests, accounts, grades, calendar)
            ),
        )
        logins = fetching.categorize_requests(requests, fetch_plans, calendar)
        planned_rows = fetching.filter_planned_rows(
            staging.staged_rows(classified), logins, fetch_plans
        )
        staged = load.replace(tables.STAGING, planned_rows)
        run_concurrently(
            spark,
            lambda: transform(load, "inverted_end_to_end", staged),
            lambda: quarantine_unreadable(load, classified),
        )
        log_sessions(load, logins, responses, staged, load.read(STUDENT_METRICS))

    load_once(warehouse, "first-write-responses", [responses, requests], process_batch)
    metrics = filter_by_students(
        warehouse.read_since(STUDENT_METRICS, base_version),
        get_distinct_students(requests),
    )
    return students.select_display_semesters(metrics, "is_new")
