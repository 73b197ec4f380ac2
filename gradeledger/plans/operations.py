"""Jobs that monitor the extraction service from its logs."""

from pyspark.sql import DataFrame, SparkSession

from gradeledger.reports import operations
from gradeledger.sources.inputs import Inputs
from gradeledger.sources.tables import (
    ERROR_LOGS,
    LOGIN_REQUESTS,
    SESSION_LOGS,
    STAGED_GRADES,
)


def session_metrics(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate session volume, rows processed, latency and duration by day, user category and status."""
    inputs = Inputs(spark, input_dir, warehouse_dir)
    return operations.daily_metrics(inputs.read(SESSION_LOGS))


def portal_outages(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Detect portal outages and count the students affected by each."""
    inputs = Inputs(spark, input_dir, warehouse_dir)
    return operations.outages(inputs.read(SESSION_LOGS))


def error_signatures(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Group logged errors by message signature, ignoring the numbers that vary within a message."""
    inputs = Inputs(spark, input_dir, warehouse_dir)
    return operations.summarize_errors(inputs.read(ERROR_LOGS))


def session_errors(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Attribute each fetch error to its session, revealing partial loads that were logged as a success."""
    inputs = Inputs(spark, input_dir, warehouse_dir)
    errors = inputs.read(ERROR_LOGS)
    return operations.match_errors_to_sessions(errors, inputs.read(SESSION_LOGS))


def request_record_age(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find the student's latest extraction as of each login, to measure cache staleness."""
    inputs = Inputs(spark, input_dir, warehouse_dir)
    requests = inputs.read(LOGIN_REQUESTS)
    return operations.record_ages(requests, inputs.read(STAGED_GRADES))


def approx_active_students(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate distinct active students per day and over a trailing 30-day window."""
    inputs = Inputs(spark, input_dir, warehouse_dir)
    return operations.active_students(inputs.read(SESSION_LOGS))


def approx_latency_quantiles(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate the portal's median and tail latency per week and user category."""
    inputs = Inputs(spark, input_dir, warehouse_dir)
    return operations.weekly_latency(inputs.read(SESSION_LOGS))


def approx_heavy_students(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find heavy hitters: accounts whose repeated extractions make up a large share of the staged volume."""
    inputs = Inputs(spark, input_dir, warehouse_dir)
    return operations.heavy_accounts(inputs.read(STAGED_GRADES))
