"""Plan incremental portal fetches, requesting only terms that are not yet stored."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeledger.layers.sessions import get_distinct_students
from gradeledger.operators.partitioning import prefilter
from gradeledger.sources.calendar import Calendar
from gradeledger.sources.scratch import materialize
from gradeledger.sources.tables import STUDENT, STUDENT_TERM

NEW_USER = "NEW_USER"
RETURNING_USER = "RETURNING_USER"
CACHED_USER = "CACHED_USER"
PORTAL_ERROR = "PORTAL_ERROR"


def _parse_watermark() -> Column:
    """Parse an account's `last_term` as an integer, or return null unless it consists of one to nine digits."""
    return F.expr(
        r"if(last_term RLIKE r'\A[0-9]{1,9}\z', try_cast(last_term AS int), NULL)"
    )


def _collect_stored_terms(grades: DataFrame) -> DataFrame:
    terms = grades.select(*STUDENT_TERM).distinct()
    return terms.groupBy(STUDENT).agg(F.collect_list("term_code").alias("stored_terms"))


def build_fetch_plans(
    requests: DataFrame, accounts: DataFrame, grades: DataFrame, calendar: Calendar
) -> DataFrame:
    """Return `has_account`, the `watermark` and the `outstanding` terms (newest first) per requesting student.

    Students without an account need every term. Students with an account need the terms after their watermark
    that are not yet stored.
    """
    watermarks = accounts.select(
        STUDENT, F.coalesce(_parse_watermark(), F.lit(0)).alias("watermark")
    )
    student_state = (
        get_distinct_students(requests)
        .join(watermarks, STUDENT, "left")
        .join(_collect_stored_terms(grades), STUDENT, "left")
    )
    is_outstanding = """term -> watermark IS NULL
        OR (term.term_code > watermark AND array_contains(stored_terms, term.term_code) IS NOT TRUE)"""
    return student_state.withColumn(
        "calendar", calendar.terms_newest_first()
    ).selectExpr(
        STUDENT,
        "watermark IS NOT NULL AS has_account",
        "watermark",
        f"filter(calendar, {is_outstanding}) AS outstanding",
    )


def explode_planned_terms(plans: DataFrame) -> DataFrame:
    """Explode plans into one row per student and outstanding term, numbered in fetch order."""
    terms = plans.select(
        STUDENT, F.posexplode("outstanding").alias("position", "planned")
    )
    return terms.selectExpr(STUDENT, "planned.*", "position + 1 AS fetch_order")


def categorize_requests(
    requests: DataFrame, plans: DataFrame, calendar: Calendar
) -> DataFrame:
    """Deduplicate logins and add each one's `user_category` and the number of terms to fetch.

    A student missing only the newest term, which is still in progress, is served from stored rows.
    """
    missing_only_newest = F.col("outstanding.term_code") == F.array(
        F.lit(calendar.newest_code).cast("int")
    )
    category = (
        F.when(F.col("has_account") & missing_only_newest, CACHED_USER)
        .when(F.isnotnull("connect_error"), PORTAL_ERROR)
        .when(F.col("has_account"), RETURNING_USER)
        .otherwise(NEW_USER)
    )
    return (
        requests.distinct()
        .join(plans.withColumn("terms_outstanding", F.size("outstanding")), STUDENT)
        .withColumn("user_category", category)
        .withColumn(
            "terms_to_fetch",
            F.when(requires_portal_call(), F.col("terms_outstanding")).otherwise(0),
        )
        .drop("outstanding", "has_account")
    )


def requires_portal_call() -> Column:
    """Return whether the login's `user_category` requires fetching terms from the portal."""
    return F.col("user_category").isin(NEW_USER, RETURNING_USER)


def filter_planned_rows(
    staged: DataFrame, logins: DataFrame, plans: DataFrame
) -> DataFrame:
    """Filter staged rows to outstanding terms in sessions that required a portal call."""
    fetched_rows = staged.join(
        logins.filter(requires_portal_call()), "session_id", "semi"
    )
    return fetched_rows.join(explode_planned_terms(plans), list(STUDENT_TERM), "semi")


def find_skipped_terms(
    accounts: DataFrame, grades: DataFrame, staged: DataFrame, calendar: Calendar
) -> DataFrame:
    """Find terms at or before a student's watermark that are not stored, despite evidence of enrollment.

    The evidence is either an earlier stored term or staged rows for the term itself.
    """
    is_missing = "term -> term.term_code <= watermark AND array_contains(stored_terms, term.term_code) IS NOT TRUE"
    missing_terms = materialize(
        accounts.select(STUDENT, _parse_watermark().alias("watermark"))
        .join(_collect_stored_terms(grades), STUDENT, "left")
        .withColumn("calendar", calendar.terms_newest_first())
        .selectExpr("*", f"inline(filter(calendar, {is_missing}))")
        .selectExpr(
            *STUDENT_TERM,
            "term",
            "watermark",
            "array_min(stored_terms) < term_code AS follows_stored_term",
        )
    )
    candidate_rows = prefilter(
        staged, missing_terms.select(*STUDENT_TERM), missing_terms.count()
    )
    subject_counts = candidate_rows.groupBy(*STUDENT_TERM).agg(
        F.count_distinct("code").alias("staged_subjects")
    )
    return (
        missing_terms.join(subject_counts, list(STUDENT_TERM), "left")
        .filter("follows_stored_term OR staged_subjects IS NOT NULL")
        .selectExpr(
            *STUDENT_TERM,
            "term",
            "watermark",
            "coalesce(staged_subjects, 0) AS staged_subjects",
        )
    )


def compute_backfill_watermarks(
    skipped_terms: DataFrame, grades: DataFrame, calendar: Calendar
) -> DataFrame:
    """Compute a rewound watermark for each student in the output of `find_skipped_terms`.

    `new_last_term` is the term just before the first skipped one, and `reopened_terms` lists the terms to backfill.
    """
    skipped_summary = skipped_terms.groupBy(STUDENT, "watermark").agg(
        F.expr("count(*) AS lost_terms"), F.expr("min(term_code) AS lost")
    )
    needs_backfill = "code -> code BETWEEN lost AND watermark AND array_contains(stored_terms, code) IS NOT TRUE"
    return (
        skipped_summary.join(_collect_stored_terms(grades), STUDENT, "left")
        .withColumn("codes", calendar.codes())
        .selectExpr(
            STUDENT,
            "string(coalesce(array_max(filter(codes, code -> code < lost)), 0)) AS new_last_term",
            "lost_terms",
            f"filter(codes, {needs_backfill}) AS reopened_terms",
        )
    )
