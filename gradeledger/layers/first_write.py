"""Legacy insert-only design: the first grade written for a key, and results derived from it, are never updated."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradeledger.functions import grading
from gradeledger.layers.bronze import TIE_BREAK_COLUMNS
from gradeledger.layers.gold import (
    AVERAGE_COLUMN,
    filter_terms_with_average,
    term_metric_aggregates,
    term_attribute_aggregates,
)
from gradeledger.layers.sessions import (
    get_first_years,
    summarize_sessions,
    with_session_level,
)
from gradeledger.layers.validation import TEXT_OVER_100
from gradeledger.operators.dealing import copartitioned_join_key
from gradeledger.operators.merging import INSERTED, UPDATED, rows_with_new_keys
from gradeledger.operators.picking import first_per_key
from gradeledger.settings import history_years
from gradeledger.sources.tables import (
    ACCOUNTS,
    FIRST_WRITES,
    SESSION,
    SESSION_ORDER,
    STUDENT,
    STUDENT_HISTORY,
    STUDENT_METRICS,
    STUDENT_TERM,
)

VALIDATION_RULES = (TEXT_OVER_100,)

_SEMESTER_STRUCT_SQL = f"""struct(
    year_level AS academic_level, semester, concat(school_year, ' - ', school_year + 1) AS school_year,
    try_cast({AVERAGE_COLUMN} AS decimal(9,2)) AS {AVERAGE_COLUMN}, total_units, academic_honors, remarks)"""


def get_new_grades(stored: DataFrame, staged: DataFrame) -> DataFrame:
    """Return the staged row from the earliest session for each key that is not stored yet."""
    earliest = first_per_key(
        staged, FIRST_WRITES.key, [*SESSION_ORDER, *TIE_BREAK_COLUMNS]
    )
    new_grades = rows_with_new_keys(FIRST_WRITES, stored.hint("merge"), earliest)
    return FIRST_WRITES.conform(
        with_session_level(new_grades, summarize_sessions(staged))
    )


def find_candidate_terms(stored: DataFrame, staged: DataFrame) -> DataFrame:
    """Return a superset of the terms where a staged row could be the earliest for its key.

    `row_count` covers both inputs. In every other term, all staged subject numbers are already stored and all
    stored rows are older than all staged rows.
    """
    columns = (*FIRST_WRITES.key, "staged_at")
    combined = staged.selectExpr(*columns, "true AS is_new").union(
        stored.selectExpr(*columns, "false AS is_new")
    )
    subject_bit = "shiftleft(1L, subject_number)"
    # A subject number that does not fit the 64-bit mask cannot be checked, so its term remains a candidate.
    candidate_sql = f"""bool_or(is_new) AND (
        bit_or(if(is_new, {subject_bit}, 0)) & ~bit_or(if(is_new, 0, {subject_bit})) <> 0
        OR bool_or((subject_number BETWEEN 0 AND 63) IS NOT TRUE)
        OR min(if(is_new, staged_at, NULL)) <= max(if(is_new, NULL, staged_at))) AS is_contested"""
    terms = combined.groupBy(*STUDENT_TERM).agg(
        F.count("*").alias("row_count"), F.expr(candidate_sql)
    )
    return terms.filter("is_contested").drop("is_contested")


def compute_account_changes(accounts: DataFrame, staged: DataFrame) -> DataFrame:
    """Compute upserts for the account table: `last_term` from the latest session, `program` from the earliest.

    Sessions are ordered by time rather than arrival, so a replayed or late-arriving session never reverts an
    account to an older state. The program of an imported account is never changed.
    """
    # Grouping by program keeps the full pass a hash aggregate; max() on strings would force a sort aggregate.
    sessions = staged.groupBy(*SESSION, "program").agg(
        F.max("term_code").alias("term_code")
    )
    sessions = sessions.groupBy(*SESSION).agg(
        F.max("program").alias("program"), F.max("term_code").alias("term_code")
    )
    session_order = F.struct(*SESSION_ORDER)
    source = sessions.groupBy(STUDENT).agg(
        F.min_by("program", session_order).alias("first_program"),
        F.min(session_order).alias("oldest"),
        F.max(F.struct(*SESSION_ORDER, "term_code")).alias("newest"),
    )
    stored = ACCOUNTS.empty(accounts.sparkSession).unionByName(
        accounts, allowMissingColumns=True
    )
    joined = source.join(stored.withColumn("is_stored", F.lit(True)), STUDENT, "left")
    opens_account = """is_stored IS NULL OR oldest < opened_by
        OR (oldest = opened_by AND greatest(first_program, program) IS DISTINCT FROM program)"""
    return joined.filter(
        f"{opens_account} OR moved_by IS NULL OR newest > moved_by"
    ).selectExpr(
        STUDENT,
        f"if({opens_account}, first_program, program) AS program",
        "if(newest <= moved_by, last_term, string(newest.term_code)) AS last_term",
        f"if({opens_account}, oldest, opened_by) AS opened_by",
        "greatest(newest, moved_by) AS moved_by",
        f"if(is_stored, '{UPDATED}', '{INSERTED}') AS action",
    )


def compute_term_results(grades: DataFrame, *extra_group_columns: str) -> DataFrame:
    """Aggregate raw marks per student and term. Terms without units or marks get a null average."""
    group_key = copartitioned_join_key([*STUDENT_TERM, *extra_group_columns], grades)
    terms = grades.groupBy(group_key).agg(
        *term_metric_aggregates("final_average", places=6), *term_attribute_aggregates()
    )
    return terms.withColumn(
        "academic_honors", grading.published_honors(F.col(AVERAGE_COLUMN))
    )


def semester_metrics(grades: DataFrame) -> DataFrame:
    """Build the metrics table from a first-write store."""
    return STUDENT_METRICS.conform(
        filter_terms_with_average(compute_term_results(grades))
    )


def build_yearly_history(metrics: DataFrame) -> DataFrame:
    """Build one row per student and history year, with a cumulative array of semester results."""
    return STUDENT_HISTORY.conform(_build_history_rows(metrics, [STUDENT]))


def _build_history_rows(
    metrics: DataFrame, partition_columns: Sequence[str]
) -> DataFrame:
    """Build the yearly history rows for each group of metrics defined by `partition_columns`."""
    years = (
        metrics.withColumn(
            "first_year",
            F.min("school_year").over(Window.partitionBy(*partition_columns)),
        )
        .filter(F.col("school_year").between(*history_years(metrics.sparkSession)))
        .groupBy(*partition_columns, "school_year", "first_year")
        .agg(
            F.max("program").alias("program"),
            F.max("year_level").alias("year_level"),
            F.avg(AVERAGE_COLUMN).alias(AVERAGE_COLUMN),
            F.expr(
                f"sort_array(collect_list(struct(term_code, {_SEMESTER_STRUCT_SQL} AS state))).state AS semesters"
            ),
        )
    )
    cumulative_window = Window.partitionBy(*partition_columns).orderBy("school_year")
    cumulative = years.withColumns(
        {
            "cumulative_average": F.avg(AVERAGE_COLUMN).over(cumulative_window),
            "student_stats": F.flatten(
                F.collect_list("semesters").over(cumulative_window)
            ),
        }
    )
    is_graduate = grading.year_of_study() == grading.YEARS_OF_STUDY + 1
    status_columns = {
        "semester_status": F.when(
            F.size("student_stats") % 2 == 1, grading.ON_GOING
        ).otherwise(grading.FINISHED),
        "academic_level": F.when(is_graduate, grading.GRADUATE).otherwise(
            grading.UNDERGRADUATE
        ),
    }
    return cumulative.withColumns(status_columns)


def compute_initial_metrics(grades: DataFrame) -> DataFrame:
    """Compute each term's metrics as of the first session that gave it an average, and include that session.

    Each row of `grades` carries the session that inserted it. Imported rows have none and precede all sessions.
    If the input is partitioned by student, so is the result.
    """
    session_order = F.struct(*SESSION_ORDER)
    term_window = Window.partitionBy(copartitioned_join_key(STUDENT_TERM, grades))
    cumulative_window = term_window.orderBy(session_order)
    has_units = F.sum("units").over(cumulative_window).try_cast("int") != 0
    has_average = (
        has_units
        & F.sum(F.col("units") * F.col("final_average"))
        .over(cumulative_window)
        .isNotNull()
    )
    as_of_grades = (
        grades.withColumn("averaged_by", F.when(has_average, session_order))
        .withColumn("fixed_by", F.min("averaged_by").over(term_window))
        .filter(session_order <= F.col("fixed_by"))
    )
    return compute_term_results(as_of_grades, "fixed_by").select(
        *copartitioned_join_key(STUDENT_METRICS.columns, grades), "fixed_by.*"
    )


def build_initial_history(metrics: DataFrame) -> DataFrame:
    """Build each year's history row as of the session that added its first metrics, with that `session_id`."""
    session_order = F.struct(*SESSION_ORDER)
    student_key = copartitioned_join_key([STUDENT], metrics)
    in_range_metrics = metrics.filter(
        F.col("school_year").between(*history_years(metrics.sparkSession))
    )
    year_cutoffs = in_range_metrics.groupBy(
        *student_key, F.col("school_year").alias("fixed_year")
    ).agg(F.min(session_order).alias("fixed_by"))
    as_of_metrics = metrics.join(year_cutoffs, student_key).filter(
        session_order <= F.col("fixed_by")
    )
    history = _build_history_rows(
        as_of_metrics, [*student_key, "fixed_year", "fixed_by"]
    ).filter("school_year = fixed_year")
    return history.select(
        *copartitioned_join_key(STUDENT_HISTORY.columns, metrics), "fixed_by.session_id"
    )


def recompute_academic_levels(grades: DataFrame, staged: DataFrame) -> DataFrame:
    """Recompute `academic_level` from the student's `first_year` across both inputs.

    The previous value is kept as `stored_level`.
    """
    joined = grades.withColumnRenamed("academic_level", "stored_level").join(
        get_first_years(grades, staged), STUDENT
    )
    return joined.withColumn("academic_level", grading.academic_level())
