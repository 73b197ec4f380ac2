"""The corrected design: grades are versioned and counted per attempt (student, term and subject).

Unlike in the versioned design, a retake neither supersedes the earlier attempt nor creates spurious versions,
no school year is excluded, and there is no gap between the honors bands.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradeledger.functions import grading
from gradeledger.layers.gold import (
    AVERAGE_COLUMN,
    filter_terms_with_average,
    term_metric_aggregates,
    with_first_year,
    with_year_summary,
    year_aggregates,
)
from gradeledger.layers.sessions import (
    Backlog,
    with_synthetic_sessions,
    get_first_years,
)
from gradeledger.layers.validation import NULL_GRADE
from gradeledger.operators.partitioning import repartition_unless_skewed
from gradeledger.operators.picking import first_per_key
from gradeledger.operators.running import blocks_for_skewed_keys, run_starts, running
from gradeledger.sources.tables import (
    ATTEMPT,
    ATTEMPT_VERSIONS,
    CORRECTED_SEMESTERS,
    CORRECTED_YEARS,
    GRADE_VERSIONS,
    REPAIRED_VERSIONS,
    SESSION_ORDER,
    STUDENT,
    STUDENT_TERM,
)

VALIDATION_RULES = (NULL_GRADE,)

# Sort order of an attempt's versions, from earliest to current.
VERSION_ORDER = ("entry_number", "-equivalent_grade", "-subject_number")


def union_versions(existing: DataFrame, new_versions: DataFrame) -> DataFrame:
    """Union the existing grade store rows with the attempt versions that extend their history."""
    return existing.union(GRADE_VERSIONS.conform(new_versions))


def latest_version_struct(*columns: str) -> Column:
    """Return an aggregate that selects the given columns of the latest version as a struct."""
    return F.expr(
        f"max_by(struct({', '.join(columns)}), struct({', '.join(VERSION_ORDER)}))"
    )


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each attempt."""
    return first_per_key(
        versions, ATTEMPT, [F.expr(sort_expr).desc() for sort_expr in VERSION_ORDER]
    )


def get_latest_attempts(versions: DataFrame) -> DataFrame:
    """Return the result of `get_latest_versions`, partitioned for per-student aggregation unless skewed."""
    return get_latest_versions(repartition_unless_skewed(versions, STUDENT))


def version_skew_block(versions: DataFrame) -> Column | None:
    """Return a block expression for `running` that splits up the version histories of skewed students."""
    return blocks_for_skewed_keys(versions, STUDENT, "entry_number")


def detect_grade_changes(current_versions: DataFrame, backlog: Backlog) -> DataFrame:
    """Return the staged rows that change an attempt's grade, with `entry_number` and `previous_grade`.

    If a session lists a subject twice, the lower grade is used. `current_versions` provides the initial grade
    and entry number for existing attempts; new attempts start at entry 1.
    """
    baseline = with_synthetic_sessions(
        current_versions.select(*ATTEMPT, "equivalent_grade", "entry_number")
    )
    observations = backlog.rows.unionByName(baseline, allowMissingColumns=True)
    increment_expr = "coalesce(entry_number, 1)"
    changes = run_starts(
        observations,
        ATTEMPT,
        SESSION_ORDER,
        backlog.time_blocks(),
        "equivalent_grade",
        increment_expr,
    )
    return changes.filter("entry_number IS NULL").selectExpr(
        *backlog.rows.columns, "int(run) AS entry_number", "previous AS previous_grade"
    )


def build_new_attempt_versions(
    existing: DataFrame, backlog: Backlog, first_years: DataFrame
) -> DataFrame:
    """Return the rows to append for all sessions in `backlog`, with academic levels derived from `first_years`."""
    new_versions = detect_grade_changes(
        get_latest_versions(backlog.narrow(existing)), backlog
    ).join(first_years, STUDENT)
    return ATTEMPT_VERSIONS.conform(
        new_versions.withColumn("academic_level", grading.academic_level())
    )


def repair_versions(versions: DataFrame) -> DataFrame:
    """Collapse each attempt's consecutive equal grades into the latest row, then recompute entry numbers and levels."""
    skew_block = version_skew_block(versions)
    with_previous = running(
        versions,
        ATTEMPT,
        VERSION_ORDER,
        skew_block,
        previous={"previous_grade": "equivalent_grade"},
    )
    is_run_start = "int(equivalent_grade IS DISTINCT FROM previous_grade)"
    with_run_ids = running(
        with_previous, ATTEMPT, VERSION_ORDER, skew_block, totals={"run": is_run_start}
    )
    non_key_columns = [column for column in versions.columns if column not in ATTEMPT]
    merged = (
        with_run_ids.groupBy(*ATTEMPT, "run")
        .agg(
            latest_version_struct(*non_key_columns).alias("kept"),
            F.count("*").alias("merged_rows"),
        )
        .select(*ATTEMPT, "run", "merged_rows", "kept.*")
        .join(get_first_years(versions), STUDENT)
    )
    renumbered = merged.withColumnRenamed(
        "entry_number", "old_entry_number"
    ).withColumnRenamed("run", "entry_number")
    return REPAIRED_VERSIONS.conform(
        renumbered.withColumn("academic_level", grading.academic_level())
    )


def compute_term_results(versions: DataFrame) -> DataFrame:
    """Aggregate by student and term, counting each attempt once. Terms without units have a null average."""
    terms = (
        get_latest_attempts(versions)
        .groupBy(*STUDENT_TERM)
        .agg(
            *term_metric_aggregates(),
            F.count("*").alias("subjects"),
            F.count_if(F.col("equivalent_grade") > grading.LOWEST_PASSING_GRADE).alias(
                "failed_subjects"
            ),
            *(
                F.max(column).alias(column)
                for column in ("program", "semester", "school_year")
            ),
        )
    )
    derived_columns = {
        "year_level": grading.year_of_study(),
        "academic_honors": grading.gapless_honors(F.col(AVERAGE_COLUMN)),
    }
    return with_first_year(terms).withColumns(derived_columns)


def compute_semester_results(versions: DataFrame) -> DataFrame:
    """Build the corrected semester table from a grade store."""
    return CORRECTED_SEMESTERS.conform(
        filter_terms_with_average(compute_term_results(versions))
    )


def roll_up_years(semesters: DataFrame) -> DataFrame:
    """Aggregate by student and school year, with unweighted and unit-weighted cumulative averages."""
    years = (
        semesters.repartition(STUDENT)
        .groupBy(STUDENT, "school_year", "year_level")
        .agg(
            *year_aggregates(), F.expr(f"sum({AVERAGE_COLUMN} * total_units) AS points")
        )
    )
    cumulative_window = Window.partitionBy(STUDENT).orderBy("school_year", "year_level")
    weighted_average = F.try_divide(
        F.sum("points").over(cumulative_window),
        F.sum("total_units").over(cumulative_window),
    )
    return CORRECTED_YEARS.conform(
        with_year_summary(years).withColumn(
            "weighted_cumulative_average", weighted_average
        )
    )
