"""Silver layer: one cumulative array of current subject grades per student and semester."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradeledger.operators.dealing import (
    PARTITION_ID_COLUMN,
    Dealer,
    conform_partitioned,
    copartitioned_join_key,
)
from gradeledger.operators.merging import compute_merge_changes
from gradeledger.operators.picking import max_rows_per_key
from gradeledger.settings import reported_years
from gradeledger.sources.tables import (
    SILVER_HISTORY,
    STUDENT,
    STUDENT_SUBJECT,
    UNLEVELED_GRADES,
)

# The arrays are cumulative, so nesting or merging a version takes the memory of about this many narrow rows.
VERSION_WEIGHT = 3

_SUBJECT_STRUCT_SQL = """struct(
    academic_level AS year_level, semester, school_year, subject_number, code, descriptive,
    try_cast(equivalent_grade AS decimal(9,2)) AS equivalent_grade, units, remarks, term_code, entry_number)"""


def _in_reported_years(spark: SparkSession) -> Column:
    return F.col("school_year").between(*reported_years(spark))


def is_reported(spark: SparkSession) -> Column:
    """Return the silver and gold filter for current versions: within the reported years, with a non-null level."""
    return _in_reported_years(spark) & F.isnotnull("academic_level")


def find_grades_without_level(current_versions: DataFrame) -> DataFrame:
    """Return current versions in the reported years that have no silver key because their level is null."""
    missing_level = current_versions.filter(
        _in_reported_years(current_versions.sparkSession) & F.isnull("academic_level")
    )
    return UNLEVELED_GRADES.conform(
        missing_level.withColumn("reason", F.lit("no_academic_level"))
    )


def build_nested_history(current_versions: DataFrame) -> DataFrame:
    """Build the silver rows for the given current versions.

    Subjects are nested per term first, so the cumulative window only runs over a few rows per student.
    Existing partitioning by student is preserved.
    """
    # The leading struct fields define the sort order of subjects within a term.
    sortable_struct = f"struct(subject_number, code, entry_number, equivalent_grade, {_SUBJECT_STRUCT_SQL} AS state)"
    student_key = copartitioned_join_key([STUDENT], current_versions)
    partitioned = (
        current_versions
        if PARTITION_ID_COLUMN in student_key
        else current_versions.repartition(STUDENT)
    )
    terms = (
        partitioned.withColumn(
            "is_reported", is_reported(current_versions.sparkSession)
        )
        .groupBy(*student_key, "term_code", "school_year", "semester")
        .agg(
            F.max("program").alias("program"),
            F.expr(
                f"sort_array(collect_list(if(is_reported, {sortable_struct}, NULL))).state AS subjects"
            ),
            F.expr(
                "collect_set(if(is_reported, struct(academic_level AS year_level, semester), NULL)) AS keys"
            ),
        )
    )
    cumulative_window = Window.partitionBy(student_key).orderBy("term_code")
    following_window = cumulative_window.rowsBetween(1, Window.unboundedFollowing)
    cumulative = terms.select(
        *student_key,
        "school_year",
        F.greatest(
            F.max("program").over(cumulative_window),
            F.max("program").over(following_window),
        ).alias("program"),
        F.flatten(F.collect_list("subjects").over(cumulative_window)).alias(
            "student_stats"
        ),
        # A level can span several years if an extraction missed the early ones, so keep the latest term per key.
        F.array_except(
            "keys", F.flatten(F.collect_list("keys").over(following_window))
        ).alias("keys"),
    )
    return conform_partitioned(SILVER_HISTORY, cumulative.select("*", F.inline("keys")))


def compute_history_lengths(terms: DataFrame) -> DataFrame:
    """Return the keys of `build_nested_history` with each array's length as `elements`, without building the arrays.

    `terms` has one row per student and term, with the number of `subjects` included in silver and their `levels`.
    """
    running_total = F.sum("subjects").over(
        Window.partitionBy(STUDENT).orderBy("term_code")
    )
    exploded = terms.withColumn("elements", running_total).withColumn(
        "year_level", F.explode("levels")
    )
    return exploded.groupBy(*SILVER_HISTORY.key).agg(
        F.max("elements").alias("elements")
    )


def history_changes(target: DataFrame, source: DataFrame) -> DataFrame:
    """Compute merge changes for the silver table. Only `student_stats` is updated, and only when it differs."""
    update_condition = "target.student_stats IS DISTINCT FROM source.student_stats"
    return compute_merge_changes(
        SILVER_HISTORY, target, source, update=["student_stats"], when=update_condition
    )


def unnest_history(history: DataFrame, partitioner: Dealer | None = None) -> DataFrame:
    """Flatten silver rows into current subject rows, reading each subject only from its own semester's array.

    If the grade store's `partitioner` is given, it is used to partition the result.
    """
    semester_subjects_sql = "filter(student_stats, state -> state.year_level = year_level AND state.semester = semester)"
    subjects = history.selectExpr(
        STUDENT, "program", f"inline({semester_subjects_sql})"
    )
    # A single silver row holds a student's full history, so a student's subjects always fit in one task.
    partitioned = (
        partitioner.deal(subjects) if partitioner else subjects.repartition(STUDENT)
    )
    return max_rows_per_key(
        partitioned,
        copartitioned_join_key(STUDENT_SUBJECT, partitioned),
        "entry_number",
    )
