"""Student-facing results and yearly enrollment reports for students and cohorts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradeledger.layers.gold import AVERAGE_COLUMN
from gradeledger.operators.partitioning import repartition_unless_skewed
from gradeledger.settings import reported_years
from gradeledger.sources.scratch import checkpoint
from gradeledger.sources.tables import ATTEMPT, STUDENT, STUDENT_TERM

_SEMESTER_FIELDS = ("year_level", "semester", AVERAGE_COLUMN, "academic_honors")
_SUBJECT_FIELDS = (
    "descriptive",
    "equivalent_grade",
    "units",
    "remarks",
    "academic_level",
    "semester",
)
_SUBJECT_ORDER = ("term_code", "subject_number", "entry_number", "equivalent_grade")


def select_display_semesters(semesters: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the student-facing columns from either design's semester table."""
    return semesters.select(*STUDENT_TERM, *_SEMESTER_FIELDS, *extra_columns)


def result_pages(
    students: DataFrame, semesters: DataFrame, grades: DataFrame
) -> DataFrame:
    """Return one record per student with `semesters` and `subjects` arrays, keeping all rows from either store."""

    def collect_sorted(
        df: DataFrame, order_by: str, fields: tuple[str, ...], alias: str
    ) -> DataFrame:
        sort_struct = f"struct({order_by}, struct({', '.join(fields)}) AS shown)"
        return df.groupBy(STUDENT).agg(
            F.expr(f"sort_array(collect_list({sort_struct})).shown AS {alias}")
        )

    subject_order = ", ".join(
        column for column in _SUBJECT_ORDER if column in grades.columns
    )
    return (
        students.join(
            collect_sorted(semesters, "term_code", _SEMESTER_FIELDS, "semesters"),
            STUDENT,
            "left",
        )
        .join(
            collect_sorted(grades, subject_order, _SUBJECT_FIELDS, "subjects"),
            STUDENT,
            "left",
        )
        .selectExpr(
            STUDENT,
            "coalesce(semesters, array()) AS semesters",
            "coalesce(subjects, array()) AS subjects",
        )
    )


def _map_by_year(*columns: str) -> Column:
    """Aggregate into a map from `school_year` to a struct of `columns`. Requires one row per year in each group."""
    return F.map_from_entries(
        F.collect_list(F.struct("school_year", F.struct(*columns)))
    ).alias("by_year")


def build_year_spine(versions: DataFrame) -> DataFrame:
    """Return a row for every reported school year from each student's first year onward, enrolled or not."""
    first_reported, last_reported = reported_years(versions.sparkSession)
    years = (
        repartition_unless_skewed(
            versions.select(*ATTEMPT, "school_year", "semester"), STUDENT
        )
        .distinct()
        .groupBy(STUDENT, "school_year")
        .agg(
            F.expr("bigint(max(semester) - min(semester) + 1) AS terms"),
            F.count("*").alias("subjects"),
        )
    )
    students = years.groupBy(STUDENT).agg(
        F.min("school_year").alias("first_year"),
        F.max("school_year").alias("last_year"),
        _map_by_year("terms", "subjects"),
    )
    state_expr = """
        CASE WHEN seen IS NOT NULL THEN 'enrolled'
             WHEN school_year < last_year THEN 'gap'
             ELSE 'no_later_record' END"""
    return (
        students.filter(f"first_year <= {last_reported}")
        .selectExpr(
            "*",
            f"explode(sequence(greatest(first_year, {first_reported}), {last_reported})) AS school_year",
        )
        .withColumn("seen", F.try_element_at("by_year", "school_year"))
        .selectExpr(
            STUDENT,
            "school_year",
            "first_year",
            "coalesce(seen.terms, 0) AS terms",
            "coalesce(seen.subjects, 0) AS subjects",
            f"{state_expr} AS state",
        )
    )


def cohort_years(semesters: DataFrame) -> DataFrame:
    """Return retention, program shifts and the mean term average for each cohort in every year since entry."""
    cohort = F.first(
        F.struct(
            F.col("school_year").alias("cohort_year"),
            F.col("program").alias("entry_program"),
        )
    )
    student_years = (
        semesters.withColumn(
            "cohort", cohort.over(Window.partitionBy(STUDENT).orderBy("term_code"))
        )
        .groupBy(STUDENT, "cohort", "school_year")
        .agg(
            F.max_by("program", "term_code").alias("program"),
            F.sum(AVERAGE_COLUMN).alias("total"),
            F.count("*").alias("terms"),
        )
    )
    years = checkpoint(
        student_years.groupBy("cohort", "school_year").agg(
            F.count("*").alias("enrolled"),
            F.expr("count_if(program <> cohort.entry_program) AS shifted"),
            F.expr("sum(total) / sum(terms) AS mean_average"),
        )
    )
    cohorts = years.groupBy("cohort").agg(
        _map_by_year("enrolled", "shifted", "mean_average")
    )
    return (
        cohorts.select(
            "cohort.*",
            "by_year",
            years.agg(F.max("school_year")).scalar().alias("last_year"),
        )
        .selectExpr("*", "explode(sequence(cohort_year, last_year)) AS school_year")
        .selectExpr(
            "*",
            "try_element_at(by_year, school_year) AS seen",
            "by_year[cohort_year].enrolled AS cohort_size",
        )
        .selectExpr(
            "cohort_year",
            "entry_program",
            "school_year",
            "cohort_size",
            "coalesce(seen.enrolled, 0) AS enrolled",
            "coalesce(seen.enrolled, 0) / cohort_size AS retention",
            "coalesce(seen.shifted, 0) AS shifted",
            "seen.mean_average",
        )
    )
