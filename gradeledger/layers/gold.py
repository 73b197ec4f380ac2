"""Gold layer of the versioned design: semester averages with honors, and the yearly rollup."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradeledger.functions import grading
from gradeledger.layers.bronze import VersionStore
from gradeledger.layers.silver import VERSION_WEIGHT, is_reported, unnest_history
from gradeledger.operators.dealing import (
    PARTITION_ID_COLUMN,
    Dealer,
    conform_partitioned,
    copartitioned_join_key,
)
from gradeledger.operators.merging import compute_merge_changes
from gradeledger.sources.tables import (
    ACADEMIC_YEARS,
    SEMESTRAL_GRADES,
    STUDENT,
    STUDENT_TERM,
)

AVERAGE_COLUMN = "general_weighted_average"

# Yearly averages are floating point, so smaller differences are treated as rounding error rather than changes.
YEARLY_TOLERANCE = 1e-9

_ATTRIBUTE_COLUMNS = ("program", "remarks", "semester", "school_year")


def term_metric_aggregates(
    grade_column: str = "equivalent_grade", places: int = 2
) -> list[Column]:
    """Return aggregates for a term's weighted average and total units, with grades taken to `places` decimals.

    `reason` explains a null average and is only meaningful in that case.
    """
    total_units = grading.total_units()
    reason = F.when(F.zeroifnull(F.sum("units")) == 0, "no_units").when(
        total_units.isNull(), "too_many_units"
    )
    return [
        grading.weighted_average(grade_column, places).alias(AVERAGE_COLUMN),
        total_units.alias("total_units"),
        reason.otherwise("no_marks").alias("reason"),
    ]


def term_attribute_aggregates() -> list[Column]:
    """Return aggregates for a term's attributes: the maximum program, level, remarks, semester and school year."""
    attribute_aggregates = [
        F.max(column).alias(column) for column in _ATTRIBUTE_COLUMNS
    ]
    return [F.max("academic_level").alias("year_level"), *attribute_aggregates]


def with_first_year(terms: DataFrame) -> DataFrame:
    """Add the student's earliest school year to each term row as `first_year`."""
    return terms.withColumn(
        "first_year",
        F.min("school_year").over(
            Window.partitionBy(copartitioned_join_key([STUDENT], terms))
        ),
    )


def filter_terms_with_average(terms: DataFrame) -> DataFrame:
    """Return the terms that have an average."""
    return terms.filter(f"{AVERAGE_COLUMN} IS NOT NULL").drop("reason")


def filter_terms_without_average(terms: DataFrame) -> DataFrame:
    """Return the terms with a null average, each with its `reason`."""
    return terms.filter(f"{AVERAGE_COLUMN} IS NULL")


def compute_term_results(store: VersionStore, *extra_aggregates: Column) -> DataFrame:
    """Average the current, reported versions of every stored term. `is_counted` flags terms that have any.

    Term attributes come from all versions. `extra_aggregates` can use the boolean `counts` column to select the
    current, reported ones.
    """
    is_counted = F.isnull("superseded_in") & is_reported(store.versions.sparkSession)
    flagged = store.flagged()
    return (
        flagged.withColumns(
            {"counts": is_counted, "units": F.when(is_counted, F.col("units"))}
        )
        .groupBy(copartitioned_join_key(STUDENT_TERM, flagged))
        .agg(
            *term_metric_aggregates(),
            *term_attribute_aggregates(),
            F.bool_or("counts").alias("is_counted"),
            *extra_aggregates,
        )
        .drop(PARTITION_ID_COLUMN)
        .withColumn("academic_honors", grading.published_honors(F.col(AVERAGE_COLUMN)))
    )


def semester_results(versions: DataFrame) -> DataFrame:
    """Build the semester table from a grade store: each student's unit-weighted average and honors per term."""
    return SEMESTRAL_GRADES.conform(
        filter_terms_with_average(compute_term_results(VersionStore(versions)))
    )


def compute_terms_from_history(
    history: DataFrame, versions: DataFrame, partitioner: Dealer | None = None
) -> DataFrame:
    """Compute term metrics from the arrays of a silver table and join term attributes from the grade store."""
    partitioner = partitioner or Dealer.for_students(versions, weight=VERSION_WEIGHT)
    subjects = unnest_history(history, partitioner).withColumn(
        "equivalent_grade", F.col("equivalent_grade").cast("double")
    )
    join_key = copartitioned_join_key(STUDENT_TERM, subjects)
    metrics = subjects.groupBy(join_key).agg(*term_metric_aggregates())
    # max() on strings forces a sort aggregate, which would spill if it ran on a whole input split.
    attributes = versions.select(*STUDENT_TERM, "academic_level", *_ATTRIBUTE_COLUMNS)
    attributes = (
        partitioner.deal(
            attributes if partitioner.students_fit else attributes.distinct()
        )
        .groupBy(join_key)
        .agg(*term_attribute_aggregates())
    )
    terms = metrics.join(attributes.hint("merge"), join_key).drop(PARTITION_ID_COLUMN)
    return terms.withColumn(
        "academic_honors", grading.published_honors(F.col(AVERAGE_COLUMN))
    )


def compute_semesters_from_history(
    history: DataFrame, versions: DataFrame
) -> DataFrame:
    """Build the semester table with averages computed from a silver table."""
    return SEMESTRAL_GRADES.conform(
        filter_terms_with_average(compute_terms_from_history(history, versions))
    )


def yearly_results(versions: DataFrame) -> DataFrame:
    """Build the yearly table from a grade store."""
    return roll_up_years(compute_term_results(VersionStore(versions)))


def roll_up_years(terms: DataFrame) -> DataFrame:
    """Return one row per student and year level that has a first semester, with running average and awards.

    Terms without an average only contribute to the student's first school year. Partitioning by student is preserved.
    """
    year_levels = (
        filter_terms_with_average(with_first_year(terms))
        .groupBy(copartitioned_join_key([STUDENT, "year_level", "first_year"], terms))
        .agg(
            F.max("program").alias("program"),
            F.max("school_year").alias("school_year"),
            *year_aggregates(),
        )
        .filter("first_honors IS NOT NULL")
    )
    study_year = grading.year_of_study()
    academic_level = F.when(
        study_year < grading.YEARS_OF_STUDY, grading.UNDERGRADUATE
    ).when(study_year == grading.YEARS_OF_STUDY, grading.GRADUATE)
    return conform_partitioned(
        ACADEMIC_YEARS,
        with_year_summary(year_levels).withColumn("academic_level", academic_level),
    )


def roll_up_merged_semesters(
    semesters: DataFrame, terms: DataFrame, partitioner: Dealer | None = None
) -> DataFrame:
    """Roll up a merged semester table, taking each student's first school year from all stored `terms`."""
    combined = semesters.unionByName(
        terms.select(STUDENT, "school_year"), allowMissingColumns=True
    )
    return roll_up_years(partitioner.deal(combined) if partitioner else combined)


def year_aggregates() -> list[Column]:
    """Return aggregates over a year's terms. If a semester occurs twice, honors come from the later term."""
    return [
        F.avg(AVERAGE_COLUMN).alias(AVERAGE_COLUMN),
        F.expr("try_cast(sum(total_units) AS int) AS total_units"),
        F.expr(
            "max_by(academic_honors, if(semester = 1, term_code, NULL)) AS first_honors"
        ),
        F.expr(
            "max_by(academic_honors, if(semester = 2, term_code, NULL)) AS second_honors"
        ),
    ]


def with_year_summary(years: DataFrame) -> DataFrame:
    """Add the running average, awards and status to rows aggregated with `year_aggregates`."""
    cumulative_window = Window.partitionBy(
        copartitioned_join_key([STUDENT], years)
    ).orderBy("school_year", "year_level")
    return years.withColumns(
        {
            "cumulative_average": F.avg(AVERAGE_COLUMN).over(cumulative_window),
            "academic_awards": grading.format_awards("first_honors", "second_honors"),
            "school_year_status": F.when(
                F.isnull("second_honors"), grading.ON_GOING
            ).otherwise(grading.FINISHED),
        }
    )


def semester_changes(target: DataFrame, source: DataFrame) -> DataFrame:
    """Compute merge changes for the semester table. A row is updated only when its average differs."""
    return compute_merge_changes(
        SEMESTRAL_GRADES,
        target,
        source,
        update=[AVERAGE_COLUMN, "total_units", "academic_honors", "remarks"],
        when=f"target.{AVERAGE_COLUMN} IS DISTINCT FROM source.{AVERAGE_COLUMN}",
    )


def year_changes(target: DataFrame, source: DataFrame) -> DataFrame:
    """Compute merge changes for the yearly table. A row is updated only when its yearly average or status differs."""
    return compute_merge_changes(
        ACADEMIC_YEARS,
        target,
        source,
        update=[
            AVERAGE_COLUMN,
            "cumulative_average",
            "total_units",
            "academic_awards",
            "school_year_status",
        ],
        when=f"abs(target.{AVERAGE_COLUMN} - source.{AVERAGE_COLUMN}) > {YEARLY_TOLERANCE}"
        " OR target.school_year_status <> source.school_year_status",
    )
