"""Jobs for curriculum planning and student advising."""

from pyspark.sql import DataFrame, SparkSession

from gradeledger.layers import corrected
from gradeledger.models import difficulty, outlook, profiles
from gradeledger.models.outlook import FIRST_SCORED_TERM
from gradeledger.plans.served import corrected_semesters, corrected_versions
from gradeledger.reports import students, subjects
from gradeledger.sources.inputs import Inputs
from gradeledger.sources.tables import GRADE_VERSIONS, STAGED_GRADES


def subject_outcomes(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report student outcomes and grade amendment frequency per subject and term."""
    inputs = Inputs(spark, input_dir, warehouse_dir)
    return subjects.outcomes(inputs.read(GRADE_VERSIONS))


def retake_outcomes(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report whether and when students passed a subject that they took in more than one term."""
    inputs = Inputs(spark, input_dir, warehouse_dir)
    return subjects.retakes(inputs.read(GRADE_VERSIONS))


def subject_difficulty(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate each subject's grading difficulty, adjusted for the ability of the students who take it."""
    inputs = Inputs(spark, input_dir, warehouse_dir)
    return difficulty.compute_adjusted_grades(inputs.read(GRADE_VERSIONS))


def subject_families(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Group the codes that identify the same subject across code and title changes."""
    inputs = Inputs(spark, input_dir, warehouse_dir)
    stored, staged = (
        inputs.read(table).select("code", "descriptive")
        for table in (GRADE_VERSIONS, STAGED_GRADES)
    )
    return subjects.families(stored.union(staged))


def cohort_progression(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report retention, program changes and averages per entry cohort and year."""
    inputs = Inputs(spark, input_dir, warehouse_dir)
    return students.cohort_years(corrected_semesters(inputs))


def next_term_average_forecast(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    first_scored_term: int = FIRST_SCORED_TERM,
) -> DataFrame:
    """Forecast semester averages from earlier terms, to anticipate honors before grades are posted."""
    inputs = Inputs(spark, input_dir, warehouse_dir)
    return outlook.forecast_averages(corrected_semesters(inputs), first_scored_term)


def failure_risk_scores(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    first_scored_term: int = FIRST_SCORED_TERM,
) -> DataFrame:
    """Score each student's risk of failing a subject in a term, for early advising."""
    inputs = Inputs(spark, input_dir, warehouse_dir)
    versions = corrected_versions(inputs)
    return outlook.predict_failure_risk(
        corrected.compute_semester_results(versions),
        corrected.get_latest_attempts(versions),
        first_scored_term,
    )


def student_profile_clusters(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Segment students by academic performance, grade trend and failures, to plan advising."""
    inputs = Inputs(spark, input_dir, warehouse_dir)
    return profiles.segment_students(corrected_semesters(inputs))
