"""Reports on subject outcomes, retakes and equivalent subject codes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeledger.functions.grading import LOWEST_PASSING_GRADE
from gradeledger.functions.text import normalize
from gradeledger.layers.corrected import get_latest_attempts, latest_version_struct
from gradeledger.operators.components import connected_components
from gradeledger.sources.scratch import checkpoint
from gradeledger.sources.tables import ATTEMPT, STUDENT_SUBJECT


def outcomes(versions: DataFrame) -> DataFrame:
    """Return the most common title, attempts, failures, mean and median grade and regrades per code and term."""
    attempts = versions.groupBy(*ATTEMPT).agg(
        latest_version_struct("equivalent_grade", "descriptive").alias("counted"),
        F.expr("min(equivalent_grade) <> max(equivalent_grade) AS is_regraded"),
    )
    # Mode and median keep one counter per distinct title or grade and are partially aggregated before the shuffle.
    return attempts.groupBy("code", "term_code").agg(
        F.mode("counted.descriptive", deterministic=True).alias("descriptive"),
        F.count("*").alias("attempts"),
        F.count_if(F.col("counted.equivalent_grade") > LOWEST_PASSING_GRADE).alias(
            "failed"
        ),
        F.avg("counted.equivalent_grade").alias("mean_grade"),
        F.median("counted.equivalent_grade").alias("median_grade"),
        F.count_if("is_regraded").alias("regraded"),
    )


def retakes(versions: DataFrame) -> DataFrame:
    """Return the first, last and best grade and the first passing term for each subject a student retook."""
    subjects = get_latest_attempts(versions).groupBy(*STUDENT_SUBJECT)
    return subjects.agg(
        F.count("*").alias("attempts"),
        F.min("term_code").alias("first_term"),
        F.max("term_code").alias("last_term"),
        F.min_by("equivalent_grade", "term_code").alias("first_grade"),
        F.max_by("equivalent_grade", "term_code").alias("last_grade"),
        F.min("equivalent_grade").alias("best_grade"),
        F.expr(
            f"min(if(equivalent_grade <= {LOWEST_PASSING_GRADE}, term_code, NULL)) AS passed_term"
        ),
    ).filter("attempts > 1")


def families(grades: DataFrame) -> DataFrame:
    """Map each subject code to its `family`: the smallest code transitively linked by normalized code or title."""
    code_titles = grades.select("code", "descriptive").distinct()
    normalized_columns = (
        normalize("code").alias("name"),
        normalize("descriptive").alias("title"),
    )
    normalized = checkpoint(code_titles.select("code", *normalized_columns))

    # Link each code to one representative per title to avoid generating all pairs for common titles.
    with_title = normalized.filter("title <> ''")
    representatives = with_title.groupBy("title").agg(F.min("name").alias("neighbor"))
    components = connected_components(
        with_title.join(representatives, "title").selectExpr("name AS node", "neighbor")
    )

    codes = (
        normalized.selectExpr("code", "name AS node")
        .distinct()
        .join(components, "node", "left")
    )
    members = codes.selectExpr("code", "coalesce(component, node) AS component")
    family_labels = members.groupBy("component").agg(
        F.min("code").alias("family"), F.count("*").alias("family_codes")
    )
    return members.join(family_labels, "component").drop("component")
