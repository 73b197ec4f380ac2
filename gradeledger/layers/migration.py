"""Migrate grades from the insert-only store to the versioned store so that the former can be retired."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeledger.functions import grading
from gradeledger.layers.sessions import get_first_years
from gradeledger.layers.validation import NULL_GRADE
from gradeledger.operators.picking import first_per_key
from gradeledger.sources.tables import (
    ATTEMPT,
    GRADE_VERSIONS,
    STUDENT,
    STUDENT_SUBJECT,
    VERSION_KEY,
)

MIGRATED = "migrated"
KEY_EXISTS = "key_taken"


def find_missing_attempts(grades: DataFrame, versions: DataFrame) -> DataFrame:
    """Return one version per attempt found only in the insert-only `grades`, with its migration `outcome`.

    Each version reuses its subject's current entry number, so it neither supersedes a retake nor is superseded by
    one. Its academic level is recomputed because the insert-only store restarted levels with every extraction.
    """
    missing = grades.join(versions, list(ATTEMPT), "anti")
    max_entry_numbers = versions.groupBy(*STUDENT_SUBJECT).agg(
        F.max("entry_number").alias("entry_number")
    )
    outcome = (
        F.when(F.isnull("equivalent_grade"), NULL_GRADE)
        .when(F.col("is_taken"), KEY_EXISTS)
        .otherwise(MIGRATED)
    )
    return (
        first_per_key(missing, ATTEMPT, ["equivalent_grade", "subject_number"])
        .join(max_entry_numbers, list(STUDENT_SUBJECT), "left")
        .fillna(1, "entry_number")
        .join(get_first_years(grades, versions), STUDENT)
        .withColumn("academic_level", grading.academic_level())
        .join(
            versions.selectExpr(*VERSION_KEY, "true AS is_taken"),
            list(VERSION_KEY),
            "left",
        )
        .select(*GRADE_VERSIONS.columns, outcome.alias("outcome"))
    )
