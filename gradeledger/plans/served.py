"""Gold tables used by reports, read from the warehouse when up to date and computed otherwise."""

from pyspark.sql import DataFrame

from gradeledger.layers import corrected, first_write, gold
from gradeledger.sources.inputs import Inputs
from gradeledger.sources.tables import (
    ACADEMIC_YEARS,
    ATTEMPT_VERSIONS,
    GRADE_VERSIONS,
    LEGACY_GRADES,
    SEMESTRAL_GRADES,
    STUDENT_METRICS,
)


def served_semesters(inputs: Inputs) -> DataFrame:
    """Return the semester table for the versioned design."""
    return inputs.derived(SEMESTRAL_GRADES, GRADE_VERSIONS, gold.semester_results)


def served_years(inputs: Inputs) -> DataFrame:
    """Return the academic year table for the versioned design."""
    return inputs.derived(ACADEMIC_YEARS, GRADE_VERSIONS, gold.yearly_results)


def served_metrics(inputs: Inputs) -> DataFrame:
    """Return the semester table for the insert-only design."""
    return inputs.derived(STUDENT_METRICS, LEGACY_GRADES, first_write.semester_metrics)


def corrected_versions(inputs: Inputs) -> DataFrame:
    """Return the union of the grade store and the versions appended by `bronze_load_corrected`."""
    return corrected.union_versions(
        inputs.read(GRADE_VERSIONS), inputs.published(ATTEMPT_VERSIONS)
    )


def corrected_semesters(inputs: Inputs) -> DataFrame:
    """Compute the semester table for the corrected design."""
    return corrected.compute_semester_results(corrected_versions(inputs))
