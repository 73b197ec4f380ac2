"""Grading rules. Grades range from 1.00 (best) to 5.00 (fail), so lower averages are better."""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

PRESIDENTS_LIST = "President's lister"
DEANS_LIST = "Dean's lister"
NO_HONORS = "None"
FINISHED = "Finished"
ON_GOING = "On-going"
UNDERGRADUATE = "Undergraduate"
GRADUATE = "Graduate"

BEST_GRADE = 1.0
LOWEST_PASSING_GRADE = 3.0
WORST_GRADE = 5.0
YEARS_OF_STUDY = 4

# Published ranges of semester averages, with inclusive bounds.
PRESIDENTS_BAND = (1.00, 1.25)
DEANS_BAND = (1.26, 1.75)


def published_honors(average: Column) -> Column:
    """Assign honors using the published bands. Averages have three decimals, so 1.251 to 1.259 get no honors."""
    return (
        F.when(average.between(*PRESIDENTS_BAND), PRESIDENTS_LIST)
        .when(average.between(*DEANS_BAND), DEANS_LIST)
        .otherwise(NO_HONORS)
    )


def gapless_honors(average: Column) -> Column:
    """Assign honors using only each band's upper bound, so there is no gap between bands."""
    return (
        F.when(average <= PRESIDENTS_BAND[1], PRESIDENTS_LIST)
        .when(average <= DEANS_BAND[1], DEANS_LIST)
        .otherwise(NO_HONORS)
    )


def year_of_study() -> Column:
    """Return the 1-based year of study for `school_year`, counted from the student's `first_year` and uncapped."""
    return F.expr("school_year - first_year + 1")


def academic_level() -> Column:
    """Return the year of study, or null if it exceeds the length of a degree."""
    return F.when(year_of_study() <= YEARS_OF_STUDY, year_of_study())


def total_units(units_col: str = "units") -> Column:
    """Return an aggregate that sums `units_col`; null if there are no values or the sum overflows an int."""
    return F.expr(f"try_cast(sum({units_col}) AS int)")


def weighted_average(grade_col: str, decimals: int, units_col: str = "units") -> Column:
    """Return an aggregate for the unit-weighted mean grade, rounded half up to three decimal places.

    Grades are first rounded to `decimals` places. Honors depend on the third decimal of the mean, so grades are
    scaled to integers: doubles sum integers exactly in any order, and a single division produces a rounding tie
    only if the exact quotient is one. With no units or grades the result is null rather than an error, so one
    student's rows cannot fail a load.
    """
    scale = 10**decimals
    # Decimal rounding of a double is slow, so apply it only to the rare grades with extra decimal places.
    rounded_expr = f"if(rint({grade_col} * {scale}) / {scale} = {grade_col}, {grade_col}, round({grade_col}, {decimals}))"
    weighted_sum = F.expr(f"sum({units_col} * rint({rounded_expr} * {scale}))")
    scale_ratio = Fraction(1000, scale)
    thousandths = F.try_divide(
        weighted_sum * scale_ratio.numerator,
        total_units(units_col).cast("double") * scale_ratio.denominator,
    )
    return F.round(thousandths) / 1000


def format_awards(first_semester_col: str, second_semester_col: str) -> Column:
    """Concatenate both semesters' honors, using 'On-going' for a semester that has no result."""
    return F.concat_ws(
        " : ",
        *(
            F.coalesce(honors_col, F.lit(ON_GOING))
            for honors_col in (first_semester_col, second_semester_col)
        ),
    )
