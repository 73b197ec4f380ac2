"""Forecast a student's next-term average and risk of failing a subject from prior terms.

Models are trained on terms before a cutoff and score terms from the cutoff onward, so all scores are out of sample.
"""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradeledger.functions.grading import BEST_GRADE, LOWEST_PASSING_GRADE, WORST_GRADE
from gradeledger.layers.gold import AVERAGE_COLUMN
from gradeledger.sources.scratch import checkpoint
from gradeledger.sources.tables import STUDENT, STUDENT_TERM

FIRST_SCORED_TERM = 20251

_RIDGE_PENALTY = 0.01
# Floating-point summation order affects a weight's last bits. Rounding makes scores reproducible across runs.
_WEIGHT_PLACES = 6
# Number of pseudo-observations at the global rate used to smooth each subject's failure rate.
_RATE_SHRINKAGE = 20

_HISTORY_FEATURES = (
    "previous_average",
    "earlier_average",
    "earlier_best",
    "earlier_fail_share",
)


def _build_examples(semesters: DataFrame) -> DataFrame:
    """Return every term after a student's first, with features computed from prior terms only."""
    history_window = (
        Window.partitionBy(STUDENT)
        .orderBy("term_code")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    features = {
        "previous_average": F.last(AVERAGE_COLUMN).over(history_window),
        "earlier_average": F.avg(AVERAGE_COLUMN).over(history_window),
        "earlier_best": F.min(AVERAGE_COLUMN).over(history_window),
        "earlier_fail_share": F.sum("failed_subjects").over(history_window)
        / F.sum("subjects").over(history_window),
    }
    return semesters.withColumns(features).filter("previous_average IS NOT NULL")


def _fit_linear_predictor(
    estimator: LinearRegression | LogisticRegression,
    train_df: DataFrame,
    features: Sequence[str],
) -> Column:
    """Fit a linear model and return its linear predictor as a column expression."""
    model = estimator.fit(
        VectorAssembler(inputCols=list(features), outputCol="features").transform(
            train_df
        )
    )
    predictor = F.lit(round(model.intercept, _WEIGHT_PLACES))
    for feature, weight in zip(features, model.coefficients):
        predictor += F.col(feature) * round(float(weight), _WEIGHT_PLACES)
    return predictor


def forecast_averages(
    semesters: DataFrame, first_scored_term: int = FIRST_SCORED_TERM
) -> DataFrame:
    """Return each scored term's actual average and a ridge regression forecast from the student's history.

    Falls back to the mean of the prior terms only if the training set is empty.
    """
    examples = checkpoint(
        _build_examples(semesters).select(
            *STUDENT_TERM, AVERAGE_COLUMN, *_HISTORY_FEATURES
        )
    )
    train_df = examples.filter(F.col("term_code") < first_scored_term)
    forecast = F.col("earlier_average")
    if not train_df.isEmpty():
        ridge = LinearRegression(
            labelCol=AVERAGE_COLUMN, regParam=_RIDGE_PENALTY, solver="normal"
        )
        forecast = _fit_linear_predictor(ridge, train_df, _HISTORY_FEATURES)
    return examples.filter(F.col("term_code") >= first_scored_term).select(
        *STUDENT_TERM,
        "previous_average",
        F.col(AVERAGE_COLUMN).alias("actual_average"),
        F.least(F.greatest(forecast, F.lit(BEST_GRADE)), F.lit(WORST_GRADE)).alias(
            "predicted_average"
        ),
    )


def _expected_failures(attempts: DataFrame, first_scored_term: int) -> DataFrame:
    """Compute expected failures per student and term from subject failure rates in the training terms.

    Training attempts use leave-one-out rates to prevent label leakage.
    """
    outcomes = attempts.selectExpr(
        *STUDENT_TERM,
        "code",
        f"int(term_code < {first_scored_term}) AS is_known",
        f"int(term_code < {first_scored_term} AND equivalent_grade > {LOWEST_PASSING_GRADE}) AS is_known_failure",
    )
    outcomes = checkpoint(outcomes)
    subject_totals = outcomes.groupBy("code").agg(
        F.sum("is_known").alias("known"), F.sum("is_known_failure").alias("failures")
    )
    global_rate = outcomes.selectExpr(
        "coalesce(try_divide(sum(is_known_failure), sum(is_known)), 0)"
    ).first()[0]
    smoothed_rate = f"(failures - is_known_failure + {global_rate * _RATE_SHRINKAGE}D) / (known - is_known + {_RATE_SHRINKAGE})"
    # Sum as decimals so that the total does not depend on row order.
    expected = F.expr(
        f"double(sum(CAST({smoothed_rate} AS decimal(8,7)))) AS expected_failures"
    )
    return outcomes.join(subject_totals, "code").groupBy(*STUDENT_TERM).agg(expected)


def predict_failure_risk(
    semesters: DataFrame,
    attempts: DataFrame,
    first_scored_term: int = FIRST_SCORED_TERM,
) -> DataFrame:
    """Predict the probability of failing a subject in each scored term from the student's history and subjects taken.

    Falls back to the smoothed overall failure rate only if the training set lacks one of the two classes.
    """
    features = (*_HISTORY_FEATURES, "subjects", "expected_failures")
    examples = _build_examples(semesters).join(
        _expected_failures(attempts, first_scored_term), list(STUDENT_TERM)
    )
    examples = checkpoint(
        examples.selectExpr(
            *STUDENT_TERM, "double(failed_subjects > 0) AS label", *features
        )
    )
    train_df = examples.filter(F.col("term_code") < first_scored_term)
    fail_count, pass_count = train_df.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).first()
    risk = F.lit((fail_count + 1) / (fail_count + pass_count + 2))
    if fail_count and pass_count:
        risk = 1 / (
            1
            + F.exp(
                -_fit_linear_predictor(
                    LogisticRegression(regParam=_RIDGE_PENALTY), train_df, features
                )
            )
        )
    holdout_df = examples.filter(F.col("term_code") >= first_scored_term)
    return holdout_df.select(
        *STUDENT_TERM, F.expr("label = 1 AS failed"), risk.alias("risk")
    )
