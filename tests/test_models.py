"""Tests for the forecast, risk and segmentation models: holdout accuracy, data leakage and reproducibility."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeledger.layers import corrected
from gradeledger.layers.corrected import get_latest_attempts
from gradeledger.layers.gold import AVERAGE_COLUMN
from gradeledger.models.difficulty import compute_adjusted_grades
from gradeledger.models.outlook import (
    FIRST_SCORED_TERM,
    predict_failure_risk,
    forecast_averages,
)
from gradeledger.models.profiles import FEATURES, NUM_CLUSTERS, segment_students
from gradeledger.sources.tables import GRADE_VERSIONS, STUDENT
from tests.building import make_table_df, stored, values
from tests.comparing import require_sample_dir


@pytest.fixture(scope="module")
def versions(spark) -> DataFrame:
    return spark.read.parquet(f"{require_sample_dir('sf0.01')}/grade_versions.parquet")


def to_indexed_pandas(df: DataFrame, *index_cols: str) -> pd.DataFrame:
    return df.toArrow().to_pandas().set_index(list(index_cols)).sort_index()


def with_inverted_grades(versions_df: DataFrame) -> DataFrame:
    """Invert every grade in the scored terms and repartition the result."""
    inverted_grade = F.expr(
        f"if(term_code < {FIRST_SCORED_TERM}, equivalent_grade, 6 - equivalent_grade)"
    )
    return versions_df.withColumn("equivalent_grade", inverted_grade).repartition(3)


def test_forecast_beats_both_baselines_without_target_leakage(versions):
    semesters_df = corrected.compute_semester_results(versions)
    scored_pdf = to_indexed_pandas(
        forecast_averages(semesters_df), "term_code", STUDENT
    )
    training_mean = (
        semesters_df.where(F.col("term_code") < FIRST_SCORED_TERM)
        .agg(F.avg(AVERAGE_COLUMN))
        .first()[0]
    )

    def rmse(forecast: pd.Series | float) -> float:
        return np.sqrt(((scored_pdf.actual_average - forecast) ** 2).mean())

    assert len(scored_pdf) > 300 and scored_pdf.predicted_average.between(1, 5).all()
    assert rmse(scored_pdf.predicted_average) < min(
        rmse(training_mean), rmse(scored_pdf.previous_average)
    )

    inverted_pdf = to_indexed_pandas(
        forecast_averages(
            corrected.compute_semester_results(with_inverted_grades(versions))
        ),
        "term_code",
        STUDENT,
    )
    assert inverted_pdf.predicted_average[FIRST_SCORED_TERM].equals(
        scored_pdf.predicted_average[FIRST_SCORED_TERM]
    )


def test_failure_risk_meets_auc_threshold_without_target_leakage(versions):
    def score_risk(versions_df: DataFrame) -> pd.DataFrame:
        return to_indexed_pandas(
            predict_failure_risk(
                corrected.compute_semester_results(versions_df),
                get_latest_attempts(versions_df),
            ),
            "term_code",
            STUDENT,
        )

    scored_pdf = score_risk(versions)
    pairwise_margins = (
        scored_pdf.risk[scored_pdf.failed].to_numpy()[:, None]
        - scored_pdf.risk[~scored_pdf.failed].to_numpy()
    )
    assert min(pairwise_margins.shape) >= 40 and scored_pdf.risk.between(0, 1).all()
    assert (np.sign(pairwise_margins).mean() + 1) / 2 >= 0.7
    assert scored_pdf.risk.mean() == pytest.approx(scored_pdf.failed.mean(), abs=0.1)
    assert (
        score_risk(with_inverted_grades(versions))
        .risk[FIRST_SCORED_TERM]
        .equals(scored_pdf.risk[FIRST_SCORED_TERM])
    )


def test_models_fall_back_to_baselines_without_training_data(spark):
    rows = [
        stored("A", 9.0, 20242),
        stored("B", 5.0, 20251),
        stored("C", 1.0, 20251, units=None),
    ]
    versions_df = make_table_df(GRADE_VERSIONS, rows)
    semesters_df = corrected.compute_semester_results(versions_df)
    assert values(
        forecast_averages(semesters_df), "previous_average", "predicted_average"
    ) == [(9.0, 5.0)]
    assert values(
        predict_failure_risk(semesters_df, get_latest_attempts(versions_df)),
        "failed",
        "risk",
    ) == [(True, 0.5)]


@pytest.mark.parametrize("examples", [1, 2, 9])
def test_models_fit_on_small_training_sets(spark, examples):
    def make_student_rows(
        student: int, grades: tuple[float, float], terms: tuple[int, int]
    ) -> list[dict]:
        return [
            stored(f"S{student}-{term}", grade, term, student=student)
            for grade, term in zip(grades, terms)
        ]

    rows = [
        row
        for n in range(examples)
        for row in make_student_rows(
            n, (3.0, 5.0) if n % 2 else (1.0, 2.0), (20231, 20232)
        )
    ]
    rows += make_student_rows(100, (1.0, 1.0), (20242, 20251)) + make_student_rows(
        101, (3.0, 1.0), (20242, 20251)
    )
    versions_df = make_table_df(GRADE_VERSIONS, rows)
    semesters_df = corrected.compute_semester_results(versions_df)
    expected = [2.0, 5.0] if examples > 1 else [2.0, 2.0]
    assert values(
        forecast_averages(semesters_df), "predicted_average"
    ) == pytest.approx(expected, abs=0.05)
    (_, strong_student_risk), (_, weak_student_risk) = values(
        predict_failure_risk(semesters_df, get_latest_attempts(versions_df)),
        STUDENT,
        "risk",
    )
    assert (
        strong_student_risk < 0.5 < weak_student_risk
        if examples > 1
        else strong_student_risk == weak_student_risk
    )


def within_cluster_variance_ratio(profiles_pdf: pd.DataFrame) -> float:
    """Return the ratio of within-cluster to total sum of squares for the standardized features."""
    features = profiles_pdf[list(FEATURES)]
    z_scores = (features - features.mean()) / features.std()
    residuals = z_scores - z_scores.groupby(profiles_pdf.cluster).transform("mean")
    return (residuals**2).to_numpy().sum() / (z_scores**2).to_numpy().sum()


def test_failure_rate_outliers_form_a_separate_cluster(spark):
    semesters_df = spark.range(8_000).selectExpr(
        f"id DIV 2 AS {STUDENT}",
        "20231 + id % 2 AS term_code",
        f"round(2 + randn(1) / 4, 3) AS {AVERAGE_COLUMN}",
        "8 AS subjects",
        "if(id < 8, 4, 0) AS failed_subjects",
    )
    profiles_pdf = to_indexed_pandas(segment_students(semesters_df), STUDENT)
    assert within_cluster_variance_ratio(profiles_pdf) <= 0.35
    assert list(
        profiles_pdf.index[profiles_pdf.cluster == profiles_pdf.cluster[0]]
    ) == [0, 1, 2, 3]


def test_clusters_meet_explained_variance_threshold_and_are_deterministic(versions):
    semesters_df = corrected.compute_semester_results(versions)
    profiles_pdf = to_indexed_pandas(segment_students(semesters_df), STUDENT)
    assert set(profiles_pdf.cluster) == set(range(NUM_CLUSTERS))
    assert within_cluster_variance_ratio(profiles_pdf) <= 0.55
    assert to_indexed_pandas(
        segment_students(semesters_df.repartition(5)), STUDENT
    ).cluster.equals(profiles_pdf.cluster)


def test_identical_students_share_a_cluster_and_single_term_students_are_excluded(
    spark,
):
    identical_rows = [
        stored("A", 2.0, term, student=student)
        for student in (1, 2)
        for term in (20231, 20232)
    ]
    semesters_df = corrected.compute_semester_results(
        make_table_df(GRADE_VERSIONS, [*identical_rows, stored("A", 1.0, student=3)])
    )
    assert values(segment_students(semesters_df), STUDENT, "cluster") == [
        (1, 0),
        (2, 0),
    ]


def test_subject_difficulty_controls_for_student_ability(spark):
    # Strong students do worse than usual in the hard subject; weak ones do better than usual in the easy one.
    grades_by_elective = {"hard": (1.0, 2.0), "easy": (3.0, 2.25)}
    rows = []
    for elective, (core_grade, elective_grade) in grades_by_elective.items():
        for student in range(len(rows), len(rows) + 30):
            rows += [
                stored(f"core {ordinal}", core_grade, student=student, ordinal=ordinal)
                for ordinal in range(2, 22)
            ]
            rows.append(stored(elective, elective_grade, student=student))
    difficulty_pdf = to_indexed_pandas(
        compute_adjusted_grades(make_table_df(GRADE_VERSIONS, rows), sweeps=3), "code"
    )
    assert difficulty_pdf.mean_grade["hard"] < difficulty_pdf.mean_grade["easy"]
    assert (
        difficulty_pdf.adjusted_grade["hard"]
        > difficulty_pdf.adjusted_grade["core 2"]
        > difficulty_pdf.adjusted_grade["easy"]
    )
