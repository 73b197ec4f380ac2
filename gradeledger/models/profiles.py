"""Cluster students by mean average, grade trend and failure rate."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeledger.layers.gold import AVERAGE_COLUMN
from gradeledger.session import run_concurrently
from gradeledger.sources.scratch import checkpoint
from gradeledger.sources.tables import STUDENT

NUM_CLUSTERS = 4
FEATURES = ("mean_average", "trend", "fail_share")

_SEEDS = (1, 2, 3, 4)
_STUDENTS_PER_TASK = 250_000


def build_student_profiles(semesters: DataFrame) -> DataFrame:
    """Compute the three clustering features for every student with at least two terms."""
    decimal_average = f"CAST({AVERAGE_COLUMN} AS decimal(18,3))"
    profiles = semesters.groupBy(STUDENT).agg(
        F.count("*").alias("terms"),
        F.expr(f"double(sum({decimal_average})) / count(*) AS mean_average"),
        F.expr(
            f"double(max_by({decimal_average}, term_code) - min_by({decimal_average}, term_code)) AS trend"
        ),
        F.expr("sum(failed_subjects) / sum(subjects) AS fail_share"),
    )
    return profiles.filter("terms > 1").drop("terms")


def segment_students(semesters: DataFrame) -> DataFrame:
    """Return each student profile with its `cluster`, numbered from best to worst mean average.

    K-means is fitted on all students' standardized features, and each student is assigned to the nearest centroid.
    """
    profiles = checkpoint(build_student_profiles(semesters))
    z_scores = _standardize_features(profiles)
    centroids = _fit_centroids(profiles, z_scores)
    if not centroids:
        return profiles.withColumn("cluster", F.lit(0))
    distances = ", ".join(
        " + ".join(
            f"pow(scores[{axis}] - {value}D, 2)" for axis, value in enumerate(centroid)
        )
        for centroid in centroids
    )
    return (
        profiles.withColumn("scores", z_scores)
        .withColumn("distances", F.expr(f"array({distances})"))
        .selectExpr(
            STUDENT,
            *FEATURES,
            "int(array_position(distances, array_min(distances))) - 1 AS cluster",
        )
    )


def _standardize_features(profiles: DataFrame) -> Column:
    """Return an array column of feature z-scores, using 0 for constant features."""
    stats = profiles.selectExpr(
        *(
            f"array(round(avg({name}), 9), round(stddev_pop({name}), 9))"
            for name in FEATURES
        )
    )
    return F.array(
        *(
            (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
            for name, (mean, stddev) in zip(FEATURES, stats.first())
        )
    )


def _fit_centroids(profiles: DataFrame, z_scores: Column) -> list[list[float]]:
    """Return the sorted centroids of the lowest-cost k-means run, or an empty list if no two points differ."""
    student_count, min_scores, max_scores = profiles.agg(
        F.count("*"), F.min(z_scores), F.max(z_scores)
    ).first()
    if min_scores == max_scores:
        return []
    # Random initialization depends on row layout, so partition and sort by student to make it deterministic.
    partitioned = profiles.repartition(
        student_count // _STUDENTS_PER_TASK + 1, STUDENT
    ).sortWithinPartitions(STUDENT)
    points = checkpoint(partitioned.select(array_to_vector(z_scores).alias("features")))
    estimators = [KMeans(k=NUM_CLUSTERS, seed=seed, tol=1e-2) for seed in _SEEDS]
    models = run_concurrently(
        profiles.sparkSession,
        *(partial(estimator.fit, points) for estimator in estimators),
    )
    best_model = min(
        models, key=lambda model: float(f"{model.summary.trainingCost:.8g}")
    )
    return sorted(
        [round(float(value), 9) for value in centroid]
        for centroid in best_model.clusterCenters()
    )
