"""Subject difficulty adjusted for student ability: a two-way effects model fitted by alternating means."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeledger.layers.corrected import get_latest_attempts
from gradeledger.operators.partitioning import can_broadcast
from gradeledger.sources.scratch import checkpoint
from gradeledger.sources.tables import STUDENT

SWEEPS = 10
# Number of pseudo-observations at the global mean added to each effect, to regularize small samples.
SHRINKAGE = 5


def compute_adjusted_grades(versions: DataFrame, sweeps: int = SWEEPS) -> DataFrame:
    """Return the attempt count, mean grade and expected grade of an average student for each subject code.

    Each iteration fits the student effects given the current subject effects, then refits the subject effects.
    Attempts are aggregated to one row per student and subject and partitioned by student once, so an iteration
    shuffles only per-subject sums.
    """
    sum_exprs = (F.sum("attempts").alias("attempts"), F.sum("points").alias("points"))
    attempts = get_latest_attempts(versions).selectExpr(
        STUDENT, "code", "1 AS attempts", "equivalent_grade AS points"
    )
    student_subject_totals = (
        attempts.groupBy(STUDENT, "code").agg(*sum_exprs).repartition(STUDENT).persist()
    )
    try:
        subject_totals = checkpoint(
            student_subject_totals.groupBy("code").agg(*sum_exprs)
        )
        subject_count, global_mean = subject_totals.selectExpr(
            "count(*)", "coalesce(sum(points) / sum(attempts), 0)"
        ).first()
        centered = student_subject_totals.withColumn(
            "excess", F.col("points") - F.col("attempts") * global_mean
        )
        effects = subject_totals.select("code", F.lit(0.0).alias("effect"))
        for _ in range(sweeps):
            lookup = (
                F.broadcast(effects)
                if can_broadcast(effects, subject_count)
                else effects
            )
            effects = checkpoint(_update_subject_effects(centered, lookup))
    finally:
        student_subject_totals.unpersist()
    adjusted_grade = (F.col("effect") + global_mean).alias("adjusted_grade")
    mean_grade = F.expr("points / attempts AS mean_grade")
    return subject_totals.join(effects, "code").select(
        "code", "attempts", mean_grade, adjusted_grade
    )


def _update_subject_effects(centered: DataFrame, effects: DataFrame) -> DataFrame:
    student_window = f"OVER (PARTITION BY {STUDENT})"
    student_effect = f"sum(excess - attempts * effect) {student_window} / (sum(attempts) {student_window} + {SHRINKAGE})"
    fitted = centered.join(effects, "code").withColumn(
        "student_effect", F.expr(student_effect)
    )
    return fitted.groupBy("code").agg(
        F.expr(
            f"sum(excess - attempts * student_effect) / (sum(attempts) + {SHRINKAGE}) AS effect"
        )
    )
