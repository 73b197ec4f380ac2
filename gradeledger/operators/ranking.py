"""Compute ranks and exact percentiles from counts per distinct value, to avoid sorting large groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradeledger.sources.scratch import materialize

_BLOCKS_PER_E_FOLD = 64


def with_rank(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Add `rank` (1 plus the number of rows in the group with a lower value) and `group_size`. Null keys form a group.

    Intended for values on a bounded scale, such as averages: the window holds one row per distinct value.
    """
    group_window = Window.partitionBy(*group_cols).orderBy(value_col)
    ranks = (
        df.groupBy(*group_cols, value_col)
        .count()
        .select(
            F.struct(*group_cols, value_col).alias("_place"),
            (F.sum("count").over(group_window) - F.col("count") + 1).alias("rank"),
            F.sum("count").over(Window.partitionBy(*group_cols)).alias("group_size"),
        )
    )
    return (
        df.withColumn("_place", F.struct(*group_cols, value_col))
        .join(ranks, "_place", "left")
        .drop("_place")
    )


def exact_percentile(
    df: DataFrame, group_cols: Sequence[str], value_col: str, percent: int
) -> DataFrame:
    """Return each group's `percentile`: the smallest value with at least `percent`% of the values at or below it.

    Spark's built-in exact percentile holds a group's distinct values in memory. Here they are counted once and
    aggregated into log-scale blocks, and only the block containing the percentile is sorted. Groups with only
    null values are omitted.
    """
    block_id = F.floor(F.asinh(value_col) * _BLOCKS_PER_E_FOLD).alias("block")
    counts = materialize(
        df.filter(f"{value_col} IS NOT NULL")
        .groupBy(*group_cols, block_id, value_col)
        .count()
    )
    group_window = Window.partitionBy(*group_cols)
    # Number of values still needed to reach the percentile after all preceding blocks, scaled by 100.
    preceding_count = F.sum("size").over(group_window.orderBy("block")) - F.col("size")
    remaining = F.sum("size").over(group_window) * percent - preceding_count * 100
    blocks = (
        counts.groupBy(*group_cols, "block")
        .agg(F.sum("count").alias("size"))
        .withColumn("needed", remaining)
    )
    candidates = counts.join(
        blocks.filter("needed > 0 AND needed <= size * 100"), [*group_cols, "block"]
    )
    cumulative_count = F.sum("count").over(group_window.orderBy(value_col))
    at_or_above_percentile = candidates.withColumn("so_far", cumulative_count).filter(
        "so_far * 100 >= needed"
    )
    return at_or_above_percentile.groupBy(*group_cols).agg(
        F.min(value_col).alias("percentile")
    )
