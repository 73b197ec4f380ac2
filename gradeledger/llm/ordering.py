"""Exact quantiles and global row numbering without a single-partition sort."""

from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from gradeledger.llm.columns import let, unique_column_name
from gradeledger.sources.scratch import materialize


@dataclass(frozen=True)
class RangeBoundaries:
    """Contiguous ranges of a column's values, with each range's lower bound and number of preceding rows."""

    firsts: list
    rows_before: list[int]
    total_rows: int
    value_type: DataType

    def range_of(self, value: Column) -> Column:
        """Return the index of the range containing `value`, using binary search. Null maps to range 0."""
        lower_bounds = F.lit(self.firsts).cast(ArrayType(self.value_type))
        steps = F.lit(
            [1 << power for power in range(len(self.firsts).bit_length(), -1, -1)]
        )

        def binary_search(target: Column) -> Column:
            return F.aggregate(
                steps,
                F.lit(0),
                lambda idx, step: F.when(
                    F.get(lower_bounds, idx + step) <= target, idx + step
                ).otherwise(idx),
            )

        return let(value, binary_search)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def quantile_cuts(rows: DataFrame, value: Column, parts: int) -> RangeBoundaries:
    """Split non-null values of any orderable type into at most `parts` ranges with roughly equal row counts.

    Equal values fall in the same range. Counts are aggregated before the shuffle, so frequent values cause no skew.
    """
    counts = (
        rows.select(value.alias("value"))
        .groupBy("value")
        .agg(F.count("value").alias("size"))
        .filter("size > 0")
    )
    counts = materialize(
        counts.repartitionByRange("value").withColumn("stretch", F.spark_partition_id())
    )
    sizes = dict(counts.groupBy("stretch").sum("size").collect())
    offsets = list(
        accumulate(
            (
                sizes.get(partition_id, 0)
                for partition_id in range(max(sizes, default=0) + 1)
            ),
            initial=0,
        )
    )

    cumulative_window = (
        Window.partitionBy("stretch")
        .orderBy("value")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    rows_before = (
        F.lit(offsets)[F.col("stretch")]
        + F.sum("size").over(cumulative_window)
        - F.col("size")
    )
    bucket = F.expr(f"before * {parts} DIV {max(offsets[-1], 1)}")
    ranges = (
        counts.withColumn("before", rows_before)
        .groupBy(bucket)
        .agg(F.min("before"), F.min("value"))
        .collect()
    )
    ranges.sort(key=lambda row: row[0])
    return RangeBoundaries(
        [row[2] for row in ranges],
        [row[1] for row in ranges],
        offsets[-1],
        counts.schema[0].dataType,
    )


def with_position(
    rows: DataFrame,
    output_col: str,
    key: Column,
    *tiebreakers: str,
    multiple_of: int = 1,
) -> tuple[DataFrame, int]:
    """Add a zero-based global row number ordered by the non-null `key`, and return the result and its row count.

    A first pass over the key computes range boundaries and row offsets, using a partition count that is a
    multiple of `multiple_of`. The full rows are then shuffled once, and each partition is numbered independently.
    The partition count is at least that of the input, so partition size does not grow with the table, regardless
    of session settings.
    """
    max_partition_id = (
        rows.select(F.spark_partition_id().alias("task")).agg(F.max("task")).first()[0]
        or 0
    )
    n_partitions = (
        -(
            -max(get_shuffle_partitions(rows.sparkSession), max_partition_id + 1)
            // multiple_of
        )
        * multiple_of
    )
    boundaries = quantile_cuts(rows, key, n_partitions)
    partition_col = unique_column_name(rows, "_run")
    local_position = (
        F.row_number().over(
            Window.partitionBy(partition_col).orderBy(key, *tiebreakers)
        )
        - 1
    )
    position = (
        F.lit(boundaries.rows_before).cast("array<long>")[F.col(partition_col)]
        + local_position
    )
    partitioned = rows.withColumn(
        partition_col, boundaries.range_of(key)
    ).repartitionById(n_partitions, partition_col)
    return (
        partitioned.withColumn(output_col, position).drop(partition_col),
        boundaries.total_rows,
    )
