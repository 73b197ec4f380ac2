"""Shuffle rows once into partitions of bounded size that all downstream steps reuse.

Partitioned rows carry their partition ID in `PARTITION_ID_COLUMN`. A window, aggregation or join whose keys include
that column needs no further shuffle, provided that both sides of a join were partitioned by the same `Dealer`. A
student's rows also stay colocated, so they compress far better than when partitioned by a finer-grained key.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeledger.settings import TASK_ROWS
from gradeledger.sources.tables import STUDENT, Table

PARTITION_ID_COLUMN = "_share"

# Minimum number of rows that justifies using another core.
_ROWS_PER_CORE = 10_000


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of tasks needed to keep the cores busy while respecting the per-task row limit."""
    cores = min(spark.sparkContext.defaultParallelism, row_count // _ROWS_PER_CORE)
    return max(2, cores, math.ceil(row_count / TASK_ROWS.get(spark)))


class Dealer(NamedTuple):
    """Hash partitioner that distributes `counted_rows` rows via `slots` hash slots across `tasks` partitions.

    `students_fit` is false if any student exceeds the per-task row limit.
    """

    counted_rows: int
    slots: int
    tasks: int
    students_fit: bool = True

    @classmethod
    def for_count(
        cls, spark: SparkSession, row_count: int, num_buckets: int = 1
    ) -> "Dealer":
        """Create a partitioner sized for `row_count` rows.

        When partitioning by student, each task gets either whole warehouse buckets or part of a single bucket.
        """
        num_tasks = estimate_task_count(spark, row_count)
        num_slots = num_buckets * math.ceil(num_tasks / num_buckets)
        return cls(
            row_count, num_slots, num_tasks if num_tasks < num_buckets else num_slots
        )

    @classmethod
    def for_students(
        cls, df: DataFrame, num_buckets: int = 1, weight: int = 1
    ) -> "Dealer":
        """Create a partitioner by scanning the student column of `df`. Each row uses the memory of `weight` narrow rows."""
        spark = df.sparkSession
        total_rows, max_student_rows = (
            df.groupBy(STUDENT).count().agg(F.sum("count"), F.max("count")).first()
        )
        partitioner = cls.for_count(spark, (total_rows or 0) * weight, num_buckets)
        return partitioner._replace(
            students_fit=(max_student_rows or 0) <= TASK_ROWS.get(spark)
        )

    def deal(self, df: DataFrame, *extra_cols: Column | str) -> DataFrame:
        """Hash-partition `df` by student and any `extra_cols`, adding the partition ID column."""
        slot = F.pmod(
            F.xxhash64(F.col(STUDENT).cast("bigint"), *extra_cols), self.slots
        )
        return df.withColumn(
            PARTITION_ID_COLUMN, (slot % self.tasks).cast("int")
        ).repartitionById(self.tasks, PARTITION_ID_COLUMN)

    def gather(self, df: DataFrame) -> DataFrame:
        """Partition by student if every student fits in a task. Otherwise, downstream steps shuffle by their own finer keys."""
        return self.deal(df) if self.students_fit else df


def copartitioned_join_key(key_cols: Sequence[str], *dfs: DataFrame) -> list[str]:
    """Return `key_cols`, plus the partition ID if all `dfs` have it. Rows with equal keys must share a partition ID."""
    return (
        [*key_cols, PARTITION_ID_COLUMN]
        if all(PARTITION_ID_COLUMN in df.columns for df in dfs)
        else list(key_cols)
    )


def conform_partitioned(table: Table, df: DataFrame) -> DataFrame:
    """Apply `Table.conform`, preserving the partition ID column if present."""
    return (
        table.extended(**{PARTITION_ID_COLUMN: "int"})
        if PARTITION_ID_COLUMN in df.columns
        else table
    ).conform(df)
