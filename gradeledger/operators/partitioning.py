"""Partitioning and broadcast optimizations based on measured data size. None of them affects query results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeledger.settings import BROADCAST_ROWS, LARGE_GROUP_ROWS


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores for expensive per-row work. A scan with enough splits is not shuffled."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= cores else df.repartition(cores)


def has_large_group(df: DataFrame, key_col: str) -> bool:
    """Return whether any value of `key_col` has too many rows for one task. Triggers a scan of that column."""
    return (
        not df.groupBy(key_col)
        .count()
        .filter(F.col("count") > LARGE_GROUP_ROWS.get(df.sparkSession))
        .isEmpty()
    )


def repartition_unless_skewed(df: DataFrame, key_col: str) -> DataFrame:
    """Repartition by `key_col`, so that all downstream steps whose keys include it reuse one shuffle.

    If the key is skewed, `df` is returned unchanged. Each step then aggregates on the map side and
    shuffles by its own finer-grained key.
    """
    return df if has_large_group(df, key_col) else df.repartition(key_col)


def can_broadcast(lookup: DataFrame, row_count: int) -> bool:
    """Return whether a narrow lookup table with `row_count` rows is small enough to broadcast."""
    return row_count <= BROADCAST_ROWS.get(lookup.sparkSession)


def prefilter(df: DataFrame, keys: DataFrame, key_count: int) -> DataFrame:
    """Drop non-matching rows before any shuffle if `keys` can be broadcast; otherwise return `df` unchanged."""
    return (
        df.join(F.broadcast(keys), keys.columns, "semi")
        if can_broadcast(keys, key_count)
        else df
    )
