"""File exports from the warehouse. The export directory must not exist; existing data is never overwritten."""

from pyspark.sql import DataFrame

from gradeledger.sources.scratch import ScratchFolder


def _resolve_export_dir(df: DataFrame, export_dir: str | None) -> str:
    return export_dir or f"{ScratchFolder(df.sparkSession).path}/export"


def export_json_lines(df: DataFrame, export_dir: str | None) -> DataFrame:
    """Write `df` as JSON Lines with explicit nulls, then read the export back and return it."""
    path = _resolve_export_dir(df, export_dir)
    df.write.json(path, ignoreNullFields=False)
    return df.sparkSession.read.schema(df.schema).json(path, mode="FAILFAST")


def export_partitioned(
    df: DataFrame, partition_column: str, export_dir: str | None
) -> DataFrame:
    """Write `df` as Parquet partitioned by `partition_column`, then read the export back and return it."""
    path = _resolve_export_dir(df, export_dir)
    # Rebalance so each small partition is written as one file while large ones are split across tasks.
    df.hint("rebalance", partition_column).write.partitionBy(partition_column).parquet(
        path
    )
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
