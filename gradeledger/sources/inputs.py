"""Readers for a job's input tables."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeledger.sources.calendar import Calendar
from gradeledger.sources.folders import Folder
from gradeledger.sources.tables import STAGED_GRADES, STAGING, TERM_CALENDAR, Table
from gradeledger.sources.warehouse import Warehouse


class MissingInputError(FileNotFoundError):
    """Raised when a required table is in neither the input directory nor the warehouse."""


class Inputs:
    """Reads tables from a warehouse and an input directory of `<table>.parquet` files or subdirectories.

    The input directory may itself be a warehouse, in which case its staging table provides the staged grades.
    """

    def __init__(
        self, spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
    ) -> None:
        self.spark = spark
        self.warehouse_dir = warehouse_dir
        self._folder = Folder(spark, input_dir)
        self._published = Warehouse(spark, warehouse_dir or input_dir).snapshot()

    def read(self, table: Table) -> DataFrame:
        """Read a table from the warehouse, falling back to the input directory."""
        if self._published.last_written(table):
            return self.published(table)
        snapshot = Warehouse(self.spark, self._folder.path).snapshot()
        source_table = STAGING if table is STAGED_GRADES else table
        return (
            snapshot.read(source_table)
            if snapshot.last_written(source_table)
            else self.read_files(table)
        )

    def published(self, table: Table) -> DataFrame:
        """Read a table from the warehouse. The result is empty if no job has written it."""
        return self._published.read(table)

    def derived(
        self,
        table: Table,
        source_table: Table,
        transform: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Read a derived table, or recompute it with `transform` if it is missing or older than `source_table`."""
        if (
            self._published.last_written(table)
            >= self._published.last_written(source_table)
            > 0
        ):
            return self.published(table)
        return transform(self.read(source_table))

    def calendar(self) -> Calendar:
        """Load the term calendar from the input directory."""
        return Calendar.of(self.read_files(TERM_CALENDAR))

    def path_of(self, table: Table) -> str | None:
        """Return the table's path in the input directory, or None if it does not exist."""
        name = f"{table.name}.parquet"
        return f"{self._folder.path}/{name}" if self._folder.exists(name) else None

    def read_files(self, table: Table) -> DataFrame:
        """Read a table from the input directory using its declared schema, matching columns by name."""
        path = self.path_of(table)
        if path is None:
            raise MissingInputError(f"{self._folder.path} has no {table.name}.parquet")
        # Spark would fill missing columns with nulls, so validate the columns in a Parquet footer first.
        table.require_columns(self.spark.read.parquet(path).columns)
        return self.spark.read.schema(table.schema).parquet(path)


def row_hash(df: DataFrame) -> Column:
    """Return a hash of all columns, cast to decimal so it can be summed without overflow."""
    # xxhash64 skips nulls, so include a null indicator for each column.
    hash_args = ", ".join(f"{column}, isnull({column})" for column in df.columns)
    return F.expr(f"CAST(xxhash64({hash_args}) AS decimal(28,0))")


def fingerprint(*batches: DataFrame) -> str:
    """Return a content fingerprint that is independent of row order and file names.

    Jobs use it to detect batches they have already loaded. It costs one scan and does not shuffle the rows.
    """
    all_hashes = None
    for df in batches:
        hashes = df.select(row_hash(df).alias("row_hash"))
        all_hashes = hashes if all_hashes is None else all_hashes.union(hashes)
    row_count, hash_sum = all_hashes.agg(F.count("*"), F.sum("row_hash")).first()
    return f"{row_count}-{int(hash_sum or 0) % 2**64:016x}"
