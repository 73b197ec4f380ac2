"""Column expressions and join hints shared by several operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeledger.operators.partitioning import can_broadcast
from gradeledger.sources.scratch import materialize


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_fields(df: DataFrame, struct: Column, *fields: str) -> DataFrame:
    """Add struct fields as top-level columns, evaluating the struct once."""
    temp_col = unique_column_name(df, "_fields")
    return (
        df.withColumn(temp_col, struct)
        .withColumns({name: F.col(temp_col)[name] for name in fields})
        .drop(temp_col)
    )


def document_key() -> Column:
    """Build a key that distinguishes documents even with null or duplicate ids. Sorts by `doc_id`, nulls last."""
    return F.struct(
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize a narrow DataFrame for a join with full texts, and broadcast it if its row count allows."""
    materialized = materialize(df)
    return (
        F.broadcast(materialized)
        if can_broadcast(materialized, materialized.count())
        else materialized
    )
