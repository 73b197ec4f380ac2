"""Insert-if-absent and conditional upsert operators that return only the rows to write."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradeledger.operators.dealing import (
    PARTITION_ID_COLUMN,
    Dealer,
    copartitioned_join_key,
)
from gradeledger.sources.tables import Table

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "kept"


class KeyViolationError(ValueError):
    """Raised when a key is duplicated or contains a null."""


def _key_violation_condition(key_cols: Sequence[str]) -> str:
    return " OR ".join(["key_rows > 1", *(f"{column} IS NULL" for column in key_cols)])


def check_key(table: Table, rows: DataFrame) -> None:
    """Raise if `rows` has duplicate or null values for the table's key. Only key columns are shuffled."""
    key_counts = rows.groupBy(*table.key).agg(F.count("*").alias("key_rows"))
    violations = key_counts.filter(_key_violation_condition(table.key)).take(3)
    if violations:
        raise KeyViolationError(
            f"repeated or null key in {table.name}: {[row.asDict() for row in violations]}"
        )


def with_key_check(table: Table, rows: DataFrame) -> DataFrame:
    """Add a lazy `check_key` that fails the job reading the result. A join on the key reuses its shuffle."""
    key_sql = ", ".join(table.key)
    error_expr = f"raise_error(concat('repeated or null key in {table.name}: ', to_json(struct({key_sql}))))"
    with_counts = rows.withColumn(
        "key_rows",
        F.count("*").over(Window.partitionBy(copartitioned_join_key(table.key, rows))),
    )
    return with_counts.filter(
        f"if({_key_violation_condition(table.key)}, {error_expr}, true)"
    ).drop("key_rows")


def rows_with_new_keys(table: Table, target: DataFrame, source: DataFrame) -> DataFrame:
    """Return the source rows whose key is not in the target."""
    join_key = copartitioned_join_key(table.key, target, source)
    # Spark would push an anti join below `first_per_key`, and then shuffle all rows of a hot key to one task.
    joined = source.join(
        target.selectExpr(*join_key, "true AS is_stored"), join_key, "left"
    )
    return joined.filter("is_stored IS NULL").select(*source.columns)


def distinct_new_rows(existing: DataFrame, source: DataFrame) -> DataFrame:
    """Return distinct source rows not in `existing`. Unlike `subtract`, this deduplicates before its single shuffle."""
    combined = source.withColumn("is_new", F.lit(True)).unionByName(
        existing.withColumn("is_new", F.lit(False))
    )
    return (
        combined.groupBy(*source.columns)
        .agg(F.bool_and("is_new").alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def compute_merge_changes(
    table: Table,
    target: DataFrame,
    source: DataFrame,
    update: Sequence[str],
    when: str = "true",
) -> DataFrame:
    """Return the rows inserted or updated by merging `source` into `target`, each with its `action`.

    A matched row is updated if the SQL condition `when`, over `target.*` and `source.*`, is true. Only the
    `update` columns are then taken from the source. Duplicate or null source keys fail the job.
    """
    joined = (
        with_key_check(table, source)
        .alias("source")
        .join(
            target.withColumn("is_stored", F.lit(True)).alias("target"),
            copartitioned_join_key(table.key, target, source),
            "left",
        )
    )
    return joined.filter(f"is_stored IS NULL OR ({when})").selectExpr(
        *(
            (
                f"source.{column}"
                if column in (*table.key, *update)
                else f"if(is_stored, target.{column}, source.{column}) AS {column}"
            )
            for column in table.columns
        ),
        f"if(is_stored, '{UPDATED}', '{INSERTED}') AS action",
        *copartitioned_join_key((), target, source),
    )


def apply_changes(
    table: Table,
    target: DataFrame,
    changes: DataFrame,
    partitioner: Dealer | None = None,
) -> DataFrame:
    """Apply the output of `compute_merge_changes` to `target`, to preview a merge without writing it.

    If the target's `partitioner` is given, only the keys of the changes are shuffled.
    """
    changes = changes.drop("action", PARTITION_ID_COLUMN)
    changes_to_join = (
        partitioner.deal(changes).hint("merge") if partitioner else changes
    )
    return (
        rows_with_new_keys(table, changes_to_join, target)
        .drop(PARTITION_ID_COLUMN)
        .unionByName(changes)
    )
