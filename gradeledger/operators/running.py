"""Skew-tolerant running totals, previous values and runs of equal values.

A plain window sorts each group in one task, and a single account can make up a third of a table. Here the
groups of such hot keys are split into consecutive blocks. Windows run within the blocks in parallel, and a
second window, over one summary row per block, carries each block's result into the following blocks.

A `block_id` is a column that is non-decreasing in each key's sort order, and null for keys that are not split.
Passing `None` disables splitting and uses plain windows only.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gradeledger.settings import LARGE_GROUP_ROWS
from gradeledger.sources.scratch import materialize

MAX_LISTED_OWNERS = 1_000
_BLOCK = "_block"


def blocks_for_skewed_keys(
    df: DataFrame, key_col: str, position_expr: str, weight: str = "1"
) -> Column | None:
    """Build a `block_id` that splits only the values of `key_col` with too many rows for one task.

    `position_expr` is a SQL expression for the leading integer sort key, and `weight` gives the number of
    rows that each row of `df` represents. A hot key's block width is derived from its row count and the
    standard deviation of its positions. If there are too many hot keys to list, all remaining keys use the
    width of the smallest listed one: unnecessary splitting is slower but still correct.
    """
    threshold = LARGE_GROUP_ROWS.get(df.sparkSession)
    key_stats = df.groupBy(key_col).agg(
        F.expr(f"sum({weight}) AS size"),
        F.expr(f"stddev_pop({position_expr}) AS spread"),
    )
    hot_keys = (
        key_stats.filter(f"size > {threshold}")
        .orderBy(F.desc("size"))
        .take(MAX_LISTED_OWNERS)
    )
    if not hot_keys:
        return None

    widths = {
        row[key_col]: max(1, int(row.spread * threshold / row.size)) for row in hot_keys
    }
    hot_keys_sql = ", ".join(map(str, widths))
    width_map_sql = ", ".join(f"{key}L, {width}L" for key, width in widths.items())
    default_width = (
        widths[hot_keys[-1][key_col]] if len(hot_keys) == MAX_LISTED_OWNERS else "NULL"
    )
    return F.expr(
        f"({position_expr}) DIV if({key_col} IN ({hot_keys_sql}), map({width_map_sql})[{key_col}], {default_width})"
    )


def partition_by_block(
    df: DataFrame, key_cols: Sequence[str], block_id: Column | None
) -> tuple[DataFrame, WindowSpec]:
    """Return `df` partitioned by key and block, along with the matching window spec."""
    if block_id is None:
        return df, Window.partitionBy(*key_cols)
    # Repartition explicitly, or Spark would reuse any upstream partitioning by the key alone.
    return df.withColumn(_BLOCK, block_id).repartition(
        *key_cols, _BLOCK
    ), Window.partitionBy(*key_cols, _BLOCK)


def running(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str],
    block_id: Column | None,
    totals: Mapping[str, str] | None = None,
    previous: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running totals and previous values per key, in ascending order of the SQL expressions in `order_by`.

    `totals` maps output columns to non-null SQL expressions to sum through the current row. `previous` maps output
    columns to SQL expressions whose last non-null value before the row is taken. Key columns must not be null.
    """
    totals, previous = totals or {}, previous or {}
    partitioned, block_window = partition_by_block(df, key_cols, block_id)
    block_window = block_window.orderBy(*map(F.expr, order_by))
    cumulative_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    prior_rows_window = block_window.rowsBetween(Window.unboundedPreceding, -1)
    prior_blocks_window = (
        Window.partitionBy(*key_cols)
        .orderBy(_BLOCK)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    local_exprs = {}
    summary_exprs = []
    carry_exprs = []
    combined_exprs = {}
    for name, expr in totals.items():
        local_exprs[name] = F.expr(f"sum({expr})").over(cumulative_window)
        summary_exprs.append(F.expr(f"sum({expr}) AS {name}"))
        carry_exprs.append(
            F.sum(name).over(prior_blocks_window).alias(f"_carried_{name}")
        )
        combined_exprs[name] = F.expr(f"{name} + coalesce(_carried_{name}, 0)")
    for name, expr in previous.items():
        local_exprs[name] = F.expr(f"last({expr}, true)").over(prior_rows_window)
        summary_exprs.append(
            F.expr(
                f"max_by({expr}, nvl2({expr}, struct({', '.join(order_by)}), NULL)) AS {name}"
            )
        )
        carry_exprs.append(
            F.last(name, ignorenulls=True)
            .over(prior_blocks_window)
            .alias(f"_carried_{name}")
        )
        combined_exprs[name] = F.coalesce(name, f"_carried_{name}")
    if block_id is None:
        return partitioned.withColumns(local_exprs)

    block_summaries = (
        df.withColumn(_BLOCK, block_id)
        .filter(f"{_BLOCK} IS NOT NULL")
        .groupBy(*key_cols, _BLOCK)
        .agg(*summary_exprs)
    )
    return (
        partitioned.withColumns(local_exprs)
        .join(
            block_summaries.select(*key_cols, _BLOCK, *carry_exprs),
            [*key_cols, _BLOCK],
            "left",
        )
        .withColumns(combined_exprs)
        .drop(_BLOCK, *(f"_carried_{name}" for name in combined_exprs))
    )


def run_starts(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str],
    block_id: Column | None,
    value_col: str,
    step: str = "1",
) -> DataFrame:
    """Return the rows where the non-null column `value_col` changes within each key, sorted by `order_by`.

    Rows that tie on `order_by` are deduplicated, keeping the first by `value_col` and then by the other columns. Each
    result has `previous`, the preceding value or null, and `run`, the running total of the SQL expression `step`.
    """
    other_cols = [
        column
        for column in df.columns
        if column not in (*key_cols, *order_by, value_col)
    ]
    partitioned, block_window = partition_by_block(df, key_cols, block_id)
    block_window = block_window.orderBy(
        *order_by, value_col, *map(F.asc_nulls_last, other_cols)
    )
    starts = (
        partitioned.withColumn("_is_tie", same_as_previous_row(order_by, block_window))
        .filter("NOT _is_tie")
        .withColumn("previous", F.lag(value_col).over(block_window))
        .filter(f"{value_col} IS DISTINCT FROM previous")
        .withColumn(
            "run",
            F.expr(f"sum({step})").over(
                block_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .select(*df.columns, "previous", "run")
    )
    if block_id is None:
        return starts

    # Each block started a new run, so recompute run starts and totals across blocks, for split keys only.
    starts = materialize(starts)
    with_previous = running(
        starts.filter(block_id.isNotNull()),
        key_cols,
        order_by,
        block_id,
        previous={"previous": value_col},
    )
    changed = with_previous.filter(f"{value_col} IS DISTINCT FROM previous")
    return starts.filter(block_id.isNull()).unionByName(
        running(changed, key_cols, order_by, block_id, totals={"run": step})
    )


def same_as_previous_row(columns: Sequence[str], window: WindowSpec) -> Column:
    """Return a column that is true if the previous row matches on all `columns`. Nulls never compare equal."""
    all_equal = F.lit(True)
    for column in columns:
        all_equal &= F.lag(column).over(window) == F.col(column)
    return F.coalesce(all_equal, F.lit(False))


def as_of_join(
    probes: DataFrame,
    facts: DataFrame,
    key_cols: Sequence[str],
    time_col: str,
    tiebreak_col: str,
    block_id: Column | None,
) -> DataFrame:
    """Join each probe row to the latest fact for its key at or before its time, as the struct column `fact`.

    Both sides must have `key_cols` and `time_col`. Ties on time go to the fact with the highest `tiebreak_col`.
    The two sides are unioned into one ordered sequence, so no probe is ever paired with more than one fact.
    """
    fact_cols = [column for column in facts.columns if column not in key_cols]
    fact_events = facts.select(
        *key_cols,
        time_col,
        F.lit(False).alias("_is_probe"),
        F.struct(*fact_cols).alias("_fact"),
    )
    events = fact_events.unionByName(
        probes.withColumn("_is_probe", F.lit(True)), allowMissingColumns=True
    )
    matched = running(
        events,
        key_cols,
        [time_col, "_is_probe", f"_fact.{tiebreak_col}"],
        block_id,
        previous={"fact": "_fact"},
    )
    return matched.filter("_is_probe").select(*probes.columns, "fact")
