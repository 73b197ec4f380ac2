"""Select the top-ranked rows in each group.

Spark plans a filter on a ranking function as a window group limit, which drops lower-ranked rows before the shuffle.
Even for a hot key, each map task sends only its local top-ranked rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key, sorted by `order_by`. Columns given by name sort ascending, with nulls last."""
    sort_order = [
        F.asc_nulls_last(column) if isinstance(column, str) else column
        for column in order_by
    ]
    return _filter_top_rank(
        df, F.row_number().over(Window.partitionBy(*key_cols).orderBy(sort_order))
    )


def max_rows_per_key(df: DataFrame, key_cols: Sequence[str], column: str) -> DataFrame:
    """Return the rows with the maximum value of `column` for each key, including ties."""
    return _filter_top_rank(
        df, F.rank().over(Window.partitionBy(*key_cols).orderBy(F.desc(column)))
    )


def _filter_top_rank(df: DataFrame, rank: Column) -> DataFrame:
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")
