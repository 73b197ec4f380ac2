"""Shards that follow a Hilbert curve through the metadata, so that a filter on any dimension skips most files.

Only built-in functions run here.
"""

from collections.abc import Sequence
from functools import partial, reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeledger.llm.columns import let
from gradeledger.llm.ordering import RangeBoundaries, quantile_cuts, with_position
from gradeledger.session import run_concurrently

MAX_CURVE_BITS = 40


def hilbert_index(cells: Sequence[Column], bits: int) -> Column:
    """The position along the Hilbert curve of a grid point whose coordinates have `bits` bits each.

    This is the transform of Skilling (2004): undo the reflections and axis swaps level by level, interleave
    the coordinates' bits, and read the result as a Gray code.
    """
    axes = range(len(cells))

    def reorient(level: Column, axis: int, point: Column) -> Column:
        reflects = point[axis].bitwiseAND(level) != 0
        swapped = F.when(reflects, 0).otherwise(
            point[0].bitwiseXOR(point[axis]).bitwiseAND(level - 1)
        )
        flips = {axis: swapped, 0: F.when(reflects, level - 1).otherwise(swapped)}
        return F.array(
            *(
                point[each].bitwiseXOR(flips[each]) if each in flips else point[each]
                for each in axes
            )
        )

    def descend(point: Column, level: Column) -> Column:
        return reduce(
            lambda moved, axis: let(moved, partial(reorient, level, axis)), axes, point
        )

    def interleave(point: Column) -> Column:
        def append(code: Column, bit: Column) -> Column:
            return reduce(
                lambda longer, axis: longer * 2 + F.getbit(point[axis], bit), axes, code
            )

        return F.aggregate(
            F.lit(list(range(bits - 1, -1, -1))), F.lit(0).cast("long"), append
        )

    levels = F.lit([1 << bit for bit in range(bits - 1, 0, -1)]).cast("array<long>")
    gray = F.aggregate(levels, F.array(*cells).cast("array<long>"), descend, interleave)
    shifts = F.lit([1, 2, 4, 8, 16, 32])
    return F.aggregate(
        shifts,
        gray,
        lambda code, by: code.bitwiseXOR(F.call_function("shiftright", code, by)),
    )


def _grid_coordinate(value: Column, cuts: RangeBoundaries, bits: int) -> Column:
    """A value's coordinate: the middle of its range's share of the rows, so that a frequent value has room."""
    edges = pairwise([*cuts.rows_before, cuts.total_rows])
    middles = [((start + end) << bits) // (2 * cuts.total_rows) for start, end in edges]
    return F.when(value.isNull(), 0).otherwise(
        F.lit(middles or [0])[cuts.range_of(value)]
    )


def assign_shards(
    rows: DataFrame,
    dimensions: Sequence[str],
    shards: int,
    identity: Sequence[str] = ("doc_id",),
    bits: int = 8,
) -> DataFrame:
    """Add `curve_index`, `shard` and `slot`. Shards are consecutive runs of the curve, at most one row apart in size.

    Every dimension, of any orderable type, is quantised to `bits` bits by its exact quantiles, with null at the
    low end. Rows in one grid cell are ordered by a hash of their `identity` columns, so a crowded cell spreads
    over tasks and shards like any other stretch of the curve. Repeated rows get consecutive positions. Slots
    count from 0 in each shard, and with fewer rows than shards some shards stay empty.
    """
    curve_bits = bits * len(dimensions)
    if shards < 1 or not 0 < curve_bits <= MAX_CURVE_BITS:
        raise ValueError(
            f"need at least one shard, and 1 to {MAX_CURVE_BITS} bits in all dimensions together"
        )
    values = [F.col(name) for name in dimensions]
    scales = run_concurrently(
        rows.sparkSession,
        *(partial(quantile_cuts, rows, value, 1 << bits) for value in values),
    )
    cells = [_grid_coordinate(value, cuts, bits) for value, cuts in zip(values, scales)]
    indexed = rows.withColumn("curve_index", hilbert_index(cells, bits))

    in_cell = F.shiftrightunsigned(F.xxhash64(*identity), curve_bits + 1)
    key = F.shiftleft("curve_index", 63 - curve_bits) + in_cell
    placed, total = with_position(indexed, "slot", key, *identity, multiple_of=shards)
    placed = placed.withColumn(
        "shard", F.expr(f"int(slot * {shards} DIV {max(total, 1)})")
    )
    return placed.withColumn(
        "slot", F.expr(f"slot - (shard * {total}L + {shards - 1}) DIV {shards}")
    )


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write one Parquet folder per shard, in slot order, to a path that does not exist yet, and return the table."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return sharded.sparkSession.read.schema(sharded.schema).parquet(path)


def compute_shard_stats(sharded: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Each shard's row count and the `min` and `max` of every dimension: what a reader needs to skip shards."""
    bounds = [
        F.struct(F.min(name).alias("min"), F.max(name).alias("max")).alias(name)
        for name in dimensions
    ]
    return sharded.groupBy("shard").agg(F.count("*").alias("n_rows"), *bounds)
