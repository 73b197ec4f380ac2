"""Tests for Hilbert curve invariants and Hilbert-ordered sharding."""

from collections import Counter
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from gradeledger.llm.sharding import (
    assign_shards,
    hilbert_index,
    compute_shard_stats,
    write_shards,
)
from tests.building import make_df, values
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
    get_executed_plan,
)

SCHEMA = "doc_id bigint, text string, source string, n_chars bigint"


@pytest.mark.parametrize(("axes", "bits"), [(1, 3), (2, 1), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(spark, axes, bits):
    coordinates = [
        F.shiftright("id", bits * axis) % (1 << bits) for axis in range(axes)
    ]
    curve = values(
        spark.range(1 << axes * bits),
        hilbert_index(coordinates, bits),
        F.array(*coordinates),
    )
    assert [index for index, _ in curve] == list(range(1 << axes * bits))
    assert all(
        sum(abs(a - b) for a, b in zip(cell, next_cell)) == 1
        for (_, cell), (_, next_cell) in pairwise(curve)
    )


def test_filter_on_either_dimension_prunes_most_shards(spark):
    grid_df = spark.range(4_096).selectExpr(
        "id AS doc_id", "format_string('s%02d', id % 64) AS a", "exp(id DIV 64) AS b"
    )
    sharded_df = assign_shards(grid_df, ["a", "b"], 16, bits=6)
    shard_stats = compute_shard_stats(sharded_df, ["a", "b"]).collect()
    assert sum(row.a.min <= "s20" <= row.a.max for row in shard_stats) == 4
    assert sum(row.b.min <= 1e9 <= row.b.max for row in shard_stats) == 4
    assert (
        "Python" not in get_executed_plan(sharded_df)
        and get_executed_plan(sharded_df).count("Exchange") == 1
    )


def test_shards_are_balanced_and_contiguous_with_skew_and_edge_case_rows(
    spark, tmp_path
):
    rng = Random(1)
    rows = [
        (doc_id, "text", rng.choice(["a", "b", "", None]), rng.choice([None, 1, 9]))
        for doc_id in range(60)
    ]
    rows += [(doc_id, "copy", "hot", 4) for doc_id in range(100, 140)]
    rows += [(None, None, None, None)] * 2 + [
        (7, "", "a", 0),
        (8, "long " * 400_000, "a", 2_000_000),
    ]
    sharded_df = assign_shards(
        with_conflicting_columns(make_df(SCHEMA, rows), "shard", "slot"),
        ["source", "n_chars"],
        7,
    )
    stored_df = write_shards(sharded_df, str(tmp_path / "shards"))
    assignments = values(stored_df, "shard", "slot", "curve_index")
    shard_sizes = Counter(shard for shard, _, _ in assignments)
    assert sorted(shard_sizes) == list(range(7)) and set(shard_sizes.values()) == {
        14,
        15,
    }
    assert [row[:2] for row in assignments] == [
        (shard, slot) for shard in range(7) for slot in range(shard_sizes[shard])
    ]
    assert [row[2] for row in assignments] == sorted(row[2] for row in assignments)
    assert Counter(values(stored_df, "doc_id", "text", "source", "n_chars")) == Counter(
        rows
    )
    assert_conflicting_columns_preserved(stored_df)


def test_assigns_distinct_shards_when_fewer_rows_than_shards(spark):
    sharded_df = assign_shards(
        make_df(SCHEMA, [(1, "a", None, None)] * 3), ["source"], 40
    )
    assert values(sharded_df, "shard", "slot") == [(0, 0), (13, 0), (26, 0)]
