"""Tests for the relational operators against brute-force reference implementations."""

from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from gradeledger.operators.components import connected_components
from gradeledger.operators.intervals import covering_intervals
from gradeledger.operators.merging import (
    KeyViolationError,
    rows_with_new_keys,
    apply_changes,
    check_key,
    compute_merge_changes,
)
from gradeledger.operators.picking import first_per_key, max_rows_per_key
from gradeledger.operators.ranking import exact_percentile, with_rank
from gradeledger.operators.running import (
    as_of_join,
    blocks_for_skewed_keys,
    run_starts,
    running,
)
from gradeledger.settings import LARGE_GROUP_ROWS
from gradeledger.sources.tables import Table
from tests.building import make_df, values
from tests.comparing import assert_same_rows

BLOCKS = {
    "whole": None,
    "one key split": "if(key = 0, at DIV 4, NULL)",
    "all split": "at DIV 7",
}
PEOPLE = Table("people", {"id": "int", "name": "string", "score": "int"}, ("id",))


@pytest.fixture(params=BLOCKS)
def block(spark, request):
    return BLOCKS[request.param] and F.expr(BLOCKS[request.param])


def test_running_totals_and_previous_values(block):
    rng = Random(1)
    rows = [
        (key, ts, rng.choice([None, None, ts]))
        for key in range(3)
        for ts in rng.sample(range(60), 30)
    ]
    result_df = running(
        make_df("key int, at int, value int", rows),
        ["key"],
        ["at"],
        block,
        {"total": "at"},
        {"before": "value"},
    )

    def compute_expected(key: int, ts: int) -> tuple:
        preceding_rows = sorted(row for row in rows if row[0] == key and row[1] < ts)
        non_null_values = [value for _, _, value in preceding_rows if value is not None]
        return (
            key,
            ts,
            ts + sum(row[1] for row in preceding_rows),
            non_null_values[-1] if non_null_values else None,
        )

    assert values(result_df, "key", "at", "total", "before") == sorted(
        compute_expected(*row[:2]) for row in rows
    )


def test_runs_continue_across_blocks(block):
    rng = Random(2)
    rows = [
        (rng.randrange(3), rng.randrange(60), rng.choice([1, 2, 2, 2]))
        for _ in range(150)
    ]
    expected = []
    for key, key_rows in groupby(sorted(rows), lambda row: row[0]):
        deduplicated_rows = [
            next(tied_rows) for _, tied_rows in groupby(key_rows, lambda row: row[1])
        ]
        starts = [
            next(run_rows)
            for _, run_rows in groupby(deduplicated_rows, lambda row: row[2])
        ]
        expected += [
            (*start, starts[i - 1][2] if i else None, i + 1)
            for i, start in enumerate(starts)
        ]

    result_df = run_starts(
        make_df("key int, at int, value int", rows), ["key"], ["at"], block, "value"
    )
    assert values(result_df, "key", "at", "value", "previous", "run") == expected


def test_as_of_join_matches_latest_fact(block):
    rng = Random(3)
    facts = [
        (rng.randrange(2), rng.randrange(10, 40), fact_id) for fact_id in range(25)
    ]
    probes = [(probe_id, rng.randrange(3), rng.randrange(60)) for probe_id in range(80)]
    input_dfs = make_df("probe int, key int, at int", probes), make_df(
        "key int, at int, id int", facts
    )
    result_df = as_of_join(*input_dfs, ["key"], "at", "id", block)

    def compute_expected(key: int, ts: int) -> int | None:
        return max(
            (fact for fact in facts if fact[0] == key and fact[1] <= ts), default=[None]
        )[-1]

    assert values(result_df, "probe", "fact.id") == [
        (probe_id, compute_expected(key, ts)) for probe_id, key, ts in probes
    ]


def test_only_skewed_keys_are_split_into_blocks(spark, configure):
    df = spark.range(9_000).selectExpr(
        "if(id % 3 = 0, -1, id DIV 50) AS owner", "id * 1000 AS at"
    )
    assert blocks_for_skewed_keys(df, "owner", "at") is None

    configure(LARGE_GROUP_ROWS.key, 100)
    block_sizes_df = df.groupBy(
        "owner", blocks_for_skewed_keys(df, "owner", "at").alias("block")
    ).count()
    assert max(values(block_sizes_df, "count")) <= 100
    assert set(values(block_sizes_df.dropna(), "owner")) == {-1}


def test_skewed_keys_beyond_list_limit_are_also_split(spark, configure, monkeypatch):
    configure(LARGE_GROUP_ROWS.key, 100)
    monkeypatch.setattr("gradeledger.operators.running.MAX_LISTED_OWNERS", 2)
    df = spark.range(5_000).selectExpr("id % 5 AS owner", "id AS at")
    assert (
        max(
            values(
                df.groupBy("owner", blocks_for_skewed_keys(df, "owner", "at")).count(),
                "count",
            )
        )
        <= 100
    )


def test_matches_points_to_covering_intervals(spark):
    rng = Random(4)
    starts = [rng.randrange(-300, 300) for _ in range(120)]
    lengths = [0, 1, 6, 7, 8, 63, 64, 500, 10**12]
    intervals = [
        (label % 2, start, start + rng.choice(lengths), label)
        for label, start in enumerate(starts)
    ]
    points = [
        (point_id, point_id % 3, point_id // 3 - 320) for point_id in range(2_100)
    ]
    result_df = covering_intervals(
        make_df("point_id int, key int, at bigint", points),
        make_df("key int, start bigint, stop bigint, label int", intervals),
        "key",
    )

    def compute_expected(point_id: int, key: int, ts: int) -> tuple:
        labels = [
            label
            for interval_key, start, stop, label in intervals
            if interval_key == key and start <= ts <= stop
        ]
        return point_id, len(labels), min(labels, default=None)

    assert values(result_df, "point_id", "covering", "label") == [
        compute_expected(*point) for point in points
    ]


def test_connected_components_on_path_and_star_graphs(spark):
    path_nodes = Random(5).sample(range(200), 200)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((1_050, leaf) for leaf in range(1_000, 1_100)),
        (5_000, 5_000),
    ]
    result_df = connected_components(make_df("node int, neighbor int", edges))
    expected = [(node, 0) for node in range(1, 200)] + [
        (node, 1_000) for node in range(1_001, 1_100)
    ]
    assert values(result_df, "node", "component") == expected


def test_with_rank_matches_window_rank(spark):
    df = spark.range(300).selectExpr(
        "id", "nullif(id % 4, 0) AS team", "hash(id) % 9 / 4 AS score"
    )
    expected_df = df.selectExpr(
        "*",
        "rank() OVER (PARTITION BY team ORDER BY score) AS rank",
        "count(*) OVER (PARTITION BY team) AS group_size",
    )
    assert_same_rows(with_rank(df, ["team"], "score"), expected_df)


def test_exact_percentile_matches_percentile_disc(spark):
    df = spark.range(900).selectExpr(
        "int(sqrt(id)) AS team", "pow(nullif(hash(id) % 20, 0), 3) AS score"
    )
    percentile = F.expr(
        "percentile_disc(0.75) WITHIN GROUP (ORDER BY score) AS percentile"
    )
    assert_same_rows(
        exact_percentile(df, ["team"], "score", 75),
        df.dropna().groupBy("team").agg(percentile),
    )


def test_first_per_key_sorts_nulls_last_and_max_rows_per_key_keeps_ties(spark):
    people_df = make_df(
        PEOPLE.schema, [(1, None, 9), (1, "b", 9), (1, "B", 2), (2, None, 1)]
    )
    assert values(first_per_key(people_df, ["id"], ["name"]), "id", "name") == [
        (1, "B"),
        (2, None),
    ]
    assert values(max_rows_per_key(people_df, ["id"], "score"), "id", "name") == [
        (1, None),
        (1, "b"),
        (2, None),
    ]


def test_merge_updates_only_listed_columns_when_condition_matches(spark):
    target_df = make_df(
        PEOPLE.schema, [(1, "kept", 1), (2, "same", None), (3, None, 3)]
    )
    source_df = make_df(
        PEOPLE.schema, [(2, "ignored", None), (3, "ignored", None), (4, "new", 4)]
    )
    changes_df = compute_merge_changes(
        PEOPLE,
        target_df,
        source_df,
        ["score"],
        when="target.score IS DISTINCT FROM source.score",
    )
    assert values(changes_df, *changes_df.columns) == [
        (3, None, None, "updated"),
        (4, "new", 4, "inserted"),
    ]
    assert values(apply_changes(PEOPLE, target_df, changes_df), "id", "score") == [
        (1, 1),
        (2, None),
        (3, None),
        (4, 4),
    ]
    assert values(rows_with_new_keys(PEOPLE, target_df, source_df), "name") == ["new"]


@pytest.mark.parametrize("ids", [(1, 1), (1, None)])
def test_rejects_duplicate_and_null_keys(spark, ids):
    source_df = make_df(PEOPLE.schema, [(person_id, "name", 1) for person_id in ids])
    with pytest.raises(KeyViolationError):
        check_key(PEOPLE, source_df)
    with pytest.raises(Exception, match="repeated or null key in people"):
        compute_merge_changes(
            PEOPLE, PEOPLE.empty(spark), source_df, ["score"]
        ).collect()
