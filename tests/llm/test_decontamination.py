"""Tests for spaced-seed decontamination, checked against a brute-force search of every window and alignment."""

from itertools import combinations
from random import Random

import pytest

from gradeledger.llm.decontamination import (
    BLOCK_BYTES,
    OverlapRule,
    drop_contaminated,
    find_overlaps,
    flag_contamination,
)
from gradeledger.settings import BROADCAST_ROWS
from tests.building import make_df, values
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
    make_documents_df,
    get_executed_plan,
    random_text,
    replace_words,
)

RULE = OverlapRule()
ITEM = random_text(Random(0), 30)


def make_benchmark_df(*texts: str | None):
    return make_df("item_id bigint, text string", list(enumerate(texts)))


def overlapping_shifts(doc_words: list[str], item_words: list[str]) -> list[int]:
    window_size = min(len(item_words), RULE.window)
    shifts = []
    for shift in (
        range(-len(item_words), len(doc_words))
        if len(item_words) >= RULE.min_words
        else ()
    ):
        matches = [
            0 <= i + shift < len(doc_words) and doc_words[i + shift] == word
            for i, word in enumerate(item_words)
        ]
        if any(
            matches[i : i + window_size].count(False) <= window_size // 5
            for i in range(len(item_words) - window_size + 1)
        ):
            shifts.append(shift)
    return shifts


def test_at_least_one_seed_matches_for_any_allowed_substitutions():
    for size in range(RULE.min_words, RULE.window + 1):
        for substituted_positions in map(
            set, combinations(range(size), size // RULE.words_per_substitution)
        ):
            seeds = (
                [start + offset for offset in mask]
                for mask in RULE.offsets()
                for start in range(size - mask[-1])
            )
            assert any(map(substituted_positions.isdisjoint, seeds))


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 400])
def test_overlaps_match_brute_force_search(spark, block_bytes):
    rng = Random(1)
    items = [random_text(rng, size) for size in (5, 8, 9, 10, 14, 16, 17, 40)]
    rows = []
    for i in range(200):
        excerpt = replace_words(
            rng.choice(items), rng.sample(range(40), rng.randrange(16))
        )
        excerpt = " ".join(excerpt.split()[rng.choice([0, 0, 2]) :])
        rows.append(
            (
                i,
                f"{random_text(rng, rng.randrange(3))} {excerpt} {random_text(rng, rng.randrange(3))}",
            )
        )
    expected = [
        (doc_id, item_id, shift)
        for doc_id, text in rows
        for item_id, item in enumerate(items)
        for shift in overlapping_shifts(text.split(), item.split())
    ]
    overlaps = find_overlaps(
        make_documents_df(rows), make_benchmark_df(*items), block_bytes=block_bytes
    )
    assert 50 < len(expected) < 150
    assert (
        values(overlaps, "doc_id", "item_id", overlaps.doc_start - overlaps.item_start)
        == expected
    )


def test_overlap_span_ignores_case_and_punctuation(spark):
    reformatted = (
        "“" + ",\u00a0".join(replace_words(ITEM, range(2, 30, 5)).upper().split()) + "”"
    )
    rows = [
        (1, f"three words before {reformatted} after"),
        (2, random_text(Random(2), 150_000) + " " + ITEM),
    ]
    overlaps = find_overlaps(make_documents_df(rows), make_benchmark_df(ITEM))
    assert values(overlaps, *overlaps.columns) == [
        (1, 0, 3, 0, 30, 13 / 16),
        (2, 0, 150_000, 0, 30, 1.0),
    ]


def test_overlaps_do_not_cross_document_boundaries(spark):
    halves = [" ".join(ITEM.split()[:10]), " ".join(ITEM.split()[10:20])]
    assert find_overlaps(
        make_documents_df(list(enumerate(halves))).coalesce(1), make_benchmark_df(ITEM)
    ).isEmpty()


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 100])
@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_rows_with_null_or_duplicate_ids_are_checked_independently(
    spark, configure, broadcast_rows, block_bytes
):
    configure(BROADCAST_ROWS.key, broadcast_rows)
    rows = [
        (None, ITEM),
        (None, "clean"),
        (1, ITEM),
        (1, ITEM),
        (1, "clean"),
        (2, None),
        (3, ""),
    ]
    corpus = with_conflicting_columns(
        make_documents_df(rows), "contaminated", "item_id"
    )
    benchmark = make_benchmark_df(None, ITEM, ITEM, "")
    flagged = flag_contamination(
        corpus, with_conflicting_columns(benchmark), block_bytes=block_bytes
    )
    clean = (False, 0, 0, None)
    contaminated = (True, 2, 30, 1)
    assert values(
        flagged, "doc_id", "contaminated", "n_overlaps", "longest_overlap", "item_id"
    ) == [
        (doc_id, *expected)
        for doc_id, expected in [
            (None, clean),
            (None, contaminated),
            (1, clean),
            (1, contaminated),
            (1, contaminated),
            (2, clean),
            (3, clean),
        ]
    ]
    assert_conflicting_columns_preserved(flagged)
    decontaminated = drop_contaminated(corpus, benchmark, block_bytes=block_bytes)
    assert decontaminated.columns == corpus.columns
    assert values(decontaminated, "doc_id", "text") == [
        row for row in rows if row[1] != ITEM
    ]


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 100])
def test_reports_longest_overlap_across_blocks(spark, block_bytes):
    items = [random_text(Random(size), size) for size in (20, 30, 40)]
    rows = list(
        enumerate([*items, " and ".join(items), " and ".join(items[:2]), "clean"])
    )
    flagged = flag_contamination(
        make_documents_df(rows), make_benchmark_df(*items), block_bytes=block_bytes
    )
    expected = [
        (0, 1, 20, 0),
        (1, 1, 30, 1),
        (2, 1, 40, 2),
        (3, 3, 40, 2),
        (4, 2, 30, 1),
        (5, 0, 0, None),
    ]
    assert (
        values(flagged, "doc_id", "n_overlaps", "longest_overlap", "item_id")
        == expected
    )


@pytest.mark.parametrize("operator", [flag_contamination, drop_contaminated])
def test_single_block_plan_has_one_udf_and_no_shuffle(spark, operator):
    plan = get_executed_plan(
        operator(make_documents_df([(1, ITEM), (2, "clean")]), make_benchmark_df(ITEM))
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_empty_benchmark_flags_no_documents(spark):
    assert values(
        flag_contamination(make_documents_df([(1, ITEM)]), make_benchmark_df()),
        "contaminated",
    ) == [False]
