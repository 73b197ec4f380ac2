"""Tests for near-duplicate grouping against exact all-pairs Jaccard similarity."""

from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import pytest

from gradeledger.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from gradeledger.llm.sketches import SimilarityRule
from gradeledger.settings import BROADCAST_ROWS
from tests.building import values
from tests.llm.corpus import (
    with_conflicting_columns,
    make_documents_df,
    random_text,
    replace_words,
)

TEXT = random_text(Random(0), 200)


def brute_force_groups(rows: list[tuple], threshold: Fraction) -> list[tuple]:
    shingles = {}
    groups = {doc_id: {doc_id} for doc_id, _ in rows}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, 1))
            if words
        }
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and overlap >= threshold * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            groups.update(dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b]))
    return sorted(
        (
            doc_id,
            len(shingles[doc_id]),
            min(groups[doc_id]),
            doc_id == min(groups[doc_id]),
        )
        for doc_id in shingles
    )


def make_overlapping_corpus() -> list[tuple]:
    rng = Random(1)
    passage = random_text(rng, 60)
    long_text = random_text(rng, 30_000)
    chain_words = random_text(rng, 400).split()
    texts = [None, None, "", " \n", "One two", "one\tTWO ", "two one", "É", "é"]
    texts += [
        "a a a a a",
        "a a a a a a a",
        "a a a a",
        long_text,
        replace_words(long_text, [5, 20_000]),
    ]
    # A large near-duplicate cluster, a transitive chain with disjoint ends, and unrelated texts sharing one passage.
    texts += [
        replace_words(TEXT, rng.sample(range(200), rng.randrange(9)), f"x{n}")
        for n in range(90)
    ]
    texts += [" ".join(chain_words[start : start + 104]) for start in range(0, 280, 7)]
    texts += [f"{passage} {random_text(rng, rng.randrange(60))}" for _ in range(60)]
    # A 20-shingle text plus its first 17 and last 16 shingles: similarities exactly at the 0.85 and 0.8 thresholds.
    boundary_words = random_text(rng, 24).split()
    texts += [
        " ".join(boundary_words),
        " ".join(boundary_words[:21]),
        " ".join(boundary_words[4:]),
    ]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize(
    ("threshold", "block_nodes", "broadcast_rows"),
    [("0.85", 512, 1_000), ("0.8", 12, 0)],
)
def test_groups_match_brute_force(
    spark, configure, threshold, block_nodes, broadcast_rows
):
    configure(BROADCAST_ROWS.key, broadcast_rows)
    rows = make_overlapping_corpus()
    groups_df = find_near_duplicate_groups(
        make_documents_df(rows), SimilarityRule(float(threshold)), block_nodes
    )
    assert values(groups_df, *groups_df.columns) == brute_force_groups(
        rows, Fraction(threshold)
    )


EDGE_CASE_ROWS = [
    (None, TEXT),
    (None, "alone"),
    (5, TEXT),
    (5, replace_words(TEXT, [0])),
    (5, "same id"),
    (6, "said twice"),
    (6, "said twice"),
    (7, None),
    (7, None),
]


def test_rows_with_null_or_duplicate_ids_are_grouped_by_text(spark):
    groups_df = find_near_duplicate_groups(
        with_conflicting_columns(
            make_documents_df(EDGE_CASE_ROWS), "kept", "n_shingles"
        )
    )
    assert values(groups_df, "doc_id", "component_id", "kept") == [
        (None, None, True),
        (None, 5, False),
        *((doc_id, doc_id, True) for doc_id, _ in EDGE_CASE_ROWS[2:]),
    ]


def test_deduplication_keeps_one_row_per_group(spark):
    corpus_df = with_conflicting_columns(make_documents_df(EDGE_CASE_ROWS))
    deduplicated_df = drop_near_duplicates(corpus_df)
    assert deduplicated_df.columns == corpus_df.columns
    assert Counter(values(deduplicated_df, "doc_id")) == {None: 1, 5: 2, 6: 1, 7: 2}


def test_rejects_sketch_too_small_for_false_negative_rate():
    with pytest.raises(ValueError, match="large enough"):
        SimilarityRule(threshold=0.5, sketch_size=8)
