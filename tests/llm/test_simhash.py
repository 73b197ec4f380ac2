"""Tests for SimHash against a reference implementation, and for block table lookups against all-pairs search."""

import re
import string
from collections import Counter
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from gradeledger.llm.simhash import find_near_pairs, simhash, with_neighbors
from tests.building import make_df, values
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
    make_documents_df,
    get_executed_plan,
    random_text,
    replace_words,
)

SPARK_SEED = 42


def to_signed_int64(value: int) -> int:
    return int.from_bytes(value.to_bytes(8), signed=True)


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def voted(text: str | None) -> int:
    bit_weights = [0] * 64
    for word, count in Counter(
        re.split(f"(?a)[\\s{re.escape(string.punctuation)}]+", (text or "").lower())
    ).items():
        length = min(len(word), 15)
        tagged_hash = xxh64_intdigest(word.encode(), SPARK_SEED) // 16 * 16 + length
        feature_hash = xxh64_intdigest(tagged_hash.to_bytes(8, "little"), SPARK_SEED)
        for bit in range(64):
            bit_weights[bit] += (
                length * count.bit_length() * (1 if feature_hash >> bit & 1 else -1)
            )
    return to_signed_int64(
        sum(1 << bit for bit, weight in enumerate(bit_weights) if weight > 0)
    )


def compute_fingerprints(texts: list[str | None]) -> list[int]:
    return [
        fingerprint
        for _, fingerprint in values(
            make_documents_df(list(enumerate(texts))), "doc_id", simhash(F.col("text"))
        )
    ]


def test_bit_packed_simhash_matches_reference_implementation(spark):
    texts = [
        None,
        "",
        "...",
        "one",
        "tie row",
        "Ä b, B! 😀" + " again" * 8,
        "x" * 20 + " spam" * 70_000,
    ]
    texts += [random_text(Random(size), size) for size in (63, 64, 65, 20_000)]
    assert compute_fingerprints(texts) == list(map(voted, texts))
    assert voted(None) == voted("...") == 0


def test_hamming_distance_is_small_for_minor_edits_and_large_for_unrelated_text(spark):
    text = random_text(Random(1), 400)
    original, edited, unrelated = compute_fingerprints(
        [text, replace_words(text, [7, 300]), random_text(Random(2), 400)]
    )
    assert (
        hamming_distance(original, edited) <= 5
        and hamming_distance(original, unrelated) >= 20
    )


@pytest.mark.parametrize(
    ("radius", "blocks", "tile_size"), [(3, 6, 512), (3, 4, 5), (6, 8, 20)]
)
def test_finds_each_pair_within_radius_exactly_once(spark, radius, blocks, tile_size):
    rng = Random(radius)
    centers = [0, 2**64 - 1, rng.getrandbits(64)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(6)))
        for _ in range(200)
    ]
    fingerprints = [to_signed_int64(rng.choice(centers) ^ mask) for mask in flip_masks]
    expected = [
        (a, b, hamming_distance(a, b))
        for a, b in combinations(sorted(set(fingerprints)), 2)
        if hamming_distance(a, b) <= radius
    ]
    pairs_df = find_near_pairs(
        make_df(
            "fingerprint bigint",
            [(fingerprint,) for fingerprint in [None, *fingerprints]],
        ),
        radius,
        blocks,
        tile_size,
    )
    assert len(expected) > 100 and values(pairs_df, *pairs_df.columns) == expected


def test_finds_neighbors_for_edge_case_rows_without_python_udfs(spark):
    fingerprints_df = make_df(
        "fingerprint bigint", [(None,), (0,), (0,), (1,), (2,), (-1,)]
    )
    neighbors_df = with_neighbors(
        with_conflicting_columns(fingerprints_df, "nearest", "neighbors", "table")
    )
    expected = [
        (None, 0, None),
        (-1, 0, None),
        (0, 2, 1),
        (0, 2, 1),
        (1, 2, 0),
        (2, 2, 0),
    ]
    assert values(neighbors_df, "fingerprint", "n_neighbors", "nearest") == expected
    assert_conflicting_columns_preserved(neighbors_df)
    assert "Python" not in get_executed_plan(neighbors_df)


def test_empty_table_has_no_neighbors(spark):
    assert with_neighbors(
        make_documents_df([]).select(simhash(F.col("text")).alias("fingerprint"))
    ).isEmpty()
