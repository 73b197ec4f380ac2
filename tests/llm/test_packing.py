"""Tests for minimum bin slack packing against exhaustive search, and for packed pieces against tokenizer output."""

import zlib
from collections import Counter, defaultdict
from itertools import accumulate, product
from pathlib import Path
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Row
from tokenizers import Tokenizer

from gradeledger.llm import tokenizing
from gradeledger.llm.packing import (
    assemble_sequences,
    solve_subset_sum,
    pack_documents,
    place_pieces,
    plan_windows,
)
from gradeledger.llm.queries import get_tokenizer_file
from gradeledger.llm.tokenizing import cut_documents
from tests.building import make_df, values
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
    make_documents_df,
    random_text,
)

LENGTH_HISTOGRAMS = st.dictionaries(st.integers(1, 40), st.integers(1, 6), max_size=4)
# Tokenizer edge cases: combining marks, special tokens, unusual whitespace and casing.
EDGE_CASE_TEXTS = [
    "e\u0301 \u0301x",
    "a<|endoftext|>b <|ENDOFTEXT|>",
    "ΟΔΟΣ İ",
    "a\u00a0b\x1cc\x85d\r\n",
]
EDGE_CASE_TEXTS += ["it's 'S 1999...", "\0😀"]


def expected_pieces(rows: list[tuple], tokenizer_path: str, capacity: int) -> Counter:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    pieces = Counter()
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for start in range(0, len(token_ids), capacity):
            token_bytes = np.array(token_ids[start : start + capacity], "<u4").tobytes()
            pieces[
                doc_id,
                start,
                len(token_bytes) // 4,
                len(token_ids),
                zlib.crc32(token_bytes),
            ] += 1
    return pieces


def actual_pieces(pieces: list[Row]) -> Counter:
    return Counter(
        (piece.doc_id, piece.start, piece.length, piece.doc_tokens, piece.ids_crc32)
        for piece in pieces
    )


def validate_and_group_sequences(
    pieces: list[Row], capacity: int
) -> dict[int, list[Row]]:
    """Group pieces by sequence ID, asserting that each sequence is contiguous and within capacity."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    for sequence_pieces in sequences.values():
        *offsets, total_length = accumulate(
            (piece.length for piece in sequence_pieces), initial=0
        )
        assert [
            piece.offset for piece in sequence_pieces
        ] == offsets and total_length <= capacity
    assert sorted(sequences) == list(range(len(sequences)))
    return sequences


@settings(deadline=None)
@given(LENGTH_HISTOGRAMS, st.integers(0, 100))
def test_subset_sum_matches_brute_force(histogram, capacity):
    sums = (
        sum(map(int.__mul__, histogram, counts))
        for counts in product(*(range(n + 1) for n in histogram.values()))
    )
    subset = solve_subset_sum(histogram, capacity)
    assert subset <= Counter(histogram)
    assert sum(subset.elements()) == max(total for total in sums if total <= capacity)


def test_plan_for_trillions_of_pieces_is_compact_and_uses_each_once():
    rng = Random(1)
    histogram = {
        length: rng.randrange(1, 10**12) // length + 1 for length in range(1, 257)
    }
    plan = list(plan_windows(histogram, 256))
    packed_counts = Counter()
    for pattern, repeats in plan:
        assert sum(pattern.elements()) <= 256
        packed_counts.update(
            {length: count * repeats for length, count in pattern.items()}
        )
    assert packed_counts == histogram and len(plan) < 3 * 256


def test_finds_exact_fits_missed_by_first_fit_decreasing():
    assert sum(repeats for _, repeats in plan_windows({3: 2, 2: 4}, 7)) == 2


def test_packed_sequences_contain_every_token_exactly_once(spark):
    rng = Random(1)
    rows = [(doc_id, random_text(rng, rng.randint(1, 25))) for doc_id in range(200)]
    rows += [
        (None, "no id"),
        (None, "no id"),
        (1, "same id"),
        (300, None),
        (301, ""),
        (302, random_text(rng, 20_000)),
    ]
    rows += [(400 + index, text) for index, text in enumerate(EDGE_CASE_TEXTS)]
    packed_df = pack_documents(
        with_conflicting_columns(make_documents_df(rows), "length", "ids"),
        get_tokenizer_file(),
        64,
        1,
        by_word=True,
    )
    pieces = packed_df.collect()
    assert actual_pieces(pieces) == expected_pieces(rows, get_tokenizer_file(), 64)
    assert all(zlib.crc32(piece.ids) == piece.ids_crc32 for piece in pieces)

    sequences = validate_and_group_sequences(pieces, 64)
    assert sum(piece.length for piece in pieces) > 0.995 * 64 * len(sequences)
    for row in assemble_sequences(packed_df, 64, pad_id=7).collect():
        token_bytes = b"".join(piece.ids for piece in sequences.pop(row.sequence_id))
        padding = 0 if row.n_tokens.bit_count() == 1 else 64 - row.n_tokens
        assert row.ids == token_bytes + b"\7\0\0\0" * padding
    assert not sequences


def test_splits_pieces_to_avoid_padding_when_lengths_are_skewed(spark):
    rng = Random(2)
    tokenizer = Tokenizer.from_file(get_tokenizer_file())
    repeated_text = " ".join(str(i % 10) for i in range(36))
    rows = [
        (doc_id, repeated_text if doc_id % 4 else random_text(rng, rng.randint(1, 40)))
        for doc_id in range(240)
    ]
    rows += [(None, repeated_text)] * 9
    pieces, pieces_without_ids = (
        pack_documents(
            make_documents_df(rows),
            get_tokenizer_file(),
            64,
            1,
            by_word=True,
            keep_ids=keep_ids,
        ).collect()
        for keep_ids in (True, False)
    )
    expected = Counter(
        (doc_id, position, token)
        for doc_id, text in rows
        for position, token in enumerate(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        )
    )
    assert expected == Counter(
        (piece.doc_id, position, token)
        for piece in pieces
        for position, token in enumerate(
            np.frombuffer(piece.ids, "<u4").tolist(), piece.start
        )
    )
    assert all(
        (zlib.crc32(piece.ids), len(piece.ids)) == (piece.ids_crc32, 4 * piece.length)
        for piece in pieces
    )
    assert (
        actual_pieces(pieces_without_ids)
        == actual_pieces(pieces)
        != expected_pieces(rows, get_tokenizer_file(), 64)
    )
    for packed_pieces in (pieces, pieces_without_ids):
        assert (
            64 * (len(validate_and_group_sequences(packed_pieces, 64)) - 1)
            <= 1.01 * expected.total()
        )


def test_reencodes_words_evicted_from_cache(spark, configure, monkeypatch):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORDS", 5)
    rows = [(doc_id, random_text(Random(doc_id % 7), 9)) for doc_id in range(30)] + [
        (99, " ")
    ] * 6
    pieces = cut_documents(
        make_documents_df(rows), get_tokenizer_file(), 16, 1, by_word=True
    ).collect()
    assert actual_pieces(pieces) == expected_pieces(rows, get_tokenizer_file(), 16)


def test_whitespace_preserving_tokenizer_requires_full_text_encoding(spark):
    path = str(Path(get_tokenizer_file()).with_name("byte_bpe_50k.json"))
    rows = list(enumerate([None, *EDGE_CASE_TEXTS]))
    assert actual_pieces(
        cut_documents(make_documents_df(rows), path, 4, 1).collect()
    ) == expected_pieces(rows, path, 4)
    with pytest.raises(ValueError, match="white space"):
        cut_documents(make_documents_df(rows), path, 4, 1, by_word=True)


def test_place_pieces_preserves_other_columns_and_rejects_oversized_pieces(spark):
    pieces_df = make_df(
        "doc_id bigint, start bigint, length bigint, ids_crc32 bigint",
        [(1, 0, 5, 0)] * 3,
    )
    packed_df = place_pieces(with_conflicting_columns(pieces_df, "offset"), 10)
    assert values(packed_df, "sequence_id", "offset") == [(0, 0), (0, 5), (1, 0)]
    assert_conflicting_columns_preserved(packed_df)
    with pytest.raises(ValueError, match="from 1 to 4"):
        place_pieces(pieces_df, 4)
