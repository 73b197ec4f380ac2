"""Tests for the executor-side array helpers and for global ordering."""

import re
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gradeledger.llm.batches import (
    PUNCTUATION_TRANSLATION,
    WHITESPACE_TRANSLATION,
    BATCH_BYTES,
    BATCH_BYTES_KEY,
    SLICE_BYTES,
    SLICE_ROWS,
    KeyIndex,
    hash_words,
    map_batches,
    iter_slices,
)
from gradeledger.llm.ordering import quantile_cuts, with_position
from tests.building import make_df, values

WORD_PATTERNS = {
    WHITESPACE_TRANSLATION: rb"[^\x20\x09-\x0D]+",
    PUNCTUATION_TRANSLATION: rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
}
TEXTS = st.lists(
    st.none()
    | st.lists(st.sampled_from([*"aAé\0 \n\x1f.1😀", "abcdefg", "ABCDEFGH"])).map(
        "".join
    )
)


@settings(deadline=None)
@given(TEXTS, st.sampled_from(list(WORD_PATTERNS)))
def test_hashes_match_iff_words_are_equal(texts, translation):
    hashed = hash_words(pa.array(["skipped", *texts], pa.string())[1:], translation)
    words_per_text = [
        re.findall(WORD_PATTERNS[translation], (text or "").encode().lower())
        for text in texts
    ]
    assert np.diff(hashed.bounds).tolist() == list(map(len, words_per_text))
    words = sum(words_per_text, [])
    assert (
        len(set(zip(words, hashed.hashes)))
        == len(set(words))
        == len(set(hashed.hashes))
    )


def test_slices_respect_size_limits_without_splitting_texts():
    texts = (
        [None] * 5_000
        + ["x" * 3 * SLICE_BYTES, "", "y" * 1_000]
        + ["z" * 1_000] * 2_000
    )
    chunks = list(iter_slices(pa.array(texts)))
    assert sum((chunk.to_pylist() for chunk in chunks), []) == texts
    assert all(len(chunk) <= SLICE_ROWS for chunk in chunks)
    assert all(
        sum(map(len, filter(None, chunk[:-1].to_pylist()))) < SLICE_BYTES
        for chunk in chunks
    )


@pytest.mark.parametrize("chosen", [None, 1 << 20])
def test_batches_use_default_or_configured_byte_limit(spark, configure, chosen):
    spark.conf.unset(BATCH_BYTES_KEY)
    if chosen:
        configure(BATCH_BYTES_KEY, chosen)
    texts = spark.range(200, numPartitions=1).select(
        F.repeat(F.lit("x"), 100_000).alias("text")
    )
    sizes_df = map_batches(
        texts,
        lambda batches: (pa.record_batch({"n": [len(batch)]}) for batch in batches),
        "n long",
    )
    sizes = values(sizes_df, "n")
    assert (
        sum(sizes) == 200
        and abs(max(sizes) * 100_000 - (chosen or BATCH_BYTES)) <= 100_000
    )


def test_key_index_join_matches_nested_loop_join():
    rng = np.random.default_rng(1)
    keys, probes = (
        rng.integers(0, 9, size, dtype=np.uint64) << np.uint64(47) for size in (30, 40)
    )
    actual = [
        pair for chunk in KeyIndex(keys).join(probes, at_once=7) for pair in zip(*chunk)
    ]
    assert actual == [
        (i, j) for i, probe in enumerate(probes) for j in np.flatnonzero(keys == probe)
    ]


def test_quantile_cuts_keep_equal_values_together_and_skip_nulls(spark):
    df = make_df("name string", [(name,) for name in [None, *"abbbbbbcdefg"]])
    cuts = quantile_cuts(df, F.col("name"), 4)
    assert (cuts.firsts, cuts.rows_before, cuts.total_rows) == (
        ["a", "c", "e"],
        [0, 7, 9],
        12,
    )
    range_by_name = dict(values(df, "name", cuts.range_of(F.col("name"))))
    assert range_by_name == {
        None: 0,
        "a": 0,
        "b": 0,
        "c": 1,
        "d": 1,
        "e": 2,
        "f": 2,
        "g": 2,
    }


def test_positions_match_global_sort_with_balanced_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    keys = Random(1).choices(range(-500, 500), k=2_000)
    df = make_df("key int, id int", list(zip(keys, range(len(keys)))))
    numbered_df, total_rows = with_position(
        df, "at", F.col("key"), "id", multiple_of=10
    )
    actual = values(numbered_df, "at", "key", "id", F.spark_partition_id())
    assert [row[:3] for row in actual] == [
        (pos, *row) for pos, row in enumerate(sorted(zip(keys, range(total_rows))))
    ]
    assert max(np.bincount([row[3] for row in actual])) < 220


def test_trailing_null_bytes_change_word_hash():
    # The corrupted words are synthetic test data.
    words = [
        stem + "\0" * padding for stem in ("a", "abcdefghi") for padding in range(10)
    ]
    assert len(
        set(hash_words(pa.array([" ".join(words)]), WHITESPACE_TRANSLATION).hashes)
    ) == len(words)
