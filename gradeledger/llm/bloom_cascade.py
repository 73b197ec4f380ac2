"""Bloom filter cascade for exact membership tests over a known universe of keys (Larisch et al., 2017).

The first level stores the member keys. The second stores the first level's false positives from the universe,
the third stores the members that are false positives of the second, and so on until a level has no false
positives. A key is a member if it passes an odd number of consecutive levels, starting from the first.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from gradeledger.llm.batches import (
    counts_to_offsets,
    mix64,
    pickle_module_by_value,
    to_lists,
)
from gradeledger.sources.scratch import materialize

pickle_module_by_value(__name__)

MIN_HASHES = 4


def _hash_keys(keys: pa.Array) -> np.ndarray:
    """Hash each key to two 64-bit halves, wide enough that no keys collide on every level, even in a huge universe."""
    encoded = keys.cast(pa.binary()).dictionary_encode()
    distinct_digests = np.frombuffer(
        b"".join(map(xxh3_128_digest, encoded.dictionary.to_pylist())), "<u8"
    )
    return distinct_digests.reshape(-1, 2)[encoded.indices.to_numpy()]


def _iter_bit_positions(
    digests: np.ndarray, depth: int, n_hashes: int, n_words: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the word index and bit mask of every key for each of a level's hash functions."""
    for hash_index in range(n_hashes):
        bit_positions = mix64(
            digests[:, 0] ^ mix64(digests[:, 1] + np.uint64(depth << 8 | hash_index))
        ) % np.uint64(n_words * 64)
        yield bit_positions >> np.uint64(6), np.uint64(1) << (
            bit_positions & np.uint64(63)
        )


@dataclass(frozen=True)
class BloomLevel:
    """One Bloom filter. Its depth in the cascade seeds its hash functions."""

    depth: int
    hashes: int
    words: np.ndarray

    def passes(self, digests: np.ndarray) -> np.ndarray:
        """Return a mask of the keys whose bits are all set in this filter."""
        probes = _iter_bit_positions(digests, self.depth, self.hashes, len(self.words))
        return np.logical_and.reduce(
            [
                (self.words[word_indices] & bit_masks) != 0
                for word_indices, bit_masks in probes
            ]
        )


@dataclass(frozen=True)
class BloomCascade:
    """A sequence of Bloom filter levels, shipped to executors in the task closure."""

    levels: tuple[BloomLevel, ...]

    def holds(self, keys: Column) -> Column:
        """Test each key in a non-null array for membership. Keys outside the universe may be misclassified."""

        def look_up(key_lists: pa.Array) -> pa.Array:
            digests = _hash_keys(key_lists.flatten())
            is_member = np.zeros(len(digests), dtype=bool)
            candidates = np.arange(len(digests))
            for level in self.levels:
                candidates = candidates[level.passes(digests[candidates])]
                is_member[candidates] ^= True
            return to_lists(
                is_member, counts_to_offsets(key_lists.value_lengths().to_numpy())
            )

        return F.arrow_udf(look_up, "array<boolean>")(keys)


def _build_level(keys: DataFrame, n_keys: int, depth: int, n_hashes: int) -> BloomLevel:
    """Build one Bloom filter by setting bits in each task and merging the partial bitsets with bitwise OR."""
    n_words = math.ceil(n_keys * n_hashes / math.log(2) / 64)

    def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = np.zeros(n_words, np.uint64)
        for batch in batches:
            for word_indices, bit_masks in _iter_bit_positions(
                _hash_keys(batch["key"]), depth, n_hashes, n_words
            ):
                np.bitwise_or.at(words, word_indices, bit_masks)
        yield pa.record_batch(
            {"word": np.flatnonzero(words), "bits": words[words != 0].view(np.int64)}
        )

    partial_bitsets = keys.mapInArrow(set_bits, "word long, bits long")
    merged = (
        partial_bitsets.groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    )
    words = np.zeros(n_words, np.int64)
    words[merged["word"].to_numpy()] = merged["bits"].to_numpy()
    return BloomLevel(depth, n_hashes, words.view(np.uint64))


def build_cascade(members: DataFrame, universe: DataFrame) -> BloomCascade:
    """Build a cascade that distinguishes `members` from all other keys in `universe`.

    Both inputs need a non-null string `key` column, which may contain duplicates. The universe is scanned twice,
    and only keys that pass the first level are shuffled. Each level produces at most about as many false positives
    as it stores keys, so the cascade takes about 1.44 * log2(universe / members) + 7 bits per member: less than
    10 bytes for any corpus.
    """
    included = materialize(members.select("key").distinct())
    excluded = universe.select("key")
    n_included = included.count()
    n_excluded = excluded.agg(F.approx_count_distinct("key")).first()[0]
    levels = []
    while n_included:
        n_hashes = max(
            MIN_HASHES, math.ceil(math.log2(max(n_excluded, 1) / n_included))
        )
        level = _build_level(included, n_included, len(levels), n_hashes)
        false_positives = excluded.filter(
            BloomCascade((level,)).holds(F.array("key"))[0]
        )
        if not levels:
            false_positives = materialize(false_positives.distinct()).join(
                included, "key", "anti"
            )
        levels.append(level)
        included, excluded = materialize(false_positives), included
        n_included, n_excluded = included.count(), n_included
    return BloomCascade(tuple(levels))
