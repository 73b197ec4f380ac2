"""Filter wide rows by a key set too large to broadcast, without shuffling the rows."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeledger.operators.partitioning import can_broadcast
from gradeledger.settings import BROADCAST_ROWS
from gradeledger.sources.scratch import materialize

_WORDS_PER_BLOCK = 8
_KEYS_PER_BLOCK = 32


class KeyBloomFilter:
    """A blocked Bloom filter, stored as a table small enough to broadcast.

    There are no false negatives, and the false positive rate is about 0.1%. The table is capped at the
    broadcast limit, so the false positive rate rises once the keys exceed its capacity. For small key sets,
    the key hashes are broadcast directly.
    """

    def __init__(self, keys: DataFrame, key_count: int) -> None:
        self._key = keys.columns
        self._size = max(
            1,
            min(
                key_count // _KEYS_PER_BLOCK + 1, BROADCAST_ROWS.get(keys.sparkSession)
            ),
        )
        self._hashes = self._hashed(keys).select("_hash")
        self._are_few = can_broadcast(keys, key_count)

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` into possible matches and definite non-matches. Key column types must match the filter's."""
        hashed = self._hashed(df)
        if self._are_few:
            return tuple(
                hashed.join(F.broadcast(self._hashes), "_hash", how).drop("_hash")
                for how in ("semi", "anti")
            )
        block_id = F.pmod(F.xxhash64("_hash"), self._size)
        masks = {
            f"_word_{word}": F.expr(f"shiftleft(1L, int(_hash >> {6 * word} & 63))")
            for word in range(_WORDS_PER_BLOCK)
        }
        hashes = self._hashes.withColumn("_block_id", block_id).repartition("_block_id")
        blocks = hashes.groupBy("_block_id").agg(
            *(F.bit_or(mask).alias(word) for word, mask in masks.items())
        )
        might_contain = reduce(
            and_, (F.col(word).bitwiseAND(mask) != 0 for word, mask in masks.items())
        ).eqNullSafe(True)
        probed = hashed.withColumn("_block_id", block_id).join(
            F.broadcast(blocks), "_block_id", "left"
        )
        return probed.filter(might_contain).select(*df.columns), probed.filter(
            ~might_contain
        ).select(*df.columns)

    def passing(self, df: DataFrame) -> DataFrame:
        """Return all rows that match a key, possibly with false positives."""
        return self.split(df)[0]

    def _hashed(self, df: DataFrame) -> DataFrame:
        return df.withColumn("_hash", F.xxhash64(*self._key))


def filter_by_keys(
    df: DataFrame, keys: DataFrame, key_count: int, how: str
) -> DataFrame:
    """Return the exact `semi` or `anti` join of `df` with `keys`. Both are read repeatedly and should be file-backed.

    Small key sets are broadcast. For large ones, one Bloom filter is built from the keys and a second from its
    false positives. Only rows that pass both filters are ambiguous and have to be shuffled.
    """
    key_cols = keys.columns
    if can_broadcast(keys, key_count):
        return df.join(F.broadcast(keys), key_cols, how).select(*df.columns)
    candidates, unmatched = KeyBloomFilter(keys, key_count).split(df)
    false_positives = materialize(
        candidates.select(key_cols)
        .join(keys.hint("merge"), key_cols, "anti")
        .distinct()
    )
    ambiguous, matched = KeyBloomFilter(false_positives, false_positives.count()).split(
        candidates
    )
    return {"semi": matched, "anti": unmatched}[how].unionByName(
        ambiguous.join(keys.hint("merge"), key_cols, how)
    )
