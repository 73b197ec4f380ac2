"""NumPy helpers for the Arrow batches that Spark passes to a task: slicing, ragged arrays and word hashing."""

import ctypes
import sys
from collections.abc import Callable, Iterator, Sequence
from itertools import starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 6 << 20
SLICE_BYTES = 1 << 19
SLICE_ROWS = 2048
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_SPACE = 0x20
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64
)


def pickle_module_by_value(module_name: str) -> None:
    """Serialize a module's functions with the tasks that use them, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


pickle_module_by_value(__name__)


def release_memory() -> None:
    """Release freed memory to the OS. Spark reuses workers, which would otherwise stay at peak memory usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def limit_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to about `BATCH_BYTES`, unless the session already configures a size.

    A batch is held off-heap several times: when it is built, sent and read. With full documents, Spark's default
    size would cost each running task a few hundred megabytes of off-heap memory.
    """
    if spark.conf.get(BATCH_BYTES_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_KEY, BATCH_BYTES)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Run `mapInArrow` with a batch size limit suited to rows that contain full documents."""
    limit_batch_size(df.sparkSession)
    return df.mapInArrow(func, schema)


def iter_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield slices of about `SLICE_BYTES` to bound a task's working memory. Individual texts are never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    for start, end in iter_chunk_ranges(
        np.maximum(sizes, SLICE_BYTES // SLICE_ROWS), SLICE_BYTES
    ):
        yield texts[start:end]


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies `func` to slices of a text column."""

    def apply(texts: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [func(text_slice) for text_slice in iter_slices(texts)]
        )
        release_memory()
        return results

    limit_batch_size(SparkSession.active())
    # Marked nondeterministic only to stop Spark from evaluating the UDF again for a filter on its result.
    return F.arrow_udf(apply, return_type).asNondeterministic()


def iter_chunk_ranges(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Return consecutive index ranges, each totaling less than `target_size` plus the size of its last element."""
    starts = np.flatnonzero(
        run_start_mask(counts_to_offsets(sizes)[:-1] // target_size)
    ).tolist()
    return zip(starts, [*starts[1:], len(sizes)])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first value and for each value that differs from the previous one."""
    changed = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=changed[1:])
    return changed


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to offsets: the start of each segment, followed by the end of the last."""
    offsets = np.zeros(len(counts) + 1, dtype=np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `start .. start + count - 1` into one array."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def find_segment_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each position."""
    return np.searchsorted(offsets, positions, side="right") - 1


class KeyIndex:
    """Index for joining probe hashes to fixed key hashes. A prefix lookup table rejects most non-matches early."""

    def __init__(self, keys: np.ndarray) -> None:
        prefix_bits = min(max(len(keys).bit_length() + 5, 16), 24)
        self._order = np.argsort(keys, kind="stable")
        self._keys = keys[self._order]
        self._shift = np.uint64(64 - prefix_bits)
        self._taken = np.zeros(1 << prefix_bits, dtype=bool)
        self._taken[keys >> self._shift] = True

    def join(
        self, probes: np.ndarray, at_once: int = 1 << 16
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the probe and key indices of all matches, in non-empty chunks of about `at_once` pairs."""
        candidates = np.flatnonzero(self._taken[(probes >> self._shift).view(np.int64)])
        starts = np.searchsorted(self._keys, probes[candidates])
        counts = np.searchsorted(self._keys, probes[candidates], side="right") - starts
        candidates, starts, counts = [
            column[counts > 0] for column in (candidates, starts, counts)
        ]
        for chunk in starmap(slice, iter_chunk_ranges(counts, at_once)):
            yield np.repeat(candidates[chunk], counts[chunk]), self._order[
                concat_ranges(starts[chunk], counts[chunk])
            ]


def to_struct(**fields: pa.Array | np.ndarray) -> pa.Array:
    """Build a struct array from arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_lists(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a list array with one list per segment of `values`."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the bytes of each segment of `values`."""
    offsets_buffer = pa.py_buffer((offsets * values.itemsize).astype(np.int64))
    segments = pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, offsets_buffer, pa.py_buffer(values)],
    )
    return segments.cast(pa.binary())


def from_binary(segments: pa.Array, dtype: type | str) -> tuple[np.ndarray, np.ndarray]:
    """Return the values (zero-copy) and segment offsets of a non-empty binary or string array without nulls."""
    segments = segments.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = segments.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        segments.offset : segments.offset + len(segments) + 1
    ]
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def make_translation_table(separators: bytes) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps each of the ASCII `separators` to a space."""
    return bytes.maketrans(separators, b" " * len(separators)).lower()


WHITESPACE_TRANSLATION = make_translation_table(b"\t\n\v\f\r")
PUNCTUATION_TRANSLATION = make_translation_table(
    bytes(code for code in range(128) if not chr(code).isalnum())
)


class WordHashes(NamedTuple):
    """Flattened 64-bit word hashes for a batch of texts, and the offsets that delimit each text's words."""

    hashes: np.ndarray
    bounds: np.ndarray


def hash_words(texts: pa.Array, translation_table: bytes) -> WordHashes:
    """Normalize texts with `translation_table`, split them into words and hash each word. Null texts have no words."""
    empty, space = (pa.scalar(text, texts.type) for text in ("", " "))
    raw_bytes, text_offsets = from_binary(
        pc.binary_join_element_wise(empty, texts.fill_null(""), space), np.uint8
    )
    normalized = raw_bytes.tobytes().translate(translation_table) + b" " * 8
    in_word = np.frombuffer(normalized, np.uint8) != _SPACE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]

    # Read words in 8-byte blocks through an overlapping view with a stride of one byte.
    blocks = np.ndarray(len(normalized) - 7, "<u8", normalized, strides=(1,))
    hashes = blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    long_words = np.flatnonzero(lengths > 8)
    if len(long_words):
        tail_counts = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, tail_counts)
        byte_offsets = 8 * concat_ranges(np.ones_like(tail_counts), tail_counts)
        tail_blocks = (
            blocks[starts[word_indices] + byte_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - byte_offsets, 8)]
        )
        hashes[long_words] += np.add.reduceat(
            mix64(tail_blocks + byte_offsets.astype(np.uint64) * GOLDEN_RATIO_64),
            counts_to_offsets(tail_counts)[:-1],
        )
    # The last block is zero-padded, so mix in the length to distinguish trailing NUL bytes from padding.
    trailing_nul_words = np.flatnonzero(raw_bytes[starts + lengths - 1] == 0)
    hashes[trailing_nul_words] += mix64(
        lengths[trailing_nul_words].astype(np.uint64) * GOLDEN_RATIO_64
    )
    return WordHashes(mix64(hashes), np.searchsorted(starts, text_offsets))


def hash_windows(hashes: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """Combine the word hashes at the ascending `offsets` from each position, zero-padding past the end."""
    padded = np.concatenate([hashes, np.zeros(offsets[-1], np.uint64)])
    combined = np.zeros(len(hashes), np.uint64)
    for offset in offsets:
        combined += padded[offset : offset + len(hashes)]
        combined *= GOLDEN_RATIO_64
    return combined
