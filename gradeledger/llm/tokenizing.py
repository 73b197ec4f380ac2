"""Tokenize documents in Spark tasks and split the token ids into chunks that fit a training sequence."""

import os
from collections.abc import Iterator
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gradeledger.llm.batches import (
    counts_to_offsets,
    map_batches,
    concat_ranges,
    release_memory,
    pickle_module_by_value,
    iter_slices,
    to_binary,
)

pickle_module_by_value(__name__)

TOKEN_ID_DTYPE = np.dtype("<u4")
REMEMBERED_WORDS = 800_000
# Large enough to cover a whole batch, since each group of slices requires a scan of the word cache.
_SLICES_PER_BATCH = 16
_WORDS_PER_BATCH = 256
_PROBE_TEXT = "It's  a Probe,\tof 42 wörds.\n\n(Again) x"


def _encode_flat(
    tokenizer: Tokenizer, texts: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token ids of all texts as one flat array, with per-text offsets."""
    ids = [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]
    return np.fromiter(chain.from_iterable(ids), TOKEN_ID_DTYPE), counts_to_offsets(
        np.array([len(seq) for seq in ids])
    )


class _TextEncoder:
    """Encoder that tokenizes each text in full."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield token ids and offsets for consecutive slices of `texts`."""
        return (
            _encode_flat(self._tokenizer, text_slice.to_pylist())
            for text_slice in iter_slices(texts)
        )


class _WordEncoder:
    """Encoder that tokenizes each distinct word once and assembles texts from the cached token ids."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.add_special_tokens(["\n"])
        self._word_end = self._tokenizer.token_to_id("\n")
        self._words = pa.array([], pa.string())
        self._ids = np.empty(0, TOKEN_ID_DTYPE)
        self._bounds = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield token ids and offsets for consecutive slices of `texts`."""
        for slices in batched(iter_slices(texts.cast(pa.string())), _SLICES_PER_BATCH):
            word_lists = [
                pc.ascii_split_whitespace(text_slice) for text_slice in slices
            ]
            for words, indices in zip(
                word_lists, self._number([words.flatten() for words in word_lists])
            ):
                starts = self._bounds[indices]
                counts = self._bounds[indices + 1] - starts
                yield self._ids[concat_ranges(starts, counts)], counts_to_offsets(
                    counts
                )[words.offsets.to_numpy()]

    def _number(self, slices: list[pa.Array]) -> list[np.ndarray]:
        """Return each word's cache index. Eviction keeps the earliest words, which include the frequent ones."""
        release_memory()
        n_cached = min(len(self._words), REMEMBERED_WORDS)
        encoded = (
            pa.chunked_array([self._words[:n_cached], *slices])
            .dictionary_encode()
            .chunks[-len(slices) :]
        )
        words = encoded[-1].dictionary
        release_memory()
        ids = [self._ids[: self._bounds[n_cached]]]
        offsets = [self._bounds[: n_cached + 1]]
        for start in range(n_cached, len(words), _WORDS_PER_BATCH):
            lines = (
                "\n".join(words[start : start + _WORDS_PER_BATCH].to_pylist()) + "\n"
            )
            delimited_ids, _ = _encode_flat(self._tokenizer, [lines])
            ends = np.flatnonzero(delimited_ids == self._word_end)
            ids.append(delimited_ids[delimited_ids != self._word_end])
            offsets.append(offsets[-1][-1] + ends - np.arange(len(ends)))
        self._words, self._ids, self._bounds = (
            words,
            np.concatenate(ids),
            np.concatenate(offsets),
        )
        return [chunk.indices.to_numpy() for chunk in encoded]


def _ignores_whitespace(definition: str) -> bool:
    tokenizer = Tokenizer.from_str(definition)
    return np.array_equal(
        _encode_flat(tokenizer, [_PROBE_TEXT])[0],
        _encode_flat(tokenizer, _PROBE_TEXT.split())[0],
    )


def _build_piece_batch(
    doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray, capacity: int, end_id: int
) -> pa.RecordBatch:
    doc_lengths = np.diff(offsets) + 1
    chunk_counts = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
    starts = concat_ranges(np.zeros_like(chunk_counts), chunk_counts) * capacity
    lengths = np.minimum(doc_lengths[doc_indices] - starts, capacity)
    chunks = to_binary(np.insert(ids, offsets[1:], end_id), counts_to_offsets(lengths))
    columns = {
        "start": starts,
        "length": lengths,
        "doc_tokens": doc_lengths[doc_indices],
        "ids": chunks,
    }
    return pa.record_batch({"doc_id": doc_ids.take(doc_indices), **columns})


def cut_documents(
    documents: DataFrame,
    tokenizer_file: str,
    capacity: int,
    end_id: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each `text`, append `end_id`, and split the result into chunks of at most `capacity` tokens.

    Returns `(doc_id, start, length, doc_tokens, ids, ids_crc32)` per chunk, with `ids` packed as little-endian
    uint32. A null or empty text yields only `end_id`. Each row is treated as a separate document, even if its
    `doc_id` is null or duplicated. Other columns are ignored.

    `by_word` produces the same ids several times faster if the tokenizer splits on whitespace and discards it.
    The tokenizer file is read on the driver and broadcast, so executors do not need a local copy.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    if by_word and not _ignores_whitespace(definition):
        raise ValueError(
            f"the ids of {tokenizer_file} depend on white space, so it cannot encode word by word"
        )
    broadcast_state = documents.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        # Workers reuse broadcast values across tasks, so storing the encoder here preserves its word cache.
        worker_state = broadcast_state.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = (_WordEncoder if by_word else _TextEncoder)(
                worker_state["definition"]
            )
        for batch in batches:
            n_processed = 0
            for ids, offsets in worker_state["encoder"].encode(
                batch["text"].fill_null("")
            ):
                yield _build_piece_batch(
                    batch["doc_id"][n_processed:], ids, offsets, capacity, end_id
                )
                n_processed += len(offsets) - 1
        release_memory()

    texts = documents.select(F.col("doc_id").cast("long"), "text")
    chunks = map_batches(
        texts,
        tokenize_and_chunk,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )
    return chunks.withColumn("ids_crc32", F.crc32("ids"))
