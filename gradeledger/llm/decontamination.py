"""Detect benchmark contamination in training documents using spaced seeds (Ma, Tromp and Li, 2002).

A seed hashes the words at a mask's 1 positions and skips those at its 0 positions, so it tolerates a substitution
that would change every contiguous n-gram covering it. A seed shared by a document and a benchmark item gives a
candidate alignment, which is verified by comparing the words around the hit.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from gradeledger.llm.batches import (
    PUNCTUATION_TRANSLATION,
    KeyIndex,
    WordHashes,
    hash_windows,
    hash_words,
    find_segment_indices,
    make_text_udf,
    pickle_module_by_value,
)
from gradeledger.llm.columns import document_key, broadcast_if_small, unique_column_name
from gradeledger.sources.scratch import materialize

pickle_module_by_value(__name__)

BLOCK_BYTES = 4 << 20
# No-break space and Latin-1 symbols, general punctuation, and ideographic space, comma and full stop.
_UNICODE_PUNCTUATION_PATTERN = r"[\x{a0}-\x{bf}\x{2000}-\x{206f}\x{3000}-\x{3002}]"
_OVERLAPS_SCHEMA = "array<struct<item_id long, doc_start long, item_start long, n_words long, similarity double>>"
_OVERLAP_ARROW_TYPE = pa.struct(
    {
        **dict.fromkeys(("item_id", "doc_start", "item_start", "n_words"), pa.int64()),
        "similarity": pa.float64(),
    }
)


@dataclass(frozen=True)
class OverlapRule:
    """Texts overlap if at most one in `words_per_substitution` words differs in some run of `window` aligned words.

    Items shorter than `window` are compared in full. Items under `min_words` words are too short to indicate a leak.
    With the defaults the masks are lossless: for any placement of the substitutions, at least one mask still matches.
    """

    masks: tuple[str, ...] = ("111101", "1100111", "11010011")
    window: int = 16
    words_per_substitution: int = 5
    min_words: int = 8

    def offsets(self) -> list[list[int]]:
        """Return the offsets of the 1 bits in each mask."""
        return [
            [offset for offset, bit in enumerate(mask) if bit == "1"]
            for mask in self.masks
        ]


def _words(texts: pa.Array) -> WordHashes:
    return hash_words(
        pc.replace_substring_regex(
            pc.utf8_lower(texts), _UNICODE_PUNCTUATION_PATTERN, " "
        ),
        PUNCTUATION_TRANSLATION,
    )


class _SeedIndex:
    """Spaced-seed index over one block of benchmark items."""

    def __init__(self, items: list[Row], rule: OverlapRule) -> None:
        self._rule = rule
        self._item_ids = [item.item_id for item in items]
        self._items = _words(pa.array([item.text for item in items], pa.string()))
        self._lengths = np.diff(self._items.bounds)
        words_remaining = np.repeat(self._items.bounds[1:], self._lengths) - np.arange(
            len(self._items.hashes)
        )
        meets_min_words = np.repeat(self._lengths >= rule.min_words, self._lengths)
        self._seeds = []
        for offsets in rule.offsets():
            positions = np.flatnonzero(
                meets_min_words & (words_remaining > offsets[-1])
            )
            self._seeds.append(
                (
                    offsets,
                    positions,
                    KeyIndex(hash_windows(self._items.hashes, offsets)[positions]),
                )
            )

    def overlaps(self, texts: pa.Array) -> pa.Array:
        """Return each text's distinct overlaps, merging verified hits with the same item and alignment."""
        words, merged = _words(texts), {}
        for offsets, positions, index in self._seeds:
            for text_pos, seed_idx in index.join(hash_windows(words.hashes, offsets)):
                for text_idx, item_idx, shift, first, last, similarity in self._verify(
                    words, text_pos, positions[seed_idx]
                ):
                    prev = merged.get(
                        (text_idx, item_idx, shift), (first, last, similarity)
                    )
                    merged[text_idx, item_idx, shift] = (
                        min(first, prev[0]),
                        max(last, prev[1]),
                        max(similarity, prev[2]),
                    )

        overlaps_by_text = [[] for _ in range(len(texts))]
        for (text_idx, item_idx, shift), (first, last, similarity) in merged.items():
            overlaps_by_text[text_idx].append(
                (
                    self._item_ids[item_idx],
                    first,
                    first - shift,
                    last - first + 1,
                    similarity,
                )
            )
        return pa.array(
            [list(dict.fromkeys(overlaps)) for overlaps in overlaps_by_text],
            pa.list_(_OVERLAP_ARROW_TYPE),
        )

    def _verify(
        self, words: WordHashes, text_pos: np.ndarray, item_pos: np.ndarray
    ) -> Iterator[tuple]:
        """Return the seed hits that fall within a window meeting the similarity threshold.

        Each tuple holds the text index, item index, alignment shift, first and last matching position, and similarity.
        """
        window, items = self._rule.window, self._items
        text_idx = find_segment_indices(words.bounds, text_pos)
        item_idx = find_segment_indices(items.bounds, item_pos)
        text_offset = text_pos - words.bounds[text_idx]
        item_offset = item_pos - items.bounds[item_idx]
        words_remaining = np.minimum(
            words.bounds[text_idx + 1] - text_pos, items.bounds[item_idx + 1] - item_pos
        )
        deltas = np.arange(1 - window, window)
        is_match = (deltas >= -np.minimum(text_offset, item_offset)[:, None]) & (
            deltas < words_remaining[:, None]
        )
        context_hashes = words.hashes.take(text_pos[:, None] + deltas, mode="clip")
        is_match &= context_hashes == items.hashes.take(
            item_pos[:, None] + deltas, mode="clip"
        )

        prefix_sums = np.pad(is_match.cumsum(axis=1), ((0, 0), (1, 0)))
        match_counts = prefix_sums[:, window:] - prefix_sums[:, :-window]
        n_compared = np.minimum(self._lengths[item_idx], window)
        is_similar = (
            match_counts
            >= (n_compared - n_compared // self._rule.words_per_substitution)[:, None]
        )
        is_match &= deltas >= deltas[is_similar.argmax(axis=1)][:, None]
        is_match &= deltas < window - is_similar[:, ::-1].argmax(axis=1)[:, None]
        first = text_offset + deltas[is_match.argmax(axis=1)]
        last = text_offset - deltas[is_match[:, ::-1].argmax(axis=1)]
        columns = (
            text_idx,
            item_idx,
            text_offset - item_offset,
            first,
            last,
            match_counts.max(axis=1) / n_compared,
        )
        return zip(*(column[is_similar.any(axis=1)].tolist() for column in columns))


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[list[Row]]:
    """Yield the distinct items in one or more blocks. A block may exceed `block_bytes` by less than its last item."""
    items = benchmark.select(
        F.col("item_id").cast("long"), "text", F.octet_length("text").alias("n_bytes")
    )
    items = materialize(items.filter("n_bytes > 0").distinct())
    total_bytes = items.agg(F.sum("n_bytes")).first()[0] or 0
    block, size = [], 0
    for item in items.repartition(total_bytes // block_bytes + 1).toLocalIterator():
        if size >= block_bytes:
            yield block
            block, size = [], 0
        block.append(item)
        size += item.n_bytes
    yield block


def _iter_overlap_columns(
    benchmark: DataFrame, rule: OverlapRule, block_bytes: int
) -> Iterator[Column]:
    """Yield one column expression per benchmark block that computes its overlaps with `text`."""
    for block in _iter_benchmark_blocks(benchmark, block_bytes):
        yield make_text_udf(_SeedIndex(block, rule).overlaps, _OVERLAPS_SCHEMA)("text")


def _overlap_summary(n_overlaps: Column, longest: Column) -> Column:
    return F.struct(
        n_overlaps.cast("long").alias("n_overlaps"), longest.alias("longest")
    )


def _with_overlap_summary(df: DataFrame, name: str, overlap_expr: Column) -> DataFrame:
    """Add one block's overlap summary. `longest` is the minimum `(shortness, item)`, i.e. `(-n_words, item_id)`."""
    sort_keys = F.transform(
        name,
        lambda x: F.struct((-x.n_words).alias("shortness"), x.item_id.alias("item")),
    )
    return df.withColumn(name, overlap_expr).withColumn(
        name, _overlap_summary(F.size(name), F.array_min(sort_keys))
    )


def _with_combined_overlap_summary(
    documents: DataFrame, name: str, overlap_exprs: Iterator[Column]
) -> DataFrame:
    """Add the overlap summary across all blocks. The first block is evaluated in the main scan and needs no join.

    A task holds one block at a time, so each additional block gets its own scan, whose results are joined back.
    """
    join_key = unique_column_name(documents, "_document")
    extra_col = unique_column_name(documents, "_more")
    summarized = _with_overlap_summary(documents, name, next(overlap_exprs))
    scans = (
        _with_overlap_summary(documents, extra_col, expr).filter(
            f"{extra_col}.n_overlaps > 0"
        )
        for expr in overlap_exprs
    )
    block_summaries = [
        materialize(scan.select(document_key().alias(join_key), extra_col).distinct())
        for scan in scans
    ]
    if not block_summaries:
        return summarized

    base, extra = F.col(name), F.col(extra_col)
    totals = _overlap_summary(F.sum(extra.n_overlaps), F.min(extra.longest))
    extra_totals = broadcast_if_small(
        reduce(DataFrame.union, block_summaries)
        .groupBy(join_key)
        .agg(totals.alias(extra_col))
    )
    combined = _overlap_summary(
        base.n_overlaps + F.zeroifnull(extra.n_overlaps),
        F.least(base.longest, extra.longest),
    )
    return (
        summarized.join(extra_totals, document_key() == F.col(join_key), "left")
        .withColumn(name, combined)
        .drop(join_key, extra_col)
    )


def find_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find all overlaps of `documents (doc_id, text)` with `benchmark (item_id, text)`, ignoring case and punctuation.

    Returns `(doc_id, item_id, doc_start, item_start, n_words, similarity)`. Positions are zero-based word offsets,
    and `similarity` is the fraction of matching words in the best window. Null and empty texts never match,
    duplicate rows count once, null ids are preserved, and other columns are ignored.

    Benchmark seeds are sent to the executors in blocks of `block_bytes` of text, and each block requires one scan
    of the documents. Document seeds (several per word) are never shuffled.
    """
    block_overlaps = []
    for overlap_expr in _iter_overlap_columns(benchmark, rule, block_bytes):
        scanned = documents.select(
            document_key().alias("document"), overlap_expr.alias("overlaps")
        )
        block_overlaps.append(
            materialize(scanned.select("document", F.inline("overlaps")).distinct())
        )
    return reduce(DataFrame.union, block_overlaps).select(
        "document.doc_id", *_OVERLAP_ARROW_TYPE.names
    )


def flag_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add `contaminated`, `n_overlaps`, `longest_overlap` (in words), and that overlap's `item_id` (null if none).

    See `find_overlaps`. Each row is evaluated on its own text, even with null or duplicate ids. Ties for the longest
    overlap resolve to the lowest `item_id`. An empty benchmark flags no documents. If the benchmark fits in one
    block, the documents are scanned once with no shuffle, regardless of how many are contaminated.
    """
    summary_col = unique_column_name(documents, "_summary")
    output_columns = {
        "contaminated": F.col(f"{summary_col}.n_overlaps") > 0,
        "n_overlaps": F.col(f"{summary_col}.n_overlaps"),
        "longest_overlap": -F.zeroifnull(f"{summary_col}.longest.shortness"),
        "item_id": F.col(f"{summary_col}.longest.item"),
    }
    summarized = _with_combined_overlap_summary(
        documents, summary_col, _iter_overlap_columns(benchmark, rule, block_bytes)
    )
    return summarized.withColumns(output_columns).drop(summary_col)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop the rows that `flag_contamination` would flag, leaving the columns unchanged."""
    summary_col = unique_column_name(documents, "_summary")
    summarized = _with_combined_overlap_summary(
        documents, summary_col, _iter_overlap_columns(benchmark, rule, block_bytes)
    )
    return summarized.filter(f"{summary_col}.n_overlaps = 0").drop(summary_col)
