"""Pack document pieces into training sequences using minimum bin slack (Gupta and Ho, 1999).

Pieces of equal length are interchangeable, so packing is planned on the length histogram, which has at most
`capacity` entries regardless of corpus size. Spark then numbers the pieces in order of length and joins them to
the plan to get their placements.

Whole pieces cannot fill the context windows if many share a length that packs poorly, as can happen with a large
group of duplicates. The least-filled windows are then concatenated, at the cost of one extra split per sequence.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeledger.llm.columns import broadcast_if_small, unique_column_name
from gradeledger.llm.ordering import with_position
from gradeledger.llm.tokenizing import TOKEN_ID_DTYPE, cut_documents
from gradeledger.sources.scratch import materialize

MAX_PADDING = 0.01
_PLACEMENT_COLUMNS = ("length", "first", "end", "copies", "token", "stride")


def solve_subset_sum(length_counts: Mapping[int, int], target: int) -> Counter:
    """Return the multiset of lengths from `length_counts` with the largest sum not exceeding `target`.

    Bit s of `reachable` is set if a subset of the pieces seen so far sums to s. Copies of a length are added in
    batches of 1, 2, 4 and so on. Lengths are tried in the order of `length_counts`, stopping at an exact match.
    """
    mask = (2 << target) - 1
    reachable, history = 1, []
    for length, count in length_counts.items():
        remaining = min(count, target // length)
        batch_size = 1
        while remaining:
            batch_size = min(batch_size, remaining)
            history.append((length, batch_size, reachable))
            reachable |= (reachable << length * batch_size) & mask
            remaining = remaining - batch_size
            batch_size = batch_size * 2
        if reachable >> target:
            break

    selected = Counter()
    remaining_sum = reachable.bit_length() - 1
    for length, batch_size, reachable_before in reversed(history):
        if not (reachable_before >> remaining_sum) & 1:
            selected[length] += batch_size
            remaining_sum -= length * batch_size
    return selected


def plan_windows(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield `(packing pattern, window count)` pairs that together cover every piece in `histogram`.

    Each pattern starts with the longest remaining piece and prefers long pieces, saving short ones to fill gaps.
    It repeats while enough pieces remain. This at least halves the count of one of its lengths and leaves fewer
    pieces of that length than fit in a window, so any corpus needs fewer than 3 * `capacity` patterns.
    """
    remaining = Counter(dict(sorted(histogram.items(), reverse=True)))
    while remaining:
        longest = next(iter(remaining))
        remaining[longest] -= 1
        pattern = Counter([longest]) + solve_subset_sum(remaining, capacity - longest)
        remaining[longest] += 1
        repeats = min(remaining[length] // copies for length, copies in pattern.items())
        for length, copies in pattern.items():
            remaining[length] -= copies * repeats
            if not remaining[length]:
                del remaining[length]
        yield pattern, repeats


def _plan_placements(
    histogram: Mapping[int, int], capacity: int, max_padding: float
) -> pa.Table:
    """Return one row per packing pattern and length, mapping a range of piece positions to token offsets.

    The first piece starts at the global offset `token`, and the pattern repeats every `stride` tokens.
    Patterns are padded, fullest first, until the padding would exceed `max_padding`.
    """
    next_position, n_pieces = {}, 0
    for length in sorted(histogram):
        next_position[length], n_pieces = n_pieces, n_pieces + histogram[length]

    plan = [
        (sum(pattern.elements()), pattern, repeats)
        for pattern, repeats in plan_windows(histogram, capacity)
    ]
    padding_budget = max_padding * sum(
        n_tokens * repeats for n_tokens, _, repeats in plan
    )
    placements, window_offset = [], 0
    for n_tokens, pattern, repeats in sorted(plan, key=lambda entry: -entry[0]):
        padding_budget -= (capacity - n_tokens) * repeats
        token_offset = window_offset
        stride = capacity if padding_budget >= 0 else n_tokens
        for length, copies in pattern.items():
            first = next_position[length]
            next_position[length] += copies * repeats
            placements.append(
                dict(
                    zip(
                        _PLACEMENT_COLUMNS,
                        (
                            length,
                            first,
                            next_position[length],
                            copies,
                            token_offset,
                            stride,
                        ),
                    )
                )
            )
            token_offset += length * copies
        window_offset += stride * repeats
    return pa.Table.from_pylist(
        placements, pa.schema(dict.fromkeys(_PLACEMENT_COLUMNS, pa.int64()))
    )


def place_pieces(
    pieces: DataFrame, capacity: int, max_padding: float = math.inf
) -> DataFrame:
    """Add `sequence_id` and `offset` to the pieces from `cut_documents`. The `ids` column is optional.

    Sequences are numbered from 0 and filled from offset 0 without gaps. Pieces of equal length are ordered by a
    hash of their content and origin, so the result does not depend on partitioning and skewed lengths are spread
    across tasks. Duplicate pieces each get their own placement. Empty input produces no sequences.

    To keep padding within `max_padding` per token, a piece may overflow into the next sequence.
    """
    pieces = materialize(pieces)
    length_groups = pieces.groupBy(
        F.when(F.col("length").between(1, capacity), F.col("length"))
    )
    histogram = dict(length_groups.count().collect())
    if None in histogram:
        raise ValueError(f"every piece must have a length from 1 to {capacity}")

    position_col = unique_column_name(pieces, "_position")
    plan_col = unique_column_name(pieces, "_seat")
    id_cols = ("doc_id", "start", "ids_crc32")
    length_bits = capacity.bit_length()
    length_prefix = F.shiftleft(F.col("length").cast("long"), 63 - length_bits)
    sort_key = length_prefix + F.shiftrightunsigned(
        F.xxhash64(*id_cols), length_bits + 1
    )
    numbered, _ = with_position(pieces, position_col, sort_key, *id_cols)

    placements = pieces.sparkSession.createDataFrame(
        _plan_placements(histogram, capacity, max_padding)
    )
    placements = placements.select(F.struct("*").alias(plan_col))
    join_condition = F.expr(
        f"length = {plan_col}.length AND {position_col} >= {plan_col}.first AND {position_col} < {plan_col}.end"
    )
    piece_index = f"({position_col} - {plan_col}.first)"
    token_offset = f"({plan_col}.token + {piece_index} DIV {plan_col}.copies * {plan_col}.stride + {piece_index} % {plan_col}.copies * length)"
    output_cols = {
        "sequence_id": F.expr(f"{token_offset} DIV {capacity}"),
        "offset": F.expr(f"{token_offset} % {capacity}"),
    }
    return (
        numbered.join(F.broadcast(placements), join_condition)
        .withColumns(output_cols)
        .drop(position_col, plan_col)
    )


def _split_at_sequence_boundaries(placed: DataFrame, capacity: int) -> DataFrame:
    """Split each piece that crosses a sequence boundary in two."""
    length = F.col("length")
    offset = F.col("offset")
    skipped = F.col("skipped")
    head_length = F.least(length, capacity - offset)
    parts = placed.withColumn(
        "skipped", F.explode(F.array_distinct(F.array(F.lit(0), head_length % length)))
    )
    part_length = F.when(skipped > 0, length - skipped).otherwise(head_length)
    part_cols = {
        "start": F.col("start") + skipped,
        "length": part_length,
        "ids": F.substring(
            "ids",
            (skipped * TOKEN_ID_DTYPE.itemsize + 1).cast("int"),
            (part_length * TOKEN_ID_DTYPE.itemsize).cast("int"),
        ),
        "sequence_id": F.col("sequence_id") + (skipped > 0).cast("long"),
        "offset": (offset + skipped) % capacity,
    }
    return (
        parts.withColumns(part_cols)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("skipped")
    )


def _with_token_ids(
    pieces: DataFrame, documents: DataFrame, tokenize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Restore the `ids` column of `pieces` by re-tokenizing only their source documents."""
    doc_ids = broadcast_if_small(
        pieces.select(F.col("doc_id").alias("wanted")).distinct()
    )
    texts = documents.select("doc_id", "text").join(
        doc_ids, F.expr("doc_id <=> wanted"), "semi"
    )
    join_key = F.struct("doc_id", "start", "length", "ids_crc32")
    token_ids = materialize(
        tokenize(texts).select(join_key.alias("piece"), "ids").dropDuplicates(["piece"])
    )
    return pieces.withColumn("piece", join_key).join(token_ids, "piece").drop("piece")


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    capacity: int,
    end_id: int,
    by_word: bool = False,
    max_padding: float = MAX_PADDING,
    keep_ids: bool = True,
) -> DataFrame:
    """Tokenize and pack documents, returning placed pieces that never cross a sequence boundary.

    Only documents longer than `capacity` are split, unless the sequences before the last would then need more than
    `max_padding` of padding per token. If `keep_ids` is false, only the layout is returned, and token ids are not
    stored or shuffled with it. See `cut_documents` and `place_pieces` for the columns and edge cases.
    """
    tokenize = partial(
        cut_documents,
        tokenizer_file=tokenizer_file,
        capacity=capacity,
        end_id=end_id,
        by_word=by_word,
    )
    if keep_ids:
        return _split_at_sequence_boundaries(
            place_pieces(tokenize(documents), capacity, max_padding), capacity
        )
    placed = materialize(
        place_pieces(tokenize(documents).drop("ids"), capacity, max_padding)
    )
    crosses_boundary = F.col("offset") + F.col("length") > capacity
    if placed.filter(crosses_boundary).isEmpty():
        return placed
    parts = _split_at_sequence_boundaries(
        _with_token_ids(placed.filter(crosses_boundary), documents, tokenize), capacity
    )
    return placed.filter(~crosses_boundary).unionByName(parts.drop("ids"))


def assemble_sequences(placed: DataFrame, capacity: int, pad_id: int = 0) -> DataFrame:
    """Return one row per sequence with its `ids`, `n_tokens` before padding, and the start `offsets` of its pieces.

    A sequence is padded to `capacity` with `pad_id`, unless its length is already a power of two.
    """
    sequences = placed.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
        F.sum("length").alias("n_tokens"),
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        capacity
    )
    padding = F.lit(pad_id.to_bytes(TOKEN_ID_DTYPE.itemsize, "little"))
    padded = F.rpad(ids, (padded_length * TOKEN_ID_DTYPE.itemsize).cast("int"), padding)
    return sequences.select(
        "sequence_id",
        padded.alias("ids"),
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
    )
