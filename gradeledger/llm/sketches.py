"""Shingle sets and their bottom-k sketches (Broder, 1997), as computed and compared inside a task."""

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate, pairwise
from math import comb

import numpy as np
import pyarrow as pa

from gradeledger.llm.batches import (
    WHITESPACE_TRANSLATION,
    counts_to_offsets,
    run_start_mask,
    hash_windows,
    hash_words,
    mix64,
    concat_ranges,
    pickle_module_by_value,
    to_binary,
    to_lists,
    to_struct,
)

pickle_module_by_value(__name__)

SKETCH_SCHEMA = "n_shingles long, digest binary, sketch array<long>"


@dataclass(frozen=True)
class SimilarityRule:
    """Texts are linked if their sets of `shingle_words` consecutive words have a Jaccard index of `threshold`.

    A sketch keeps the `sketch_size` least hashes of a set. Sketches only rule pairs out, and they wrongly rule
    out one that is linked with a probability below `miss_rate`.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    sketch_size: int = 64
    miss_rate: float = 1e-9

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1 or self.min_shared < 1:
            raise ValueError(
                "need a threshold in (0, 1], and a sketch that is large enough to keep the miss rate"
            )

    @cached_property
    def min_shared(self) -> int:
        """How many of the least `sketch_size` hashes of a linked pair's union lie in both sets, at the least."""
        size, chance = self.sketch_size, self.threshold
        odds = (
            comb(size, hits) * chance**hits * (1 - chance) ** (size - hits)
            for hits in range(size + 1)
        )
        return next(
            hits
            for hits, at_most in enumerate(accumulate(odds))
            if at_most > self.miss_rate
        )

    @cached_property
    def _ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator().as_integer_ratio()

    def is_met(self, common: np.ndarray, union: np.ndarray) -> np.ndarray:
        """Whether `common / union` reaches the threshold, in whole numbers so that a tie does."""
        return common * self._ratio[1] >= union * self._ratio[0]


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingle hashes in ascending order, end to end, and their bounds."""
    words = hash_words(texts, WHITESPACE_TRANSLATION)
    n_words = np.diff(words.bounds)
    counts = np.where(n_words > 0, np.maximum(n_words - width + 1, 1), 0)
    # Blanks after every text complete the one shingle of a text that has too few words.
    spaced = np.insert(words.hashes, np.repeat(words.bounds[1:], width - 1), 0)
    starts = words.bounds[:-1] + (width - 1) * np.arange(len(texts))
    shingles = mix64(hash_windows(spaced, range(width))[concat_ranges(starts, counts)])
    bounds = counts_to_offsets(counts)
    for first, end in pairwise(bounds.tolist()):
        shingles[first:end].sort()
    is_new = run_start_mask(shingles)
    is_new[bounds[:-1][counts > 0]] = True
    return shingles[is_new], counts_to_offsets(is_new)[bounds]


def sketch_texts(rule: SimilarityRule, texts: pa.Array) -> pa.Array:
    """For each text: the size of its set, a 128-bit digest of the whole set, and its sketch."""
    shingles, bounds = compute_shingle_sets(texts, rule.shingle_words)
    sizes = np.diff(bounds)
    kept = np.minimum(sizes, rule.sketch_size)
    sums = np.column_stack(
        [
            np.diff(counts_to_offsets(each.view(np.int64))[bounds])
            for each in (shingles, mix64(shingles))
        ]
    )
    return to_struct(
        n_shingles=sizes,
        digest=to_binary(sums.ravel(), 2 * np.arange(len(bounds))),
        sketch=to_lists(
            shingles[concat_ranges(bounds[:-1], kept)].view(np.int64),
            counts_to_offsets(kept),
        ),
    )


class _Tile:
    """The sets of the texts that meet in one task, with inverted lists over the sketches of the first `n_listed`."""

    def __init__(self, rule: SimilarityRule, texts: pa.Array, n_listed: int) -> None:
        shingles, self._bounds = compute_shingle_sets(texts, rule.shingle_words)
        distinct, self._ranks = np.unique(shingles, return_inverse=True)
        self._rule, self._sizes, self._blank = (
            rule,
            np.diff(self._bounds),
            len(distinct),
        )
        self._kept = np.minimum(self._sizes, rule.sketch_size)
        self._sketches = np.full((len(texts), rule.sketch_size), self._blank, np.int32)
        filled = np.arange(rule.sketch_size) < self._kept[:, None]
        self._sketches[filled] = self._ranks[
            concat_ranges(self._bounds[:-1], self._kept)
        ]
        listed = self._sketches[:n_listed].ravel()
        self._holders = np.argsort(listed, kind="stable") // rule.sketch_size
        self._lists = counts_to_offsets(np.bincount(listed, minlength=self._blank))
        self._marked = np.zeros(self._blank, dtype=bool)

    def overlapping(self, probe: int) -> np.ndarray:
        """The earlier listed texts whose sizes and sketch overlaps allow a link, the most promising first."""
        values = self._sketches[probe, : self._kept[probe]]
        entries = concat_ranges(
            self._lists[values], self._lists[values + 1] - self._lists[values]
        )
        overlaps = np.bincount(self._holders[entries])[:probe]
        others = np.flatnonzero(
            overlaps * self._rule.sketch_size >= self._rule.min_shared * len(values)
        )
        own = self._sizes[probe]
        sizes = self._sizes[others]
        others = others[
            self._rule.is_met(np.minimum(own, sizes), np.maximum(own, sizes))
        ]
        return others[np.argsort(-overlaps[others], kind="stable")]

    def estimated(self, probe: int, others: np.ndarray) -> np.ndarray:
        """Those of `others` that share enough of the sketch of their union with the probe."""
        size = self._rule.sketch_size
        merged = np.empty((len(others), 2 * size), np.int32)
        merged[:, :size], merged[:, size:] = (
            self._sketches[others],
            self._sketches[probe],
        )
        merged.sort()
        real = merged[:, 1:] != self._blank
        in_both = real & (merged[:, 1:] == merged[:, :-1])
        rank = 1 + (real & ~in_both).cumsum(axis=1, dtype=np.int32)
        shared = (in_both & (rank <= size)).sum(axis=1)
        return others[
            shared * size >= self._rule.min_shared * np.minimum(rank[:, -1], size)
        ]

    def verified(self, probe: int, others: np.ndarray) -> np.ndarray:
        """Those of `others` whose full sets are linked with the probe's."""
        own = self._ranks[self._bounds[probe] : self._bounds[probe + 1]]
        sizes = self._sizes[others]
        self._marked[own] = True
        shared = self._marked[self._ranks[concat_ranges(self._bounds[others], sizes)]]
        self._marked[own] = False
        common = np.add.reduceat(shared, counts_to_offsets(sizes)[:-1], dtype=np.int64)
        return others[self._rule.is_met(common, len(own) + sizes - common)]


def link_tile(rule: SimilarityRule, members: pa.Table) -> pa.Table:
    """Link the `(node, is_guest, text)` rows of a tile: guests with hosts, or hosts with each other if it has none.

    Returns `(node, neighbor)` for each linked text, where the neighbor is the least host that it is connected
    with. Texts that are already connected are not compared, so a crowd of near copies costs one check each.
    """
    members = members.sort_by([("is_guest", "ascending"), ("node", "ascending")])
    nodes = members["node"].to_numpy()
    n_hosts = len(nodes) - int(members["is_guest"].to_numpy().sum())
    tile = _Tile(rule, members["text"].combine_chunks(), n_hosts)
    root = np.arange(len(nodes))
    for probe in range(n_hosts if n_hosts < len(nodes) else 1, len(nodes)):
        others, at_once = tile.overlapping(probe), 8
        while len(others):
            linked = tile.verified(probe, tile.estimated(probe, others[:at_once]))
            if len(linked):
                joined = np.zeros(len(nodes), dtype=bool)
                joined[root[linked]] = joined[root[probe]] = True
                root[joined[root]] = joined.argmax()
            others = others[at_once:]
            others = others[root[others] != root[probe]]
            at_once = at_once * 8
    is_linked = np.bincount(root)[root] > 1
    return pa.table({"node": nodes[is_linked], "neighbor": nodes[root[is_linked]]})
