"""SimHash fingerprints (Charikar, 2002), and their neighbors from permuted block tables (Manku et al., 2007).

Only built-in functions run here.
"""

from functools import partial
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeledger.llm.columns import let, unique_column_name
from gradeledger.sources.scratch import materialize

BITS = 64
MAX_TERM_LENGTH = 15
TILE_SIZE = 512
# Votes are added up in four 16-bit lanes of a long. A weight is below 512, so 64 terms cannot overflow a lane.
_LANE_BITS = 16
_LANE_ONES = 0x0001_0001_0001_0001
_TERMS_PER_BATCH = 64


def _weighted_terms(text: Column) -> Column:
    """`(hash, weight)` of each distinct word. Its hash carries its length through the sort that counts it."""

    def tagged(word: Column) -> Column:
        return F.xxhash64(word).bitwiseAND(~MAX_TERM_LENGTH) + F.least(
            F.length(word), F.lit(MAX_TERM_LENGTH)
        )

    def counted(tags: Column) -> Column:
        def term(ends: Column, end: Column, number: Column) -> Column:
            occurrences = end - F.coalesce(F.get(ends, number - 1), F.lit(0))
            weight = tags[end - 1].bitwiseAND(MAX_TERM_LENGTH) * (
                F.floor(F.log2(occurrences + 0.5)) + 1
            )
            return F.struct(
                F.xxhash64(tags[end - 1]).alias("hash"), weight.alias("weight")
            )

        run_ends = F.filter(
            F.sequence(F.lit(1), F.size(tags)),
            lambda end: ~F.get(tags, end).eqNullSafe(tags[end - 1]),
        )
        return let(
            run_ends,
            lambda ends: F.transform(ends, lambda end, number: term(ends, end, number)),
        )

    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\s\p{Punct}]+")
    return let(F.sort_array(F.transform(words, tagged)), counted)


def _accumulate_bit_weights(votes: Column, terms: Column) -> Column:
    """Add a few terms to the 64 signed totals: a term's weight where its hash has a one, and minus it elsewhere."""
    zero = F.lit(0).cast("long")

    def ayes(shift: int) -> Column:
        def add(total: Column, term: Column) -> Column:
            return (
                total
                + F.shiftright(term["hash"], shift).bitwiseAND(_LANE_ONES)
                * term["weight"]
            )

        return F.aggregate(terms, zero, add)

    def unpack(sums: Column) -> Column:
        def lane(bit: Column) -> Column:
            shifted = F.call_function(
                "shiftright", sums[bit % _LANE_BITS], bit - bit % _LANE_BITS
            )
            return shifted.bitwiseAND((1 << _LANE_BITS) - 1)

        return F.transform(
            votes, lambda total, bit: total + 2 * lane(bit) - sums[_LANE_BITS]
        )

    weight = F.aggregate(terms, zero, lambda total, term: total + term["weight"])
    return let(F.array(*map(ayes, range(_LANE_BITS)), weight), unpack)


def simhash(text: Column) -> Column:
    """The 64-bit fingerprint of a whole text, as a long. It depends on nothing but that text.

    Terms are the lower-cased words between ASCII white space and punctuation. A term weighs its length, up to
    15, times one plus the whole binary logarithm of its count. So the short, frequent words of a language cannot
    make all its long texts alike. A tied bit is 0, and so is the fingerprint of a null or wordless text.
    """

    def vote(terms: Column) -> Column:
        def add(votes: Column, first: Column) -> Column:
            return let(
                F.slice(terms, first, _TERMS_PER_BATCH),
                partial(_accumulate_bit_weights, votes),
            )

        firsts = F.sequence(F.lit(1), F.size(terms), F.lit(_TERMS_PER_BATCH))
        return F.aggregate(firsts, F.array_repeat(F.lit(0).cast("long"), BITS), add)

    votes = F.reverse(let(_weighted_terms(text), vote))
    return F.aggregate(
        votes,
        F.lit(0).cast("long"),
        lambda bits, total: F.shiftleft(bits, 1) + (total > 0).cast("int"),
    )


def hamming_distance(left: Column, right: Column) -> Column:
    """The number of bits in which two fingerprints differ."""
    return F.bit_count(left.bitwiseXOR(right))


def hamming_similarity(left: Column, right: Column) -> Column:
    """The share of equal bits: 1 for equal fingerprints, and about a half for those of unrelated texts."""
    return 1 - hamming_distance(left, right) / BITS


def build_table_masks(radius: int, blocks: int) -> list[int]:
    """For each table, the bits that its permutation moves to the front, as a signed long.

    Fingerprints within `radius` differ in at most that many of the `blocks`, so they agree on all bits of a mask.
    """
    if not 0 <= radius < blocks <= BITS:
        raise ValueError(f"need 0 <= radius < blocks <= {BITS}")
    parts = [
        sum(1 << bit for bit in range(BITS) if bit * blocks // BITS == block)
        for block in range(blocks)
    ]
    masks = map(sum, combinations(parts, blocks - radius))
    return [int.from_bytes(mask.to_bytes(BITS // 8), signed=True) for mask in masks]


def _build_neighbor_lists(
    fingerprints: DataFrame, radius: int, blocks: int, tile_size: int
) -> DataFrame:
    """`(fingerprint, neighbors)` in several rows per fingerprint, which together name each neighbor once.

    Copies are merged first. A crowded bucket is split into tiles of about `tile_size`, which meet in different
    tasks, and two fingerprints count only in the first table that brings them together.
    """
    masks = F.lit(build_table_masks(radius, blocks)).cast("array<long>")
    distinct = fingerprints.select("fingerprint").dropna().distinct()
    entries = distinct.select("fingerprint", F.posexplode(masks).alias("table", "mask"))
    entries = entries.select(
        "fingerprint", "table", F.expr("fingerprint & mask AS prefix")
    )
    bucket = ["table", "prefix"]
    shared = entries.groupBy(*bucket).count().filter("count > 1")
    shared = materialize(
        shared.select(*bucket, F.ceil(F.col("count") / tile_size).alias("tiles"))
    )
    tiled = entries.join(shared, bucket).groupBy(
        *bucket, "tiles", F.expr("pmod(xxhash64(fingerprint), tiles) AS tile")
    )
    tiles = materialize(tiled.agg(F.collect_list("fingerprint").alias("members")))

    def is_new_neighbor(other: Column) -> Column:
        differing = F.col("fingerprint").bitwiseXOR(other)
        met_before = F.exists(
            F.slice(masks, 1, F.col("table")),
            lambda mask: differing.bitwiseAND(mask) == 0,
        )
        return F.bit_count(differing).between(1, radius) & ~met_before

    visits = tiles.select(
        *bucket,
        F.expr("explode(sequence(0, tiles - 1)) AS tile"),
        F.col("members").alias("guests"),
    )
    met = tiles.join(visits, [*bucket, "tile"]).select(
        "table", "guests", F.explode("members").alias("fingerprint")
    )
    return met.select(
        "fingerprint", F.filter("guests", is_new_neighbor).alias("neighbors")
    )


def find_near_pairs(
    fingerprints: DataFrame,
    radius: int = 3,
    blocks: int = 6,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """`(fingerprint, neighbor, distance)` once for every two different values of `fingerprint` within `radius`.

    Equal fingerprints are one value, so copies are not expanded into pairs. Nulls are ignored.
    """
    lists = _build_neighbor_lists(fingerprints, radius, blocks, tile_size)
    pairs = lists.select(
        "fingerprint", F.explode("neighbors").alias("neighbor")
    ).filter("fingerprint < neighbor")
    return pairs.withColumn(
        "distance", hamming_distance(F.col("fingerprint"), F.col("neighbor"))
    )


def with_neighbors(
    fingerprints: DataFrame,
    radius: int = 3,
    blocks: int = 6,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Add `n_neighbors`, the number of other values of `fingerprint` within `radius`, and the `nearest` or null.

    Of equally near ones the least is taken. A null fingerprint has no neighbors, and repeated rows stay.
    The rows are read three times, so pass stored fingerprints.
    """
    own = F.col("fingerprint")
    ranked = F.transform(
        "neighbors",
        lambda other: F.struct(hamming_distance(own, other), other.alias("other")),
    )
    summary = F.struct(
        F.sum(F.size("neighbors")).alias("total"),
        F.min(F.array_min(ranked))["other"].alias("best"),
    )
    key = unique_column_name(fingerprints, "_fingerprint")
    found = unique_column_name(fingerprints, "_found")
    lists = _build_neighbor_lists(fingerprints, radius, blocks, tile_size)
    summaries = materialize(
        lists.groupBy(own.alias(key))
        .agg(summary.alias(found))
        .filter(f"{found}.total > 0")
    )
    neighbors = {
        "n_neighbors": F.zeroifnull(f"{found}.total"),
        "nearest": F.col(f"{found}.best"),
    }
    return (
        fingerprints.join(summaries, own == F.col(key), "left")
        .withColumns(neighbors)
        .drop(key, found)
    )
