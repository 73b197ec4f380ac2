"""Allow or block URLs by host and path, using Bloom filter cascades instead of a join with the rules.

Each URL yields a few candidate rule keys: suffixes of its host combined with prefixes of its path.
These keys form the cascade's universe, so lookups are exact for this corpus.
"""

import math
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeledger.llm.bloom_cascade import build_cascade
from gradeledger.llm.columns import unique_column_name
from gradeledger.session import run_concurrently
from gradeledger.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
RULES_PER_CASCADE = 10_000_000
# Hostname keywords that indicate gambling, pharmacy spam, adult content, link farms and advertising.
UNWANTED_HOST_WORDS = (
    "casino",
    "poker",
    "bets",
    "betting",
    "pills",
    "viagra",
    "porn",
    "xxx",
    "spam",
    "ads",
)
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def _ascii_lower(host: Column) -> Column:
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add `host` (ASCII-lowercased) and `path`, parsed after the first `://` in `url`. Both are empty without one."""
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return pages.withColumns({"host": _ascii_lower(host), "path": path})


def build_unwanted_host_rules(
    pages: DataFrame, keywords: Sequence[str] = UNWANTED_HOST_WORDS
) -> DataFrame:
    """Build a block rule for each host in the corpus that contains one of `keywords` as a whole word."""
    hosts = with_host_and_path(pages.select("url")).select("host")
    blocked = hosts.filter(
        F.arrays_overlap(
            F.split("host", "[^a-z]+"), F.lit(list(keywords)).cast("array<string>")
        )
    )
    return blocked.distinct().select(
        F.lit(BLOCK).alias("action"), "host", F.lit("").alias("path")
    )


def _build_keyed_rules(rules: DataFrame) -> DataFrame:
    """Return one row per valid rule `key`, with its `shape` (host label count, path length) and `blocks` flag."""
    normalized = rules.select(
        "action",
        _ascii_lower(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
    )
    valid = normalized.filter(F.col("action").isin(ALLOW, BLOCK)).filter(
        "host RLIKE '^[^/]+$' AND left(path, 1) IN ('', '/')"
    )
    key = F.concat("host", "path")
    shape = F.array(F.size(F.split("host", "[.]")), F.length("path"))
    return valid.groupBy(key.alias("key"), shape.alias("shape")).agg(
        F.expr(f"any(action = '{BLOCK}') AS blocks")
    )


def _longest_matching_rule(pages: DataFrame, rules: DataFrame) -> Column:
    """Return `(size, host_size, key, blocks)` for each row's longest matching rule, or null if none matches."""
    # Hosts have at most 127 labels and paths a few thousand characters, so even large rule sets have few shapes.
    shapes = sorted(row.shape for row in rules.select("shape").distinct().collect())
    keys_sql = ", ".join(
        f"concat(substring_index(host, '.', -{labels}), left(path, {size}))"
        for labels, size in shapes
    )
    keys = F.array_distinct(F.expr(f"CAST(array({keys_sql}) AS array<string>)"))

    def build_match(key: Column, has_rule: Column) -> Column:
        sizes = F.length(key).alias("size"), F.length(
            F.substring_index(key, "/", 1)
        ).alias("host_size")
        return F.when(has_rule, F.struct(*sizes, key.alias("key")))

    rule_cascade, block_cascade = run_concurrently(
        pages.sparkSession,
        lambda: build_cascade(rules, pages.select(F.explode(keys).alias("key"))),
        lambda: build_cascade(rules.filter("blocks"), rules),
    )
    matches = F.zip_with(keys, rule_cascade.holds(keys), build_match)
    return F.array_max(
        F.zip_with(
            matches,
            block_cascade.holds(keys),
            lambda rule, blocks: rule.withField("blocks", blocks),
        )
    )


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: Column | str = ALLOW,
    rules_per_cascade: int = RULES_PER_CASCADE,
) -> DataFrame:
    """Match each `url` against `rules (action, host, path)`, adding `host`, `path`, `rule` and `verdict`.

    A rule matches its host and all subdomains if its path is a prefix of the URL's path. The longest match wins,
    with ties going to the longer host. Block overrides allow for the same host and path. `rule` is the winning
    rule's host and path concatenated. If nothing matches, as with a null or malformed URL, `rule` is null and
    `verdict` is `default`. A null rule path is treated as empty, and rules with no host or an unknown action are
    ignored. Duplicate rows are preserved.

    Pages are never shuffled. Rule sets larger than `rules_per_cascade` are applied in multiple passes to limit
    the size of the cascades sent to executors.
    """
    rules = materialize(_build_keyed_rules(rules))
    n_passes = max(math.ceil(rules.count() / rules_per_cascade), 1)
    result = with_host_and_path(pages)
    match_col = unique_column_name(pages, "_best")
    for pass_index in range(n_passes):
        longest_match = _longest_matching_rule(
            result, rules.filter(F.pmod(F.xxhash64("key"), n_passes) == pass_index)
        )
        result = result.withColumn(
            match_col,
            F.greatest(match_col, longest_match) if pass_index else longest_match,
        )
        if pass_index + 1 < n_passes:
            result = materialize(result)
    is_blocked = F.col(f"{match_col}.blocks")
    verdict = F.when(is_blocked, BLOCK).when(~is_blocked, ALLOW).otherwise(default)
    return result.withColumns(
        {"rule": F.col(f"{match_col}.key"), "verdict": verdict}
    ).drop(match_col)
