"""Tests for Bloom filter cascades, and for URL rule matching against brute-force search. All hosts are synthetic."""

from random import Random

import pytest
from pyspark.sql import functions as F

from gradeledger.llm.bloom_cascade import build_cascade
from gradeledger.llm.url_filter import (
    RULES_PER_CASCADE,
    apply_url_rules,
    build_unwanted_host_rules,
)
from tests.building import make_df, values
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
    get_executed_plan,
)

RULES_SCHEMA = "action string, host string, path string"


def make_urls_df(*urls: str | None):
    return make_df("page_id bigint, url string", list(enumerate(urls)))


def test_cascade_is_compact_and_exact_over_its_universe(spark):
    universe_df = spark.range(40_000).selectExpr("id", "string(id % 20000) AS key")
    cascade = build_cascade(universe_df.filter("id % 20 = 0"), universe_df)
    assert len(cascade.levels) >= 3
    assert sum(level.words.nbytes for level in cascade.levels) < 3 * 1_000
    assert values(universe_df.filter(cascade.holds(F.array("key"))[0]), "id") == list(
        range(0, 40_000, 20)
    )


@pytest.mark.parametrize("rules_per_cascade", [RULES_PER_CASCADE, 20])
def test_longest_matching_rule_takes_precedence(spark, rules_per_cascade):
    rng = Random(1)

    def generate_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 3)))
        return host, "".join(
            f"/{segment}" for segment in rng.choices(["x", "xy"], k=rng.randrange(3))
        )

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path()) for _ in range(40)
    ]
    url_parts = [generate_host_and_path() for _ in range(400)]
    expected = []
    for page_id, (host, path) in enumerate(url_parts):
        matching_rules = [
            (len(suffix + prefix), len(suffix), action, suffix + prefix)
            for action, suffix, prefix in rules
            if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
        ]
        expected.append(
            (page_id, *max(matching_rules, default=(0, 0, "unlisted", None))[2:])
        )
    pages_df = make_urls_df(*(f"http://{host}{path}" for host, path in url_parts))
    verdicts_df = apply_url_rules(
        pages_df, make_df(RULES_SCHEMA, rules), "unlisted", rules_per_cascade
    )
    assert values(verdicts_df, "page_id", "verdict", "rule") == expected
    assert "Join" not in get_executed_plan(
        verdicts_df
    ) and "Exchange" not in get_executed_plan(verdicts_df)


def test_handles_edge_case_urls_and_rules(spark):
    long_path = "/" + "p" * 100_000
    cases = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "site.test/a": ("", "", None, "allow"),
        "HTTP://É.SITE.test/A?x=://b/c": ("É.site.test", "/A", "site.test/A", "block"),
        "http://site.test#/A": ("site.test", "", "test", "allow"),
        "http://mysite.test/A": ("mysite.test", "/A", "test", "allow"),
        "http://site.test:80/A": ("site.test:80", "/A", None, "allow"),
        "file:///A": ("", "/A", None, "allow"),
        f"x://test{long_path}": ("test", long_path, "test", "allow"),
    }
    rules = [
        ("allow", "Site.Test", "/A"),
        ("block", "site.test", "/A"),
        ("allow", "test", None),
        ("allow", "test", ""),
    ]
    rules += [
        ("block", None, "/"),
        ("block", "", "/A"),
        (None, "mysite.test", "/"),
        ("block", "site.tes", "t"),
    ]
    verdicts_df = apply_url_rules(
        with_conflicting_columns(make_urls_df(*cases, None), "host", "rule", "verdict"),
        make_df(RULES_SCHEMA, rules),
    )
    actual = values(verdicts_df, "page_id", "host", "path", "rule", "verdict")
    assert [row[1:] for row in actual] == [*cases.values(), cases[None]]
    assert_conflicting_columns_preserved(verdicts_df)


def test_uses_default_verdict_when_rules_are_empty(spark):
    assert values(
        apply_url_rules(make_urls_df("http://a/"), make_df(RULES_SCHEMA, []), "block"),
        "rule",
        "verdict",
    ) == [(None, "block")]


def test_unwanted_host_keywords_match_whole_words_only(spark):
    pages_df = make_urls_df(
        "http://Free-Bets.test/",
        "http://free-bets.test/2",
        "http://alphabets.test/casino",
        None,
    )
    assert values(build_unwanted_host_rules(pages_df), "host") == ["free-bets.test"]
