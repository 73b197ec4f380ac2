"""Tests for detecting license notices in synthetic text."""

from random import Random

import pytest

from gradeledger.llm.license_templates import TEMPLATES, Template
from gradeledger.llm.licenses import scan_licenses
from tests.building import values
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
    make_documents_df,
    random_text,
)


def license_matches(texts: list[str], **options) -> list[list]:
    scanned_df = scan_licenses(
        make_documents_df(list(enumerate(texts))).coalesce(1), **options
    )
    return [matches for _, matches in values(scanned_df, "doc_id", "licenses")]


def test_every_template_matches_its_own_notice_with_full_score(spark):
    matches_by_doc = license_matches(
        [
            f"{random_text(Random(1), 5)}\n{template.notice.upper()}"
            for template in TEMPLATES
        ]
    )
    for index, template in enumerate(TEMPLATES):
        assert (index, template.label, 1.0) in [
            (match.template, match.label, match.score)
            for match in matches_by_doc[index]
        ]


def test_match_requires_all_key_phrases_in_order_within_gap_limit(spark):
    small_gap, large_gap, other_version, reordered, reworded = license_matches(
        [
            "GNU General Public License as published by the Free Software Foundation, either version 3",
            "GNU General Public License" + " word" * 11 + " version 3",
            "GNU General Public License, version 2",
            "version 3 GNU General Public License",
            "GNU General Private License, version 3",
        ]
    )
    assert [(match.label, match.start, match.end) for match in small_gap] == [
        ("gpl-3", 0, 14)
    ]
    assert 0 < small_gap[0].score < 1
    assert [match.label for match in other_version] == ["gpl-2"]
    assert large_gap == reordered == reworded == []


@pytest.mark.parametrize("anchors", [1, 2, 9])
def test_index_lookup_matches_brute_force_scan(spark, anchors):
    rng = Random(anchors)
    phrases = ["a a", "a b a", "c b a b", "b"]
    documents = [rng.choices("aabbc", k=rng.randrange(12)) for _ in range(150)]
    matches_by_doc = license_matches(
        [*map("-".join, documents)],
        templates=[Template(p, f"[{p}]") for p in phrases],
        anchors=anchors,
    )
    for words, matches in zip(documents, matches_by_doc):
        expected = [
            (start, p)
            for start in range(len(words))
            for p in phrases
            if " ".join(words[start:]).startswith(p)
        ]
        assert [(match.start, match.label) for match in matches] == expected


def test_rare_word_scores_higher_than_common_word(spark):
    texts = ["rare key", "key common", *["common"] * 20]
    rare_matches, common_matches, *_ = license_matches(
        texts, templates=[Template("x", "rare [key] common")]
    )
    assert rare_matches[0].score > common_matches[0].score


def test_handles_edge_case_rows(spark):
    rows = [
        (None, None),
        (1, ""),
        (2, "CC-BY-NC"),
        (2, "CC-BY-NC"),
        (3, "é" * 10**6 + " x" * 10**5 + " cc_by_nc"),
    ]
    scanned_df = scan_licenses(
        with_conflicting_columns(make_documents_df(rows), "n_words", "licenses")
    )
    assert values(scanned_df, "doc_id", "n_words", "licenses.start") == [
        (None, 0, []),
        (1, 0, []),
        (2, 3, [0]),
        (2, 3, [0]),
        (3, 100_004, [100_001]),
    ]
    assert_conflicting_columns_preserved(scanned_df)


def test_rejects_template_without_key_phrases(spark):
    with pytest.raises(ValueError, match="key phrases"):
        scan_licenses(make_documents_df([]), [Template("x", "no brackets")])
