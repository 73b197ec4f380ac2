"""Detect license notices using a positional index of their rarest words.

The first pass computes the document frequency of each template word. The words with the highest inverse document
frequency (IDF) in a template's first key phrase become its anchors and are indexed with their offsets.
The second pass looks up the anchors in each text, keeps the start positions on which all of a template's anchors
agree, and verifies the key phrases there. A key phrase always contains its anchors, so the index misses no matches.
"""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gradeledger.llm.batches import (
    PUNCTUATION_TRANSLATION,
    KeyIndex,
    run_start_mask,
    hash_words,
    map_batches,
    find_segment_indices,
    make_text_udf,
    pickle_module_by_value,
    iter_slices,
    to_struct,
)
from gradeledger.llm.columns import with_fields
from gradeledger.llm.license_templates import TEMPLATES, Template

pickle_module_by_value(__name__)

_SCAN_SCHEMA = "n_words long, licenses array<struct<template int, label string, start long, end long, score double>>"
_MATCH_ARROW_TYPE = pa.struct(
    {
        "template": pa.int32(),
        "label": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "score": pa.float64(),
    }
)


class _ParsedTemplate(NamedTuple):
    """A template as word hashes, with the start and exclusive end offset of each key phrase."""

    label: str
    words: list[int]
    phrases: list[tuple[int, int]]


def _parse_template(template: Template) -> _ParsedTemplate:
    words = hash_words(
        pa.array(re.split(r"[\[\]]", template.notice)), PUNCTUATION_TRANSLATION
    )
    bounds = words.bounds.tolist()
    phrases = list(zip(bounds[1::2], bounds[2::2]))
    if not phrases or any(start == end for start, end in phrases):
        raise ValueError(
            f"a template needs key phrases, each with words in square brackets: {template.notice}"
        )
    return _ParsedTemplate(template.label, words.hashes.tolist(), phrases)


def _compute_idf(
    documents: DataFrame, templates: Sequence[_ParsedTemplate]
) -> dict[int, float]:
    """Compute the smoothed IDF of each template word over all documents. Each task emits one count per such word."""
    vocabulary = np.array(
        sorted({word for template in templates for word in template.words}), np.uint64
    )
    index = KeyIndex(vocabulary)
    vocab_size = len(vocabulary)

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(vocab_size + 1, np.int64)
        for texts in (
            chunk for batch in batches for chunk in iter_slices(batch["text"])
        ):
            words = hash_words(texts, PUNCTUATION_TRANSLATION)
            for positions, word_idx in index.join(
                words.hashes, at_once=len(words.hashes) + 1
            ):
                pair_keys = np.sort(
                    find_segment_indices(words.bounds, positions) * vocab_size
                    + word_idx
                )
                doc_freqs += np.bincount(
                    pair_keys[run_start_mask(pair_keys)] % vocab_size,
                    minlength=vocab_size + 1,
                )
            doc_freqs[vocab_size] += len(texts)
        yield pa.record_batch({"word": np.arange(vocab_size + 1), "holders": doc_freqs})

    partial_counts = map_batches(
        documents.select("text"), count_doc_freqs, "word long, holders long"
    )
    totals = Counter(dict(partial_counts.groupBy("word").sum("holders").collect()))
    idf_values = [
        float(np.log1p((totals[vocab_size] + 1) / (totals[word_idx] + 1)))
        for word_idx in range(vocab_size)
    ]
    return dict(zip(vocabulary.tolist(), idf_values))


class _AnchorIndex:
    """Positional index of the highest-IDF words in each template's first key phrase.

    Each posting is `(template index, word offset within the phrase)`.
    """

    def __init__(
        self,
        templates: Sequence[_ParsedTemplate],
        idf: dict[int, float],
        anchors: int,
        slop: int,
    ) -> None:
        self._notices = templates
        self._rarity = idf
        self._drift = slop
        self._postings, anchor_words = [], []
        for template_idx, template in enumerate(templates):
            phrase = template.words[slice(*template.phrases[0])]
            for offset, word in sorted(
                enumerate(phrase), key=lambda entry: -idf[entry[1]]
            )[:anchors]:
                self._postings.append((template_idx, offset))
                anchor_words.append(word)
        self._anchor_counts = Counter(
            template_idx for template_idx, _ in self._postings
        )
        self._index = KeyIndex(np.array(anchor_words, np.uint64))

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return each text's word count and its license matches, ordered by position."""
        words = hash_words(texts, PUNCTUATION_TRANSLATION)
        hit_counts = Counter()
        for positions, postings in self._index.join(words.hashes):
            text_indices = find_segment_indices(words.bounds, positions)
            for text_idx, pos, posting in zip(
                text_indices.tolist(),
                (positions - words.bounds[text_indices]).tolist(),
                postings,
            ):
                template_idx, offset = self._postings[posting]
                hit_counts[text_idx, pos - offset, template_idx] += 1

        matches_by_text = [[] for _ in range(len(texts))]
        for (text_idx, start, template_idx), n_hits in sorted(hit_counts.items()):
            if start >= 0 and n_hits == self._anchor_counts[template_idx]:
                template = self._notices[template_idx]
                if verified := self._verify(
                    words.hashes[words.bounds[text_idx] : words.bounds[text_idx + 1]],
                    start,
                    template,
                ):
                    matches_by_text[text_idx].append(
                        (template_idx, template.label, start, *verified)
                    )
        return to_struct(
            n_words=np.diff(words.bounds),
            licenses=pa.array(matches_by_text, pa.list_(_MATCH_ARROW_TYPE)),
        )

    def _verify(
        self, hashes: np.ndarray, start: int, template: _ParsedTemplate
    ) -> tuple[int, float] | None:
        """Return the match's end offset and score if all key phrases occur in order from `start`, otherwise None."""
        text_pos = start
        template_pos = template.phrases[0][0]
        slop = 0
        for phrase_start, phrase_end in template.phrases:
            phrase = template.words[phrase_start:phrase_end]
            candidates = range(
                text_pos, text_pos + phrase_start - template_pos + slop + 1
            )
            match_pos = next(
                (
                    pos
                    for pos in candidates
                    if hashes[pos : pos + len(phrase)].tolist() == phrase
                ),
                None,
            )
            if match_pos is None:
                return None
            text_pos = match_pos + len(phrase)
            template_pos = phrase_end
            slop = self._drift

        context = set(
            hashes[
                max(start - template.phrases[0][0], 0) : text_pos
                + len(template.words)
                - template_pos
            ].tolist()
        )
        matched_idf = sum(
            self._rarity[word] for word in template.words if word in context
        )
        return text_pos, matched_idf / sum(
            self._rarity[word] for word in template.words
        )


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    anchors: int = 2,
    slop: int = 10,
) -> DataFrame:
    """Add `n_words` and `licenses`, an array of `(template, label, start, end, score)` matches in the full `text`.

    Words are split on non-alphanumeric ASCII characters, and ASCII case is ignored. A match spans the key phrases,
    in zero-based word offsets. The gap between two phrases may be up to `slop` words longer than in the template.
    The score is the IDF-weighted fraction of the template's words found in and around that span.
    `template` is an index into `templates`. All matches are returned, including overlapping and tied ones.

    Null and empty texts have no words or matches. Duplicate rows are preserved, and each counts towards the IDF.
    """
    parsed_templates = [_parse_template(template) for template in templates]
    index = _AnchorIndex(
        parsed_templates, _compute_idf(documents, parsed_templates), anchors, slop
    )
    return with_fields(
        documents,
        make_text_udf(index.scan, _SCAN_SCHEMA)("text"),
        "n_words",
        "licenses",
    )
