"""Language identification using kernel ridge regression with a string kernel (Ionescu et al., 2014).

The blended-spectrum presence kernel counts the distinct n-grams of length one to four that two texts share,
normalized by the geometric mean of their individual n-gram counts. Texts are compared only with a small set of
landmarks (Nystroem approximation), and a one-vs-rest regression is fitted for each language.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradeledger.llm.batches import (
    run_start_mask,
    make_translation_table,
    from_binary,
    make_text_udf,
    pickle_module_by_value,
    iter_slices,
    to_binary,
    to_struct,
)
from gradeledger.llm.columns import unique_column_name, with_fields
from gradeledger.sources.scratch import materialize

pickle_module_by_value(__name__)

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
_FEATURE_BITS = 18
_ROWS_PER_BATCH = 64
_FEATURES_PER_BATCH = 1 << 13
_FITTING_TASKS = 8
_LETTERS_ONLY_TRANSLATION = make_translation_table(
    bytes(code for code in range(128) if not chr(code).isalpha())
)
_LETTER_PATTERN = r"\p{L}"
_PREDICTION_SCHEMA = "lang_pred string, score double"


def extract_ngram_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each full text's sorted, distinct n-gram feature ids as one flat array, plus per-text bounds.

    N-grams are taken from the lowercased UTF-8 bytes, with non-letter ASCII characters treated as spaces.
    """
    padding, separator = (
        pa.scalar(text, texts.type) for text in (" " * MAX_NGRAM_LENGTH, "")
    )
    padded = pc.binary_join_element_wise(
        padding, pc.utf8_lower(texts.fill_null("")), padding, separator
    )
    raw, bounds = from_binary(padded, np.uint8)
    letters = (
        raw.tobytes().translate(_LETTERS_ONLY_TRANSLATION) + b" " * MAX_NGRAM_LENGTH
    )
    byte_windows = np.ndarray(len(raw), "<u4", letters, strides=(1,)).copy()
    text_prefixes = np.arange(len(texts) + 1, dtype=np.uint32) << _FEATURE_BITS

    keys = np.empty((MAX_NGRAM_LENGTH, len(raw)), np.uint32)
    for length, row in enumerate(keys, start=1):
        np.bitwise_and(byte_windows, (1 << 8 * length) - 1, out=row)
    keys *= 0x9E3779B1
    keys >>= 32 - _FEATURE_BITS
    keys |= np.repeat(text_prefixes[:-1], np.diff(bounds))
    keys = keys.ravel()
    keys.sort()
    keys = keys[run_start_mask(keys)]
    return keys & ((1 << _FEATURE_BITS) - 1), np.searchsorted(keys, text_prefixes)


def _multiply_presence_vectors(
    features: np.ndarray, bounds: np.ndarray, vocabulary: np.ndarray, matrix: np.ndarray
) -> np.ndarray:
    """Multiply the texts' L2-normalized presence vectors by a matrix with one row per `vocabulary` feature."""
    sizes = np.diff(bounds)
    product = np.zeros((len(sizes), matrix.shape[1]))
    for row_start in range(0, len(sizes), _ROWS_PER_BATCH):
        counts = sizes[row_start : row_start + _ROWS_PER_BATCH]
        batch_features = features[
            bounds[row_start] : bounds[row_start + len(counts)]
        ].astype(np.intp)
        in_batch = np.zeros(1 << _FEATURE_BITS, dtype=bool)
        in_batch[batch_features] = True
        active_idx = np.flatnonzero(in_batch[vocabulary])
        # Out-of-vocabulary features map to an extra trailing column, which is excluded from the product.
        feature_to_column = np.full(1 << _FEATURE_BITS, len(active_idx), np.int32)
        feature_to_column[vocabulary[active_idx]] = np.arange(len(active_idx))
        presence = np.zeros((len(counts), len(active_idx) + 1), np.float32)
        presence[
            np.repeat(np.arange(len(counts)), counts), feature_to_column[batch_features]
        ] = 1
        for col_start in range(0, len(active_idx), _FEATURES_PER_BATCH):
            rows = matrix[
                active_idx[col_start : col_start + _FEATURES_PER_BATCH]
            ].astype(np.float32)
            product[row_start : row_start + len(counts)] += (
                presence[:, col_start : col_start + len(rows)] @ rows
            )
    return product / np.sqrt(sizes)[:, None]


@dataclass(frozen=True)
class Landmarks:
    """The landmarks' feature vocabulary (`known`) and feature-by-landmark presence matrix."""

    known: np.ndarray
    presence: np.ndarray
    scales: np.ndarray

    @classmethod
    def of(cls, features: np.ndarray, bounds: np.ndarray) -> "Landmarks":
        """Build landmarks from the output of `extract_ngram_features`."""
        vocabulary, row_idx = np.unique(features, return_inverse=True)
        sizes = np.diff(bounds)
        presence = np.zeros((len(vocabulary), len(sizes)), np.uint8)
        presence[row_idx, np.repeat(np.arange(len(sizes)), sizes)] = 1
        return cls(vocabulary, presence, 1 / np.sqrt(sizes))

    def kernel(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Compute the kernel matrix between the texts and the landmarks."""
        return (
            _multiply_presence_vectors(features, bounds, self.known, self.presence)
            * self.scales
        )

    def fold(self, coefficients: np.ndarray) -> np.ndarray:
        """Convert per-landmark (dual) `coefficients` to equivalent per-feature (primal) weights.

        Weights are rounded to multiples of 2**-14 so that their sums are exact and scores do not depend on batching.
        """
        scaled = coefficients * self.scales[:, None]
        starts = range(0, len(self.known), _FEATURES_PER_BATCH)
        weights = np.vstack(
            [
                self.presence[start : start + _FEATURES_PER_BATCH] @ scaled
                for start in starts
            ]
        )
        return (np.round(weights * 2**14) / 2**14).astype(np.float32)


@dataclass(frozen=True)
class LanguageModel:
    """One-vs-rest language classifier, stored as weights over the landmark vocabulary (fewer than 2**18 features)."""

    languages: tuple[str, ...]
    known: np.ndarray
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return each text's top language and a score: its output divided by the sum of all positive outputs."""
        best_idx = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            has_letter = (
                pc.match_substring_regex(texts, _LETTER_PATTERN)
                .fill_null(False)
                .to_numpy(zero_copy_only=False)
            )
            outputs = _multiply_presence_vectors(
                *extract_ngram_features(texts), self.known, self.weights
            )[has_letter]
            clipped = np.maximum(outputs, 1e-9)
            best_idx[has_letter], scores[has_letter] = outputs.argmax(
                axis=1
            ), clipped.max(axis=1) / clipped.sum(axis=1)
        return to_struct(
            lang_pred=pa.array([*self.languages, UNDETERMINED]).take(best_idx),
            score=scores,
        )


def _sample_by_language(
    labelled: DataFrame, counts: dict[str, int], per_language: int
) -> DataFrame:
    """Sample up to `per_language` distinct texts per language by hash, returning `(lang, text, rank)`."""
    fractions = F.map_from_arrays(
        F.lit(list(counts)),
        F.lit([1.5 * per_language / count for count in counts.values()]),
    )
    hashed = labelled.withColumn(
        "draw", F.shiftrightunsigned(F.xxhash64("text"), 11) / float(1 << 53)
    )
    # Downsample first so the window ranks only about 1.5x the sample size, however common a language is.
    downsampled = hashed.filter(F.col("draw") < fractions[F.col("lang")]).filter(
        F.col("text").rlike(_LETTER_PATTERN)
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    ranked = downsampled.dropDuplicates(["lang", "draw"]).select(
        "lang", "text", rank.alias("rank")
    )
    return materialize(ranked.filter(F.col("rank") <= per_language))


def _compute_normal_equations(
    sample: DataFrame, landmarks: Landmarks, languages: tuple[str, ...]
) -> np.ndarray:
    """Compute K'[K | Y] for kernel matrix K and one-hot labels Y, summed over a fixed number of partitions."""
    n_landmarks = len(landmarks.scales)

    def accumulate_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((n_landmarks, n_landmarks + len(languages)))
        for batch in batches:
            kernel = np.vstack(
                [
                    landmarks.kernel(*extract_ngram_features(texts))
                    for texts in iter_slices(batch["text"])
                ]
            )
            labels = np.eye(len(languages))[
                pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
            ]
            moments += kernel.T @ np.hstack([kernel, labels])
        yield pa.record_batch({"moments": [moments.tobytes()]})

    partial_sums = (
        sample.repartition(_FITTING_TASKS)
        .mapInArrow(accumulate_moments, "moments binary")
        .collect()
    )
    return sum(
        np.frombuffer(row.moments).reshape(n_landmarks, -1) for row in partial_sums
    )


def fit_language_model(
    labelled: DataFrame,
    sample_per_language: int = 2000,
    n_landmarks: int = 512,
    ridge: float = 0.01,
) -> LanguageModel:
    """Fit a model on `text` and `lang`, using at most `sample_per_language` distinct texts per language.

    Landmarks are split evenly across languages, so the number of languages must not exceed `n_landmarks`. Rows with
    a null label or no letters are ignored. If no rows remain, the returned model is untrained and has no languages.
    """
    labelled = labelled.select(F.col("lang").cast("string"), "text").filter(
        "lang IS NOT NULL"
    )
    counts = dict(
        labelled.groupBy("lang").count().orderBy("lang").take(n_landmarks + 1)
    )
    if len(counts) > n_landmarks:
        raise ValueError(
            f"{n_landmarks} landmarks are too few to give every language one"
        )
    untrained = LanguageModel((), np.empty(0, np.uint32), np.empty((0, 0)))
    if not counts:
        return untrained
    sample = _sample_by_language(labelled, counts, sample_per_language)
    features = make_text_udf(
        lambda texts: to_binary(*extract_ngram_features(texts)), "binary"
    )("text").alias("spectrum")
    landmark_table = (
        sample.filter(F.col("rank") <= n_landmarks // len(counts))
        .select("lang", "rank", features)
        .toArrow()
    )
    if not landmark_table.num_rows:
        return untrained

    landmark_table = landmark_table.sort_by(
        [("lang", "ascending"), ("rank", "ascending")]
    )
    languages = tuple(landmark_table["lang"].unique().to_pylist())
    landmark_features = from_binary(
        landmark_table["spectrum"].combine_chunks(), np.uint32
    )
    landmarks = Landmarks.of(*landmark_features)
    # Whitening by the landmark kernel matrix reduces kernel ridge regression to ordinary ridge regression.
    eigenvalues, eigenvectors = np.linalg.eigh(landmarks.kernel(*landmark_features))
    whitening = eigenvectors[:, eigenvalues > 1e-6] / np.sqrt(
        eigenvalues[eigenvalues > 1e-6]
    )
    gram, targets = np.hsplit(
        _compute_normal_equations(sample, landmarks, languages),
        [landmark_table.num_rows],
    )
    regularized_gram = whitening.T @ gram @ whitening + ridge * np.eye(
        whitening.shape[1]
    )
    coefficients = whitening @ np.linalg.solve(regularized_gram, whitening.T @ targets)
    return LanguageModel(languages, landmarks.known, landmarks.fold(coefficients))


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and a `score` from 0 to 1, based only on each row's full `text`. Requires no shuffle.

    Null texts and texts without letters get `und` with score 0, as do all texts if the model is untrained.
    Ties resolve to the first language in alphabetical order. Duplicate rows are preserved.
    """
    return with_fields(
        documents,
        make_text_udf(model.predict, _PREDICTION_SCHEMA)("text"),
        "lang_pred",
        "score",
    )


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows whose language is identified with a score of at least `min_score`, leaving the columns unchanged.

    An untrained model cannot score texts, so in that case only texts without letters are dropped.
    """
    if not model.languages:
        return documents.filter(F.col("text").rlike(_LETTER_PATTERN))
    pred_col = unique_column_name(documents, "_guess")
    scored = documents.withColumn(
        pred_col, make_text_udf(model.predict, _PREDICTION_SCHEMA)("text")
    )
    return scored.filter(
        f"{pred_col}.lang_pred <> '{UNDETERMINED}' AND {pred_col}.score >= {min_score}"
    ).drop(pred_col)
