"""Document quality scoring using text statistics and an interpretable additive model."""

import string
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from routerisk.llm.additive import AdditiveModel, AdditiveSettings
from routerisk.llm.learning import collect_labelled_features, sample_training_documents
from routerisk.llm.words import (
    PRESERVE_CASE,
    TokenizedTexts,
    sum_segments,
    sort_segments,
)
from routerisk.llm.workers import apply_text_udf

_PUNCTUATION = b".,;:?'\"()-"
_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "punctuation": _PUNCTUATION,
    "symbols": string.punctuation.encode().translate(None, _PUNCTUATION),
    "non_ascii": bytes(range(0xC0, 0x100)),
}

# Tokenizing with this translation table yields one token per line.
_LINES_TO_WORDS_TABLE = bytes.maketrans(b" \r\n", b"_  ")


def compute_text_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute language-independent metrics over each full text, keyed by name. All are 0 for empty text."""
    words = TokenizedTexts.of(texts, PRESERVE_CASE)
    lines = TokenizedTexts.of(texts, _LINES_TO_WORDS_TABLE)
    word_lengths = words.ends - words.starts

    def segment_mean(
        values: np.ndarray, bounds: np.ndarray = words.bounds
    ) -> np.ndarray:
        return sum_segments(values, bounds, np.int64) / np.maximum(np.diff(bounds), 1)

    def duplicate_ratio(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return segment_mean(~sort_segments(hashes, bounds), bounds)

    repeats_previous = (words.hashes == np.roll(words.hashes, 1)) & (
        np.diff(words.owners, prepend=-1) == 0
    )
    return {
        "log_words": np.log1p(words.counts),
        "word_length": segment_mean(word_lengths),
        "one_byte_words": segment_mean(word_lengths == 1),
        "short_words": segment_mean((word_lengths > 1) & (word_lengths <= 3)),
        "long_words": segment_mean(word_lengths > 20),
        "echoed_words": segment_mean(repeats_previous),
        "repeated_words": duplicate_ratio(words.hashes.copy(), words.bounds),
        "repeated_trigrams": duplicate_ratio(*words.ngrams(3)),
        "repeated_lines": duplicate_ratio(lines.hashes.copy(), lines.bounds),
        "log_line_length": np.log1p(
            segment_mean(lines.ends - lines.starts, lines.bounds)
        ),
        "finished_lines": segment_mean(
            np.isin(lines.data[lines.ends - 1], list(b'.?!"')), lines.bounds
        ),
        **_character_shares(words, sum_segments(word_lengths, words.bounds)),
    }


@dataclass(frozen=True)
class QualityModel:
    """An additive model over the features from `compute_text_metrics`."""

    model: AdditiveModel

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_training_rows: int = 20_000,
        settings: AdditiveSettings = AdditiveSettings(),
    ) -> Self:
        """Train on at most `max_training_rows` documents that have a `quality` label.

        Null labels are ignored. With no labelled documents, every score is 0.5.
        """
        sample = sample_training_documents(
            documents, labels, "quality", max_training_rows
        )
        return cls(
            AdditiveModel.fit(
                *collect_labelled_features(sample, _build_feature_matrix), settings
            )
        )

    def score(self, spark: SparkSession, text: str = "text") -> Column:
        """Return the probability that the full text is of good quality.

        The score depends only on the text column, so duplicate rows get the same score. Null is treated as empty.
        """
        return apply_text_udf(
            spark,
            lambda texts: pa.array(
                self.model.probability(_build_feature_matrix(texts))
            ),
            "double",
            text,
        )

    def influence(self) -> dict[tuple[str, ...], float]:
        """Return feature importances as the log-odds range of each feature or feature pair, in descending order."""
        names = list(compute_text_metrics(pa.array([""])))
        importances = {
            tuple(names[i] for i in term.features): float(np.ptp(term.table))
            for term in self.model.terms
        }
        return dict(sorted(importances.items(), key=lambda entry: -entry[1]))


def _build_feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(compute_text_metrics(texts).values()))


def _character_shares(
    words: TokenizedTexts, n_bytes: np.ndarray
) -> dict[str, np.ndarray]:
    candidate_idx = np.flatnonzero(
        ((words.data < ord("a")) | (words.data > ord("z"))) & (words.data != ord(" "))
    )
    byte_values = words.data[candidate_idx]
    bounds = np.searchsorted(candidate_idx, words.byte_bounds)
    return {
        name: sum_segments(
            np.isin(np.arange(256), list(members)).take(byte_values), bounds, np.int64
        )
        / np.maximum(n_bytes, 1)
        for name, members in _BYTE_CLASSES.items()
    }
