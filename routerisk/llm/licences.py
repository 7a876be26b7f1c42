"""Licence notice detection with a trained paragraph classifier.

A multinomial logistic regression over unigrams and bigrams classifies each paragraph as a licence family, an unknown
licence or ordinary text. It is trained on public licence templates, augmented with random word dropout and surrounding
corpus paragraphs, and calibrated by temperature scaling on separately generated examples. A predicted family is
confirmed if the paragraph contains most of the n-grams in one of that family's templates.
"""

import random
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routerisk.llm import licence_templates as wording
from routerisk.llm.words import (
    HashIndex,
    TokenizedTexts,
    to_list_array,
    counts_to_offsets,
    combine_hashes,
)
from routerisk.llm.workers import apply_text_udf, to_struct_array

NO_LICENCE, UNKNOWN = "none", "unknown"
CLASSES = (
    NO_LICENCE,
    UNKNOWN,
    *dict.fromkeys([*wording.LICENCE_NAMES, *wording.CLAUSES]),
)

# Split paragraphs on a blank line or a line break after a sentence. Other line breaks are treated as line wrapping.
_PARAGRAPH_BREAK = r"[.!?][ \t\r]*\n\s*|\n\s*\n"

# The corpus is unlabelled, so paragraphs with these keywords are excluded from the negative examples.
_LICENCE_KEYWORD_PATTERN = r"(?i)licen[cs]e|rights|copyright|permi|public domain|redistribut|prohibited|GPL|CC[ 0-]"
_MAX_EXAMPLE_LENGTH = 4000

_NOTICES_DDL = "array<struct<paragraph: long, family: string, probability: double, similarity: double, confirmed: boolean>>"


@dataclass(frozen=True)
class NgramVocabulary:
    """The unigrams and bigrams used as classifier features."""

    index: HashIndex

    @classmethod
    def of(cls, texts: Sequence[str]) -> Self:
        """Build a vocabulary from all unigrams and bigrams in the texts."""
        tokens = TokenizedTexts.normalised(pa.array(texts))
        return cls(HashIndex(np.union1d(tokens.hashes, tokens.ngrams(2)[0])))

    def present(self, paragraphs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the nonzero row and column indices of the binary paragraph-by-n-gram matrix, sorted by row."""
        tokens = TokenizedTexts.normalised(paragraphs)
        positions, unigrams = self.index.matches(tokens.hashes)
        rows = tokens.owners[positions]
        adjacent = np.flatnonzero((np.diff(positions) == 1) & (np.diff(rows) == 0))
        pairs, bigrams = self.index.matches(
            combine_hashes(
                tokens.hashes[positions[adjacent + shift]] for shift in (0, 1)
            )
        )
        coords = np.sort(
            np.append(rows, rows[adjacent[pairs]]) << 32 | np.append(unigrams, bigrams)
        )
        coords = coords[np.diff(coords, prepend=-1) > 0]
        return coords >> 32, coords & 0xFFFFFFFF


@dataclass(frozen=True)
class LicenceClassifier:
    """A classifier with calibrated n-gram-by-class weights (intercepts in the last row) and labelled templates.

    Each column of `templates` is one template, with uniform weights over its n-grams that sum to one.
    """

    ngrams: NgramVocabulary
    weights: np.ndarray
    templates: np.ndarray
    template_classes: np.ndarray
    min_probability: float = 0.6
    min_similarity: float = 0.75

    @classmethod
    def fit(
        cls, documents: DataFrame, max_ordinary_paragraphs: int = 2000, seed: int = 42
    ) -> Self:
        """Train on the licence templates and up to `max_ordinary_paragraphs` paragraphs, one per sampled document."""
        paragraphs = documents.select(
            F.xxhash64("text").alias("draw"), F.split("text", "\n").alias("all")
        )
        sample = (
            paragraphs.selectExpr(
                "draw", "all[int(pmod(draw, size(all)))] AS paragraph"
            )
            .filter(F.length("paragraph").between(1, _MAX_EXAMPLE_LENGTH))
            .orderBy("draw")
            .limit(max_ordinary_paragraphs)
            .filter(~F.col("paragraph").rlike(_LICENCE_KEYWORD_PATTERN))
        )
        return cls.train([row.paragraph for row in sample.collect()], seed)

    @classmethod
    def train(cls, negatives: Sequence[str], seed: int = 42) -> Self:
        """Train on the licence templates and the given negative examples, if any."""
        families, notices = zip(*wording.notices())
        vocab_texts = [
            *notices,
            *wording.UNKNOWN_NAME_TEMPLATES,
            *wording.HARD_NEGATIVES,
        ]
        ngrams = NgramVocabulary.of(
            [*vocab_texts, *map(_to_british_spelling, vocab_texts)]
        )
        rng = random.Random(seed)

        def build_dataset() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            labels, paragraphs = zip(*_generate_examples(negatives, rng))
            return *ngrams.present(pa.array(paragraphs)), np.array(
                [CLASSES.index(label) for label in labels]
            )

        weights = _fit_softmax(*build_dataset(), len(ngrams.index))
        weights /= _fit_temperature(weights, *build_dataset())
        templates = np.zeros((len(ngrams.index), len(notices)), np.float32)
        templates[ngrams.present(pa.array(notices))[::-1]] = 1
        return cls(
            ngrams,
            weights,
            templates / templates.sum(axis=0),
            np.array(list(map(CLASSES.index, families))),
        )

    def notices(self, spark: SparkSession, text: str = "text") -> Column:
        """Return an array column of the licence notices in the full text, in paragraph order.

        Each notice has a `family` (`unknown` if none reaches `min_probability`), that family's `probability`, the
        `similarity` to its closest template, and a `confirmed` flag for reaching `min_similarity`. Null and empty
        texts have no notices. The result depends only on the text.
        """
        broadcast_model = spark.sparkContext.broadcast(self)
        return apply_text_udf(
            spark, lambda texts: broadcast_model.value.scan(texts), _NOTICES_DDL, text
        )

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return the licence notices detected in each text."""
        paragraphs = pc.split_pattern_regex(texts, _PARAGRAPH_BREAK)
        offsets = counts_to_offsets(paragraphs.value_lengths().to_numpy())
        rows, columns = self.ngrams.present(paragraphs.flatten())
        probabilities = _predict_probabilities(self.weights, rows, columns, offsets[-1])

        notice_rows = np.flatnonzero(probabilities[:, CLASSES.index(NO_LICENCE)] < 0.5)
        is_confident = probabilities[notice_rows].max(axis=1) >= self.min_probability
        classes = np.where(
            is_confident,
            probabilities[notice_rows].argmax(axis=1),
            CLASSES.index(UNKNOWN),
        )
        similarity = np.zeros(len(notice_rows))
        for i, (start, end) in enumerate(
            zip(*np.searchsorted(rows, [notice_rows, notice_rows + 1]))
        ):
            containment = self.templates[columns[start:end]].sum(axis=0)
            similarity[i] = containment[self.template_classes == classes[i]].max(
                initial=0
            )

        notice_offsets = np.searchsorted(notice_rows, offsets)
        notices = to_struct_array(
            paragraph=notice_rows - np.repeat(offsets[:-1], np.diff(notice_offsets)),
            family=pa.array(CLASSES).take(classes),
            probability=probabilities[notice_rows, classes].astype(float),
            similarity=similarity.round(5),
            confirmed=similarity.round(5) >= self.min_similarity,
        )
        return to_list_array(notices, notice_offsets)


def _to_british_spelling(text: str) -> str:
    return f"{text} ".replace("icense ", "icence ").replace("icense,", "icence,")


def _generate_examples(
    negatives: Sequence[str], rng: random.Random
) -> Iterator[tuple[str, str]]:
    """Yield (label, paragraph) pairs. The placeholder "unfamiliar" represents any out-of-vocabulary word."""
    contexts = [*negatives, *wording.HARD_NEGATIVES]

    def apply_word_dropout(text: str) -> str:
        words = text.split()
        return " ".join(
            word if len(words) < 4 or rng.random() < 0.85 else "unfamiliar"
            for word in words
        )

    def augment(
        family: str, template: str, name: str = ""
    ) -> Iterator[tuple[str, str]]:
        yield family, template.format(name)
        yield family, _to_british_spelling(
            apply_word_dropout(template.replace("{}", "")) + f" {name}"
        )
        yield family, f"{rng.choice(negatives or [''])} {template.format(name)} {rng.choice(negatives or [''])}"

    unknown_names = [
        name.replace("{}", "unfamiliar") for name in wording.UNKNOWN_NAME_TEMPLATES
    ]
    for family, names in {**wording.LICENCE_NAMES, UNKNOWN: unknown_names}.items():
        yield from (
            example
            for name in names
            for template in wording.NOTICE_TEMPLATES
            for example in augment(family, template, name)
        )
    for family, clauses in wording.CLAUSES.items():
        yield from (
            example for clause in clauses * 10 for example in augment(family, clause)
        )
    notice_words = sorted(
        {
            word
            for _, notice in wording.notices()
            for word in notice.split()
            if word.isalpha()
        }
    )
    mentions = [f"{rng.choice(contexts)} {word}" for word in notice_words]
    yield from (
        (NO_LICENCE, text)
        for text in [*negatives, *wording.HARD_NEGATIVES * 10, *notice_words, *mentions]
    )


def _predict_probabilities(
    weights: np.ndarray, rows: np.ndarray, columns: np.ndarray, n_rows: int
) -> np.ndarray:
    logits = np.tile(weights[-1], (n_rows, 1))
    row_starts = np.flatnonzero(np.diff(rows, prepend=-1))
    logits[rows[row_starts]] += np.add.reduceat(
        weights.take(columns, axis=0), row_starts
    )
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _fit_softmax(
    rows: np.ndarray,
    columns: np.ndarray,
    labels: np.ndarray,
    n_ngrams: int,
    n_steps: int = 120,
    l2_penalty: float = 0.1,
) -> np.ndarray:
    """Minimise the L2-regularised log loss with RMSProp, whose adaptive steps suit both rare and common n-grams."""
    weights = np.zeros((n_ngrams + 1, len(CLASSES)), np.float32)
    squared_gradients = np.ones_like(weights)
    column_order = np.argsort(columns, kind="stable")
    active_columns, column_starts = np.unique(columns[column_order], return_index=True)
    for _ in range(n_steps):
        errors = _predict_probabilities(weights, rows, columns, len(labels))
        errors[np.arange(len(labels)), labels] -= 1
        gradient = l2_penalty * weights
        gradient[active_columns] += np.add.reduceat(
            errors[rows[column_order]], column_starts
        )
        gradient[-1] = errors.sum(axis=0)
        squared_gradients = 0.9 * squared_gradients + gradient**2
        weights -= 0.5 * gradient / np.sqrt(squared_gradients + 1)
    return weights


def _fit_temperature(
    weights: np.ndarray, rows: np.ndarray, columns: np.ndarray, labels: np.ndarray
) -> float:
    def compute_log_loss(temperature: float) -> float:
        probabilities = _predict_probabilities(
            weights / temperature, rows, columns, len(labels)
        )
        return -np.log(probabilities[np.arange(len(labels)), labels] + 1e-9).mean()

    return min(np.geomspace(0.5, 4, 16).tolist(), key=compute_log_loss)
