"""Toxicity classification using compression distance.

One zstandard dictionary is trained on excerpts typical of toxic texts, and another on the most similar non-toxic
words (hard negatives). Each word in a document is compressed as a separate window with both. Windows that compress
better with the toxic dictionary are counted over a grid of thresholds, and logistic calibration converts the counts
to a probability.

Abuse is usually a few words in otherwise non-toxic prose. Training uses excerpts because dictionaries of full texts
would differ mostly by chance. Windows are short because random matches in long ones outweigh the few bytes saved on
a toxic word.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import product
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routerisk.functions.expressions import aliased_exprs
from routerisk.llm.learning import (
    Calibration,
    collect_labelled_features,
    sample_training_documents,
)
from routerisk.llm.word_cache import WordCache
from routerisk.llm.words import TokenizedTexts, to_list_array
from routerisk.llm.workers import apply_text_udf, get_or_build_cached
from routerisk.operators.staging import stage
from routerisk.sources.folders import Folder

# Pairs of (maximum excess bytes over a known toxic word, minimum bytes saved over the non-toxic dictionary).
_THRESHOLDS = tuple(product((0, 1, 3, 6, np.inf), (1, 2, 3, 5)))

# Excerpts are whole words and prefixes. Prefixes generalise to inflections that are missing from the labelled data.
_PREFIX_LENGTHS = (4, 5, 7)
_OPENING, _CLOSING = "<<<", ">>"

# Limits on the data collected to the driver during training.
_MAX_WORD_LENGTH = 64
_MAX_CANDIDATE_WORDS = 50_000
_CANDIDATES_PER_DOCUMENT = 100
_MAX_EXCERPTS = 4000
_MAX_NON_TOXIC_WORDS = 100_000
_HARD_NEGATIVES_PER_EXCERPT = 4
_DICTIONARY_BYTES = 110_000

# The number of words that each toxic label is attributed to, and the minimum mean attribution to keep an excerpt.
_ATTRIBUTIONS_PER_DOCUMENT = 4
_MIN_ATTRIBUTION = 0.22


@dataclass(frozen=True)
class CompressionDictionaries:
    """Toxic and non-toxic dictionaries, with the median compressed length of a known toxic excerpt."""

    toxic: bytes
    ordinary: bytes
    known_length: int

    @classmethod
    def train(
        cls, toxic_excerpts: Sequence[str], non_toxic_words: pd.DataFrame
    ) -> Self:
        """Train on toxic excerpts and on the `non_toxic_words` (`word`, `n_ordinary`) that they compress best."""
        words = [_add_boundary_markers(word) for word in non_toxic_words["word"]]
        toxic_excerpts = sorted(set(toxic_excerpts).difference(words))
        toxic_dictionary = _train_dictionary(toxic_excerpts)
        bytes_saved = _compressed_lengths(
            _train_dictionary([]), words
        ) - _compressed_lengths(toxic_dictionary, words)
        confusion_scores = bytes_saved * np.sqrt(
            non_toxic_words["n_ordinary"].to_numpy()
        )
        hard_negatives = np.argsort(-confusion_scores, kind="stable")[
            : _HARD_NEGATIVES_PER_EXCERPT * len(toxic_excerpts)
        ]
        known_length = np.median(
            _compressed_lengths(toxic_dictionary, toxic_excerpts or [""])
        )
        return cls(
            toxic_dictionary,
            _train_dictionary([words[i] for i in hard_negatives]),
            int(known_length),
        )

    def compare(self, words: list[str]) -> list[tuple[int, ...]]:
        """Return (excess bytes, bytes saved) per word, or () if the toxic dictionary does not compress it better."""
        windows = [_add_boundary_markers(word) for word in words]
        toxic_sizes = _compressed_lengths(self.toxic, windows)
        non_toxic_sizes = _compressed_lengths(self.ordinary, windows)
        pairs = zip(
            (toxic_sizes - self.known_length).tolist(),
            (non_toxic_sizes - toxic_sizes).tolist(),
        )
        return [
            (excess_bytes, bytes_saved) if bytes_saved > 0 else ()
            for excess_bytes, bytes_saved in pairs
        ]

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Build features per text: the count and rate of distinct windows passing each threshold, and word count."""
        words = TokenizedTexts.normalised(texts)
        values, n_values = get_or_build_cached(_build_comparison_cache, self).lookup(
            words
        )
        candidate_idx = np.flatnonzero(n_values)
        distinct = words.distinct(candidate_idx)
        excess, saved = values.reshape(-1, 2)[distinct].T
        text_idx = words.owners[candidate_idx[distinct]]
        matches = (
            text_idx[(excess <= max_excess) & (saved >= min_saved)]
            for max_excess, min_saved in _THRESHOLDS
        )
        counts = np.column_stack(
            [np.bincount(matched_idx, minlength=len(texts)) for matched_idx in matches]
        )
        per_hundred_words = 100 * counts / (words.counts[:, None] + 20)
        return np.column_stack(
            [np.log1p(counts), np.sqrt(per_hundred_words), np.log1p(words.counts)]
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier combining trained compression dictionaries with logistic calibration."""

    dictionaries: CompressionDictionaries
    calibration: Calibration

    @classmethod
    def fit(
        cls, documents: DataFrame, labels: DataFrame, max_training_rows: int = 12_000
    ) -> Self:
        """Train on at most `max_training_rows` documents that have a `toxic` label.

        Null labels are ignored. With no toxic examples, every score is near 0.
        """
        spark = documents.sparkSession
        with Folder.temporary(spark) as folder:
            sample = stage(
                sample_training_documents(
                    documents, labels, "toxic", max_training_rows
                ),
                folder,
            )
            word = F.explode(
                apply_text_udf(spark, _distinct_words, "array<string>")
            ).alias("word")
            count_exprs = aliased_exprs(
                n_toxic="count_if(label)", n_ordinary="count_if(NOT label)"
            )
            vocabulary = stage(
                sample.select("label", word).groupBy("word").agg(*count_exprs), folder
            )
            non_toxic_words = vocabulary.where("n_ordinary >= n_toxic").orderBy(
                F.desc("n_ordinary"), "word"
            )
            dictionaries = CompressionDictionaries.train(
                _select_toxic_excerpts(
                    sample.where("label").select("doc_id", word), vocabulary
                ),
                non_toxic_words.limit(_MAX_NON_TOXIC_WORDS).toArrow().to_pandas(),
            )
            features, is_toxic = collect_labelled_features(
                sample, dictionaries.evidence
            )
        # Add empty texts as negative examples, since they are never toxic regardless of the sample.
        negatives = dictionaries.evidence(pa.array([""] * 10))
        return cls(
            dictionaries,
            Calibration.fit(
                np.vstack([features, negatives]),
                np.pad(is_toxic, (0, len(negatives))),
                0.5,
            ),
        )

    def score(self, spark: SparkSession, text: str = "text") -> Column:
        """Return the probability that the full text is toxic.

        The score depends only on the text column, so duplicate rows get the same score. Null is treated as empty
        and scores near 0.
        """

        def predict_proba(texts: pa.Array) -> pa.Array:
            return pa.array(
                self.calibration.probability(self.dictionaries.evidence(texts))
            )

        return apply_text_udf(spark, predict_proba, "double", text)


def _select_toxic_excerpts(toxic_words: DataFrame, vocabulary: DataFrame) -> list[str]:
    """Select the excerpts that best explain the toxic labels, along with the whole words they occur in.

    Each toxic label is iteratively attributed to the document's candidate words, weighted by their excerpts'
    attribution across documents. This filters out harmless words that are only candidates because a toxic text has
    many duplicates.
    """
    prefixes = (
        f"IF(length(word) > {n}, '{_OPENING}' || left(word, {n}), NULL)"
        for n in _PREFIX_LENGTHS
    )
    excerpt_expr = f"explode(array_compact(array('{_OPENING}' || word || '{_CLOSING}', {', '.join(prefixes)}))) AS excerpt"
    candidates = (
        vocabulary.selectExpr(excerpt_expr, "n_toxic", "n_ordinary")
        .groupBy("excerpt")
        .agg(*aliased_exprs(n_toxic="sum(n_toxic)", n_ordinary="sum(n_ordinary)"))
        .where("n_toxic >= greatest(2, n_ordinary)")
        .selectExpr(
            "excerpt",
            "n_toxic + n_ordinary + 3 AS smoothed_count",
            "n_toxic / smoothed_count AS share",
        )
        .orderBy(F.desc("share"), "excerpt")
        .limit(_MAX_CANDIDATE_WORDS)
    )
    matches = (
        toxic_words.selectExpr("doc_id", "word", excerpt_expr)
        .join(F.broadcast(candidates), "excerpt")
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY doc_id ORDER BY share DESC, excerpt, word) AS place",
        )
        .where(f"place <= {_CANDIDATES_PER_DOCUMENT}")
        .toArrow()
        .to_pandas()
        .sort_values(["doc_id", "place"])
    )
    attribution = matches["share"] ** 3
    is_first = ~matches.duplicated(["doc_id", "word"])
    for _ in range(3):
        word_weight = (
            attribution.groupby([matches["doc_id"], matches["word"]]).transform("max")
            ** 2
        )
        document_weight = (
            (word_weight * is_first).groupby(matches["doc_id"]).transform("sum")
        )
        word_attribution = (
            _ATTRIBUTIONS_PER_DOCUMENT * word_weight / document_weight
        ).clip(upper=1)
        attribution = (
            word_attribution.groupby(matches["excerpt"]).transform("sum")
            / matches["smoothed_count"]
        )
    selected = matches.assign(blame=attribution)[
        attribution >= _MIN_ATTRIBUTION
    ].sort_values("blame", ascending=False, kind="stable")
    return list(
        dict.fromkeys(
            [*selected["excerpt"], *map(_add_boundary_markers, selected["word"])]
        )
    )[:_MAX_EXCERPTS]


def _distinct_words(texts: pa.Array) -> pa.Array:
    words = TokenizedTexts.normalised(texts)
    short_word_idx = np.flatnonzero(words.ends - words.starts <= _MAX_WORD_LENGTH)
    distinct_idx = short_word_idx[words.distinct(short_word_idx)]
    return to_list_array(
        pa.array(words.strings(distinct_idx), pa.string()),
        np.searchsorted(distinct_idx, words.bounds),
    )


def _add_boundary_markers(word: str) -> str:
    return f"{_OPENING}{word}{_CLOSING}"


def _train_dictionary(excerpts: Sequence[str]) -> bytes:
    samples = [f"{excerpt}\n\n\n".encode() for excerpt in excerpts]
    if len(samples) < 32:
        # The trainer rejects inputs this small, and all of the samples belong in the dictionary anyway.
        return b"".join([b"\n" * 8, *samples])
    # Repeat the samples because the trainer only keeps content that recurs across them.
    return zstandard.train_dictionary(
        _DICTIONARY_BYTES, samples * 8, k=256, d=6, split_point=1.0
    ).as_bytes()


@lru_cache(maxsize=4)
def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY,
        window_log=17,
        hash_log=16,
        chain_log=16,
        search_log=5,
        min_match=6,
    )
    # Load as raw content to ignore the entropy tables, which would reflect the language rather than toxicity.
    raw_dictionary = zstandard.ZstdCompressionDict(
        dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    raw_dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(
        dict_data=raw_dictionary, compression_params=parameters
    )


def _compressed_lengths(dictionary: bytes, windows: Iterable[str]) -> np.ndarray:
    # Without compressible padding, zstandard would store short windows uncompressed and hide small savings.
    padded = (b"\0" * 24 + window.encode() + b"\1" * 8 for window in windows)
    return np.fromiter(
        map(len, map(_build_compressor(dictionary).compress, padded)), np.int64
    )


def _build_comparison_cache(dictionaries: CompressionDictionaries) -> WordCache:
    return WordCache(dictionaries.compare, slot_bits=21, capacity=1 << 21)
