import math
from collections import Counter
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from routerisk.llm import cross_entropy, queries, varints
from routerisk.llm.cross_entropy import LanguageModelSettings, cross_entropy_difference
from tests.llm.support import create_documents_df, make_dataframe, generate_sentence
from tests.support import assert_same_rows


def brute_force_cross_entropy(rows, target_texts, settings):
    def tokenize(text):
        return (text or "").encode().lower().split()

    frequencies = Counter(word for text in target_texts for word in tokenize(text))
    vocabulary = {
        word
        for word, n in frequencies.items()
        if n >= max(2, settings.min_word_share * frequencies.total())
    }

    def extract_bigrams(text):
        return list(
            pairwise(
                [
                    "end",
                    *(
                        word if word in vocabulary else "unknown"
                        for word in tokenize(text)
                    ),
                    "end",
                ]
            )
        )

    def fit_bigram_model(texts, leave_one_out):
        bigram_counts = Counter(
            bigram for text in texts for bigram in extract_bigrams(text)
        )
        unigram_counts = Counter(word for _, word in bigram_counts.elements())
        n_tokens = bigram_counts.total()
        scale = (
            (frequencies.total() + len(target_texts)) / n_tokens if leave_one_out else 1
        )
        prior = settings.prior_tokens

        def compute_loss(context, word):
            unigram_probability = (
                scale * (unigram_counts[word] - leave_one_out) + 1
            ) / (scale * (n_tokens - leave_one_out) + len(vocabulary) + 2)
            smoothed_count = (
                scale * (bigram_counts[context, word] - leave_one_out)
                + prior * unigram_probability
            )
            return -math.log2(
                smoothed_count
                / (scale * (unigram_counts[context] - leave_one_out) + prior)
            )

        return compute_loss

    target_loss = fit_bigram_model(target_texts, leave_one_out=0)
    background_loss = fit_bigram_model([text for _, text in rows], leave_one_out=1)
    for doc_id, text in rows:
        differences = [
            target_loss(*bigram) - background_loss(*bigram)
            for bigram in extract_bigrams(text)
        ]
        yield doc_id, len(differences), sum(
            word not in vocabulary for word in tokenize(text)
        ), float(np.mean(differences))


@pytest.mark.parametrize(
    ("settings", "n_target"),
    [
        (LanguageModelSettings(), 30),
        (
            LanguageModelSettings(
                min_word_share=0.002, block_bytes=2000, shard_tokens=9000
            ),
            30,
        ),
        (
            LanguageModelSettings(
                block_bytes=1, shard_tokens=200, broadcast_bigrams=50
            ),
            30,
        ),
        (LanguageModelSettings(broadcast_bigrams=0), 30),
        (LanguageModelSettings(broadcast_words=0), 30),
        (
            LanguageModelSettings(
                block_bytes=2000,
                shard_tokens=200,
                broadcast_bigrams=50,
                broadcast_words=20,
            ),
            30,
        ),
        (LanguageModelSettings(), 0),
    ],
)
def test_scores_match_brute_force_across_block_and_shard_sizes(
    spark, settings, n_target
):
    rows = [(seed, generate_sentence(seed, 3 * seed)) for seed in range(50)]
    rows += [
        rows[7],
        (None, "No id"),
        (60, None),
        (61, ""),
        (62, "echo " * 3000),
        (63, generate_sentence(63, 40_000).upper()),
    ]
    target_texts = [
        None,
        *(generate_sentence(f"target {seed}", 80) for seed in range(29)),
    ][:n_target]
    scores_df = cross_entropy_difference(
        make_dataframe(spark, "documents", rows),
        create_documents_df(spark, target_texts),
        settings,
    )
    assert_same_rows(
        scores_df,
        brute_force_cross_entropy(rows, target_texts, settings),
        tolerance=1e-5,
    )


def test_repeated_word_stays_in_vocabulary_for_large_target_corpus(spark):
    target_df = create_documents_df(
        spark, ["a " * 700_000] * 3 + ["twice once", "twice"]
    )
    scores_df = cross_entropy_difference(
        create_documents_df(spark, ["a twice", "a once"]), target_df
    )
    assert_same_rows(scores_df.select("doc_id", "n_unknown"), [(0, 0), (1, 1)])


def test_bigrams_common_to_all_blocks_skip_shard_lookup(spark, monkeypatch):
    original_map_groups = cross_entropy.map_groups
    request_counts = []

    def spy_map_groups(requests_df, *args):
        request_counts.append(requests_df.count())
        return original_map_groups(requests_df, *args)

    monkeypatch.setattr(cross_entropy, "map_groups", spy_map_groups)
    texts = ["the same line"] * 600
    settings = LanguageModelSettings(block_bytes=130)
    scores_df = cross_entropy_difference(
        create_documents_df(spark, texts),
        create_documents_df(spark, texts[:9]),
        settings,
    )
    assert_same_rows(
        scores_df,
        brute_force_cross_entropy(list(enumerate(texts)), texts[:9], settings),
        tolerance=1e-5,
    )
    assert request_counts == [0]


@given(st.lists(st.lists(st.integers(0, 2**63 - 1), max_size=5), max_size=5))
@examples(deadline=None, database=None)
def test_varint_encoding_round_trips(sequences):
    values = [value for sequence in sequences for value in sequence]
    offsets = np.cumsum([0, *map(len, sequences)])
    encoded = varints.encode(np.array(values, np.int64), offsets)
    decoded = varints.decode(pa.chunked_array([encoded[:1], encoded[1:]]))
    assert [array.tolist() for array in decoded] == [values, offsets.tolist()]


def test_held_out_junk_has_higher_cross_entropy_difference(spark, month_dir):
    scores = (
        queries.target_likeness(spark, month_dir).where(queries.held_out()).toPandas()
    )
    labelled = scores.merge(pd.read_parquet(f"{month_dir}/labels.parquet"))
    junk_scores, clean_scores = (
        labelled.score[labelled.quality == value].to_numpy() for value in (0, 1)
    )
    assert (junk_scores[:, None] > clean_scores).mean() > 0.8
