"""Tests for the toxicity and quality classifiers, evaluated on held-out documents."""

import zlib

import numpy as np
import pandas as pd
import pytest

from routerisk.llm import queries
from routerisk.llm.additive import AdditiveModel, AdditiveSettings
from routerisk.llm.learning import sample_training_documents
from routerisk.llm.quality import QualityModel
from routerisk.llm.toxicity import ToxicityModel
from tests.llm.support import (
    evaluate_column,
    create_documents_df,
    make_dataframe,
    generate_words,
    generate_sentence,
    write_tables,
)
from tests.support import assert_same_rows

# Synthetic insults used as toxic tokens in the tests.
INSULTS = ["zorchwit", "blaxhead", "quizzjerk", "snorxface", "wexlout"]


def generate_toxic_text(seed, n_words):
    words = generate_words(seed, n_words)
    words[::25] = [INSULTS[(seed + i) % len(INSULTS)] for i in range(len(words[::25]))]
    return " ".join(words)


@pytest.mark.parametrize(
    ("query", "label", "least_auc", "threshold"),
    [
        (queries.toxicity_scores, "toxic", 0.9, 0.5),
        (queries.quality_scores, "quality", 0.98, 0.3),
    ],
)
def test_held_out_auc_and_accuracy_meet_thresholds(
    spark, month_dir, query, label, least_auc, threshold
):
    scores = query(spark, month_dir).toPandas()
    assert sorted(scores.doc_id) == sorted(
        pd.read_parquet(f"{month_dir}/documents.parquet").doc_id
    )
    assert list(scores.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scores.doc_id
    ]
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= threshold)).all()
    )
    test_set = scores[scores.held_out].merge(
        pd.read_parquet(f"{month_dir}/labels.parquet")
    )
    positive_scores, negative_scores = (
        test_set.score[test_set[label] == value].to_numpy() for value in (1, 0)
    )
    assert (positive_scores[:, None] > negative_scores).mean() >= least_auc
    assert (test_set.predicted == test_set[label]).mean() >= 0.95


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    texts = [
        generate_toxic_text(i, 60) if i % 4 == 0 else generate_sentence(i, 60)
        for i in range(80)
    ]
    results = []
    for flip_held_out in (False, True):
        label_values = [
            (i % 4 == 0) ^ (flip_held_out and zlib.crc32(str(i).encode()) % 5 == 0)
            for i in range(80)
        ]
        labels = [(i, int(value), int(value)) for i, value in enumerate(label_values)]
        data_dir = write_tables(tmp_path, documents=enumerate(texts), labels=labels)
        scores_df = queries.toxicity_scores(spark, data_dir).union(
            queries.quality_scores(spark, data_dir)
        )
        results.append(scores_df.collect())
    assert_same_rows(*results, tolerance=0)


def test_detects_insults_case_insensitively_and_at_end_of_long_text(spark):
    texts = [
        (
            generate_toxic_text(i, 60 + i)
            if i % 5 == 0
            else generate_sentence(i, 5 + 3 * i)
        )
        for i in range(300)
    ] + [None, ""]
    labels = [(i, 1, int(i % 5 == 0 and i < 300)) for i in range(302)] + [
        (0, 1, 1),
        (1, 1, None),
        (None, 1, 1),
    ]
    model = ToxicityModel.fit(
        create_documents_df(spark, texts), make_dataframe(spark, "labels", labels)
    )
    long_text = generate_sentence(1001, 150_000)
    test_texts = [
        generate_toxic_text(1000, 90),
        generate_toxic_text(1000, 90).upper().replace(" ", "!! "),
        generate_sentence(1002, 90),
        None,
        "",
        long_text,
    ]
    toxic_score, uppercase_score, *clean_scores, toxic_suffix_score = evaluate_column(
        spark, [*test_texts, f"{long_text} {test_texts[0]}"], model.score(spark)
    )
    assert toxic_score == uppercase_score > 0.8 and max(clean_scores) < 0.1
    assert toxic_suffix_score > 10 * clean_scores[-1]


def test_detects_junk_at_end_of_long_text(spark):
    def generate_junk_text(seed, n_words):
        return generate_sentence(seed, n_words).replace(" ", "$$$ ")

    texts = [
        generate_junk_text(i, 30 + i) if i % 3 == 0 else generate_sentence(i, 30 + i)
        for i in range(300)
    ] + [None]
    labels = [(i, int(i % 3 > 0), 0) for i in range(301)] + [(1, None, 0), (None, 0, 0)]
    model = QualityModel.fit(
        create_documents_df(spark, texts), make_dataframe(spark, "labels", labels)
    )
    long_text = generate_sentence(1000, 100_000)
    test_texts = [
        generate_sentence(1001, 99),
        generate_junk_text(1002, 99),
        long_text,
        f"{long_text} {generate_junk_text(1003, 400_000)}",
        None,
        "",
    ]
    (
        clean_score,
        junk_score,
        long_clean_score,
        junk_suffix_score,
        null_score,
        empty_score,
    ) = evaluate_column(spark, test_texts, model.score(spark))
    assert (
        min(clean_score, long_clean_score) > 0.8
        and junk_score < 0.2
        and junk_suffix_score < 0.5
        and 0 < null_score == empty_score < 1
    )
    assert next(iter(model.influence())) in [
        ("symbols",),
        ("word_length",),
        ("short_words",),
    ]


def test_empty_labels_give_low_toxicity_and_neutral_quality(spark):
    texts = [generate_sentence(1, 50), None]
    labels_df = make_dataframe(spark, "labels", [])
    assert (
        max(
            evaluate_column(
                spark,
                texts,
                ToxicityModel.fit(create_documents_df(spark, texts), labels_df).score(
                    spark
                ),
            )
        )
        < 0.2
    )
    assert evaluate_column(
        spark,
        texts,
        QualityModel.fit(create_documents_df(spark, texts), labels_df).score(spark),
    ) == [0.5, 0.5]


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    documents_df = create_documents_df(spark, ["a"] * 50)
    labels_df = make_dataframe(spark, "labels", [(i, 1, 0) for i in range(50)] * 2)
    single_partition_df, multi_partition_df = (
        sample_training_documents(
            documents_df.repartition(n), labels_df.repartition(n), "quality", 7
        )
        for n in (1, 5)
    )
    assert single_partition_df.count() == 7
    assert_same_rows(single_partition_df, multi_partition_df)


def test_unmatched_labels_do_not_count_toward_sample_size(spark):
    labels_df = make_dataframe(spark, "labels", [(i, 1, 0) for i in range(1000)])
    assert (
        sample_training_documents(
            create_documents_df(spark, ["a"] * 9), labels_df, "quality", 7
        ).count()
        == 7
    )


def test_pairwise_interaction_term_learns_xor():
    features = np.random.default_rng(1).random((4000, 4))
    labels = ((features[:, 1] > 0.5) ^ (features[:, 3] > 0.5)).astype(float)
    for n_pairs, min_accuracy, max_accuracy in ((0, 0.4, 0.6), (1, 0.95, 1)):
        model = AdditiveModel.fit(
            features[:3000], labels[:3000], AdditiveSettings(n_pairs=n_pairs)
        )
        assert (
            min_accuracy
            <= np.mean((model.probability(features[3000:]) > 0.5) == labels[3000:])
            <= max_accuracy
        )
    assert model.terms[-1].features == (1, 3)
