import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from routerisk.llm import queries
from routerisk.llm.decontamination import (
    BenchmarkIndex,
    DecontaminationSettings,
    find_closest_passage,
    with_benchmark_matches,
)
from tests.llm.support import (
    make_arrow_table,
    create_documents_df,
    make_dataframe,
    generate_words,
    generate_sentence,
)
from tests.support import read_rows


def brute_force_closest_passage(pattern, text):
    distances = list(range(len(pattern) + 1))
    best_match = (distances[-1], 0)
    for end, word in enumerate(text, 1):
        previous_distances, distances = distances, [0]
        for i, pattern_word in enumerate(pattern):
            distances.append(
                min(
                    previous_distances[i] + (word != pattern_word),
                    previous_distances[i + 1] + 1,
                    distances[i] + 1,
                )
            )
        best_match = min(best_match, (distances[-1], end))
    return best_match


def collect_matches(spark, texts, items, settings=DecontaminationSettings()):
    documents_df = create_documents_df(spark, texts)
    matches_df = with_benchmark_matches(
        documents_df, make_dataframe(spark, "benchmark", items), settings
    )
    assert sorted(matches_df.columns) == sorted(documents_df.columns)
    return [
        row.matches for row in sorted(matches_df.select("doc_id", "matches").collect())
    ]


def apply_random_edits(words, n_edits, rng):
    words = list(words)
    for position in sorted(rng.sample(range(len(words)), n_edits), reverse=True):
        words[position : position + 1] = rng.choice(
            [[], ["changed"], ["added", words[position]]]
        )
    return words


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=70),
    st.lists(st.integers(0, 3), max_size=90),
)
@settings(deadline=None, database=None)
def test_bit_parallel_edit_distance_matches_brute_force(pattern, text):
    assert find_closest_passage(pattern, text) == brute_force_closest_passage(
        pattern, text
    )


def test_matches_have_no_false_positives_and_high_recall(spark):
    rng = random.Random(4)
    items = [
        generate_words(f"item {item_id}", rng.randint(10, 60)) for item_id in range(40)
    ]
    texts, expected = [], set()
    for doc_id in range(1200):
        words = items[doc_id % 40]
        passage = apply_random_edits(
            words, len(words) // 5 + rng.choice([0, 0, 0, 2]), rng
        )
        texts.append(
            generate_words(doc_id, doc_id % 30)
            + passage
            + generate_words(-doc_id, doc_id % 7)
        )
        n_edits, end = brute_force_closest_passage(words, texts[-1])
        expected |= (
            {(doc_id, doc_id % 40, n_edits, len(words), end)}
            if n_edits <= len(words) // 5
            else set()
        )
    actual = collect_matches(
        spark, map(" ".join, texts), enumerate(map(" ".join, items))
    )
    actual = {
        (doc_id, *match)
        for doc_id, doc_matches in enumerate(actual)
        for match in doc_matches
    }
    assert actual <= expected and len(actual) >= 0.98 * len(expected) > 800


@pytest.mark.parametrize(
    ("length", "n_edits", "max_repetitions", "recall"),
    [
        (3, 0, 12, 1),
        (4, 0, 12, 1),
        (5, 1, 12, 1),
        (10, 2, 12, 1),
        (20, 4, 12, 0.99),
        (20, 4, 1, 1),
    ],
)
def test_finds_short_items_among_many_long_items(
    length, n_edits, max_repetitions, recall
):
    rng = random.Random(5)
    short_items = [generate_words(f"short {item_id}", length) for item_id in range(20)]
    items = short_items + [
        [f"w{i}x{position}" for position in range(60)] for i in range(2000)
    ]
    benchmark = make_arrow_table("benchmark", enumerate(map(" ".join, items)))
    index = BenchmarkIndex.build(
        benchmark, DecontaminationSettings(max_repetitions=max_repetitions)
    )
    expected_ids = rng.choices(range(len(short_items)), k=1000)
    matches = index.search(
        pa.array(
            [
                " ".join(apply_random_edits(short_items[item_id], n_edits, rng))
                for item_id in expected_ids
            ]
        )
    ).to_pylist()
    assert (
        np.mean(
            [
                item_id in [match["item_id"] for match in doc_matches]
                for item_id, doc_matches in zip(expected_ids, matches)
            ]
        )
        >= recall
    )


def test_handles_edge_case_items_and_texts_across_multiple_indexes(spark):
    question = generate_sentence(1, 30)
    long_text = generate_sentence(2, 150_000)
    items = [(1, question), (1, question), (2, "Zéro"), (3, "Two plus two?")]
    items += [(4, None), (5, "?!"), (None, "No id here")]
    question_halves = " ".join(generate_words(1, 30)[:15]), " ".join(
        generate_words(1, 30)[15:]
    )
    texts = [
        None,
        "",
        *question_halves,
        long_text,
        f"{long_text} {question}",
        question.upper().replace(" ", ",\n"),
        "two, plus TWO: ZÉRO",
    ]
    matches = collect_matches(
        spark,
        [*texts, texts[-1], "no id here"],
        items,
        DecontaminationSettings(index_bytes=100),
    )
    matched_ids = [[match.item_id for match in doc_matches] for doc_matches in matches]
    assert matched_ids == [[], [], [], [], [], [1], [1], [2, 3], [2, 3], [None]]


def test_benchmark_overlap_flags_verbatim_matches_with_few_false_positives(
    spark, month_dir
):
    items = read_rows(month_dir, "benchmark")
    documents = read_rows(month_dir, "documents")
    verbatim_doc_ids = {
        row["doc_id"]
        for row in documents
        if any(item["text"] in row["text"] for item in items)
    }
    result = queries.benchmark_overlap(spark, month_dir).toPandas()
    assert len(result) == len(documents) and np.array_equal(
        result.contaminated, result.n_items > 0
    )
    assert verbatim_doc_ids and verbatim_doc_ids <= set(
        result.doc_id[result.contaminated]
    )
    assert result.contaminated.sum() <= 1.2 * len(verbatim_doc_ids)
