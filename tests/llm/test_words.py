import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from routerisk.llm.word_cache import WordCache
from routerisk.llm.words import PRESERVE_CASE, HashIndex, TokenizedTexts, mix64
from routerisk.llm.workers import iter_text_slices
from tests.llm.support import generate_words

TEXTS = st.lists(st.none() | st.text("ab \n\t\0é漢 ", max_size=60), max_size=6)


@given(TEXTS)
@settings(deadline=None, database=None)
def test_tokens_and_hashes_match_whitespace_split(texts):
    tokenized = TokenizedTexts.of(
        pa.array(["ignored", *texts], pa.string())[1:], PRESERVE_CASE
    )
    expected = [re.findall(r"[^ \t-\r]+", text or "") for text in texts]
    all_words = [word for words in expected for word in words]
    assert tokenized.counts.tolist() == list(map(len, expected))
    assert tokenized.strings(np.arange(len(all_words))) == all_words
    assert (
        len(set(zip(all_words, tokenized.hashes)))
        == len(set(all_words))
        == len(set(tokenized.hashes))
    )
    bigrams = [bigram for words in expected for bigram in zip(words, words[1:])]
    assert (
        len(set(zip(bigrams, tokenized.ngrams(2)[0], strict=True)))
        == len(set(bigrams))
        == len(set(tokenized.ngrams(2)[0]))
    )


def test_normalisation_lowercases_unicode_and_strips_punctuation():
    tokenized = TokenizedTexts.normalised(pa.array(["«ÉTÉ», Привет! x-2…"]))
    assert tokenized.strings(np.arange(4)) == ["été", "привет", "x", "2"]


def test_hash_index_finds_only_indexed_keys():
    hashes = mix64(np.arange(200_000, dtype=np.uint64))
    assert HashIndex(hashes[:50_000]).find(hashes).tolist() == [
        *range(50_000),
        *[50_000] * 150_000,
    ]
    assert HashIndex(hashes[:0]).find(hashes[:3]).tolist() == [0, 0, 0]


def test_small_cache_stays_correct_and_large_cache_computes_each_word_once():
    computed_words = []

    def encode_words(words):
        computed_words.extend(words)
        return [list(word.encode()) for word in words]

    small_cache = WordCache(encode_words, slot_bits=3, capacity=16)
    for seed in range(5):
        values, counts = small_cache.lookup(
            TokenizedTexts.of(pa.array(generate_words(seed, 200)), PRESERVE_CASE)
        )
        assert bytes(values.tolist()).decode() == "".join(generate_words(seed, 200))
        assert counts.tolist() == [
            len(word.encode()) for word in generate_words(seed, 200)
        ]
    computed_words.clear()
    large_cache = WordCache(encode_words)
    for _ in range(2):
        large_cache.lookup(TokenizedTexts.of(pa.array(["b a b", "a"]), PRESERVE_CASE))
    assert sorted(computed_words) == ["a", "b"]


def test_slices_cover_all_rows_in_order():
    texts = pa.array(["x" * 25, None, "", "y" * 4, "z" * 7, "w"])
    assert [
        texts[row_slice].to_pylist() for row_slice in iter_text_slices(texts, 10)
    ] == [["x" * 25], [None, "", "yyyy", "z" * 7], ["w"]]
    assert list(iter_text_slices(texts[:0])) == []
