import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from routerisk.llm import queries
from routerisk.llm.packing import (
    PackingSettings,
    assemble_sequences,
    pack_documents,
    place_by_cost,
)
from tests.llm.support import create_documents_df, make_dataframe, generate_sentence
from tests.support import assert_same_rows, read_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t",
    "It's ΟΔΟΣ İstanbul, é ́x y z\x1f\x00 漢字😀 12.5%",
    "a<|endoftext|>b <|ENDOFTEXT|> 's",
    "x" * 5000,
]


def get_sequence_lengths(chunks, capacity):
    """Return the length of each sequence, asserting that its chunks are contiguous and fit within `capacity`."""
    lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == lengths[chunk.sequence_id] and chunk.length > 0
        lengths[chunk.sequence_id] += chunk.length
    assert max(lengths.values()) <= capacity
    return lengths


def test_packing_covers_every_token_once_with_minimal_padding(spark, month_dir):
    tokenizer = Tokenizer.from_file(queries.default_tokenizer())
    documents = read_rows(month_dir, "documents")
    chunks = queries.packed_pieces(spark, month_dir).collect()
    token_ids_by_doc = {
        row["doc_id"]: [*tokenizer.encode(row["text"], add_special_tokens=False).ids, 1]
        for row in documents
    }
    packed_token_counts = Counter()
    for chunk in sorted(chunks):
        expected_bytes = np.array(
            token_ids_by_doc[chunk.doc_id][chunk.start : chunk.start + chunk.length],
            "<u4",
        ).tobytes()
        assert (chunk.start, chunk.doc_tokens) == (
            packed_token_counts[chunk.doc_id],
            len(token_ids_by_doc[chunk.doc_id]),
        )
        assert chunk.ids_crc32 == zlib.crc32(expected_bytes)
        packed_token_counts[chunk.doc_id] += chunk.length
    assert packed_token_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert (
        2048 * len(get_sequence_lengths(chunks, 2048)) - packed_token_counts.total()
        < 2048
    )


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_edge_case_and_long_text_token_ids_round_trip_regardless_of_partitioning(
    spark, vocabulary
):
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], vocabulary)
    packing_settings = PackingSettings(256, pool_bytes=20_000)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_sentence(0, 30_000),
        *(generate_sentence(seed, seed) for seed in range(60)),
    ]
    chunks, repartitioned_chunks = (
        pack_documents(
            create_documents_df(spark, texts).repartition(n),
            tokenizer_path,
            packing_settings,
        ).collect()
        for n in (1, 5)
    )
    assert_same_rows(chunks, repartitioned_chunks)
    get_sequence_lengths(chunks, packing_settings.capacity)
    token_ids_by_doc = defaultdict(list)
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for chunk in sorted(chunks):
        token_ids_by_doc[chunk.doc_id] += np.frombuffer(chunk.token_ids, "<u4").tolist()
    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]
    assert list(token_ids_by_doc.values()) == expected


def test_heavily_duplicated_rows_are_distributed_across_pools(spark):
    rows = (
        [(None, None)] * 3001
        + [(7, "a")] * 2000
        + [(8, "a")] * 2
        + [(9, "a " * 5000)] * 3
    )
    packing_settings = PackingSettings(64, pool_bytes=20_000)
    documents_df = make_dataframe(spark, "documents", rows)
    chunks, repartitioned_chunks = (
        pack_documents(
            documents_df.repartition(n), queries.default_tokenizer(), packing_settings
        ).collect()
        for n in (1, 5)
    )
    assert_same_rows(chunks, repartitioned_chunks)
    assert (
        get_sequence_lengths(chunks, packing_settings.capacity).total()
        == 3001 + 2 * 2002 + 3 * 5001
    )
    first_chunks = [chunk for chunk in chunks if chunk.start == 0]
    assert Counter(chunk.doc_id for chunk in first_chunks) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert (
        max(Counter(chunk.sequence_id >> 32 for chunk in first_chunks).values())
        < len(rows) / 7
    )


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    def pack_and_assemble(rows):
        chunks_df = pack_documents(
            make_dataframe(spark, "documents", rows),
            queries.default_tokenizer(),
            PackingSettings(capacity=8),
        )
        (sequence,) = assemble_sequences(chunks_df, capacity=8, pad_id=7).collect()
        return np.frombuffer(sequence.token_ids, "<u4").tolist()

    duplicate_and_null_rows = [(1, ""), (1, ""), (None, None)]
    assert pack_and_assemble(duplicate_and_null_rows) == [1, 1, 1, 7, 7, 7, 7, 7]
    assert pack_and_assemble([*duplicate_and_null_rows, (2, "")]) == [1, 1, 1, 1]


@given(st.lists(st.integers(1, 70), max_size=40))
@settings(deadline=None, database=None)
def test_packing_uses_minimum_number_of_sequences(doc_lengths):
    sequence_lengths = Counter()
    packed_token_counts = Counter()
    for doc_index, start, length, sequence_index, offset in place_by_cost(
        doc_lengths, PackingSettings(capacity=16)
    ):
        assert (start, offset) == (
            packed_token_counts[doc_index],
            sequence_lengths[sequence_index],
        ) and 0 < length <= 16 - offset
        packed_token_counts[doc_index] += length
        sequence_lengths[sequence_index] += length
    assert packed_token_counts == dict(enumerate(doc_lengths)) and len(
        sequence_lengths
    ) == -(-sum(doc_lengths) // 16)


def test_assigns_chunks_by_lowest_cost_rather_than_most_free_capacity():
    quadratic_cost_settings = PackingSettings(capacity=16, break_even_length=1)
    assert [
        chunk[3] for chunk in place_by_cost([10, 6, 6, 3], quadratic_cost_settings)
    ] == [0, 1, 1, 1]
    rng = random.Random(1)
    doc_lengths = [rng.randint(1, 900) for _ in range(2000)]
    assert len(list(place_by_cost(doc_lengths, PackingSettings()))) < 1.25 * len(
        doc_lengths
    )
