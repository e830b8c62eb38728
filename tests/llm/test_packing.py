"""Exact round-trip tests for tokenization and sequence packing."""

from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparing import assert_same_rows
from tests.llm.corpora import documents, make_edge_case_documents, prose, make_texts
from tripwright.llm import packing
from tripwright.llm.corpus import training_vocabulary
from tripwright.llm.tokens import Encoder, Vocabulary


@pytest.fixture(scope="module")
def vocabulary():
    return training_vocabulary()


@pytest.fixture(scope="module")
def plain_ids(vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def test_per_word_encoding_matches_full_text_encoding(vocabulary, plain_ids):
    encoder = Encoder(vocabulary)
    edge_cases = [
        *"as.,' \n\x0b\x1c\x85\xa0\N{COMBINING ACUTE ACCENT}İΣß7😀",
        "'ll",
        "<|endoftext|>",
    ]
    fragments = st.sampled_from(edge_cases) | st.characters(codec="utf-8")

    @settings(deadline=None, max_examples=300)
    @given(
        st.lists(st.lists(fragments, max_size=30).map("".join), min_size=1, max_size=4)
    )
    def assert_encodings_match(strings):
        sizes, ids = encoder.encode(make_texts(strings))
        assert [part.tolist() for part in np.split(ids, np.cumsum(sizes)[:-1])] == list(
            map(plain_ids, strings)
        )

    assert_encodings_match()


def test_whitespace_preserving_tokenizer_requires_full_text_encoding():
    with pytest.raises(ValueError, match="word by word"):
        Vocabulary.load("byte_bpe_50k.json", 50256, by_words=True)
    vocabulary = Vocabulary.load("byte_bpe_50k.json", 50256)
    sizes, ids = Encoder(vocabulary).encode(make_texts(["two  words\n", None]))
    assert (
        sizes[1] == 1
        and Tokenizer.from_str(vocabulary.definition).decode(ids.tolist())
        == "two  words\n"
    )


def test_packed_sequences_round_trip_every_document(
    either_spark, vocabulary, plain_ids
):
    random, window = Random(10), 256
    rows = make_edge_case_documents(20_000) + [
        (doc_id, prose(random, random.randint(1, 200))) for doc_id in range(400)
    ]
    chunks_df = packing.tokenize_and_split(
        documents(either_spark, rows), vocabulary, window
    )
    packed_df = packing.pack_pieces(chunks_df, window, classes=64)
    sequences = packing.assemble_sequences(packed_df, window, pad_id=7).collect()
    assert sorted(row.sequence_id for row in sequences) == list(range(len(sequences)))
    assert sum(row.n_tokens for row in sequences) > 0.98 * window * len(sequences)

    actual = []
    for row in sequences:
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert [*(p.offset for p in row.pieces), row.n_tokens] == [
            0,
            *np.cumsum([p.length for p in row.pieces]),
        ]
        assert ids[row.n_tokens :] == [7] * (window - row.n_tokens) * (
            row.n_tokens.bit_count() > 1
        )
        actual += [
            (p.doc_id, p.start, ids[p.offset : p.offset + p.length]) for p in row.pieces
        ]
    tokenized = [(doc_id, plain_ids(text)) for doc_id, text in rows]
    assert_same_rows(
        actual,
        [
            (n, i, ids[i : i + window])
            for n, ids in tokenized
            for i in range(0, len(ids), window)
        ],
    )


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1000, 10**11]), min_size=1, max_size=24),
    st.integers(1, 4),
)
def test_plan_assigns_each_chunk_once_without_exceeding_capacity(counts, depth):
    plan = packing.plan_sequences(np.array([0, *counts]), depth)
    assigned_counts = Counter()
    for combination, repeats in plan.items():
        assert repeats > 0 and 0 < sum(combination) <= len(counts)
        for size in combination:
            assigned_counts[size] += repeats
    assert [assigned_counts[size] for size in range(1, len(counts) + 1)] == counts


def test_least_squares_finds_exact_packing_that_best_fit_misses():
    histogram = np.zeros(101, np.int64)
    histogram[[51, 27, 26, 23]] = 6000, 6000, 6000, 12_000
    assert packing.plan_sequences(histogram, depth=4).total() == 9000
    assert packing.plan_sequences(histogram, depth=1).total() == 11_000


def test_empty_input_returns_empty_manifest(spark, vocabulary):
    assert packing.build_manifest(documents(spark, []), vocabulary).collect() == []
