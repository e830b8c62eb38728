"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from collections import Counter
from random import Random

import numpy as np
import pytest

from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_passed_through,
    documents,
    make_near_duplicate,
    make_edge_case_documents,
    prose,
)
from tripwright.llm.frames import map_groups
from tripwright.llm.jaccard import (
    JaccardJoin,
    Similarity,
    find_components,
    remove_near_duplicates,
    overlap_counts,
)


def make_near_duplicate_documents():
    """Build rows with a near-duplicate cluster, a chain of edits, boilerplate-heavy texts and threshold pairs."""
    random = Random(8)
    original = prose(random, 150)
    boilerplate = prose(random, 40)
    chain = [prose(random, 120)]
    for _ in range(8):
        chain.append(make_near_duplicate(random, chain[-1], 2))
    words = [f"w{i}" for i in range(103)]
    texts = (
        [make_near_duplicate(random, original, random.randrange(6)) for _ in range(70)]
        + chain
        + [original.upper()]
    )
    texts += [
        f"{boilerplate} {prose(random, random.randint(1, 12))}" for _ in range(30)
    ]
    texts += [
        " ".join(words),
        " ".join(words[:88]),
        " ".join(words[::-1]),
        " ".join(words[::-1][:87]),
    ]
    texts += [prose(random, random.randint(1, 200)) for _ in range(40)]
    return list(zip(random.sample(range(1000), len(texts)), texts))


def make_duplicate_cluster(size, min_edits, max_edits):
    """Build copies of one text with unique word edits, plus a truncated copy that loosens all their size bounds."""
    random = Random(size)
    words = [f"w{i}" for i in range(100)]
    rows = [(size, " ".join(words[:87]))]
    for doc_id in range(size):
        positions = random.sample(
            range(len(words)), random.randint(min_edits, max_edits)
        )
        rows.append(
            (
                doc_id,
                " ".join(
                    f"{word}-{doc_id}" if i in positions else word
                    for i, word in enumerate(words)
                ),
            )
        )
    return rows


ROWS = make_near_duplicate_documents() + make_edge_case_documents()


@pytest.fixture(scope="module")
def join(spark):
    return JaccardJoin(documents(spark, ROWS), Similarity(4, 85), tile_rows=8)


def test_components_match_brute_force(join):
    assert_same_rows(join.components(), brute_force.components(ROWS, 4, 85))


def test_finds_all_similar_pairs_and_exact_duplicates(join):
    min_id_by_text = {}
    for doc_id, text in sorted(ROWS, key=lambda row: (row[0] is None, row[0])):
        min_id_by_text.setdefault(text, doc_id)
    min_ids = list(min_id_by_text.values())
    shingles = [brute_force.shingle_set(text, 4) for text in min_id_by_text]
    expected_pairs = [
        (
            min_ids[left],
            min_ids[right],
            overlap,
            overlap / len(shingles[left] | shingles[right]),
        )
        for left, right, overlap in brute_force.find_similar_pairs(shingles, 85)
    ]
    assert 0.85 in [pair[3] for pair in expected_pairs]
    assert_same_rows(join.pairs(), expected_pairs)
    duplicates = [
        (doc_id, min_id_by_text[text])
        for doc_id, text in ROWS
        if doc_id != min_id_by_text[text] and brute_force.tokenize_lowercase(text)
    ]
    assert_same_rows(join.copies(), duplicates)


def test_deduplication_keeps_one_document_per_component(strained_spark):
    rows = make_near_duplicate_documents() + make_edge_case_documents(300)
    deduplicated = remove_near_duplicates(documents(strained_spark, rows)).collect()
    components = brute_force.components(rows, 5, 80)
    no_shingle_ids = [doc_id for doc_id, n_shingles, _ in components if n_shingles == 0]
    min_ids = {
        min_id
        for _, n_shingles, min_id in components
        if n_shingles and min_id is not None
    }
    assert Counter(row.doc_id for row in deduplicated) == Counter(
        [*no_shingle_ids, *min_ids, -50, None, None]
    )
    assert all((row.doc_id, row.text) in rows for row in deduplicated)
    assert_passed_through(deduplicated[0])


def test_finds_all_components_in_sparsely_connected_cluster(spark):
    rows = make_duplicate_cluster(300, 2, 3)
    expected = brute_force.components(rows, 4, 85)
    assert 100 < len({component for _, _, component in expected}) < len(rows)
    assert_same_rows(
        find_components(documents(spark, rows), Similarity(4, 85), tile_rows=12),
        expected,
    )


def test_work_per_member_does_not_grow_with_block_size(spark, monkeypatch):
    def measure_extra_rows_per_member(size):
        row_counts = []

        def map_groups_spy(df, *args):
            row_counts.append(df.count())
            return map_groups(df, *args)

        monkeypatch.setattr("tripwright.llm.jaccard.map_groups", map_groups_spy)
        JaccardJoin(
            documents(spark, make_duplicate_cluster(size, 1, 3)),
            Similarity(4, 85),
            tile_rows=64,
        ).components()
        n_members, *extra_counts = row_counts
        return sum(extra_counts) / n_members

    assert (
        0
        < measure_extra_rows_per_member(8000)
        < 1.5 * measure_extra_rows_per_member(2000)
    )


def test_empty_input_returns_no_components(spark):
    assert find_components(documents(spark, [])).collect() == []


def test_overlap_counts_match_dense_matrix_product():
    random = np.random.default_rng(9)
    matrix = random.random((30, 6000)) < random.random(6000) ** 2
    actual = overlap_counts(matrix.sum(axis=1), np.nonzero(matrix)[1])
    assert (actual == matrix.astype(int) @ matrix.T).all()
