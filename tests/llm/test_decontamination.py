"""Tests for winnowing-based decontamination against a brute-force search of every window."""

from random import Random

import pytest

from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_passed_through,
    documents,
    make_edge_case_documents,
    prose,
    table,
)
from tests.watching import count_join_output_rows, count_column_scans, watching
from tripwright.llm.decontamination import find_contamination
from tripwright.sources.scratch import materialize


def check(spark, rows, items, window_words=10, **options):
    benchmark = table(spark, items, ("item_id", "text"))
    result = find_contamination(
        documents(spark, rows), benchmark, window_words, **options
    ).collect()
    expected = brute_force.compute_contamination(rows, items, window_words)
    assert_same_rows(
        [
            (row.doc_id, row.n_words, row.n_hit, tuple(row.item_ids), row.contaminated)
            for row in result
        ],
        [
            (doc_id, n_words, len(hits), item_ids, bool(hits))
            for doc_id, n_words, hits, item_ids in expected
        ],
    )
    return result


@pytest.mark.parametrize(
    "limits",
    [
        {"block_bytes": 1 << 20},
        {"block_bytes": 600},
        {"block_bytes": 600, "filter_bytes": 8},
    ],
    ids=["one block", "several blocks", "overfull filter"],
)
def test_matches_brute_force_on_contaminated_and_edge_case_documents(spark, limits):
    random = Random(11)
    rows = make_edge_case_documents()
    question = prose(random, 40)
    null_id_text = prose(random, 15)
    words = question.split()
    items = [
        (9, question),
        (9, question),
        (10, " ".join(words[20:])),
        (None, null_id_text),
        (2, "ONE, two!"),
    ]
    longest_text = max((text or "" for _, text in rows), key=len)
    items += [(3, "a " * 300), (4, None), (5, ""), (6, "?!"), (7, longest_text[-200:])]
    texts = [
        f"Ünd so: {question} Yes.",
        "-".join(words[3:13]),
        " ".join(words[3:12]),
        null_id_text,
        " ".join(words[:5]),
    ]
    result = check(
        spark, rows + list(enumerate([*texts, " ".join(words[5:12])])), items, **limits
    )

    flagged = next(row for row in result if row.doc_id == 0)
    spans = [
        (match.first_word, match.end_word, match.item_id) for match in flagged.matches
    ]
    assert spans == [(2, 42, "9"), (22, 42, "10")]
    assert (
        flagged.text.encode()[
            flagged.matches[0].start : flagged.matches[0].end
        ].decode()
        == question[:-1]
    )
    assert_passed_through(
        flagged, "n_words", "n_hit", "contaminated", "item_ids", "matches"
    )


@pytest.mark.parametrize("window_words", [1, 5, 10, 13])
def test_matches_brute_force_on_two_word_vocabulary(strained_spark, window_words):
    random = Random(window_words)

    def generate_rows(count, min_words, max_words):
        return [
            (n, " ".join(random.choices("xy", k=random.randint(min_words, max_words))))
            for n in range(count)
        ]

    check(
        strained_spark,
        generate_rows(80, 0, 50),
        generate_rows(12, max(1, window_words - 4), window_words + 6),
        window_words,
    )


def test_multiple_blocks_scan_corpus_twice_and_join_only_candidates(spark):
    random, spark = Random(20), spark.newSession()
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    items = [(item_id, prose(random, 30)) for item_id in range(40)]
    rows = [(doc_id, prose(random, 100)) for doc_id in range(500)] + [
        (500 + n, text) for n, text in items[::4]
    ]
    docs = materialize(table(spark, rows))
    with watching(spark) as plans:
        result = find_contamination(
            docs, table(spark, items, ("item_id", "text")), block_bytes=1500
        ).collect()
    assert sorted((row.doc_id, row.contaminated) for row in result) == [
        (doc_id, doc_id >= 500) for doc_id, _ in rows
    ]
    assert count_column_scans(docs.inputFiles()[0].split("/")[-2], plans) == 2
    assert count_join_output_rows(plans) < 30


def test_handles_empty_corpus_or_benchmark(spark):
    check(spark, [], [(1, "some words")])
    check(spark, [], [(1, "some words")], block_bytes=8)
    check(spark, [(1, "some words")], [(1, "?! ... ?! ...")], block_bytes=8)
    check(spark, [(1, "some words")], [])
