"""Tests for the toxicity and line quality classifiers. Insults, group names and junk text are synthetic."""

import itertools
from random import Random

import numpy as np
import pytest

from tests.llm.corpora import (
    assert_passed_through,
    documents,
    make_labels_df,
    make_edge_case_documents,
    prose,
    make_texts,
)
from tripwright.llm import arrays
from tripwright.llm.line_quality import fit_line_quality, forward_backward
from tripwright.llm.samples import sample_labelled_features
from tripwright.llm.toxicity import fit_toxicity

EDGE_CASE_LABELS = [
    (None, 1),
    (-1, 0),
    (-3, None),
    (-6, 7),
    (-50, 1),
    (-50, 1),
    (-50, 0),
    (10**9, 1),
]


def generate_toxicity_sample(random):
    """Return (text, label), labelled toxic if it has a group name and either an insult or a quote marker, not both."""
    has_insult, has_group, has_quote = (
        random.random() < probability for probability in (0.6, 0.6, 0.3)
    )
    terms = [random.choice(["zork", "blix"])] * has_insult + [
        random.choice(["elfs", "orcs"])
    ] * has_group
    return " ".join([prose(random, 20), *terms, *["said"] * has_quote]), int(
        has_group and has_insult != has_quote
    )


def junk(random, n_words):
    words = prose(random, n_words).split(" ")
    return random.choice(
        [
            "$$$ ".join(words),
            "!! ".join(words).upper(),
            (" x" * 8).join(words[: n_words // 8 + 1]),
        ]
    )


def test_latent_factors_learn_interactions_that_linear_model_misses(spark):
    random = Random(12)
    texts, labels = zip(*(generate_toxicity_sample(random) for _ in range(2400)))
    docs = documents(
        spark, list(enumerate(texts[:2000])) + make_edge_case_documents(3000)
    )
    labels_df = make_labels_df(spark, list(enumerate(labels[:2000])) + EDGE_CASE_LABELS)

    def held_out_accuracy(model):
        return np.mean(
            (model.score_texts(make_texts(texts[2000:])) >= 0.5) == labels[2000:]
        )

    model = fit_toxicity(docs, labels_df)
    assert held_out_accuracy(model) > 0.98
    assert held_out_accuracy(fit_toxicity(docs, labels_df, rank=0)) < 0.95

    rows = make_edge_case_documents() + [(1, "na " * 300_000 + "ORCS, zork!")]
    scored = model.score(documents(spark, rows)).collect()
    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)
    assert [row.score > 0.5 for row in scored if row.doc_id in (-1, 1)] == [False, True]
    assert_passed_through(scored[0], "score")


def test_learns_interaction_between_uninformative_group_term_and_insult(spark):
    random = Random(15)
    cases = [
        ("zork orcs", 1),
        ("zork orcs", 1),
        ("blix", 1),
        ("orcs", 0),
        ("orcs", 0),
        ("zork", 0),
    ]
    texts, labels = zip(
        *((f"{prose(random, 20)} {terms}", label) for terms, label in cases * 250)
    )
    model = fit_toxicity(
        documents(spark, list(enumerate(texts[:1200]))),
        make_labels_df(spark, list(enumerate(labels[:1200]))),
    )
    assert (
        np.mean((model.score_texts(make_texts(texts[1200:])) >= 0.5) == labels[1200:])
        > 0.98
    )


def test_learns_interactions_between_individually_uninformative_terms(spark):
    random = Random(19)
    cases = [("zork orcs", 1), ("blix elfs", 1), ("zork elfs", 0), ("blix orcs", 0)]
    texts, labels = zip(
        *((f"{prose(random, 20)} {terms}", label) for terms, label in cases * 700)
    )
    docs = documents(spark, list(enumerate(texts[:2400])))
    labels_df = make_labels_df(spark, list(enumerate(labels[:2400])))

    def held_out_accuracy(model):
        return np.mean(
            (model.score_texts(make_texts(texts[2400:])) >= 0.5) == labels[2400:]
        )

    assert held_out_accuracy(fit_toxicity(docs, labels_df)) > 0.98
    assert held_out_accuracy(fit_toxicity(docs, labels_df, rank=0)) < 0.8


def test_classifies_individual_lines_within_a_document(spark):
    random = Random(13)
    labels = [int(random.random() < 0.7) for _ in range(400)]
    texts = [
        (prose if is_good else junk)(random, random.randint(30, 200))
        for is_good in labels
    ]
    docs = documents(
        spark, list(enumerate(texts[:300])) + make_edge_case_documents(3000)
    )
    model = fit_line_quality(
        docs, make_labels_df(spark, list(enumerate(labels[:300])) + EDGE_CASE_LABELS)
    )
    assert (
        np.mean(
            (model.score_texts(make_texts(texts[300:]))["score"] >= 0.3) == labels[300:]
        )
        > 0.97
    )

    good_line, bad_line = (prose(random, 150).replace("\n", " ") for _ in range(2))
    bad_line = bad_line.replace(" ", "$$$ ")
    rows = make_edge_case_documents() + [(1, f"{good_line}\n\n{bad_line}")]
    scored = model.score(documents(spark, rows)).collect()
    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)
    assert {row.score for row in scored if not (row.text or "").strip()} == {0}
    mixed = next(row for row in scored if row.doc_id == 1)
    predictions = [
        (mixed.text.encode()[line.start : line.end].decode(), round(line.good))
        for line in mixed.lines
    ]
    assert predictions == [(good_line, 1), (bad_line, 0)]
    lengths = [len(good_line.encode()), len(bad_line.encode())]
    assert mixed.score == pytest.approx(
        np.average([line.good for line in mixed.lines], weights=lengths)
    )
    assert_passed_through(mixed, "score", "lines")


def test_forward_backward_matches_brute_force_enumeration():
    random = np.random.default_rng(14)
    emissions = random.normal(0, 2, 10)
    transitions = random.normal(0, 1, (2, 2))
    is_start = np.isin(np.arange(10), [0, 6, 7])
    label_sequences = np.array(list(itertools.product((0, 1), repeat=10)))
    transition_ids = (2 * label_sequences[:, :-1] + label_sequences[:, 1:])[
        :, ~is_start[1:]
    ]
    weights = np.exp(
        label_sequences @ emissions + transitions.ravel()[transition_ids].sum(axis=1)
    )
    marginals, transition_counts, log_partition = forward_backward(
        emissions, transitions, is_start
    )
    assert log_partition == pytest.approx(np.log(weights.sum()))
    probs = weights / weights.sum()
    assert marginals == pytest.approx(probs @ label_sequences)
    assert transition_counts.ravel() == pytest.approx(
        [probs @ (transition_ids == i).sum(axis=1) for i in range(4)]
    )


@pytest.mark.parametrize("fit", [fit_toxicity, fit_line_quality])
def test_model_fitted_without_labels_returns_neutral_score(spark, fit):
    model = fit(documents(spark, []), make_labels_df(spark, []))
    assert model.score(documents(spark, [(1, "some words")])).first().score == 0.5
    assert model.score(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("max_documents", "max_values", "expected"), [(20, 1000, 20), (500, 100, 33)]
)
def test_training_sample_respects_document_and_value_limits(
    spark, max_documents, max_values, expected
):
    def get_word_offsets(texts):
        return arrays.to_list_array(texts.words().per_text, texts.words().starts)

    docs = documents(spark, [(i % 400, "just three words") for i in range(800)])
    labels_df = make_labels_df(spark, [(i % 400, 1) for i in range(800)])
    assert (
        len(
            sample_labelled_features(
                docs, labels_df, get_word_offsets, "bigint", max_documents, max_values
            )
        )
        == expected
    )
