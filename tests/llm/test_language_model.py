"""Tests for the language model's token counts (against brute force), normalization and training."""

import itertools
from random import Random

import numpy as np
import pytest

from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import documents, make_edge_case_documents, prose
from tripwright.llm.language_model import LanguageModel, Network, TrainingConfig

SMALL_TRAINING_CONFIG = TrainingConfig(
    frequent_words=40, shapes=16, broadcast_words=60, step_tokens=64
)
WORD_CYCLE = "red orange yellow green blue indigo violet".split()


def generate_cyclic_text(random, n_words):
    """Repeat WORD_CYCLE from a random offset, replacing about 10% of the words with noise."""
    words = itertools.islice(
        itertools.cycle(WORD_CYCLE), start := random.randrange(7), start + n_words
    )
    return " ".join(
        word if random.random() < 0.9 else prose(random, 1) for word in words
    )


TRAINING_ROWS = [
    (doc_id, generate_cyclic_text(Random(doc_id), 150)) for doc_id in range(300)
] + make_edge_case_documents(3000)


@pytest.fixture(scope="module")
def model(spark):
    return LanguageModel.fit(documents(spark, TRAINING_ROWS), SMALL_TRAINING_CONFIG)


def test_counts_are_exact_for_words_inside_and_outside_broadcast_lexicon(spark, model):
    assert len(model.lexicon.words) <= 60 < model.lexicon.distinct_tokens
    rows = make_edge_case_documents() + [(1, "RED never-seen")]
    scored = model.score(documents(spark, rows)).collect()
    actual = [
        (
            row.doc_id,
            row.n_tokens,
            row.n_known,
            model.lexicon.total_tokens,
            row.base_score,
        )
        for row in scored
    ]
    assert_same_rows(
        actual,
        brute_force.compute_unigram_scores(rows, [text for _, text in TRAINING_ROWS]),
        relative=1e-9,
    )
    assert all(-np.inf < row.score < 0 for row in scored)


def test_next_symbol_probabilities_sum_to_one_for_every_context(model):
    symbols = np.arange(len(model.network.prior))
    trigrams = np.array(np.meshgrid(symbols, symbols, symbols, indexing="ij")).reshape(
        3, -1
    )
    logits = model.network.logits(trigrams).reshape((len(symbols),) * 3)
    assert np.exp(logits - model.network.log_partitions()[:, :, None]).sum(
        axis=2
    ) == pytest.approx(1, abs=1e-4)


def test_learns_word_order_from_training_texts(spark, model):
    fluent_text = generate_cyclic_text(Random(1000), 400)
    shuffled_text = " ".join(Random(1).sample(fluent_text.split(), 400))
    rows = list(enumerate([fluent_text, shuffled_text, "x", fluent_text]))
    fluent_row, shuffled_row, _, duplicate_row = (
        model.score(documents(spark, rows)).sort("doc_id").collect()
    )
    assert fluent_row.base_score == pytest.approx(shuffled_row.base_score)
    assert shuffled_row.score < fluent_row.base_score < fluent_row.score - 100
    assert duplicate_row.score == pytest.approx(fluent_row.score)


def test_training_step_matches_numerical_gradient_of_contrastive_loss():
    random = np.random.default_rng(3)
    network = Network.untrained(np.ones(5), dimension=4)
    network.vectors[:] = random.normal(0, 0.5, network.vectors.shape)
    network.squared_gradients[:] = 1e8
    trigrams = random.integers(0, 5, (3, 20))
    noise = np.array([[0, 3, 3]])
    initial = network.vectors.astype(float)

    def loss(vectors):
        predicted = (
            vectors[trigrams[0]] * vectors[-2]
            + vectors[trigrams[1]] * vectors[-1]
            + np.eye(4)[0]
        )
        logits = predicted @ vectors[5:10].T - np.log(3)
        return (
            np.logaddexp(0, -logits[np.arange(20), trigrams[2]]).sum()
            + np.logaddexp(0, logits[:, noise[0]]).sum()
        )

    perturbations = 1e-5 * np.eye(initial.size).reshape(-1, *initial.shape)
    numerical_gradient = [
        (loss(initial + delta) - loss(initial - delta)) / 2e-5
        for delta in perturbations
    ]
    network.learn(trigrams, noise, learning_rate=1e4)
    assert (initial - network.vectors).ravel() == pytest.approx(
        numerical_gradient, abs=1e-3
    )


def test_model_fitted_on_empty_corpus_is_uniform_over_word_shapes(spark):
    empty_model = LanguageModel.fit(documents(spark, []), SMALL_TRAINING_CONFIG)
    row = empty_model.score(documents(spark, [(1, "two words")])).first()
    assert (row.n_tokens, row.n_known, row.base_score) == (
        3,
        0,
        0,
    ) and row.perplexity == pytest.approx(16, rel=1e-5)
    assert empty_model.score(documents(spark, [])).collect() == []
