"""Toxicity scoring with a factorization machine over hashed terms (Rendle, 2010).

Each term has a linear weight and a low-rank factor vector, and every pair of terms in a text adds the dot
product of their vectors. The model can thus learn that an insult and a group mention are toxic together
even though neither is alone. The sum of pairwise interactions takes time linear in the number of terms.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tripwright.llm import arrays
from tripwright.llm.frames import with_text_columns
from tripwright.llm.parameters import Parameters
from tripwright.llm.samples import sample_labelled_features
from tripwright.llm.solvers import minimize, sigmoid
from tripwright.llm.texts import ALPHANUMERIC, Texts

# Longer words also emit a prefix of this many bytes, as a stem shared by their inflected forms.
STEM_BYTES = 4

# Critical value of the G-test at a significance level of about 0.001.
_MIN_G_STATISTIC = 10.8

# Number of top-scoring terms to condition on when searching for terms predictive only in combination.
_LEADING_TERMS = 32

# Number of most frequent terms searched for pairs in which neither term is predictive alone.
_FREQUENT_TERMS = 1024
_SAMPLE_DOCUMENTS = 2048


@dataclass(frozen=True)
class ToxicityModel(Parameters):
    """The 32-bit hashes of the selected ``terms``, with their ``weights`` and ``factors``."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit_terms(
        cls,
        sizes: np.ndarray,
        terms: np.ndarray,
        is_toxic: np.ndarray,
        rank: int,
        max_terms: int,
        weight_penalty: float = 0.1,
        factor_penalty: float = 1.0,
    ) -> ToxicityModel:
        """Minimise the L2-regularised logistic loss over documents given as lists of distinct terms."""
        vocabulary = _select_associated_terms(sizes, terms, is_toxic, max_terms)
        columns = pd.Index(vocabulary).get_indexer(terms)
        sizes, columns = (
            arrays.sum_lists((columns >= 0).astype(np.int32), sizes),
            columns[columns >= 0],
        )
        doc_indices = arrays.parent_indices(sizes)

        # One row per term with its weight and its factors, and a last row for the bias.
        penalties = np.array([weight_penalty] + [factor_penalty] * rank)
        initial_params = np.random.default_rng(0).normal(
            0, 0.01, (len(vocabulary) + 1, 1 + rank)
        )
        initial_params[:, 0] = 0

        def build_model(params: np.ndarray) -> ToxicityModel:
            return cls(vocabulary, params[-1, 0], params[:-1, 0], params[:-1, 1:])

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            logits, factor_sums = build_model(params)._logits(sizes, columns)
            errors = sigmoid(logits) - is_toxic
            doc_gradients = errors[:, None] * np.column_stack(
                (np.ones(len(factor_sums)), factor_sums)
            )
            gradient = arrays.scatter_sum(
                columns, doc_gradients[doc_indices], len(params)
            )
            gradient[:, 1:] -= gradient[:, :1] * params[:, 1:]
            gradient[-1, 0] = errors.sum()
            loss = np.sum(np.logaddexp(0, logits) - is_toxic * logits)
            return (
                loss + np.sum(penalties * params**2) / 2,
                gradient + penalties * params,
            )

        return build_model(minimize(objective, initial_params))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability that the whole text is toxic.

        Null or empty text is scored from the bias alone. Only ``text`` is read, so duplicate rows get the same
        score and ids may be null. An existing ``score`` column is replaced, and empty input gives empty output.
        """
        return with_text_columns(
            docs, lambda texts: {"score": self.score_texts(texts)}, "score double"
        )

    def score_texts(self, texts: Texts) -> np.ndarray:
        """Return the probability that each text is toxic."""
        doc_indices, terms = _extract_term_occurrences(texts)
        columns = pd.Index(self.terms).get_indexer(terms)
        sizes, columns = arrays.distinct_lists(
            doc_indices[columns >= 0], columns[columns >= 0], len(texts)
        )
        return sigmoid(self._logits(sizes, columns)[0])

    def _logits(
        self, sizes: np.ndarray, columns: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each document's log-odds and the sum of its terms' factor vectors."""
        factor_sums = arrays.sum_lists(self.factors[columns], sizes)
        adjusted_weights = self.weights - np.sum(self.factors**2, axis=1) / 2
        return (
            self.bias
            + arrays.sum_lists(adjusted_weights[columns], sizes)
            + np.sum(factor_sums**2, axis=1) / 2,
            factor_sums,
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    rank: int = 4,
    max_terms: int = 2048,
    max_documents: int = 20_000,
    max_values: int = 8_000_000,
) -> ToxicityModel:
    """Fit on a random sample of at most ``max_documents`` labelled documents and ``max_values`` total terms.

    ``labels`` has ``doc_id`` and ``label``, 1 for toxic; nulls are ignored. The model keeps the
    ``max_terms`` terms most associated with the label, alone or combined with another term, and factor
    vectors of length ``rank``. With no labelled documents, every text scores 0.5.
    """
    sample = sample_labelled_features(
        docs, labels, _extract_distinct_terms, "int", max_documents, max_values
    )
    sizes, terms = arrays.from_list_array(sample["features"])
    return ToxicityModel.fit_terms(
        sizes, terms.to_numpy(), sample["label"].to_numpy(), rank, max_terms
    )


def _extract_term_occurrences(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and 32-bit hash of every word and stem."""
    texts = texts.lower()
    words = texts.words(ALPHANUMERIC)
    stem_starts = words.starts[words.ends - words.starts > STEM_BYTES]
    stems = texts.spans(stem_starts, stem_starts + STEM_BYTES)
    hashes = np.concatenate((texts.hashes(words), ~texts.hashes(stems)))
    return np.concatenate((words.owners, stems.owners)), hashes.astype(np.int32)


def _extract_distinct_terms(texts: Texts) -> pa.ListArray:
    return arrays.to_list_array(
        *arrays.distinct_lists(*_extract_term_occurrences(texts), len(texts))
    )


def _select_associated_terms(
    sizes: np.ndarray, terms: np.ndarray, is_toxic: np.ndarray, max_terms: int
) -> np.ndarray:
    """Select the terms most associated with the label, either overall or conditional on another term.

    A group mention may be equally common in toxic and non-toxic texts, yet predictive in those with an insult.
    """
    codes, unique_terms = pd.factorize(terms, sort=True)
    offsets = arrays.sizes_to_offsets(sizes)
    in_toxic = np.repeat(is_toxic == 1, sizes)

    def compute_association(doc_mask: np.ndarray) -> np.ndarray:
        in_subset = np.repeat(doc_mask, sizes)
        doc_freq, toxic_doc_freq = (
            np.bincount(codes[mask], minlength=len(unique_terms))
            for mask in (in_subset, in_subset & in_toxic)
        )
        return _g_statistic(
            toxic_doc_freq, doc_freq, is_toxic[doc_mask].sum(), doc_mask.sum()
        )

    def select_top_significant(scores: np.ndarray, k: int) -> np.ndarray:
        ranked = np.argsort(-scores, kind="stable")[:k]
        return ranked[scores[ranked] >= _MIN_G_STATISTIC]

    multiple_testing_penalty = _expected_max_g_statistic(
        _LEADING_TERMS * len(unique_terms)
    )
    association = compute_association(np.ones(len(sizes), bool))
    for top_term in select_top_significant(association, _LEADING_TERMS):
        has_top_term = (
            np.diff(np.searchsorted(np.flatnonzero(codes == top_term), offsets)) > 0
        )
        association = np.maximum(
            association, compute_association(has_top_term) - multiple_testing_penalty
        )

    frequent = np.argsort(-np.bincount(codes), kind="stable")[:_FREQUENT_TERMS]
    pair_scores = _max_conditional_g_statistic(
        sizes, pd.Index(frequent).get_indexer(codes), is_toxic, len(frequent)
    )
    association[frequent] = np.maximum(
        association[frequent],
        pair_scores - _expected_max_g_statistic(len(frequent) ** 2),
    )
    return unique_terms[select_top_significant(association, max_terms)]


def _max_conditional_g_statistic(
    sizes: np.ndarray, columns: np.ndarray, is_toxic: np.ndarray, n_columns: int
) -> np.ndarray:
    """Return each column's maximum G statistic conditional on another being present. Column -1 is ignored."""
    cooccurrences = np.zeros((2, n_columns, n_columns))
    offsets = arrays.sizes_to_offsets(sizes)
    for batch in arrays.iter_bounded_slices(np.ones_like(sizes), _SAMPLE_DOCUMENTS):
        doc_term_matrix = np.zeros((len(sizes[batch]), n_columns + 1), np.float32)
        doc_term_matrix[
            arrays.parent_indices(sizes[batch]),
            columns[offsets[batch.start] : offsets[batch.stop]],
        ] = 1
        for label, counts in enumerate(cooccurrences):
            class_matrix = doc_term_matrix[is_toxic[batch] == label, :-1]
            counts += class_matrix.T @ class_matrix
    toxic_doc_freq = cooccurrences[1]
    doc_freq = cooccurrences.sum(axis=0)
    return _g_statistic(
        toxic_doc_freq, doc_freq, toxic_doc_freq.diagonal(), doc_freq.diagonal()
    ).max(axis=1, initial=0)


def _expected_max_g_statistic(n_trials: int) -> float:
    """Approximate the maximum G statistic among ``n_trials`` pairs that are independent of the label."""
    return 2 * np.log1p(n_trials)


def _g_statistic(
    toxic_doc_freq: np.ndarray,
    doc_freq: np.ndarray,
    n_toxic: int | np.ndarray,
    n_documents: int | np.ndarray,
) -> np.ndarray:
    """Compute the G-test statistic for independence between each term's presence and the label."""

    def log_likelihood(positives: np.ndarray, total: np.ndarray) -> np.ndarray:
        counts = np.stack((positives, total - positives))
        return np.sum(
            counts * np.log(np.maximum(counts, 1) / np.maximum(total, 1)), axis=0
        )

    alt_log_likelihood = log_likelihood(toxic_doc_freq, doc_freq) + log_likelihood(
        n_toxic - toxic_doc_freq, n_documents - doc_freq
    )
    return 2 * (alt_log_likelihood - log_likelihood(n_toxic, n_documents))
