"""Licence scanning with a trained paragraph classifier.

A multinomial logistic regression over word unigrams and bigrams classifies each paragraph as a licence
family, an unknown licence, or no licence. Probabilities are calibrated on a holdout set. A family is
assigned to a document only if the paragraph is also similar to one of that family's templates.
"""

from __future__ import annotations

import itertools
import random
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    coalesce,
    col,
    octet_length,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tripwright.llm import arrays, license_texts
from tripwright.llm.frames import Columns, with_text_columns
from tripwright.llm.parameters import Parameters
from tripwright.llm.samples import sample_by_hash
from tripwright.llm.solvers import log_softmax, minimize
from tripwright.llm.texts import (
    ALPHANUMERIC,
    Spans,
    Texts,
    find_ngram_starts,
    hash_ngrams,
)

NONE, UNKNOWN = "none", "unknown"
_NONE_CLASS = 0
_UNKNOWN_CLASS = 1
_FIRST_FAMILY = 2

# Lines up to this length may be part of a hard-wrapped paragraph.
_WRAPPED_LINE_BYTES = 120
_PARAGRAPHS_PER_BATCH = 1024

_FINDING_SCHEMA = "struct<start: int, end: int, family: string, probability: double, similarity: double, confirmed: boolean>"


@dataclass(frozen=True)
class LicenseModel(Parameters):
    """A licence classifier. ``weights`` has one column per class, one row per known n-gram and a final bias row.

    ``templates`` has one column per template, with uniform weights over its n-grams that sum to one.
    """

    classes: tuple[str, ...]
    ngrams: pd.Index
    weights: np.ndarray
    templates: np.ndarray
    template_classes: np.ndarray

    @classmethod
    def fit_examples(
        cls,
        templates: Mapping[str, Sequence[str]],
        negatives: Sequence[str],
        examples_per_class: int = 200,
        l2_penalty: float = 0.1,
    ) -> LicenseModel:
        """Fit on ``examples_per_class`` augmented copies of each family's templates and on negative paragraphs."""
        classes = (NONE, UNKNOWN, *templates)
        unknown_declarations = license_texts.build_declarations(
            license_texts.OTHER_LICENSE_NAMES
        )
        texts_by_class = [
            license_texts.HARD_NEGATIVES,
            unknown_declarations,
            *templates.values(),
        ]
        ngrams = pd.Index(
            np.unique(
                _extract_paragraph_ngrams(
                    _as_paragraphs(itertools.chain(*texts_by_class))
                )[2]
            )
        )

        def extract_features(examples: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
            return _extract_known_ngrams(_as_paragraphs(examples), ngrams)[1:]

        sizes, ngram_indices = extract_features(
            list(itertools.chain(*templates.values()))
        )
        template_weights = np.zeros((len(ngrams), len(sizes)), np.float32)
        template_weights[ngram_indices, arrays.parent_indices(sizes)] = np.repeat(
            1 / sizes, sizes
        )
        template_classes = _FIRST_FAMILY + arrays.parent_indices(
            [len(family) for family in templates.values()]
        )

        # The corpus contains real licence notices, which must be excluded from the negative examples.
        negatives = random.Random(0).sample(
            list(negatives), min(len(negatives), 10 * examples_per_class)
        )
        negatives = list(
            itertools.compress(
                negatives,
                _compute_template_similarities(
                    *extract_features(negatives), template_weights
                ).max(axis=1)
                < 0.6,
            )
        )
        examples, labels = zip(
            *_augment_examples(texts_by_class, negatives, examples_per_class)
        )
        labels, is_train = (
            np.array(labels),
            np.random.default_rng(0).random(len(labels)) < 0.8,
        )
        train_features, holdout_features = (
            extract_features(list(itertools.compress(examples, mask)))
            for mask in (is_train, ~is_train)
        )
        weights = _fit_weights(
            *train_features, labels[is_train], (len(ngrams), len(classes)), l2_penalty
        )
        return cls(
            classes,
            ngrams,
            _calibrate(weights, *holdout_features, labels[~is_train]),
            template_weights,
            template_classes,
        )

    def scan(
        self, docs: DataFrame, min_probability: float = 0.5, min_similarity: float = 0.7
    ) -> DataFrame:
        """Classify every paragraph of every text, in one pass without a shuffle.

        ``findings`` lists the paragraphs whose probability of declaring a licence exceeds 0.5, with their
        byte ranges. The family is `UNKNOWN` unless one reaches ``min_probability``. A finding is
        ``confirmed`` if the paragraph contains at least a ``min_similarity`` fraction of the n-grams in one
        of that family's templates. Also adds ``n_paragraphs``, the confirmed ``licenses`` in alphabetical
        order, and ``license``: the most probable confirmed family (ties go to the last by name), falling
        back to `UNKNOWN` if there are only unconfirmed findings and `NONE` if there are no findings.

        A null or empty text has no paragraphs. Only ``text`` is read, so duplicate rows get the same result
        and ids may be null. Existing columns with the same names are overwritten. Empty input returns an
        empty DataFrame.
        """
        schema = f"n_paragraphs bigint, findings array<{_FINDING_SCHEMA}>"
        scanned_df = with_text_columns(
            docs,
            lambda texts: self.scan_texts(texts, min_probability, min_similarity),
            schema,
        )
        confirmed = F.filter("findings", lambda finding: finding["confirmed"])
        keyed_by_probability = transform(
            confirmed,
            lambda finding: struct(finding["probability"], finding.alias("finding")),
        )
        fallback = when(size("findings") > 0, UNKNOWN).otherwise(NONE)
        return scanned_df.withColumns(
            {
                "licenses": sort_array(array_distinct(confirmed["family"])),
                "license": coalesce(
                    array_max(keyed_by_probability)["finding"]["family"], fallback
                ),
            }
        )

    def scan_texts(
        self, texts: Texts, min_probability: float, min_similarity: float
    ) -> Columns:
        """Compute ``n_paragraphs`` and ``findings`` for a batch of texts."""
        paragraphs, sizes, ngram_indices = _extract_known_ngrams(texts, self.ngrams)
        probabilities = np.exp(log_softmax(_logits(self.weights, sizes, ngram_indices)))
        candidates = np.flatnonzero(probabilities[:, _NONE_CLASS] < 0.5)
        family_probabilities = probabilities[candidates, _FIRST_FAMILY:]
        is_confident = family_probabilities.max(axis=1) >= min_probability
        classes = np.where(
            is_confident,
            _FIRST_FAMILY + family_probabilities.argmax(axis=1),
            _UNKNOWN_CLASS,
        )

        candidate_ngram_indices = ngram_indices[
            arrays.expand_ranges(
                arrays.sizes_to_offsets(sizes)[candidates], sizes[candidates]
            )
        ]
        template_similarities = _compute_template_similarities(
            sizes[candidates], candidate_ngram_indices, self.templates
        )
        similarity = (
            (template_similarities * (self.template_classes == classes[:, None]))
            .max(axis=1)
            .astype(float)
            .round(4)
        )
        text_indices = paragraphs.owners[candidates]
        findings = arrays.to_struct_array(
            start=paragraphs.starts[candidates] - texts.bounds[text_indices],
            end=paragraphs.ends[candidates] - texts.bounds[text_indices],
            family=pa.array(self.classes).take(classes),
            probability=probabilities[candidates, classes],
            similarity=similarity,
            confirmed=is_confident & (similarity >= min_similarity),
        )
        findings_per_text = np.bincount(text_indices, minlength=len(texts))
        return {
            "n_paragraphs": paragraphs.per_text,
            "findings": arrays.to_list_array(findings_per_text, findings),
        }


def fit_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] | None = None,
    max_documents: int = 200,
    max_document_bytes: int = 20_000,
) -> LicenseModel:
    """Train a licence classifier with ``templates`` as positive examples and corpus paragraphs as negatives.

    Negatives come from a random sample of at most ``max_documents`` texts of up to ``max_document_bytes`` each.
    """
    short_docs_df = docs.select(col("text").cast("string")).where(
        octet_length("text") <= max_document_bytes
    )
    sample_df = sample_by_hash(short_docs_df, "text", max_documents, about=docs.count())
    texts = Texts.of(sample_df.toArrow()["text"].combine_chunks())
    paragraphs, _, _ = _extract_paragraph_ngrams(texts)
    return LicenseModel.fit_examples(
        templates or license_texts.build_standard_templates(), texts.strings(paragraphs)
    )


def _extract_paragraph_ngrams(texts: Texts) -> tuple[Spans, np.ndarray, np.ndarray]:
    """Return the paragraph spans, plus the paragraph index and hash of each unigram and bigram.

    A paragraph ends at a line that exceeds the wrap length, ends a sentence, or precedes a line without words.
    """
    words = texts.words(ALPHANUMERIC)
    lines, n_words = texts.lines(words)
    is_paragraph_end = (lines.ends - lines.starts > _WRAPPED_LINE_BYTES) | np.isin(
        texts.data[lines.ends - 1], list(b".!?")
    )
    is_paragraph_start = arrays.run_start_mask(lines.owners)
    is_paragraph_start[1:] |= is_paragraph_end[:-1] | (
        lines.starts[1:] > lines.ends[:-1] + 1
    )
    paragraphs = texts.spans(
        lines.starts[is_paragraph_start], lines.ends[np.roll(is_paragraph_start, -1)]
    )

    paragraph_indices = np.repeat(np.cumsum(is_paragraph_start) - 1, n_words)
    unigrams = texts.lower().hashes(words)
    bigram_starts = find_ngram_starts(paragraph_indices, 2)
    return (
        paragraphs,
        np.append(paragraph_indices, paragraph_indices[bigram_starts]),
        np.append(unigrams, hash_ngrams(unigrams, 2)[bigram_starts]),
    )


def _extract_known_ngrams(
    texts: Texts, ngrams: pd.Index
) -> tuple[Spans, np.ndarray, np.ndarray]:
    """Return the paragraph spans and each paragraph's distinct known n-grams, as list sizes and flat indices."""
    paragraphs, paragraph_indices, hashes = _extract_paragraph_ngrams(texts)
    ngram_indices = ngrams.get_indexer(hashes)
    return paragraphs, *arrays.distinct_lists(
        paragraph_indices[ngram_indices >= 0],
        ngram_indices[ngram_indices >= 0],
        len(paragraphs.starts),
    )


def _as_paragraphs(examples: Iterable[str]) -> Texts:
    return Texts.of(
        pa.array([example.replace("\n", " ") for example in examples], pa.string())
    )


def _logits(
    weights: np.ndarray, sizes: np.ndarray, ngram_indices: np.ndarray
) -> np.ndarray:
    return arrays.sum_lists(weights.take(ngram_indices, axis=0), sizes) + weights[-1]


def _compute_template_similarities(
    sizes: np.ndarray, ngram_indices: np.ndarray, templates: np.ndarray
) -> np.ndarray:
    """Return the fraction of each template's n-grams contained in each paragraph."""
    similarities = np.zeros((len(sizes), templates.shape[1]), np.float32)
    offsets = arrays.sizes_to_offsets(sizes)
    for batch in arrays.iter_bounded_slices(np.ones_like(sizes), _PARAGRAPHS_PER_BATCH):
        multi_hot = np.zeros((len(sizes[batch]), len(templates)), np.float32)
        multi_hot[
            arrays.parent_indices(sizes[batch]),
            ngram_indices[offsets[batch.start] : offsets[batch.stop]],
        ] = 1
        similarities[batch] = multi_hot @ templates
    return similarities


def _augment_examples(
    texts_by_class: Sequence[Sequence[str]],
    negatives: Sequence[str],
    examples_per_class: int,
) -> Iterator[tuple[str, int]]:
    """Yield labelled negatives, then each class's texts with random word deletion and context to mimic real data."""
    rng = random.Random(0)
    yield from ((paragraph, _NONE_CLASS) for paragraph in negatives)
    for label, sentences in enumerate(texts_by_class):
        for sentence in itertools.islice(
            itertools.cycle(sentences), max(examples_per_class, len(sentences))
        ):
            words = sentence.split()
            if len(words) > 12:
                del words[rng.randrange(len(words))]
            context = (
                [rng.choice(negatives)] if negatives and rng.random() < 0.4 else []
            )
            yield " ".join([*context, *words]), label


def _cross_entropy(logits: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the summed cross-entropy loss and its gradient with respect to the logits."""
    log_probabilities = log_softmax(logits)
    one_hot = np.eye(logits.shape[1])[labels]
    return -np.sum(log_probabilities * one_hot), np.exp(log_probabilities) - one_hot


def _fit_weights(
    sizes: np.ndarray,
    ngram_indices: np.ndarray,
    labels: np.ndarray,
    shape: tuple[int, int],
    l2_penalty: float,
) -> np.ndarray:
    example_indices = arrays.parent_indices(sizes)

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        loss, logit_grads = _cross_entropy(
            _logits(weights, sizes, ngram_indices), labels
        )
        gradient = arrays.scatter_sum(
            ngram_indices, logit_grads.take(example_indices, axis=0), len(weights)
        )
        gradient[-1] = logit_grads.sum(axis=0)
        return (
            loss + l2_penalty / 2 * np.sum(weights**2),
            gradient + l2_penalty * weights,
        )

    return minimize(objective, np.zeros((shape[0] + 1, shape[1])))


def _calibrate(
    weights: np.ndarray,
    sizes: np.ndarray,
    ngram_indices: np.ndarray,
    labels: np.ndarray,
) -> np.ndarray:
    """Fit temperature scaling and an unknown-class bias on holdout examples, and return the calibrated weights."""
    logits = _logits(weights, sizes, ngram_indices)
    is_unknown = np.arange(weights.shape[1]) == _UNKNOWN_CLASS

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, logit_grads = _cross_entropy(
            (1 + params[0]) * logits + params[1] * is_unknown, labels
        )
        return (
            loss + params @ params / 2,
            np.array([np.sum(logit_grads * logits), np.sum(logit_grads * is_unknown)])
            + params,
        )

    scale_delta, unknown_bias = minimize(objective, np.zeros(2))
    calibrated = (1 + scale_delta) * weights
    calibrated[-1] += unknown_bias * is_unknown
    return calibrated
