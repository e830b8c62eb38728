"""Document quality scoring with a linear-chain conditional random field (CRF) over lines (Lafferty et al., 2001).

Each line is labelled good or bad. Its emission score is a linear function of its own features and those
of the previous and next lines, and learned transition scores model dependencies between adjacent labels.
A document's score is the length-weighted mean of its lines' marginal probabilities of being good.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tripwright.llm import arrays
from tripwright.llm.frames import Columns, with_text_columns
from tripwright.llm.parameters import Parameters
from tripwright.llm.samples import sample_labelled_features
from tripwright.llm.solvers import minimize
from tripwright.llm.texts import Spans, Texts, byte_class

# Each byte class yields a feature based on the fraction of a line's bytes in that class.
_BYTE_CLASSES = {
    "capitals": byte_class(rb"[A-Z]"),
    "digits": byte_class(rb"[0-9]"),
    "pauses": byte_class(rb"[.,;:]"),
    "exclamations": byte_class(rb"[!?]"),
    "symbols": byte_class(rb"[#*$%&|<>=+~^\\{}\[\]]"),
    "spaces": byte_class(rb"[ \t]"),
}
FEATURES = (
    *_BYTE_CLASSES,
    "length",
    "echoed_words",
    "repeated_words",
    "ends_sentence",
    "is_duplicate",
    "exists",
)

# Count repeated words within chunks of this size; otherwise every long line would look repetitive.
_WORDS_PER_CHUNK = 64

_MAX_LOG_POTENTIAL = 40.0


@dataclass(frozen=True)
class LineQualityModel(Parameters):
    """A line quality CRF, parameterised by its log-potentials.

    ``weights`` has one row each for the `FEATURES` of the previous, current and next line.
    ``transitions[i, j]`` scores label i followed by label j, where 0 is bad and 1 is good.
    """

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit_chains(
        cls,
        features: np.ndarray,
        is_good: np.ndarray,
        is_chain_start: np.ndarray,
        l2_penalty: float = 0.03,
    ) -> LineQualityModel:
        """Maximise the conditional likelihood of labelled lines; ``is_chain_start`` marks each chain's first line."""
        inputs = _with_neighbour_features(features, is_chain_start)
        successors = np.flatnonzero(~is_chain_start)
        observed = np.append(
            is_good @ inputs,
            np.bincount(2 * is_good[successors - 1] + is_good[successors], minlength=4),
        )

        def build_model(params: np.ndarray) -> LineQualityModel:
            return cls(params[:-4].reshape(3, -1), params[-4:].reshape(2, 2))

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            good_probs, transition_counts, log_partition = forward_backward(
                inputs @ params[:-4], build_model(params).transitions, is_chain_start
            )
            expected = np.append(good_probs @ inputs, transition_counts)
            return (
                log_partition - observed @ params + l2_penalty / 2 * params @ params,
                expected - observed + l2_penalty * params,
            )

        return build_model(minimize(objective, np.zeros(len(observed))))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add each document's ``score`` and a ``lines`` array with each line's byte range and ``good`` probability.

        Blank lines are skipped. A text that is null or has no non-blank lines scores 0. Only ``text`` is
        read, so duplicate rows get the same score and ids may be null. Existing columns with the same
        names are overwritten. Empty input returns an empty DataFrame.
        """
        schema = "score double, lines array<struct<start: int, end: int, good: double>>"
        return with_text_columns(docs, self.score_texts, schema)

    def score_texts(self, texts: Texts) -> Columns:
        """Compute ``score`` and ``lines`` for a batch of texts."""
        lines, features = extract_line_features(texts)
        text_indices = lines.owners
        lengths = lines.ends - lines.starts
        is_chain_start = arrays.run_start_mask(text_indices)
        good_probs, _, _ = forward_backward(
            _with_neighbour_features(features, is_chain_start) @ self.weights.ravel(),
            self.transitions,
            is_chain_start,
        )
        total_lengths = np.maximum(1, arrays.sum_lists(lengths, lines.per_text))
        starts = lines.starts - texts.bounds[text_indices]
        return {
            "score": np.minimum(
                1,
                arrays.sum_lists(good_probs * lengths, lines.per_text) / total_lengths,
            ),
            "lines": arrays.to_list_array(
                lines.per_text,
                arrays.to_struct_array(
                    start=starts, end=starts + lengths, good=good_probs
                ),
            ),
        }


def fit_line_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 4000,
    max_lines: int = 200_000,
) -> LineQualityModel:
    """Fit on a random sample of at most ``max_documents`` labelled documents and ``max_lines`` lines.

    ``labels`` has columns ``doc_id`` and ``label`` (1 for good); nulls are ignored. Lines inherit their
    document's label. Every third document is appended to the previous one so that the CRF also sees
    label changes within a chain. If there are no labelled lines, the model scores every line 0.5.
    """

    def extract_flat_features(texts: Texts) -> pa.ListArray:
        lines, features = extract_line_features(texts)
        return arrays.to_list_array(lines.per_text * len(FEATURES), features.ravel())

    sample = sample_labelled_features(
        docs,
        labels,
        extract_flat_features,
        "float",
        max_documents,
        max_lines * len(FEATURES),
    )
    sizes, values = arrays.from_list_array(sample["features"])
    doc_indices = arrays.parent_indices(sizes // len(FEATURES))
    features = values.to_numpy().reshape(-1, len(FEATURES))
    chain_ids = 2 * doc_indices // 3
    return LineQualityModel.fit_chains(
        features,
        sample["label"].to_numpy()[doc_indices],
        arrays.run_start_mask(chain_ids),
    )


def extract_line_features(texts: Texts) -> tuple[Spans, np.ndarray]:
    """Return the spans of the non-blank lines and a matrix with one row of `FEATURES` per line."""
    words = texts.words()
    lines, n_words = texts.lines(words)
    lengths = lines.ends - lines.starts
    word_keys = texts.hashes(words) + np.repeat(arrays.mix64(lines.starts), n_words)
    chunk_ids = (arrays.expand_ranges(0, n_words) // _WORDS_PER_CHUNK).astype(np.uint64)
    last_bytes = texts.data[words.ends[np.cumsum(n_words) - 1] - 1]

    def compute_word_fraction(mask: np.ndarray) -> np.ndarray:
        return arrays.sum_lists(mask.astype(np.int32), n_words) / n_words

    features = {
        **{
            name: np.sqrt(texts.count(byte_set, lines) / lengths)
            for name, byte_set in _BYTE_CLASSES.items()
        },
        "length": np.log(np.minimum(lengths, 4096)) / np.log(4096),
        "echoed_words": compute_word_fraction(~arrays.run_start_mask(word_keys)),
        "repeated_words": compute_word_fraction(
            arrays.has_earlier_duplicate(word_keys + chunk_ids)
        ),
        "ends_sentence": np.isin(last_bytes, list(b'.?"')),
        "is_duplicate": arrays.has_earlier_duplicate(
            texts.hashes(lines) + arrays.mix64(lines.owners)
        ),
        "exists": np.ones(len(lengths)),
    }
    return lines, np.column_stack([features[name] for name in FEATURES]).astype(
        np.float32
    )


def _with_neighbour_features(
    features: np.ndarray, is_chain_start: np.ndarray
) -> np.ndarray:
    prev_features = np.roll(features, 1, axis=0) * ~is_chain_start[:, None]
    next_features = np.roll(features * ~is_chain_start[:, None], -1, axis=0)
    return np.hstack([prev_features, features, next_features], dtype=np.float64)


def forward_backward(
    emission_scores: np.ndarray, transitions: np.ndarray, is_chain_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return each line's probability of being good, the expected transition counts and the log partition function.

    ``emission_scores`` is the log-potential of good relative to bad. Chains are concatenated, and
    ``is_chain_start`` marks the first line of each.
    """
    max_scores = np.maximum(emission_scores, 0)
    emissions = np.exp(
        np.maximum(
            np.stack([-max_scores, emission_scores - max_scores]), -_MAX_LOG_POTENTIAL
        )
    )
    transition_potentials = np.exp(
        transitions.clip(-_MAX_LOG_POTENTIAL, _MAX_LOG_POTENTIAL)
    )
    alpha = (
        _compute_forward_messages(emissions, transition_potentials, is_chain_start)
        * emissions
    )
    beta = _compute_forward_messages(
        emissions[:, ::-1], transition_potentials.T, np.roll(is_chain_start, -1)[::-1]
    )[:, ::-1]

    marginals = alpha * beta
    successors = np.flatnonzero(~is_chain_start)
    pair_marginals = (
        alpha[:, None, successors - 1]
        * transition_potentials[:, :, None]
        * (emissions * beta)[None, :, successors]
    )
    log_partition = np.log(alpha.sum(axis=0)).sum() + max_scores.sum()
    return (
        marginals[1] / marginals.sum(axis=0),
        (pair_marginals / pair_marginals.sum(axis=(0, 1))).sum(axis=2),
        log_partition,
    )


def _compute_forward_messages(
    emissions: np.ndarray, transition_potentials: np.ndarray, is_chain_start: np.ndarray
) -> np.ndarray:
    """Compute each line's incoming forward message over the two labels from the preceding lines in its chain.

    The recursion is a prefix product of 2 x 2 matrices, computed by recursive doubling, so a chain of n lines
    takes log n vectorised steps. A chain's first matrix has identical rows, which makes its messages
    independent of the preceding chains.
    """
    products = (
        np.where(is_chain_start, 1.0, transition_potentials[:, :, None])
        * emissions[None]
    )
    products /= products.sum(axis=(0, 1))
    stride = 1
    max_chain_length = arrays.find_runs(is_chain_start)[1].max(initial=0)
    while stride < max_chain_length:
        left = products[:, :, :-stride]
        right = products[:, :, stride:]
        combined = left[:, :1] * right[:1] + left[:, 1:] * right[1:]
        products[:, :, stride:] = combined / combined.sum(axis=(0, 1))
        stride *= 2
    return np.where(
        is_chain_start,
        1.0,
        transition_potentials.T @ np.roll(products.sum(axis=0), 1, axis=1),
    )
