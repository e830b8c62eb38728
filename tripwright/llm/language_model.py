"""A log-bilinear language model, trained by noise-contrastive estimation (Mnih and Teh, 2012).

The model predicts a vector from the two preceding tokens, and a symbol's logit is the dot product of that
prediction with the symbol's output embedding. Each frequent word has its own symbol. Other words are hashed
by prefix and suffix into shared symbols (shape buckets), whose probability is split in proportion to the
words' smoothed counts in the full training corpus. This gives every word its own probability while keeping
the network size fixed.

Texts are tokenised on ASCII whitespace, with A to Z lowercased and one end token appended per text.
"""

from __future__ import annotations

import functools
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)

from tripwright.llm import arrays
from tripwright.llm.frames import (
    Columns,
    materialize_and_cleanup,
    map_batches,
    with_text_columns,
)
from tripwright.llm.parameters import Parameters, read_arrays, write_arrays
from tripwright.llm.solvers import sigmoid
from tripwright.llm.texts import TEXT_BATCH_BYTES, Texts
from tripwright.plans.lookup import salted_join
from tripwright.sources.scratch import materialize

SMOOTHING = 0.1

_END = 0
_SCORE_SCHEMA = "n_tokens bigint, n_known bigint, base_score double, score double, rare array<bigint>"

# Tasks emit their parameters in shards so that averaging is also distributed across the cluster.
_STATE_PARTS = 512
_STATE_SCHEMA = "part int, tokens bigint, state array<float>"

# Tokens in a group share the same negative samples, so scoring the negatives is a matrix product.
_NEGATIVE_SAMPLING_GROUP_SIZE = 32
_TOKENS_PER_BATCH = 1 << 13


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training schedule.

    Training runs for one epoch, with documents split across phases in proportion to ``phase_shares``.
    In each phase, every task starts from the same parameters and runs gradient descent on its own
    partition in mini-batches of ``step_tokens`` times the phase's share, and the results are averaged.
    The short early phases align the tasks' embedding spaces, which is required for averaging to work.

    At most ``broadcast_words`` word counts are broadcast to tasks; rarer words are looked up with a join.
    """

    frequent_words: int = 1536
    shapes: int = 512
    dimension: int = 24
    noise_symbols: int = 8
    learning_rate: float = 0.1
    step_tokens: int = 256
    phase_shares: tuple[int, ...] = (1, 3, 12)
    broadcast_words: int = 1 << 19


class _Tokens:
    """Token hashes and shape buckets for a batch of texts. A shape hashes a token's first two bytes and last byte."""

    def __init__(self, texts: Texts, n_shapes: int):
        texts = texts.lower()
        words, data = texts.words(), texts.data
        self.per_text = words.per_text + 1
        self.hashes, self.shapes = np.full((2, self.per_text.sum()), _END)
        positions = np.arange(len(words.starts)) + words.owners
        self.hashes[positions] = texts.hashes(words).view(np.int64)
        second_bytes = data[np.minimum(words.starts + 1, words.ends - 1)]
        shape_keys = (
            data[words.starts].astype(np.int32) << 8 | second_bytes
        ) << 8 | data[words.ends - 1]
        self.shapes[positions] = (arrays.mix64(shape_keys) >> 32) * n_shapes >> 32


@dataclass(frozen=True)
class Lexicon(Parameters):
    """A size-limited vocabulary and its counts for use in tasks, sorted by descending frequency.

    Contains every word that occurs at least ``least_count`` times, plus a trailing count of 0 for all others.
    ``masses`` holds each symbol's smoothed count; every shape bucket reserves mass for one unseen word.
    """

    words: pd.Index
    counts: np.ndarray
    least_count: int
    masses: np.ndarray
    n_shapes: int
    total_tokens: int
    distinct_tokens: int

    @classmethod
    def of(cls, counts_df: DataFrame, training: TrainingConfig) -> Lexicon:
        """Build a lexicon from a materialised DataFrame of ``token``, ``shape`` and ``count``."""
        histogram_df = counts_df.groupBy(floor(8 * log2("count"))).agg(
            F.max("count"), count("*")
        )
        min_count = 1
        remaining_capacity = training.broadcast_words
        for _, max_count, n_words in sorted(histogram_df.collect(), reverse=True):
            if (remaining_capacity := remaining_capacity - n_words) < 0:
                min_count = max_count + 1
                break
        top_words = counts_df.where(col("count") >= min_count).toArrow()
        top_words = top_words.sort_by([("count", "descending"), ("token", "ascending")])
        tokens, shapes, top_counts = (
            top_words[name].to_numpy() for name in ("token", "shape", "count")
        )

        shape_totals = np.zeros((training.shapes, 2), np.int64)
        for shape, *totals in (
            counts_df.groupBy("shape").agg(F.sum("count"), count("*")).collect()
        ):
            shape_totals[shape] = totals
        word_masses = top_counts[: training.frequent_words] + SMOOTHING
        shape_masses = (
            shape_totals @ [1, SMOOTHING]
            + SMOOTHING
            - np.bincount(shapes[: len(word_masses)], word_masses, training.shapes)
        )
        masses, (n_tokens, n_distinct) = (
            np.concatenate((shape_masses, word_masses)),
            shape_totals.sum(axis=0).tolist(),
        )
        return cls(
            pd.Index(tokens),
            np.append(top_counts, 0),
            min_count,
            masses,
            len(shape_masses),
            n_tokens,
            n_distinct,
        )

    def look_up(self, tokens: _Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol trigram ending at each token (a 3 x n array) and each token's count (0 if absent)."""
        ranks = self.words.get_indexer(tokens.hashes)
        is_frequent = (ranks >= 0) & (self.n_shapes + ranks < len(self.masses))
        symbols = np.where(is_frequent, self.n_shapes + ranks, tokens.shapes)

        # The previous text's end token also serves as the start-of-text token.
        trigrams = np.stack((np.roll(symbols, 2), np.roll(symbols, 1), symbols))
        trigrams[0, arrays.sizes_to_offsets(tokens.per_text)[:-1]] = symbols[-1]
        return trigrams, self.counts[ranks]


class Network:
    """Model parameters in a single matrix: context embeddings, output embeddings and two rows of position weights.

    Logits are relative to the symbols' unigram distribution, which is also the noise distribution.
    """

    def __init__(self, masses: np.ndarray, state: np.ndarray):
        self.prior = masses / masses.sum()
        state_matrix = state.reshape(2 * len(masses) + 2, -1).astype(np.float32)
        self.vectors = state_matrix[:, :-1].copy()
        self.squared_gradients = state_matrix[:, -1].copy()

    @classmethod
    def untrained(cls, masses: np.ndarray, dimension: int) -> Network:
        """Initialise a network that predicts the unigram distribution regardless of context."""
        network = cls(masses, np.zeros((2 * len(masses) + 2, dimension + 1)))
        network.vectors[: len(masses)] = np.random.default_rng(0).normal(
            0, 0.1, (len(masses), dimension)
        )
        network.vectors[-2:] = network.squared_gradients[:] = 1
        return network

    @property
    def state(self) -> np.ndarray:
        """The parameters and AdaGrad accumulators, flattened into one vector."""
        return np.column_stack((self.vectors, self.squared_gradients)).ravel()

    def predict(self, contexts: np.ndarray) -> np.ndarray:
        """Predict vectors from the two context embeddings. Adding a constant makes coordinate 0 a bias term."""
        predicted = contexts[0] * self.vectors[-2] + contexts[1] * self.vectors[-1]
        predicted[:, 0] += 1
        return predicted

    def logits(self, trigrams: np.ndarray) -> np.ndarray:
        """Return the unnormalised log-probability of each trigram's last symbol given the first two."""
        predicted = self.predict(self.vectors.take(trigrams[:2], axis=0))
        outputs = self.vectors.take(len(self.prior) + trigrams[2], axis=0)
        return (
            np.einsum("nd,nd->n", predicted, outputs) + np.log(self.prior)[trigrams[2]]
        )

    def log_partitions(self) -> np.ndarray:
        """Return the log of the softmax denominator for every pair of context symbols.

        A logit is a sum of one term per context symbol, so a single matrix product gives all denominators.
        """
        contexts, outputs = np.split(self.vectors[:-2], 2)
        lag2_logits, lag1_logits = (
            (contexts * weights) @ outputs.T for weights in self.vectors[-2:]
        )
        lag1_logits += outputs[:, 0] + np.log(self.prior, dtype=np.float32)
        lag2_max = lag2_logits.max(axis=1, keepdims=True)
        lag1_max = lag1_logits.max(axis=1, keepdims=True)
        return (
            np.log(np.exp(lag2_logits - lag2_max) @ np.exp(lag1_logits - lag1_max).T)
            + lag2_max
            + lag1_max.T
        )

    def learn(
        self, trigrams: np.ndarray, noise: np.ndarray, learning_rate: float
    ) -> None:
        """Take one AdaGrad step on the NCE loss. ``noise`` has one row of negative samples per token group."""
        (n_groups, n_negatives), n_tokens, dimension = (
            noise.shape,
            trigrams.shape[1],
            self.vectors.shape[1],
        )
        row_indices = np.concatenate(
            (
                trigrams[:2].ravel(),
                len(self.prior) + trigrams[2],
                len(self.prior) + noise.ravel(),
            )
        )
        embeddings = self.vectors.take(row_indices, axis=0)
        contexts = embeddings[: 2 * n_tokens].reshape(2, -1, dimension)
        positives = embeddings[2 * n_tokens : 3 * n_tokens]
        negatives = embeddings[3 * n_tokens :].reshape(n_groups, n_negatives, dimension)

        # Pad the last group with zero vectors, which contribute no gradient.
        predicted = self.predict(contexts)
        grouped_predictions = np.zeros(
            (n_groups, _NEGATIVE_SAMPLING_GROUP_SIZE, dimension), np.float32
        )
        grouped_predictions.reshape(-1, dimension)[:n_tokens] = predicted
        log_noise_ratio = np.log(n_negatives, dtype=np.float32)
        positive_errors = (
            sigmoid(np.einsum("nd,nd->n", predicted, positives) - log_noise_ratio)[
                :, None
            ]
            - 1
        )
        negative_errors = sigmoid(
            grouped_predictions @ negatives.transpose(0, 2, 1) - log_noise_ratio
        )

        prediction_grads = (
            positive_errors * positives
            + (negative_errors @ negatives).reshape(-1, dimension)[:n_tokens]
        )
        negative_grads = (
            negative_errors.transpose(0, 2, 1) @ grouped_predictions
        ).reshape(-1, dimension)
        context_grads = [prediction_grads * weights for weights in self.vectors[-2:]]
        row_grads = np.vstack(
            [*context_grads, positive_errors * predicted, negative_grads]
        )
        gradient = arrays.scatter_sum(row_indices, row_grads, len(self.vectors))
        gradient[-2:] = np.einsum("pnd,nd->pd", contexts, prediction_grads)

        self.squared_gradients += np.einsum("rd,rd->r", gradient, gradient) / dimension
        self.vectors -= (
            gradient * (learning_rate / np.sqrt(self.squared_gradients))[:, None]
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained network, the materialised ``counts`` of all training tokens, and the lexicon built from them."""

    counts: DataFrame
    lexicon: Lexicon
    network: Network

    @classmethod
    def fit(
        cls, docs: DataFrame, training: TrainingConfig = TrainingConfig()
    ) -> LanguageModel:
        """Count tokens and train on every row, including duplicates.

        A null text contributes only the end token. Empty input gives a uniform distribution over shapes.
        """
        texts_df = docs.select("doc_id", col("text").cast("string"))
        count_tokens = functools.partial(_count_tokens, training.shapes)
        partial_counts_df = map_batches(
            texts_df.select("text"),
            count_tokens,
            "token bigint, shape int, count bigint",
        )
        counts_df = materialize_and_cleanup(
            docs.sparkSession,
            lambda: partial_counts_df.groupBy("token", "shape").agg(
                F.sum("count").alias("count")
            ),
        )
        lexicon = Lexicon.of(counts_df, training)

        network = Network.untrained(lexicon.masses, training.dimension)
        phase_bucket = pmod(
            xxhash64("doc_id", octet_length("text")), lit(sum(training.phase_shares))
        )
        for start, share in zip(
            arrays.sizes_to_offsets(training.phase_shares).tolist(),
            training.phase_shares,
        ):
            train_partition = functools.partial(
                _train_partition, lexicon, network.state, training, share
            )
            states_df = map_batches(
                texts_df.where(phase_bucket.between(start, start + share - 1)),
                train_partition,
                _STATE_SCHEMA,
            )
            mean_state = (
                map_batches(
                    states_df.repartition("part"), _average_states, _STATE_SCHEMA
                )
                .toArrow()
                .sort_by("part")
            )
            if len(mean_state):
                network = Network(
                    lexicon.masses,
                    arrays.from_list_array(mean_state["state"])[1].to_numpy(),
                )
        return cls(counts_df, lexicon, network)

    def store(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory. The counts grow with the corpus, so they are written in parallel."""
        self.counts.write.parquet(f"{path}/counts")
        self.lexicon.store(spark, f"{path}/lexicon")
        write_arrays(spark, f"{path}/network", {"state": self.network.state})

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> LanguageModel:
        """Load a saved model."""
        lexicon = Lexicon.read(spark, f"{path}/lexicon")
        network = Network(
            lexicon.masses, read_arrays(spark, f"{path}/network")["state"]
        )
        return cls(spark.read.parquet(f"{path}/counts"), lexicon, network)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``score`` (log10 probability of the full text) and ``perplexity`` per row.

        For comparison, ``n_known`` counts the tokens seen in training, and ``base_score`` is the log10
        probability under a smoothed unigram model. A null or empty text is scored as just the end token.
        Duplicate rows and rows with a null id each produce an output row; other input columns are ignored.
        """
        score_texts = functools.partial(
            _score_texts, self.lexicon, self.network, self.network.log_partitions()
        )
        scored_df = with_text_columns(
            docs.select("doc_id", "text"), score_texts, _SCORE_SCHEMA
        ).drop("text")
        scored_df = materialize(
            scored_df.withColumn("row", monotonically_increasing_id())
        )

        # Words missing from the lexicon were scored as unseen. Their counts add the same correction to both scores.
        rare_counts_df = self.counts.where(col("count") < self.lexicon.least_count)
        matched_df = salted_join(
            scored_df.select("row", explode("rare").alias("token")),
            rare_counts_df,
            ["token"],
        )
        corrections_df = matched_df.groupBy("row").agg(
            count("*").alias("n_found"),
            F.sum(log10(1 + col("count") / SMOOTHING)).alias("gain"),
        )
        corrected_score = col("score") + zeroifnull("gain")
        return scored_df.join(corrections_df, "row", "left").select(
            "doc_id",
            "n_tokens",
            (col("n_known") + zeroifnull("n_found")).alias("n_known"),
            (col("base_score") + zeroifnull("gain")).alias("base_score"),
            corrected_score.alias("score"),
            F.pow(10.0, -corrected_score / col("n_tokens")).alias("perplexity"),
        )


def _count_tokens(
    n_shapes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        for _, texts in Texts.runs(batch["text"], 8 * TEXT_BATCH_BYTES):
            tokens = _Tokens(texts, n_shapes)
            codes, unique_hashes = pd.factorize(tokens.hashes)
            shapes = np.empty(len(unique_hashes), np.int32)
            shapes[codes] = tokens.shapes
            yield {"token": unique_hashes, "shape": shapes, "count": np.bincount(codes)}


def _train_partition(
    lexicon: Lexicon,
    state: np.ndarray,
    training: TrainingConfig,
    share: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    """Run one training pass over a partition. The RNG is seeded so task retries draw the same negative samples."""
    network = Network(lexicon.masses, state)
    minibatch_size = training.step_tokens * share
    n_tokens = 0
    rng = np.random.default_rng([share, TaskContext.get().partitionId()])
    noise_cdf = np.cumsum(network.prior)[:-1]
    for batch in batches:
        for _, texts in Texts.runs(batch["text"], 2 * TEXT_BATCH_BYTES):
            trigrams, _ = lexicon.look_up(_Tokens(texts, lexicon.n_shapes))
            shuffled_indices = rng.permutation(trigrams.shape[1])
            for minibatch in np.array_split(
                shuffled_indices, -(-len(shuffled_indices) // minibatch_size)
            ):
                uniform_samples = rng.random(
                    (
                        -(-len(minibatch) // _NEGATIVE_SAMPLING_GROUP_SIZE),
                        training.noise_symbols,
                    )
                )
                network.learn(
                    trigrams[:, minibatch],
                    np.searchsorted(noise_cdf, uniform_samples),
                    training.learning_rate,
                )
            n_tokens += len(shuffled_indices)
    if n_tokens:
        shards = np.array_split(network.state, _STATE_PARTS)
        yield {
            "part": range(len(shards)),
            "tokens": [n_tokens] * len(shards),
            "state": shards,
        }


def _average_states(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Average each state shard across tasks, weighted by token count, in a single streaming pass."""
    token_counts = Counter()
    weighted_sums = defaultdict(float)
    for batch in batches:
        for shard_id, n_tokens, state in zip(
            batch["part"].to_pylist(), batch["tokens"].to_pylist(), batch["state"]
        ):
            token_counts[shard_id] += n_tokens
            weighted_sums[shard_id] += np.float64(n_tokens) * state.values.to_numpy()
    if token_counts:
        means = [
            weighted_sums[shard_id] / n_tokens
            for shard_id, n_tokens in token_counts.items()
        ]
        yield {
            "part": list(token_counts),
            "tokens": list(token_counts.values()),
            "state": means,
        }


def _score_texts(
    lexicon: Lexicon, network: Network, log_partitions: np.ndarray, texts: Texts
) -> Columns:
    tokens = _Tokens(texts, lexicon.n_shapes)
    trigrams, counts = lexicon.look_up(tokens)
    chunks = np.array_split(trigrams, -(-len(counts) // _TOKENS_PER_BATCH), axis=1)
    symbol_log_probs = np.concatenate(
        [network.logits(chunk) - log_partitions[chunk[0], chunk[1]] for chunk in chunks]
    )
    log10_smoothed_counts = np.log10(counts + SMOOTHING)
    total_mass = lexicon.total_tokens + SMOOTHING * (lexicon.distinct_tokens + 1)
    log10_word_given_symbol = (
        log10_smoothed_counts - np.log10(lexicon.masses)[trigrams[2]]
    )
    n_known = arrays.sum_lists(np.sign(counts), tokens.per_text)
    return {
        "n_tokens": tokens.per_text,
        "n_known": n_known,
        "base_score": arrays.sum_lists(
            log10_smoothed_counts - np.log10(total_mass), tokens.per_text
        ),
        "score": arrays.sum_lists(
            symbol_log_probs / np.log(10) + log10_word_given_symbol, tokens.per_text
        ),
        "rare": arrays.to_list_array(
            tokens.per_text - n_known, tokens.hashes[counts == 0]
        ),
    }
