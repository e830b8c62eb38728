"""Tokenization with a ``tokenizers`` file, using a per-task cache to encode each distinct word only once."""

from __future__ import annotations

import itertools
import os
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers import Tokenizer

from tripwright.llm import arrays
from tripwright.llm.texts import Texts, byte_class

_LETTER = byte_class(rb"[A-Za-z]")
_PUNCTUATION = byte_class(rb"[,.]")

_MAX_CACHED_WORDS = 1 << 20
_WORDS_PER_CALL = 256

# Word-by-word encoding of this text differs if a tokenizer preserves whitespace or merges trailing punctuation.
_PROBE_TEXT = "It's  here, e.g. at 3.50\n\tÉté... (naïve  café).Done "


@dataclass(frozen=True)
class Vocabulary:
    """A serialized tokenizer definition that is shipped to executors, and its end-of-document token ID.

    ``by_words`` enables cached word-by-word encoding, which is several times faster. It requires a tokenizer
    that drops whitespace and never merges a letter with a following comma or full stop; others raise ValueError.
    """

    definition: str = field(repr=False)
    end_id: int
    by_words: bool = False

    def __post_init__(self) -> None:
        if self.by_words:
            expected_ids = (
                Tokenizer.from_str(self.definition)
                .encode(_PROBE_TEXT, add_special_tokens=False)
                .ids
            )
            if Encoder(self).encode(Texts.of(pa.array([_PROBE_TEXT])))[1].tolist() != [
                *expected_ids,
                self.end_id,
            ]:
                raise ValueError("this tokenizer cannot be applied word by word")

    @classmethod
    def load(
        cls,
        filename: str,
        end_id: int,
        by_words: bool = False,
        directory: str | None = None,
    ) -> Vocabulary:
        """Load a tokenizer file from ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
        return cls(
            Path(directory or os.environ["TOKENIZER_DIR"], filename).read_text("utf-8"),
            end_id,
            by_words,
        )


class Encoder:
    """A per-task tokenizer with a bounded word cache."""

    def __init__(self, vocabulary: Vocabulary):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._vocabulary = vocabulary
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._forget()

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count per text and the flattened token IDs, both including end-of-document tokens."""
        token_counts, token_ids = (
            self._encode_words(texts)
            if self._vocabulary.by_words
            else self._encode_whole(texts)
        )
        return token_counts + 1, np.insert(
            token_ids, np.cumsum(token_counts), self._vocabulary.end_id
        )

    def _encode_whole(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        ids_per_text = [
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.strings(
                texts.spans(texts.bounds[:-1], texts.bounds[1:] - 1)
            )
        ]
        return np.fromiter(map(len, ids_per_text), np.int64), np.fromiter(
            itertools.chain(*ids_per_text), "<u4"
        )

    def _encode_words(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        raw_words = texts.words()
        split_points = (
            np.flatnonzero(texts.mask(_LETTER)[:-1] & texts.mask(_PUNCTUATION)[1:]) + 1
        )
        words = texts.spans(
            *(
                np.sort(np.append(edges, split_points), kind="stable")
                for edges in (raw_words.starts, raw_words.ends)
            )
        )
        codes, unique_hashes = pd.factorize(texts.hashes(words))
        first_occurrences = np.flatnonzero(
            arrays.run_start_mask(np.maximum.accumulate(codes))
        )

        if len(self._entries) > _MAX_CACHED_WORDS:
            self._forget()
        n_cached = len(self._entries)
        cache_idx = np.array(
            [
                self._entries.setdefault(key, len(self._entries))
                for key in unique_hashes.tolist()
            ],
            np.int64,
        )
        cache_misses = first_occurrences[cache_idx >= n_cached]
        self._learn(
            texts.strings(
                texts.spans(words.starts[cache_misses], words.ends[cache_misses])
            )
        )

        token_counts = self._sizes[cache_idx][codes]
        starts = arrays.sizes_to_offsets(self._sizes)[cache_idx][codes]
        return (
            arrays.sum_lists(token_counts, words.per_text),
            self._ids[arrays.expand_ranges(starts, token_counts)],
        )

    def _learn(self, words: list[str]) -> None:
        """Encode words in batches and cache their token IDs, using offsets to map tokens back to words."""
        token_counts = [self._sizes]
        token_ids = [self._ids]
        for batch_start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[batch_start : batch_start + _WORDS_PER_CALL]
            encoding = self._tokenizer.encode(" ".join(batch), add_special_tokens=False)
            word_starts = arrays.sizes_to_offsets([len(word) + 1 for word in batch])
            token_counts.append(
                np.diff(
                    np.searchsorted(
                        [start for start, _ in encoding.offsets], word_starts
                    )
                )
            )
            token_ids.append(np.array(encoding.ids, "<u4"))
        self._sizes, self._ids = np.concatenate(token_counts), np.concatenate(token_ids)

    def _forget(self) -> None:
        self._entries: dict[int, int] = {}
        self._sizes, self._ids = np.zeros(0, np.int64), np.zeros(0, "<u4")
