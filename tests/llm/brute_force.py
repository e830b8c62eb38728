"""Pure Python reference implementations of the corpus operators, for small lists of ``(doc_id, text)``."""

import itertools
import math
import re
from collections import Counter, defaultdict

NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+"
ALPHANUMERIC_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def tokenize_lowercase(text, pattern=NON_WHITESPACE_PATTERN):
    return re.findall(pattern, (text or "").encode().lower().decode())


def ngrams(words, size):
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def compute_quality_metrics(text):
    """Count words, characters in words, symbols, duplicate lines and words covered by repeated 8-grams."""
    words = re.findall(NON_WHITESPACE_PATTERN, text or "")
    lines = [
        line
        for line in (text or "").split("\n")
        if re.search(NON_WHITESPACE_PATTERN, line)
    ]
    word_ngrams = ngrams(words, 8)
    ngram_counts = Counter(word_ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(word_ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def shingle_set(text, shingle_size):
    words = tokenize_lowercase(text)
    return set(ngrams(words, min(shingle_size, len(words)))) if words else set()


def find_similar_pairs(sets, threshold_percent):
    """Yield the indices and intersection size of each overlapping pair that meets the Jaccard threshold."""
    for left, right in itertools.combinations(range(len(sets)), 2):
        overlap = len(sets[left] & sets[right])
        if overlap and 100 * overlap >= threshold_percent * (
            len(sets[left]) + len(sets[right]) - overlap
        ):
            yield left, right, overlap


def components(docs, shingle_size, threshold_percent):
    shingle_sets = [shingle_set(text, shingle_size) for _, text in docs]
    clusters = [{i} for i in range(len(docs))]
    for left, right, _ in find_similar_pairs(shingle_sets, threshold_percent):
        if clusters[left] is not clusters[right]:
            merged = clusters[left] | clusters[right]
            for i in merged:
                clusters[i] = merged
    doc_ids = [doc_id for doc_id, _ in docs]
    component_ids = [
        min((doc_ids[i] for i in cluster if doc_ids[i] is not None), default=None)
        for cluster in clusters
    ]
    return list(zip(doc_ids, map(len, shingle_sets), component_ids))


def remove_duplicate_spans(docs, length):
    """Yield each document's ID, removed byte ranges and remaining bytes."""
    encoded_texts = [(text or "").encode() for _, text in docs]
    hash_counts = Counter(
        hash(data[start : start + length])
        for data in encoded_texts
        for start in range(len(data) - length + 1)
    )
    for (doc_id, _), data in zip(docs, encoded_texts):
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if hash_counts[hash(data[start : start + length])] > 1:
                removal_mask[start : start + length] = b"\1" * length
        spans = tuple(match.span() for match in re.finditer(b"\1+", removal_mask))
        yield doc_id, spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


def compute_contamination(docs, benchmark_items, ngram_size):
    """Yield each document's ID, word count, contaminated word positions and matching benchmark item IDs."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark_items:
        words = tokenize_lowercase(text, ALPHANUMERIC_PATTERN)
        for ngram in ngrams(words, min(ngram_size, len(words))) if words else ():
            item_ids_by_ngram[ngram].add(item_id)
    lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in docs:
        words, matched_positions, matched_item_ids = (
            tokenize_lowercase(text, ALPHANUMERIC_PATTERN),
            set(),
            set(),
        )
        for length in lengths:
            for start, ngram in enumerate(ngrams(words, length)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids_by_ngram[ngram]
        yield doc_id, len(words), matched_positions, tuple(
            sorted(str(item_id) for item_id in matched_item_ids if item_id is not None)
        )


def compute_unigram_scores(docs, training_texts):
    """Yield each document's ID, token count, in-vocabulary count, total training tokens and smoothed log10 probability."""
    training_counts = Counter(
        token for text in training_texts for token in [*tokenize_lowercase(text), None]
    )
    total = training_counts.total()
    for doc_id, text in docs:
        frequencies = [
            training_counts[token] for token in [*tokenize_lowercase(text), None]
        ]
        score = sum(
            math.log10((count + 0.1) / (total + 0.1 * (len(training_counts) + 1)))
            for count in frequencies
        )
        yield doc_id, len(frequencies), sum(
            count > 0 for count in frequencies
        ), total, score
