"""Tests for the array, text and numerical helpers against plain Python reference implementations."""

import re
import subprocess
import sys

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from tests.llm.corpora import make_texts
from tripwright.llm import arrays, solvers
from tripwright.llm.decontamination import BenchmarkIndex
from tripwright.llm.jaccard import Similarity
from tripwright.llm.language_model import Lexicon, Network
from tripwright.llm.licenses import LicenseModel
from tripwright.llm.line_quality import LineQualityModel
from tripwright.llm.repeats import WindowMatcher
from tripwright.llm.tokens import Encoder
from tripwright.llm.toxicity import ToxicityModel

no_deadline = settings(deadline=None)


@no_deadline
@given(st.lists(st.none() | st.text("aab\0é \n\t", max_size=60), max_size=6))
def test_words_are_split_on_whitespace_and_hashed_by_bytes(strings):
    texts = make_texts(strings)
    words = texts.words()
    expected = [re.findall(r"[^ \n\t]+", text or "") for text in strings]
    assert words.per_text.tolist() == [len(tokens) for tokens in expected]
    assert texts.strings(words) == [word for tokens in expected for word in tokens]
    hashes = texts.hashes(words).tolist()
    assert (
        len(set(hashes))
        == len(set(texts.strings(words)))
        == len(set(zip(hashes, texts.strings(words))))
    )


def test_word_hash_is_sensitive_to_block_order():
    first, second = "a" * 8, "b" * 8
    for _ in range(12):
        first, second = first + second, second + first
        texts = make_texts([first, second])
        assert len(set(texts.hashes(texts.words()))) == 2


@no_deadline
@given(st.lists(st.integers(0, 5), max_size=40), st.integers(1, 12))
def test_sliding_argmin_returns_leftmost_minimum(values, width):
    actual = arrays.sliding_argmin(np.array(values, np.uint64) << 40, width)
    starts = range(len(values) - width + 1)
    assert actual.tolist() == [
        values.index(min(values[start : start + width]), start) for start in starts
    ]


@no_deadline
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 30), st.integers(1, 8))))
def test_merged_intervals_preserve_coverage_and_are_not_adjacent(intervals):
    groups, starts, sizes = np.array(intervals, np.int64).reshape(-1, 3).T
    merged = list(zip(*arrays.merge_intervals(groups, starts, starts + sizes)))
    covered = {
        (group, pos)
        for group, start, size in intervals
        for pos in range(start, start + size)
    }
    assert [
        (group, pos) for group, start, end in merged for pos in range(start, end)
    ] == sorted(covered)
    assert not any((group, end) in covered for group, _, end in merged)


@pytest.mark.parametrize("seed", range(5))
def test_non_negative_least_squares_satisfies_kkt_conditions(seed):
    random = np.random.default_rng(seed)
    matrix = random.integers(0, 3, (12, 60)).astype(float)
    target = random.normal(3, 4, 12)
    solution = solvers.non_negative_least_squares(matrix, target)
    negative_gradient = matrix.T @ (target - matrix @ solution)
    assert solution.min() >= 0 and np.count_nonzero(solution) <= 12
    assert (
        negative_gradient.max() < 1e-5
        and np.abs(negative_gradient[solution > 0]).max() < 1e-8
    )


def test_minimize_converges_on_ill_conditioned_quadratic():
    scales = np.logspace(0, 3, 8)
    optimum = np.arange(8.0)
    actual = solvers.minimize(
        lambda x: (scales @ (x - optimum) ** 2, 2 * scales * (x - optimum)), np.zeros(8)
    )
    assert actual == pytest.approx(optimum, abs=1e-3)


def test_classes_sent_to_executors_unpickle_without_tripwright(tmp_path):
    executor_classes = [BenchmarkIndex, Similarity, WindowMatcher, Encoder]
    executor_classes += [
        Lexicon,
        Network,
        LicenseModel,
        LineQualityModel,
        ToxicityModel,
    ]
    script = "import pickle, sys; sys.modules['tripwright'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(executor_classes),
        cwd=tmp_path,
        check=True,
    )
