"""Tests for duplicate span removal against a brute-force reference that counts every window."""

from random import Random

import numpy as np
import pytest

from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_passed_through,
    documents,
    make_near_duplicate,
    make_edge_case_documents,
    prose,
)
from tripwright import settings
from tripwright.llm.frames import map_groups
from tripwright.llm.repeats import BucketPointers, remove_repeats


def check(spark, rows, min_bytes, **options):
    result = remove_repeats(documents(spark, rows), min_bytes, **options).collect()
    actual = [
        (row.doc_id, tuple(map(tuple, row.spans)), bytes(row.kept_bytes))
        for row in result
    ]
    assert_same_rows(actual, brute_force.remove_duplicate_spans(rows, min_bytes))
    return result


def test_matches_reference_on_injected_duplicates_and_edge_cases(spark):
    random = Random(5)
    rows = make_edge_case_documents()
    longest = max((text or "" for _, text in rows), key=len)
    at_threshold, below_threshold = (
        "".join(random.choices("abcdefgh", k=size)) for size in (400, 399)
    )
    original = prose(random, 600)
    repeated = prose(random, 100)
    texts = [
        f"1{at_threshold}2",
        f"3{at_threshold}4",
        f"1{below_threshold}2",
        f"3{below_threshold}4",
        f"{repeated} between {repeated}",
    ]
    texts += [make_near_duplicate(random, original, 4) for _ in range(6)]
    texts += [longest[56_000:59_000], longest[-450:], "b" * 400, "c" * 401]
    texts += [
        (passage := prose(random, 100))[:250],
        passage[250:],
        passage.replace(passage[:250], passage[:250] + "\n"),
    ]
    result = check(spark, rows + list(enumerate(texts)), 400)
    assert_passed_through(result[0], "spans", "kept_bytes", "kept_text")
    kept_text_by_id = {row.doc_id: row.kept_text for row in result}
    assert (kept_text_by_id[0], kept_text_by_id[2], kept_text_by_id[-1]) == (
        "12",
        texts[2],
        None,
    )


@pytest.mark.parametrize(
    ("min_bytes", "max_bucket"), [(8, 10_000), (13, 10_000), (14, 3), (23, 40)]
)
def test_matches_reference_on_random_small_alphabet_texts(spark, min_bytes, max_bucket):
    random = Random(min_bytes)
    alphabet = "abcd" if min_bytes < 10 else "ab"
    rows = [
        (doc_id, "".join(random.choices(alphabet, k=random.randrange(90))))
        for doc_id in range(150)
    ]
    check(spark, rows, min_bytes, max_bucket=max_bucket)


def test_removes_high_frequency_passage(strained_spark):
    random = Random(6)
    passage = prose(random, 75)
    rows = [
        (n, prose(random, 30) + passage * (n % 3 == 0) + prose(random, 30))
        for n in range(210)
    ]
    check(strained_spark, rows + make_edge_case_documents(300), 400, max_bucket=2)


def test_skewed_window_is_matched_in_slices(spark, monkeypatch):
    session, grouping_keys = spark.newSession(), []
    session.conf.set(settings.HEAVY_ROWS_KEY, "2")
    session.conf.set(settings.PARALLELISM_KEY, "12")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1")

    def spy_map_groups(rows, keys, *args):
        grouping_keys.append(keys)
        return map_groups(rows, keys, *args)

    monkeypatch.setattr("tripwright.llm.repeats.map_groups", spy_map_groups)
    random = Random(16)
    rows = [
        (doc_id, "all rights reserved" + "".join(random.choices("abcdefgh", k=3)))
        for doc_id in range(300)
    ]
    check(session, rows, 19, max_bucket=2)
    assert ["part", "slice"] in grouping_keys


def test_span_boundary_inside_multibyte_character_leaves_valid_text(spark):
    middle = "abcdefghijklmnop"
    result = check(spark, [(1, f"xé{middle}äy"), (2, f"x©{middle}öy")], 16)
    assert {row.kept_text for row in result} == {"xy"}


def test_empty_input_returns_no_rows(spark):
    check(spark, [], 400)


def test_bucket_pointers_match_suffix_array_order():
    text = bytes(Random(7).choices(b"ab", k=300)) + bytes(range(1, 40))
    suffixes = BucketPointers(np.frombuffer(text, np.uint8))
    suffixes.deepen(32, len(text) - np.arange(len(text)))
    assert np.argsort(suffixes.pointers).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
