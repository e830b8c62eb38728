"""Tests for the rule-based quality report. The low-quality texts are synthetic."""

from dataclasses import replace
from random import Random

import pytest

from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import documents, make_edge_case_documents, prose
from tripwright.llm.quality_rules import (
    BASE_POLICY,
    CURRENT_POLICY,
    RULES,
    QualityReport,
    Policy,
    Rule,
)

CLEAN_TEXT = prose(Random(2), 200)
SAMPLES = {
    "clean": CLEAN_TEXT,
    "too_short": prose(Random(3), 19),
    "repetitive": (CLEAN_TEXT.replace("\n", " ") + " ") * 2,
    "symbol_heavy": CLEAN_TEXT.replace(" ", "# "),
    "shouting": CLEAN_TEXT.upper(),
    "stuttering": " ".join(word for word in CLEAN_TEXT.split() for _ in range(3)),
    "duplicate_lines": CLEAN_TEXT + "\nsubscribe" * 6,
}


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory):
    docs = documents(spark, list(enumerate(SAMPLES.values())))
    return QualityReport.of(docs).store(f"{tmp_path_factory.mktemp('rules')}/ledger")


def test_quality_metrics_match_brute_force(either_spark):
    rows = make_edge_case_documents() + list(
        enumerate([*SAMPLES.values(), "w " * 8, "w " * 9])
    )
    metrics_df = QualityReport.of(documents(either_spark, rows)).rows
    actual = metrics_df.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert_same_rows(
        actual,
        [(doc_id, *brute_force.compute_quality_metrics(text)) for doc_id, text in rows],
    )


def test_each_rule_violation_sets_only_its_own_failure_bit(ledger):
    for name, row in zip(SAMPLES, ledger.verdicts().orderBy("doc_id").collect()):
        failed_rules = [
            rule.name for bit, rule in enumerate(RULES) if row.failure_bits >> bit & 1
        ]
        assert failed_rules == ([] if name == "clean" else [name])
        assert row.kept == (name in ("clean", "duplicate_lines"))


def test_ablations_match_policy_with_rule_removed(ledger):
    def count_kept(policy):
        return ledger.rows.where(ledger.keeps(policy)).count()

    strict = replace(CURRENT_POLICY, tolerance=0)
    for row in ledger.ablations(strict).collect():
        other_rules = (
            tuple(name for name in names if name != row.rule)
            for names in (strict.fatal, strict.minor)
        )
        assert (
            row.n_regained
            == count_kept(Policy("without", *other_rules)) - count_kept(strict)
            == row.n_failed
            == (row.rule in SAMPLES)
        )


def test_compares_policy_versions_using_stored_failure_bits(ledger):
    changes = ledger.compare(BASE_POLICY, CURRENT_POLICY).drop("n_words")
    assert_same_rows(changes, [(True, True, 2), (True, False, 3), (False, False, 2)])


def test_reloaded_report_preserves_its_rules(spark, tmp_path):
    rules = [
        Rule(f"over_{limit}", f"n_words > nullif({limit}, 0)") for limit in range(63)
    ]
    QualityReport.of(documents(spark, [(1, CLEAN_TEXT)]), rules).store(
        f"{tmp_path}/old"
    )
    report = QualityReport.read(spark, f"{tmp_path}/old")
    assert [
        report.verdicts(Policy("v0", (name,))).first().kept
        for name in ("over_0", "over_62")
    ] == [True, False]
    with pytest.raises(ValueError, match="no bits for"):
        report.verdicts(CURRENT_POLICY)


def test_empty_input_returns_empty_report(spark):
    report = QualityReport.of(documents(spark, []))
    assert report.verdicts().collect() == report.ablations().collect() == []
