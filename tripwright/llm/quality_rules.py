"""Heuristic quality filtering based on a per-document bitmask of failed rules.

Scanning the text is the only expensive step, so it runs once: every rule is evaluated on every document,
and the quality report stores the measurements and one bit per failed rule. Policy evaluation, policy
comparison and ablations then only need bitwise operations on the report.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bitwise_not,
    col,
    count,
    expr,
    getbit,
    lit,
    posexplode,
    when,
)

from tripwright.llm import arrays
from tripwright.llm.frames import Columns, with_text_columns
from tripwright.llm.texts import (
    Spans,
    Texts,
    byte_class,
    find_ngram_starts,
    hash_ngrams,
)

REPEAT_WINDOW_WORDS = 8

# Byte-level measurements. Characters are counted by their UTF-8 lead byte; non-ASCII ones count as letters.
_BYTE_COUNTS = {
    "word_chars": byte_class(rb"[^\x20\x09-\x0D\x80-\xBF]"),
    "n_symbols": byte_class(rb"[#*$%&|<>]"),
    "n_letters": byte_class(rb"[A-Za-z\xC0-\xFF]"),
    "n_capitals": byte_class(rb"[A-Z]"),
}
MEASUREMENTS = (
    "n_words",
    *_BYTE_COUNTS,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_echo_words",
)


@dataclass(frozen=True)
class Rule:
    """A named SQL predicate over `MEASUREMENTS` that is true for documents that fail the rule."""

    name: str
    fails_if: str


@dataclass(frozen=True)
class Policy:
    """A filter policy that keeps documents failing no ``fatal`` rules and at most ``tolerance`` ``minor`` rules."""

    version: str
    fatal: tuple[str, ...]
    minor: tuple[str, ...] = ()
    tolerance: int = 0


RULES = (
    Rule("too_short", "n_words < 20"),
    Rule("repetitive", "100 * n_repeat_words > 30 * n_words"),
    Rule("symbol_heavy", "100 * n_symbols > 25 * n_words"),
    Rule("shouting", "100 * n_capitals > 60 * n_letters"),
    Rule("stuttering", "100 * n_echo_words > 40 * n_words"),
    Rule("duplicate_lines", "100 * n_dup_lines > 30 * n_lines"),
    Rule("odd_word_length", "word_chars < 3 * n_words OR word_chars > 12 * n_words"),
    Rule("few_letters", "100 * n_letters < 60 * word_chars"),
    Rule("too_long", "n_words > 100000"),
)

BASE_POLICY = Policy("v1", fatal=("too_short", "repetitive"))
CURRENT_POLICY = Policy(
    "v2",
    fatal=(*BASE_POLICY.fatal, "symbol_heavy", "shouting", "stuttering"),
    minor=("duplicate_lines", "odd_word_length", "few_letters", "too_long"),
    tolerance=1,
)


@dataclass(frozen=True)
class QualityReport:
    """Rule evaluation results with one row per document: ``doc_id``, `MEASUREMENTS` and ``failure_bits``.

    Rule names are stored in the ``failure_bits`` column metadata, so a saved report remains readable
    after the rule list changes.
    """

    rows: DataFrame

    @classmethod
    def of(cls, docs_df: DataFrame, rules: Sequence[Rule] = RULES) -> QualityReport:
        """Compute measurements on each full text and evaluate all rules in one pass, without a shuffle.

        Words are split on ASCII whitespace. ``n_repeat_words`` counts words covered by 8-grams that occur
        more than once in the text, ``n_echo_words`` counts words equal to the previous word, and
        ``n_dup_lines`` counts non-blank lines that duplicate an earlier line.

        All measurements are zero for null or empty text. Duplicate rows and rows with a null ID each
        produce their own output row. Extra columns are ignored, and a rule that evaluates to null passes.
        """
        names = [rule.name for rule in rules]
        if len(names) > 63 or len(set(names)) < len(names):
            raise ValueError(
                "a ledger holds at most 63 rules, and their names must differ"
            )
        schema = ", ".join(f"{name} bigint" for name in MEASUREMENTS)
        measurements_df = with_text_columns(
            docs_df.select("doc_id", "text"), _compute_measurements, schema
        )
        failure_flags = (
            when(expr(rule.fails_if), 1 << bit).otherwise(0)
            for bit, rule in enumerate(rules)
        )
        failure_bits = sum(failure_flags, lit(0).cast("bigint")).alias(
            "failure_bits", metadata={"rules": names}
        )
        return cls(measurements_df.select("doc_id", *MEASUREMENTS, failure_bits))

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> QualityReport:
        """Load a saved report from Parquet."""
        return cls(spark.read.parquet(path))

    def store(self, path: str) -> QualityReport:
        """Write the report to a new directory and return a report backed by the written files."""
        self.rows.write.parquet(path)
        return QualityReport.read(self.rows.sparkSession, path)

    @property
    def rule_names(self) -> list[str]:
        """Rule names, ordered by bit position."""
        return self.rows.schema["failure_bits"].metadata["rules"]

    def keeps(self, policy: Policy, failure_bits: Column | None = None) -> Column:
        """Return a predicate for documents that pass the policy. ``failure_bits`` defaults to the report's column."""
        failure_bits = col("failure_bits") if failure_bits is None else failure_bits
        minor_failures = bit_count(failure_bits.bitwiseAND(self._mask(policy.minor)))
        return (failure_bits.bitwiseAND(self._mask(policy.fatal)) == 0) & (
            minor_failures <= policy.tolerance
        )

    def verdicts(self, policy: Policy = CURRENT_POLICY) -> DataFrame:
        """Return the report rows with a ``kept`` flag and the version of the applied ``policy``."""
        return self.rows.withColumns(
            {"kept": self.keeps(policy), "policy": lit(policy.version)}
        )

    def compare(self, old: Policy, new: Policy) -> DataFrame:
        """Return document and word counts grouped by ``kept_before`` and ``kept_after``."""
        grouped = self._patterns().groupBy(
            self.keeps(old).alias("kept_before"), self.keeps(new).alias("kept_after")
        )
        return grouped.agg(
            F.sum("n_docs").alias("n_docs"), F.sum("n_words").alias("n_words")
        )

    def ablations(self, policy: Policy = CURRENT_POLICY) -> DataFrame:
        """Count the documents that fail each rule, and the documents and words recovered by disabling it."""
        failure_bits = col("failure_bits")
        per_rule_df = self._patterns().select(
            "*", posexplode(lit(self.rule_names)).alias("bit", "rule")
        )
        rule_mask = expr("shiftleft(1L, bit)")
        is_recovered = ~self.keeps(policy) & self.keeps(
            policy, failure_bits.bitwiseAND(bitwise_not(rule_mask))
        )
        return per_rule_df.groupBy("rule").agg(
            F.sum(getbit(failure_bits, "bit") * col("n_docs")).alias("n_failed"),
            F.sum(is_recovered.cast("int") * col("n_docs")).alias("n_regained"),
            F.sum(is_recovered.cast("int") * col("n_words")).alias("words_regained"),
        )

    def _patterns(self) -> DataFrame:
        agg_exprs = count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
        return self.rows.groupBy("failure_bits").agg(*agg_exprs)

    def _mask(self, names: Sequence[str]) -> int:
        if unknown := set(names) - set(self.rule_names):
            raise ValueError(f"the ledger has no bits for {sorted(unknown)}")
        return sum(1 << self.rule_names.index(name) for name in set(names))


def _compute_measurements(texts: Texts) -> Columns:
    def hash_with_doc_salt(spans: Spans) -> np.ndarray:
        return texts.hashes(spans) + np.repeat(
            arrays.mix64(np.arange(len(texts))), spans.per_text
        )

    def count_per_doc(doc_indices: np.ndarray) -> np.ndarray:
        return np.bincount(doc_indices, minlength=len(texts))

    words = texts.words()
    lines, _ = texts.lines(words)
    doc_indices = words.owners
    word_hashes = hash_with_doc_salt(words)

    ngram_starts = find_ngram_starts(doc_indices, REPEAT_WINDOW_WORDS)
    repeated_starts = ngram_starts[
        arrays.is_duplicated(
            hash_ngrams(word_hashes, REPEAT_WINDOW_WORDS)[ngram_starts]
        )
    ]
    repeat_mask = np.zeros(len(doc_indices), bool)
    for offset in range(REPEAT_WINDOW_WORDS):
        repeat_mask[repeated_starts + offset] = True

    return {
        "n_words": words.per_text,
        **{name: texts.count(byte_mask) for name, byte_mask in _BYTE_COUNTS.items()},
        "n_lines": lines.per_text,
        "n_dup_lines": count_per_doc(
            lines.owners[arrays.has_earlier_duplicate(hash_with_doc_salt(lines))]
        ),
        "n_repeat_words": count_per_doc(doc_indices[repeat_mask]),
        "n_echo_words": count_per_doc(doc_indices[~arrays.run_start_mask(word_hashes)]),
    }
