"""End-to-end tests for the corpus queries and pipeline on a complete data directory."""

import hashlib
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from random import Random

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import explode, length, raise_error
from tokenizers import Tokenizer

import corpus_pipeline
from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_passed_through,
    documents,
    make_near_duplicate,
    make_edge_case_documents,
    prose,
)
from tripwright.llm import plain_sql, queries
from tripwright.llm.corpus import training_vocabulary
from tripwright.sources.scratch import materialize

PREDICTIONS_SCHEMA = "doc_id bigint, held_out boolean, score double, predicted int"
CHUNKS_SCHEMA = ", ".join(
    f"{name} bigint"
    for name in "doc_id start length ids_crc32 doc_tokens sequence_id offset".split()
)
LEADING_COLUMNS = {
    queries.rule_verdicts: "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, base_failed boolean, kept boolean",
    queries.shard_manifest: "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, "
    "grown_shard int",
    queries.language_model_scores: "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, "
    "train_tokens bigint, base_score double, score double",
    queries.near_duplicate_components: "doc_id bigint, n_shingles bigint, component_id bigint",
    queries.packed_pieces: CHUNKS_SCHEMA,
    queries.benchmark_overlap: "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, "
    "contaminated boolean",
    queries.toxicity_scores: PREDICTIONS_SCHEMA,
    queries.quality_scores: PREDICTIONS_SCHEMA,
    queries.license_findings: "doc_id bigint, license string, licenses array<string>",
    queries.repeated_passages: "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string",
    corpus_pipeline.run: CHUNKS_SCHEMA,
}


@pytest.fixture(scope="module")
def results(spark, folders):
    """Run all queries concurrently, since Spark query planning dominates the runtime at this data size."""

    def run_query(query):
        df = query(spark, folders["sf0.01"])
        assert ", ".join(map(" ".join, df.dtypes)).startswith(LEADING_COLUMNS[query])
        return df.collect()

    with ThreadPoolExecutor(6) as pool:
        futures = {
            query: pool.submit(run_query, query) for query in reversed(LEADING_COLUMNS)
        }
        yield lambda query: futures[query].result()


@pytest.fixture(scope="module")
def sql(folders):
    with duckdb.connect() as connection:
        for name in ("documents", "labels", "benchmark"):
            connection.read_parquet(f"{folders['sf0.01']}/{name}.parquet").create_view(
                name
            )
        yield lambda statement: connection.sql(statement).fetchall()


@pytest.fixture(scope="module")
def docs(sql):
    return sql("SELECT doc_id, text FROM documents")


def assign_fold(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.rule_verdicts, plain_sql.RULE_VERDICTS),
        (queries.near_duplicate_components, plain_sql.NEAR_DUPLICATE_COMPONENTS),
        (queries.benchmark_overlap, plain_sql.BENCHMARK_OVERLAP),
    ],
    ids=["rules", "near duplicates", "benchmark"],
)
def test_query_matches_reference_sql(results, sql, query, statement):
    assert_same_rows(results(query), sql(statement))


def test_manifest_assigns_every_document_to_one_of_forty_shards(results, docs):
    rows = results(queries.shard_manifest)
    assert_same_rows(
        [row[:3] for row in rows],
        [(n, len(t.encode()) + 16, zlib.crc32(t.encode())) for n, t in docs],
    )
    assert {row.shard for row in rows} == set(range(40))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {40}


def test_language_model_beats_unigram_baseline_on_held_out_texts(results, docs):
    rows = results(queries.language_model_scores)
    expected = brute_force.compute_unigram_scores(
        docs, [text for doc_id, text in docs if assign_fold(doc_id, 10)]
    )
    assert_same_rows([(row.doc_id, *row[2:6]) for row in rows], expected, relative=1e-9)
    assert all(row.held_out == (assign_fold(row.doc_id, 10) == 0) for row in rows)
    assert np.mean([row.score > row.base_score for row in rows if row.held_out]) > 0.85


def test_packed_chunks_match_tokenizer_ids_with_low_padding(results, docs):
    tokenizer = Tokenizer.from_str(training_vocabulary().definition)
    expected = []
    for doc_id, text in docs:
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        chunks = {
            start: ids[start : start + 2048] for start in range(0, len(ids), 2048)
        }
        expected += [
            (doc_id, start, len(chunk), zlib.crc32(chunk), len(ids))
            for start, chunk in chunks.items()
        ]
    rows = results(queries.packed_pieces)
    assert_same_rows([row[:5] for row in rows], expected)
    assert max(row.offset + row.length for row in rows) == 2048
    assert sum(row.length for row in rows) > 0.99 * 2048 * len(
        {row.sequence_id for row in rows}
    )


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_classifiers_predict_held_out_labels(results, sql, query, label):
    labels = dict(sql(f"SELECT doc_id, {label} FROM labels"))
    held_out_rows = [
        row
        for row in results(query)
        if row.doc_id in labels and assign_fold(row.doc_id, 5) == 0
    ]
    assert all(row.held_out for row in held_out_rows)
    assert (
        np.mean([row.predicted == labels[row.doc_id] for row in held_out_rows]) > 0.95
    )


def test_detects_license_notices_without_false_positives(results, docs):
    phrases = {
        "MIT": "MIT License",
        "Apache": "Apache License",
        "GPL": "GNU General",
        "CC-BY-NC": "CC BY-NC",
    }
    phrases["proprietary"] = "rights reserved"
    expected = [
        (n, sorted(family for family, phrase in phrases.items() if phrase in text))
        for n, text in docs
    ]
    assert_same_rows(
        [(row.doc_id, row.licenses) for row in results(queries.license_findings)],
        expected,
    )


def test_repeated_passages_match_brute_force(results, docs):
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for (_, text), (doc_id, spans, deduped) in zip(
            docs, brute_force.remove_duplicate_spans(docs, 400)
        )
    ]
    assert_same_rows(results(queries.repeated_passages), expected)


def test_pipeline_drops_low_quality_and_duplicate_documents_and_keeps_clean_ones(
    results, sql, docs
):
    packed_ids = {row.doc_id for row in results(corpus_pipeline.run)}
    component_by_id = {
        row.doc_id: row.component_id
        for row in results(queries.near_duplicate_components)
    }
    quality_labels = dict(sql("SELECT doc_id, quality FROM labels"))
    assert all(quality_labels.get(doc_id, 1) for doc_id in packed_ids)
    assert len({component_by_id[doc_id] for doc_id in packed_ids}) == len(packed_ids)

    doc_freq = Counter(
        shingle for _, text in docs for shingle in brute_force.shingle_set(text, 25)
    )
    clean_ids = {
        n
        for n, text in docs
        if all(doc_freq[shingle] == 1 for shingle in brute_force.shingle_set(text, 25))
    }
    clean_ids -= {
        row.doc_id for row in results(queries.benchmark_overlap) if row.contaminated
    }
    assert {doc_id for doc_id in clean_ids if quality_labels.get(doc_id)} <= packed_ids


def test_each_stage_handles_edge_cases_and_empty_input(spark, folders, sql):
    random = Random(18)
    original, passage, (item,) = (
        prose(random, 300),
        prose(random, 55),
        sql("SELECT max(text) FROM benchmark")[0],
    )
    texts = [
        original,
        make_near_duplicate(random, original, 3),
        original.replace(" ", "$$$ "),
    ]
    texts += [f"A {passage}", f"B\n{passage}", item]
    rows = make_edge_case_documents() + list(enumerate(texts))

    def run_stage(stage):
        n_chars = length("text").cast("bigint")
        input_df, empty_df = (
            documents(spark, data).withColumn("n_chars", n_chars) for data in (rows, [])
        )
        assert stage(spark, empty_df, folders["sf0.01"]).collect() == []
        result = materialize(stage(spark, input_df, folders["sf0.01"]))
        assert (
            result.dtypes == input_df.dtypes or stage is corpus_pipeline.pack_sequences
        )
        return result.collect()

    with ThreadPoolExecutor(5) as pool:
        high_quality, doc_deduped, span_deduped, decontaminated, chunks = pool.map(
            run_stage, dict(corpus_pipeline.STAGES).values()
        )

    def get_test_doc_ids(result):
        return sorted(
            row.doc_id for row in result if row.doc_id in range(-1, len(texts))
        )

    assert get_test_doc_ids(high_quality) == [0, 1, 3, 4, 5]
    assert get_test_doc_ids(doc_deduped) == [-1, 0, 2, 3, 5]
    assert get_test_doc_ids(decontaminated) == [-1, 0, 1, 2, 3, 4]
    assert sorted(
        (row.text, row.n_chars) for row in span_deduped if row.doc_id in (3, 4)
    ) == [("A ", 2), ("B\n", 2)]
    assert (
        sum(row.doc_id == -50 for row in doc_deduped) == 2
        and sum(row.doc_id == -50 for row in span_deduped) == 1
    )
    assert_same_rows(
        [(row.doc_id,) for row in chunks if row.start == 0], [row[:1] for row in rows]
    )
    for result in (high_quality, doc_deduped, span_deduped, decontaminated):
        assert_passed_through(result[0], "n_chars")


def test_refuses_to_overwrite_unrecognized_output_directory(spark, folders, tmp_path):
    notes_path = tmp_path / "quality_classifier" / "notes.txt"
    notes_path.parent.mkdir()
    notes_path.write_text("keep me")
    with pytest.raises(FileExistsError, match="no finished table"):
        corpus_pipeline.write_training_data(spark, folders["sf0.001"], str(tmp_path))
    assert notes_path.read_text() == "keep me"


def test_pipeline_checkpoints_each_stage_and_resumes_after_failure(
    spark, folders, tmp_path, monkeypatch
):
    stages = dict(corpus_pipeline.STAGES)

    def write_with_failing_stage(stage_name):
        overrides = {
            stage_name: lambda _spark, docs, _data_dir: docs.where(
                raise_error("stopped").isNull()
            )
        }
        monkeypatch.setattr(
            corpus_pipeline, "STAGES", list((stages | overrides).items())
        )
        corpus_pipeline.write_training_data(spark, folders["sf0.001"], str(tmp_path))

    with pytest.raises(Exception, match="stopped"):
        write_with_failing_stage("ngram_jaccard_join")
    assert not (tmp_path / "ngram_jaccard_join").exists()
    write_with_failing_stage("quality_classifier")

    cleaned_df = spark.read.parquet(f"{tmp_path}/benchmark_decontamination")
    sequences_df = spark.read.parquet(f"{tmp_path}/sequences")
    assert_same_rows(
        sequences_df.select(explode("pieces.doc_id")).distinct(),
        cleaned_df.select("doc_id"),
    )
