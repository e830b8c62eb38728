"""Corpus queries configured with production parameters, each a function of ``(spark, data_dir)``.

``data_dir`` contains the tables described by `tripwright.llm.corpus.Corpus`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, lit, octet_length, sha2

from tripwright.llm import (
    decontamination,
    jaccard,
    packing,
    quality_rules,
    repeats,
    sharding,
)
from tripwright.llm.corpus import (
    QUALITY_THRESHOLD,
    TOXICITY_THRESHOLD,
    Corpus,
    is_held_out,
    training_vocabulary,
)
from tripwright.llm.frames import text_bytes
from tripwright.llm.language_model import LanguageModel
from tripwright.llm.licenses import fit_licenses
from tripwright.llm.line_quality import fit_line_quality
from tripwright.llm.toxicity import fit_toxicity
from tripwright.sources.scratch import new_scratch_path

SHARDS = 40
RECORD_HEADER_BYTES = 16


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's measurements, failed rules, and results under the base and current policies."""
    report = quality_rules.QualityReport.of(Corpus(spark, data_dir).texts()).store(
        new_scratch_path(spark, "ledger")
    )
    base_failed = (~report.keeps(quality_rules.BASE_POLICY)).alias("base_failed")
    measurement_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return report.verdicts().select(
        "doc_id", *measurement_cols, base_failed, "kept", "failure_bits", "policy"
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, checksum, shard and slot with 40 shards, and its shard after scaling to 41."""
    size = octet_length(text_bytes()).cast("bigint") + RECORD_HEADER_BYTES
    record_cols = (
        "doc_id",
        size.alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
        lit("key").alias("law"),
    )
    records_df = Corpus(spark, data_dir).texts().select(*record_cols)
    sharded_df = sharding.assign_shards(records_df, sharding.ShardTree.regular(SHARDS))
    new_location = sharding.ShardTree.regular(SHARDS + 1).locate(
        col("doc_id").cast("bigint")
    )
    return sharded_df.select(
        *records_df.columns,
        "shard",
        "slot",
        new_location["shard"].alias("grown_shard"),
        "region",
        "rack"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model fit on 90% of the corpus and a unigram baseline."""
    docs_df = Corpus(spark, data_dir).texts()
    held_out = is_held_out(folds=10)
    model = LanguageModel.fit(docs_df.where(~held_out))
    train_tokens = lit(model.lexicon.total_tokens).cast("bigint").alias("train_tokens")
    return model.score(docs_df).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates into connected components, using Jaccard similarity >= 0.85 on 4-word shingles."""
    similarity = jaccard.Similarity(shingle_words=4, percent=85)
    return jaccard.find_components(Corpus(spark, data_dir).texts(), similarity)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed 2048-token sequences and a checksum of its token IDs."""
    return packing.build_manifest(
        Corpus(spark, data_dir).texts(), training_vocabulary(), window=2048
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words covered by benchmark 10-grams and a digest of the matched item IDs."""
    corpus = Corpus(spark, data_dir)
    overlap_df = decontamination.find_contamination(
        corpus.texts(), corpus.benchmark(), window_words=10
    )
    items_sha256 = sha2(array_join("item_ids", ","), 256).alias("items_sha256")
    n_items = F.size("item_ids").cast("bigint").alias("n_items")
    return overlap_df.select(
        "doc_id", "n_words", "n_hit", n_items, items_sha256, "contaminated"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability using a model trained on 80% of the labels."""
    corpus = Corpus(spark, data_dir)
    model = fit_toxicity(corpus.texts(), corpus.training_labels("toxic"))
    return _select_predictions(model.score(corpus.texts()), TOXICITY_THRESHOLD)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's fraction of high-quality text using a model trained on 80% of the labels."""
    corpus = Corpus(spark, data_dir)
    model = fit_line_quality(corpus.texts(), corpus.training_labels("quality"))
    return _select_predictions(model.score(corpus.texts()), QUALITY_THRESHOLD)


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license families and the paragraphs that declare them."""
    docs_df = Corpus(spark, data_dir).texts()
    return (
        fit_licenses(docs_df)
        .scan(docs_df)
        .select("doc_id", "license", "licenses", "n_paragraphs", "findings")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of 400+ bytes and return per-document removal counts and a digest of the rest."""
    n_bytes = octet_length(text_bytes()).cast("bigint")
    return repeats.remove_repeats(
        Corpus(spark, data_dir).texts(), min_bytes=400
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept_bytes")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def _select_predictions(scored_df: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )
