"""Clean raw documents and pack them into training sequences: ``python corpus_pipeline.py DATA_DIR OUTPUT``.

Each stage is a function of ``(spark, docs, data_dir)``. Every stage except the last preserves its input
columns. Labels and benchmark data are read from the data directory. IDs and other columns are nullable,
and empty input produces empty output.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from tripwright.llm import decontamination, jaccard, packing, repeats
from tripwright.llm.corpus import QUALITY_THRESHOLD, Corpus, training_vocabulary
from tripwright.llm.frames import (
    pack_passthrough_columns,
    load_or_compute,
    restore_passthrough_columns,
)
from tripwright.llm.line_quality import fit_line_quality
from tripwright.session import build_session
from tripwright.sources.scratch import materialize

# Minimum repeated passage length: shorter than 50 words of prose, but longer than a line of boilerplate.
PASSAGE_BYTES = 256


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Filter out documents rejected by the line quality classifier, including those with null or blank text."""
    corpus = Corpus(spark, data_dir)
    model = fit_line_quality(corpus.texts(), corpus.training_labels("quality"))
    return restore_passthrough_columns(
        model.score(pack_passthrough_columns(docs)).where(
            col("score") >= QUALITY_THRESHOLD
        ),
        docs.columns,
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate documents at 80% Jaccard similarity of five-word shingles, keeping the lowest ID per group.

    Duplicate rows are reduced to one. Documents with no words are never grouped and are all retained.
    """
    return jaccard.remove_near_duplicates(
        docs, jaccard.Similarity(shingle_words=5, percent=80)
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove repeated passages of at least `PASSAGE_BYTES` bytes and update ``n_chars``.

    Documents emptied by the removal are dropped. Those with nothing to remove pass through unchanged,
    even if their text is null.
    """
    deduped_df = repeats.remove_repeats(
        pack_passthrough_columns(docs), min_bytes=PASSAGE_BYTES
    ).withColumn("text", col("kept_text"))
    is_unchanged = size("spans") == 0
    if "n_chars" in docs.columns:
        updated_passthrough = col("others").withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
        deduped_df = deduped_df.withColumn(
            "others", when(is_unchanged, col("others")).otherwise(updated_passthrough)
        )
    return restore_passthrough_columns(
        deduped_df.where(is_unchanged | (col("text") != "")), docs.columns
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    flagged_df = decontamination.find_contamination(
        pack_passthrough_columns(docs), Corpus(spark, data_dir).benchmark()
    )
    return restore_passthrough_columns(
        flagged_df.where(~col("contaminated")), docs.columns
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and return a manifest mapping each chunk to a position in a 2048-token sequence."""
    return packing.build_manifest(docs, training_vocabulary())


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet for the next stage."""
    docs = Corpus(spark, sf_dir).documents()
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def write_training_data(spark: SparkSession, data_dir: str, output: str) -> None:
    """Write each cleaning stage's result to ``output/<stage>`` and the padded token IDs to ``output/sequences``.

    Rerunning an interrupted job resumes after the last completed stage, so different input data needs a
    different ``output``. A stage's intermediate tables are deleted as soon as its result is written.
    """
    docs = Corpus(spark, data_dir).documents()
    for name, stage in STAGES[:-1]:
        docs = load_or_compute(
            spark, f"{output}/{name}", partial(stage, spark, docs, data_dir)
        )
    chunks_df = packing.tokenize_and_split(docs, training_vocabulary())
    load_or_compute(
        spark,
        f"{output}/sequences",
        lambda: packing.assemble_sequences(packing.pack_pieces(chunks_df)),
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "data_dir",
        metavar="DATA_DIR",
        help="the folder with documents, labels and benchmark",
    )
    parser.add_argument(
        "output",
        metavar="OUTPUT",
        help="a new folder for the results, or that of a stopped run",
    )
    write_training_data(build_session("corpus-pipeline"), **vars(parser.parse_args()))
