"""Bounded, reproducible samples for training the classifiers."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, shiftrightunsigned, size, xxhash64

from tripwright.llm.frames import with_text_columns
from tripwright.llm.texts import Texts
from tripwright.sources.scratch import materialize


def sample_by_hash(
    df: DataFrame, key: str, limit: int, about: int | None = None
) -> DataFrame:
    """At most ``limit`` distinct rows: those whose key has the least hash, which is added as ``draw``.

    Rows far from the front are left where they are, so that only a few times the limit are sorted. That
    takes their number, for which ``about`` may stand in if counting them is costly.
    """
    fraction = min(
        1.0, (4 * limit + 100) / max(1, df.count() if about is None else about)
    )
    hashed_df = df.withColumn("draw", shiftrightunsigned(xxhash64(key), 1))
    return (
        hashed_df.where(col("draw") <= fraction * 2.0**63)
        .distinct()
        .orderBy("draw", *df.columns)
        .limit(limit)
    )


def sample_labelled_features(
    docs_df: DataFrame,
    labels_df: DataFrame,
    extract_features: Callable[[Texts], pa.ListArray],
    value_type: str,
    max_documents: int,
    max_values: int,
) -> pa.Table:
    """Collect the ``label`` and ``features`` list for a random sample of whole labelled documents.

    ``labels_df`` has ``doc_id`` and a ``label`` of 0 or 1; rows with a null or any other label are ignored.
    Each (document, label) pair appears once, regardless of duplicates in either input. The sample is capped
    at ``max_documents`` documents and ``max_values`` feature values in total.
    """
    valid_labels_df = (
        labels_df.select("doc_id", col("label").cast("int"))
        .dropna()
        .where(col("label").isin(0, 1))
    )
    sampled_df = docs_df.select("doc_id", "text").join(
        broadcast(sample_by_hash(valid_labels_df, "doc_id", max_documents)), "doc_id"
    )
    features_df = with_text_columns(
        sampled_df,
        lambda texts: {"features": extract_features(texts)},
        f"features array<{value_type}>",
    )
    examples_df = features_df.groupBy("draw", "label").agg(
        F.min("features").alias("features")
    )
    materialized_df = materialize(
        examples_df.withColumn("size", size("features")).where(
            col("size") <= max_values
        )
    )

    sizes = materialized_df.select("draw", "size").toArrow().sort_by("draw")
    over_budget_hashes = sizes["draw"].to_numpy()[
        np.cumsum(sizes["size"].to_numpy()) > max_values
    ]
    capped_df = (
        materialized_df.where(col("draw") < int(over_budget_hashes[0]))
        if len(over_budget_hashes)
        else materialized_df
    )
    return (
        capped_df.toArrow()
        .sort_by([("draw", "ascending"), ("label", "ascending")])
        .select(["label", "features"])
    )
