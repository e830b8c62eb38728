"""Tests that models give the same results after saving and loading. The texts and the insult are synthetic."""

from random import Random

import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpora import make_labels_df, prose, table
from tripwright.llm.language_model import LanguageModel, TrainingConfig
from tripwright.llm.licenses import LicenseModel, fit_licenses
from tripwright.llm.line_quality import LineQualityModel, fit_line_quality
from tripwright.llm.toxicity import ToxicityModel, fit_toxicity
from tripwright.sources.scratch import scratch_scope


@pytest.fixture(scope="module")
def docs(spark):
    random = Random(21)
    suffixes = ["\nReleased under the MIT License.", " zork!!!"]
    texts = [prose(random, 40) + suffixes[i % 2] for i in range(60)]
    return table(spark, list(enumerate([*texts, None]))).coalesce(2)


@pytest.mark.parametrize(
    ("fit", "kind"),
    [(fit_toxicity, ToxicityModel), (fit_line_quality, LineQualityModel)],
)
def test_reloaded_classifier_returns_same_scores(spark, docs, tmp_path, fit, kind):
    model = fit(
        docs, make_labels_df(spark, [(doc_id, doc_id % 2) for doc_id in range(60)])
    )
    path = f"{tmp_path}/model"
    model.store(spark, path)
    assert kind.read(spark, path).score(docs).collect() == model.score(docs).collect()
    with pytest.raises(ValueError, match="holds no LicenseModel"):
        LicenseModel.read(spark, path)


def test_reloaded_license_model_returns_same_findings(spark, docs, tmp_path):
    model = fit_licenses(docs)
    path = f"{tmp_path}/model"
    model.store(spark, path)
    scanned = LicenseModel.read(spark, path).scan(docs).collect()
    assert scanned == model.scan(docs).collect() and scanned[0].license == "MIT"


def test_reloaded_language_model_returns_same_scores_after_scratch_cleanup(
    spark, docs, tmp_path
):
    with scratch_scope(spark):
        model = LanguageModel.fit(
            docs, TrainingConfig(frequent_words=16, shapes=8, broadcast_words=64)
        )
        expected = model.score(docs).collect()
        model.store(spark, f"{tmp_path}/model")
    assert_same_rows(
        LanguageModel.read(spark, f"{tmp_path}/model").score(docs).collect(),
        expected,
        relative=1e-12,
    )
