"""Tests for license detection on wording not seen in training. The notices and copyright holders are synthetic."""

import textwrap
from random import Random

import pytest

from tests.llm.corpora import (
    assert_passed_through,
    documents,
    make_edge_case_documents,
    prose,
)
from tripwright.llm.license_texts import NOTICES
from tripwright.llm.licenses import fit_licenses

LICENSE_SAMPLES = {
    "Copyright 2021 Example Works. This library is released under the MIT license.": "MIT",
    "\n".join(
        textwrap.wrap(
            NOTICES["MIT"][0], 60, initial_indent=" * ", subsequent_indent=" * "
        )
    ): "MIT",
    "# SPDX-License-Identifier: Apache-2.0": "Apache",
    "The code is distributed under the terms of the GNU Lesser General Public License.": "LGPL",
    "Licensed under the GNU Affero General Public License v3.": "AGPL",
    "THIS TOOL IS LICENSED UNDER THE GNU GENERAL PUBLIC LICENSE, VERSION 2 OR LATER.": "GPL",
    "Photos are licensed under CC BY-SA 4.0 unless noted.": "CC-BY-SA",
    "Our dataset is licensed under CC BY 4.0.": "CC-BY",
    "Licensed under CC BY-NC 3.0.": "CC-BY-NC",
    "© 2020 Example Press, all rights reserved": "proprietary",
    "Licensed under the Frobnicator Community License.": "unknown",
    "He lost his fishing license and was released under a warning.": "none",
    "Tickets for the general public go on sale at MIT.": "none",
}


@pytest.fixture(scope="module")
def model(spark):
    random = Random(15)
    texts = [
        prose(random, 200) + "\nAll rights reserved." * (i % 2) for i in range(100)
    ]
    return fit_licenses(
        documents(spark, list(enumerate(texts)) + make_edge_case_documents())
    )


def test_detects_unseen_notices_embedded_in_prose(spark, model):
    random = Random(16)
    texts = [
        f"{prose(random, 80)}\n{notice}\n\n{prose(random, 80)}"
        for notice in LICENSE_SAMPLES
    ]
    scanned = (
        model.scan(documents(spark, list(enumerate(texts)))).sort("doc_id").collect()
    )
    assert [row.license for row in scanned] == list(LICENSE_SAMPLES.values())
    for row, notice in zip(scanned, LICENSE_SAMPLES):
        matched_texts = [
            row.text.encode()[finding.start : finding.end].decode()
            for finding in row.findings
        ]
        assert matched_texts == [notice] * (row.license != "none")


def test_scans_every_paragraph_of_edge_case_documents(spark, model):
    dual_licensed = f"Released under the MIT License.\n{prose(Random(17), 120_000)}\nLicensed under the Apache 2.0 license."
    rows = make_edge_case_documents() + [(1, dual_licensed)]
    scanned = model.scan(documents(spark, rows)).collect()
    assert len(scanned) == len(rows)
    assert [(row.doc_id, row.licenses) for row in scanned if row.license != "none"] == [
        (1, ["Apache", "MIT"])
    ]
    assert {row.n_paragraphs for row in scanned if not row.text} == {0}
    assert_passed_through(scanned[0], "n_paragraphs", "findings", "licenses", "license")


def test_prediction_without_template_match_is_reported_as_unknown(spark, model):
    row = model.scan(
        documents(spark, [(1, "Licensed under CC BY-NC 3.0.")]), min_similarity=1.0
    ).first()
    assert [(finding.family, finding.confirmed) for finding in row.findings] == [
        ("CC-BY-NC", False)
    ]
    assert (row.license, row.licenses) == ("unknown", [])


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert fit_licenses(empty_df).scan(empty_df).collect() == []
