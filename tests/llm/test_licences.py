"""Test that licence statements are classified and passing mentions are not. Texts are synthetic."""

import pytest

from tests.llm.samples import collect_by_id, documents, random_text
from txrisk.llm.licences import UNKNOWN, fit_licences, scan_licences

LICENCE_BY_STATEMENT = {
    "The code is released under the MIT License, so use it freely.": "mit",
    "LICENSED UNDER THE APACHE LICENSE, VERSION 2.0": "apache",
    "# This library is free software; you can redistribute it and/or\n"
    "# modify it under the terms of the GNU Lesser General Public\n"
    "# License as published by the Free Software Foundation.": "lgpl",
    "Our tool is distributed under the terms of the GNU General Public License.": "gpl",
    "Photos are available under CC BY-SA 4.0 unless noted.": "cc-by-sa",
    "Licensed under CC BY-NC 4.0.": "cc-by-nc",
    "Licensed under CC BY 4.0.": "cc-by",
    "// SPDX-License-Identifier: BSD-3-Clause": "bsd",
    "© 2020 Example Press. All rights reserved.": "proprietary",
    "The bar lost its license and was closed under a new law.": UNKNOWN,
    "She moved to MIT to study the Apache language.": UNKNOWN,
    "Licensed under the Example Community License.": UNKNOWN,
    "": UNKNOWN,
    None: UNKNOWN,
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_licences(
        documents(spark, {n: f"{random_text(30, n)} of the" for n in range(100)})
    )


def test_classifies_unseen_wording_by_licence_family(spark, model):
    scanned_df = scan_licences(
        documents(spark, dict(enumerate(LICENCE_BY_STATEMENT))), model
    )
    assert collect_by_id(scanned_df, "licence") == dict(
        enumerate(LICENCE_BY_STATEMENT.values())
    )


def test_scans_all_paragraphs_and_confirms_only_template_matches(spark, model):
    paragraphs = [
        f"{random_text(60_000, 1)}.",
        "I once read the GNU Affero General Public License on a train.",
        "Released under the MIT License.",
        f"{random_text(300, 2)} all rights reserved {random_text(300, 3)}",
    ]
    (row,) = scan_licences(
        documents(spark, {1: "\n".join(paragraphs)}), model
    ).collect()
    findings = [
        (finding.paragraph, finding.family, finding.confirmed)
        for finding in row.findings
    ]
    assert findings == [(1, "agpl", False), (2, "mit", True), (3, "proprietary", True)]
    assert row.families == ["mit", "proprietary"]
    assert all(
        finding.probability > 0.9 for finding in row.findings if finding.confirmed
    )


def test_supports_custom_licence_families(spark):
    docs = documents(
        spark, {1: "Note: for use inside the company only.", 2: "For use outside."}
    )
    custom_model = fit_licences(
        docs.limit(0), {"in-house": ["For use inside the company only."]}
    )
    assert collect_by_id(scan_licences(docs, custom_model), "licence") == {
        1: "in-house",
        2: UNKNOWN,
    }
