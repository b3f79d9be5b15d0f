"""Tests for license detection. All documents, notices and copyright holders are synthetic."""

import random

import pytest

from tests.llm.support import documents, generate_text, with_conflicting_columns
from tests.support import row_multiset, get_physical_plan
from tideline.llm.license_training import train_license_model
from tideline.llm.licenses import scan_licenses

# Notices whose wording differs from every training template.
UNSEEN_LICENSE_TEXTS = {
    "This project is released under the MIT licence, see the file COPYING.": "MIT",
    "The code is available under the Apache 2.0 License.": "Apache",
    "# This program is free software; you can redistribute it and/or\n# modify it under the terms of the GNU "
    "General Public License\n# as published by the Free Software Foundation; either version 2": "GPL",
    "Our library is distributed under the terms of the GNU Lesser General Public License v3.": "LGPL",
    "It is licensed under the GNU Affero General Public License, version 3.": "AGPL",
    "Photos are licensed under CC BY-SA 4.0 unless noted.": "CC-BY-SA",
    "Photos are licensed under CC BY-NC-SA 4.0 unless noted.": "CC-BY-NC",
    "Photos are licensed under CC BY 4.0 unless noted.": "CC-BY",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD",
    "© 2020 Example Ltd. ALL RIGHTS RESERVED": "proprietary",
    "Text is available under a Creative Commons Attribution-ShareAlike License; more terms apply.": "CC-BY-SA",
    "MIT License\n\nCopyright (c) 2020 Example Ltd": "MIT",
    "The public library released version 3 of the general catalogue.": "unknown",
    "Licensed under the Zorblax Shared Source License.": "unknown",
    "He lost his license after the general meeting, and all rights to the car.": "unknown",
    "Wir kommen mit der Bahn.": "unknown",
    "The Apache server is public.": "unknown",
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    corpus = [
        (doc_id, f"{generate_text(rng, 30)}.\n{generate_text(rng, 9)}.")
        for doc_id in range(200)
    ]
    return train_license_model(
        documents(
            spark, [*corpus, (200, None), (201, "Released under the MIT License.")]
        )
    )


def test_classifies_unseen_notices_and_rejects_hard_negatives(spark, model):
    rows = sorted(
        scan_licenses(
            documents(spark, enumerate(UNSEEN_LICENSE_TEXTS)), model
        ).collect()
    )
    assert (
        dict(zip(UNSEEN_LICENSE_TEXTS, (row.license for row in rows)))
        == UNSEEN_LICENSE_TEXTS
    )


def test_scans_every_paragraph_of_long_text(spark, model):
    filler = f"{generate_text(random.Random(1), 40)}.\n"
    text = f"{filler * 4_000}All rights reserved.\n{filler}\n\n{filler[:-2]} released under the MIT License {filler}"
    [row] = scan_licenses(documents(spark, [(1, text)]), model).collect()
    assert (row.license, row.families) == ("proprietary", ["MIT", "proprietary"])
    assert [(notice.paragraph, notice.similarity) for notice in row.notices] == [
        (4_000, 1),
        (4_002, 1),
    ]
    assert all(0.9 < notice.probability <= 1 for notice in row.notices)


def test_prediction_without_template_match_is_unconfirmed(spark, model):
    [row] = scan_licenses(
        documents(spark, [(1, "Why the ISC License?")]), model
    ).collect()
    assert (
        row.license,
        [(notice.family, notice.confirmed) for notice in row.notices],
    ) == ("unknown", [("ISC", False)])


def test_handles_edge_case_rows_without_python_udfs_or_shuffles(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (None, "All rights reserved."),
        (3, "\n\n"),
        (3, "\n\n"),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "license", "notices", "family"
    )
    result_df = scan_licenses(docs, model)
    assert not any(
        node in get_physical_plan(result_df) for node in ("Python", "Arrow", "Exchange")
    )
    expected = [(doc_id, "unknown" if doc_id else "proprietary") for doc_id, _ in rows]
    assert row_multiset(result_df.select("doc_id", "license")) == row_multiset(expected)


def test_trains_on_custom_templates_with_empty_corpus(spark):
    empty_df = documents(spark, [])
    templates = [("beer", "buy me a beer in return"), ("tea", "send me a pot of tea")]
    model = train_license_model(empty_df, templates=templates)
    assert scan_licenses(empty_df, model).isEmpty()
    result_df = scan_licenses(
        documents(
            spark, [(1, "You can buy me a beer in return."), (2, "Hello there.")]
        ),
        model,
    )
    assert row_multiset(result_df.select("doc_id", "license")) == row_multiset(
        [(1, "beer"), (2, "unknown")]
    )
