import pytest

from routerisk.llm import queries
from routerisk.llm.licences import LicenceClassifier
from tests.llm.support import evaluate_column, create_documents_df, generate_sentence
from tests.support import read_rows

# These notices are all worded differently from the classifier's templates.
NOTICES = {
    "The widget library is licensed under the MIT licence; see the file COPYING": "MIT",
    'Licensed under the Apache License,\nVersion 2.0 (the "License"); you may not use this file otherwise': "Apache",
    "Photos released under CC BY-SA 4.0 unless noted": "CC-BY-SA",
    "This dataset is licensed under CC BY 4.0": "CC-BY",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD",
    "Code distributed under the terms of the GNU Lesser General Public License": "LGPL",
    "DISTRIBUTED UNDER THE GNU GENERAL PUBLIC LICENSE, VERSION 2": "GPL",
    "Copyright 2021 Example Ltd. All Rights Reserved": "proprietary",
}


@pytest.fixture(scope="module")
def notices(spark):
    background_texts = [
        f"the {generate_sentence(seed, seed % 40)} of a {generate_sentence(-seed, 5)} is in this"
        for seed in range(300)
    ]
    return LicenceClassifier.fit(
        create_documents_df(spark, [*background_texts, None, ""])
    ).notices(spark)


def test_classifies_and_confirms_notices_with_unseen_wording(spark, notices):
    detected = evaluate_column(
        spark,
        [
            f"{generate_sentence(1, 30)}.\n{notice}.\n\n{generate_sentence(2, 9)}"
            for notice in NOTICES
        ],
        notices,
    )
    actual = [
        [(notice.paragraph, notice.family, notice.confirmed) for notice in doc_notices]
        for doc_notices in detected
    ]
    assert actual == [[(1, family, True)] for family in NOTICES.values()]


def test_labels_unrecognised_licences_unknown_and_ignores_incidental_mentions(
    spark, notices
):
    unknown_licences = [
        "Licensed under the Frobnitz Public License.",
        "This work is licensed under the Quux License 7.",
    ]
    mentions = [
        "I visited MIT last year.",
        "Our table is reserved.",
        "Apache helicopters flew over.",
        None,
        "",
        "?",
    ]
    detected = evaluate_column(spark, unknown_licences + mentions, notices)
    assert [
        [(notice.family, notice.confirmed) for notice in doc_notices]
        for doc_notices in detected[:2]
    ] == [[("unknown", False)]] * 2
    assert detected[2:] == [[]] * len(mentions)


def test_reports_every_notice_in_long_text(spark, notices):
    body = ".\n".join(generate_sentence(seed, 50) for seed in range(3000))
    (detected,) = evaluate_column(
        spark,
        [f"All rights reserved.\n{body}.\nReleased under the MIT License."],
        notices,
    )
    assert [(notice.paragraph, notice.family) for notice in detected] == [
        (0, "proprietary"),
        (3001, "MIT"),
    ]


def test_licence_findings_detects_all_licences_without_false_positives(
    spark, month_dir
):
    keyword_by_family = {
        "Apache": "apache",
        "CC-BY-NC": "by-nc",
        "GPL": "gnu",
        "MIT": "released",
        "proprietary": "reserved",
    }
    families_by_doc = {
        row.doc_id: row.families
        for row in queries.licence_findings(spark, month_dir).collect()
    }
    texts = {
        row["doc_id"]: row["text"].lower() for row in read_rows(month_dir, "documents")
    }
    assert families_by_doc == {
        doc_id: ",".join(
            family for family in keyword_by_family if keyword_by_family[family] in text
        )
        for doc_id, text in texts.items()
    }
    assert len(set(families_by_doc.values())) > len(keyword_by_family)
