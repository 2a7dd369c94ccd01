"""Test license detection on synthetic notices that are not in the classifier's training data."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest

from tests.llm.samples import EDGE_CASE_TEXTS, documents, prose, add_conflicting_columns
from wordloom.llm.licenses import edged_words, scan_licenses, train_license_model
from wordloom.llm.queries import document_licenses, load

HELD_OUT_NOTICES = {
    "Widgetry is licensed under the MIT licence; see the file COPYING.": ["MIT"],
    "# Licensed under the Apache License,\n# Version 2.0 (the 'License');": ["Apache"],
    "These photos are published under CC BY-SA 4.0, so please credit us.": ["CC-BY-SA"],
    "Figures are released under CC BY-NC-ND 4.0.": ["CC-BY-NC"],
    "The data set is licensed under CC BY 4.0.": ["CC-BY"],
    "// SPDX-License-Identifier: LGPL-2.1-or-later": ["LGPL"],
    "THE SERVER IS DISTRIBUTED UNDER THE GNU AFFERO GENERAL PUBLIC LICENSE.": ["AGPL"],
    "© 2031 Example Ltd. All rights reserved.": ["proprietary"],
    "All rights reserved. Use of this source code is governed by a BSD-style license.": [
        "BSD",
        "proprietary",
    ],
    "This work is licensed under the Frobnicator Community License.": ["unknown"],
    "Released under the Quux Public License, version 2.": ["unknown"],
    "Their pilot license expired in May.": [],
    "The lecture was given at MIT.": [],
    "The report was released under pressure from the public.": [],
    "An Apache helicopter flew over the reserved area.": [],
    "SPDX-License-Identifier: EPL-2.0": ["unknown"],
    "The Artistic License": ["unknown"],
    "GNU LIBRARY GENERAL PUBLIC LICENSE\nVersion 2, June 1991": ["LGPL"],
    "Widgetry is licensed under the MIT License or the Apache License 2.0.": [
        "Apache",
        "MIT",
    ],
    "This file is not licensed under the MIT License.": [],
    "Our logo is not released under CC BY 4.0.": [],
    "Lawyers still argue about the GNU General Public License, version 3.": [],
    "Widgetry is released under the Mozilla Public License. See the GNU GPL for contrast.": [
        "MPL"
    ],
}


@pytest.fixture(scope="module")
def model(spark, small_warehouse):
    return train_license_model(load(spark, small_warehouse))


def test_classifies_known_licenses_unknown_licenses_and_hard_negatives(spark, model):
    scanned_df = scan_licenses(documents(spark, enumerate(HELD_OUT_NOTICES)), model)
    assert dict(scanned_df.select("text", "licenses").collect()) == HELD_OUT_NOTICES


def test_detects_all_sample_notices_without_false_positives(spark, medium_warehouse):
    family_by_phrase = {
        "Apache License": "Apache",
        "CC BY-NC": "CC-BY-NC",
        "GNU General": "GPL",
        "MIT License": "MIT",
        "All rights reserved": "proprietary",
    }
    scanned_df = document_licenses(spark, medium_warehouse)
    rows = scanned_df.join(load(spark, medium_warehouse), "doc_id").collect()
    assert sum(row.has_license for row in rows) > 10
    for row in rows:
        assert row.licenses == [
            family for phrase, family in family_by_phrase.items() if phrase in row.text
        ]


def test_locates_notice_at_end_of_long_text(spark, model):
    rng = Random(14)
    notice = "Released under the MIT License."
    text = "\n".join(["🙂 é.", *(prose(rng, 50) for _ in range(5000)), notice])
    rows = scan_licenses(
        add_conflicting_columns(documents(spark, [(None, text)] * 2)), model
    ).collect()
    for (detection,) in (row.notices for row in rows):
        assert text[detection.start : detection.start + detection.length] == notice
        assert (detection.family, detection.match) == (
            "MIT",
            1.0,
        ) and detection.probability > 0.9


def test_prediction_without_template_match_is_unknown(spark, model):
    docs = documents(spark, [(1, "Released under the MIT License.")])
    assert scan_licenses(docs, model, min_match=1.1).first().licenses == ["unknown"]


def test_batched_probabilities_match_reference_loop(model):
    base = len(model._word_ids) + 1
    feature_index = {n: i for i, n in enumerate(model._ngrams.tolist())}
    for paragraph, probs in zip(
        HELD_OUT_NOTICES, model.probabilities(list(HELD_OUT_NOTICES))
    ):
        ids = [model._word_ids.get(word, 0) for word in edged_words(paragraph)]
        ngrams = {tuple(ids[i : i + n]) for n in (1, 2, 3) for i in range(len(ids))}
        ngram_ids = [int(np.polyval(ngram, base)) for ngram in ngrams if all(ngram)]
        logits = model._bias + sum(
            model._weights[feature_index[n]] for n in ngram_ids if n in feature_index
        )
        *family_probs, notice_prob = 1 / (1 + np.exp(-logits))
        assert np.allclose(
            probs, [*(p * notice_prob for p in family_probs), notice_prob], atol=1e-4
        )


def test_handles_edge_case_texts_and_empty_input(spark):
    for texts in (EDGE_CASE_TEXTS, []):
        docs = add_conflicting_columns(documents(spark, enumerate(texts)))
        scanned_df = scan_licenses(docs, train_license_model(docs)).select(
            "licenses", "notices"
        )
        assert scanned_df.collect() == [([], [])] * len(texts)
