"""Tests that license retrieval finds every exact-containment match. The texts are synthetic."""

import re
from functools import cache
from random import Random

import pytest

from crewlens.errors import InputError
from crewlens.llm import queries
from crewlens.llm.license_notices import standard_notices
from crewlens.llm.licenses import MatchConfig, TemplateIndex, scan_licenses
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    prose,
    read_sample_texts,
)
from tests.support import index_by_key, rows


@cache
def triples(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return list(zip(words, words[1:], words[2:]))


def brute_force_best_match(text, notices):
    """Return the best match's license and containment by checking every template and window."""
    text_shingles, matches = triples(text), []
    for license_id, template, *required_phrases in notices:
        template_shingles, required = set(triples(template)), {
            t for phrase in required_phrases for t in triples(phrase)
        }
        for start in (
            position
            for position, shingle in enumerate(text_shingles)
            if shingle in template_shingles
        ):
            shared = template_shingles.intersection(
                text_shingles[start : start + 2 * len(triples(template))]
            )
            if 5 * len(shared) >= 4 * len(template_shingles) and required <= shared:
                matches.append(
                    (-len(shared), -len(shared) / len(template_shingles), license_id)
                )
    return [
        (license_id, -neg_containment)
        for _, neg_containment, license_id in sorted(matches)[:1]
    ]


def test_lsh_retrieval_matches_brute_force_with_few_false_positives():
    rng, notices = Random(1), standard_notices()
    index = TemplateIndex(notices, MatchConfig())
    for n, (license_id, template, *_) in enumerate(notices):
        words = template.split()
        words[rng.randrange(len(words))] = "changed"
        texts = [
            f"{prose(n, n % 40)} {x} {prose(-n, 30)}"
            for x in (template, " ".join(words), "")
        ]
        shingles = [index.matching.shingles(text) for text in texts]
        candidates = index.nominees(shingles)
        verified = map(index.verified, texts, shingles, candidates)
        actual = [
            [(m["license"], m["containment"]) for m in matches] for matches in verified
        ]
        assert actual == [brute_force_best_match(text, notices) for text in texts]
        assert actual[0] == [(license_id, 1)] and len(candidates[2]) <= 1


def test_notice_resolves_to_stated_version_or_unversioned_license(spark):
    templates = {
        license_id: template for license_id, template, *_ in standard_notices()
    }
    gpl_prefix = "Licensed under the GNU General Public License, version"
    cases = {
        f"{gpl_prefix} 1": "GPL-1.0",
        f"{gpl_prefix} 3": "GPL-3.0",
        f"{gpl_prefix} three": "LicenseRef-GPL",
        f"{gpl_prefix} 2".replace("GNU", "GNU Lesser"): "LGPL-2.0",
        f"{gpl_prefix} 2.1".replace("GNU", "GNU Lesser"): "LGPL-2.1",
        templates["GPL-2.0"].replace("version 2", "version 9"): "LicenseRef-GPL",
        templates["GPL-2.0"].replace("your", "any"): "GPL-2.0",
        templates["BSD-2-Clause"]: "BSD-2-Clause",
        templates["BSD-3-Clause"].replace(
            "the copyright holder", "Acme"
        ): "BSD-3-Clause",
        "// SPDX-License-Identifier: MIT": "MIT",
        "# SPDX-License-Identifier: GPL-3.0-or-later": "GPL-3.0",
        "Use it under the terms of the MIT License": "MIT",
        "Licensed under CC BY-NC-SA 9.9": "LicenseRef-CC-BY-NC-SA",
    }
    actual = rows(scan_licenses(documents(list(cases))).orderBy("doc_id"))
    assert [row["licenses"] for row in actual] == [
        [license_id] for license_id in cases.values()
    ]


def test_band_count_meets_false_negative_bound():
    jaccard = 8 / (32 + 1)
    assert (1 - jaccard**2) ** MatchConfig().bands_for(9, 16) <= 1e-4


def test_finds_match_spans_in_long_text_regardless_of_case_and_formatting(spark):
    notice = "LICENSED under\n * the “Apache” License, version 2.0"
    text = f"İ All rights reserved. {prose(1, 40_000)} {notice}! All  rights reserved"
    [row] = rows(scan_licenses(documents([text])))
    spans = [text[match["start"] : match["end"]] for match in row["matches"]]
    assert spans == ["All rights reserved", notice, "All  rights reserved"]
    assert row["licenses"] == ["Apache-2.0", "LicenseRef-All-Rights-Reserved"]


def test_containment_threshold_must_be_met_within_one_window(spark):
    words = prose(1, 102).split()
    texts = [words[:82], words[:81], [*words[:50], prose(2, 500), *words[50:]]]
    scanned_df = scan_licenses(
        documents([" ".join(t) for t in texts]), [("own", " ".join(words))]
    )
    actual = [
        [m["containment"] for m in row["matches"]]
        for row in rows(scanned_df.orderBy("doc_id"))
    ]
    assert actual == [[0.8], [], []]
    with pytest.raises(InputError, match="shorter than a shingle"):
        TemplateIndex([("own", "two words")], MatchConfig())


def test_edge_case_documents_have_no_matches(spark):
    ids, texts = make_edge_case_documents()
    actual = rows(scan_licenses(documents(texts, ids)))
    assert [(row["doc_id"], row["matches"]) for row in actual] == [
        (doc_id, []) for doc_id in ids
    ]
    assert scan_licenses(documents([])).isEmpty()
    assert scan_licenses(documents(["All rights reserved."]), []).first().matches == []


def test_declared_licenses_match_notices_in_sample_corpus(spark, small_dir):
    snippets = {
        "Apache-2.0": "under the Apache License, Version 2",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4",
        "GPL-3.0": "under the GNU General Public License, version",
        "LicenseRef-All-Rights-Reserved": "All rights reserved.",
        "MIT": "Released under the MIT License.",
    }
    actual = index_by_key(queries.declared_licenses(spark, small_dir), "doc_id")
    for doc_id, text in read_sample_texts(small_dir).items():
        assert actual[doc_id]["licenses"] == [
            name for name in snippets if snippets[name] in text
        ]
