"""The license notices and SPDX tags here are synthetic test data; none applies to this file."""

import random
import re

import pytest

from shelfcast.llm.licenses import (
    NOTICE_PHRASES,
    evaluate_expression,
    family,
    tokenize_expression,
    scan_licenses,
    to_postfix,
)
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    lower_ascii,
    no_documents,
    odd_documents,
)
from tests.support import collect_sorted_tuples


def parse_tokens(expression):
    return tokenize_expression(expression.encode(), 0, len(expression))


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def test_notices_match_every_consecutive_word_sequence(spark):
    rng = random.Random(1)
    fragments = [
        "CC",
        "by",
        "nc",
        "MIT",
        "License",
        "licenses",
        "ümit",
        "apache",
        "GNU General",
        "public_license",
    ]
    separators = [" ", " ", "-", ",\n", " "]
    texts = [
        "".join(rng.choice(fragments) + rng.choice(separators) for _ in range(n % 60))
        for n in range(300)
    ]
    actual = collect_sorted_tuples(
        scan_licenses(documents(spark, texts)), "doc_id", "n_words", "notices"
    )
    assert sum(len(notices) for *_, notices in actual) > 100
    for (_, n_words, notices), words in zip(
        actual, map(plain_words, texts), strict=True
    ):
        candidates = [
            (start, phrase, label)
            for start in range(len(words))
            for phrase, label in NOTICE_PHRASES.items()
        ]
        assert notices == [
            notice
            for notice in candidates
            if (" ".join(words[notice[0] :]) + " ").startswith(notice[1] + " ")
        ]
        assert n_words == len(words)


@pytest.mark.parametrize(
    ("expression", "terms"),
    [
        ("MIT", "permissive"),
        ("GPL-2.0+ or MIT */", "permissive"),
        ("MIT AND GPL-3.0-only", "copyleft"),
        ("CC0-1.0 OR MIT AND CC-BY-NC-4.0", "public-domain"),
        ("(CC0-1.0 OR MIT) AND CC-BY-NC-4.0", "restricted"),
        ("MIT AND GPL-2.0-or-later WITH Classpath-exception-2.0", "weak-copyleft"),
        ("LicenseRef-Mine OR AGPL-3.0", "copyleft"),
        ("MIT\nAND GPL-3.0", "permissive"),
        ("MIT (see the file)", "permissive"),
        pytest.param("(" * 5000 + "MIT" + ")" * 5000, "permissive", id="deep"),
        *[
            (malformed, "unknown")
            for malformed in (
                "",
                "MIT OR",
                "(MIT",
                ") MIT",
                "AND MIT",
                "()",
                "(MIT ISC)",
            )
        ],
    ],
)
def test_evaluates_spdx_expressions(expression, terms):
    assert evaluate_expression(parse_tokens(expression)) == terms


def test_spdx_operator_precedence():
    assert (
        to_postfix(parse_tokens("a OR b AND c WITH d OR e"))
        == "a b c d WITH AND OR e OR".split()
    )


def test_maps_license_ids_to_families():
    license_ids = [
        "BSD-3-Clause",
        "GPLv2+",
        "CC-BY-SA-4.0",
        "CC0-1.0",
        "MIT-0",
        "Unheard-1.0",
    ]
    assert [*map(family, license_ids)] == [
        "bsd",
        "gpl",
        "cc-by-sa",
        "cc0",
        "mit",
        "other",
    ]


def test_scan_returns_labels_terms_and_scores(spark):
    texts = [
        "é /* SPDX-License-Identifier: Apache-2.0 WITH LLVM-exception OR GPL-2.0 */ All rights reserved.",
        "Licensed under CC BY-NC 4.0.",
        f"{LONG_TEXT} the MIT\nlicense",
        "SPDX-License-Identifier:",
    ]
    assert collect_sorted_tuples(
        scan_licenses(documents(spark, texts)), "doc_id", "labels", "terms", "score"
    ) == [
        (0, ["all-rights-reserved", "apache", "gpl"], "permissive", 1),
        (1, ["cc-by", "cc-by-nc"], "restricted", 1 - 0.5**5),
        (2, ["mit"], "permissive", 0.75),
        (3, [], "unknown", 1),
    ]


def test_phrases_do_not_match_across_documents(spark):
    docs = (
        documents(spark, ["the mit", None, "license"])
        .coalesce(1)
        .sortWithinPartitions("doc_id")
    )
    assert collect_sorted_tuples(scan_licenses(docs), "score") == [(0,)] * 3


def test_edge_case_rows_and_empty_table(spark):
    actual = collect_sorted_tuples(
        scan_licenses(odd_documents(spark)), "n_words", "labels", "terms", "score"
    )
    assert actual == [
        (count, [], None, 0)
        for count in sorted(len(plain_words(text)) for _, text, _ in EDGE_CASE_ROWS)
    ]
    assert scan_licenses(no_documents(spark)).collect() == []
