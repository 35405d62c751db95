"""License detection from notice phrases and SPDX identifier tags.

A single Aho-Corasick automaton matches all phrases and tags in one pass over the tokenized text, so matching ignores
case, punctuation and line breaks. The expression after a tag, such as `(MIT OR GPL-2.0) AND Apache-2.0`, is read
from the original text, parsed with the shunting-yard algorithm and evaluated to the license terms it imposes.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from typing import Any

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.llm.arrays import chunk_batches
from shelfcast.llm.rows import document_id, text_bytes
from shelfcast.llm.words import SPLIT_ON_PUNCTUATION_LOWER, TokenizedTexts

# License labels grouped by the terms they impose, ordered from least to most restrictive.
LICENSE_FAMILIES = {
    "public-domain": ("cc0", "unlicense", "public-domain"),
    "permissive": ("mit", "apache", "bsd", "isc", "zlib", "bsl", "cc-by"),
    "weak-copyleft": ("lgpl", "mpl", "epl", "cddl"),
    "copyleft": ("gpl", "agpl", "gfdl", "eupl", "odbl", "cc-by-sa"),
    "restricted": ("cc-by-nc", "cc-by-nd", "cc-by-nc-sa", "cc-by-nc-nd"),
    "proprietary": ("all-rights-reserved",),
    "unknown": ("other",),
}
FAMILY_NAMES = tuple(LICENSE_FAMILIES)
LICENSE_STRICTNESS = {
    label: level
    for level, labels in enumerate(LICENSE_FAMILIES.values())
    for label in labels
}

# Maps each license notice phrase to its license label.
NOTICE_PHRASES = {
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "apache license": "apache",
    "mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc",
    "boost software license": "bsl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "open database license": "odbl",
    "cc by": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc by nc": "cc-by-nc",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nc nd": "cc-by-nc-nd",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "cc0 1 0": "cc0",
    "released into the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}
SPDX_TAG_PHRASE = "spdx license identifier"

OPERATOR_PRECEDENCE = {"OR": 1, "AND": 2, "WITH": 3}
TOKEN_PATTERN = re.compile(rb"[ \t:]*+([()]|[A-Za-z0-9]++(?:[.:-][A-Za-z0-9]++)*+\+?)")
VERSION_SUFFIX_PATTERN = re.compile(r"(-?v?(?<!^cc)\d.*|\+)$")

SCAN_SCHEMA = (
    "doc_id bigint, n_words bigint, notices array<struct<word bigint, phrase string, label string>>,"
    " tags array<struct<word bigint, expression string, terms string>>, labels array<string>, terms string,"
    " score double"
)


def scan_licenses(
    docs: DataFrame, notices: Mapping[str, str] = NOTICE_PHRASES
) -> DataFrame:
    """Detect licenses in each text without a shuffle. Returns one row per input row, regardless of its ID.

    Words are runs of digits, ASCII letters and non-ASCII characters, with A-Z lowercased, and are indexed from 0.
    The keys of `notices` must be such words joined by spaces.

    - `notices`: every phrase match, including overlapping ones. `tags`: every SPDX identifier tag.
    - `labels`: the sorted license labels found in the notices and tags.
    - `terms`: the strictest of `FAMILY_NAMES` imposed by the tags, or by the notices if there are no tags; null if
      there are neither. A malformed expression or an unlisted license evaluates to `unknown`.
    - `score`: the confidence that a license is stated. Each word of a distinct matched phrase halves the
      uncertainty, and any tag gives a score of 1. A text without matches, including an empty one, scores 0.
    """
    schema = StructType.fromDDL(SCAN_SCHEMA)
    texts = docs.select(document_id(), text_bytes())
    return texts.mapInArrow(
        partial(_scan_batches, dict(notices), to_arrow_schema(schema)), schema
    )


def tokenize_expression(text: bytes, start: int, stop: int) -> list[str]:
    """Tokenize the SPDX expression at `start`, stopping at the end of the line or at trailing non-expression text."""
    tokens: list[str] = []
    depth = 0
    while match := TOKEN_PATTERN.match(text, start, stop):
        token = match[1].decode()
        token = token.upper() if token.upper() in OPERATOR_PRECEDENCE else token
        is_complete = (
            bool(tokens) and not depth and tokens[-1] not in OPERATOR_PRECEDENCE
        )
        if is_complete and token not in OPERATOR_PRECEDENCE:
            break
        tokens.append(token)
        depth += (token == "(") - (token == ")")
        start = match.end()
    return tokens


def to_postfix(tokens: Sequence[str]) -> list[str] | None:
    """Convert an infix expression to postfix with the shunting-yard algorithm. Return None if it is malformed."""
    output = []
    operator_stack = []
    expects_operand = True
    for token in tokens:
        if expects_operand == (token == ")" or token in OPERATOR_PRECEDENCE):
            return None
        expects_operand = token == "(" or token in OPERATOR_PRECEDENCE
        if token == "(":
            operator_stack.append(token)
        elif token == ")":
            while operator_stack and operator_stack[-1] != "(":
                output.append(operator_stack.pop())
            if not operator_stack:
                return None
            operator_stack.pop()
        elif token in OPERATOR_PRECEDENCE:
            while (
                operator_stack
                and OPERATOR_PRECEDENCE.get(operator_stack[-1], 0)
                >= OPERATOR_PRECEDENCE[token]
            ):
                output.append(operator_stack.pop())
            operator_stack.append(token)
        else:
            output.append(token)
    return (
        None
        if expects_operand or "(" in operator_stack
        else output + operator_stack[::-1]
    )


def evaluate_expression(tokens: Sequence[str]) -> str:
    """Return the license terms that an SPDX expression imposes.

    OR takes the less restrictive operand, AND takes the more restrictive one, and WITH reduces copyleft to weak
    copyleft.
    """
    postfix = to_postfix(tokens)
    if postfix is None:
        return "unknown"
    levels: list[int] = []
    for token in postfix:
        if token not in OPERATOR_PRECEDENCE:
            levels.append(LICENSE_STRICTNESS[family(token)])
            continue
        right, left = levels.pop(), levels.pop()
        if token == "WITH":
            levels.append(
                FAMILY_NAMES.index("weak-copyleft")
                if FAMILY_NAMES[left] == "copyleft"
                else left
            )
        else:
            levels.append(min(left, right) if token == "OR" else max(left, right))
    return FAMILY_NAMES[levels[0]]


def family(identifier: str) -> str:
    """Return the label of a license identifier: its lowercase name without the version, or `other` if unlisted."""
    name = VERSION_SUFFIX_PATTERN.sub("", identifier.lower())
    return name if name in LICENSE_STRICTNESS else "other"


def _scan_batches(
    notices: dict[str, str], schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Latin-1 decodes each byte to one character, so the automaton reports byte offsets.
    automaton = ahocorasick.Automaton()
    for phrase in [*notices, SPDX_TAG_PHRASE]:
        automaton.add_word(f" {phrase} ".encode().decode("latin-1"), phrase)
    automaton.make_automaton()
    empty_result = {
        "notices": [],
        "tags": [],
        "labels": [],
        "terms": None,
        "score": 0.0,
    }
    for chunk in chunk_batches(batches):
        words = TokenizedTexts.split(chunk["text"], SPLIT_ON_PUNCTUATION_LOWER)
        results = {
            row: _build_scan_result(
                words, row, chunk["text"][row].as_py(), sorted(matches), notices
            )
            for row, matches in _find_phrases(automaton, words).items()
        }
        rows = enumerate(zip(chunk["doc_id"].to_pylist(), words.counts.tolist()))
        records = [
            {"doc_id": doc_id, "n_words": count, **results.get(row, empty_result)}
            for row, (doc_id, count) in rows
        ]
        yield pa.RecordBatch.from_pylist(records, schema)


def _find_phrases(
    automaton: ahocorasick.Automaton, words: TokenizedTexts
) -> dict[int, list[tuple[int, int, str]]]:
    """Return phrase matches by row index, each as (first word index, exclusive end index, phrase)."""
    matches = defaultdict(list)
    for stop, phrase in automaton.iter(" " + words.data.decode("latin-1")):
        end = int(np.searchsorted(words.starts, stop))
        first = end - phrase.count(" ") - 1
        row = int(words.text_of(first))
        if end <= words.bounds[row + 1]:
            matches[row].append((first, end, phrase))
    return matches


def _build_scan_result(
    words: TokenizedTexts,
    row: int,
    text: bytes,
    matches: list[tuple[int, int, str]],
    notices: dict[str, str],
) -> dict[str, Any]:
    offset = int(words.bounds[row])
    notice_matches = [
        (first - offset, phrase, notices[phrase])
        for first, _, phrase in matches
        if phrase in notices
    ]
    tag_matches = [
        (first - offset, *words.byte_range(row, first, end))
        for first, end, phrase in matches
        if phrase == SPDX_TAG_PHRASE
    ]
    labels = {label for *_, label in notice_matches}
    tags = []
    limits = [*(start for _, start, _ in tag_matches[1:]), len(text)]
    for (word_index, _, stop), limit in zip(tag_matches, limits):
        tokens = tokenize_expression(text, stop, limit)
        tags.append((word_index, " ".join(tokens), evaluate_expression(tokens)))
        for previous_token, token in zip(["", *tokens], tokens):
            if previous_token != "WITH" and token not in (
                "(",
                ")",
                *OPERATOR_PRECEDENCE,
            ):
                labels.add(family(token))
    imposed_terms = [terms for *_, terms in tags] or [
        FAMILY_NAMES[LICENSE_STRICTNESS.get(label, -1)] for label in labels
    ]
    uncertainty = (
        0.0
        if tags
        else math.prod(
            0.5 ** len(phrase.split())
            for phrase in {phrase for _, phrase, _ in notice_matches}
        )
    )
    return {
        "notices": notice_matches,
        "tags": tags,
        "labels": sorted(labels),
        "terms": max(imposed_terms, key=FAMILY_NAMES.index),
        "score": 1 - uncertainty,
    }
