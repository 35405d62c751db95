import random

import pytest

from shelfcast.llm.decontamination import (
    TilingSettings,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from shelfcast.session import create_small_df
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    no_documents,
    odd_documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples


def make_benchmark_df(spark, rows):
    return with_conflicting_columns(
        create_small_df(spark, rows, "item_id bigint, text string")
    )


def reference_tiles(doc, item, min_match):
    doc = [*doc.split(), 0]
    item = [*item.split(), 1]
    tiles = []
    while True:
        longest_match = 0, 0, 0
        for item_start in range(len(item)):
            for doc_start in range(len(doc)):
                length = 0
                while doc[doc_start + length] == item[item_start + length]:
                    length += 1
                longest_match = (
                    (doc_start, item_start, length)
                    if length > longest_match[2]
                    else longest_match
                )
        doc_start, item_start, length = longest_match
        if length < min_match:
            return sorted(tiles)
        doc[doc_start : doc_start + length], item[item_start : item_start + length] = [
            0
        ] * length, [1] * length
        tiles.append(longest_match)


@pytest.mark.parametrize("block_bytes", [400, 10**6])
def test_tiles_match_reference_greedy_tiling(spark, block_bytes):
    texts = [random_text(seed, seed, vocabulary=3) for seed in range(60)] + [
        "w0 " * 200
    ]
    items = [
        random_text(100 + seed, 8 + 3 * seed, vocabulary=3) for seed in range(10)
    ] + ["w0 " * 30]
    expected = []
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(items):
            tiles = reference_tiles(text, item, 4)
            if (coverage := sum(tile[2] for tile in tiles) / len(item.split())) >= 0.5:
                expected.append((doc_id, item_id, coverage, tiles))
    assert 50 < len(expected) < 500
    settings = TilingSettings(block_bytes=block_bytes)
    result = find_overlaps(
        documents(spark, texts), make_benchmark_df(spark, enumerate(items)), settings
    )
    assert (
        collect_sorted_tuples(result, "doc_id", "item_id", "coverage", "tiles")
        == expected
    )


def test_flags_reordered_and_reformatted_benchmark_items(spark):
    parts = [random_text(seed, 8) for seed in range(5)]
    texts = [
        f"{random_text(9, 50)} {' filler '.join(reversed(parts))}",
        "“" + "”,\n“".join(parts[:3]).upper() + "”",
        " filler ".join(parts[:2] * 10),
        " ".join(random.Random(1).sample(" ".join(parts).split(), 40)),
    ]
    result = flag_contaminated(
        documents(spark, texts), make_benchmark_df(spark, [(7, ". ".join(parts))])
    )
    uncontaminated = False, 0, None, 0, 0
    assert collect_sorted_tuples(result) == [
        (0, True, 1, 7, 1, 5),
        (1, True, 1, 7, 0.6, 1),
        (2, *uncontaminated),
        (3, *uncontaminated),
    ]


def test_handles_edge_case_rows(spark):
    docs = odd_documents(spark)
    duplicate_items = [(item_id, random_text(4, 20)) for item_id in (5, 5, 6)]
    items = make_benchmark_df(
        spark,
        [
            (1, None),
            (2, ""),
            (3, random_text(8, 3)),
            (None, LONG_TEXT[-200:]),
            *duplicate_items,
        ],
    )
    flags = flag_contaminated(docs, items)
    assert flags.count() == len(EDGE_CASE_ROWS)
    contaminated_rows = collect_sorted_tuples(
        flags.filter("contaminated"), "doc_id", "n_items", "item_id"
    )
    assert contaminated_rows == [(4, 2, 5), (4, 2, 5), (5, 2, 5), (2**63 - 1, 1, None)]
    clean_docs = drop_contaminated(docs, items)
    assert clean_docs.dtypes == docs.dtypes and clean_docs.count() == len(
        EDGE_CASE_ROWS
    ) - len(contaminated_rows)


def test_handles_empty_tables(spark):
    assert (
        flag_contaminated(
            no_documents(spark), make_benchmark_df(spark, [(1, random_text(1, 9))])
        ).collect()
        == []
    )
    assert drop_contaminated(
        odd_documents(spark), make_benchmark_df(spark, [])
    ).count() == len(EDGE_CASE_ROWS)
