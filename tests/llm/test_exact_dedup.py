import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit

from shelfcast.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    sha256,
)
from tests.llm.corpora import (
    MANY_PARTITIONS_CONF,
    documents,
    no_documents,
    odd_documents,
)
from tests.support import configured, collect_sorted_tuples

RESULT_COLUMNS = "doc_id", "keep_id", "group_size", "kept"


def expected_dedup_results(texts, select_keep_id):
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[text].append(doc_id)
    return sorted(
        (doc_id, select_keep_id(ids), len(ids), doc_id == select_keep_id(ids))
        for ids in groups.values()
        for doc_id in ids
    )


@pytest.mark.parametrize(
    ("keep", "levels", "partitions"),
    [("smallest", 1, 7), ("largest", 2, 19), ("largest", 4, 1)],
)
def test_duplicate_groups_match_reference_for_any_tree_shape(
    spark, keep, levels, partitions
):
    rng = random.Random(1)
    texts = [
        "hot" if rng.random() < 0.34 else f"text {rng.randrange(500)}"
        for _ in range(1200)
    ]
    with configured(spark, MANY_PARTITIONS_CONF):
        result = find_exact_duplicates(
            documents(spark, texts).repartition(partitions),
            keep,
            levels,
            run_entries=50,
        )
        assert collect_sorted_tuples(result, *RESULT_COLUMNS) == expected_dedup_results(
            texts, min if keep == "smallest" else max
        )


def test_hash_collisions_do_not_merge_different_texts(spark):
    texts = ["ab", "ba", "ab", "Ab", "ab ", "ba"]
    result = find_exact_duplicates(
        documents(spark, texts), digest=lambda text: sha256(lit(""))
    )
    assert collect_sorted_tuples(result, *RESULT_COLUMNS) == expected_dedup_results(
        texts, min
    )


def test_handles_edge_case_rows(spark):
    result = find_exact_duplicates(odd_documents(spark), "largest")
    assert collect_sorted_tuples(result, *RESULT_COLUMNS) == [
        (None, None, 1, True),
        (None, 6, 2, False),
        (-(2**63), -(2**63), 1, True),
        (1, 2, 2, False),
        (2, 2, 2, True),
        (3, 3, 1, True),
        (4, 5, 3, False),
        (4, 5, 3, False),
        (5, 5, 3, True),
        (6, 6, 1, True),
        (6, 6, 2, True),
        (9, 9, 1, True),
        (2**63 - 1, 2**63 - 1, 1, True),
    ]
    assert result.filter("doc_id = 1").first().digest == hashlib.sha256(b"").digest()


def test_drop_duplicates_keeps_one_row_per_text_and_preserves_schema(spark):
    docs = odd_documents(spark)
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert collect_sorted_tuples(deduplicated, "doc_id", "row_key") == [
        (doc_id, "mine") for doc_id in (None, -(2**63), 1, 3, 4, 6, 6, 9, 2**63 - 1)
    ]


def test_handles_empty_table(spark):
    assert find_exact_duplicates(no_documents(spark)).collect() == []
