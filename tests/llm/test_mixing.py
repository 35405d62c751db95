import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from shelfcast.llm.hypergeometric import sample_hypergeometric, split_quotas
from shelfcast.llm.mixing import MixSettings, mix_sources, plan_mix
from shelfcast.session import create_small_df
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    MANY_PARTITIONS_CONF,
    documents,
    no_documents,
    odd_documents,
    random_text,
)
from tests.support import configured, collect_sorted_tuples

MIX_SETTINGS = MixSettings(
    weights=(5, 2, 1), budget=1.5, block_words=40, shard_words=10**6, min_shards=6
)
# Row counts per source, in code point order with null last. The first source has over a third of the rows.
SOURCES = {"B": 900, "a": 40, "b": 500, "z": 100, "～": 300, "😀": 200, None: 150}


@pytest.fixture(scope="module")
def corpus(spark):
    row_sources = [source for source, count in SOURCES.items() for _ in range(count)]
    rows = [
        (n, random_text(n, random.Random(n).randrange(30)), source)
        for n, source in enumerate(row_sources)
    ]
    return create_small_df(spark, rows, DOCUMENTS_SCHEMA)


def reference_targets(sizes, weights, budget):
    targets, uncapped = {}, list(sizes)
    while True:
        scale = (budget - sum(targets.values())) / sum(
            weights[source] for source in uncapped
        )
        capped = {
            source: 2 * sizes[source]
            for source in uncapped
            if scale * weights[source] > 2 * sizes[source]
        }
        if not capped:
            return targets | {source: scale * weights[source] for source in uncapped}
        targets, uncapped = targets | capped, [
            source for source in uncapped if source not in capped
        ]


def draws_of(spark, *parameters):
    columns = [lit(value).cast("bigint") for value in parameters]
    return (
        spark.range(20_000)
        .select(sample_hypergeometric(*columns, col("id")).alias("drawn"))
        .toPandas()["drawn"]
    )


@pytest.mark.parametrize(
    ("total", "marked", "drawn"),
    [(1, 1, 1), (2, 1, 1), (9, 7, 5), (1000, 3, 10), (200, 60, 100)],
)
def test_samples_follow_hypergeometric_distribution(spark, total, marked, drawn):
    frequencies = draws_of(spark, total, marked, drawn).value_counts(normalize=True)
    for count in range(drawn + 1):
        pmf = (
            math.comb(marked, count)
            * math.comb(total - marked, drawn - count)
            / math.comb(total, drawn)
        )
        assert frequencies.get(count, 0) == pytest.approx(
            pmf, abs=4 * math.sqrt(pmf / 20_000) + 1e-4 * (pmf > 0)
        )


def test_sample_mean_and_variance_for_large_population(spark):
    samples = draws_of(spark, 30 * 10**9, 10 * 10**9, 15 * 10**9)
    assert samples.mean() == pytest.approx(
        5e9, abs=1500
    ) and samples.var() == pytest.approx(15e9 / 9, rel=0.05)


def test_split_quotas_preserves_totals_and_matches_permutation_variance(spark):
    quotas, n_shards = [9000, 1, 3000, 57, 4000], 300
    allocations = split_quotas(
        create_small_df(spark, enumerate(quotas), "source_no bigint, n_blocks bigint"),
        5,
        n_shards,
        1,
    )
    allocations = allocations.toPandas().sort_values("shard")
    total = sum(quotas)
    shard_sizes = allocations.groupby("shard")["n_slots"].sum()
    assert (
        shard_sizes.index.tolist() == [*range(n_shards)]
        and shard_sizes.max() - shard_sizes.min() == 1
    )
    for source_no, rows in allocations.groupby("source_no"):
        assert [*rows["first_slot"], quotas[source_no]] == [
            0,
            *rows["n_slots"].cumsum(),
        ]
    for source_no in (0, 2, 4):
        share = quotas[source_no] / total
        counts = allocations.loc[allocations["source_no"] == source_no, "n_slots"]
        assert counts.var() == pytest.approx(
            total / n_shards * share * (1 - share), rel=0.25
        )


def test_sources_reach_their_capped_targets(spark, corpus):
    rows = plan_mix(corpus, MIX_SETTINGS).usage().collect()
    sizes = {
        source: sum(row.size for row in rows if row.source == source)
        for source in SOURCES
    }
    targets = reference_targets(
        sizes, dict(zip(SOURCES, [5, 2, 1] * 3)), 1.5 * sum(sizes.values())
    )
    assert len(rows) == sum(SOURCES.values())
    for row in rows:
        assert row.source_size == sizes[row.source] and row.target == pytest.approx(
            targets[row.source]
        )
        epochs = row.target / row.source_size
        assert row.taken in (
            row.size * math.floor(epochs),
            row.size * math.ceil(epochs),
        )
    for source, target in targets.items():
        assert sum(row.taken for row in rows if row.source == source) == pytest.approx(
            target, abs=15
        )


def test_shards_are_balanced_shuffled_and_independent_of_partitioning(spark, corpus):
    mixed_df = mix_sources(corpus, MIX_SETTINGS)
    assert not any(
        node in mixed_df._jdf.queryExecution().toString()
        for node in ("EvalPython", "InArrow", "InPandas")
    )
    rows = mixed_df.toPandas().fillna({"source": "none"})
    assert rows["shard"].nunique() == 6
    for _, shard in rows.groupby("shard"):
        assert shard["position"].tolist() == [*range(len(shard))]
        assert len(shard) == pytest.approx(len(rows) / 6, rel=0.1)
        assert (shard["source"] != shard["source"].shift()).mean() > 0.5
    with configured(spark, MANY_PARTITIONS_CONF):
        repartitioned = (
            mix_sources(corpus.repartition(7), MIX_SETTINGS)
            .select("shard", "position", "doc_id")
            .collect()
        )
    assert sorted(repartitioned) == sorted(
        zip(rows["shard"], rows["position"], rows["doc_id"])
    )


def test_edge_case_rows_and_named_weights(spark):
    docs = odd_documents(spark)
    settings = MixSettings({"a": 1, "b": 1, None: 1}, budget=5, min_shards=2)
    mixed_df = mix_sources(docs.withColumn("Shard", lit("mine")), settings)
    assert mixed_df.columns == [*docs.columns, "epoch", "shard", "position"]
    expected = [
        row for row in EDGE_CASE_ROWS if (row[1] or "").strip() and row[2] != "é"
    ] * 2
    assert Counter(
        map(tuple, mixed_df.select("doc_id", "text", "source").collect())
    ) == Counter(expected)


def test_empty_table_and_null_text(spark):
    assert mix_sources(no_documents(spark), MIX_SETTINGS).collect() == []
    assert collect_sorted_tuples(
        plan_mix(documents(spark, [None]), MIX_SETTINGS).usage()
    ) == [(0, 0, 0, 0, 0, "a", [])]
