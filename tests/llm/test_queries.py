"""Tests for the built-in corpus queries and the pipeline, using the sample data."""

import html
import re
import zlib

import duckdb
import pandas as pd
import pytest

import corpus_pipeline
from shelfcast.llm import queries
from shelfcast.llm.cli import main
from shelfcast.llm.sql import get_query_sql
from shelfcast.sources.sinks import write_parquet
from tests.llm.corpora import no_documents, odd_documents
from tests.support import assert_same_rows, collect_sorted_tuples


def table(data_dir, name):
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


@pytest.mark.parametrize(
    "query", [queries.archived_pages, queries.exact_copies, queries.repeated_passages]
)
def test_queries_match_reference_sql(spark, sample_dir, query):
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        assert_same_rows(
            query(spark, sample_dir),
            connection.sql(get_query_sql(query.__name__)).to_arrow_table(),
        )


def test_page_texts_extracts_article_content(spark, sample_dir):
    expected = []
    for page in table(sample_dir, "pages").itertuples():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = [
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        ]
        text = "\n".join(filter(None, blocks))
        expected.append((page.page_id, page.url, text, len(text)))
    assert collect_sorted_tuples(queries.page_texts(spark, sample_dir)) == sorted(
        expected
    )


def test_license_report_counts_base_phrases(spark, tmp_path):
    texts = ["MIT license; cc-by-nc, BSD license and MIT License", None]
    pd.DataFrame({"doc_id": [1, 2], "text": texts}).to_parquet(
        tmp_path / "documents.parquet"
    )
    assert collect_sorted_tuples(
        queries.license_report(spark, str(tmp_path)).drop("score")
    ) == [
        (1, 10, 3, 0, 8, "cc-by,mit", "bsd,cc-by,cc-by-nc,mit", "restricted"),
        (2, 0, 0, None, None, "", "", None),
    ]


def test_detects_toxicity_without_holdout_label_leakage(spark, sample_dir, tmp_path):
    labels = table(sample_dir, "labels")
    scores = queries.toxicity_scores(spark, sample_dir).toArrow()
    holdout = scores.to_pandas().merge(labels).query("held_out")
    assert (holdout["predicted"] == holdout["toxic"]).mean() > max(
        0.9, 1 - holdout["toxic"].mean()
    )
    holdout_mask = [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in labels["doc_id"]
    ]
    assert sum(holdout_mask) == len(holdout)
    labels.loc[holdout_mask, "toxic"] = 1
    labels.to_parquet(tmp_path / "labels.parquet")
    table(sample_dir, "documents")[["doc_id", "text"]].to_parquet(
        tmp_path / "documents.parquet"
    )
    assert_same_rows(queries.toxicity_scores(spark, str(tmp_path)), scores)


def test_pipeline_removes_duplicate_contaminated_and_toxic_documents(spark, sample_dir):
    mixed = corpus_pipeline.run(spark, sample_dir).toPandas()
    retained = mixed.drop_duplicates("doc_id")
    docs = table(sample_dir, "documents")
    assert (
        len(retained.merge(docs)) == len(retained) > len(docs) / 2
        and mixed["doc_id"].value_counts().max() == 2
    )
    assert retained["text"].is_unique
    assert not any(
        item in text
        for item in table(sample_dir, "benchmark")["text"]
        for text in retained["text"]
    )
    assert not retained.merge(queries.toxicity_scores(spark, sample_dir).toPandas())[
        "predicted"
    ].any()
    fingerprints = [
        int(hex_value, 16)
        for hex_value in retained.merge(
            queries.near_copies(spark, sample_dir).toPandas()
        )["fingerprint"]
    ]
    assert all(
        (left ^ right).bit_count() > 4
        for i, left in enumerate(fingerprints)
        for right in fingerprints[:i]
    )


@pytest.mark.parametrize(
    ("make", "counts"), [(odd_documents, [13, 9, 8, 8]), (no_documents, [0] * 4)]
)
def test_stages_handle_edge_case_rows_and_empty_tables(
    spark, tiny_dir, tmp_path, make, counts
):
    docs = make(spark).drop("lookup", "a.b")
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for (name, stage), expected_count in zip(filter_stages, counts, strict=True):
        filtered_df = write_parquet(stage(spark, docs, tiny_dir), f"{tmp_path}/{name}")
        assert (
            filtered_df.dtypes == docs.dtypes and filtered_df.count() == expected_count
        ), name
        docs = filtered_df
    assert (
        mix_stage(spark, docs, tiny_dir).select(docs.columns).subtract(docs).isEmpty()
    )


def test_cli_writes_report(spark, tiny_dir, tmp_path):
    main(["source_mix", "--data", tiny_dir, "--output", f"{tmp_path}/report.parquet"])
    report = table(tmp_path, "report")
    assert sorted(report["doc_id"]) == sorted(table(tiny_dir, "documents")["doc_id"])
    assert report["taken"].sum() == pytest.approx(1.5 * report["size"].sum(), rel=0.03)
    assert (report["taken"] == report["size"] * report["places"].str.count(":")).all()
