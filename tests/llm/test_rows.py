import pytest
from pyspark.sql.functions import count, expr, spark_partition_id

from shelfcast.llm import rows
from shelfcast.llm.rows import apply_dedup_decisions, row_key, salted_left_join
from tests.llm.corpora import MANY_PARTITIONS_CONF, odd_documents
from tests.support import configured, collect_sorted_tuples


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_dedup_returns_same_rows_with_broadcast_and_shuffle_joins(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(rows, "BROADCAST_ROWS", broadcast_rows)
    docs = odd_documents(spark)
    deduped_df = apply_dedup_decisions(
        docs,
        docs.select(row_key().alias("row_key"), expr("NOT source <=> 'a' AS kept")),
    )
    assert ("BroadcastHashJoin" in deduped_df._jdf.queryExecution().toString()) == bool(
        broadcast_rows
    )
    assert deduped_df.dtypes == docs.dtypes
    assert collect_sorted_tuples(deduped_df, "doc_id") == [
        (n,) for n in (None, -(2**63), 2, 4, 6, 6, 9)
    ]


def test_salted_join_spreads_skewed_key_across_partitions(spark):
    skewed_df = spark.range(30_000).withColumn("key", expr("if(id % 3 = 0, 0, id)"))
    lookup_df = spark.range(20_000).selectExpr("id AS key", "id + 1 AS answer")
    with configured(spark, MANY_PARTITIONS_CONF):
        joined = salted_left_join(
            skewed_df,
            lookup_df,
            "key",
            skewed_df.groupBy("key").agg(count("*").alias("n_rows")),
        )
        joined = joined.withColumn("task", spark_partition_id()).toPandas()
    assert len(joined) == 30_000 and joined["answer"].equals(
        (joined["key"] + 1).where(joined["key"] < 20_000)
    )
    assert joined["task"].value_counts().max() < 1.3 * 30_000 / 5
