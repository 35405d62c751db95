"""Distributed connected components over an edge list.

Edges are rewritten until every component is a star centred on its smallest node, using the two alternating steps
of Kiveris et al. (2014). Here the second step contracts a whole batch of edges at once, not just one node's edges.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, stack

from shelfcast.llm.arrays import rebatch_by_key
from shelfcast.llm.rows import salted_left_join
from shelfcast.session import checkpointed

EDGES_SCHEMA = "node bigint, parent bigint"
EDGES_PER_BATCH = 500_000


def compute_star_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a minimal edge set with the same connectivity, linking each node to the smallest in its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = parents != np.arange(len(nodes))
    return nodes[is_leaf], nodes[parents[is_leaf]]


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` with `root`, the smallest node in its component. Edges must satisfy `node` > `parent`."""
    while True:
        edges = checkpointed(edges)
        neighbour_stats = checkpointed(
            edges.select(
                stack(lit(2), "node", "parent", "parent", "node").alias("node", "other")
            )
            .groupBy("node")
            .agg(
                F.min("other").alias("lowest"),
                F.max("other").alias("highest"),
                count("*").alias("n_rows"),
            )
            .withColumn("root", least("node", "lowest"))
        )
        if not neighbour_stats.filter("root < node AND root < highest").count():
            return neighbour_stats.select("node", "root")
        parent_stats = neighbour_stats.withColumnRenamed("node", "parent")
        edges = (
            salted_left_join(
                edges, parent_stats.select("parent", "root"), "parent", parent_stats
            )
            .select("node", col("root").alias("parent"))
            .repartition("node")
            .sortWithinPartitions("node")
            .mapInArrow(_contract_edges, EDGES_SCHEMA)
        )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for edges in rebatch_by_key(batches, "node", EDGES_PER_BATCH):
        nodes, parents = compute_star_edges(
            edges["node"].to_numpy(), edges["parent"].to_numpy()
        )
        yield pa.record_batch({"node": nodes, "parent": parents})
