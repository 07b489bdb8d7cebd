"""Distributed connected components for graphs too large for a single task."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, count, count_distinct

from runsieve.llm.batches import Batches
from runsieve.operators.joins import Lookup
from runsieve.sources.scratch import materialize

EDGES_PER_TASK = 1_000_000

# Materializing and counting the edges costs more than a pass, and extra passes are harmless.
_PASSES_PER_CHECKPOINT = 4

_FOREST_SCHEMA = "node bigint, parent bigint"

# Multiplying by an odd number permutes the 64-bit integers. Ranking nodes by this hash avoids
# needing one pass per edge when IDs increase along a chain.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def connected_components(
    links: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each non-root ``node`` to its component's ``root``, given edges as two bigint columns.

    Each task contracts its edges into stars. Edges are then repartitioned by leaf node, which
    co-locates stars that share a node, until every node has one parent. A leaf contributes one
    edge per star and a centre none, so a giant component is spread over all tasks.
    """
    forest = materialize(
        links.mapInArrow(
            lambda batches: map(_contract_to_stars, batches), _FOREST_SCHEMA
        )
    )
    while True:
        edge_count, node_count = forest.agg(count("*"), count_distinct("node")).first()
        if edge_count == node_count:
            return _compress_paths(forest)
        for _ in range(_PASSES_PER_CHECKPOINT):
            partitioned_df = forest.repartition(
                math.ceil(edge_count / links_per_task), "node"
            )
            forest = partitioned_df.mapInArrow(_contract_partition, _FOREST_SCHEMA)
        forest = materialize(forest)


def _contract_partition(batches: Batches) -> Batches:
    if buffered := list(batches):
        yield _contract_to_stars(pa.concat_batches(buffered))


def _contract_to_stars(links: pa.RecordBatch) -> pa.RecordBatch:
    """Link each non-root node to the lowest-ranked node of its component within this batch."""
    endpoints = np.concatenate([column.to_numpy() for column in links.columns])
    hashes = endpoints.view(np.uint64) * _HASH_MULTIPLIER
    _, first_indices, ranks = np.unique(hashes, return_index=True, return_inverse=True)
    nodes = endpoints[first_indices]
    root = np.arange(len(first_indices))
    edges = ranks.reshape(2, -1)
    while edges.size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        edges = root[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_leaf = nodes != nodes[root]
    return pa.record_batch({"node": nodes[is_leaf], "parent": nodes[root][is_leaf]})


def _compress_paths(forest: DataFrame) -> DataFrame:
    """Replace parents with grandparents (pointer jumping) until every parent is a root."""
    while True:
        parent_lookup = Lookup(forest.toDF("parent", "grandparent"), ["parent"])
        joined_df = parent_lookup.join(
            parent_lookup.rows.toDF("node", "parent"), "left"
        )
        if not joined_df.filter("grandparent IS NOT NULL").count():
            return parent_lookup.rows.toDF("node", "root")
        forest = joined_df.select("node", coalesce("grandparent", "parent"))
