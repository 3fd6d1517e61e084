"""Connected components by alternating star operations (Kiveris et al., 2014).

Each task first contracts its edges locally, so most graphs converge in one or two iterations.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatlens.operators.joins import salted_join
from beatlens.runtime import Checkpoint

EDGE_SCHEMA = "node long, label long"
EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each node with the smallest node ID in its connected component.

    Takes undirected (``node``, ``label``) edges. Each component's smallest node has no output row.
    """
    checkpoint = Checkpoint(edges, edges=F.count("*"))
    forest = checkpoint.rows
    while checkpoint.measured["edges"]:
        task_count = math.ceil(checkpoint.measured["edges"] / edges_per_task)
        # Contracting before the shuffle leaves a high-degree node at most one edge per batch.
        # Sorting first makes batches deterministic, so a retried task produces the same output.
        merged = forest.sortWithinPartitions("label", "node").mapInArrow(
            _contract_edges, EDGE_SCHEMA
        )
        by_node = merged.groupBy(F.pmod(F.xxhash64("node"), task_count))
        stars = by_node.applyInArrow(spanning_stars, EDGE_SCHEMA)
        previous = checkpoint
        checkpoint = Checkpoint(stars, edges=F.count("*"))
        previous.discard()
        if _has_converged(checkpoint.rows):
            break
        parents = (
            checkpoint.rows.groupBy("node").agg(F.min("label")).toDF("label", "parent")
        )
        with_parents = salted_join(checkpoint.rows, parents, ["label"], "left")
        forest = with_parents.select(
            "node", F.coalesce("parent", "label").alias("label")
        )
    return checkpoint.rows


def spanning_stars(edges: pa.Table) -> pa.Table:
    """Reduce each component to a star, with edges to its smallest node from all the others."""
    endpoints = np.concatenate([edges["node"].to_numpy(), edges["label"].to_numpy()])
    nodes, endpoints = np.unique(endpoints, return_inverse=True)
    left, right = endpoints.reshape(2, len(edges))
    roots = np.arange(len(nodes))
    while (unmerged := left != right).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        left, right = roots[left], roots[right]
    is_leaf = roots != np.arange(len(nodes))
    return pa.table({"node": nodes[is_leaf], "label": nodes[roots[is_leaf]]})


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from spanning_stars(pa.table(batch)).to_batches()


def _has_converged(forest: DataFrame) -> bool:
    """Check that every node has at most one label and that no label is itself labelled."""
    endpoints = forest.select(
        F.posexplode(F.array("node", "label")).alias("side", "end")
    )
    role_counts = endpoints.groupBy("end").agg(
        F.expr("count_if(side = 0) + max(side) AS roles")
    )
    return role_counts.filter("roles > 1").isEmpty()
