"""Connected components using per-partition union-find and graph contraction across partitions."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from riskloom.operators.joins import skewed_join
from riskloom.sources.storage import materialize

EDGES_PER_TASK = 1_000_000


def union_find(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node in `range(size)` with its component's minimum, for edges `(left, right)`."""
    parents = np.arange(size)
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        left, right = parents[left], parents[right]
        unmerged = left != right
        left, right = left[unmerged], right[unmerged]
    return parents


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each `node` with the minimum node in its component, as `root`.

    `edges` is a materialized table with columns `a` and `b`. Each task runs union-find on its own
    partition. Where partitions assign a node different roots, those roots are connected and the
    contracted graph is solved recursively. Edges are range-partitioned, so a node's edges are
    colocated if they fit in one task and split across tasks otherwise.
    """
    num_edges = edges.count()
    if num_edges <= links_per_task:
        return materialize(_local_components(edges.coalesce(1)))

    # Partition on a pseudorandom endpoint; a fixed one wouldn't colocate adjacent edges of a chain.
    endpoint = expr(f"if(xxhash64(a, b, {num_edges}) > 0, a, b)")
    partitioned = edges.repartitionByRange(
        -(-num_edges // links_per_task), endpoint, "a", "b"
    )
    local_roots = materialize(_local_components(partitioned))
    min_roots = materialize(
        local_roots.groupBy("node").agg(F.min("root").alias("least"))
    )
    conflicts = local_roots.join(min_roots, "node").filter("root != least")
    contracted_edges = conflicts.selectExpr("root AS a", "least AS b")
    global_roots = connected_components(
        materialize(contracted_edges.distinct()), links_per_task
    )
    merged = skewed_join(
        min_roots, global_roots.withColumnRenamed("node", "least"), ["least"]
    )
    return materialize(merged.selectExpr("node", "coalesce(root, least) AS root"))


def _local_components(edges: DataFrame) -> DataFrame:
    def find_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = [np.column_stack([batch["a"], batch["b"]]) for batch in batches]
        if pairs:
            nodes, endpoints = np.unique(
                np.concatenate(pairs).ravel(), return_inverse=True
            )
            roots = union_find(len(nodes), endpoints[0::2], endpoints[1::2])
            yield pa.record_batch({"node": nodes, "root": nodes[roots]})

    return edges.select("a", "b").mapInArrow(find_roots, "node long, root long")
