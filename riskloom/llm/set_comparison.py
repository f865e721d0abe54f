"""Exact comparison of shingle sets, processed in blocks of bounded size.

Each row holds a `node`, its `shingles`, the `root` of its connected component, and the `hub` and
`block` it is assigned to.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.batches import build_list_array
from riskloom.llm.components import union_find

MAX_TRACKED_NODES = 32
_BATCH_COLUMNS = 2048


def spanning_links(tiles: DataFrame, percent: int) -> DataFrame:
    """Compare the sets in each tile, a (`block`, `other_block`) pair, by Jaccard similarity.

    Returns edges (`a`, `b`) between component roots: a spanning forest per tile that connects all
    pairs with a similarity of at least `percent` percent.
    """

    def find_spanning_edges(tile: pa.Table) -> pa.Table:
        intersections = _intersection_sizes(tile["shingles"])
        sizes = intersections.diagonal()
        is_similar = 100 * intersections >= percent * (
            sizes[:, None] + sizes - intersections
        )
        roots, root_indices = np.unique(tile["root"].to_numpy(), return_inverse=True)
        left, right = np.nonzero(np.triu(is_similar, 1))
        new_roots = roots[
            union_find(len(roots), root_indices[left], root_indices[right])
        ]
        return pa.table(
            {"a": roots[new_roots != roots], "b": new_roots[new_roots != roots]}
        )

    return tiles.groupBy("hub", "block", "other_block").applyInArrow(
        find_spanning_edges, "a long, b long"
    )


def count_exclusive_shingles(members: DataFrame) -> DataFrame:
    """Return `own`, a lower bound on the number of exclusive shingles, per hub and node.

    A shingle is exclusive if it occurs in no other component. Each block is pre-aggregated, so a
    shingle shared by many nodes is shuffled once per block and is never counted as exclusive. The
    shingles are then range-partitioned by hash, into as many ranges as the hub has `blocks`.
    """
    columns = ["shingles", "nodes", "roots", "own"]

    def merge_block(block: pa.Table) -> pa.Table:
        sizes = pc.list_value_length(block["shingles"]).to_numpy()
        nodes, roots = (
            block[name].to_numpy().repeat(sizes) for name in ("node", "root")
        )
        is_candidate = np.ones(len(nodes), bool)
        shingles, *other_arrays = _merge_shingle_occurrences(
            _flatten_to_numpy(block["shingles"]), nodes, roots, is_candidate
        )
        range_ids = ((shingles >> 32) + 2**31) * block["blocks"][0].as_py() >> 32
        ranges, lengths = np.unique(range_ids, return_counts=True)
        list_arrays = [
            build_list_array(values, lengths) for values in (shingles, *other_arrays)
        ]
        hubs = pa.repeat(block["hub"][0], len(ranges))
        return pa.table([hubs, ranges, *list_arrays], ["hub", "range", *columns])

    def count_exclusive(merged: pa.Table) -> pa.Table:
        _, nodes, _, is_exclusive = _merge_shingle_occurrences(
            *(_flatten_to_numpy(merged[name]) for name in columns)
        )
        nodes, counts = np.unique(nodes[is_exclusive], return_counts=True)
        return pa.table(
            {
                "hub": pa.repeat(merged["hub"][0], len(counts)),
                "node": nodes,
                "own": counts,
            }
        )

    list_schema = (
        "shingles array<long>, nodes array<long>, roots array<long>, own array<boolean>"
    )
    return (
        members.groupBy("hub", "block")
        .applyInArrow(merge_block, f"hub long, range long, {list_schema}")
        .groupBy("hub", "range")
        .applyInArrow(count_exclusive, "hub long, node long, own long")
        .groupBy("hub", "node")
        .agg(F.sum("own").alias("own"))
    )


def _merge_shingle_occurrences(
    shingles: np.ndarray, nodes: np.ndarray, roots: np.ndarray, is_exclusive: np.ndarray
) -> list[np.ndarray]:
    """Sort occurrences by shingle and collapse each non-exclusive shingle to one occurrence.

    A shingle stays exclusive if it occurs at most `MAX_TRACKED_NODES` times, all in one component.
    """
    order = np.argsort(shingles)
    shingles, nodes, roots = shingles[order], nodes[order], roots[order]
    is_first = np.append(True, shingles[1:] != shingles[:-1])
    group_starts = np.flatnonzero(is_first)
    counts = np.diff(group_starts, append=len(order))
    is_candidate = is_exclusive[order] & (roots == roots[group_starts].repeat(counts))
    is_exclusive = (
        np.logical_and.reduceat(is_candidate, group_starts)
        & (counts <= MAX_TRACKED_NODES)
    ).repeat(counts)
    return [
        values[is_exclusive | is_first]
        for values in (shingles, nodes, roots, is_exclusive)
    ]


def _intersection_sizes(sets: pa.ChunkedArray) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes, with the set sizes on the diagonal.

    Multiplies the incidence matrix by its transpose, using only the shingles that are shared.
    """
    sizes = pc.list_value_length(sets).to_numpy()
    elements = _flatten_to_numpy(sets)
    order = np.argsort(elements)
    rows = np.repeat(np.arange(len(sets)), sizes)[order]
    elements = elements[order]
    is_duplicate = np.append(False, elements[1:] == elements[:-1])
    is_shared = is_duplicate | np.roll(is_duplicate, -1)
    rows = rows[is_shared]
    columns = np.cumsum(~is_duplicate[is_shared]) - 1

    intersections = np.zeros((len(sets), len(sets)))
    for start in range(0, columns.max(initial=-1) + 1, _BATCH_COLUMNS):
        batch = slice(*columns.searchsorted([start, start + _BATCH_COLUMNS]))
        incidence = np.zeros((len(sets), columns[batch][-1] - start + 1), np.float32)
        incidence[rows[batch], columns[batch] - start] = 1
        intersections += incidence @ incidence.T
    np.fill_diagonal(intersections, sizes)
    return intersections


def _flatten_to_numpy(list_array: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(list_array).to_numpy()
