"""Approximate maximum inner product search over balanced posting lists (Chen et al., 2021).

Each vector is assigned to its nearest centroid and replicated to others if it lies near a cluster
boundary. A query probes the lists whose centroid distance is within a pruning ratio of the distance
to its nearest centroid. The ratio is calibrated as the smallest value at which a sample of queries
reaches the target recall against brute-force search. Vectors are augmented with one extra dimension
to equalise their norms, which reduces maximum inner product search to nearest neighbour search
(Bachrach et al., 2014).

Input DataFrames have the columns `vec_id` and `embedding`. Rows are ignored if the id is null or
the vector is null, all zeros, or contains a null or non-finite value. Shorter vectors are
zero-padded. Indexed or query rows with the same id are treated as one, using their best score.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from riskloom.llm.batches import build_list_array
from riskloom.llm.centroids import CentroidGraph, fit_centroid_graph, ranks_and_ratios
from riskloom.runtime import create_small_dataframe
from riskloom.sources.storage import materialize

log = logging.getLogger(__name__)

_MATCHES_SCHEMA = "query_id long, vec_id long, score double"
_SAMPLES_PER_LIST = 16
_POSTING_BEAM_WIDTH = 16


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building and searching a vector index."""

    sample_values: int = 1 << 22
    """Sample size for fitting centroids, as rows times dimensions. All vectors are still indexed."""
    replicas: int = 4
    boundary_ratio: float = 1.1
    """A vector is assigned to up to `replicas` lists within this ratio of its minimum distance."""
    least_probes: int = 8
    recall: float = 0.96
    recall_queries: int = 256
    """Number of queries sampled to calibrate the pruning ratio to the target `recall`."""
    block_postings: int = 4096
    block_queries: int = 512
    """Each list's postings and queries are split into blocks of approximately these sizes."""


@dataclass(frozen=True)
class VectorIndex:
    """A centroid graph and a materialized DataFrame of all vectors with their posting `lists`."""

    graph: CentroidGraph
    postings: DataFrame
    settings: IndexSettings

    @property
    def dimensions(self) -> int:
        """The maximum dimensionality of the indexed vectors."""
        return self.graph.centroids.shape[1] - 1


def build_index(
    vectors: DataFrame, settings: IndexSettings = IndexSettings()
) -> VectorIndex:
    """Index all valid vectors into approximately sqrt(n) posting lists."""
    valid_vectors = _filter_valid_vectors(vectors)
    squared_norm_expr = (
        "aggregate(embedding, 0D, (total, value) -> total + double(value) * value)"
    )
    count, dimensions, max_norm = valid_vectors.selectExpr(
        "count(1)",
        "coalesce(max(size(embedding)), 1)",
        f"coalesce(sqrt(max({squared_norm_expr})), 1D)",
    ).first()

    def augment(embeddings: pa.Array) -> np.ndarray:
        scaled = _to_matrix(embeddings, dimensions) / max_norm
        extra_dimension = np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))
        return np.column_stack([scaled, extra_dimension]).astype(np.float32)

    sample = _sample_by_hash(
        valid_vectors, count, max(settings.sample_values // dimensions, 1)
    )
    points = (
        np.unique(augment(sample["embedding"]), axis=0)
        if count
        else np.ones((1, 2), np.float32)
    )
    graph = fit_centroid_graph(
        points, max(min(math.isqrt(count), len(points) // _SAMPLES_PER_LIST), 1)
    )

    def assign_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices, list_ids, distances = graph.search(
                augment(batch["embedding"]), _POSTING_BEAM_WIDTH
            )
            ranks, ratios = ranks_and_ratios(row_indices, distances)
            is_assigned = (ranks < settings.replicas) & (
                ratios <= settings.boundary_ratio
            )
            yield _with_posting_lists(
                batch, row_indices[is_assigned], list_ids[is_assigned]
            )

    postings = valid_vectors.mapInArrow(
        assign_lists, f"{valid_vectors.schema.toDDL()}, lists array<long>"
    )
    return VectorIndex(graph, materialize(postings), settings)


def nearest_neighbours(index: VectorIndex, queries: DataFrame, k: int) -> DataFrame:
    """Return each query's approximate top `k` as `query_id`, 1-based `rank`, `vec_id` and `score`.

    The score is the double-precision inner product of the original vectors. Ties are broken by the
    smaller `vec_id`, and the vector with the same id as the query is excluded.
    """
    queries = materialize(_filter_valid_vectors(queries))
    graph = index.graph
    dimensions = index.dimensions
    settings = index.settings
    pruning_ratio = calibrate_pruning_ratio(index, queries, k)

    def assign_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), settings.block_queries):
                block = batch.slice(offset, settings.block_queries)
                points = _to_query_points(block["embedding"], dimensions)
                yield _with_posting_lists(
                    block,
                    *graph.search(points, settings.least_probes, pruning_ratio)[:2],
                )

    def search_tile(query_table: pa.Table, posting_table: pa.Table) -> pa.Table:
        return pa.table(_exact_top_k(query_table, posting_table, dimensions, k)[0])

    probes = materialize(
        queries.mapInArrow(
            assign_probes, f"{queries.schema.toDDL()}, lists array<long>"
        )
    )
    query_groups, posting_groups = _build_tiles(probes, index.postings, settings)
    return _top_k_per_query(
        query_groups.cogroup(posting_groups).applyInArrow(search_tile, _MATCHES_SCHEMA),
        k,
    ).selectExpr(
        "query_id",
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank",
        "vec_id",
        "score",
    )


def calibrate_pruning_ratio(index: VectorIndex, queries: DataFrame, k: int) -> float:
    """Return the minimum distance ratio at which a sample of valid queries meets the target recall."""
    dimensions = index.dimensions
    settings = index.settings
    sample = _sample_by_hash(queries, queries.count(), settings.recall_queries)

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matches, row_indices = _exact_top_k(sample, pa.table(batch), dimensions, k)
            yield pa.record_batch(
                {**matches, "lists": batch["lists"].take(row_indices)}
            )

    matches = index.postings.mapInArrow(
        brute_force_search, f"{_MATCHES_SCHEMA}, lists array<long>"
    )
    ground_truth = _top_k_per_query(matches, k).collect()
    if not ground_truth:
        return 1.0
    query_points = dict(
        zip(
            sample["vec_id"].to_pylist(),
            _to_query_points(sample["embedding"], dimensions),
        )
    )
    ratios_by_query = {
        query_id: _min_probe_ratios(index, point)
        for query_id, point in query_points.items()
    }
    required_ratios = np.array(
        [ratios_by_query[match.query_id][match.lists].min() for match in ground_truth]
    )
    ratio = float(np.quantile(required_ratios, settings.recall, method="higher")) * (
        1 + 1e-6
    )
    log.info(
        "distance ratio %.4f gives a sampled recall of %.3f",
        ratio,
        np.mean(required_ratios <= ratio),
    )
    return ratio


def _min_probe_ratios(index: VectorIndex, point: np.ndarray) -> np.ndarray:
    """Return, for each posting list, the minimum pruning ratio at which the query probes it."""
    distances = np.linalg.norm(index.graph.centroids - point, axis=1)
    order = np.argsort(distances)
    ranks, ratios = ranks_and_ratios(np.zeros(len(order)), distances[order])
    return np.where(ranks < index.settings.least_probes, 1.0, ratios)[np.argsort(order)]


def _build_tiles(
    probes: DataFrame, postings: DataFrame, settings: IndexSettings
) -> tuple:
    """Group both sides for a cogroup that pairs every query block and posting block of a list."""
    sides = {
        "query": (probes, settings.block_queries),
        "posting": (postings, settings.block_postings),
    }
    entries = {
        side: df.selectExpr("vec_id", "embedding", "explode(lists) AS list")
        for side, (df, _) in sides.items()
    }
    query_blocks, posting_blocks = (
        entries[side]
        .groupBy("list")
        .agg(expr(f"ceil(count(1) / {size}) AS {side}_blocks"))
        for side, (_, size) in sides.items()
    )
    block_counts = query_blocks.join(posting_blocks, "list")
    # Safe to collect: there is one row per list, and the sample size bounds the number of lists.
    block_count_rows = block_counts.collect()

    def group_by_tile(side: str, other_side: str):
        broadcast_counts = broadcast(
            create_small_dataframe(
                probes.sparkSession, block_count_rows, block_counts.schema.toDDL()
            )
        )
        return (
            entries[side]
            .join(broadcast_counts, "list")
            .selectExpr(
                *("vec_id", "embedding", "list"),
                f"pmod(xxhash64(vec_id), {side}_blocks) AS {side}_block",
                f"explode(sequence(0, {other_side}_blocks - 1)) AS {other_side}_block",
            )
            .groupBy("list", "query_block", "posting_block")
        )

    return group_by_tile("query", "posting"), group_by_tile("posting", "query")


def _exact_top_k(
    query_table: pa.Table, posting_table: pa.Table, dimensions: int, k: int
) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Return each query's exact top `k` matches and their row indices in `posting_table`."""
    query_ids = query_table["vec_id"].to_numpy()
    vec_ids = posting_table["vec_id"].to_numpy()
    queries, vectors = (
        _to_matrix(table["embedding"], dimensions)
        for table in (query_table, posting_table)
    )
    is_candidate = query_ids[:, None] != vec_ids
    if len(vec_ids) > k:
        approx_scores = np.where(is_candidate, queries @ vectors.T, -np.inf)
        tolerance = (
            1e-12
            * np.linalg.norm(queries, axis=1)
            * np.linalg.norm(vectors, axis=1).max()
        )
        is_candidate &= (
            approx_scores
            >= (np.partition(approx_scores, -k, axis=1)[:, -k] - tolerance)[:, None]
        )

    # Sum in a fixed order for deterministic scores: matmul rounding varies between blocks.
    query_rows, posting_rows = np.nonzero(is_candidate)
    scores = np.zeros(len(posting_rows))
    for query_values, vector_values in zip(queries.T.copy(), vectors.T.copy()):
        scores += query_values.take(query_rows) * vector_values.take(posting_rows)
    order = np.lexsort((vec_ids[posting_rows], -scores, query_rows))
    top_k = order[np.arange(len(order)) - query_rows.searchsorted(query_rows) < k]
    query_rows = query_rows[top_k]
    posting_rows = posting_rows[top_k]
    return {
        "query_id": query_ids[query_rows],
        "vec_id": vec_ids[posting_rows],
        "score": scores[top_k],
    }, posting_rows


def _top_k_per_query(matches: DataFrame, k: int) -> DataFrame:
    """Return the top `k` distinct matches per query. Spark also applies the limit pre-shuffle."""
    rank_expr = (
        "dense_rank() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS place"
    )
    return (
        matches.selectExpr("*", rank_expr)
        .filter(f"place <= {k}")
        .groupBy("query_id", "vec_id")
        .agg(*(F.max(column).alias(column) for column in matches.columns[2:]))
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.selectExpr("bigint(vec_id) AS vec_id", "embedding").filter(
        """vec_id IS NOT NULL AND exists(embedding, value -> value != 0)
        AND forall(embedding, value -> abs(value) < double('inf'))"""
    )


def _sample_by_hash(vectors: DataFrame, row_count: int, size: int) -> pa.Table:
    """Deterministically sample up to `size` of the `row_count` rows by hashing `vec_id`."""
    hash_expr = f"pmod(xxhash64(vec_id, 'sample'), {max(row_count, 1)})"
    candidates = vectors.filter(f"{hash_expr} < {2 * size}")
    return candidates.orderBy(expr(hash_expr), "vec_id").limit(size).toArrow()


def _to_query_points(embeddings: pa.Array, dimensions: int) -> np.ndarray:
    matrix = _to_matrix(embeddings, dimensions)
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return np.pad(matrix / np.where(norms > 0, norms, 1), ((0, 0), (0, 1))).astype(
        np.float32
    )


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    lengths = pc.list_value_length(embeddings).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=dimensions)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        embeddings
    ).to_numpy()
    return matrix[:, :dimensions]


def _with_posting_lists(
    batch: pa.RecordBatch, row_indices: np.ndarray, list_ids: np.ndarray
) -> pa.RecordBatch:
    return batch.append_column(
        "lists",
        build_list_array(list_ids, np.bincount(row_indices, minlength=len(batch))),
    )
