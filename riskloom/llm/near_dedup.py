"""Near-duplicate detection using SuperMinHash, LSH banding, exact verification and union-find.

Candidate pairs are never enumerated per bucket. Documents with identical shingle sets collapse into
one node. Each node that shares a bucket is then assigned to a hub, the most central node in its
buckets, and compared with that hub's other followers in bounded-size blocks. This resolves nearly
all buckets in linear time, regardless of duplicate group size. Buckets that still span multiple
components are resolved by exact block-by-block comparison. Tasks emit only the edges that merge
two components.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr

from riskloom.llm.batches import build_list_array, map_texts
from riskloom.llm.components import connected_components
from riskloom.llm.set_comparison import (
    MAX_TRACKED_NODES,
    count_exclusive_shingles,
    spanning_links,
)
from riskloom.llm.superminhash import (
    band_keys,
    rows_per_band,
    build_shingle_sets,
    compute_signatures,
)
from riskloom.operators.joins import broadcast_if_small, lookup_join, skewed_join
from riskloom.sources.storage import materialize

_NODE_COLUMNS = ("node", "n_shingles", "fingerprint", "n_rows")


@dataclass(frozen=True)
class SimilaritySettings:
    """Similarity threshold and block size limits for near-duplicate detection."""

    shingle_words: int = 5
    percent: int = 80
    """Minimum Jaccard similarity, in percent, between the shingle sets of two near-duplicates."""
    miss_rate: float = 1e-5
    """LSH false negative rate for a pair exactly at the threshold. It drops quickly above it."""
    block_documents: int = 512
    block_shingles: int = 1 << 19
    """Approximate maximum number of documents and shingles per verification block."""


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return `n_shingles`, `component_id` (the group's minimum id) and `kept` for each `doc_id`.

    Text is split on ASCII whitespace and A-Z are lowercased. A text shorter than the shingle size
    forms a single shingle. Null or blank texts have no shingles and never match. Rows with the same
    id are treated as one document, represented by the text with the most shingles, and are counted
    in `n_rows`. Rows with a null id are ignored.
    """
    sketches = materialize(_compute_sketches(docs, similarity))
    threshold_percent = similarity.percent
    exact_duplicate_groups = (
        sketches.filter("n_shingles > 0")
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("node"), count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )
    documents = skewed_join(sketches, exact_duplicate_groups, ["fingerprint"])
    documents = documents.withColumn("node", coalesce("node", "doc_id"))

    buckets = materialize(
        _find_candidate_buckets(documents.filter("node = doc_id AND n_shingles > 0"))
    )
    followers = _followers(buckets, similarity)
    shingle_sets = materialize(_recompute_shingle_sets(docs, followers, similarity))
    edges = materialize(
        spanning_links(
            _build_follower_tiles(followers).join(shingle_sets, "node"),
            threshold_percent,
        )
    )
    components = connected_components(edges)

    unresolved = materialize(_find_unresolved_members(buckets, followers, components))
    if not unresolved.isEmpty():
        shingle_sets = shingle_sets.join(
            broadcast_if_small(unresolved.select("node")), "node", "left_semi"
        )
        tiles = _build_neighbourhood_tiles(
            _prune_unlinkable_members(unresolved, shingle_sets, similarity), similarity
        )
        extra_edges = materialize(
            spanning_links(tiles.join(shingle_sets, "node"), threshold_percent)
        )
        components = connected_components(edges.union(extra_edges))

    return documents.join(broadcast_if_small(components), "node", "left").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(root, node) AS component_id",
        "doc_id = coalesce(root, node) AS kept",
        "n_rows",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep one row per group from `find_near_duplicate_groups`, preserving all columns.

    The row with the smallest id is kept, with ties broken by the longest text. Rows with a null id
    are always kept.
    """
    groups = find_near_duplicate_groups(docs, similarity)
    duplicate_ids = materialize(
        groups.filter("NOT kept OR n_rows > 1").select("doc_id", "kept")
    )
    rows = docs.selectExpr("doc_id", "struct(*) AS original")
    result = rows.join(broadcast_if_small(duplicate_ids), "doc_id", "left_anti")
    if not (repeated_ids := duplicate_ids.filter("kept")).isEmpty():
        longest_text_expr = (
            "max_by(original, struct(length(original.text), original.text)) AS original"
        )
        repeated_rows = rows.join(
            broadcast_if_small(repeated_ids), "doc_id", "left_semi"
        )
        result = result.union(
            repeated_rows.groupBy("doc_id").agg(expr(longest_text_expr))
        )
    return result.select("original.*")


def _compute_sketches(docs: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    band_size = rows_per_band(similarity.percent / 100, similarity.miss_rate)

    def sketch_batch(batch: pa.RecordBatch) -> list:
        shingle_sets = build_shingle_sets(batch["text"], similarity.shingle_words)
        keys = band_keys(compute_signatures(shingle_sets), band_size)
        bands = build_list_array(keys.ravel(), [keys.shape[1]] * len(keys))
        return [batch["doc_id"], shingle_sets.sizes, shingle_sets.fingerprints(), bands]

    schema = "doc_id long, n_shingles long, fingerprint binary, bands array<long>"
    largest_sketch = expr("max(struct(n_shingles, fingerprint, bands)) AS largest")
    return (
        map_texts(docs.filter("doc_id IS NOT NULL"), ["doc_id"], sketch_batch, schema)
        .groupBy("doc_id")
        .agg(largest_sketch, count("*").alias("n_rows"))
        .select("doc_id", "largest.*", "n_rows")
    )


def _find_candidate_buckets(nodes: DataFrame) -> DataFrame:
    """Return the members of LSH buckets that contain at least two nodes.

    A node's `centrality` is the sum of its bucket sizes. Its `clique` is its smallest bucket, if
    that has at most `MAX_TRACKED_NODES` members, and co-locates close duplicates in one block.
    """
    bucket_entries = nodes.selectExpr(*_NODE_COLUMNS, "explode(bands) AS bucket")
    bucket_sizes = (
        bucket_entries.groupBy("bucket")
        .agg(count("*").alias("members"))
        .filter("members > 1")
    )
    clique_expr = f"if(members <= {MAX_TRACKED_NODES}, bucket, node)"
    return (
        skewed_join(bucket_entries, bucket_sizes, ["bucket"])
        .filter("members IS NOT NULL")
        .selectExpr(
            "*",
            "sum(members) OVER (PARTITION BY node) AS centrality",
            f"min_by({clique_expr}, struct(members, bucket)) OVER (PARTITION BY node) AS clique",
        )
        .drop("members")
    )


def _followers(buckets: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Assign each node a `hub` (the most central node in its buckets) and a `block` of that hub."""
    followers = (
        _with_group_aggregates(
            buckets,
            ["bucket"],
            "max(centrality) AS top",
            _select_hub_expr("node", "centrality"),
        )
        .groupBy(*_NODE_COLUMNS, "clique")
        .agg(expr(_select_hub_expr("hub", "top")))
    )
    with_block_counts = _with_group_aggregates(
        materialize(followers), ["hub"], f"{_block_count_expr(similarity)} AS blocks"
    )
    return with_block_counts.selectExpr(
        *_NODE_COLUMNS, "hub", "pmod(xxhash64(clique), blocks) AS block"
    )


def _build_follower_tiles(followers: DataFrame) -> DataFrame:
    """Build one tile per block, including the hub so that a large group's blocks stay connected."""
    members = followers.selectExpr(
        "hub", "block", "explode(array(node, hub)) AS node"
    ).distinct()
    return members.selectExpr("*", "block AS other_block", "node AS root")


def _find_unresolved_members(
    buckets: DataFrame, followers: DataFrame, components: DataFrame
) -> DataFrame:
    """Return members of buckets that span multiple components and weren't verified in one block.

    Here a bucket's `hub` is its largest component. Buckets with the same hub form a neighbourhood,
    so a group that produces a hot bucket in every band is processed only once.
    """
    component_sizes = _with_group_aggregates(components, ["root"], "count(1) AS size")
    nodes = followers.join(component_sizes, "node", "left").selectExpr(
        "node",
        "coalesce(root, node) AS root",
        "coalesce(size, 1) AS size",
        "xxhash64(hub, block) AS tile",
    )
    members = materialize(
        buckets.select("bucket", "node", "n_shingles").join(nodes, "node")
    )
    is_unresolved_expr = "min(root) < max(root) AND min(tile) < max(tile) AS is_open"
    hubs = members.groupBy("bucket").agg(
        expr(_select_hub_expr("root", "size")), expr(is_unresolved_expr)
    )
    unresolved = lookup_join(members, hubs.filter("is_open"), ["bucket"]).filter(
        "is_open"
    )
    return unresolved.select("hub", "node", "root", "n_shingles").distinct()


def _prune_unlinkable_members(
    members: DataFrame, shingle_sets: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Filter out members that provably cannot match a node in another component.

    Shingles exclusive to one component can only enlarge the Jaccard union. This bound prunes,
    without pairwise comparison, the many documents that share a long passage but have too much
    unique text. A member is flagged `aloof` if its exclusive shingles exceed half of the allowed
    difference, so two such members cannot match each other.
    """
    with_block_counts = _with_group_aggregates(
        members, ["hub"], f"{_block_count_expr(similarity)} AS blocks"
    )
    with_blocks = with_block_counts.selectExpr(
        "*", "pmod(xxhash64(node), blocks) AS block"
    )
    exclusive_counts = count_exclusive_shingles(with_blocks.join(shingle_sets, "node"))
    with_exclusive_counts = materialize(
        members.join(exclusive_counts, ["hub", "node"], "left").fillna(0, "own")
    )

    def can_link_expr(other_exclusive_col: str) -> str:
        return f"100 * (n_shingles - own) >= {similarity.percent} * (n_shingles + {other_exclusive_col})"

    linkable = _with_group_aggregates(
        with_exclusive_counts, ["hub"], "min(own) AS least"
    ).filter(can_link_expr("least"))
    return linkable.selectExpr("*", f"NOT {can_link_expr('own')} AS aloof")


def _build_neighbourhood_tiles(
    members: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Build tiles that pair each non-`insider` block with itself and every later block.

    The `insider` rows are either the hub's component or the `aloof` members, whichever set is
    larger. Their blocks are numbered last and don't need to be compared with each other.
    """
    mostly_aloof_expr = "count_if(aloof) > count_if(root = hub)"

    def num_blocks_expr(negation: str) -> str:
        count_exprs = (
            _block_count_expr(similarity, negation + predicate)
            for predicate in ("aloof", "root = hub")
        )
        return f"if({mostly_aloof_expr}, {', '.join(count_exprs)})"

    with_block_counts = _with_group_aggregates(
        members,
        ["hub"],
        f"{mostly_aloof_expr} AS mostly_aloof",
        f"{num_blocks_expr('NOT ')} AS outside",
        f"{num_blocks_expr('')} AS inside",
        "min(root) < max(root) AND NOT every(aloof) AS is_open",
    ).selectExpr("*", "if(mostly_aloof, aloof, root = hub) AS insider")
    block_expr = "if(insider, outside + pmod(xxhash64(node), inside), pmod(xxhash64(node), outside))"
    paired_blocks_expr = "sequence(0, if(insider, outside, outside + inside) - 1)"
    return (
        with_block_counts.filter("is_open")
        .selectExpr(
            "hub",
            "node",
            "root",
            f"{block_expr} AS mine",
            f"explode({paired_blocks_expr}) AS other",
        )
        .selectExpr(
            *("hub", "node", "root"),
            "least(mine, other) AS block",
            "greatest(mine, other) AS other_block",
        )
    )


def _recompute_shingle_sets(
    docs: DataFrame, nodes: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Recompute the full shingle sets of the given nodes from their source texts."""

    def shingle_batch(batch: pa.RecordBatch) -> list:
        batch_sets = build_shingle_sets(batch["text"], similarity.shingle_words)
        matches_fingerprint = pc.equal(
            batch["fingerprint"], pa.array(batch_sets.fingerprints())
        )
        shingles = build_list_array(
            batch_sets.elements.view(np.int64), batch_sets.sizes
        )
        return [
            batch["doc_id"].filter(matches_fingerprint),
            shingles.filter(matches_fingerprint),
        ]

    target_docs = nodes.selectExpr("node AS doc_id", "fingerprint", "n_rows")
    texts = docs.select("doc_id", "text").join(
        broadcast_if_small(target_docs), "doc_id"
    )
    shingle_sets = map_texts(
        texts,
        ["doc_id", "fingerprint"],
        shingle_batch,
        "node long, shingles array<long>",
    )
    return (
        shingle_sets
        if target_docs.filter("n_rows > 1").isEmpty()
        else shingle_sets.dropDuplicates(["node"])
    )


def _with_group_aggregates(
    materialized_df: DataFrame, keys: list[str], *aggregates: str
) -> DataFrame:
    """Join per-group aggregates back onto each row, without shuffling a whole group to one task."""
    return lookup_join(
        materialized_df,
        materialized_df.groupBy(*keys).agg(*map(expr, aggregates)),
        keys,
    )


def _select_hub_expr(candidate_col: str, weight_col: str) -> str:
    return f"min_by({candidate_col}, struct(-{weight_col}, {candidate_col})) AS hub"


def _block_count_expr(similarity: SimilaritySettings, counted: str = "true") -> str:
    """Return a SQL aggregate for the number of blocks needed by the rows matching `counted`."""
    blocks_by_documents = f"count_if({counted}) / {similarity.block_documents}"
    blocks_by_shingles = (
        f"sum(if({counted}, n_shingles, 0)) / {similarity.block_shingles}"
    )
    return f"ceil(greatest({blocks_by_documents}, {blocks_by_shingles}))"
