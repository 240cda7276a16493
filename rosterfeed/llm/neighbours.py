"""Maximum inner product search using one vantage-point tree per shard.

The inner product is not a metric, so each shard maps its vectors onto a sphere with one extra
dimension (Bachrach et al., 2014). The largest inner product then corresponds to the smallest
Euclidean distance, so subtrees can be pruned with the triangle inequality (Yianilos, 1993).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterfeed.llm.arrays import find_runs, columns
from rosterfeed.llm.runtime import required_group_count, ship_library, stage

SHARD_ROWS = 16_384
QUERY_BLOCK_ROWS = 4_096
LEAF_ROWS = 256
# Rounding tolerances for dot products and the distances derived from them, relative to the norms.
DOT_PRODUCT_TOLERANCE = 1e-12
DISTANCE_TOLERANCE = 1e-6


@dataclass(frozen=True)
class VectorIndex:
    """A sharded index with one row per vector, at a `slot` in its (`dimensions`, `shard`) tree.

    A subtree is a contiguous range of slots whose first vector is the vantage point. The first half
    of the remaining vectors lies within that row's `radius`, and the second half lies outside it.
    """

    nodes: DataFrame
    shards: int
    leaf_rows: int


def build_index(
    vectors: DataFrame,
    *,
    shard_rows: int = SHARD_ROWS,
    leaf_rows: int = LEAF_ROWS,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> VectorIndex:
    """Index all valid vectors in shards of about `shard_rows` rows.

    A row is dropped if its id is null, or if its vector is null, empty, all zeros, or has a null or
    non-finite component. Rows are deduplicated on id and vector. Other columns are ignored.
    """
    ship_library(vectors.sparkSession)
    valid_vectors = _filter_valid_vectors(vectors, id_column, vector_column)
    num_shards = required_group_count(valid_vectors.count(), shard_rows)
    sharded_vectors = valid_vectors.withColumn("shard", _assign_group(num_shards))
    nodes = sharded_vectors.groupBy("dimensions", "shard").applyInArrow(
        lambda shard: _build_vp_tree(shard, leaf_rows),
        "id long, vector array<double>, dimensions int, shard int, slot long, radius double",
    )
    return VectorIndex(stage(nodes), num_shards, leaf_rows)


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    *,
    relaxation: float = 1.0,
    block_rows: int = QUERY_BLOCK_ROWS,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each query's top `k` by inner product: `query_id`, `rank`, neighbour id and `score`.

    A subtree is pruned if its distance lower bound times `relaxation` exceeds the distance to the
    current k-th neighbour. A value of 1 gives exact search; higher values trade recall for speed.
    Scores are always exact, in double precision, and ties are broken by the smaller id.

    Queries are validated like indexed rows. A query never matches its own id or a vector of a
    different dimension, and returns fewer than `k` rows if there are too few candidates. Different
    vectors with the same query id are ranked together. Each block of about `block_rows` queries is
    searched against each shard in a single task.
    """
    if k < 1 or relaxation < 1:
        raise ValueError("k and relaxation must be 1 or more")
    valid_queries = _filter_valid_vectors(queries, id_column, vector_column)
    num_blocks = required_group_count(valid_queries.count(), block_rows)
    query_blocks = valid_queries.withColumn(
        "block", _assign_group(num_blocks)
    ).withColumn("shard", _explode_group_ids(index.shards))
    trees = index.nodes.withColumn("block", _explode_group_ids(num_blocks))
    leaf_rows = index.leaf_rows

    def search_tile(nodes: pa.Table, query_block: pa.Table) -> pa.Table:
        if not len(nodes) or not len(query_block):
            return _hits(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
        return _TreeSearch(nodes, query_block, k, relaxation, leaf_rows).run()

    tile_keys = ["dimensions", "shard", "block"]
    hits = trees.groupBy(tile_keys).cogroup(query_blocks.groupBy(tile_keys))
    hits = hits.applyInArrow(search_tile, "query_id long, id long, score double")
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    ranked = hits.select(
        "query_id", rank.alias("rank"), F.col("id").alias(id_column), "score"
    )
    return ranked.filter(F.col("rank") <= k)


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    df = df.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(vector_column).cast("array<double>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < float("inf"))
    valid_df = df.filter(
        F.isnotnull("id") & is_finite & F.exists("vector", lambda value: value != 0)
    )
    return stage(valid_df.distinct().withColumn("dimensions", F.size("vector")))


def _assign_group(num_groups: int) -> Column:
    return F.pmod(F.xxhash64("id", "vector"), num_groups).cast("int")


def _explode_group_ids(num_groups: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_groups - 1)))


def _to_matrix(table: pa.Table) -> np.ndarray:
    return pc.list_flatten(table["vector"]).to_numpy().reshape(len(table), -1)


def _child_ranges(start: int, end: int) -> tuple[tuple[int, int], tuple[int, int]]:
    """Return the slot ranges of a subtree's inner and outer children."""
    middle = (start + 1 + end) // 2
    return (start + 1, middle), (middle, end)


def _build_vp_tree(shard: pa.Table, leaf_rows: int) -> pa.Table:
    """Arrange a shard's rows in tree order. Radii are distances on the unit sphere."""
    shard = shard.sort_by("id")
    vectors = _to_matrix(shard)
    norms = np.linalg.norm(vectors, axis=1)
    points = np.column_stack(
        [vectors / norms.max(), np.sqrt(1 - (norms / norms.max()) ** 2)]
    )
    order = np.arange(len(points))
    radii = np.zeros(len(points))
    subtrees = [(0, len(points))]
    while subtrees:
        start, end = subtrees.pop()
        if end - start > leaf_rows:
            # Pick the point farthest from the parent's vantage point; boundary points split well.
            order[[start, end - 1]] = order[[end - 1, start]]
            remaining = order[start + 1 : end]
            distances = np.linalg.norm(points[remaining] - points[order[start]], axis=1)
            distance_order = np.argsort(distances, kind="stable")
            order[start + 1 : end] = remaining[distance_order]
            inner, outer = _child_ranges(start, end)
            radii[start] = distances[distance_order[outer[0] - inner[0]]]
            subtrees += [inner, outer]
    nodes = shard.take(order).append_column("slot", pa.array(np.arange(len(order))))
    return nodes.append_column("radius", pa.array(radii))


def _hits(query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> pa.Table:
    return pa.table({"query_id": query_ids, "id": ids, "score": scores})


class _TreeSearch:
    """Searches one tree with a block of queries, scoring each leaf with one matrix multiplication.

    The first pass follows each query's primary path to a leaf to get an initial bound. The second
    pass visits the remaining subtrees with only the queries whose bounds do not prune them.
    """

    def __init__(
        self,
        nodes: pa.Table,
        query_block: pa.Table,
        k: int,
        relaxation: float,
        leaf_rows: int,
    ):
        nodes = nodes.sort_by("slot")
        self.k = k
        self.relaxation = relaxation
        self.leaf_rows = leaf_rows
        self.ids, self.radii = columns(nodes, "id", "radius")
        self.vectors = _to_matrix(nodes)
        self.queries = _to_matrix(query_block)
        self.query_ids = query_block["id"].to_numpy()
        max_norm = np.linalg.norm(self.vectors, axis=1).max()
        self.scales = np.linalg.norm(self.queries, axis=1) * max_norm
        self.best_scores = np.full((len(query_block), k), -np.inf)
        self.best_ids = np.zeros((len(query_block), k), np.int64)

    def run(self) -> pa.Table:
        query_indices = np.arange(len(self.queries))
        for is_first_pass in (True, False):
            on_primary_path = np.ones(len(query_indices), bool)
            lower_bounds = np.zeros(len(query_indices))
            self._walk(
                0,
                len(self.ids),
                query_indices,
                on_primary_path,
                lower_bounds,
                is_first_pass,
            )
        is_hit = self.best_scores > -np.inf
        query_ids = np.repeat(self.query_ids, is_hit.sum(axis=1))
        return _hits(query_ids, self.best_ids[is_hit], self.best_scores[is_hit])

    def _walk(
        self,
        start: int,
        end: int,
        query_indices: np.ndarray,
        on_primary_path: np.ndarray,
        lower_bounds: np.ndarray,
        is_first_pass: bool,
    ) -> None:
        """Traverse a subtree, given a lower bound on each query's distance to any vector in it."""
        search_radii = (
            self._distances(query_indices, self.best_scores[query_indices, -1])
            + DISTANCE_TOLERANCE
        )
        active = (
            on_primary_path
            if is_first_pass
            else lower_bounds * self.relaxation <= search_radii
        )
        query_indices = query_indices[active]
        on_primary_path = on_primary_path[active]
        lower_bounds = lower_bounds[active]
        if start == end or not len(query_indices):
            return
        is_leaf = end - start <= self.leaf_rows
        self._offer(
            query_indices[on_primary_path == is_first_pass],
            start,
            end if is_leaf else start + 1,
        )
        if not is_leaf:
            products = self.queries[query_indices] @ self.vectors[start]
            margins = self._distances(query_indices, products) - self.radii[start]
            inner, outer = _child_ranges(start, end)
            for child, is_near, child_bounds in (
                (inner, margins < 0, margins),
                (outer, margins >= 0, -margins),
            ):
                self._walk(
                    *child,
                    query_indices,
                    on_primary_path & is_near,
                    np.maximum(lower_bounds, child_bounds),
                    is_first_pass,
                )

    def _distances(self, query_indices: np.ndarray, products: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(0, 2 - 2 * products / self.scales[query_indices]))

    def _offer(self, query_indices: np.ndarray, start: int, end: int) -> None:
        """Score a range of slots and merge it into the top-k results of the given queries."""
        not_self = self.query_ids[query_indices, None] != self.ids[start:end]
        products = np.where(
            not_self, self.queries[query_indices] @ self.vectors[start:end].T, -np.inf
        )
        merged_scores = np.hstack([products, self.best_scores[query_indices]])
        thresholds = (
            np.partition(merged_scores, -self.k)[:, -self.k]
            - DOT_PRODUCT_TOLERANCE * self.scales[query_indices]
        )
        rows, slots = np.nonzero(not_self & (products >= thresholds[:, None]))
        hit_queries = query_indices[rows]
        slots = slots + start

        # Matrix products may round identical vectors differently. Sum in order to preserve ties.
        scores = np.zeros(len(slots))
        for query_values, vector_values in zip(self.queries.T, self.vectors.T):
            scores += query_values[hit_queries] * vector_values[slots]

        updated_queries = np.unique(hit_queries)
        hit_queries = np.append(hit_queries, np.repeat(updated_queries, self.k))
        scores = np.append(scores, self.best_scores[updated_queries])
        ids = np.append(self.ids[slots], self.best_ids[updated_queries])
        order = np.lexsort([ids, -scores, hit_queries])
        top_k = order[find_runs(hit_queries[order])[0][:, None] + np.arange(self.k)]
        self.best_scores[updated_queries], self.best_ids[updated_queries] = (
            scores[top_k],
            ids[top_k],
        )
