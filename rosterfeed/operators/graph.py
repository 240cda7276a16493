"""Graph traversals of unbounded depth, with an iteration count logarithmic in the path length.

Each iteration is materialized to shared storage, so losing an executor costs at most one iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterfeed.operators.joins import join_splittable, semi_join
from rosterfeed.sources.scratch import materialize


def connected_components(
    links: DataFrame, src_column: str, dst_column: str
) -> DataFrame:
    """Map each linked `node` to its `component`, identified by the component's smallest node.

    The smallest node itself is omitted from the output. Uses the alternating large-star/small-star
    algorithm from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
    """
    oriented_edges = links.filter(F.col(src_column) != F.col(dst_column)).select(
        F.greatest(src_column, dst_column).alias("high"),
        F.least(src_column, dst_column).alias("low"),
    )
    edges = materialize(oriented_edges)
    while True:
        edges = materialize(_small_star(_large_star(edges)))
        if edges.filter("moved").isEmpty():
            return edges.select(
                F.col("high").alias("node"), F.col("low").alias("component")
            )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's smallest neighbour, if it is smaller."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "lowest")
    return join_splittable(edges, min_neighbours, ["low"], "left").select(
        "high",
        F.coalesce("lowest", "low").alias("low"),
        F.isnotnull("lowest").alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    needs_rewiring = F.col("low") != F.col("lowest")
    rewired = join_splittable(edges, min_neighbours, ["high"]).select(
        F.when(needs_rewiring, F.col("low")).otherwise(F.col("high")).alias("high"),
        F.col("lowest").alias("low"),
        (F.col("moved") | needs_rewiring).alias("moved"),
    )
    return rewired.groupBy("high", "low").agg(F.bool_or("moved").alias("moved"))


def find_roots(nodes: DataFrame, node_column: str, parent_column: str) -> DataFrame:
    """Add each node's `root` and `depth`; both are null if its parent chain leads into a cycle.

    `nodes` must have one row per node. A root is a node with no parent, or a parent with no row.
    Pointer jumping runs on internal nodes only; leaves are joined back at the end.
    """
    nodes = materialize(nodes)
    internal_nodes = semi_join(
        nodes, nodes.select(F.col(parent_column).alias(node_column)), [node_column]
    )
    paths = internal_nodes.dropna(subset=[parent_column]).select(
        F.col(node_column).alias("start"),
        F.col(parent_column).alias("end"),
        F.lit(1).cast("long").alias("steps"),
        F.lit(False).alias("done"),
    )
    paths, prev_num_pending = materialize(paths), None
    # Depths are contiguous, so if an iteration completes no path, the rest all lead into cycles.
    while (num_pending := paths.filter(~F.col("done")).count()) not in (
        0,
        prev_num_pending,
    ):
        paths = materialize(_pointer_jump(paths))
        prev_num_pending = num_pending

    joined = join_splittable(
        nodes, paths.withColumnRenamed("start", parent_column), [parent_column], "left"
    )
    reaches_root = F.coalesce("done", F.lit(True))
    depth = F.coalesce("steps", F.lit(0)) + F.isnotnull(parent_column).cast("long")
    return joined.select(
        *nodes.columns,
        F.when(reaches_root, F.coalesce("end", parent_column, node_column)).alias(
            "root"
        ),
        F.when(reaches_root, depth).alias("depth"),
    )


def _pointer_jump(paths: DataFrame) -> DataFrame:
    """Extend each incomplete path with the path that starts at its end node."""
    next_paths = paths.select(
        F.col("start").alias("end"), F.struct("end", "steps", "done").alias("on")
    )
    extended = join_splittable(
        paths.filter(~F.col("done")), next_paths, ["end"], "left"
    ).select(
        "start",
        F.coalesce("on.end", "end").alias("end"),
        (F.col("steps") + F.coalesce("on.steps", F.lit(0))).alias("steps"),
        F.coalesce("on.done", F.lit(True)).alias("done"),
    )
    return extended.unionByName(paths.filter("done"))


def find_ancestors(nodes: DataFrame, node_column: str, parent_column: str) -> DataFrame:
    """Return the transitive closure as one row per node and `ancestor`, excluding self-pairs."""
    paths = nodes.filter(F.col(node_column) != F.col(parent_column)).select(
        F.col(node_column).alias("start"),
        F.col(parent_column).alias("end"),
        F.lit(1).alias("steps"),
    )
    paths, max_steps = materialize(paths), 1
    while not (frontier := paths.filter(F.col("steps") == max_steps)).isEmpty():
        next_paths = paths.toDF("end", "next_end", "next_steps")
        extended = join_splittable(frontier, next_paths, ["end"]).select(
            "start",
            F.col("next_end").alias("end"),
            (F.col("next_steps") + max_steps).alias("steps"),
        )
        all_paths = paths.unionByName(extended.filter(F.col("start") != F.col("end")))
        paths = materialize(
            all_paths.groupBy("start", "end").agg(F.min("steps").alias("steps"))
        )
        max_steps *= 2
    return paths.select(
        F.col("start").alias(node_column), F.col("end").alias("ancestor")
    )
