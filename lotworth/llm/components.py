"""Distributed connected components using the alternating large-star/small-star algorithm."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotworth.llm.frames import make_struct
from lotworth.llm.groups import with_group_aggregates
from lotworth.sources.storage import ScratchFolder


def connected_components(edges: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has two node columns. Each iteration links nodes to their smallest neighbour, which
    preserves connectivity and never increases the edge count. The graph converges to a star forest
    in about log n iterations. Each is checkpointed to ``scratch``, so losing an executor costs at
    most one iteration.
    """
    node_cols = edges.columns
    directed_df = edges.select(
        F.greatest(*node_cols).alias("node"), F.least(*node_cols).alias("root")
    )
    current_edges = scratch.store(
        directed_df.filter(F.col("node") != F.col("root")).distinct()
    )
    while not _is_star_forest(current_edges):
        current_edges = scratch.store(_small_star_step(_large_star_step(current_edges)))
    return current_edges


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    node, root = F.col("node"), F.col("root")
    both_directions = F.array(
        make_struct(node=node, other=root), make_struct(node=root, other=node)
    )
    return edges.select(F.inline(both_directions))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = _symmetrise_edges(edges).groupBy("node")
    nodes = nodes.agg(F.min("other").alias("smallest"), F.count("*").alias("degree"))
    return (
        nodes.filter(
            (F.col("smallest") < F.col("node")) & (F.col("degree") > 1)
        ).count()
        == 0
    )


def _large_star_step(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours_df = with_group_aggregates(
        _symmetrise_edges(edges), "node", {"smallest": F.min("other")}, "other"
    )
    larger_df = neighbours_df.filter(F.col("other") > F.col("node"))
    return larger_df.select(
        F.col("other").alias("node"), F.least("node", "smallest").alias("root")
    )


def _small_star_step(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to its smallest neighbour."""
    neighbours_df = with_group_aggregates(
        edges, "node", {"smallest": F.min("root")}, "root"
    )
    child = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    return neighbours_df.select(
        child.alias("node"), F.col("smallest").alias("root")
    ).distinct()
