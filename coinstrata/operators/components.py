"""Connected components using alternating large-star and small-star iterations.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows logarithmically with the longest path, and the edge count never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinstrata.operators.reuse import materialize, workspace
from coinstrata.operators.skew import with_group_aggregate


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Find the connected components of an undirected graph, given a two-column edge list.

    Returns ``node`` and ``component``, where ``component`` is the minimum node in the component.
    The minimum node itself is omitted from the result.
    """
    node_cols = edge_list.columns
    edges = edge_list.select(
        F.greatest(*node_cols).alias("node"), F.least(*node_cols).alias("neighbour")
    )
    edges = edges.filter(F.col("node") != F.col("neighbour"))
    with workspace(edge_list.sparkSession) as checkpoint:
        while True:
            edges = checkpoint(edges.distinct())
            has_converged, max_degree = _check_convergence(edges)
            if has_converged:
                return materialize(edges.withColumnRenamed("neighbour", "component"))
            edges = _small_star(_large_star(edges, max_degree), max_degree)


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = F.struct(
        F.col("neighbour").alias("node"), F.col("node").alias("neighbour")
    )
    return edges.select(F.inline(F.array(F.struct("node", "neighbour"), reversed_edge)))


def _check_convergence(edges: DataFrame) -> tuple[bool, int]:
    """Return whether every component is a star around its minimum node, and the maximum degree."""
    node_stats = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("degree"), F.min("neighbour").alias("smallest"))
    )
    is_leaf_or_centre = (F.col("degree") == 1) | (F.col("node") < F.col("smallest"))
    unconverged_count, max_degree = node_stats.agg(
        F.count_if(~is_leaf_or_centre), F.max("degree")
    ).first()
    return unconverged_count == 0, max_degree


def _with_min_neighbour(edges: DataFrame, max_degree: int) -> DataFrame:
    return with_group_aggregate(
        edges,
        ["node"],
        "smallest",
        F.min,
        F.least("node", "neighbour"),
        spread_by=["neighbour"],
        largest_group=max_degree,
    )


def _large_star(edges: DataFrame, max_degree: int) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return (
        _with_min_neighbour(_symmetrize_edges(edges), max_degree)
        .filter(F.col("neighbour") > F.col("node"))
        .select(F.col("neighbour").alias("node"), F.col("smallest").alias("neighbour"))
    )


def _small_star(edges: DataFrame, max_degree: int) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    source_node = F.coalesce(
        F.nullif(F.col("neighbour"), F.col("smallest")), F.col("node")
    )
    return _with_min_neighbour(edges, max_degree).select(
        source_node.alias("node"), F.col("smallest").alias("neighbour")
    )
