"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
Path lengths shrink geometrically and the edge count never grows. The neighbours of a high-degree node
are only aggregated or salted, never collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, least, when

from clinicmart.operators.joins import join_lookup
from clinicmart.runtime.scratch import materialize


def build_edges_by_key(nodes_df: DataFrame) -> DataFrame:
    """Link each ``node`` to the minimum node with the same non-null ``key``, avoiding all-pairs edges."""
    nodes_df = nodes_df.where(col("key").isNotNull())
    groups_df = nodes_df.groupBy("key").agg(
        F.min("node").alias("neighbour"), count("*").alias("size")
    )
    shared_keys_df = materialize(groups_df.where(col("size") > 1).drop("size"))
    edges_df = join_lookup(nodes_df, shared_keys_df, ["key"], ["node"], "inner")
    return edges_df.where(col("node") > col("neighbour")).select("node", "neighbour")


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum node in its component. Root nodes have no output row.

    ``edges_df`` holds undirected edges in the columns ``node`` and ``neighbour``.
    """
    canonical_edges_df = edges_df.select(
        greatest("node", "neighbour").alias("high"),
        least("node", "neighbour").alias("low"),
    )
    canonical_edges_df = materialize(
        canonical_edges_df.where(col("high") > col("low")).distinct()
    )
    while not _is_star_forest(canonical_edges_df):
        canonical_edges_df = materialize(
            _large_star(materialize(_small_star(canonical_edges_df)))
        )
    return canonical_edges_df.select(
        col("high").alias("node"), col("low").alias("root")
    )


def _find_min_neighbours(edges_df: DataFrame, node_alias: str) -> DataFrame:
    return edges_df.groupBy(col("high").alias(node_alias)).agg(
        F.min("low").alias("smallest")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined_df = join_lookup(
        edges_df, _find_min_neighbours(edges_df, "high"), ["high"], ["high", "low"]
    )
    high = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    return joined_df.select(high.alias("high"), col("smallest").alias("low")).distinct()


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = join_lookup(
        edges_df, _find_min_neighbours(edges_df, "low"), ["low"], ["high", "low"]
    )
    return joined_df.select("high", coalesce("smallest", "low").alias("low")).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints_df = edges_df.unpivot([], ["high", "low"], "end", "node")
    degrees_df = endpoints_df.groupBy("node").agg(
        count("*").alias("edges"), count_if(col("end") == "high").alias("out")
    )
    return degrees_df.where((col("out") > 0) & (col("edges") > 1)).isEmpty()
