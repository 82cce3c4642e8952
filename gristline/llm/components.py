"""Distributed connected components, computed without collecting the graph to the driver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gristline.llm.frames import stage
from gristline.plans.bounds import hint_broadcast_if_small
from gristline.plans.joins import join_lookup_with_salting


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each non-root `node` in the edge list with its `root`, the smallest node in its component.

    `edges_df` has two columns, one per endpoint. Edges are oriented from the larger node to the smaller. In each
    iteration a node picks its smallest parent, points to that parent's parent (pointer jumping), and reassigns its
    other edges to the chosen parent. The join is salted to avoid skew on high-degree roots, and rows are partially
    aggregated before every shuffle. The loop converges when every component is a star, after a number of iterations
    that is logarithmic in the length of the longest path.
    """
    oriented_df = _orient_edges(edges_df, *edges_df.columns)
    while True:
        parents_df = stage(
            oriented_df.groupBy("node").agg(F.min("root").alias("parent")), "parents"
        )
        grandparents_df = join_lookup_with_salting(
            oriented_df, parents_df.toDF("root", "beyond"), "root", "node", "left"
        )
        ancestors_df = grandparents_df.join(hint_broadcast_if_small(parents_df), "node")
        if ancestors_df.filter("root != parent OR beyond IS NOT NULL").isEmpty():
            return oriented_df
        oriented_df = _orient_edges(
            ancestors_df, "IF(root = parent, node, parent)", "coalesce(beyond, root)"
        )


def _orient_edges(df: DataFrame, src_expr: str, dst_expr: str) -> DataFrame:
    endpoints = f"{src_expr}, {dst_expr}"
    edges_df = df.selectExpr(
        f"greatest({endpoints}) AS node", f"least({endpoints}) AS root"
    ).filter("node != root")
    return stage(edges_df.distinct(), "links")
