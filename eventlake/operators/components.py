"""Connected components using alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count
never grows, and a path of length n converges in about log n iterations.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, expr, greatest, least, when

from eventlake.operators.skew import with_group_values
from eventlake.runtime import materialize


def connected_components(df: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its connected component.

    ``df`` is an edge list with two non-null columns of the same orderable type. The result has
    ``node`` and ``root`` columns and contains no rows for the roots themselves.
    """
    node_cols = df.columns
    edges_df = df.select(
        greatest(*node_cols).alias("node"), least(*node_cols).alias("root")
    )
    edges_df = materialize(edges_df.filter("node != root").distinct())
    converged = False
    while not converged:
        edges_df, converged = _contract_edges(edges_df)
    return edges_df


def _contract_edges(edges_df: DataFrame) -> tuple[DataFrame, bool]:
    """Run one large-star/small-star iteration and return the new edges and a convergence flag.

    The algorithm has converged when the input edges already form disjoint stars.
    """
    bidirectional_df = edges_df.selectExpr(
        "stack(2, node, root, root, node) AS (centre, other)"
    )
    large_star_df = (
        with_group_values(bidirectional_df, ["centre"], F.min("other").alias("least"))
        .filter("other > centre")
        .groupBy(col("other").alias("node"), least("centre", "least").alias("root"))
        .agg(expr("bool_or(least < centre) AS moved"))
    )
    is_min_root = col("root") == col("least")
    small_star_df = (
        with_group_values(large_star_df, ["node"], F.min("root").alias("least"))
        .groupBy(
            when(is_min_root, col("node")).otherwise(col("root")).alias("node"),
            col("least").alias("root"),
        )
        .agg(bool_or(col("moved") | ~is_min_root).alias("moved"))
    )
    observation = Observation()
    edges_df = materialize(
        small_star_df.observe(observation, count_if("moved").alias("moved")).drop(
            "moved"
        )
    )
    return edges_df, observation.get["moved"] == 0
