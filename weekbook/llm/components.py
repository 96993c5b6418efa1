"""Connected components of a graph given as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekbook.llm.frames import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map every ``node`` to the smallest node in its component, returned as ``parent``.

    ``edges_df`` has the same two columns, with ``parent < node``. A component's smallest node has
    no output row. Each iteration redirects the edge from a node to its smallest parent to the
    grandparent (pointer jumping) and reattaches the node's other edges to that parent, so path
    lengths halve and the edge count never grows. High-degree nodes appear only in aggregations
    and in joins whose skewed partitions can be split.
    """
    node = F.col("node")
    parent = F.col("parent")
    min_parent = F.col("least")
    edges_df = materialize(
        edges_df.select(node, parent, F.lit(True).alias("moved")).distinct()
    )
    while not edges_df.where("moved").isEmpty():
        parents_df = materialize(
            edges_df.groupBy(node).agg(F.min(parent).alias("least"))
        )
        grandparents_df = parents_df.select(
            node.alias("parent"), min_parent.alias("grandparent")
        )
        src = F.when(parent == min_parent, node).otherwise(min_parent)
        dst = F.coalesce("grandparent", parent)
        edges_df = materialize(
            edges_df.join(parents_df, "node")
            .join(grandparents_df, "parent", "left")
            .select(
                F.greatest(src, dst).alias("node"),
                F.least(src, dst).alias("parent"),
                ((src != node) | (dst != parent)).alias("moved"),
            )
            .where(node != parent)
            .groupBy(node, parent)
            .agg(F.bool_or("moved").alias("moved"))
        )
    return edges_df.drop("moved")
