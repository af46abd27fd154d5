"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.llm.frames import BROADCAST_LIMIT
from frostline.llm.scratch import TableSaver, with_broadcast_hint_if_small


def connected_components(input_edges: DataFrame, save: TableSaver) -> DataFrame:
    """Return `doc_id` and `component_id` for each non-root node in the graph given by `input_edges` (`a`, `b`).

    `component_id` is the component's root, its smallest id. The number of iterations grows only logarithmically
    with component size, and no step collects a node's adjacency list.
    """

    def with_parent(edges: DataFrame, join_key: str, n_edges: int) -> DataFrame:
        parents = edges.groupBy("high").agg(F.min("low")).toDF(join_key, "parent")
        # Materializing parents forces a separate shuffle, which Spark needs to split partitions skewed by hub nodes.
        return edges.join(
            F.broadcast(parents) if n_edges <= BROADCAST_LIMIT else save(parents),
            join_key,
            "left",
        )

    edges = save(
        input_edges.filter("a != b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
        .distinct()
    )
    while True:
        endpoints = edges.selectExpr(
            "stack(2, high, 1, 0, low, 0, 1) AS (node, parents, is_parent)"
        )
        nodes = endpoints.groupBy("node").agg(
            F.sum("parents").alias("parents"), F.max("is_parent").alias("is_parent")
        )
        n_edges, n_unconverged = nodes.selectExpr(
            "sum(parents)", "count_if(parents + is_parent > 1)"
        ).first()
        if not n_unconverged:
            return with_broadcast_hint_if_small(edges).toDF("doc_id", "component_id")
        large_star_edges = with_parent(edges, "low", n_edges).selectExpr(
            "high", "coalesce(parent, low) AS low"
        )
        edges_with_parent = with_parent(large_star_edges, "high", n_edges)
        edges = save(
            edges_with_parent.selectExpr(
                "IF(low = parent, high, low) AS high", "parent AS low"
            ).distinct()
        )
