"""Connected components of a graph represented as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from spoolwatch.scaling.lookup import broadcast_or_salted_join, estimate_total_bytes
from spoolwatch.sources.storage import materialize, materialize_and_measure


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``root`` for every non-root node, where the root is the smallest node in its component.

    ``edges`` has two id columns. In each iteration, a node picks its smallest neighbour as its parent, moves its
    other edges to that parent and links to its grandparent (pointer jumping). Paths shrink geometrically and the
    edge count never grows. Adjacency lists are never collected. Edges with a null endpoint are ignored.
    """
    edges = materialize(_orient_edges(edges.toDF("one", "other")))
    while True:
        parents = edges.groupBy("node").agg(F.min("neighbour").alias("parent"))
        parents, parent_bytes = materialize_and_measure(
            parents, estimate_total_bytes(parents)
        )
        edges_with_parents = broadcast_or_salted_join(
            edges, parents, parent_bytes, ["node"], "inner"
        )
        edges_with_parents = broadcast_or_salted_join(
            edges_with_parents,
            parents.toDF("neighbour", "beyond"),
            parent_bytes,
            ["neighbour"],
            "left",
        )
        updated_edges = edges_with_parents.selectExpr(
            "if(neighbour = parent, node, parent) AS one",
            "coalesce(beyond, neighbour) AS other",
            "neighbour != parent OR beyond IS NOT NULL AS moved",
        )
        edges, changed_count = materialize_and_measure(
            _orient_edges(updated_edges, "moved"), count_if("moved")
        )
        if not changed_count:
            return parents.toDF("node", "root")


def _orient_edges(edges: DataFrame, *extra_columns: str) -> DataFrame:
    """Orient each edge from its larger to its smaller endpoint and drop self-loops."""
    endpoints = "greatest(one, other) AS node", "least(one, other) AS neighbour"
    return edges.filter("one != other").selectExpr(*endpoints, *extra_columns)
