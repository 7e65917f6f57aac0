"""Edge tables: cleaning, degrees and subgraphs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, expr, greatest, least


def links_from_adjacency(
    adjacency_lists: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Explode ``vertex, neighbours`` adjacency lists into one ``src, dst`` link per neighbour."""
    return adjacency_lists.select(
        *by, col("vertex").alias("src"), explode("neighbours").alias("dst")
    )


def undirected_edges(links: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Deduplicate ``src, dst`` links into undirected edges, counting occurrences in ``n_listed``.

    Self-loops and links with a null endpoint are dropped.
    """
    endpoints = [
        least("src", "dst").alias("low_id"),
        greatest("src", "dst").alias("high_id"),
    ]
    return (
        links.filter(col("src") != col("dst"))
        .groupBy(*by, *endpoints)
        .agg(count("*").alias("n_listed"))
    )


def to_arcs(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Expand each undirected edge into two directed ``vertex, neighbour`` arcs."""
    arcs_sql = "struct(low_id AS vertex, high_id AS neighbour), struct(high_id AS vertex, low_id AS neighbour)"
    return edges.select(*by, expr(f"inline(array({arcs_sql}))"))


def degrees(edges: DataFrame) -> DataFrame:
    """Count the neighbours of each vertex, returning ``vertex, degree``."""
    return to_arcs(edges).groupBy("vertex").agg(count("*").alias("degree"))


def induced_subgraph(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Return the edges with both endpoints in ``vertices``."""
    for endpoint in ("low_id", "high_id"):
        edges = edges.join(
            vertices.select(col("vertex").alias(endpoint)), endpoint, "left_semi"
        )
    return edges.select("low_id", "high_id")
