"""Connected components by randomised contraction.

At each level, every task finds the local components of its edges and labels each with its vertex of
lowest random priority. Local components that share a vertex are linked by an edge in the next, much
smaller level. Each level removes a constant fraction of the vertices regardless of graph topology
(Bögeholz et al. 2020), so long chains take a logarithmic number of levels. Larger merges contract the
graph faster, so the number of tasks per level is capped based on its arc count.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, desc, expr, lit, size, struct

from statloom.functions.numeric import seeded_hash
from statloom.operators.graph.edges import to_arcs, undirected_edges
from statloom.operators.skew import lookup_join
from statloom.scratch import discard, materialize, materialize_with_metrics

ARCS_PER_MERGE = 2_000_000
# Vertex ids and group keys can be arbitrarily wide, so bounding a merge's memory also needs a byte limit.
BYTES_PER_MERGE = 32 << 20
ROWS_PER_BATCH = 65_536


def label_components(
    edges: DataFrame, by: Sequence[str] = (), arcs_per_merge: int = ARCS_PER_MERGE
) -> DataFrame:
    """Return a materialized ``vertex, label`` table, where the label is the component's representative vertex.

    Each ``by`` group is treated as a separate graph. Vertex ids may be of any orderable type.
    """
    by, levels, n_tasks = list(by), [], None
    for level in count():
        level_df, metrics = materialize_with_metrics(
            _contract_graph(edges, by, level, arcs_per_merge, n_tasks),
            open_edges=F.sum(size("pieces") - 1),
        )
        levels.append(level_df)
        if not metrics["open_edges"]:
            break
        n_tasks = math.ceil(2 * metrics["open_edges"] / arcs_per_merge)
        edges = undirected_edges(
            level_df.selectExpr(*by, "label AS src", "explode(pieces) AS dst"), by
        )

    labels = levels[-1].select(*by, "vertex", "label")
    if len(levels) == 1:
        return labels
    for level_df in reversed(levels[:-1]):
        joined = level_df.join(
            labels.toDF(*by, "label", "final"), [*by, "label"], "left"
        )
        labels = joined.selectExpr(*by, "vertex", "coalesce(final, label) AS label")
    labels = materialize(labels)
    discard(*levels)
    return labels


def connected_components(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``vertex, component_id, component_size, is_largest``, using the minimum vertex as the component id.

    Exactly one component per graph is flagged as the largest, with ties broken by the smallest id.
    """
    by = list(by)
    labels = label_components(edges, by)
    components = _summarize_components(labels, by)
    top_component = F.min(struct(-col("component_size"), "component_id", "label"))
    largest = components.groupBy(by).agg(
        top_component["label"].alias("label"), lit(True).alias("is_largest")
    )
    flagged = components.join(largest, [*by, "label"], "left").fillna(
        False, ["is_largest"]
    )
    return lookup_join(labels, flagged, [*by, "label"], "component_size").drop("label")


def largest_component(edges: DataFrame) -> DataFrame:
    """Return the edges of the component with the most vertices, breaking ties by the smallest vertex id."""
    labels = label_components(edges)
    largest = (
        _summarize_components(labels, [])
        .orderBy(desc("component_size"), "component_id")
        .first()
    )
    members = labels.filter(col("label") == (largest and largest["label"])).selectExpr(
        "vertex AS low_id"
    )
    return edges.join(members, "low_id", "left_semi")


def _summarize_components(labels: DataFrame, by: list[str]) -> DataFrame:
    return labels.groupBy(*by, "label").agg(
        F.min("vertex").alias("component_id"), F.count("*").alias("component_size")
    )


def _contract_graph(
    edges: DataFrame,
    by: list[str],
    level: int,
    arcs_per_merge: int,
    n_tasks: int | None,
) -> DataFrame:
    """Return each vertex's local components (``pieces``) and, as ``label``, one containing its outgoing arcs."""
    # Rebalancing co-locates each vertex's arcs but splits high-degree vertices across tasks.
    # The full sort keeps task retries deterministic: they merge the same arcs and produce the same labels.
    # The vertex is the leading key because sorting is slow on a low-cardinality prefix such as the group key.
    rebalanced = to_arcs(edges, by).hint("rebalance", *by, "vertex")
    arcs = (
        rebalanced.coalesce(n_tasks) if n_tasks else rebalanced
    ).sortWithinPartitions("vertex", *by, "neighbour")
    schema = arcs.selectExpr(*by, "vertex", "vertex AS piece", "true AS is_home").schema
    return (
        arcs.withColumns(
            {
                f"{endpoint}_priority": seeded_hash(level, endpoint)
                for endpoint in ("vertex", "neighbour")
            }
        )
        .mapInArrow(partial(_merge_arc_batches, by, arcs_per_merge), schema)
        .groupBy("vertex", *by)
        .agg(
            collect_set("piece").alias("pieces"),
            expr("min(piece) FILTER (WHERE is_home) AS label"),
        )
    )


def _merge_arc_batches(
    by: list[str], arcs_per_merge: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's local components, buffering its arcs in bounded chunks to limit memory use."""
    buffer, n_arcs, n_bytes = [], 0, 0
    for batch in batches:
        for start in range(0, len(batch), arcs_per_merge):
            buffer.append(batch.slice(start, arcs_per_merge))
            n_arcs = n_arcs + len(buffer[-1])
            n_bytes = n_bytes + buffer[-1].nbytes
            if n_arcs >= arcs_per_merge or n_bytes >= BYTES_PER_MERGE:
                yield from _find_local_components(pa.Table.from_batches(buffer), by)
                buffer, n_arcs, n_bytes = [], 0, 0
    if buffer:
        yield from _find_local_components(pa.Table.from_batches(buffer), by)


def _find_local_components(
    local_arcs: pa.Table, by: list[str]
) -> Iterator[pa.RecordBatch]:
    """Yield each vertex in ``local_arcs`` with the lowest-priority vertex of its local component."""
    endpoints = pa.concat_tables(
        local_arcs.select([*by, endpoint, f"{endpoint}_priority"]).rename_columns(
            [*by, "vertex", "priority"]
        )
        for endpoint in ("vertex", "neighbour")
    )
    vertex_indices, vertex_rows = _index_vertices(endpoints, by)
    roots = min_vertex_labels(len(vertex_rows), *np.split(vertex_indices, 2))
    is_source = np.zeros(len(vertex_rows), bool)
    is_source[vertex_indices[: len(local_arcs)]] = True
    (keys,) = endpoints.select([*by, "vertex"]).combine_chunks().to_batches()
    for start in range(0, len(vertex_rows), ROWS_PER_BATCH):
        chunk = slice(start, start + ROWS_PER_BATCH)
        vertices = keys.take(vertex_rows[chunk]).append_column(
            "piece", keys["vertex"].take(vertex_rows[roots[chunk]])
        )
        yield vertices.append_column("is_home", pa.array(is_source[chunk]))


def _index_vertices(
    endpoints: pa.Table, by: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Index vertices by priority, returning each endpoint's vertex index and a representative row per vertex."""
    codes = _factorize(endpoints["vertex"].combine_chunks())
    for name in by:
        if len(keys := pc.unique(endpoints[name])) > 1:
            codes = _factorize(
                pa.array(
                    codes * np.int64(len(keys))
                    + pc.index_in(endpoints[name], keys).to_numpy()
                )
            )
    vertex_rows = np.zeros(codes.max() + 1, np.int32)
    vertex_rows[codes] = np.arange(len(endpoints), dtype=np.int32)
    priority_order = np.argsort(endpoints["priority"].to_numpy()[vertex_rows])
    vertex_indices = np.empty_like(vertex_rows)
    vertex_indices[priority_order] = np.arange(len(vertex_rows), dtype=np.int32)
    return vertex_indices[codes], vertex_rows[priority_order]


def _factorize(values: pa.Array) -> np.ndarray:
    """Encode values as dense, zero-based integer codes. Sorting uses far less memory than a hash table."""
    return pc.rank(values, tiebreaker="dense").to_numpy().astype(np.int32) - 1


def min_vertex_labels(n: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each vertex from 0 to ``n - 1`` with the minimum vertex in its connected component."""
    parent = np.arange(n, dtype=src.dtype)
    while (unmerged := src != dst).any():
        src, dst = src[unmerged], dst[unmerged]
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        src, dst = parent[src], parent[dst]
    return parent
