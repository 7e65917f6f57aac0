"""Exact nearest-neighbour joins by key equality, 1D distance and Euclidean distance.

Each operator adds the nearest target's ``match`` to every query row. ``match`` is a caller-supplied
struct column on the targets. Its first field is a unique id, and ties are broken by the smallest id.
Points are deduplicated before the search, so duplicate rows add no search cost.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    asc,
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    last,
    least,
    lit,
    min_by,
    struct,
    when,
)

from statloom.functions.arrow import to_matrix
from statloom.functions.numeric import INFINITY, seeded_uniform
from statloom.operators.cells import Cells, find_nearest_points
from statloom.operators.ranking import (
    RANGE_ID_COLUMN,
    first_per_group,
    assign_range_ids,
)
from statloom.operators.scaling import to_double_array
from statloom.operators.skew import (
    SALT,
    LookupTable,
    find_hot_keys,
    replicate_hot_keys,
    salt_hot_keys,
)
from statloom.scratch import materialize, materialize_with_metrics
from statloom.session import task_count

TARGETS_PER_CELL = 5_000
QUERIES_PER_TASK = TARGETS_PER_TASK = 200_000
CELLS_PER_CORE = 2
SAMPLE_PER_CELL = 16
MAX_CELLS = 65_536


def match_on_equality(
    queries: DataFrame, targets: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Match queries to targets using null-safe equality on all ``columns``."""
    join_key = struct(*columns).alias("_key")
    matches = _deduplicate_points(queries, targets, columns).filter(
        "match IS NOT NULL AND _queries > 0"
    )
    lookup = LookupTable(
        matches.select(join_key, "match", "_queries"), ["_key"], "_queries"
    )
    return lookup.join(queries.select("*", join_key), "left").drop("_key", "_queries")


def match_nearest_1d(
    queries: DataFrame,
    targets: DataFrame,
    position: str,
    by: str,
    radius: float = INFINITY,
) -> DataFrame:
    """Match each query to the target in its ``by`` group with the nearest ``position``, within ``radius``.

    Points are range-partitioned. Window functions find the preceding and following targets within each
    range, and a summary table with one row per range supplies the nearest targets outside its boundaries.
    """
    target = when(col("match").isNotNull(), struct(col(position).alias("at"), "match"))
    distinct_points = _deduplicate_points(queries, targets, [by, position]).dropna(
        subset=[position]
    )
    points = assign_range_ids(
        distinct_points.select(by, position, target.alias("target"), "_queries"),
        [by, position],
    )

    def last_non_null(column: str, partition_by: list[str], order, frame_end: int):
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(order)
            .rowsBetween(Window.unboundedPreceding, frame_end)
        )
        return last(column, ignorenulls=True).over(window)

    boundary_targets = (
        points.groupBy(by, RANGE_ID_COLUMN)
        .agg(F.min("target").alias("lowest"), F.max("target").alias("highest"))
        .select(
            by,
            RANGE_ID_COLUMN,
            last_non_null("highest", [by], asc(RANGE_ID_COLUMN), -1).alias("far_below"),
            last_non_null("lowest", [by], desc(RANGE_ID_COLUMN), -1).alias("far_above"),
        )
    )
    neighbours = points.withColumns(
        {
            "below": last_non_null("target", [by, RANGE_ID_COLUMN], asc(position), 0),
            "above": last_non_null("target", [by, RANGE_ID_COLUMN], desc(position), 0),
        }
    ).join(boundary_targets, [by, RANGE_ID_COLUMN])

    def build_candidate(side: str):
        neighbour = coalesce(side, f"far_{side}")
        distance = F.abs(neighbour["at"] - col(position))
        return when(
            distance <= radius,
            struct(distance.alias("gap"), neighbour["match"].alias("match")),
        )

    match = least(build_candidate("below"), build_candidate("above"))["match"].alias(
        "match"
    )
    lookup = LookupTable(
        neighbours.select(by, position, match, "_queries"), [by, position], "_queries"
    )
    return lookup.join(queries, "left").drop("_queries")


def match_nearest_euclidean(
    queries: DataFrame,
    targets: DataFrame,
    columns: Sequence[str],
    radius: float = INFINITY,
) -> DataFrame:
    """Match each query to the nearest target within ``radius`` by Euclidean ``distance`` over ``columns``.

    Values in ``columns`` must be finite. Space is partitioned into cells with roughly equal target counts,
    so dense regions get smaller cells. Each query searches its own cell first, then only the cells closer
    than its best match so far. The number of cells is capped, so oversized cells are split by salting.
    """
    points, counts = materialize_with_metrics(
        _deduplicate_points(queries, targets, columns).select(
            to_double_array(columns).alias("point"), "match", "_queries"
        ),
        targets=count("match"),
        queries=expr("count_if(_queries > 0)"),
    )
    target_df = points.filter(col("match").isNotNull()).select("point", "match")
    cells = queries.sparkSession.sparkContext.broadcast(
        vars(_partition_space(target_df, counts["targets"]))
    )

    @arrow_udf("long")
    def locate_cell(point: pa.Array) -> pa.Array:
        return pa.array(Cells(**cells.value).locate(to_matrix(point)))

    @arrow_udf("array<long>")
    def find_cells_within(point: pa.Array, max_distance: pa.Array) -> pa.Array:
        rows, cell_ids = Cells(**cells.value).within(
            to_matrix(point), max_distance.to_numpy()
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(rows, np.arange(len(point) + 1)).astype(np.int32), cell_ids
        )

    indexed_points = materialize(points.withColumn("cell", locate_cell("point")))
    target_df = indexed_points.filter(col("match").isNotNull()).select(
        "cell", "point", "match"
    )
    check_skew = counts["queries"] > QUERIES_PER_TASK
    oversized = (
        find_hot_keys(target_df, "cell", TARGETS_PER_TASK)
        if counts["targets"] > TARGETS_PER_TASK
        else None
    )
    query_df = indexed_points.filter("_queries > 0").select(
        "cell", "point", lit(float(radius)).alias("distance")
    )
    same_cell_df = _search_cells(query_df, target_df, check_skew, oversized)
    if oversized is not None:
        same_cell_df = first_per_group(
            same_cell_df, ["point"], ["distance", asc_nulls_last("match")]
        )
    same_cell_df = materialize(same_cell_df)
    nearby_cell = explode(
        array_remove(find_cells_within("point", "distance"), col("cell"))
    )
    cross_cell_df = _search_cells(
        same_cell_df.select(nearby_cell.alias("cell"), "point", "distance"),
        target_df,
        check_skew,
        oversized,
    )
    coordinates = [
        col("point")[index].alias(name) for index, name in enumerate(columns)
    ]
    candidates = same_cell_df.unionByName(cross_cell_df).filter(
        col("match").isNotNull()
    )
    nearest = first_per_group(candidates, ["point"], ["distance", "match"]).join(
        points.drop("match"), "point"
    )
    lookup = LookupTable(
        nearest.select(*coordinates, "distance", "match", "_queries"),
        columns,
        "_queries",
    )
    return lookup.join(queries, "left").drop("_queries")


def _deduplicate_points(
    queries: DataFrame, targets: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return each distinct point in either table with its smallest-id ``match`` and query count (``_queries``)."""
    query_df = queries.select(*columns, lit(True).alias("_is_query"))
    points = targets.select(*columns, "match").unionByName(
        query_df, allowMissingColumns=True
    )
    return points.groupBy(*columns).agg(
        _min_id_match(targets), count("_is_query").alias("_queries")
    )


def _min_id_match(targets: DataFrame) -> Column:
    """Return an aggregate expression for the smallest-id ``match``, computed per field to avoid a sort."""
    fields = targets.schema["match"].dataType.names
    min_match = struct(
        *[
            min_by(col("match")[name], col("match")[fields[0]]).alias(name)
            for name in fields
        ]
    )
    return when(count("match") > 0, min_match).alias("match")


def _partition_space(targets: DataFrame, n_targets: int) -> Cells:
    """Fit up to ``MAX_CELLS`` cells to a sample of about ``SAMPLE_PER_CELL`` targets per cell."""
    n_cells = min(
        max(
            n_targets // TARGETS_PER_CELL,
            CELLS_PER_CORE * task_count(targets.sparkSession),
        ),
        MAX_CELLS,
    )
    sample_fraction = n_cells * SAMPLE_PER_CELL / max(n_targets, 1)
    sample = (
        targets.filter(seeded_uniform(0, "point") < sample_fraction)
        .select("point")
        .toArrow()["point"]
    )
    return Cells.fit(
        to_matrix(sample) if len(sample) else np.zeros((0, 1)), SAMPLE_PER_CELL
    )


def _search_cells(
    queries: DataFrame,
    targets: DataFrame,
    check_skew: bool,
    oversized: DataFrame | None,
) -> DataFrame:
    """Find each query's nearest target in its ``cell`` within ``distance``, updating ``distance`` on a match.

    Queries in an ``oversized`` cell produce one row per salt bucket of that cell.
    """
    hot_cells = find_hot_keys(queries, "cell", QUERIES_PER_TASK) if check_skew else None
    queries = replicate_hot_keys(queries, "cell", oversized).withColumnRenamed(
        SALT, "part"
    )
    targets = salt_hot_keys(targets, "cell", oversized, "point").withColumnRenamed(
        SALT, "part"
    )

    def search_cell(query_table: pa.Table, target_table: pa.Table) -> pa.Table:
        distance = query_table["distance"].to_numpy()
        index = np.full(len(query_table), -1)
        if len(query_table) and len(target_table):
            target_table = target_table.sort_by("match")
            index, distance = find_nearest_points(
                to_matrix(query_table["point"]),
                distance,
                to_matrix(target_table["point"]),
            )
        match = target_table["match"].take(pa.array(index, mask=index < 0))
        return pa.table(
            {
                "cell": query_table["cell"],
                "point": query_table["point"],
                "match": match,
                "distance": distance,
            }
        )

    def group_by_cell(df: DataFrame):
        return df.repartition(
            task_count(df.sparkSession), "cell", "part", SALT
        ).groupBy("cell", "part", SALT)

    schema = targets.select(
        "cell", "point", "match", lit(None).cast("double").alias("distance")
    ).schema
    query_df = salt_hot_keys(queries, "cell", hot_cells, "point")
    target_df = replicate_hot_keys(targets, "cell", hot_cells)
    return (
        group_by_cell(query_df)
        .cogroup(group_by_cell(target_df.toDF(*target_df.columns)))
        .applyInArrow(search_cell, schema)
    )
