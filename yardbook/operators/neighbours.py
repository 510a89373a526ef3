"""Exact k-nearest-neighbour search in low-dimensional space, without a cross join.

The space is recursively split at quantiles until no cell exceeds a maximum number of points.
Searching a point's own cell gives an upper bound on the distance to its neighbours, and only the
other cells within that distance are then searched. Both the splits and the points are DataFrames,
so nothing has to fit on one machine.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode_outer,
    get,
    least,
    lit,
    max_by,
    percentile_approx,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    sqrt,
    stddev_pop,
    struct,
    substring_index,
    when,
)
from pyspark.sql.types import DoubleType, StructField, StructType

from yardbook.operators.skew import lookup_join
from yardbook.scratch import materialize
from yardbook.session import n_tasks

POINTS_PER_CELL = 2000
_QUANTILES = [step / 8 for step in range(1, 8)]
_QUERIES_PER_BLOCK = 256
# Widens the search radius so that rounding errors cannot exclude a neighbour exactly on the boundary.
_TOLERANCE_FACTOR = 1 + 1e-9


def nearest_neighbours(
    points: DataFrame, k: int, points_per_cell: int = POINTS_PER_CELL
) -> DataFrame:
    """Find the k nearest other points for each point (a unique `id` and a `vector` of finite doubles).

    Returns `id`, `neighbour`, the 1-based rank `place` and the Euclidean `distance`.
    """
    k_with_self = k + 1
    points = materialize(points.select("id", "vector"))

    # Points with identical vectors are interchangeable, so at most k + 1 of them are needed as candidates.
    copy_no = row_number().over(Window.partitionBy("vector").orderBy("id"))
    candidates = points.withColumn("copy_no", copy_no).filter(
        col("copy_no") <= k_with_self
    )
    candidates, splits_by_level = _partition_points(
        candidates, max(points_per_cell, k_with_self)
    )
    queries = candidates.filter(col("copy_no") == 1).drop("copy_no")

    same_cell_matches = materialize(_search_cells(queries, candidates, k_with_self))
    bounds = same_cell_matches.groupBy("id").agg(
        when(count("*") == k_with_self, F.max("distance")).alias("bound")
    )
    radius_queries = queries.join(bounds, "id").select(
        "id",
        "vector",
        col("cell").alias("home"),
        (least("bound", "reach") * _TOLERANCE_FACTOR).alias("radius"),
    )
    matches = (
        same_cell_matches.unionByName(
            _search_cells(
                _find_candidate_cells(radius_queries, splits_by_level),
                candidates,
                k_with_self,
            )
        )
        if splits_by_level
        else same_cell_matches
    )

    neighbours_by_vector = (
        _top_k_nearest(matches, k_with_self)
        .groupBy("id")
        .agg(sort_array(collect_list(struct("distance", "neighbour"))).alias("nearest"))
        .join(queries.select("id", "vector"), "id")
        .drop("id")
    )
    nearest_excluding_self = F.slice(
        F.filter("nearest", lambda candidate: candidate["neighbour"] != col("id")), 1, k
    )
    return (
        lookup_join(points, neighbours_by_vector, ["vector"])
        .select("id", posexplode(nearest_excluding_self).alias("index", "other"))
        .select(
            "id", "other.neighbour", (col("index") + 1).alias("place"), "other.distance"
        )
    )


def _partition_points(
    points: DataFrame, capacity: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Assign each point to a `cell` of at most `capacity` points, and also return the splits for each level.

    A cell is identified by its path from the root, e.g. 'all.3.0'.

    `reach` is the diameter of the parent of the point's cell. It bounds the search radius when the
    point's own cell has too few points to provide a bound.
    """
    assigned = materialize(
        points.withColumns({"cell": lit("all"), "reach": lit(None).cast("double")})
    )
    splits_by_level = []
    while True:
        oversized_cells = (
            assigned.groupBy("cell")
            .count()
            .filter(col("count") > capacity)
            .select("cell")
        )
        if oversized_cells.isEmpty():
            return assigned, splits_by_level
        splits = materialize(
            _choose_splits(
                lookup_join(assigned, oversized_cells, ["cell"], "left_semi")
            )
        )
        splits_by_level.append(splits)
        child_columns = {
            "cell": _child(_bucket_index(_axis_coordinate())),
            "reach": coalesce("diameter", "reach"),
        }
        assigned = materialize(
            lookup_join(assigned, splits, ["cell"])
            .withColumns(child_columns)
            .select(*assigned.columns)
        )


def _choose_splits(points: DataFrame) -> DataFrame:
    """Choose each cell's highest-variance `axis` and the split points (`cuts`) along it."""
    axis_stats = (
        points.select("cell", posexplode("vector").alias("axis", "x"))
        .groupBy("cell", "axis")
        .agg(
            stddev_pop("x").alias("spread"),
            F.min("x").alias("lowest"),
            F.max("x").alias("highest"),
            percentile_approx("x", _QUANTILES, 200).alias("quantiles"),
        )
    )
    quantiles_below_max = array_remove(array_distinct("quantiles"), col("highest"))
    split_points = when(size(quantiles_below_max) > 0, quantiles_below_max).otherwise(
        array("lowest")
    )
    extent = col("highest") - col("lowest")
    best_split = max_by(
        struct("axis", split_points.alias("cuts")), struct(extent > 0, "spread", "axis")
    )
    splits = axis_stats.groupBy("cell").agg(
        best_split.alias("widest"), sqrt(F.sum(extent * extent)).alias("diameter")
    )
    return splits.select("cell", "widest.*", "diameter")


def _axis_coordinate() -> Column:
    return get("vector", col("axis"))


def _bucket_index(coordinate: Column) -> Column:
    """Return the index of the bucket that contains the coordinate, or null if the cell is not split."""
    return array_size(F.filter("cuts", lambda split_point: split_point < coordinate))


def _child(bucket: Column) -> Column:
    return concat_ws(".", "cell", bucket.cast("string"))


def _find_candidate_cells(
    queries: DataFrame, splits_by_level: list[DataFrame]
) -> DataFrame:
    """Return one row per query and `cell` within its search radius, excluding the query's own cell."""
    root = substring_index("home", ".", 1)
    query_cells = queries.filter(col("radius") > 0).withColumn("cell", root)
    for splits in splits_by_level:
        buckets = sequence(
            _bucket_index(_axis_coordinate() - col("radius")),
            _bucket_index(_axis_coordinate() + col("radius")),
        )
        exploded = lookup_join(query_cells, splits, ["cell"]).withColumn(
            "side", explode_outer(buckets)
        )
        query_cells = exploded.withColumn("cell", _child(col("side"))).select(
            *query_cells.columns
        )
    return query_cells.filter(col("cell") != col("home"))


def _search_cells(queries: DataFrame, points: DataFrame, k: int) -> DataFrame:
    """Find the k nearest points in the same `cell` for each query."""
    id_type = points.schema["id"].dataType
    schema = StructType(
        [
            StructField("id", id_type),
            StructField("neighbour", id_type),
            StructField("distance", DoubleType()),
        ]
    )

    def group_by_cell(df: DataFrame) -> GroupedData:
        """Group by cell, re-aliasing the columns because both sides may derive from the same DataFrame."""
        aliased = df.select(
            *(col(name).alias(name) for name in ("cell", "id", "vector"))
        )
        return aliased.repartition(n_tasks(df.sparkSession), "cell").groupBy("cell")

    return (
        group_by_cell(queries)
        .cogroup(group_by_cell(points))
        .applyInArrow(_make_cell_search(k), schema)
    )


def _make_cell_search(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def to_coordinate_matrix(table: pa.Table) -> np.ndarray:
        return (
            table["vector"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(table.num_rows, -1)
            .T.copy()
        )

    def search(queries: pa.Table, points: pa.Table) -> pa.Table:
        n_neighbours = min(k, points.num_rows)
        nearest_indices = np.empty((queries.num_rows, n_neighbours), dtype=np.int64)
        nearest_sq_distances = np.empty((queries.num_rows, n_neighbours))
        if nearest_indices.size:
            query_coords = to_coordinate_matrix(queries)
            point_coords = to_coordinate_matrix(points)
            for start in range(0, queries.num_rows, _QUERIES_PER_BLOCK):
                block = slice(start, start + _QUERIES_PER_BLOCK)
                sq_distances = sum(
                    np.subtract.outer(q[block], p) ** 2
                    for q, p in zip(query_coords, point_coords)
                )
                nearest_indices[block] = np.argpartition(
                    sq_distances, n_neighbours - 1, axis=1
                )[:, :n_neighbours]
                nearest_sq_distances[block] = np.take_along_axis(
                    sq_distances, nearest_indices[block], axis=1
                )
        return pa.table(
            {
                "id": queries["id"].take(
                    np.repeat(np.arange(queries.num_rows), n_neighbours)
                ),
                "neighbour": points["id"].take(nearest_indices.ravel()),
                "distance": np.sqrt(nearest_sq_distances.ravel()),
            }
        )

    return search


def _top_k_nearest(matches: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(Window.partitionBy("id").orderBy("distance", "neighbour"))
    return matches.withColumn("place", rank).filter(col("place") <= k)
