"""Iterative graph algorithms on edge-list DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    when,
)

from yardbook.operators.skew import find_hot_keys, lookup_join
from yardbook.scratch import materialize
from yardbook.session import n_tasks

ITERATIONS_PER_PLAN = 10


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each `node` in the edge list (columns `a` and `b`) to its `component`, identified by its smallest node.

    Uses the alternating large-star and small-star steps of Kiveris et al., "Connected Components
    in MapReduce and Beyond" (2014): a chain of n nodes takes about log n iterations, the number of
    edges never grows, and no node's adjacency list is collected in a single task.
    """
    edges = materialize(
        _orient_edges(input_edges.select(col("a").alias("high"), col("b").alias("low")))
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    members = edges.select(col("high").alias("node"), col("low").alias("component"))
    return members.unionByName(
        members.select(col("component").alias("node"), "component").distinct()
    )


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, direct each edge from its higher to its lower node, and deduplicate."""
    non_loop_edges = edges.filter(col("high") != col("low"))
    return non_loop_edges.select(
        greatest("high", "low").alias("high"), least("high", "low").alias("low")
    ).distinct()


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return (
        edges.groupBy("high")
        .agg(F.min("low").alias("lowest"))
        .withColumnRenamed("high", join_key)
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to the minimum of the node and its neighbours."""
    edges_with_min = lookup_join(edges, _min_neighbours(edges, "low"), ["low"])
    return edges_with_min.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to its minimum neighbour."""
    edges_with_min = lookup_join(edges, _min_neighbours(edges, "high"), ["high"])
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return edges_with_min.select(
        new_high.alias("high"), col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.select(posexplode(array("high", "low")).alias("end", "node"))
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("degree"), bool_or(col("end") == 0).alias("points")
    )
    return degrees.filter(col("points") & (col("degree") > 1)).isEmpty()


def propagate(
    edges: DataFrame, start: float, iterations: int, constant: float = 0.0
) -> DataFrame:
    """Iterate `value[target] = constant + sum(bias + weight * value[source])` over each target's incoming edges.

    Every source must also be a target. Returns `node` and `value`. Each iteration shuffles only the
    partial sums. To handle skew, the edges of a hot source key are salted across several tasks, and
    that source's value is replicated for each salt.
    """
    edges = materialize(
        edges.select(col("source").alias("node"), "target", "weight", "bias")
    )
    is_hot_key = find_hot_keys(edges, ["node"])
    if is_hot_key is not None:
        n_salts = when(is_hot_key, n_tasks(edges.sparkSession)).otherwise(1)
        edges = edges.withColumn("lane", pmod(F.hash("target"), n_salts))

    def sum_contributions(edges_with_values: DataFrame) -> DataFrame:
        contribution = col("bias") + col("weight") * col("value")
        return edges_with_values.groupBy(col("target").alias("node")).agg(
            (F.sum(contribution) + constant).alias("value")
        )

    values = sum_contributions(edges.withColumn("value", lit(start)))
    for iteration in range(1, iterations):
        if iteration % ITERATIONS_PER_PLAN == 0:
            values = materialize(values)
        if is_hot_key is not None:
            values = values.withColumn("lane", explode(sequence(lit(0), n_salts - 1)))
        values = sum_contributions(edges.join(values, values.drop("value").columns))
    return values
