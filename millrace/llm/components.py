"""Connected components for large distributed graphs and for small in-memory graphs within a task."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from millrace.llm.tables import write_and_reread
from millrace.operators.skew import join_on_group
from millrace.session import resolve_output_dir
from millrace.sources.folders import OwnedDirectoryTracker


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``id`` and ``component_id`` (the smallest reachable id) for every node except each component's smallest.

    ``edge_list`` has two id columns in either order; duplicate edges and self-loops are ignored. Large-star and
    small-star steps (Kiveris et al., 2014) alternate until every component is a star, which in practice takes a
    logarithmic number of iterations. Each step is a pre-aggregated minimum and a join, so no task collects a node's
    adjacency list. Iterations are persisted as tables because a checkpoint would propagate size estimates that
    multiply with every join.
    """
    output_dir = resolve_output_dir(edge_list.sparkSession, "components", None)
    pairs = edge_list.toDF("one", "other").filter(col("one") != col("other"))
    edges = pairs.select(
        greatest("one", "other").alias("high"), least("one", "other").alias("low")
    )
    iteration = 0
    dir_tracker = OwnedDirectoryTracker(edge_list.sparkSession)
    while True:
        edges = write_and_reread(
            edges.distinct(), dir_tracker.claim(f"{output_dir}/{iteration}", iteration)
        )
        dir_tracker.remove_before(iteration)
        if _has_converged(edges):
            return edges.toDF("id", "component_id")
        edges = _small_star(_large_star(edges))
        iteration += 1


def merge_labels(labels: np.ndarray, members: np.ndarray) -> None:
    """Merge the components containing ``members`` in place. A label is the index of a component's first member."""
    should_merge = np.zeros(len(labels), bool)
    should_merge[labels[members]] = True
    labels[should_merge[labels]] = labels[members].min()


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with the minimum of that endpoint and its neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "smallest")
    new_low = coalesce("smallest", "low")
    return join_on_group(edges, min_neighbours, ["low"], "left").select(
        "high", new_low.alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    new_high = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    return join_on_group(edges, min_neighbours, ["high"]).select(
        new_high.alias("high"), col("smallest").alias("low")
    )


def _has_converged(edges: DataFrame) -> bool:
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("degree")
    )
    return degrees.filter("is_high = 1 AND degree > 1").count() == 0
