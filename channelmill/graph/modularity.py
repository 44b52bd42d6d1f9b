"""Parallel Louvain community detection for weighted graphs (Blondel et al. 2008).

The local moving phase moves nodes to the neighbouring community with the highest modularity gain. The
aggregation phase then collapses each community into one node. Both repeat until modularity converges.
"""

import math
from collections.abc import Iterator
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelmill.functions.numbers import zero_if_null
from channelmill.graph.algorithms import symmetrize_edges, compose_labels, relabel
from channelmill.operators.joins import join_skewed
from channelmill.session import session_settings
from channelmill.sources.scratch import Scratch, materialize

# Initial fraction of nodes moved per sweep at each level. Moving all at once would make neighbours oscillate.
MOVING_SHARE = 0.7
# Limit broadcast size: broadcasts go through the driver, and each sweep joins three new tables of up to a row per node.
_TINY_BROADCASTS = {
    "spark.sql.autoBroadcastJoinThreshold": "64k",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64k",
}


def _choices(nodes: DataFrame, edges: DataFrame, total_degree: float) -> DataFrame:
    """Compute each node's ``best`` community, its ``modularity`` contribution and the ``gain`` if it alone moved."""
    neighbours = join_skewed(
        edges, nodes.select(F.col("node").alias("target"), "community"), "target"
    )
    candidate_weights = (
        neighbours.select("source", "community", "weight")
        .union(nodes.select("node", "community", F.lit(0.0)))
        .groupBy(F.col("source").alias("node"), F.col("community").alias("option"))
        .agg(F.sum("weight").alias("pull"))
    )
    volumes = nodes.groupBy(F.col("community").alias("option")).agg(
        F.sum("degree").alias("volume")
    )

    degree = F.col("degree")
    is_current_community = F.col("option") == F.col("community")
    volume_without_node = F.col("volume") - F.when(
        is_current_community, degree
    ).otherwise(0.0)
    # Round so that floating-point summation order cannot affect tie-breaking.
    score = F.round(F.col("pull") - degree * volume_without_node / total_degree, 9)
    current_score = F.max(F.when(is_current_community, score))
    return (
        join_skewed(join_skewed(candidate_weights, volumes, "option"), nodes, "node")
        .groupBy("node", "degree", "community")
        .agg(
            F.max_by(
                "option",
                F.struct(score, is_current_community, F.xxhash64("node", "option")),
            ).alias("best"),
            ((current_score - degree * degree / total_degree) / total_degree).alias(
                "modularity"
            ),
            (2 * (F.max(score) - current_score) / total_degree).alias("gain"),
        )
    )


def _run_local_moving(
    nodes: DataFrame,
    edges: DataFrame,
    total_degree: float,
    tolerance: float,
    seeds: Iterator[int],
    scratch: Scratch,
) -> tuple[DataFrame, float]:
    """Move nodes until the expected gain is at most ``tolerance``. Return the nodes and the total modularity gain.

    Simultaneous moves can cancel each other out. A sweep that does not improve modularity is
    discarded, and the next sweep moves a smaller fraction of the nodes.
    """

    def evaluate_assignments(assignments: DataFrame) -> tuple[DataFrame, dict]:
        aggregations = {
            name: zero_if_null(F.sum(name)) for name in ("modularity", "gain")
        }
        return scratch.measure(
            _choices(
                assignments.select("node", "degree", "community"), edges, total_degree
            ),
            **aggregations
        )

    nodes, metrics = evaluate_assignments(nodes)
    initial_modularity = metrics["modularity"]
    move_fraction = MOVING_SHARE
    while move_fraction * metrics["gain"] > tolerance:
        is_sampled = F.pmod(
            F.xxhash64("node", F.lit(next(seeds))), F.lit(1000)
        ) < math.ceil(move_fraction * 1000)
        new_community = F.when(is_sampled, F.col("best")).otherwise(F.col("community"))
        candidate_nodes, candidate_metrics = evaluate_assignments(
            nodes.withColumn("community", new_community)
        )
        if candidate_metrics["modularity"] > metrics["modularity"] + 1e-12:
            nodes, candidate_nodes, metrics = candidate_nodes, nodes, candidate_metrics
        else:
            move_fraction *= MOVING_SHARE
        scratch.release(candidate_nodes)
    return nodes, metrics["modularity"] - initial_modularity


def _sum_edge_weights(edges: DataFrame) -> DataFrame:
    return edges.groupBy("source", "target").agg(F.sum("weight").alias("weight"))


def louvain(undirected_edges: DataFrame, tolerance: float = 0.002) -> DataFrame:
    """Assign a community ``label`` to each ``node`` of an undirected edge list (``source``, ``target``, ``weight``).

    A modularity gain of at most ``tolerance`` is treated as convergence.
    """
    with Scratch(undirected_edges.sparkSession) as scratch, session_settings(
        undirected_edges.sparkSession, _TINY_BROADCASTS
    ):
        edges, metrics = scratch.measure(
            _sum_edge_weights(symmetrize_edges(undirected_edges)),
            degree=F.sum("weight"),
        )
        assignments = edges.select(
            F.col("source").alias("community"), F.col("weight").alias("degree")
        )
        levels, seeds = [], count()
        while True:
            degrees = assignments.groupBy("community").agg(
                F.sum("degree").alias("degree")
            )
            singletons = scratch.materialize(
                degrees.withColumn("node", F.col("community"))
            )
            assignments, modularity_gain = _run_local_moving(
                singletons, edges, metrics["degree"] or 1.0, tolerance, seeds, scratch
            )
            levels.append(assignments.select("node", "community"))
            if modularity_gain <= tolerance:
                return materialize(compose_labels(levels))
            edges = scratch.materialize(_sum_edge_weights(relabel(edges, levels[-1])))
