"""Graph algorithms on edge lists with the columns ``source`` and ``target``.

No adjacency list is ever built, so a node may have any number of edges.
"""

from itertools import batched, count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelmill.functions.numbers import zero_if_null
from channelmill.operators.joins import join_skewed
from channelmill.operators.keyed import first_per_key, union_all
from channelmill.sources.scratch import Scratch, materialize

# This many steps along the edges run in one job, where they share one shuffle of the edges.
_SUPERSTEPS_PER_JOB = 5
# A search merges its stored results once it has this many.
_MAX_MATERIALIZED = 8


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Each edge and its reverse, from one pass over the edges."""
    ends = F.expr(
        "inline(array(struct(source, target), struct(target AS source, source AS target)))"
    )
    return edges.select(ends, *edges.drop("source", "target").columns)


def _compute_walk_weights(
    shares: DataFrame, longest: int, scratch: Scratch
) -> DataFrame:
    """For each ``length``, the ``weight`` that arrives at each node if every node sends out 1."""
    shares = shares.filter("source IS NOT NULL AND target IS NOT NULL")
    arrived = shares.select("source").distinct().withColumn("weight", F.lit(1.0))
    stored = []
    for lengths in batched(range(1, longest + 1), _SUPERSTEPS_PER_JOB):
        steps = []
        for length in lengths:
            passed_on = F.sum(F.col("weight") * F.col("share"))
            arrived = (
                join_skewed(shares, arrived, "source")
                .groupBy("target")
                .agg(passed_on)
                .toDF("source", "weight")
            )
            steps.append(arrived.withColumn("length", F.lit(length)))
        stored.append(scratch.materialize(union_all(steps)))
        arrived = stored[-1].filter(F.col("length") == lengths[-1]).drop("length")
    return union_all(stored)


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """The ``score``, ``links_in`` and ``links_out`` of every ``node``, given distinct edges between them.

    Each iteration passes scores along the edges and gives all nodes the same base: the even share
    of what was not passed on, which covers the random jump and the nodes without outgoing edges.
    A final score is therefore a sum over walks, each weighted by the base that it set out with.
    The walks do not depend on the bases, so several steps run in one job and share one shuffle of
    the edges. The bases follow afterwards from one total per step.
    """
    if iterations < 1:
        raise ValueError("PageRank needs at least one iteration.")
    node_count = max(nodes.count(), 1)
    with Scratch(nodes.sparkSession) as scratch:
        edges = scratch.materialize(edges)
        links_out = edges.groupBy("source").agg(F.count("*").alias("links_out"))
        links_in = edges.groupBy(F.col("target").alias("source")).agg(
            F.count("*").alias("links_in")
        )
        shares = join_skewed(edges, links_out, "source").withColumn(
            "share", damping / F.col("links_out")
        )
        walks = _compute_walk_weights(scratch.materialize(shares), iterations, scratch)

        totals = dict(walks.groupBy("length").sum("weight").collect())
        bases = [
            1 / node_count
        ]  # Newest first, so that a walk's length is the index of its base.
        for _ in range(iterations):
            passed_on = sum(
                base * totals.get(length, 0.0)
                for length, base in enumerate(bases, start=1)
            )
            bases.insert(0, (1 - passed_on) / node_count)

        inflows = walks.groupBy("source").agg(
            F.sum(F.col("weight") * F.get(F.lit(bases), "length")).alias("inflow")
        )
        ranked = (
            nodes.toDF("source")
            .join(links_in, "source", "left")
            .join(links_out, "source", "left")
            .join(inflows, "source", "left")
            .select(
                "source",
                zero_if_null("links_in"),
                zero_if_null("links_out"),
                bases[0] + zero_if_null("inflow"),
            )
        )
        return materialize(ranked.toDF("node", "links_in", "links_out", "score"))


def compute_shortest_distances(starts: DataFrame, edges: DataFrame) -> DataFrame:
    """Every ``node`` reachable from the starts, its least number of ``hops`` and the nearest ``start``.

    Of equally near starts the smallest wins. Each job sets out from the farthest nodes found so far.
    """
    with Scratch(starts.sparkSession) as scratch:
        edges = scratch.materialize(edges.withColumnRenamed("source", "node"))
        edges = edges.filter("node IS NOT NULL AND target IS NOT NULL")
        frontier = scratch.materialize(
            starts.toDF("node").withColumns({"hops": F.lit(0), "start": F.col("node")})
        )
        found = [frontier]
        for hop_counts in batched(count(1), _SUPERSTEPS_PER_JOB):
            steps = []
            for hops in hop_counts:
                arrivals = (
                    join_skewed(edges, frontier, "node")
                    .groupBy("target")
                    .agg(F.lit(hops), F.min("start"))
                )
                frontier = arrivals.toDF("node", "hops", "start")
                steps.append(frontier)
            nearest = first_per_key(union_all(steps), ["node"], ["hops"])
            new, reach = scratch.measure(
                nearest.join(union_all(found), "node", "left_anti"), hops=F.max("hops")
            )
            found.append(new)
            if reach["hops"] != hop_counts[-1]:
                return materialize(union_all(found))
            if len(found) == _MAX_MATERIALIZED:
                found = [scratch.materialize(union_all(found))]
            frontier = new.filter(F.col("hops") == hop_counts[-1])


def relabel(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """The edges with both ends replaced by their label, less those that become loops.

    ``labels`` has two columns: a node and its label.
    """
    for end in ("source", "target"):
        edges = (
            join_skewed(edges, labels.toDF(end, "_label"), end)
            .drop(end)
            .withColumnRenamed("_label", end)
        )
    return edges.filter(F.col("source") != F.col("target"))


def compose_labels(steps: list[DataFrame]) -> DataFrame:
    """The final ``label`` of each ``node`` after a series of relabellings, joined from the smallest up."""
    final = steps[-1].toDF("node", "label")
    for step in reversed(steps[:-1]):
        followed = join_skewed(
            step.toDF("node", "via"), final.toDF("via", "label"), "via", "left"
        )
        final = followed.select("node", F.coalesce("label", "via").alias("label"))
    return final


def _find_min_neighbours(edges: DataFrame, step: int) -> DataFrame:
    """For each node, the lowest of itself and its neighbours: by value in step 0, later by a new hash each time."""
    if step == 0:
        return (
            symmetrize_edges(edges)
            .groupBy("source")
            .agg(F.min(F.least("source", "target")).alias("label"))
        )
    ends = (
        F.struct(F.xxhash64(F.lit(step), end).alias("hash"), F.col(end).alias("node"))
        for end in ("source", "target")
    )
    return (
        symmetrize_edges(edges)
        .groupBy("source")
        .agg(F.min(F.least(*ends))["node"].alias("label"))
    )


def compute_component_labels(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Each ``node`` of the stored edges, and as its ``label`` one node that stands for its component.

    Randomised contraction (Bögeholz et al. 2020): every node merges into whichever of itself and
    its neighbours has the lowest hash. The graph shrinks by a constant factor each time, so even a
    long chain takes only a logarithmic number of steps. Stars around their smallest node take one.
    """
    merges = []
    for step in count():
        merges.append(scratch.materialize(_find_min_neighbours(edges, step)))
        merged = relabel(edges, merges[-1]).select(
            F.least("source", "target"), F.greatest("source", "target")
        )
        edges, left = scratch.measure(
            merged.toDF("source", "target").distinct(), edges=F.count("*")
        )
        if not left["edges"]:
            return compose_labels(merges)


def connected_components(edges: DataFrame) -> DataFrame:
    """Each ``node`` with an edge, the smallest node of its ``component`` and the component's ``size``."""
    with Scratch(edges.sparkSession) as scratch:
        members = scratch.materialize(
            compute_component_labels(scratch.materialize(edges), scratch)
        )
        components = members.groupBy("label").agg(
            F.min("node").alias("component"), F.count("*").alias("size")
        )
        return materialize(join_skewed(members, components, "label").drop("label"))
