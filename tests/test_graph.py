"""Test graph algorithms against brute-force results and graphs with known structure."""

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np

from channelmill.graph import algorithms, modularity, queries
from channelmill.graph.modularity import louvain
from channelmill.graph.sql import LINKS_CTE
from tests import samples
from tests.comparing import (
    assert_same_rows,
    connect_duckdb,
    get_final_plan,
    collect_rows,
)
from tests.samples import table

EDGE_SCHEMA = "source int, target int"


def group_nodes_by_label(labeled_nodes: list[tuple]) -> set[frozenset]:
    return {
        frozenset(node for node, node_label, *_ in labeled_nodes if node_label == label)
        for _, label, *_ in labeled_nodes
    }


def test_page_rank_matches_dense_power_iteration(spark):
    edges = [(0, 1), (1, 0), (1, 2), (3, 2), (4, 2), (4, 1)]
    adjacency = np.zeros((6, 6))
    adjacency[tuple(zip(*edges))] = 1
    out_degrees = adjacency.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_degrees > 0, adjacency / np.maximum(out_degrees, 1), 1 / 6
    )
    scores = np.full(6, 1 / 6)
    for _ in range(4):
        scores = 0.15 / 6 + 0.85 * scores @ transition_matrix
    ranks_df = algorithms.page_rank(
        spark.range(6).selectExpr("int(id)"), table(spark, EDGE_SCHEMA, edges), 4, 0.85
    )
    assert_same_rows(
        ranks_df,
        [
            (n, int(adjacency[:, n].sum()), int(adjacency[n].sum()), float(scores[n]))
            for n in range(6)
        ],
    )


def test_shortest_distances_follow_long_paths_and_break_ties_by_lowest_source_id(spark):
    edges = [
        (0, 2),
        (1, 2),
        (1, 0),
        (1, 50),
        (50, 3),
        *pairwise(range(2, 42)),
        (41, 2),
        (99, 0),
    ]
    expected = [
        (0, 0, 0),
        (1, 0, 1),
        (50, 1, 1),
        *((node, node - 1, 0) for node in range(2, 42)),
    ]
    assert_same_rows(
        algorithms.compute_shortest_distances(
            table(spark, "node int", [(0,), (1,)]), table(spark, EDGE_SCHEMA, edges)
        ),
        expected,
    )


def test_connected_components_finds_chain_star_and_pair(spark):
    chain = random.Random(1).sample(range(150), 150)
    edges = [
        *pairwise(chain),
        *((250, leaf) for leaf in range(200, 250)),
        (301, 300),
        (300, 301),
    ]
    expected = [
        (n, start, size)
        for start, size in ((0, 150), (200, 51), (300, 2))
        for n in range(start, start + size)
    ]
    assert_same_rows(
        algorithms.connected_components(table(spark, EDGE_SCHEMA, edges)), expected
    )


def test_louvain_separates_ring_of_cliques(spark):
    cliques = [range(start, start + 6) for start in range(0, 30, 6)]
    edges = [(*pair, 1.0) for clique in cliques for pair in combinations(clique, 2)]
    edges += [(clique[0], (clique[0] + 7) % 30, 1.0) for clique in cliques]
    assert group_nodes_by_label(
        collect_rows(louvain(table(spark, f"{EDGE_SCHEMA}, weight double", edges)))
    ) == set(map(frozenset, cliques))


def test_louvain_sweep_does_not_broadcast_nodes(spark, monkeypatch):
    plans, original_choices = [], modularity._choices

    def capture_plan(*args):
        plans.append(get_final_plan(original_choices(*args)))
        return original_choices(*args)

    monkeypatch.setattr(modularity, "_choices", capture_plan)
    original_threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    edges_df = spark.range(30_000).selectExpr(
        "xxhash64(id) AS source", "xxhash64(id + 1) AS target", "1D AS weight"
    )
    assert louvain(edges_df, tolerance=2).count() == 30_001
    assert plans and not any("Broadcast" in plan for plan in plans)
    assert spark.conf.get("spark.sql.autoBroadcastJoinThreshold") == original_threshold


def test_communities_reflect_shared_commenters_and_links_despite_high_degree_author(
    spark, tmp_path
):
    channel_ids = "abcdefghi"
    links = {"g": "/channel/h", "h": "/channel/g"}
    channels_by_author = {
        "@fan1": "abc",
        "@fan2": "abc",
        "@fan3": "abc",
        "@fan4": "def",
        "@fan5": "def",
        "@all": "abcdefg",
    }
    folder = samples.write_folder(
        tmp_path,
        stored_channels=[
            {"channel_id": channel_id, "playlist_id": channel_id}
            for channel_id in channel_ids
        ],
        stored_videos=[
            {
                "video_id": channel_id,
                "playlist_id": channel_id,
                "video_description": links.get(channel_id),
            }
            for channel_id in channel_ids
        ],
        stored_comments=[
            {
                "comment_id": author + channel_id,
                "video_id": channel_id,
                "comment_author": author,
            }
            for author, author_channels in channels_by_author.items()
            for channel_id in author_channels
        ],
    )
    expected = [
        (channel_id, members[0], len(members))
        for members in ("abc", "def", "gh", "i")
        for channel_id in members
    ]
    assert_same_rows(queries.channel_communities(spark, folder), expected)


def test_communities_have_high_modularity_on_all_pairs_graph(spark, large_folder):
    community_by_channel = dict(
        collect_rows(
            queries.channel_communities(spark, large_folder).drop("community_size")
        )
    )
    edges = connect_duckdb(large_folder).sql(f"""
        WITH {LINKS_CTE},
        audiences AS (
            SELECT channel_id, comment_author, count(*) OVER (PARTITION BY comment_author) AS channels
            FROM stored_channels JOIN stored_videos USING (playlist_id) JOIN stored_comments USING (video_id)
            WHERE comment_author != '' GROUP BY channel_id, comment_author
        )
        SELECT a.channel_id, b.channel_id, 1 / (a.channels - 1)
        FROM audiences a JOIN audiences b ON a.comment_author = b.comment_author AND a.channel_id < b.channel_id
        UNION ALL SELECT source, target, 1 FROM links
    """)
    internal_weight, volumes = 0.0, Counter()
    for source, target, weight in edges.fetchall():
        internal_weight += (
            2 * weight * (community_by_channel[source] == community_by_channel[target])
        )
        volumes[community_by_channel[source]] += weight
        volumes[community_by_channel[target]] += weight
    total_volume = volumes.total()
    assert (
        internal_weight / total_volume
        - sum((volume / total_volume) ** 2 for volume in volumes.values())
        > 0.4
    )
