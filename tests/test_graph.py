"""Tests for connected components and nearest source against a reference breadth-first search."""

import random
from collections import Counter, defaultdict
from pathlib import Path

from slidetally.operators import graph
from slidetally.operators.graph import connected_components, nearest_source
from slidetally.sources.files import create_local_df
from tests.support import row_multiset

LINKS_SCHEMA = "node string, hub string"


def make_chain_graph(nodes: list[str]) -> list[tuple[str, str]]:
    return [(node, f"after {a}") for a, b in zip(nodes, nodes[1:]) for node in (a, b)]


def shuffled_names(prefix: str, count: int) -> list[str]:
    return [f"{prefix}{n}" for n in random.Random(count).sample(range(count), count)]


def make_complex_graph() -> list[tuple[str, str]]:
    rng = random.Random(6)
    links = [(f"r{rng.randrange(150)}", f"h{rng.randrange(150)}") for _ in range(170)]
    links += [(f"star{n}", "calibration") for n in range(60)] + [("alone", "own")]
    return links + make_chain_graph(["é", "", "😀", "\uffee", "é"]) + links[:20]


def all_pairs_distances(links) -> dict[str, dict[str, int]]:
    nodes_by_hub = defaultdict(set)
    neighbors = defaultdict(set)
    for node, hub in links:
        nodes_by_hub[hub].add(node)
    for node, hub in links:
        neighbors[node] |= nodes_by_hub[hub]

    def bfs(start: str) -> dict[str, int]:
        distances, queue = {start: 0}, [start]
        for node in queue:
            for neighbor in neighbors[node] - distances.keys():
                distances[neighbor] = distances[node] + 1
                queue.append(neighbor)
        return distances

    return {node: bfs(node) for node in neighbors if len(neighbors[node]) > 1}


def assert_nearest(spark, links, sources: set[str]) -> None:
    expected = Counter()
    for node, distances in all_pairs_distances(links).items():
        if reachable := [
            (distances[source], source) for source in sources & distances.keys()
        ]:
            expected[node, *reversed(min(reachable))] += 1
    sources_df = create_local_df(
        spark, [(source,) for source in sources], "node string"
    )
    assert (
        row_multiset(
            nearest_source(create_local_df(spark, links, LINKS_SCHEMA), sources_df)
        )
        == expected
    )


def test_components_are_labeled_by_minimum_node(spark):
    links = (
        make_complex_graph()
        + make_chain_graph(shuffled_names("c", 200))
        + make_chain_graph([f"d{n:03d}" for n in range(200)])
    )
    expected = [
        (node, min(reachable)) for node, reachable in all_pairs_distances(links).items()
    ]
    assert row_multiset(
        connected_components(create_local_df(spark, links, LINKS_SCHEMA))
    ) == Counter(expected)


def test_nearest_source_traverses_long_chains_and_breaks_ties(spark):
    chain_nodes = shuffled_names("c", 401)
    sources = {
        chain_nodes[0],
        chain_nodes[400],
        "r1",
        "r2",
        "r3",
        "star7",
        "star30",
        "😀",
        "\uffee",
        "unlinked",
    }
    assert_nearest(spark, make_complex_graph() + make_chain_graph(chain_nodes), sources)


def test_nearest_source_handles_cliques_cycles_ladders_and_branches(spark):
    chain_a = shuffled_names("a", 12)
    chain_b = shuffled_names("b", 12)
    clique_links = [(node, "crowd") for node in [chain_a[-1], *shuffled_names("x", 40)]]
    links = make_chain_graph(chain_a) + clique_links + make_chain_graph(chain_b)
    cycle_nodes = shuffled_names("o", 37)
    ladder_rails = [shuffled_names(side, 6) for side in "lr"]
    links += make_chain_graph(
        [chain_b[-1], *cycle_nodes, cycle_nodes[0]]
    ) + make_chain_graph([*shuffled_names("q", 9), "q0"])
    links += [
        link
        for path in [*ladder_rails, *zip(*ladder_rails)]
        for link in make_chain_graph(path)
    ]
    assert_nearest(spark, links, {chain_a[0], chain_b[0], ladder_rails[0][0]})


def test_long_chain_converges_in_few_iterations_and_cleans_up_scratch_tables(
    spark, monkeypatch
):
    files_per_iteration = []
    original_improvements = graph._improvements

    def spy_improvements(candidates_df, labels_df):
        files_per_iteration.append(candidates_df.inputFiles())
        return original_improvements(candidates_df, labels_df)

    monkeypatch.setattr(graph, "_improvements", spy_improvements)
    nodes = shuffled_names("c", 1001)
    assert_nearest(
        spark, make_chain_graph(nodes) + [("beside", f"after {nodes[500]}")], {nodes[0]}
    )
    assert len(files_per_iteration) <= 15
    assert not any(
        Path(uri.removeprefix("file:")).exists()
        for files in files_per_iteration
        for uri in files
    )
