"""Tests for graph algorithms against brute-force references and on worst-case topologies."""

import itertools
from collections import Counter, defaultdict
from random import Random
from unittest.mock import Mock

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fareledger.operators import graph
from fareledger.operators.loops import find_short_cycles
from fareledger.workspace import checkpoint
from tests.compare import collect_rows, collect_sorted_rows


def table(spark, rows, *columns):
    return spark.createDataFrame(pa.table(dict(zip(columns, zip(*rows)))))


def random_edges(seed, nodes, edges):
    rng = Random(seed)
    return [
        (f"n{rng.randrange(nodes)}", f"n{rng.randrange(nodes)}", rng.randrange(1, 20))
        for _ in range(edges)
    ]


def test_connected_components_on_long_chain_star_and_self_loop(spark):
    chain = [(f"c{i:05}", f"c{i + 1:05}") for i in range(2000)]
    star = [(f"s{i}", "s-hub") for i in range(1000)]
    edges = table(spark, [*chain, *star, ("x", "x")], "src", "dst")
    members = defaultdict(list)
    for node, component in collect_rows(graph.connected_components(edges)):
        members[component].append(node[0])
    assert sorted(members.values()) == [["c"] * 2001, ["s"] * 1001, ["x"]]


def test_label_propagation_picks_most_common_label_and_smallest_on_ties(spark):
    edges = random_edges(1, nodes=40, edges=60)
    neighbours = defaultdict(set)
    for src, dst, _ in edges:
        neighbours[src] |= {src, dst}
        neighbours[dst] |= {src, dst}
    labels = {node: node for node in neighbours}
    for _ in range(3):
        votes = {
            node: Counter(labels[v] for v in neighbours[node]) for node in neighbours
        }
        labels = {
            node: min(counts, key=lambda x: (-counts[x], x))
            for node, counts in votes.items()
        }
    result = graph.label_propagation(table(spark, edges, "src", "dst"), iterations=3)
    assert dict(collect_rows(result)) == labels


@pytest.mark.usefixtures("as_if_large")
def test_label_propagation_recovers_from_executor_loss(spark, monkeypatch):
    def checkpoint_and_simulate_executor_loss(df):
        checkpointed = checkpoint(df)
        spark_env = spark._jsc.sc().env()
        block_manager = spark_env.blockManager()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in list(spark._jsc.getPersistentRDDs()):
            block_manager.removeRdd(rdd_id)
        return checkpointed

    monkeypatch.setattr(graph, "checkpoint", checkpoint_and_simulate_executor_loss)
    monkeypatch.setattr(graph, "ITERATIONS_PER_CHECKPOINT", 1)
    chain = table(spark, itertools.pairwise("abcde"), "src", "dst")
    labels = graph.label_propagation(chain, iterations=3)
    assert collect_sorted_rows(labels) == list(zip("abcde", "aaaab"))


def test_pagerank_redistributes_dangling_mass_to_seeds_in_same_iteration(spark):
    edges = [*random_edges(2, nodes=25, edges=35), ("n1", "sink", 3)]
    nodes = {node for src, dst, _ in edges for node in (src, dst)}
    personalization = {node: 0.5 if node in ("n1", "sink") else 0.0 for node in nodes}
    out_weight = {node: sum(w for src, _, w in edges if src == node) for node in nodes}
    rank = personalization
    for _ in range(4):
        dangling_mass = sum(rank[node] for node in nodes if not out_weight[node])
        incoming_rank = {node: dangling_mass * personalization[node] for node in nodes}
        for src, dst, weight in edges:
            incoming_rank[dst] += rank[src] * weight / out_weight[src]
        rank = {
            node: 0.3 * personalization[node] + 0.7 * incoming_rank[node]
            for node in nodes
        }

    seeds = table(spark, [("n1",), ("sink",), ("sink",)], "node")
    result = graph.personalized_pagerank(
        table(spark, edges, "src", "dst", "weight"), seeds, 4, 0.7
    )
    assert dict(collect_rows(result.select("node", "rank"))) == pytest.approx(rank)


def test_earlier_arrival_via_longer_path_reaches_more_nodes(spark):
    edges = [
        ("seed", "middle", 9),
        ("seed", "a", 2),
        ("a", "b", 2),
        ("b", "middle", 3),
        ("middle", "end", 4),
        ("end", "seed", 5),
        ("seed", "too early", 1),
    ]
    arrivals = graph.earliest_arrivals(
        table(spark, edges, "src", "dst", "time"),
        table(spark, [("seed", 2)], "node", "arrival"),
    )
    assert dict(collect_rows(arrivals)) == {
        "seed": 2,
        "a": 2,
        "b": 2,
        "middle": 3,
        "end": 4,
    }


def test_long_path_traversal_stops_when_edge_time_decreases(spark):
    edges = [(f"n{i}", f"n{i + 1}", 0 if i == 300 else i // 3) for i in range(400)]
    edges += [("outsider", "n150", 0), ("n200", "n100", 70), ("n250", "side", 82)]
    arrivals = graph.earliest_arrivals(
        table(spark, edges, "src", "dst", "time"),
        table(spark, [("n0", 0)], "node", "arrival"),
    )
    assert dict(collect_rows(arrivals)) == {"n0": 0} | {
        f"n{i + 1}": i // 3 for i in range(300)
    }


@pytest.mark.parametrize("outsiders_trade", [False, True])
def test_earlier_unreachable_edges_do_not_slow_long_path_traversal(
    spark, monkeypatch, outsiders_trade
):
    edges = [(f"n{i}", f"n{i + 1}", i + 1) for i in range(200)]
    edges += [(f"outsider{i}", f"n{i}", 0) for i in range(201)]
    if outsiders_trade:
        edges += [(f"outsider{i}", f"outsider{i + 1}", 0) for i in range(200)]
    else:
        edges += [(f"n{i}", f"dead end {i}", 500) for i in range(200)]
    hop_spy = Mock(wraps=graph._hop)
    adjacency_spy = Mock(wraps=graph._adjacency)
    monkeypatch.setattr(graph, "_hop", hop_spy)
    monkeypatch.setattr(graph, "_adjacency", adjacency_spy)
    arrivals = graph.earliest_arrivals(
        table(spark, edges, "src", "dst", "time"),
        table(spark, [("n0", 1)], "node", "arrival"),
    )
    assert dict(collect_rows(arrivals)) == {"n0": 1} | {
        dst: time for _, dst, time in edges if time
    }
    assert hop_spy.call_count <= 40
    assert [call.args[0].n_rows for call in adjacency_spy.mock_calls].count(
        len(edges)
    ) == 1


def brute_force_cycles(edges, span):
    out_edges = defaultdict(set)
    for src, dst, time in edges:
        if src != dst:
            out_edges[src].add((dst, time))
    cycles_by_start = defaultdict(list)

    def traverse(path, node, start_time, current_time):
        if node == path[0]:
            cycles_by_start[node, start_time].append((len(path), current_time))
        elif node not in path and len(path) < 4:
            for next_node, time in out_edges[node]:
                if current_time <= time <= start_time + span:
                    traverse([*path, node], next_node, start_time, time)

    for src in list(out_edges):
        for dst, time in out_edges[src]:
            traverse([src], dst, time, time)
    return sorted(
        (*start, *map(min, zip(*cycles))) for start, cycles in cycles_by_start.items()
    )


@pytest.mark.parametrize("span", [0, 5])
def test_short_cycles_match_brute_force(spark, span):
    graph_sizes = itertools.product([4, 8, 20, 60], [30, 120, 400])
    edges = [
        (f"{seed}{src}", f"{seed}{dst}", time - 8)
        for seed, size in enumerate(graph_sizes)
        for src, dst, time in random_edges(seed, *size)
    ]
    edges += [(src, dst, 3) for src, dst in zip("pqrs", "qrsp")]
    expected = brute_force_cycles(edges, span)
    assert {hops for _, _, hops, _ in expected} == {2, 3, 4}
    assert (
        collect_sorted_rows(
            find_short_cycles(table(spark, edges, "src", "dst", "time"), span)
        )
        == expected
    )


def test_finds_cycles_through_two_hubs_without_join_explosion(spark):
    hub_out_degree = 20_000
    ids = spark.range(hub_out_degree).select(F.col("id").cast("string"))
    outbound_node = F.concat(F.lit("out"), "id")
    return_node = F.concat(F.lit("back"), "id")
    path = [F.lit("hub"), outbound_node, F.lit("other hub"), return_node, F.lit("hub")]
    edges = [
        F.struct(src.alias("src"), dst.alias("dst"), F.lit(7).alias("time"))
        for src, dst in itertools.pairwise(path)
    ]
    cycles = find_short_cycles(ids.select(F.inline(F.array(*edges))), span=24)
    assert collect_rows(cycles.groupBy("start", "hops", "end").count()) == [
        (7, 4, 7, 2 * hub_out_degree + 2)
    ]
