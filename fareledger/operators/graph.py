"""Iterative graph algorithms implemented with joins and aggregations.

A graph is a DataFrame of edges with non-null string columns `src` and `dst`. Node degrees may be
arbitrarily skewed: incoming values are partially aggregated before the shuffle, and outgoing edges
are salted.
"""

import itertools
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareledger.operators.joins import Lookup, salted_join
from fareledger.operators.skew import SALT, Salting
from fareledger.sources.literal import literal_table
from fareledger.workspace import cached, checkpoint, stage

# Number of iterations run as one job. This also bounds the recomputation after an executor is lost.
ITERATIONS_PER_CHECKPOINT = 5

_SHORTCUTS_FROM_DEPTH = 12
_HOPS_PER_SHORTCUT = 4
_TRAIL = ("src", "dst", "time", "end")


@dataclass(frozen=True)
class _Adjacency:
    """Edges from `node` to `dst`, prepared for repeated joins."""

    edges: DataFrame
    salting: Salting

    def follow(self, nodes: DataFrame) -> DataFrame:
        """Join a DataFrame with one row per `node` to those nodes' outgoing edges."""
        replicated = self.salting.replicate(nodes)
        return replicated.join(self.edges, self.salting.salted_keys).drop(SALT)


@contextmanager
def _adjacency(edges: Lookup) -> Iterator[_Adjacency]:
    """Yield the edges prepared so that each iteration shuffles only node values.

    A small edge table is broadcast. A large one is repartitioned and sorted once, then cached for
    the duration of the context.
    """
    edges_df = edges.table.withColumnRenamed("src", "node")
    if edges.fits_broadcast:
        yield _Adjacency(F.broadcast(edges_df), Salting(("node",)))
        return
    salting = Salting.measure(edges_df, ["node"])
    keys = salting.salted_keys
    with cached(
        salting.scatter(edges_df).repartition(*keys).sortWithinPartitions(*keys)
    ) as cached_df:
        yield _Adjacency(cached_df, salting)


def _iterate(
    step: Callable[[DataFrame], DataFrame], state: DataFrame, iterations: int
) -> DataFrame:
    for iteration in range(1, iterations + 1):
        state = step(state)
        if iteration % ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
            state = checkpoint(state)
    return state


def _dst_as_node() -> Column:
    return F.col("dst").alias("node")


def _build_neighbourhoods(edges: DataFrame) -> Lookup:
    """Return the distinct edges in both directions, plus a self-loop for every node."""
    pairs = [
        F.struct(F.col(src_col).alias("src"), F.col(dst_col).alias("dst"))
        for src_col, dst_col in itertools.product(("src", "dst"), repeat=2)
    ]
    return Lookup.of(edges.select(F.inline(F.array(*pairs))).distinct())


def _init_labels(neighbourhoods: Lookup) -> DataFrame:
    return neighbourhoods.table.filter(F.col("src") == F.col("dst")).toDF(
        "node", "label"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` with its `component`, identified by a member node. Direction is ignored.

    Uses randomised contraction (after Boegeholz, Brand and Todor, 2020): merge every node into the
    node with the lowest hash within a few hops, then recurse on the contracted graph. The graph
    shrinks by a constant factor each round, so even a long chain takes a logarithmic number of
    iterations.
    """
    return _contract(_build_neighbourhoods(edges), depth=0).toDF("node", "component")


def _contract(neighbourhoods: Lookup, depth: int) -> DataFrame:
    min_hash_label = F.min(F.struct(F.xxhash64(F.lit(depth), "label"), "label"))[
        "label"
    ].alias("label")
    with _adjacency(neighbourhoods) as graph:
        node_labels = _iterate(
            lambda labels: graph.follow(labels)
            .groupBy(_dst_as_node())
            .agg(min_hash_label),
            _init_labels(neighbourhoods),
            ITERATIONS_PER_CHECKPOINT,
        )
        adjacent = graph.follow(node_labels).select(
            _dst_as_node(), F.col("label").alias("src")
        )
        label_edges = salted_join(
            adjacent, node_labels.toDF("node", "dst"), ["node"], salting=graph.salting
        )
        contracted = _build_neighbourhoods(
            label_edges.filter(F.col("src") < F.col("dst"))
        )
    if contracted.n_rows == 0:
        return node_labels
    components = _contract(contracted, depth + 1).toDF("label", "component")
    members = salted_join(node_labels, components, ["label"], "left")
    return checkpoint(members.select("node", F.coalesce("component", "label")))


def label_propagation(edges: DataFrame, iterations: int) -> DataFrame:
    """Return each `node` with its community `label`. Direction and duplicate edges are ignored.

    Each node starts with its own ID as its label. In each iteration, all nodes synchronously adopt
    the most frequent label among their neighbours and themselves; ties go to the smallest label.
    """
    neighbourhoods = _build_neighbourhoods(edges)
    most_frequent_label = F.min_by("label", F.struct(-F.col("count"), "label")).alias(
        "label"
    )
    with _adjacency(neighbourhoods) as graph:

        def propagate_labels(labels: DataFrame) -> DataFrame:
            label_counts = graph.follow(labels).groupBy(_dst_as_node(), "label").count()
            return label_counts.groupBy("node").agg(most_frequent_label)

        return _iterate(propagate_labels, _init_labels(neighbourhoods), iterations)


def _compute_node_weights(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return each `node`, its outgoing weight `sent` (null for dangling nodes), and `is_seed`."""
    occurrences = (
        edges.select(F.col("src").alias("node"), "weight")
        .unionByName(edges.select(_dst_as_node()), allowMissingColumns=True)
        .unionByName(
            seeds.select("node", F.lit(1).alias("seed")), allowMissingColumns=True
        )
    )
    return occurrences.groupBy("node").agg(
        F.sum("weight").alias("sent"), (F.count("seed") > 0).alias("is_seed")
    )


def _build_rank_transitions(
    edges: DataFrame, nodes: Lookup, teleport_node: str, seed_share: float
) -> DataFrame:
    """Return the `share` of rank passed from `src` to `dst`; `teleport_node` represents all seeds."""
    out_edges = nodes.with_names("src", "sent", "is_seed").join(edges, ["src"])
    dangling_nodes = nodes.table.filter(F.col("sent").isNull())
    transitions = out_edges.select(
        "src", "dst", (F.col("weight") / F.col("sent")).alias("share"), "is_seed"
    ).union(dangling_nodes.select("node", F.lit(teleport_node), F.lit(1.0), "is_seed"))
    teleport_edges = transitions.filter("is_seed").select(
        F.lit(teleport_node), "dst", F.col("share") * seed_share
    )
    teleport_self_loop = literal_table(
        edges.sparkSession,
        [{"src": teleport_node, "dst": teleport_node, "share": 0.0}],
        "src string, dst string, share double",
    )
    return transitions.drop("is_seed").union(teleport_edges).union(teleport_self_loop)


def personalized_pagerank(
    edges: DataFrame, seeds: DataFrame, iterations: int, damping: float = 0.85
) -> DataFrame:
    """Return each `node` with `is_seed` and its `rank` after a fixed number of iterations.

    Rank starts evenly distributed over the seeds (a DataFrame of `node`) and propagates along the
    edges in proportion to their positive `weight`. Rank lost to damping, and the rank of dangling
    nodes, returns to the seeds. Without seeds every rank is 0.

    The returning rank is held by a virtual teleport node that has the seeds' outgoing edges. This
    avoids a global sum per iteration, so several iterations can run as one job.
    """
    edges = stage(
        edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight")), "edges"
    )
    nodes = Lookup.of(_compute_node_weights(edges, seeds))
    seed_share = 1 / max(nodes.table.filter("is_seed").count(), 1)
    teleport_node = f"pool-{uuid.uuid4()}"

    initial_ranks = literal_table(
        edges.sparkSession,
        [{"node": teleport_node, "rank": 1.0}],
        "node string, rank double",
    )
    restart = F.when(F.col("dst") == teleport_node, 1 - damping).otherwise(0.0)
    new_rank = restart + damping * F.sum(F.col("rank") * F.col("share"))
    with _adjacency(
        Lookup.of(_build_rank_transitions(edges, nodes, teleport_node, seed_share))
    ) as graph:

        def propagate_ranks(ranks: DataFrame) -> DataFrame:
            return graph.follow(ranks).groupBy("dst").agg(new_rank).toDF("node", "rank")

        ranks = _iterate(propagate_ranks, initial_ranks, iterations)

    teleport_rank = ranks.filter(F.col("node") == teleport_node).select("rank").scalar()
    seed_rank = F.when(F.col("is_seed"), teleport_rank * seed_share).otherwise(0.0)
    return nodes.table.join(ranks, "node", "left").select(
        "node", "is_seed", (F.coalesce("rank", F.lit(0.0)) + seed_rank).alias("rank")
    )


def _merge_earliest_arrivals(arrivals: DataFrame) -> DataFrame:
    """Keep each node's earliest arrival, marked `improved` if it is new or beats the previous one.

    In the input, `improved` distinguishes new candidates from the previous arrival.
    """
    previous = F.min(F.when(~F.col("improved"), F.col("arrival")))
    earliest = F.min("arrival")
    return arrivals.groupBy("node").agg(
        earliest.alias("arrival"), (~previous.eqNullSafe(earliest)).alias("improved")
    )


def _hop(graphs: Sequence[_Adjacency], reached: DataFrame) -> DataFrame:
    """Expand the frontier (the nodes whose arrival just improved) by one trail."""
    frontier = reached.filter("improved")
    arrivals = reached.withColumn("improved", F.lit(False))
    for graph in graphs:
        candidates = graph.follow(frontier).filter(F.col("time") >= F.col("arrival"))
        arrivals = arrivals.union(candidates.select("dst", "end", "improved"))
    return checkpoint(_merge_earliest_arrivals(arrivals))


def _get_earliest_trail_per_dst(trails: DataFrame) -> DataFrame:
    earliest = F.min(F.struct("end", "src", "time")).alias("trail")
    return stage(
        trails.groupBy("dst").agg(earliest).select("dst", "trail.*").select(*_TRAIL),
        "trails",
    )


def _extend_trails(trails: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return the trails that can follow the prefix into their source, with its origin and departure."""
    incoming = prefixes.toDF("origin", "src", "departure", "handover")
    return salted_join(trails, incoming, ["src"]).filter(
        F.col("handover") <= F.col("time")
    )


def _iter_doubled_trails(edges: DataFrame) -> Iterator[DataFrame]:
    """Yield DataFrames of trails of doubling length (2, 4, 8, ... edges), at most one per `dst`.

    Only edges that continue another edge are used, so an edge with no predecessor cannot displace
    them.
    """
    trails = _get_earliest_trail_per_dst(
        _extend_trails(edges, _get_earliest_trail_per_dst(edges))
    )
    while True:
        doubled = _extend_trails(trails, trails).select(
            "origin", "dst", "departure", "end"
        )
        yield (trails := stage(doubled.toDF(*_TRAIL), "trails"))


def _reverse_trails(trails: DataFrame) -> DataFrame:
    """Reverse both the direction and the time order of the trails."""
    return trails.select(
        "dst", "src", F.bitwise_not("end"), F.bitwise_not("time")
    ).toDF(*_TRAIL)


def _iter_shortcuts(edges: Lookup) -> Iterator[DataFrame]:
    """Yield incoming and outgoing trails of doubling length for each node.

    Incoming trails are unaffected by extra edges leaving a chain's nodes, and outgoing trails are
    unaffected by extra edges entering them.
    """
    trail_pairs = zip(
        _iter_doubled_trails(edges.table),
        _iter_doubled_trails(_reverse_trails(edges.table)),
    )
    for incoming, outgoing in itertools.islice(trail_pairs, edges.n_rows.bit_length()):
        yield incoming.union(_reverse_trails(outgoing)).distinct()


def earliest_arrivals(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return the earliest `arrival` at each `node` with a time-respecting path from the seeds.

    Seeds are rows of `node` and `arrival`. An edge can be traversed if its integer `time` is not
    before the arrival at its source. The search continues until no arrival improves.

    A trail leaves `src` at `time` and reaches `dst` at `end`; an edge is a trail of length one.
    Deep searches add shortcut trails of doubling length, so that a chain takes a logarithmic number
    of iterations. The adjacency is built once for the edges and once per trail length.
    """
    base_trails = Lookup.of(edges.withColumn("end", F.col("time")).select(*_TRAIL))
    shortcuts = _iter_shortcuts(base_trails)
    reached = _merge_earliest_arrivals(
        seeds.select("node", "arrival", F.lit(True).alias("improved"))
    )
    with ExitStack() as stack:
        graphs = [stack.enter_context(_adjacency(base_trails))]
        for depth in itertools.count(1):
            reached = _hop(graphs, reached)
            if reached.filter("improved").isEmpty():
                return reached.drop("improved")
            should_add_shortcuts = (
                depth >= _SHORTCUTS_FROM_DEPTH and depth % _HOPS_PER_SHORTCUT == 0
            )
            if (
                should_add_shortcuts
                and (new_trails := next(shortcuts, None)) is not None
            ):
                graphs.append(stack.enter_context(_adjacency(Lookup.of(new_trails))))
