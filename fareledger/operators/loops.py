"""Short cycle detection in a temporal graph.

Extending paths edge by edge would produce the cross product of a hub's incoming and outgoing edges.
Instead, a cycle of up to four edges is split, at its highest-degree node and the opposite node,
into two paths of at most two edges (after Chiba and Nishizeki, 1985). The middle node of such a
path always ranks below one of its endpoints by degree, so no path has to be built through a hub.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareledger.functions.columns import alias_columns, is_true, all_not_null
from fareledger.operators.joins import Lookup, salted_join
from fareledger.workspace import stage


def _time_bucket(time_col: str, span: int) -> Column:
    """Bucket times so that those at most `span` apart fall in the same or adjacent buckets."""
    return F.floor(F.col(time_col) / max(span, 1))


def _get_edge_endpoints(edges: DataFrame) -> DataFrame:
    """Return a row per edge and endpoint `via`, flagging whether `other` ranks higher by degree."""
    degrees = Lookup.of(
        edges.select(F.explode(F.array("src", "dst"))).groupBy("col").count()
    )
    for endpoint in ("src", "dst"):
        edges = degrees.with_names(endpoint, f"{endpoint}_degree").join(
            edges, [endpoint]
        )
    dst_ranks_higher = F.struct("dst_degree", "dst") > F.struct("src_degree", "src")

    def build_endpoint(
        via_col: str, other_col: str, other_ranks_higher: Column
    ) -> Column:
        return F.struct(
            F.col(via_col).alias("via"),
            F.col(other_col).alias("other"),
            "time",
            F.lit(via_col == "dst").alias("incoming"),
            other_ranks_higher.alias("busier"),
        )

    endpoints = F.array(
        build_endpoint("src", "dst", dst_ranks_higher),
        build_endpoint("dst", "src", ~dst_ranks_higher),
    )
    return stage(edges.select(F.inline(endpoints)), "ends")


def _find_two_edge_paths(edges: DataFrame, span: int) -> DataFrame:
    """Find paths from `src` to `via` at time `first` and on to `dst` at `last`, in any time order."""
    endpoints = _get_edge_endpoints(edges)
    period = _time_bucket("time", span)
    to_higher_degree = endpoints.filter("busier").select(
        "via",
        F.explode(F.sequence(period - 1, period + 1)).alias("period"),
        (~F.col("incoming")).alias("incoming"),
        F.col("other").alias("busy_node"),
        F.col("time").alias("busy_time"),
    )
    edge_pairs = salted_join(
        endpoints.withColumn("period", period),
        to_higher_degree,
        ["via", "period", "incoming"],
    )

    def select_by_direction(if_incoming: str, if_outgoing: str) -> Column:
        return F.when(F.col("incoming"), F.col(if_incoming)).otherwise(
            F.col(if_outgoing)
        )

    is_duplicate = F.col("busier") & F.col("incoming")
    is_within_span = F.abs(F.col("time") - F.col("busy_time")) <= span
    has_distinct_endpoints = F.col("other") != F.col("busy_node")
    return edge_pairs.filter(
        is_within_span & has_distinct_endpoints & ~is_duplicate
    ).select(
        select_by_direction("other", "busy_node").alias("src"),
        "via",
        select_by_direction("busy_node", "other").alias("dst"),
        select_by_direction("time", "busy_time").alias("first"),
        select_by_direction("busy_time", "time").alias("last"),
    )


def _find_opening_paths(paths: DataFrame, span: int) -> DataFrame:
    """Return each path's candidate cycles, which need a return path between `ready` and `deadline`.

    A time-ordered path opens a cycle at its source. A path whose second edge is the earlier one
    contains both the first and the last edge of a cycle that starts at its middle node.
    """
    first, last = F.col("first"), F.col("last")

    def build_opening(
        node_col: str, start: Column, deadline: Column, end: Column
    ) -> Column:
        fields = {
            "node": F.col(node_col),
            "start": start,
            "deadline": deadline,
            "end": end,
        }
        return F.struct(*alias_columns(fields))

    openings = F.array(
        F.when(first <= last, build_opening("src", first, first + span, last)),
        F.when(
            all_not_null("via") & (last <= first),
            build_opening("via", last, first, first),
        ),
    )
    return (
        paths.select("src", "via", "dst", last.alias("ready"), F.inline(openings))
        .filter(all_not_null("node"))
        .withColumn("period", _time_bucket("start", span))
    )


def _find_closing_paths(paths: DataFrame, span: int) -> DataFrame:
    """Return the paths that can close a cycle, with join keys matching their opening paths.

    For each departure time, the two earliest arrivals through different nodes are enough: one of
    them avoids the opening path's middle node, and no other path arrives earlier.
    """
    departure_keys = ["src", "dst", "first"]
    arrival_window = Window.partitionBy(*departure_keys, F.col("via").isNull()).orderBy(
        "last", "via"
    )
    period = _time_bucket("first", span)
    return (
        paths.filter(F.col("first") <= F.col("last"))
        .groupBy(*departure_keys, "via")
        .agg(F.min("last").alias("last"))
        .withColumn("place", F.row_number().over(arrival_window))
        .filter(F.col("place") <= 2)
        .select(
            F.col("dst").alias("src"),
            F.col("src").alias("dst"),
            F.explode(F.array(period - 1, period)).alias("period"),
            F.col("via").alias("back_via"),
            "first",
            "last",
        )
    )


def find_short_cycles(edges: DataFrame, span: int) -> DataFrame:
    """Return each `node` and `start` time at which a cycle of two to four edges begins.

    Edges have non-null `src`, `dst` and integer `time`. A cycle visits no node twice, its times are
    non-decreasing, and the last is at most `span` after the first. `hops` is the minimum edge count
    of any such cycle and `end` is the earliest end time.
    """
    edges = edges.select("src", "dst", F.col("time").cast("long"))
    edges = stage(edges.filter(F.col("src") != F.col("dst")).distinct(), "edges")
    direct_paths = edges.select(
        "src", "dst", F.col("time").alias("first"), F.col("time").alias("last")
    )
    paths = direct_paths.unionByName(
        stage(_find_two_edge_paths(edges, span)), allowMissingColumns=True
    )
    path_pairs = salted_join(
        _find_opening_paths(paths, span),
        _find_closing_paths(paths, span),
        ["src", "dst", "period"],
    )
    cycles = path_pairs.filter(
        (F.col("first") >= F.col("ready"))
        & (F.col("last") <= F.col("deadline"))
        & ~is_true(F.col("via") == F.col("back_via"))
    )
    hops = 2 + all_not_null("via").cast("int") + all_not_null("back_via").cast("int")
    return cycles.groupBy("node", "start").agg(
        F.min(hops).alias("hops"), F.min(F.greatest("end", "last")).alias("end")
    )
