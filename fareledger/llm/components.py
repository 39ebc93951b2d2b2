"""Connected components over an edge list of integer ids."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareledger.llm.frames import stored
from fareledger.operators.joins import salted_join

# The graph is contracted to at most this many edges (8 MB of ids), then solved in a single task.
MAX_LINKS_PER_TASK = 500_000


def _label_local_components(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run union-find: attach each edge's larger root to the smaller, compress paths, and repeat."""
    edge_arrays = [
        np.stack([batch["one"], batch["other"]], axis=1) for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, node_indices = np.unique(np.concatenate(edge_arrays), return_inverse=True)
    edges = node_indices.reshape(-1, 2)
    parent = np.arange(len(nodes))
    while len(edges):
        np.minimum.at(parent, edges.max(axis=1), edges.min(axis=1))
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
        edges = parent[edges]
        edges = edges[edges[:, 0] != edges[:, 1]]
    yield pa.record_batch({"node": nodes, "component": nodes[parent]})


def components(edges: DataFrame, depth: int = 0) -> DataFrame:
    """Label each `node` of the checkpointed edges (`one`, `other`) with its `component`.

    A component is identified by its smallest node id. Large graphs are contracted by merging each
    node into its lowest-hash neighbour. This shrinks any graph by a constant factor, so even a
    chain needs only a logarithmic number of rounds.
    """
    if edges.count() <= MAX_LINKS_PER_TASK:
        labels = edges.coalesce(1).mapInArrow(
            _label_local_components, "node long, component long"
        )
        return stored(labels, "components")

    min_hash_endpoint = F.least(
        *(
            F.struct(
                F.xxhash64(F.lit(depth), endpoint).alias("order"),
                F.col(endpoint).alias("id"),
            )
            for endpoint in ("one", "other")
        )
    )
    candidates = edges.select(
        F.explode(F.array("one", "other")).alias("node"),
        min_hash_endpoint.alias("offer"),
    )
    node_groups = stored(
        candidates.groupBy("node").agg(F.min("offer")["id"].alias("group")), "merged"
    )
    for endpoint in ("one", "other"):
        edges = salted_join(
            edges, node_groups.toDF(endpoint, f"{endpoint}_group"), [endpoint]
        )
    group_cols = "one_group", "other_group"
    contracted_edges = edges.select(
        F.least(*group_cols).alias("one"), F.greatest(*group_cols).alias("other")
    )
    contracted_edges = stored(
        contracted_edges.filter(F.col("one") < F.col("other")).distinct(), "links"
    )

    group_labels = components(contracted_edges, depth + 1).toDF("group", "top")
    node_labels = salted_join(node_groups, group_labels, ["group"], "left")
    node_labels = stored(
        node_labels.select("node", F.coalesce("top", "group").alias("top")), "members"
    )
    component_ids = node_labels.groupBy("top").agg(F.min("node").alias("component"))
    return stored(
        salted_join(node_labels, component_ids, ["top"]).drop("top"), "components"
    )
