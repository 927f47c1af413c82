"""Shared helpers for near-duplicate detection: sharding oversized buckets and finding connected components."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, count, pmod, xxhash64

from sluicework.operators.components import connected_components
from sluicework.operators.skew import join_lookup
from sluicework.storage import materialize


def assign_shards(
    df: DataFrame, bucket_cols: Sequence[str], id_col: str, shard_size: int
) -> DataFrame:
    """Add each row's ``shard`` and its bucket's number of ``shards``, targeting at most ``shard_size`` rows per shard.

    ``id_col`` must be unique within a bucket. The lookup table holds only oversized buckets, so it is usually small
    enough for Spark to broadcast.
    """
    shard_counts = df.groupBy(*bucket_cols).agg(
        ceil(count("*") / shard_size).cast("int").alias("shards")
    )
    joined_df = df.join(
        materialize(shard_counts.filter("shards > 1"), "crowded"),
        list(bucket_cols),
        "left",
    ).fillna({"shards": 1})
    return joined_df.withColumn("shard", pmod(xxhash64(id_col), "shards").cast("int"))


def find_local_components(
    node_count: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's connected component, computed within a single task.

    One edge from each node to its root preserves connectivity, so a clique's pairwise edges never leave the task.
    """
    root = np.arange(node_count)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root[root], root):
            root = root[root]
        roots_differ = root[left] != root[right]
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
    return root


def assign_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Replace the ``first_id`` of each ``node`` with ``component_id``, the minimum in its connected component.

    ``edges`` has the columns ``node`` and ``other``.
    """
    components = connected_components(edges, "node", "other")
    members = materialize(
        components.join(nodes.select("node", "first_id"), "node"), "linked"
    )
    component_ids = members.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    assignments = materialize(
        join_lookup(members, component_ids, "component").select("node", "component_id"),
        "named",
    )
    all_nodes = nodes.join(assignments, "node", "left")
    return all_nodes.withColumn(
        "component_id", coalesce("component_id", "first_id")
    ).drop("first_id")
