"""Connected components over integer node ids, each labelled by its smallest id."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from taxolink.operators.components import connected_components
from taxolink.operators.skew import split_join
from taxolink.runtime import materialize


def label_components(edges: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label each node with the smallest id in its component, given a ``(2, n)`` edge array."""
    roots = np.arange(num_nodes)
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        edges = roots[edges]
    return roots


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node in a partition to the smallest node reachable through that partition's edges."""
    if not (edge_batches := list(batches)):
        return
    edges = np.stack(
        [column.to_numpy() for column in pa.Table.from_batches(edge_batches).columns]
    )
    nodes, edges = np.unique(edges, return_inverse=True)
    yield pa.record_batch(
        {"node": nodes, "root": nodes[label_components(edges, len(nodes))]}
    )


def find_component_roots(
    edges_df: DataFrame, links_per_task: int = 1_000_000
) -> DataFrame:
    """Return each ``node`` of the ``(a, b)`` edges with its ``root``, the smallest id in its component.

    Edges are range-partitioned and contracted in parallel; a high-degree node's edges can span any
    number of partitions. Nodes shared between partitions form a much smaller graph, which is
    resolved with joins.
    """
    edges_df = materialize(edges_df.select("a", "b"))
    partitioned_df = edges_df.repartitionByRange(
        edges_df.count() // links_per_task + 1, "a", "b"
    )
    local_roots_df = materialize(
        partitioned_df.mapInArrow(_contract_partition, "node long, root long")
    )
    min_roots_df = materialize(
        local_roots_df.groupBy("node").agg(F.min("root").alias("root"))
    )
    root_edges_df = split_join(
        local_roots_df.toDF("node", "a"), min_roots_df.toDF("node", "b"), ["node"]
    )
    components_df = connected_components(root_edges_df.select("a", "b"))
    min_ids_df = components_df.groupBy("leader").agg(F.min("node").alias("name"))
    root_mapping_df = split_join(components_df, min_ids_df, ["leader"]).selectExpr(
        "node AS root", "name"
    )
    resolved_df = split_join(min_roots_df, root_mapping_df, ["root"], "left")
    return materialize(
        resolved_df.select("node", coalesce("name", "root").alias("root"))
    )
