"""Approximate nearest-neighbour search over embeddings using an inverted file (IVF) index.

Targets are clustered around centroids, and each source is compared only with the targets in its
nearest clusters (Jégou, Douze and Schmid, PAMI 2011). Like the vectors, the centroids are
stored in a DataFrame and searched in tiles, so there is no limit on their number.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    expr,
    min_by,
    pmod,
    size,
    struct,
    xxhash64,
)

from taxolink.functions.blocks import Cells, to_dense_block, dense_top_cells
from taxolink.functions.vectors import l2_normalize
from taxolink.operators.concepts import SOURCE, TARGET
from taxolink.operators.embeddings import side_vectors
from taxolink.operators.similarity import block_entries, nearest
from taxolink.operators.skew import split_join
from taxolink.runtime import run_concurrently, materialize
from taxolink.schemas import CODE_PAIR
from taxolink.settings import DEFAULT_SETTINGS

_BASE_CLUSTERS = 16
# Each source probes enough extra clusters to cover this many targets per requested result.
_TARGETS_PER_RESULT = 6
# Centroids are summed as fixed-point integers so the result is independent of summation order.
_FIXED_POINT = 2**20
# Large clusters are split into parts small enough that at least this many fit in a block.
_PARTS_PER_BLOCK = 16


def _assign_clusters(vectors: DataFrame, centroids: DataFrame, count: int) -> DataFrame:
    """Add each vector's ``count`` nearest ``clusters`` to its struct and checkpoint the result."""
    key_col = vectors.columns[0]
    clusters = collect_list(col("cluster").cast("int")).alias("clusters")
    assignments = nearest(vectors, centroids, count).groupBy(key_col).agg(clusters)
    vector = struct("vector.weights", "clusters").alias("vector")
    return materialize(vectors.join(assignments, key_col).select(key_col, vector))


def _rows_by_cluster(vectors: pa.Array) -> dict[int, np.ndarray]:
    """Map each cluster ID to the indices of the rows assigned to it, in ascending order."""
    cluster_lists = pc.struct_field(vectors, "clusters")
    clusters = pc.list_flatten(cluster_lists).to_numpy()
    rows = pc.list_parent_indices(cluster_lists).to_numpy()
    order = clusters.astype(np.min_scalar_type(clusters.max())).argsort(kind="stable")
    group_starts = np.flatnonzero(np.diff(clusters[order], prepend=-1))
    return dict(
        zip(
            clusters[order[group_starts]].tolist(),
            np.split(rows[order], group_starts[1:]),
        )
    )


def _search_clusters(
    probes: pa.Array, candidates: pa.Array, k: int, floors: np.ndarray
) -> Iterator[Cells]:
    """Score each cluster in a block against the probes assigned to it."""
    left = to_dense_block(probes)
    right = to_dense_block(candidates)
    probes_by_cluster = _rows_by_cluster(probes)
    for cluster, columns in _rows_by_cluster(candidates).items():
        if (rows := probes_by_cluster.get(cluster)) is not None:
            for cells in dense_top_cells(left[rows], right[columns], k, floors[rows]):
                yield Cells(rows[cells.rows], columns[cells.columns], cells.scores)


def _with_partition_key(targets: DataFrame) -> DataFrame:
    """Add the partition key ``lot``, keeping a cluster, or each part of a large one, in one block."""
    entries_per_part = block_entries(targets.sparkSession) / _PARTS_PER_BLOCK
    members = targets.selectExpr("*", "vector.clusters[0] AS cluster")
    n_parts = ceil(F.sum(size("vector.weights")) / entries_per_part).alias("parts")
    with_part_counts = split_join(
        members, members.groupBy("cluster").agg(n_parts), ["cluster"]
    )
    partition_key = xxhash64("cluster", pmod(xxhash64("target_code"), "parts"))
    return with_part_counts.select(*targets.columns, partition_key.alias("lot"))


def _fit_centres(
    targets: DataFrame, n_clusters: int, dimensions: int, refinements: int
) -> DataFrame:
    """Fit spherical k-means, initialized with one target from each of ``n_clusters`` hash buckets."""
    code_hash = xxhash64("target_code")
    centroids = targets.groupBy(pmod(code_hash, n_clusters).alias("cluster")).agg(
        min_by("vector", struct(code_hash, "target_code")).alias("vector")
    )
    axis_sums = (
        f"sum(bigint(vector.weights[{axis}] * {_FIXED_POINT}))"
        for axis in range(dimensions)
    )
    # Add half a fixed-point unit so that opposite vectors cannot sum to the zero vector.
    vector_sum = array(*(expr(f"{axis_sum} + 0.5D") for axis_sum in axis_sums)).alias(
        "total"
    )
    for _ in range(refinements):
        members = _assign_clusters(targets, materialize(centroids), 1)
        cluster_sums = members.groupBy(expr("vector.clusters[0] AS cluster")).agg(
            vector_sum
        )
        unit_vector = struct(l2_normalize(col("total")).alias("weights"))
        centroids = cluster_sums.select("cluster", unit_vector.alias("vector"))
    return materialize(centroids)


def approx_embedding_match(
    vectors: DataFrame,
    top_k: int = DEFAULT_SETTINGS.top_k,
    cluster_size: int = 2_048,
    breadth: float = 2.0,
    refinements: int = 1,
) -> DataFrame:
    """Return the approximate nearest target codes of each source code, with exact cosine scores.

    The index has 16 clusters plus one for every ``cluster_size`` targets. Each source probes about
    ``breadth * sqrt(n_clusters)`` clusters, so the fraction of targets scanned shrinks as the
    target set grows. Increase ``breadth`` or ``refinements`` (k-means iterations) to improve recall.
    """
    sources = side_vectors(vectors, SOURCE)
    targets = side_vectors(vectors, TARGET)
    n_targets, dimensions = targets.selectExpr(
        "count(*)", "max(size(vector.weights))"
    ).first()
    n_clusters = _BASE_CLUSTERS + n_targets // cluster_size
    extra_clusters = _TARGETS_PER_RESULT * top_k * n_clusters / max(n_targets, 1)
    n_probe = min(
        math.ceil(breadth * math.sqrt(n_clusters) + extra_clusters), n_clusters
    )

    centroids = _fit_centres(targets, n_clusters, dimensions or 1, refinements)
    probes, candidates = run_concurrently(
        vectors.sparkSession,
        lambda: _assign_clusters(sources, centroids, n_probe),
        lambda: _assign_clusters(targets, centroids, 1),
    )
    ranked = nearest(
        probes, _with_partition_key(candidates), top_k, search=_search_clusters
    )
    return ranked.select(*CODE_PAIR, "rank", "score")
