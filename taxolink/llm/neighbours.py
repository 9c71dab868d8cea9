"""Approximate nearest neighbour search with one-bit codes (RaBitQ: Gao and Long, SIGMOD 2024).

Each vector's residual from its block centroid is randomly rotated and quantized to sign bits.
Together with two scalars, these bits give an unbiased estimate of the distance to any query and an
error bound. Queries scan the blocks in a single pass. Each query tracks a search radius, the
distance to its current k-th nearest neighbour, and exact distances are computed only for vectors
whose lower bound is within that radius.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists

from taxolink.llm.vector_blocks import Blocks, is_finite, to_embedding_matrix
from taxolink.operators.skew import top_per_group

_INDEX_SCHEMA = "centre binary, codes binary, scalars binary, ids binary, full binary, full_type string"
_PAIRS_SCHEMA = "query_id long, vec_id long, score double"
_QUERY_BATCH_SIZE = 64
_PAIR_BATCH_SIZE = 512
# Bounds are computed in float32 and widened by this relative tolerance to cover rounding error.
_ROUNDING_TOLERANCE = 1e-5


@dataclass(frozen=True)
class OneBitCodec:
    """Quantizer that encodes vectors as the sign bits of a random rotation.

    Codes have ``bits`` bits, or one per dimension if that is larger. ``confidence`` is the width of
    the error bound in standard errors. Increasing either improves recall.
    """

    bits: int = 256
    confidence: float = 1.9
    seed: int = 0
    _rotations: dict = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def rotation(self, dim: int) -> np.ndarray:
        """Return a matrix with orthonormal rows that maps ``dim``-sized vectors to code space."""
        if dim not in self._rotations:
            gaussian = np.random.default_rng(self.seed).normal(
                size=(max(self.bits, dim, 2), dim)
            )
            q, r = np.linalg.qr(gaussian)
            self._rotations[dim] = (q * np.sign(np.diag(r))).T
        return self._rotations[dim]

    def encode(self, residuals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return packed sign bits, and each residual's norm and cosine similarity to its code."""
        rotated = residuals @ self.rotation(residuals.shape[1])
        norms = np.linalg.norm(residuals, axis=1)
        projections = np.abs(rotated).sum(axis=1) / np.sqrt(rotated.shape[1])
        cosines = np.divide(
            projections, norms, out=np.ones_like(norms), where=norms > 0
        )
        return np.packbits(rotated > 0, axis=1), np.stack(
            [norms, np.minimum(cosines, 1)]
        )

    def lower_bounds(
        self, codes: np.ndarray, scalars: np.ndarray, residuals: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, float]:
        """Return factor matrices for the query residuals and for the codes, and a scale factor.

        Their product is a lower bound on each squared distance. The inverse rotation is applied to
        the codes once, which is cheaper than multiplying every query by the full-width codes.
        """
        rotation = np.float32(self.rotation(residuals.shape[1]))
        bits, cosines = rotation.shape[1], scalars[1]
        scale = max(scalars[0].max(), np.abs(residuals).max()) or 1.0
        norms = scalars[0] / scale
        query_norms = np.linalg.norm(residuals / scale, axis=1)
        unrotated = rotation @ np.float32(np.unpackbits(codes, axis=1, count=bits)).T
        estimates = (2 * unrotated - rotation.sum(axis=1)[:, None]) * (
            norms / cosines / np.sqrt(bits)
        )
        errors = norms * self.confidence * np.sqrt((cosines**-2 - 1) / (bits - 1))

        def squared_norm_terms(values: np.ndarray) -> list[np.ndarray]:
            return [(1 - _ROUNDING_TOLERANCE) * values**2 - 1e-30, np.ones_like(values)]

        left = np.column_stack(
            [residuals / scale, query_norms, *squared_norm_terms(query_norms)]
        )
        right = np.vstack(
            [-2 * estimates, -2 * errors, *reversed(squared_norm_terms(norms))]
        )
        return np.float32(left), np.float32(right), scale**2


class _TopKNeighbours:
    """Running top-``k`` nearest neighbours for a batch of queries."""

    def __init__(self, queries: pa.Table, k: int):
        self.ids = queries["vec_id"].to_numpy()
        self.vectors = to_embedding_matrix(queries).astype(float)
        self.k = k
        self.found = np.zeros(0, int), np.zeros(0, np.int64), np.zeros(0)
        self.radii = np.full(len(queries), np.inf)

    def measure(
        self, flat_indices: np.ndarray, ids: np.ndarray, embeddings: np.ndarray
    ) -> None:
        """Update the top k with exact distances for the given query-by-block matrix entries."""
        pairs = np.stack(np.divmod(flat_indices, len(ids)))
        pairs = pairs[:, self.ids[pairs[0]] != ids[pairs[1]]]
        distances = [np.zeros(0)]
        for start in range(0, pairs.shape[1], _PAIR_BATCH_SIZE):
            query_idx, vector_idx = pairs[:, start : start + _PAIR_BATCH_SIZE]
            diffs = embeddings.take(vector_idx, axis=0).astype(float, copy=False)
            diffs -= self.vectors.take(query_idx, axis=0)
            distances.append(np.sqrt(np.einsum("ij,ij->i", diffs, diffs)))
        candidates = pairs[0], ids[pairs[1]], np.concatenate(distances)
        in_radius = candidates[2] <= self.radii[candidates[0]]
        query_idx, vec_ids, scores = (
            np.append(old, new[in_radius]) for old, new in zip(self.found, candidates)
        )
        order = np.lexsort((vec_ids, scores, query_idx))
        ranks = np.arange(len(order)) - np.searchsorted(
            query_idx[order], query_idx[order]
        )
        top_k = order[ranks < self.k]
        kth = order[ranks == self.k - 1]
        self.found = query_idx[top_k], vec_ids[top_k], scores[top_k]
        self.radii[query_idx[kth]] = scores[kth]

    def visit(
        self, bounds: np.ndarray, scale: float, ids: np.ndarray, embeddings: np.ndarray
    ) -> None:
        """Compute exact distances for a block's vectors whose lower bound is within the radius.

        If any query has no radius yet, seed the radii from the most promising vectors first.
        """
        if np.isinf(self.radii).any() and (width := len(ids) // (4 * self.k)):
            argmins = (
                bounds[:, : 4 * self.k * width]
                .reshape(len(bounds), -1, width)
                .argmin(axis=2)
            )
            starts = (
                np.arange(len(bounds))[:, None] * len(ids)
                + np.arange(4 * self.k) * width
            )
            self.measure(seed_indices := (starts + argmins).ravel(), ids, embeddings)
            bounds.flat[seed_indices] = np.nan
        thresholds = np.float32(
            np.minimum(self.radii**2 / scale, np.finfo(np.float32).max)
        )
        self.measure(np.flatnonzero(bounds <= thresholds[:, None]), ids, embeddings)


def search_tile(
    codec: OneBitCodec, k: int, queries: pa.Table, blocks: Iterator[dict]
) -> pa.Table:
    """Return each query's approximate ``k`` nearest neighbours within the given encoded blocks."""
    starts = range(0, len(queries), _QUERY_BATCH_SIZE)
    vectors = to_embedding_matrix(queries)
    searches = [
        _TopKNeighbours(queries.slice(start, _QUERY_BATCH_SIZE), k) for start in starts
    ]
    for block in blocks:
        ids = np.frombuffer(block["ids"], np.int64)
        scalars = np.frombuffer(block["scalars"])
        codes = np.frombuffer(block["codes"], np.uint8).reshape(len(ids), -1)
        embeddings = np.frombuffer(block["full"], block["full_type"]).reshape(
            len(ids), -1
        )
        residuals = vectors - np.frombuffer(block["centre"])
        left, right, scale = codec.lower_bounds(
            codes, scalars.reshape(2, -1), residuals
        )
        for start, search in zip(starts, searches):
            search.visit(
                left[start : start + _QUERY_BATCH_SIZE] @ right, scale, ids, embeddings
            )
    columns = zip(
        *((search.ids[search.found[0]], *search.found[1:]) for search in searches)
    )
    return pa.table(
        [np.concatenate(parts) for parts in columns], ["query_id", "vec_id", "score"]
    )


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` for the valid rows, deduplicated by id.

    A row is invalid if its id is null, or if its vector is null, all zeros, or contains a null or
    non-finite value. If several rows share an id, the one whose vector sorts first is kept.
    """
    non_zero = exists("embedding", lambda value: value != 0)
    return (
        vectors.where(col("vec_id").isNotNull() & is_finite("embedding") & non_zero)
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min("embedding").alias("embedding"))
    )


@dataclass(frozen=True)
class OneBitIndex:
    """Vector index with one row per block, holding its codes, scalars, ids and original vectors."""

    blocks: Blocks
    codec: OneBitCodec

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        codec: OneBitCodec = OneBitCodec(),
        block_values: int = 1 << 19,
    ) -> "OneBitIndex":
        """Index all valid vectors. Blocks are assigned by id, so identical vectors avoid skew."""

        def encode_block(rows: pa.Table) -> tuple:
            embeddings = to_embedding_matrix(rows)
            centroid = embeddings.mean(axis=0, dtype=float)
            parts = (
                centroid,
                *codec.encode(embeddings - centroid),
                rows["vec_id"].to_numpy(),
                embeddings,
            )
            return *(part.tobytes() for part in parts), embeddings.dtype.name

        vector_blocks = Blocks.deal(filter_valid_vectors(vectors), block_values)
        return cls(vector_blocks.encoded(encode_block, _INDEX_SCHEMA), codec)

    def search(
        self, queries: DataFrame, k: int = 10, block_values: int = 1 << 20
    ) -> DataFrame:
        """Find the approximate ``k`` nearest neighbours of each valid query.

        Returns ``query_id``, ``rank``, ``vec_id`` and ``score``. The score is the Euclidean
        distance in double precision, with ties broken by the smaller id. A query never matches its
        own id or a vector of a different dimension. If there are fewer than ``k`` candidates, all
        of them are returned.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        codec = self.codec
        query_blocks = Blocks.deal(filter_valid_vectors(queries), block_values)
        pairs = self.blocks.scan(
            query_blocks, lambda *tile: search_tile(codec, k, *tile), _PAIRS_SCHEMA
        )
        ranked = top_per_group(pairs, ["query_id"], ["score", "vec_id"], k)
        return ranked.select("query_id", "rank", "vec_id", "score")
