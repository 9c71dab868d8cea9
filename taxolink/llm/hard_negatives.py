"""Mine hard negatives for contrastive training, scored with the Method of Four Russians.

Candidates are quantized to integers and stored as bit planes, one byte per eight dimensions. For
each group of eight dimensions, an anchor gets a lookup table with the sums of all 256 subsets of its
components (Arlazarov et al., 1970). A plane's bytes index these tables to give its inner product
with the anchor, and the per-plane results are shifted and added to get the exact score.

Candidates are scanned twice: once to find each anchor's positives, and once to find the negatives
within each positive's score band. Each task emits only the top-k rows for its tile.
"""

import functools
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bool_or,
    col,
    collect_list,
    desc,
    floor,
    lit,
    struct,
    transform,
)

from taxolink.llm.vector_blocks import Blocks, is_finite, to_embedding_matrix
from taxolink.operators.skew import top_per_group

_BIT_PLANES_SCHEMA = "ids binary, labels array<string>, depth int, planes binary"
_POSITIVES_SCHEMA = "anchor_id long, positive_id long, positive_score long"
_NEGATIVES_SCHEMA = f"{_POSITIVES_SCHEMA}, negative_id long, negative_score long"
_ANCHOR_BATCH_SIZE = 32
# Scores stay below this limit as long as every vector's squared norm does.
_SCORE_LIMIT = 1 << 62


@dataclass(frozen=True)
class MiningSettings:
    """Settings for the number of positives and negatives to mine and the negative score band.

    A negative must score between ``min_percent`` and ``max_percent`` of its positive's score: lower
    scores give no training signal, and higher ones are likely to be mislabelled. Components are
    multiplied by ``scale`` and rounded down. A block holds about ``block_values`` components.
    """

    positives: int = 5
    negatives: int = 10
    min_percent: int = 30
    max_percent: int = 90
    scale: float = 256.0
    block_values: int = 1 << 19

    def __post_init__(self):
        if (
            min(self.positives, self.negatives, self.block_values) < 1
            or not self.scale > 0
        ):
            raise ValueError("counts, the block size and the scale must be positive")
        if not 0 <= self.min_percent <= self.max_percent <= 100:
            raise ValueError("the band must run upwards within 0 to 100 percent")


def to_bit_planes(vectors: np.ndarray) -> np.ndarray:
    """Pack two's complement bits into a (plane, 8-dimension group, vector) array, sign plane last."""
    bit_depth = (
        int(max(vectors.max(initial=0), ~vectors.min(initial=0))).bit_length() + 1
    )
    planes = (
        np.packbits(vectors >> bit & 1, axis=1, bitorder="little")
        for bit in range(bit_depth)
    )
    return np.stack([plane.T for plane in planes])


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """Build subset-sum lookup tables indexed by (8-dimension group, bitmask, anchor)."""
    num_groups = -(-anchors.shape[1] // 8)
    padded = np.pad(anchors, [(0, 0), (0, 8 * num_groups - anchors.shape[1])])
    components = padded.T.reshape(num_groups, 8, 1, len(anchors))
    tables = np.zeros((num_groups, 256, len(anchors)), anchors.dtype)
    for bit in range(8):
        tables[:, 1 << bit : 2 << bit] = tables[:, : 1 << bit] + components[:, bit]
    return tables


def inner_products(anchors: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Compute the exact inner product of each anchor (rows) with each packed candidate (columns)."""
    score_bound = int(np.abs(anchors).sum(axis=1).max()) << len(planes)
    tables = subset_sums(
        anchors.astype(np.int32 if score_bound < 1 << 31 else np.int64)
    )
    scores = np.zeros((planes.shape[2], len(anchors)), tables.dtype)
    for bit in reversed(range(len(planes))):
        scores <<= 1
        for table, bitmasks in zip(tables, planes[bit]):
            scores += table.take(bitmasks, axis=0)
        if bit == len(planes) - 1:
            scores = -scores
    return scores.T.astype(np.int64, order="C")


class _ScoreBands(NamedTuple):
    """Inclusive score ranges to search, each for one anchor in a tile; ``anchors`` is sorted."""

    anchors: np.ndarray
    lows: np.ndarray
    highs: np.ndarray


def _contenders(
    scores: np.ndarray, eligible: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select fewer than ``2 * k`` eligible cells per row, including its top ``k`` (leftmost on ties)."""
    if scores.shape[1] > k:
        kth_score = np.partition(np.where(eligible, scores, -_SCORE_LIMIT), -k, axis=1)[
            :, -k, None
        ]
        tied = eligible & (scores == kth_score)
        eligible = eligible & (scores > kth_score) | tied & (
            tied.cumsum(axis=1, dtype=np.int32) <= k
        )
    return np.nonzero(eligible)


def _top_k_in_bands(
    asked: pa.Table,
    blocks: Iterator[dict],
    bands: _ScoreBands,
    same_label: bool,
    k: int,
) -> np.ndarray:
    """Return the band index, id and score of each band's top ``k`` candidates across all blocks.

    ``asked`` holds the anchor rows. An anchor is never matched with itself.
    """
    anchor_vectors = to_embedding_matrix(asked)
    anchor_ids = asked["vec_id"].to_numpy()
    partial_matches = []
    anchor_labels = asked["label"].combine_chunks().dictionary_encode()
    for block in blocks:
        candidate_ids = np.frombuffer(block["ids"], np.int64)
        shape = block["depth"], -(-block["size"] // 8), len(candidate_ids)
        planes = np.frombuffer(block["planes"], np.uint8).reshape(shape)
        candidate_labels = (
            pc.index_in(block["labels"], anchor_labels.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        for start in range(0, len(asked), _ANCHOR_BATCH_SIZE):
            stop = start + _ANCHOR_BATCH_SIZE
            band_indexes = np.arange(*np.searchsorted(bands.anchors, [start, stop]))
            anchor_indexes, lows, highs = (
                column[band_indexes, None] for column in bands
            )
            scores = inner_products(anchor_vectors[start:stop], planes)[
                anchor_indexes[:, 0] - start
            ]
            labels_match = (
                anchor_labels.indices.to_numpy()[anchor_indexes] == candidate_labels
            )
            in_band = (scores >= lows) & (scores <= highs)
            eligible = (
                in_band
                & (labels_match == same_label)
                & (anchor_ids[anchor_indexes] != candidate_ids)
            )
            rows, columns = _contenders(scores, eligible, k)
            partial_matches.append(
                np.stack(
                    [band_indexes[rows], candidate_ids[columns], scores[rows, columns]]
                )
            )
    matches = np.hstack(partial_matches)
    matches = matches[:, np.lexsort((matches[1], -matches[2], matches[0]))]
    return matches[
        :, np.arange(matches.shape[1]) - np.searchsorted(matches[0], matches[0]) < k
    ]


def _mine_tile_positives(
    settings: MiningSettings, asked: pa.Table, blocks: Iterator[dict]
) -> pa.Table:
    limits = np.full(len(asked), _SCORE_LIMIT)
    bands = _ScoreBands(np.arange(len(asked)), -limits, limits)
    anchor_indexes, ids, scores = _top_k_in_bands(
        asked, blocks, bands, True, settings.positives
    )
    return pa.table(
        {
            "anchor_id": asked["vec_id"].take(anchor_indexes),
            "positive_id": ids,
            "positive_score": scores,
        }
    )


def _mine_tile_negatives(
    settings: MiningSettings, asked: pa.Table, blocks: Iterator[dict]
) -> pa.Table:
    positive_lists = asked["positives"].combine_chunks()
    positives = pa.Table.from_struct_array(positive_lists.flatten())
    positive_scores = positives["positive_score"].to_numpy().astype(object)
    bands = _ScoreBands(
        positive_lists.value_parent_indices().to_numpy(),
        (-(-settings.min_percent * positive_scores // 100)).astype(np.int64),
        (settings.max_percent * positive_scores // 100).astype(np.int64),
    )
    positive_indexes, ids, scores = _top_k_in_bands(
        asked, blocks, bands, False, settings.negatives
    )
    pairs = positives.take(positive_indexes)
    return pairs.append_column("negative_id", [ids]).append_column(
        "negative_score", [scores]
    )


def _pack_block(rows: pa.Table) -> tuple:
    planes = to_bit_planes(to_embedding_matrix(rows))
    ids = rows["vec_id"].to_numpy()
    return ids.tobytes(), rows["label"].to_pylist(), len(planes), planes.tobytes()


def _quantize_vectors(
    vectors_df: DataFrame, is_anchor: Column, scale: float
) -> DataFrame:
    """Return one row per valid ``vec_id`` with ``label``, integer ``embedding`` and ``is_anchor``."""
    scaled = transform("embedding", lambda value: value.cast("double") * scale)
    squared_norm_bound = aggregate(
        scaled, lit(0.0), lambda acc, value: acc + (F.abs(value) + 1) ** 2
    )
    is_valid = (
        col("label").isNotNull()
        & is_finite("embedding")
        & (squared_norm_bound < _SCORE_LIMIT)
    )
    row = struct(
        col("label").cast("string").alias("label"),
        transform(scaled, lambda value: floor(value)).alias("embedding"),
    )
    return (
        vectors_df.where(col("vec_id").isNotNull() & is_valid)
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(row).alias("row"), bool_or(is_anchor).alias("is_anchor"))
        .select("vec_id", "row.*", "is_anchor")
    )


def mine_hard_negatives(
    vectors_df: DataFrame,
    is_anchor: Column,
    settings: MiningSettings = MiningSettings(),
) -> DataFrame:
    """Mine training triplets for the anchors among rows of ``vec_id``, ``label`` and ``embedding``.

    An anchor's positives are the top-scoring other rows with the same label. For each positive, the
    top-scoring rows with a different label within its score band are returned as ``anchor_id``,
    ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``. Ties go to
    the smaller id, fewer rows are returned if there are too few candidates, and a positive that
    scores below zero has an empty band.

    Rows are dropped if they have no id, label or vector, a null or non-finite component, or a
    scaled norm of 2^31 or more, where scores could overflow 64 bits. Only vectors of the same
    dimension are compared. Rows with the same id are deduplicated to the smallest (label, vector)
    pair. Other columns are ignored, and empty input yields no rows.
    """
    vector_blocks = Blocks.deal(
        _quantize_vectors(vectors_df, is_anchor, settings.scale), settings.block_values
    )
    candidate_blocks = vector_blocks.encoded(_pack_block, _BIT_PLANES_SCHEMA)
    anchor_blocks = Blocks.deal(
        vector_blocks.rows.where("is_anchor"), settings.block_values
    )

    matches_df = candidate_blocks.scan(
        anchor_blocks,
        functools.partial(_mine_tile_positives, settings),
        _POSITIVES_SCHEMA,
    )
    order_by = [desc("positive_score"), "positive_id"]
    positives_df = (
        top_per_group(matches_df, ["anchor_id"], order_by, settings.positives)
        .groupBy(col("anchor_id").alias("vec_id"))
        .agg(collect_list(struct(*matches_df.columns)).alias("positives"))
    )

    anchor_blocks = anchor_blocks._replace(
        rows=anchor_blocks.rows.join(positives_df, "vec_id")
    )
    matches_df = candidate_blocks.scan(
        anchor_blocks,
        functools.partial(_mine_tile_negatives, settings),
        _NEGATIVES_SCHEMA,
    )
    order_by = [desc("negative_score"), "negative_id"]
    return top_per_group(
        matches_df, ["anchor_id", "positive_id"], order_by, settings.negatives
    ).select(
        "anchor_id",
        "positive_id",
        "rank",
        "negative_id",
        "positive_score",
        "negative_score",
    )
