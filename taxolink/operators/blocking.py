"""Title similarity searches that score only the pairs sharing a blocking key.

Titles are joined on their blocking keys one tile at a time. Each title carries a sketch of a few
dozen bytes that prunes most pairs. The remaining pairs are scored once, in the same task, so only
the requested pairs are emitted as rows. Hot keys are split across all tiles and never truncated.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct

from taxolink.functions import sketches
from taxolink.functions.blocks import Cells, top_k_per_row
from taxolink.functions.scores import SCORE_SCALE
from taxolink.functions.vectors import Unpack
from taxolink.operators.concepts import SOURCE, TARGET, filter_by_side
from taxolink.operators.matching import (
    ROW_PAIR,
    expand_to_source_rows,
    select_side_columns,
)
from taxolink.operators.similarity import find_similar_pairs, nearest
from taxolink.operators.tfidf import FittedCorpus, unpacked
from taxolink.runtime import store_compactly

# Maximum number of source titles joined per batch within a tile.
SOURCES_PER_PART = 2_000
_ROUNDING = 1e-6


def _with_sketch(rows: DataFrame, sketch: Column, unpack: Unpack) -> DataFrame:
    """Drop rows with an empty vector and add ``sketch`` as a field of the vector struct.

    The ``sketch`` expression can read the unpacked vector from the ``in_full`` column.
    """
    non_empty = rows.withColumn("in_full", unpacked("vector", unpack)).where(
        "size(in_full.grams) > 0"
    )
    return non_empty.withColumn("vector", struct("vector.*", sketch.alias("sketch")))


def find_similar_title_pairs(corpus: FittedCorpus, threshold: float = 0.8) -> DataFrame:
    """Return all distinct source-target title pairs with cosine similarity >= ``threshold``.

    Titles are blocked on their rare n-grams (Bayardo, Ma and Srikant, WWW 2007). The search is
    exact: every n-gram two titles share lies in the prefix ending at their rarest shared n-gram,
    so the product of their prefix norms is an upper bound on their score.
    """
    if threshold <= 0:
        raise ValueError(f"threshold must be positive, got {threshold}")
    min_score = threshold - _ROUNDING
    scaled_threshold = round(threshold * SCORE_SCALE)
    unpack = corpus.unpack

    def search(probes: pa.Array, candidates: pa.Array) -> Iterator[Cells]:
        pair_filter = sketches.make_cosine_bound_filter(min_score)
        for cells in sketches.score_pairs_sharing_key(
            probes, candidates, pair_filter, SOURCES_PER_PART
        ):
            yield cells.take(np.rint(cells.scores * SCORE_SCALE) >= scaled_threshold)

    def unpack_with_sketch(vectors: pa.Array) -> pa.Array:
        return sketches.with_rare_gram_sketch(unpack(vectors), min_score)

    def prepare_titles(side: str) -> DataFrame:
        # Attach titles to vectors up front to avoid shuffling the pairs, which may be far more numerous.
        title_counts = (
            filter_by_side(corpus.rows, side)
            .groupBy("title_id", "title_normalized")
            .count()
        )
        with_vectors = title_counts.join(
            corpus.titles(side).select("title_id", "vector"), "title_id"
        )
        renamed = with_vectors.drop("title_id").toDF(
            f"{side}_title", f"{side}_rows", "vector"
        )
        return store_compactly(renamed, "titles")

    pairs = find_similar_pairs(
        prepare_titles(SOURCE), prepare_titles(TARGET), search, unpack_with_sketch
    )
    return pairs.select(
        "source_title", "target_title", "score", "source_rows", "target_rows"
    )


def approx_match(
    corpus: FittedCorpus,
    bands: int = 20,
    band_width: int = 2,
    min_estimate: float = 0.42,
    seed: int = 42,
) -> DataFrame:
    """Return the approximate top-k targets of each source row, with exact cosine scores.

    Nearly all top-k targets scoring 0.5 or more are found. Two titles form a candidate pair if any
    of ``bands`` bands of ``band_width`` MinHash values matches: more bands increase recall, and
    wider bands compare fewer pairs. Sketches estimate the cosine to within about 0.06. Every pair
    whose estimate reaches ``min_estimate`` is scored exactly, with no limit per source, and ranked
    by its exact score.
    """
    top_k = corpus.settings.top_k
    max_features = corpus.settings.max_features
    max_hamming_distance = int(sketches.SKETCH_BITS * math.acos(min_estimate) / math.pi)
    sketch = sketches.band_sketch("in_full", bands, band_width, max_features, seed)

    def search(
        probes: pa.Array, candidates: pa.Array, k: int, _: np.ndarray
    ) -> Iterator[Cells]:
        pair_filter = sketches.make_hamming_filter(max_hamming_distance)
        for cells in sketches.score_pairs_sharing_key(
            probes, candidates, pair_filter, SOURCES_PER_PART
        ):
            yield top_k_per_row(cells, k)

    sources = _with_sketch(corpus.titles(SOURCE), sketch, corpus.unpack).select(
        "title_id", "vector"
    )
    targets = _with_sketch(
        filter_by_side(corpus.leaders, TARGET), sketch, corpus.unpack
    )
    targets = select_side_columns(targets, TARGET, "vector")
    ranked = nearest(sources, targets, top_k, search=search, unpack=corpus.unpack)
    return expand_to_source_rows(corpus, ranked).select(*ROW_PAIR, "rank", "score")
