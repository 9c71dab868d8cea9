"""Group near-duplicate documents using MinHash LSH, Bayesian pruning and exact verification.

1. Documents with identical shingle sets are linked up front and reduced to one representative.
2. LSH buckets with the same minimum row id (the anchor) are merged into a candidate group. Every
   candidate pair falls within a group, and a document is shuffled once for many of its buckets.
3. Candidate groups are split into tiles of bounded size. Each tile prunes its pairs by signature,
   and only documents in the remaining pairs are joined to their full shingle sets for verification.
   Pairs are never emitted as rows; each tile returns the edges of a spanning forest.
4. In groups with several tiles, only documents that are still disconnected are compared across
   tiles, so a very large cluster of near duplicates is processed in linear time.
5. If many documents remain disconnected (e.g. pages built from one template), the group is first
   split by prefix filtering on its members' rarest shingles, at least one of which any matching
   pair must share (Xiao et al., WWW 2008).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    struct,
    substring,
    when,
    xxhash64,
)

from taxolink.functions.arrow import parse_row_type, to_record_batch
from taxolink.llm import chunks, minhash
from taxolink.llm.corpus import ROW_KEY, Corpus
from taxolink.llm.graph import find_component_roots
from taxolink.llm.minhash import NearDuplicateSettings
from taxolink.llm.waves import dropping_shuffles
from taxolink.operators.skew import broadcast_join_if_small, first_per_key, split_join
from taxolink.runtime import materialize, task_count, materialize_as_parquet

_SKETCH = "row_id long, row_tag long, doc_id long, n_shingles long, digest binary, signature binary"
_SURVIVORS = (
    "tile long, row_id long, row_tag long, root long, seat int, partners binary"
)
_SHINGLES = (
    "row_id long, row_tag long, root long, n_shingles long, shingles array<long>"
)
_LINKS = "a long, b long"

# Minimum shingle count per document when sizing tiles. This also bounds the pairs per tile.
_LEAST_LOAD = 1_000
# With up to this many stray blocks, comparing them to the whole group is cheaper than splitting it.
_FEW_BLOCKS = 2


def _compute_sketches(corpus: Corpus, settings: NearDuplicateSettings) -> DataFrame:
    """Compute each row's shingle count, 128-bit shingle set digest and MinHash signature."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks.iter_row_chunks(batches):
            sets = minhash.shingle_sets(chunk["text"], settings.shingle_words)
            columns = {name: chunk[name] for name in (*ROW_KEY, "doc_id")} | {
                "n_shingles": [len(shingles) for shingles in sets],
                "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
                "signature": [
                    row.tobytes() for row in minhash.compute_signatures(sets, settings)
                ],
            }
            yield pa.record_batch(columns)

    texts = corpus.texts(col("doc_id").cast("long"))
    return materialize_as_parquet(texts.mapInArrow(sketch_batches, _SKETCH), "sketches")


def _load_shingle_sets(
    corpus: Corpus, row_keys: DataFrame, shingle_words: int
) -> DataFrame:
    """Compute the shingle sets of the rows identified by ``row_keys``."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks.iter_row_chunks(batches):
            sets = [
                arr.tobytes()
                for arr in minhash.shingle_sets(chunk["text"], shingle_words)
            ]
            yield chunk.select(ROW_KEY).append_column(
                "shingles", pa.array(sets, pa.binary())
            )

    texts = broadcast_join_if_small(
        corpus.identified_texts(), row_keys, ROW_KEY, row_keys.count(), "left_semi"
    )
    return materialize(
        texts.mapInArrow(shingle_batches, "row_id long, row_tag long, shingles binary")
    )


def _build_candidate_groups(
    sketches: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Return the distinct (anchor, row key) pairs of rows that share an LSH bucket with another."""
    band_bytes = settings.band_hashes * minhash.SIGNATURE_DTYPE.itemsize
    bands = (
        xxhash64(lit(band), substring("signature", band * band_bytes + 1, band_bytes))
        for band in range(settings.bands)
    )
    entries = sketches.select(*ROW_KEY, explode(array(*bands)).alias("bucket"))
    shared_buckets = (
        entries.groupBy("bucket")
        .agg(F.min("row_id").alias("anchor"), count("*").alias("size"))
        .where("size > 1")
    )
    return (
        split_join(entries, shared_buckets, ["bucket"])
        .select("anchor", *ROW_KEY)
        .distinct()
    )


def _verified_links(
    seats: DataFrame, sets: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Prune and verify each tile's candidate pairs, and return edges between their ``root`` ids.

    ``seats`` holds the tile assignments: one row per document and ``tile``, with the row key,
    ``signature``, ``root`` and two flags. Rows flagged ``asks`` (probe side) are compared with
    rows flagged ``answers`` (build side).
    """
    candidate_type = parse_row_type(_SURVIVORS)
    edge_type = parse_row_type(_LINKS)

    def prune_pairs(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by(
            [("answers", "ascending"), *((name, "ascending") for name in ROW_KEY)]
        )
        is_probe, is_build, roots = (
            tile[name].to_numpy() for name in ("asks", "answers", "root")
        )
        pair_mask = np.triu(is_probe[:, None] & is_build & (roots[:, None] != roots))
        signatures = np.frombuffer(
            b"".join(tile["signature"].to_pylist()), minhash.SIGNATURE_DTYPE
        )
        pairs = minhash.filter_candidate_pairs(
            signatures.reshape(len(tile), -1), pair_mask, settings
        )
        members = zip(*(tile[name].to_pylist() for name in ("tile", *ROW_KEY, "root")))
        has_pair = pairs.any(axis=0) | pairs.any(axis=1)
        candidate_rows = [
            (*member, index, np.packbits(pairs[index, has_pair]).tobytes())
            for index, member in enumerate(members)
            if has_pair[index]
        ]
        return pa.table(to_record_batch(candidate_rows, candidate_type))

    def verify_pairs(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("seat").to_pydict()
        shingle_sets = [np.frombuffer(buf, np.uint64) for buf in tile["shingles"]]
        bitmaps = (
            np.unpackbits(np.frombuffer(buf, np.uint8)) for buf in tile["partners"]
        )
        adjacency = [np.flatnonzero(bits) for bits in bitmaps]
        roots = tile["root"]
        edges = minhash.find_spanning_edges(
            shingle_sets, adjacency, np.array(roots), settings.min_percent
        )
        return pa.table(
            to_record_batch([(roots[a], roots[b]) for a, b in edges], edge_type)
        )

    def group_by_tile(df: DataFrame):
        return df.repartition(task_count(df.sparkSession), "tile").groupBy("tile")

    seats = seats.select("tile", *ROW_KEY, "root", "asks", "answers", "signature")
    candidates = group_by_tile(seats).applyInArrow(prune_pairs, _SURVIVORS)
    return group_by_tile(candidates.join(sets.hint("merge"), ROW_KEY)).applyInArrow(
        verify_pairs, _LINKS
    )


def _blocks(tile_shingles: int, condition: Column | bool = True) -> Column:
    """Return an aggregate for the number of blocks needed by the rows matching ``condition``."""
    weight = least(greatest("n_shingles", lit(_LEAST_LOAD)), lit(tile_shingles))
    return ceil(F.sum(when(lit(condition), weight).otherwise(0)) / tile_shingles)


def _assign_intra_block_tiles(members: DataFrame) -> DataFrame:
    """Assign each member to one tile of its group, and replicate the anchor to all of them."""
    hash_block = pmod(xxhash64("anchor", "row_id"), "blocks")
    anchor_blocks = when(
        col("row_id") == col("anchor"), expr("sequence(0L, blocks - 1)")
    )
    return members.withColumn(
        "block", explode(anchor_blocks.otherwise(array(hash_block)))
    ).withColumns(
        {
            "tile": xxhash64("anchor", "block"),
            "root": col("row_id"),
            "asks": lit(True),
            "answers": lit(True),
        }
    )


def _with_block_counts(members: DataFrame, tile_shingles: int) -> DataFrame:
    """Classify members by ``kind`` and add their group's block count for each kind.

    ``core`` rows belong to the component with the most indexed (``sought``) members. Other rows are
    ``stray`` if they are indexed, and ``seeker`` (probe only) if not. Core-core and seeker-seeker
    pairs do not need to be compared.
    """
    sizes = members.groupBy("anchor", "root").agg(count_if("sought").alias("count"))
    cores = sizes.groupBy("anchor").agg(
        F.max(struct("count", "root"))["root"].alias("core")
    )
    kind = expr(
        "CASE WHEN root = core THEN 'core' WHEN sought THEN 'stray' ELSE 'seeker' END"
    )
    members = split_join(members, cores, ["anchor"]).withColumn("kind", kind)
    block_aggs = (
        _blocks(tile_shingles, col("kind") == name).alias(f"{name}_blocks")
        for name in ("core", "stray", "seeker")
    )
    counts = (
        members.groupBy("anchor")
        .agg(*block_aggs)
        .where("stray_blocks + seeker_blocks > 0")
    )
    return materialize(split_join(members, counts, ["anchor"]))


def _regroup_by_rare_shingles(
    members: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Regroup members by prefix filtering, so every cross-component match falls within a group.

    With shingles ordered rarest first, the first one that a matching pair shares lies in the
    probing prefix of the larger set and in the shorter indexing prefix of the smaller set. The
    ``sought`` column marks the indexing prefix.
    """
    unique_members = members.select(
        *ROW_KEY, "root", "n_shingles", "signature"
    ).distinct()

    def unpack_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.frombuffer(
                chunks.concat_text_bytes(batch["shingles"]), np.int64
            )
            shingle_lists = chunks.to_list_array(values, batch["n_shingles"].to_numpy())
            yield batch.drop_columns("shingles").append_column(
                "shingles", shingle_lists
            )

    shingles = (
        materialize(sets.join(unique_members.drop("signature"), ROW_KEY))
        .mapInArrow(unpack_shingles, _SHINGLES)
        .select(*ROW_KEY, "root", "n_shingles", explode("shingles").alias("shingle"))
    )
    # Shingles confined to one component are ordered first, so only the rest need to be ranked.
    spans_components = (F.min("root") < F.max("root")).alias("mixed")
    shared_shingles = (
        shingles.groupBy("shingle")
        .agg(count("*").alias("holders"), spans_components)
        .where("mixed")
    )
    frequency_window = Window.partitionBy(*ROW_KEY).orderBy(desc("holders"), "shingle")
    prefixes = materialize(
        split_join(shingles, shared_shingles, ["shingle"])
        .withColumn("remaining", row_number().over(frequency_window).cast("long"))
        .where(f"100 * remaining >= {percent} * n_shingles")
        .withColumn(
            "sought", expr(f"{100 + percent} * remaining >= {2 * percent} * n_shingles")
        )
    )
    min_indexed_id = F.min(when(col("sought"), col("row_id"))).alias("first")
    buckets = prefixes.groupBy("shingle").agg(min_indexed_id, spans_components)
    return (
        split_join(prefixes, buckets.where("mixed AND first IS NOT NULL"), ["shingle"])
        .groupBy(xxhash64("first").alias("anchor"), *ROW_KEY)
        .agg(bool_or("sought").alias("sought"))
        .transform(split_join, unique_members, ROW_KEY)
    )


def _assign_cross_block_tiles(
    members: DataFrame, sets: DataFrame, percent: int, tile_shingles: int
) -> DataFrame:
    """Assign members to tiles covering every pair that could still connect two components."""
    members = _with_block_counts(members.withColumn("sought", lit(True)), tile_shingles)
    has_few_blocks = col("stray_blocks") <= _FEW_BLOCKS
    if not members.where(~has_few_blocks).isEmpty():
        regrouped = materialize(
            _regroup_by_rare_shingles(members.where(~has_few_blocks), sets, percent)
        )
        members = members.where(has_few_blocks).unionByName(
            _with_block_counts(regrouped, tile_shingles)
        )
    # Blocks are numbered by kind: core first, then stray, then seeker.
    block_sql = """CASE kind WHEN 'core' THEN pmod(xxhash64(row_id), core_blocks)
        WHEN 'stray' THEN core_blocks + pmod(xxhash64(row_id), stray_blocks)
        ELSE core_blocks + stray_blocks + pmod(xxhash64(row_id), seeker_blocks) END"""
    other_blocks_sql = """sequence(IF(kind = 'core', core_blocks, 0),
        core_blocks + stray_blocks + IF(kind = 'seeker', 0, seeker_blocks) - 1)"""
    return members.selectExpr(
        "*", f"{block_sql} AS block", f"explode({other_blocks_sql}) AS other"
    ).withColumns(
        {
            "tile": expr(
                "xxhash64(anchor, least(block, other), greatest(block, other))"
            ),
            "asks": col("block") <= col("other"),
            "answers": col("block") >= col("other"),
        }
    )


def _compute_component_roots(
    corpus: Corpus,
    sketches: DataFrame,
    settings: NearDuplicateSettings,
    tile_shingles: int,
) -> DataFrame:
    """Return the component ``root`` of each linked ``node`` as a materialized DataFrame."""
    valid_sketches = sketches.where("doc_id IS NOT NULL AND n_shingles > 0").drop(
        "doc_id"
    )
    digests = valid_sketches.select("digest", *ROW_KEY)
    digest_groups = digests.groupBy("digest").agg(
        F.min("row_id").alias("a"), count("*").alias("rows")
    )
    duplicates = materialize(
        split_join(digests, digest_groups.where("rows > 1"), ["digest"])
        .where("row_id > a")
        .select("a", *ROW_KEY)
    )
    deduplicated = broadcast_join_if_small(
        valid_sketches, duplicates.drop("a"), ROW_KEY, duplicates.count(), "left_anti"
    )

    candidates = materialize(_build_candidate_groups(deduplicated, settings))
    sets = _load_shingle_sets(
        corpus, candidates.select(*ROW_KEY), settings.shingle_words
    )
    members = broadcast_join_if_small(
        valid_sketches.drop("digest"), candidates, ROW_KEY, candidates.count()
    ).distinct()
    block_counts = members.groupBy("anchor").agg(_blocks(tile_shingles).alias("blocks"))
    members = materialize(split_join(members, block_counts, ["anchor"]))

    edges = _verified_links(_assign_intra_block_tiles(members), sets, settings)
    roots = find_component_roots(edges.union(duplicates.select("a", "row_id")))
    if not (multi_block := members.where("blocks > 1").drop("blocks")).isEmpty():
        labelled = split_join(
            multi_block, roots.toDF("row_id", "root"), ["row_id"], "left"
        )
        labelled = materialize(labelled.withColumn("root", coalesce("root", "row_id")))
        assignments = _assign_cross_block_tiles(
            labelled, sets, settings.min_percent, tile_shingles
        )
        edges = _verified_links(assignments, sets, settings)
        roots = find_component_roots(edges.union(roots.select("root", "node")))
    return roots


def find_near_duplicate_groups(
    docs: DataFrame,
    settings: NearDuplicateSettings = NearDuplicateSettings(),
    tile_shingles: int = 600_000,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    Words are compared after ASCII lowercasing. The smallest id in a connected component is its
    ``component_id`` and is marked as kept. Every match is verified on the full shingle sets. With
    the default bands, LSH misses a pair of similarity 0.8 with probability 3e-6, and more similar
    pairs less often.

    Texts that are null or contain no words have no shingles and never match. Rows that share an id
    are each compared on their own text and belong to the same component. A row with a null id never
    matches, has no component and is kept. Each text is shingled in full by a single worker, which
    needs about ten times the text's size in memory.
    """
    corpus = Corpus(docs)
    sketches = _compute_sketches(corpus, settings)
    with dropping_shuffles(docs.sparkSession):
        roots = _compute_component_roots(corpus, sketches, settings, tile_shingles)

    component_id = coalesce("root", "doc_id")
    return split_join(
        sketches, roots.toDF("doc_id", "root"), ["doc_id"], "left"
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Keep one unmodified row per near-duplicate group, plus all rows with a null id.

    If several rows share the retained id, the one whose text sorts first is kept.
    """
    duplicate_ids = materialize(
        find_near_duplicate_groups(docs, settings)
        .groupBy("doc_id", "kept")
        .count()
        .where("doc_id IS NOT NULL AND (NOT kept OR count > 1)")
    )
    rows = docs.select("doc_id", struct("*").alias("row"))
    id_count = duplicate_ids.count()
    result = broadcast_join_if_small(
        rows, duplicate_ids.select("doc_id"), ["doc_id"], id_count, "left_anti"
    )
    if not (repeated_ids := duplicate_ids.where("kept").select("doc_id")).isEmpty():
        repeated_rows = broadcast_join_if_small(
            rows, repeated_ids, ["doc_id"], id_count, "left_semi"
        )
        result = result.union(first_per_key(repeated_rows, ["doc_id"], ["row.text"]))
    return result.select("row.*")
