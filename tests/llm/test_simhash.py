"""Tests that SimHash groups match an all-pairs comparison regardless of pivot table partitioning."""

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from taxolink.llm.plans import simhash_duplicates
from taxolink.llm.simhash import (
    SimHashSettings,
    build_pivot_tables,
    find_simhash_groups,
    filter_candidate_pairs,
)
from tests.llm.corpora import (
    ascii_lower,
    edited,
    make_df,
    make_edge_case_rows,
    generate_text,
    words,
)
from tests.support import sort_rows, read_stored_rows, collect_tuples


def fingerprint(text):
    tokens = words(ascii_lower(text))
    shingles = [
        " ".join(tokens[start : start + 4])
        for start in range(max(len(tokens) - 3, bool(tokens)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def groups(rows):
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    roots = {doc_id: doc_id for doc_id, _ in fingerprints}
    for (a, hash_a), (b, hash_b) in itertools.combinations(fingerprints, 2):
        if (
            None not in (a, b)
            and (hash_a ^ hash_b).bit_count() <= 4
            and roots[a] != roots[b]
        ):
            merged_roots = roots[a], roots[b]
            roots = {
                key: min(merged_roots) if root in merged_roots else root
                for key, root in roots.items()
            }
    return sort_rows(
        (i, f"{doc_hash:016x}", roots[i], roots[i] == i) for i, doc_hash in fingerprints
    )


@pytest.mark.parametrize("table_rows", [2_048, 40])
def test_groups_match_brute_force(spark, table_rows):
    rng = random.Random(5)
    page, rows = generate_text(rng, 400), make_edge_case_rows()
    rows += [(1_000 + n, edited(rng, page, rng.randrange(12))) for n in range(250)]
    for n in range(60):
        page = edited(rng, page, 1)
        rows.append((5_000 - n, page))
    actual = collect_tuples(
        find_simhash_groups(
            make_df(spark, rows), SimHashSettings(table_rows=table_rows)
        )
    )
    assert actual == groups(rows)
    assert 100 < Counter(row[2] for row in actual).most_common(1)[0][1] < 310


def test_simhash_duplicates_query_matches_brute_force(spark, data_root):
    data_dir = data_root / "sf0.01"
    rows = [
        (row["doc_id"], row["text"]) for row in read_stored_rows(data_dir, "documents")
    ]
    assert collect_tuples(simhash_duplicates(spark, str(data_dir))) == groups(rows)


def test_empty_input_returns_no_groups(spark):
    assert find_simhash_groups(make_df(spark, [])).collect() == []


def make_fingerprint_cluster(count, centre, flips):
    """Generate distinct fingerprints at a Hamming distance of about ``flips`` from ``centre``."""
    flip_mask = np.random.default_rng(centre).random((count, 64)) < flips / 64
    return np.unique(np.packbits(flip_mask).view(np.uint64) ^ np.uint64(centre))


def find_close_pairs(fingerprints):
    is_close = np.triu(np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 4, 1)
    return set(zip(*(indices.tolist() for indices in np.nonzero(is_close))))


def test_pivots_prune_most_distant_pairs_and_keep_all_close_pairs():
    pivots = SimHashSettings().references(32, 0)[:, None]
    sparse = make_fingerprint_cluster(1_000, 1, flips=32)
    dense = make_fingerprint_cluster(300, 2, flips=3)
    assert filter_candidate_pairs(np.bitwise_count(pivots ^ sparse), 4).shape[1] < 10
    candidates = filter_candidate_pairs(np.bitwise_count(pivots ^ dense), 4)
    assert set() < find_close_pairs(dense) <= set(zip(*candidates.tolist()))


def test_dense_cluster_is_split_into_bounded_tables_without_losing_close_pairs(spark):
    fingerprints = np.concatenate(
        [
            make_fingerprint_cluster(4_000, 1, flips=32),
            make_fingerprint_cluster(2_000, 2, flips=5),
        ]
    )
    rows = list(enumerate(fingerprints.view(np.int64).tolist()))
    fingerprints_df = spark.createDataFrame(rows, "node long, fingerprint long")
    assignments = collect_tuples(
        build_pivot_tables(fingerprints_df, SimHashSettings(table_rows=400)),
        "node",
        "cell",
    )
    assert max(Counter(cell for _, cell in assignments).values()) <= 400
    assert len(assignments) < 15 * len(fingerprints)
    cells_by_node = defaultdict(set)
    for node, cell in assignments:
        cells_by_node[node].add(cell)
    assert all(
        cells_by_node[a] & cells_by_node[b] for a, b in find_close_pairs(fingerprints)
    )


def test_rejects_tables_too_small_to_split():
    with pytest.raises(ValueError, match="divided"):
        SimHashSettings(max_distance=12)
