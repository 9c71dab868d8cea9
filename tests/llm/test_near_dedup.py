"""Tests that near-duplicate groups match a brute-force all-pairs comparison."""

import itertools
import random
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from taxolink.llm import minhash, near_dedup
from taxolink.llm.graph import find_component_roots
from taxolink.llm.minhash import NearDuplicateSettings
from taxolink.llm.near_dedup import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.corpora import (
    ascii_lower,
    edited,
    make_df,
    make_edge_case_rows,
    generate_text,
    words,
)
from tests.support import sort_rows, collect_tuples


def shingles(text):
    tokens = words(ascii_lower(text))
    return {
        tuple(tokens[start : start + 5])
        for start in range(max(len(tokens) - 4, 1))
        if tokens
    }


def get_component_min_ids(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


def brute_force_duplicate_groups(rows, min_percent):
    shingle_sets = [(doc_id, shingles(text)) for doc_id, text in rows]
    valid_sets = [
        (doc_id, shingle_set)
        for doc_id, shingle_set in shingle_sets
        if doc_id is not None and shingle_set
    ]
    edges = [
        (a, b)
        for (a, set_a), (b, set_b) in itertools.combinations(valid_sets, 2)
        if (100 + min_percent) * len(set_a & set_b)
        >= min_percent * (len(set_a) + len(set_b))
    ]
    min_ids = get_component_min_ids([doc_id for doc_id, _ in rows], edges)
    return sort_rows(
        (i, len(shingle_set), min_ids[i], min_ids[i] == i)
        for i, shingle_set in shingle_sets
    )


def test_edge_case_rows_match_brute_force(spark):
    rows = make_edge_case_rows()
    assert collect_tuples(
        find_near_duplicate_groups(make_df(spark, rows))
    ) == brute_force_duplicate_groups(rows, 80)


def test_resolves_large_loosely_connected_group_across_tiles(spark):
    rng = random.Random(2)
    texts = [" ".join(f"w{n}" for n in range(150))]
    while len(texts) < 400:
        texts.append(
            edited(rng, rng.choice(texts[:40]), rng.choice([0, 1, 1, 2, 3, 4]))
        )
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    settings = NearDuplicateSettings(min_percent=85)
    expected = brute_force_duplicate_groups(rows, 85)
    assert 20 < sum(is_kept for *_, is_kept in expected) < 200
    assert (
        collect_tuples(
            find_near_duplicate_groups(make_df(spark, rows), settings, 50_000)
        )
        == expected
    )


def make_templated_pages(count, unique_word_count_fn):
    """Build pages sharing a 100-word template; 25 unique words each gives a Jaccard similarity of 0.66."""
    template = [f"t{n}" for n in range(100)]
    fillers = (
        [f"p{page}-{n}" for n in range(unique_word_count_fn(page))]
        for page in range(count)
    )
    return [(page, " ".join(template + filler)) for page, filler in enumerate(fillers)]


def test_prunes_cross_tile_comparisons_of_templated_pages(spark):
    docs = make_df(spark, make_templated_pages(1_500, lambda page: 25))
    with mock.patch.object(
        near_dedup, "_verified_links", wraps=near_dedup._verified_links
    ) as verify_spy:
        assert (
            find_near_duplicate_groups(docs, tile_shingles=20_000).where("kept").count()
            == 1_500
        )
    within_tile_count, cross_tile_count = (
        call.args[0].count() for call in verify_spy.call_args_list
    )
    assert cross_tile_count < within_tile_count


def test_finds_all_near_duplicates_among_templated_pages(spark):
    rng = random.Random(6)
    rows = make_templated_pages(
        400, lambda page: 2 if page == 77 else rng.randrange(12, 30)
    )
    rows += [(1_000 + n, edited(rng, text, 1)) for n, text in rng.sample(rows, 60)]
    expected = brute_force_duplicate_groups(rows, 80)
    assert 100 < sum(is_kept for *_, is_kept in expected) < 300
    assert (
        collect_tuples(
            find_near_duplicate_groups(make_df(spark, rows), tile_shingles=10_000)
        )
        == expected
    )


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix, n_shingles):
        return " ".join(f"{prefix}{n}" for n in range(n_shingles + 4))

    rows = [
        (1, make_text("a", 100)),
        (2, make_text("a", 85)),
        (3, make_text("b", 100)),
        (4, make_text("b", 84)),
    ]
    groups_df = find_near_duplicate_groups(
        make_df(spark, rows), NearDuplicateSettings(min_percent=85)
    )
    assert collect_tuples(groups_df, "doc_id", "component_id") == [
        (1, 1),
        (2, 1),
        (3, 3),
        (4, 4),
    ]


def test_keeps_one_row_per_group(spark):
    page, other_page = (generate_text(random.Random(seed), 200) for seed in (1, 2))
    near_duplicate = edited(random.Random(3), page, 1)
    rows = [
        (5, page),
        (3, near_duplicate),
        (3, near_duplicate),
        (8, other_page),
        (9, None),
        (10, None),
        (None, page),
    ]
    docs = make_df(spark, rows)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_tuples(deduped_df, "doc_id") == [(None,), (3,), (8,), (9,), (10,)]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_df(spark, [])).collect() == []


@pytest.mark.parametrize(("shared", "survives"), [(80, True), (50, False)])
def test_pruning_keeps_similar_pairs_and_drops_dissimilar_pairs(shared, survives):
    settings, n_pairs = NearDuplicateSettings(), 400
    texts = [
        " ".join(f"{pair}-{n}" for n in range(size + 4))
        for pair in range(n_pairs)
        for size in (100, shared)
    ]
    signatures = minhash.compute_signatures(
        minhash.shingle_sets(pa.array(texts), 5), settings
    )
    agreement = (signatures[::2] == signatures[1::2]).mean(axis=1)
    binomial_std = np.sqrt(shared * (100 - shared) / settings.hashes) / 100
    assert agreement.mean() == pytest.approx(shared / 100, abs=0.01)
    assert agreement.std() == pytest.approx(binomial_std, rel=0.15)
    candidates = minhash.filter_candidate_pairs(
        signatures, np.triu(np.ones((2 * n_pairs,) * 2, bool), 1), settings
    )
    assert candidates.sum() == survives * n_pairs


def test_connected_components_span_multiple_edge_partitions(spark):
    rng = random.Random(4)
    chain = rng.sample(range(3000), 600)
    edges = [*itertools.pairwise(chain), *((5000, leaf) for leaf in range(4000, 4500))]
    edges += [
        (rng.randrange(6000, 7000), rng.randrange(6000, 7000)) for _ in range(400)
    ]
    roots_df = find_component_roots(
        spark.createDataFrame(edges, "a long, b long"), links_per_task=400
    )
    assert dict(collect_tuples(roots_df)) == get_component_min_ids(
        set(itertools.chain(*edges)), edges
    )
