"""Check that multi-block nearest-neighbor search is exact and avoids per-tile vector shuffles."""

from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from taxolink.operators import matching, similarity
from tests.support import configured, generate_titles, collect_tuples
from tests.test_matching import make_category_concepts


@pytest.mark.parametrize(("lane_blocks", "lanes"), [(64, 1), (4, 3)])
def test_probes_are_shuffled_once_per_lane_with_stable_tie_order(
    spark, lane_blocks, lanes
):
    points = np.random.default_rng(0).integers(1, 4, (100, 3)) * 1.0
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    table = pa.table({"id": range(100), "vector": [{"weights": row} for row in points]})
    input_dfs = [
        spark.createDataFrame(table).toDF(name, "vector")
        for name in ("probe", "candidate")
    ]
    shuffled_count = spark.sparkContext.accumulator(0)
    extract_block = similarity._block

    def extract_block_spy(tile, mask, keys):
        shuffled_count.add(len(tile) - tile["vector"].null_count)
        return extract_block(tile, mask, keys)

    with (
        configured(spark, {similarity.BLOCK_ENTRIES_SETTING: "110"}),
        mock.patch.multiple(
            similarity, _block=extract_block_spy, _LANE_BLOCKS=lane_blocks
        ),
    ):
        actual = collect_tuples(
            similarity.nearest(*input_dfs, 5), "probe", "rank", "candidate"
        )
    expected = np.argsort(-np.rint(points @ points.T * 1e9), kind="stable")[:, :5]
    assert [row[2] for row in actual] == expected.ravel().tolist()
    assert shuffled_count.value == 100 * lanes


@pytest.mark.parametrize("block_entries", ["4000000", "3000"])
def test_single_lane_matches_are_not_shuffled_after_explode(
    spark, capsys, block_entries
):
    concept_dfs = [
        make_category_concepts(spark, *generate_titles(50, seed)) for seed in (1, 2)
    ]
    with configured(spark, {similarity.BLOCK_ENTRIES_SETTING: block_entries}):
        matches_df = matching.match_concepts(*concept_dfs)
    matches_df.explain()
    post_search_plan = capsys.readouterr().out.partition("FlatMapGroupsInArrow")[0]
    assert "Window" not in post_search_plan
    assert "Exchange" not in post_search_plan.partition("Generate posexplode")[0]
    expected_ranks = [(row, rank) for row in range(50) for rank in range(1, 11)]
    assert collect_tuples(matches_df, "source_row", "rank") == expected_ranks


def test_small_batch_unpacks_candidates_at_most_once_per_core(spark):
    vector_expr = "struct(array(cos(id / 1000), sin(id / 1000)) AS weights) AS vector"
    probes_df = spark.range(100).selectExpr("id AS probe", vector_expr)
    candidates_df = spark.range(400).selectExpr("id AS candidate", vector_expr)
    unpacked_count = spark.sparkContext.accumulator(0)

    def unpack(vectors):
        unpacked_count.add(len(vectors))
        return vectors

    with configured(spark, {similarity.BLOCK_ENTRIES_SETTING: "1000"}):
        neighbors_df = similarity.nearest(probes_df, candidates_df, 1, unpack=unpack)
    assert collect_tuples(neighbors_df, "probe", "candidate") == [
        (n, n) for n in range(100)
    ]
    assert unpacked_count.value <= 100 + 400 * spark.sparkContext.defaultParallelism


def test_probe_in_multiple_groups_gets_single_neighbor_list(spark):
    vector_template = "struct(array(cos({0}), sin({0})) AS weights) AS vector"
    probes_df = spark.range(2).selectExpr(
        "id AS part", "7 AS probe", vector_template.format(0)
    )
    candidates_df = spark.range(6).selectExpr(
        "id % 2 AS part", "id", vector_template.format("id / 9")
    )
    neighbors_df = similarity.find_neighbor_lists(probes_df, candidates_df, 3, ["part"])
    assert collect_tuples(neighbors_df, "probe", "id") == [(7, [0, 1, 2])]
