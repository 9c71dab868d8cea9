"""Scalability tests covering key skew, long graph chains and physical plan shape."""

import random
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr

from taxolink import MatchSettings, runtime
from taxolink.operators import components, hierarchy, skew, tfidf
from taxolink.plans import evaluation, matching, predictions
from taxolink.sources.tables import Tables
from tests.support import configured, records, collect_tuples

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    columns = "id", "IF(id % 3 = 0, 0, 1 + id % 1000) AS key", "xxhash64(id) AS value"
    return spark.range(0, 60_000, 1, 8).selectExpr(*columns)


def get_physical_plan(df, capsys, mode="simple"):
    df.explain(mode=mode)
    return capsys.readouterr().out


def test_skew_join_applies_between_aggregations_on_join_key(spark, skewed, capsys):
    skew_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with configured(spark, NO_BROADCAST | skew_conf):
        joined_df = skew.split_join(
            skewed, skewed.groupBy("key").count(), ["key"], "left"
        )
        result_df = joined_df.groupBy("key").agg(
            F.max("value"), F.sum("count").alias("total")
        )
        assert {row.key: row.total for row in result_df.collect()}[0] == 20_000**2
        assert "skew=true" in get_physical_plan(result_df, capsys)


def test_only_small_tables_are_broadcast(spark, skewed, capsys):
    with configured(spark, NO_BROADCAST):
        for row_count in (skew.BROADCAST_ROWS, skew.BROADCAST_ROWS + 1):
            joined_df = skew.broadcast_join_if_small(
                skewed, spark.range(9).toDF("key"), ["key"], row_count
            )
            assert ("Broadcast" in get_physical_plan(joined_df, capsys)) == (
                row_count <= skew.BROADCAST_ROWS
            )


def test_rank_per_group_matches_window_across_range_partitions(spark, skewed):
    shuffle_conf = {"spark.sql.shuffle.partitions": "16"}
    with configured(
        spark, shuffle_conf | {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        ranked_df = skew.rank_per_group(skewed, ["key"], [desc("value")])
    window_expr = "row_number() OVER (PARTITION BY key ORDER BY value DESC)"
    assert collect_tuples(ranked_df, "id", "rank") == collect_tuples(
        skewed.selectExpr("id", f"{window_expr} AS rank")
    )


@pytest.mark.parametrize(
    "plan",
    [
        predictions.recut_predictions,
        predictions.fuse_runs,
        evaluation.ranking_quality_curve,
        evaluation.metric_confidence_intervals,
    ],
)
def test_top_k_limit_is_applied_before_shuffle(spark, odd_dir, capsys, plan):
    assert ", Partial" in get_physical_plan(plan(spark, str(odd_dir)), capsys)


def test_vocabulary_is_independent_of_partition_count(spark, odd_dir, capsys):
    corpus = Tables(spark, odd_dir).corpus
    settings = MatchSettings(max_features=100)
    with mock.patch.object(tfidf, "task_count", return_value=10_000):
        vocabulary_df = tfidf.fit_vocabulary(corpus, settings)
    assert ", 64), REPARTITION" in get_physical_plan(vocabulary_df, capsys)
    assert collect_tuples(vocabulary_df) == collect_tuples(
        tfidf.fit_vocabulary(corpus, settings)
    )


def test_matching_avoids_cartesian_product(spark, odd_dir, capsys):
    physical_plan = get_physical_plan(
        matching.match_concepts(spark, str(odd_dir)), capsys
    )
    assert "Cartesian" not in physical_plan
    assert "NestedLoop" not in physical_plan


def test_latest_run_scan_uses_predicate_pushdown_and_column_pruning(
    spark, odd_dir, capsys
):
    physical_plan = get_physical_plan(
        predictions.review_queue(spark, str(odd_dir)), capsys, "formatted"
    )
    assert "EqualTo(run_id,20260104_000000)" in physical_plan
    assert "probability" not in physical_plan


def test_evaluation_details_scans_run_and_each_mapping_table_once(
    spark, odd_dir, capsys
):
    with mock.patch.object(
        evaluation, "materialize", wraps=runtime.materialize
    ) as materialize_spy:
        evaluation.evaluation_details(spark, str(odd_dir))
    plans = (
        get_physical_plan(call.args[0].select("*"), capsys)
        for call in materialize_spy.call_args_list
    )
    scans = [line for plan in plans for line in plan.splitlines() if "FileScan" in line]
    assert sorted("run_id" in scan for scan in scans) == [False, False, True]


def test_walk_parents_handles_random_graph_with_cycles_and_orphans(spark):
    rng = random.Random(3)
    parents = {
        n: n - 1 if rng.random() < 0.9 else rng.randrange(-90, 600) for n in range(600)
    }
    rows = [
        (n, p if p >= 0 else None, n % 50 == 0, p < -45) for n, p in parents.items()
    ]
    nodes_df = spark.createDataFrame(
        rows, "node int, parent int, is_chapter boolean, is_root boolean"
    )
    walks = records(hierarchy.walk_parents(nodes_df))
    assert sorted(walk["node"] for walk in walks) == list(parents)
    assert {walk["status"] for walk in walks} == {"rooted", "orphan", "cycle"}
    for walk in walks:
        path = [walk["node"]]
        while (parent := parents[path[-1]]) >= 0 and parent not in path:
            path.append(parent)
        status = "cycle" if parent >= 0 else "rooted" if parent < -45 else "orphan"
        chapter = next((node for node in path if node % 50 == 0), None)
        assert (walk["path"], walk["status"], walk["chapter"]) == (
            path,
            status,
            chapter,
        )


def test_connected_components_handles_long_chain_and_large_star(spark):
    chain_df = spark.range(2000).selectExpr("id AS a", "id + 1 AS b")
    star_df = spark.range(10_001, 12_000).selectExpr("id AS a", "10000L AS b")
    by_component = components.connected_components(chain_df.union(star_df)).groupBy(
        "leader"
    )
    component_stats_df = by_component.agg(
        F.min("node").alias("first"), count("*").alias("size")
    )
    assert collect_tuples(component_stats_df, "first", "size") == [
        (0, 2001),
        (10_000, 2000),
    ]


def test_scratch_dir_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in runtime.scratch_dir(
        spark, "anything"
    )


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    session = mock.Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.shared_dir(session)


def test_task_count_uses_shuffle_partitions_on_cluster():
    session = mock.Mock()
    session.conf.get.return_value, session.sparkContext.defaultParallelism = "4000", 8
    session.sparkContext.master = "yarn"
    assert runtime.task_count(session) == 4000
    session.sparkContext.master = "local[8]"
    assert runtime.task_count(session) == 8


def test_running_max_matches_window_across_range_partitions(spark, skewed):
    sparse_df = skewed.withColumn("value", expr("IF(id % 4999 = 0, value, NULL)"))
    shuffle_conf = {"spark.sql.shuffle.partitions": "16"}
    with configured(
        spark, shuffle_conf | {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        running_max_df = skew.running_max(sparse_df, ["key"], ["id"], "value", "so_far")
    window_expr = "max(value) OVER (PARTITION BY key ORDER BY id) AS so_far"
    assert collect_tuples(running_max_df, "id", "so_far") == collect_tuples(
        sparse_df.selectExpr("id", window_expr)
    )
