"""Tests that streaming jobs produce correct results despite restarts and out-of-order input."""

import itertools

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from taxolink.plans import streams_sql
from taxolink.sources.tables import Tables
from taxolink.streaming.feeds import (
    FILE_FEED_SCHEMA,
    PREDICTION_FEED_SCHEMA,
    read_feed,
    replay_feed,
)
from taxolink.streaming.intake import FileIntake
from taxolink.streaming.runs import RunMetrics
from tests.support import (
    assert_same_rows,
    configured,
    make_mapping_df,
    records,
    run_sql,
    collect_tuples,
)


@pytest.fixture
def check(spark, odd_dir, tmp_path):
    """Verify recovery when the second of three micro-batches is written but not committed."""

    def assert_recovers(job_factory, table_name, schema, expected_sql):
        rows = pq.read_table(odd_dir / f"{table_name}.parquet")
        feed_dir = tmp_path / "feed"
        feed_dir.mkdir()
        for part in range(3):
            pq.write_table(
                rows.take(list(range(part, len(rows), 3))), feed_dir / f"{part}.parquet"
            )

        job = job_factory()
        batch_counter = itertools.count(1)
        original_store = job.store

        def store_then_fail(batch_df, batch_id):
            original_store(batch_df, batch_id)
            if next(batch_counter) == 2:
                raise InterruptedError

        job.store = store_then_fail
        with pytest.raises(StreamingQueryException):
            job.catch_up(read_feed(spark, feed_dir, schema, files_per_batch=1))
        assert next(batch_counter) == 3

        resumed_job = job_factory()
        resumed_job.catch_up(read_feed(spark, feed_dir, schema, files_per_batch=1))
        assert_same_rows(records(resumed_job.read()), run_sql(odd_dir, expected_sql))
        return resumed_job

    return assert_recovers


def test_run_metrics(spark, odd_dir, tmp_path, check):
    check(
        lambda: RunMetrics(spark, tmp_path / "job", Tables(spark, odd_dir).mapping),
        "saved_predictions",
        PREDICTION_FEED_SCHEMA,
        streams_sql.STREAM_RUN_METRICS,
    )


def test_file_intake(spark, tmp_path, check):
    check(
        lambda: FileIntake(spark, tmp_path / "job"),
        "raw_files",
        FILE_FEED_SCHEMA,
        streams_sql.STREAM_FILE_INTAKE,
    )


def test_skewed_mapping_join_runs_with_aqe_enabled(spark, tmp_path):
    predictions_df = spark.range(30_000).selectExpr(
        "'20260101_000000' AS run_id",
        "IF(id % 3 = 0, 'hot', string(id)) AS source_code",
        "'T' AS target_code",
        *("1 AS rank", "1D AS score", "1D AS probability", "false AS abstain"),
    )
    job = RunMetrics(
        spark, tmp_path / "job", make_mapping_df(spark, ("hot", "T"), ("1", "T"))
    )
    original_store, aqe_settings = job.store, []

    def check_conf_and_store(batch_df, batch_id):
        aqe_settings.append(
            batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled")
        )
        assert (
            batch_df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
            == "-1"
        )
        original_store(batch_df, batch_id)

    job.store = check_conf_and_store
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        metrics_df = job.catch_up(
            replay_feed(predictions_df, tmp_path / "feed", PREDICTION_FEED_SCHEMA)
        )
    assert aqe_settings == ["true"] * 3
    assert collect_tuples(metrics_df, "n_rows", "total_source", "coverage") == [
        (30_000, 20_001, 2 / 20_001)
    ]


def test_stream_uses_rocksdb_state_store_in_isolated_session(spark, tmp_path):
    original_conf = spark.conf.getAll
    stream_session = read_feed(spark, tmp_path, FILE_FEED_SCHEMA).sparkSession
    assert "RocksDB" in stream_session.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )
    assert spark.conf.getAll == original_conf
