"""Check that records sharing a hot code are spread across partitions."""

from unittest import mock

import pytest
from pyspark.sql.functions import spark_partition_id

from taxolink.operators import records, skew
from taxolink.runtime import empty_frame
from taxolink.streaming.feeds import CHANGE_FEED_SCHEMA
from tests.support import configured, collect_tuples


@pytest.fixture
def coded(spark):
    """Yield records with a single code, with auto-broadcast and partition coalescing disabled."""
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    columns = (
        "id record_id",
        "'A' source_code",
        "timestamp_seconds(id) recorded_at",
        "1D weight",
    )
    with configured(spark, spark_conf), mock.patch.object(skew, "ROWS_PER_SALT", 20):
        yield spark.range(1000).selectExpr(*columns)


def get_max_partition_rows(df):
    return max(
        row_count
        for _, row_count in collect_tuples(df.groupBy(spark_partition_id()).count())
    )


def test_translation_spreads_hot_code_across_partitions(spark, coded):
    mapping_exprs = "'A' source_code", "string(id) target_code", "'official' origin"
    translated_df = records.translate_records(
        coded, spark.range(2).selectExpr(*mapping_exprs)
    )
    expected = [(n, target, 0.5) for n in range(1000) for target in "01"]
    assert (
        collect_tuples(translated_df, "record_id", "target_code", "weight_share")
        == expected
    )
    assert get_max_partition_rows(translated_df) < 1000


def test_audit_spreads_records_without_changes_across_partitions(spark, coded):
    release_df = spark.range(1).selectExpr(
        "id row_no", "'A' code", "'category' kind", "'Flu' title"
    )
    with mock.patch.object(records, "split_join", wraps=records.split_join) as join_spy:
        audited_df = records.audit_records(
            coded, release_df, empty_frame(spark, CHANGE_FEED_SCHEMA)
        )
    assert collect_tuples(audited_df) == [
        (n, "A", "valid", None, "Flu") for n in range(1000)
    ]
    assert get_max_partition_rows(join_spy.call_args.args[1]) < 500
