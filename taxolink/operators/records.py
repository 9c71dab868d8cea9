"""Repair, translate, aggregate and audit records coded with the source classification.

Records are heavily skewed toward a few codes, so they are always either joined with a
skew-tolerant join or aggregated first.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    count,
    date_format,
    date_from_unix_date,
    explode_outer,
    expr,
    floor,
    greatest,
    length,
    lit,
    struct,
    unix_seconds,
    when,
)

from taxolink.functions.text import normalize_code, is_non_empty, null_to_empty
from taxolink.operators.concepts import CATEGORY, get_latest_rows
from taxolink.operators.releases import CHANGE_ORDER, change_problem
from taxolink.operators.skew import last_per_key, running_max, salted_join, split_join
from taxolink.runtime import materialize, materialize_as_parquet

UNTRANSLATED = "untranslated"


def _fill_record_defaults(records: DataFrame) -> DataFrame:
    return records.fillna({"source_code": "", "weight": 1.0})


def build_code_repairs(records: DataFrame, sources: DataFrame) -> DataFrame:
    """Return ``status``, ``repaired_code`` and ``n_records`` for each distinct ``source_code``.

    A code is ``known`` if it exactly matches a source concept. Otherwise it is normalized and,
    unless ``blank``, matched to the normalized known codes by longest prefix. It is ``unknown`` if
    no prefix matches and ``ambiguous`` if several known codes share that prefix. A unique match
    replaces the code, as ``respelled`` if the normalized codes are equal and ``shortened`` if not.
    """
    known_codes = materialize(
        sources.where(is_non_empty("code")).select("code").distinct()
    )
    prefix_lookup = (
        known_codes.groupBy(normalize_code("code").alias("prefix"))
        .agg(count("*").alias("holders"), F.min("code").alias("code"))
        .where("prefix != ''")
    )
    # Codes totaling N characters have fewer than sqrt(2 N) distinct lengths.
    prefix_lengths = prefix_lookup.select(collect_set(length("prefix"))).scalar()
    codes = records.groupBy(null_to_empty("source_code").alias("source_code")).count()
    codes = materialize(
        codes.join(
            known_codes.selectExpr("code AS source_code", "true AS known"),
            "source_code",
            "left",
        )
        .withColumn("bare", normalize_code("source_code"))
        .withColumnRenamed("count", "n_records")
    )
    prefixes = (
        codes.where("known IS NULL")
        .withColumn("lengths", prefix_lengths)
        .selectExpr(
            "source_code",
            "bare",
            "explode(filter(lengths, n -> n <= length(bare))) AS n",
        )
        .selectExpr("source_code", "n", "left(bare, n) AS prefix")
    )
    longest_matches = last_per_key(
        split_join(prefixes, prefix_lookup, ["prefix"]), ["source_code"], ["n"]
    )
    return codes.join(longest_matches, "source_code", "left").selectExpr(
        "source_code",
        """CASE WHEN known THEN 'known' WHEN bare = '' THEN 'blank' WHEN code IS NULL THEN 'unknown'
                WHEN holders > 1 THEN 'ambiguous' WHEN prefix = bare THEN 'respelled'
                ELSE 'shortened' END AS status""",
        "IF(holders = 1, code, source_code) AS repaired_code",
        "n_records",
    )


def apply_repairs(records: DataFrame, repairs: DataFrame) -> DataFrame:
    """Repair each ``source_code``, keeping the original as ``entered_code`` with its ``status``."""
    filled_records = records.withColumn("source_code", null_to_empty("source_code"))
    column_renames = {"source_code": "entered_code", "repaired_code": "source_code"}
    joined = split_join(
        filled_records, repairs.drop("n_records"), ["source_code"], "left"
    )
    return joined.withColumnsRenamed(column_renames)


def _join_crosswalk(
    rows: DataFrame, crosswalk: DataFrame, join_fn: Callable = split_join
) -> DataFrame:
    """Expand each row to one per target, or one untranslated row, and add ``weight_share``."""
    pairs = crosswalk.select("source_code", "target_code", "origin")
    target_counts = pairs.groupBy("source_code").agg(count("*").alias("n_targets"))
    return (
        join_fn(
            rows,
            split_join(pairs, target_counts, ["source_code"]),
            ["source_code"],
            how="left",
        )
        .fillna({"target_code": "", "origin": UNTRANSLATED, "n_targets": 0})
        .withColumn("weight_share", col("weight") / greatest("n_targets", lit(1)))
    )


def translate_records(records: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Map records to target codes, splitting each record's weight equally among its targets.

    A null weight defaults to 1. A record whose code is missing from the crosswalk produces one row
    with its full weight and an empty target.
    """
    translation_cols = "target_code", "origin", "n_targets", "weight_share"
    translated = _join_crosswalk(
        _fill_record_defaults(records),
        crosswalk,
        partial(salted_join, apart="record_id"),
    )
    return translated.select(
        "record_id", "recorded_at", "source_code", *translation_cols
    )


def _utc_month(timestamp_col: str) -> Column:
    day = date_from_unix_date(floor(unix_seconds(timestamp_col) / 86_400).cast("int"))
    return coalesce(date_format(day, "yyyy-MM"), lit(""))


def tabulate_cases(
    records: DataFrame, crosswalk: DataFrame, tree: DataFrame
) -> DataFrame:
    """Roll up monthly record counts and weights to each concept in the target ``tree``.

    Totals include descendants, and a record with several targets in one subtree counts once there.
    Anything that does not map into the tree goes to one row per month with ``placed`` false.
    Records are pre-aggregated by month and code, so the tree is traversed once per code rather
    than once per record.
    """
    monthly_totals = materialize(
        _fill_record_defaults(records)
        .groupBy(_utc_month("recorded_at").alias("month"), "source_code")
        .agg(count("*").alias("records"), F.sum("weight").alias("weight"))
    )
    codes = monthly_totals.select("source_code", lit(1.0).alias("weight")).distinct()
    target_paths = get_latest_rows(tree, "code", "path").withColumnRenamed(
        "code", "target_code"
    )
    share = col("weight_share")
    rollup_shares = (
        split_join(
            _join_crosswalk(codes, crosswalk), target_paths, ["target_code"], "left"
        )
        .withColumn("row_no", explode_outer("path"))
        .groupBy("source_code", "row_no")
        .agg(
            F.sum(share).alias("share"),
            F.sum(when(col("origin") == "predicted", share).otherwise(0.0)).alias(
                "predicted"
            ),
        )
    )
    totals = (
        split_join(monthly_totals, rollup_shares, ["source_code"])
        .groupBy("month", "row_no")
        .agg(
            expr("sum(records) AS n_records"),
            expr("sum(weight * share) AS total_weight"),
            expr("sum(weight * predicted) AS predicted_weight"),
        )
    )
    return totals.join(tree.select("row_no", "code"), "row_no", "left").selectExpr(
        "month",
        "row_no IS NOT NULL AS placed",
        "coalesce(row_no, 0) AS target_row",
        "coalesce(code, '') AS code",
        *totals.columns[2:],
    )


def _get_change_ids_as_of(code_timestamps: DataFrame, changes: DataFrame) -> DataFrame:
    """As-of join each code and timestamp to the code's latest change at or before that time."""
    change_events = changes.select(
        col("code").alias("source_code"),
        col("changed_at").alias("recorded_at"),
        struct(*CHANGE_ORDER).alias("change"),
    )
    timeline = code_timestamps.unionByName(change_events, allowMissingColumns=True)
    order = ["recorded_at", asc_nulls_last("change")]
    forward_filled = running_max(timeline, ["source_code"], order, "change", "deciding")
    return forward_filled.where("change IS NULL").select(
        *code_timestamps.columns, "deciding.change_id"
    )


def audit_records(
    records: DataFrame, release: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return each record's ``status`` in the source taxonomy as of the time it was coded.

    The effective concept version is the code's latest valid change up to that time, identified by
    ``change_id``, falling back to its row in ``release``. ``title`` comes from that version and is
    null if the concept was deleted.
    """
    as_of_keys = ["source_code", "recorded_at"]
    coded_records = records.fillna("", ["source_code"]).select("record_id", *as_of_keys)
    valid_changes = changes.where(change_problem().isNull())
    code_timestamps = coded_records.where(
        "source_code != '' AND recorded_at IS NOT NULL"
    ).select(*as_of_keys)
    change_ids = materialize_as_parquet(
        _get_change_ids_as_of(code_timestamps.distinct(), valid_changes),
        "deciding_changes",
    )

    change_versions = valid_changes.selectExpr(
        "code", "change_id", "struct(change_type, kind, title) AS concept"
    )
    upsert_expr = "struct('upsert' AS change_type, kind, title) AS concept"
    release_versions = get_latest_rows(release, "code", upsert_expr)
    versions = change_versions.distinct().unionByName(
        release_versions, allowMissingColumns=True
    )
    # Struct equality is null-safe, so rows without a change join to their code's release version.
    version_key = struct("change_id").alias("version")
    versions = versions.select(col("code").alias("source_code"), version_key, "concept")
    lookups = change_ids.select("*", version_key)
    join_keys = ["source_code", "version"]
    effective_versions = salted_join(
        lookups, versions, join_keys, "recorded_at", "left"
    ).drop("version")
    return split_join(coded_records, effective_versions, as_of_keys, "left").selectExpr(
        "record_id",
        "source_code",
        f"""CASE WHEN source_code = '' THEN 'blank_code'
                 WHEN recorded_at IS NULL THEN 'no_time'
                 WHEN concept.change_type = 'delete' THEN 'deleted'
                 WHEN concept IS NULL THEN 'unknown'
                 WHEN concept.kind = '{CATEGORY}' THEN 'valid'
                 ELSE 'not_category' END AS status""",
        "change_id",
        "IF(concept.change_type = 'upsert', concept.title, NULL) AS title",
    )
