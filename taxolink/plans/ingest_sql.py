"""DuckDB statements for the plans in :mod:`taxolink.plans.ingest`."""

from taxolink.plans.common_sql import (
    GROUND_TRUTH,
    MANIFESTS,
    TARGETS,
    TRUTH_INDEX,
    last_rows,
)

LOAD_TARGET_TABULATION = TARGETS

LOAD_GROUND_TRUTH = GROUND_TRUTH

GROUND_TRUTH_INDEX = TRUTH_INDEX

RESOLVE_PARENT_CODES = f"""
SELECT t.row_no, t.code, t.parent_uri, p.code AS parent_code
FROM ({TARGETS}) t
LEFT JOIN ({last_rows(TARGETS, "foundation_uri")}) p ON p.foundation_uri = t.parent_uri
"""

FILE_FINGERPRINTS = """
SELECT file_path, split_part(file_path, '/', 2) AS file_name,
       octet_length(file_bytes) AS size_bytes, sha256(file_bytes) AS sha256
FROM raw_files
"""

READ_RUN_MANIFESTS = f"""
SELECT run_id, doc IS NOT NULL AS is_valid,
       coalesce(doc ->> 'method', 'unknown') AS method,
       coalesce(doc ->> 'method_version', 'unknown') AS method_version,
       coalesce(doc ->> 'source_version', 'N/A') AS source_version,
       coalesce(doc ->> 'target_version', 'N/A') AS target_version,
       (doc ->> '$.config.ngram_range[0]')::INT AS ngram_min,
       (doc ->> '$.config.ngram_range[1]')::INT AS ngram_max,
       (doc ->> '$.config.top_k')::INT AS top_k,
       (doc ->> '$.config.abstain_threshold')::DOUBLE AS abstain_threshold,
       (doc ->> '$.config.max_features')::INT AS max_features,
       (doc ->> '$.stats.source_count')::BIGINT AS source_count,
       (doc ->> '$.stats.target_count')::BIGINT AS target_count,
       (doc ->> '$.stats.total_predictions')::BIGINT AS total_predictions,
       (doc ->> '$.stats.abstained_count')::BIGINT AS abstained_count,
       coalesce(array_to_string([
           f.key || '=' || f.value
           FOR f IN list_sort(map_entries((doc -> 'input_files')::MAP(VARCHAR, VARCHAR)))
       ], '|'), '') AS input_files
FROM ({MANIFESTS})
"""
