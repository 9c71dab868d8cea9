"""DuckDB statements for the final tables of the plans in :mod:`taxolink.plans.streams`."""

from taxolink.plans.common_sql import (
    DECIDING_CHANGES,
    EDITED_CATEGORIES,
    PREDICTIONS,
    last_rows,
    lists,
    normalized,
)
from taxolink.plans.matching_sql import scored, top_ten

_EDITED_CORPUS = f"{EDITED_CATEGORIES} UNION ALL FROM corpus WHERE side = 'target'"

STREAM_CONCEPT_UPSERTS = f"""
WITH decided AS ({DECIDING_CHANGES})
SELECT code, title, kind, parent_code, change_id FROM decided WHERE change_type = 'upsert'
UNION ALL
SELECT code, title, kind, parent_code, NULL
FROM ({last_rows("FROM source_concepts", "code")}) ANTI JOIN decided USING (code)
"""

STREAM_MATCH_CONCEPTS = f"""
{scored(matched=_EDITED_CORPUS)}
SELECT * EXCLUDE (source_row, target_row) FROM ({top_ten()})
"""

STREAM_CONCEPT_QUALITY = f"""
SELECT make_timestamp(epoch_us(changed_at))::DATE AS edit_day, count(*) AS n_changes,
       count(*) FILTER (coalesce(code, '') = '') AS missing_code,
       count(*) FILTER (change_type = 'upsert' AND {normalized("title")} = '') AS missing_title,
       count(*) FILTER (epoch_us(received_at) - epoch_us(changed_at) > 86400000000) AS n_late
FROM (SELECT DISTINCT * FROM concept_changes) WHERE changed_at IS NOT NULL GROUP BY edit_day
"""

STREAM_RUN_METRICS = f"""
SELECT run_id, sum(n_rows)::BIGINT AS n_rows, count(*) AS total_source,
       count(*) FILTER (abstained) AS abstained_count, count(hit) / count(*) AS coverage,
       count(*) FILTER (hit = 1) / count(*) AS exact_match_top1
FROM ({lists(PREDICTIONS)}) GROUP BY run_id
"""

STREAM_FILE_INTAKE = """
SELECT sha256(file_bytes) AS sha256, octet_length(file_bytes) AS size_bytes, count(*) AS n_files,
       first(file_path ORDER BY modified_at, file_path) AS first_path,
       min(modified_at) AS first_seen
FROM raw_files GROUP BY file_bytes
"""
