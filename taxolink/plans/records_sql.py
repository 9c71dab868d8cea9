"""DuckDB statements for the plans in :mod:`taxolink.plans.records`."""

from taxolink.plans.common_sql import SPACE, TARGETS, last_rows, lowered
from taxolink.plans.hierarchy_sql import TARGET_PATHS
from taxolink.plans.jobs_sql import PUBLISH_CROSSWALK

_NORMALIZED_CODE = lowered(f"regexp_replace(code, '{SPACE}|[.]', '', 'g')")

REPAIR_RECORD_CODES = f"""
WITH known AS (SELECT DISTINCT code, {_NORMALIZED_CODE} AS bare FROM source_concepts WHERE code <> ''),
entered AS (SELECT record_id, coalesce(source_code, '') AS code FROM coded_records),
longest AS (
    SELECT e.*, k.code AS candidate, k.bare AS prefix
    FROM (SELECT DISTINCT code, {_NORMALIZED_CODE} AS bare FROM entered) e
    LEFT JOIN (FROM known WHERE bare <> '') k ON starts_with(e.bare, k.bare)
    QUALIFY rank() OVER (PARTITION BY e.code ORDER BY length(k.bare) DESC) = 1
), judged AS (
    SELECT code, min(candidate) AS candidate,
           CASE WHEN code IN (SELECT code FROM known) THEN 'known' WHEN bare = '' THEN 'blank'
                WHEN prefix IS NULL THEN 'unknown' WHEN count(*) > 1 THEN 'ambiguous'
                WHEN prefix = bare THEN 'respelled' ELSE 'shortened' END AS status
    FROM longest GROUP BY code, bare, prefix
)
SELECT record_id, code AS source_code, status,
       if(status IN ('respelled', 'shortened'), candidate, code) AS repaired_code
FROM entered JOIN judged USING (code)
"""

TRANSLATE_CODED_RECORDS = f"""
SELECT record_id, recorded_at::TIMESTAMP AT TIME ZONE 'UTC' AS recorded_at,
       coalesce(source_code, '') AS source_code, coalesce(target_code, '') AS target_code,
       coalesce(origin, 'untranslated') AS origin,
       count(c.target_code) OVER own AS n_targets,
       coalesce(weight, 1) / count(*) OVER own AS weight_share
FROM coded_records LEFT JOIN ({PUBLISH_CROSSWALK}) c USING (source_code)
WINDOW own AS (PARTITION BY record_id)
"""

TABULATE_RECODED_CASES = f"""
WITH visits AS (
    SELECT r.*, unnest(coalesce(path, [NULL])) AS row_no
    FROM ({TRANSLATE_CODED_RECORDS}) r
    LEFT JOIN ({last_rows(TARGETS, "code")}) t ON t.code = r.target_code
    LEFT JOIN ({TARGET_PATHS}) ON node = t.row_no
)
SELECT coalesce(strftime(recorded_at AT TIME ZONE 'UTC', '%Y-%m'), '') AS month,
       row_no IS NOT NULL AS placed, coalesce(row_no, 0) AS target_row, coalesce(code, '') AS code,
       count(DISTINCT record_id) AS n_records, sum(weight_share) AS total_weight,
       coalesce(sum(weight_share) FILTER (origin = 'predicted'), 0) AS predicted_weight
FROM visits LEFT JOIN ({TARGETS}) USING (row_no) GROUP BY ALL
"""

AUDIT_CODED_RECORDS = f"""
WITH edits AS (
    FROM concept_changes
    WHERE code <> '' AND changed_at IS NOT NULL AND change_type IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY code, changed_at ORDER BY change_id DESC) = 1
)
SELECT record_id, coalesce(r.source_code, '') AS source_code,
       CASE WHEN coalesce(r.source_code, '') = '' THEN 'blank_code'
            WHEN recorded_at IS NULL THEN 'no_time'
            WHEN change_type = 'delete' THEN 'deleted'
            WHEN change_id IS NULL AND s.code IS NULL THEN 'unknown'
            WHEN if(change_id IS NULL, s.kind, e.kind) = 'category' THEN 'valid'
            ELSE 'not_category' END AS status,
       change_id,
       CASE WHEN status IN ('valid', 'not_category')
            THEN if(change_id IS NULL, s.title, e.title) END AS title
FROM coded_records r
ASOF LEFT JOIN edits e ON e.code = r.source_code AND changed_at <= recorded_at
LEFT JOIN ({last_rows("FROM source_concepts", "code")}) s ON s.code = r.source_code
"""
