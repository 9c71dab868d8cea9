"""DuckDB statements for the plans in :mod:`taxolink.plans.quality`."""

from taxolink.plans.common_sql import (
    GROUND_TRUTH,
    MANIFESTS,
    MAPPING_ROWS,
    PREDICTIONS,
    SOURCES,
    TARGETS,
    normalized,
)
from taxolink.plans.ingest_sql import READ_RUN_MANIFESTS


def _concept_violations_sql(
    concepts_sql: str, requires_code: str, must_be_unique: str
) -> str:
    return f"""
    WITH c AS (SELECT *, count(*) OVER (PARTITION BY code) AS copies FROM ({concepts_sql}))
    SELECT check_name, count(*) AS n_rows
    FROM (SELECT 'missing_code' AS check_name FROM c WHERE code = '' AND {requires_code}
          UNION ALL SELECT 'missing_title' FROM c WHERE title_normalized = ''
          UNION ALL SELECT 'duplicate_code' FROM c WHERE copies > 1 AND {must_be_unique})
    GROUP BY check_name
    """


def _code_status_sql(side: str) -> str:
    return f"""
    CASE WHEN {side}_code = '' THEN 'blank'
         WHEN EXISTS (FROM {side}s c WHERE c.code = {side}_code
                      AND c.title_normalized = {normalized(f"{side}_title")}) THEN 'ok'
         WHEN {side}_code IN (SELECT code FROM {side}s) THEN 'stale_title'
         WHEN regexp_matches({side}_code, '[&/]') THEN 'compound'
         ELSE 'unknown' END AS {side}_status
    """


VALIDATE_SOURCE_CONCEPTS = _concept_violations_sql(SOURCES, "true", "true")

VALIDATE_TARGET_CONCEPTS = _concept_violations_sql(
    TARGETS, "kind = 'category'", "code <> ''"
)

MISSING_TITLE_SAMPLE = f"""
SELECT row_no, code, kind FROM ({SOURCES}) WHERE title_normalized = '' ORDER BY row_no LIMIT 5
"""

AUDIT_GROUND_TRUTH = f"""
WITH sources AS ({SOURCES}), targets AS ({TARGETS})
SELECT * FROM (SELECT source_code, target_code, {_code_status_sql("source")}, {_code_status_sql("target")}
               FROM ({GROUND_TRUTH}))
WHERE source_status <> 'ok' OR target_status <> 'ok'
"""

MAPPING_CONFLICTS = f"""
SELECT source_code, len(best) AS n_best, len(listed) AS n_listed,
       len(list_intersect(best, listed)) AS n_shared,
       CASE WHEN n_best > 1 THEN 'several_best'
            WHEN n_listed > 0 AND NOT list_has_all(listed, best) THEN 'best_not_listed'
       END AS conflict
FROM (SELECT source_code,
             coalesce(list(DISTINCT target_code) FILTER (origin = 'map_single'), []) AS best,
             coalesce(list(DISTINCT target_code) FILTER (origin = 'map_multiple'), []) AS listed
      FROM ({MAPPING_ROWS}) WHERE source_code <> '' AND target_code <> '' GROUP BY source_code)
WHERE conflict IS NOT NULL
"""

WITHDRAWN_CODES = """
SELECT side, code, count(*) AS n_rows, count(DISTINCT run_id) AS n_runs, max(run_id) AS last_run_id
FROM (SELECT 'source' AS side, source_code AS code, run_id
      FROM saved_predictions ANTI JOIN source_concepts c ON c.code = source_code
      UNION ALL
      SELECT 'target', target_code, run_id
      FROM saved_predictions ANTI JOIN target_tabulation c ON c.code = target_code)
WHERE code <> '' GROUP BY side, code
"""

VALIDATE_PREDICTIONS = f"""
WITH placed AS (
    SELECT *, row_number() OVER list AS pos, score - lag(score) OVER list AS rise
    FROM ({PREDICTIONS})
    WINDOW list AS (PARTITION BY run_id, source_code ORDER BY rank, score DESC, target_code)
), lists AS (
    SELECT run_id, count(*) AS n, count(*) FILTER (score < -1e-9 OR score > 1 + 1e-9) AS wild,
           abs(sum(probability) - 1) > 1e-6 AND bool_or(score <> 0) AS bad_sum,
           bool_or(rank <> pos) AS bad_rank, bool_or(rise > 1e-9) AS bad_order
    FROM placed GROUP BY run_id, source_code
)
SELECT run_id, sum(n)::BIGINT AS n_rows, count(*) AS n_lists, sum(wild)::BIGINT AS bad_score_rows,
       count(*) FILTER (bad_sum) AS bad_sum_lists, count(*) FILTER (bad_rank) AS bad_rank_lists,
       count(*) FILTER (bad_order) AS bad_order_lists,
       bad_score_rows + bad_sum_lists + bad_rank_lists + bad_order_lists = 0 AS passed
FROM lists GROUP BY run_id
"""

VERIFY_REPEAT_RUNS = f"""
WITH recipes AS (
    SELECT run_id, doc ->> 'method' AS method, doc ->> 'method_version' AS version,
           list_sort(map_entries((doc -> 'config')::MAP(VARCHAR, VARCHAR))) AS config,
           list_sort(map_entries((doc -> 'input_files')::MAP(VARCHAR, VARCHAR))) AS files
    FROM ({MANIFESTS}) WHERE run_id IN (SELECT run_id FROM saved_predictions)
), repeats AS (
    SELECT run_id, min(run_id) OVER (PARTITION BY method, version, config, files) AS baseline_run_id
    FROM recipes
    WHERE method IS NOT NULL AND version IS NOT NULL AND config IS NOT NULL AND files IS NOT NULL
    QUALIFY run_id <> baseline_run_id
), numbered AS (
    SELECT run_id, content, row_number() OVER (PARTITION BY run_id, content) AS copy
    FROM (SELECT run_id, (source_code, target_code, rank, abstain, round(score, 9),
                          round(probability, 9)) AS content
          FROM ({PREDICTIONS}))
), compared AS (
    SELECT r.run_id, r.baseline_run_id, count(b.copy) AS shared_rows, count(*) AS own_rows,
           (SELECT count(*) FROM numbered n WHERE n.run_id = r.baseline_run_id) AS baseline_rows
    FROM repeats r JOIN numbered a USING (run_id)
    LEFT JOIN numbered b ON b.run_id = r.baseline_run_id AND b.content = a.content
                        AND b.copy = a.copy
    GROUP BY r.run_id, r.baseline_run_id
)
SELECT run_id, baseline_run_id, shared_rows, own_rows - shared_rows AS extra_rows,
       baseline_rows - shared_rows AS missing_rows, extra_rows + missing_rows = 0 AS identical
FROM compared
"""

RECONCILE_RUNS = f"""
SELECT run_id,
       CASE WHEN is_valid IS NULL THEN 'no_manifest' WHEN NOT is_valid THEN 'bad_manifest'
            WHEN count(rank) = 0 THEN 'no_predictions' ELSE 'paired' END AS status,
       count(rank) AS n_rows, total_predictions AS claimed_rows,
       CASE WHEN top_k IS NOT NULL THEN count(*) FILTER (rank > top_k) END AS rows_beyond_top_k,
       CASE WHEN abstain_threshold IS NOT NULL
            THEN count(*) FILTER (abstain <> (score < abstain_threshold)) END AS wrong_flag_rows
FROM saved_predictions FULL JOIN ({READ_RUN_MANIFESTS}) USING (run_id)
GROUP BY run_id, is_valid, total_predictions, top_k, abstain_threshold
"""
