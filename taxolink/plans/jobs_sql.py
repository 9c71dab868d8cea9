"""DuckDB statements for the plans in :mod:`taxolink.plans.jobs`."""

from taxolink.plans.common_sql import LATEST_RUN, PREDICTIONS, TRUE_PAIRS, metrics

EVALUATION_JOB = metrics(LATEST_RUN)

SAVE_AND_RELOAD_RUNS = LATEST_RUN

EVALUATE_RUN_HISTORY = f"""
SELECT *, coverage < 0.6 OR exact_match_top10 < 0.7 AS below_gate FROM ({metrics(PREDICTIONS)})
"""

PUBLISH_CROSSWALK = f"""
WITH official AS (FROM ({TRUE_PAIRS}) WHERE source_code <> '' AND target_code <> ''),
newest AS (
    FROM ({PREDICTIONS}) ANTI JOIN official USING (source_code) WHERE source_code <> ''
    QUALIFY run_id = max(run_id) OVER (PARTITION BY source_code)
)
SELECT source_code, target_code, 'predicted' AS origin, run_id, score
FROM newest WHERE NOT abstain AND target_code <> ''
QUALIFY row_number() OVER (PARTITION BY source_code ORDER BY rank, score DESC, target_code) = 1
UNION ALL SELECT source_code, target_code, 'official', NULL, NULL FROM official
"""
