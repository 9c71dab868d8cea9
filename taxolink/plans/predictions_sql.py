"""DuckDB statements for the plans in :mod:`taxolink.plans.predictions`."""

from taxolink.plans.common_sql import LATEST_RUN, PREDICTIONS, SOURCES, judged

TOP_PREDICTIONS = f"{PREDICTIONS} WHERE rank <= 1"

ABSTAINED_SOURCES = f"""
SELECT run_id, source_code, count(*) FILTER (abstain) AS abstained_rows, count(*) AS n_rows
FROM ({PREDICTIONS}) GROUP BY run_id, source_code HAVING bool_or(abstain)
"""

SOURCE_ABSTENTIONS = f"""
SELECT row_no, code,
       CASE WHEN title_normalized = '' THEN 'empty_text'
            WHEN length(title_normalized) < 2 THEN 'short_text'
            WHEN best_score IS NULL OR best_score <= 0.01 THEN 'no_candidate' END AS reason,
       best_score
FROM ({SOURCES})
LEFT JOIN (SELECT source_code AS code, max(score) AS best_score FROM ({LATEST_RUN}) GROUP BY ALL)
    USING (code)
WHERE kind = 'category' AND reason IS NOT NULL
"""

RECUT_PREDICTIONS = f"""
WITH candidates AS (
    SELECT run_id, source_code, target_code, max(score) AS score FROM ({PREDICTIONS}) GROUP BY ALL
), kept AS (
    SELECT run_id, source_code, target_code,
           row_number() OVER (PARTITION BY run_id, source_code
                              ORDER BY score DESC, target_code)::INT AS rank,
           score
    FROM candidates QUALIFY rank <= 5
)
SELECT *, CASE WHEN sum(score) OVER list > 0 THEN score / sum(score) OVER list ELSE 0 END
          AS probability,
       score < 0.2 AS abstain
FROM kept WINDOW list AS (PARTITION BY run_id, source_code)
"""

FUSE_RUNS = """
WITH best AS (
    SELECT run_id, source_code, target_code, min(rank) AS r FROM saved_predictions
    WHERE source_code <> '' AND target_code <> '' GROUP BY ALL
), fused AS (
    SELECT source_code, target_code, sum(1 / (60 + r)) AS fused_score, count(*) AS n_runs
    FROM best GROUP BY ALL
)
SELECT source_code, target_code,
       row_number() OVER (PARTITION BY source_code
                          ORDER BY round(fused_score, 9) DESC, target_code)::INT AS rank,
       fused_score, n_runs
FROM fused QUALIFY rank <= 10
"""

REVIEW_QUEUE = f"""
WITH placed AS ({judged(LATEST_RUN)})
SELECT a.source_code, a.target_code AS best_code, a.score AS best_score,
       arg_min(b.target_code, b.pos) AS runner_up_code, arg_min(b.score, b.pos) AS runner_up_score,
       CASE WHEN a.abstain THEN 'abstained'
            WHEN best_score - runner_up_score < 0.05 THEN 'close_call' END AS reason
FROM (FROM placed WHERE pos = 1) a
LEFT JOIN placed b ON b.source_code = a.source_code AND b.target_code <> a.target_code
GROUP BY a.source_code, a.target_code, a.score, a.abstain
HAVING reason IS NOT NULL
"""

REVIEW_SAMPLE = f"""
SELECT *, count(*) OVER (PARTITION BY band) AS band_size
FROM (SELECT source_code, target_code, score, least(greatest(floor(score * 5), 0), 4)::INT AS band
      FROM ({judged(LATEST_RUN)}) WHERE pos = 1)
QUALIFY row_number() OVER (PARTITION BY band ORDER BY sha256('42:' || source_code)) <= 20
"""
