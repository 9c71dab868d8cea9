"""DuckDB statements for the plans in :mod:`taxolink.plans.learning`."""

from taxolink.plans.common_sql import GROUND_TRUTH, lowered

MINE_WORD_SUBSTITUTIONS = rf"""
WITH titles AS (
    SELECT list_distinct(regexp_extract_all({lowered("source_title")}, '[\pL\pM\pN]+')) AS olds,
           list_distinct(regexp_extract_all({lowered("target_title")}, '[\pL\pM\pN]+')) AS news
    FROM ({GROUND_TRUTH}) WHERE source_code <> '' AND target_code <> ''
), differences AS (
    SELECT [w FOR w IN olds IF NOT list_contains(news, w)] AS lost,
           [w FOR w IN news IF NOT list_contains(olds, w)] AS gained
    FROM titles
), uses AS (
    SELECT old_word, count(*) AS n FROM (SELECT unnest(olds) AS old_word FROM titles) GROUP BY ALL
)
SELECT old_word, gained[1] AS new_word, count(*) AS support, count(*) / n AS confidence
FROM differences JOIN uses ON old_word = lost[1]
WHERE len(lost) = 1 AND len(gained) = 1
GROUP BY old_word, new_word, n HAVING count(*) >= 2
"""
