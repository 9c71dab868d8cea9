"""DuckDB reference queries for the plans in :mod:`taxolink.plans.evaluation`."""

from taxolink.plans.common_sql import (
    LATEST_RUN,
    MANIFESTS,
    MAPPING_ROWS,
    PREDICTIONS,
    TARGETS,
    TRUE_PAIRS,
    judged,
    lists,
    lowered,
    metrics,
)

_LISTS_WITH_TITLES = f"""
SELECT l.*, coalesce(t.title, '') AS source_title
FROM ({lists(LATEST_RUN)}) l
LEFT JOIN (SELECT source_code, first(source_title ORDER BY priority, row_no) AS title
           FROM ({MAPPING_ROWS}) GROUP BY source_code) t USING (source_code)
"""

EVALUATION_DETAILS = f"""
SELECT source_code, source_title, coalesce(array_to_string(target_codes, '|'), '') AS ground_truth,
       array_to_string(predicted[:10], '|') AS predicted, hit IS NOT NULL AS is_matched,
       rank_of_match, score_of_match
FROM ({_LISTS_WITH_TITLES})
"""

EVALUATION_REPORT = f"""
WITH measured AS ({metrics(LATEST_RUN)}),
described AS (SELECT run_id, doc FROM measured LEFT JOIN ({MANIFESTS}) USING (run_id)),
fields AS (
    SELECT run_id, section, item, doc ->> path AS found, fallback
    FROM described, (VALUES
        ('method', 'method', '$.method', 'unknown'),
        ('method', 'method_version', '$.method_version', 'unknown'),
        ('input', 'source_version', '$.source_version', 'N/A'),
        ('input', 'target_version', '$.target_version', 'N/A'),
        ('config', 'ngram_min', '$.config.ngram_range[0]', 'N/A'),
        ('config', 'ngram_max', '$.config.ngram_range[1]', 'N/A'),
        ('config', 'top_k', '$.config.top_k', 'N/A'),
        ('config', 'abstain_threshold', '$.config.abstain_threshold', 'N/A')
    ) items(section, item, path, fallback)
)
SELECT run_id, section, item,
       CASE WHEN found IS NULL THEN fallback WHEN section <> 'config' THEN found END AS text_value,
       CASE WHEN section = 'config' THEN found::DOUBLE END AS number_value
FROM fields
UNION ALL
SELECT run_id, 'file', f.key, f.value, NULL
FROM (SELECT run_id, unnest(map_entries((doc -> 'input_files')::MAP(VARCHAR, VARCHAR))) AS f
      FROM described)
WHERE f.value IS NOT NULL
UNION ALL
SELECT run_id, 'metric', item, NULL, number_value
FROM (UNPIVOT (SELECT run_id, COLUMNS(* EXCLUDE run_id)::DOUBLE FROM measured)
      ON COLUMNS(* EXCLUDE run_id) INTO NAME item VALUE number_value)
"""

WORST_PREDICTIONS = f"""
SELECT row_number() OVER (ORDER BY source_code)::INT AS place, source_code,
       source_title[:50] AS source_title, array_to_string(predicted[:3], ', ') AS predicted,
       coalesce(array_to_string(target_codes[:3], ', '), 'None') AS ground_truth
FROM ({_LISTS_WITH_TITLES}) WHERE hit IS NULL QUALIFY place <= 20
"""

BEST_PREDICTIONS = f"""
SELECT row_number() OVER (ORDER BY score_of_match DESC, source_code)::INT AS place, source_code,
       source_title[:50] AS source_title, target_codes[1] AS first_true_code, matched_code,
       score_of_match, rank_of_match
FROM ({_LISTS_WITH_TITLES}) WHERE hit IS NOT NULL QUALIFY place <= 10
"""

FIRST_CORRECT_MATCH = f"""
SELECT run_id, source_code, matched_code AS target_code, rank_of_match AS rank,
       score_of_match AS score, hit::INT AS position
FROM ({lists(PREDICTIONS)})
"""

SOURCES_MISSING_IN_TRUTH = f"""
SELECT DISTINCT run_id, source_code
FROM ({PREDICTIONS}) ANTI JOIN ({TRUE_PAIRS}) USING (source_code)
"""

RANKING_QUALITY_CURVE = f"""
WITH cut AS (
    SELECT run_id, k, count(DISTINCT target_code) AS proposed,
           count(DISTINCT target_code) FILTER (correct) AS found,
           any_value(n_targets) AS n_targets, min(pos) FILTER (correct) AS hit
    FROM ({judged(PREDICTIONS)}) JOIN range(1, 11) cutoffs(k) ON pos <= k
    GROUP BY run_id, source_code, k
)
SELECT run_id, k::INT AS k, avg((found > 0)::INT) AS hit_rate,
       avg(found / proposed) AS precision_at_k, avg(coalesce(found / n_targets, 0)) AS recall_at_k,
       avg(coalesce(1 / hit, 0)) AS mrr
FROM cut GROUP BY run_id, k
"""

ABSTENTION_THRESHOLD_SWEEP = f"""
SELECT run_id, threshold_pct, count(*) FILTER (score >= threshold_pct / 100) AS n_answered,
       count(*) FILTER (score >= threshold_pct / 100 AND correct) AS n_correct,
       n_answered / count(*) AS answer_rate, n_correct / nullif(n_answered, 0) AS accuracy
FROM (SELECT *, unnest([1, 5, 10, 20, 30, 40, 50, 60, 70, 80, 90]) AS threshold_pct
      FROM ({judged(PREDICTIONS)}) WHERE pos = 1)
GROUP BY run_id, threshold_pct
"""

PROBABILITY_RELIABILITY = f"""
SELECT run_id, least(greatest(floor(probability * 10), 0), 9)::INT AS band, count(*) AS n_rows,
       avg(probability) AS mean_probability, avg(correct::INT) AS share_correct
FROM ({judged(PREDICTIONS)}) WHERE n_targets IS NOT NULL GROUP BY ALL
"""

RUN_REGRESSIONS = f"""
WITH aged AS (SELECT *, dense_rank() OVER (ORDER BY run_id DESC) AS age FROM ({lists(PREDICTIONS)}))
SELECT source_code, p.hit::INT AS previous_position, l.hit::INT AS latest_position,
       CASE WHEN p.age IS NULL THEN 'new' WHEN l.age IS NULL THEN 'dropped'
            WHEN coalesce(l.hit, 1e18) < coalesce(p.hit, 1e18) THEN 'better'
            WHEN coalesce(l.hit, 1e18) > coalesce(p.hit, 1e18) THEN 'worse'
            ELSE 'same' END AS change
FROM (FROM aged WHERE age = 1) l FULL JOIN (FROM aged WHERE age = 2) p USING (source_code)
"""

ERROR_BREAKDOWN = f"""
WITH reachable AS (
    SELECT source_code FROM ({TRUE_PAIRS}) JOIN ({TARGETS}) ON code = target_code
    WHERE code <> '' AND kind = 'category' AND title <> ''
), outcomes AS (
    SELECT run_id,
           CASE WHEN hit = 1 THEN 'top_hit' WHEN hit > 1 THEN 'ranked_low'
                WHEN n_targets IS NULL THEN 'unmapped'
                WHEN list_has_any([c FOR c IN predicted IF c <> ''],
                                  flatten([regexp_split_to_array(t, '[&/]') FOR t IN target_codes]))
                    THEN 'compound_member'
                WHEN source_code NOT IN (FROM reachable) THEN 'unreachable'
                ELSE 'not_proposed' END AS outcome
    FROM ({lists(PREDICTIONS)})
)
SELECT run_id, outcome, count(*) AS n_sources,
       count(*) / sum(count(*)) OVER (PARTITION BY run_id) AS share
FROM outcomes GROUP BY run_id, outcome
"""

TARGET_HUBNESS = f"""
SELECT target_code, count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS row_share,
       count(*) FILTER (rank = 1) AS n_first, count(DISTINCT source_code) AS n_sources,
       count(DISTINCT source_code) FILTER (correct) AS n_correct_sources
FROM ({judged(PREDICTIONS)}) GROUP BY target_code
"""

UNMAPPED_CONCEPTS = f"""
WITH pairs AS (FROM ({TRUE_PAIRS}) WHERE source_code <> '' AND target_code <> ''),
offered AS (FROM ({LATEST_RUN}) WHERE source_code <> '' AND target_code <> '' AND NOT abstain),
gaps AS (
    (SELECT 'source' AS side, code FROM source_concepts WHERE kind = 'category' AND code <> ''
     UNION
     SELECT 'target', code FROM target_tabulation WHERE class_kind = 'category' AND code <> '')
    EXCEPT (SELECT 'source', source_code FROM pairs UNION SELECT 'target', target_code FROM pairs)
)
SELECT side, code, count(DISTINCT partner) AS n_proposals, max(score) AS best_score
FROM gaps
LEFT JOIN (SELECT 'source' AS side, source_code AS code, target_code AS partner, score FROM offered
           UNION ALL SELECT 'target', target_code, source_code, score FROM offered)
    USING (side, code)
GROUP BY side, code
"""

MINE_ERROR_PATTERNS = rf"""
WITH RECURSIVE cases AS MATERIALIZED (
    SELECT hit, list_sort(list_distinct(
               regexp_extract_all({lowered("source_title")}, '[\pL\pM\pN]+'))) AS words
    FROM ({_LISTS_WITH_TITLES}) WHERE n_targets IS NOT NULL
), intersections AS (
    SELECT words AS shared FROM cases
    UNION SELECT list_sort(list_intersect(shared, words)) FROM intersections, cases
)
SELECT array_to_string(shared, ' ') AS pattern, count(*) AS total_source,
       count(hit) AS matched_source, count(hit) / count(*) AS coverage, coverage < 0.6 AS below_gate
FROM intersections JOIN cases ON list_has_all(words, shared) WHERE len(shared) > 0
GROUP BY shared HAVING count(*) >= 5 AND 1000 * count(*) >= (SELECT count(*) FROM cases)
"""
