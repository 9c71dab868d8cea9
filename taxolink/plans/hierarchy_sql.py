"""DuckDB statements for the plans in :mod:`taxolink.plans.hierarchy`."""

from taxolink.plans.common_sql import (
    LATEST_RUN,
    SOURCES,
    TARGETS,
    TRUE_PAIRS,
    judged,
    last_rows,
    lists,
)
from taxolink.plans.ingest_sql import RESOLVE_PARENT_CODES
from taxolink.plans.jobs_sql import PUBLISH_CROSSWALK


def _hierarchy_paths_sql(nodes_sql: str) -> str:
    """Build a recursive query for each node's ancestor path, chapter, depth and status.

    ``nodes_sql`` must select ``node``, ``kind``, ``parent`` and ``is_root``.
    """
    return f"""
    WITH RECURSIVE nodes AS MATERIALIZED ({nodes_sql}), steps AS (
        SELECT node, kind, [node] AS path, parent, is_root,
               CASE WHEN kind = 'chapter' THEN node END AS chapter
        FROM nodes
        UNION ALL
        SELECT s.node, s.kind, list_append(s.path, n.node), n.parent, n.is_root,
               coalesce(s.chapter, CASE WHEN n.kind = 'chapter' THEN n.node END)
        FROM steps s JOIN nodes n ON n.node = s.parent WHERE NOT list_contains(s.path, n.node)
    )
    SELECT node, kind, path, chapter, (len(path) - 1)::INT AS depth,
           CASE WHEN is_root THEN 'rooted' WHEN list_contains(path, parent) THEN 'cycle'
                ELSE 'orphan' END AS status
    FROM steps QUALIFY row_number() OVER (PARTITION BY node ORDER BY len(path) DESC) = 1
    """


SOURCE_PATHS = _hierarchy_paths_sql(f"""
SELECT code AS node, kind, parent_code AS parent, coalesce(parent_code, '') = '' AS is_root
FROM ({last_rows(SOURCES, "code")})
""")

TARGET_PATHS = _hierarchy_paths_sql(f"""
SELECT t.row_no AS node, t.kind, p.row_no AS parent, t.parent_uri = '' AS is_root
FROM ({TARGETS}) t
LEFT JOIN ({last_rows(TARGETS, "foundation_uri")}) p ON p.foundation_uri = t.parent_uri
""")

_COMPLETE_PAIRS = f"FROM ({TRUE_PAIRS}) WHERE source_code <> '' AND target_code <> ''"

_TARGET_PATHS_BY_CODE = f"""
SELECT t.code, w.* FROM ({last_rows(TARGETS, "code")}) t JOIN ({TARGET_PATHS}) w ON node = row_no
"""

SOURCE_HIERARCHY = f"""
SELECT node AS code, status, path, depth, chapter AS chapter_code FROM ({SOURCE_PATHS})
"""

TARGET_HIERARCHY = f"""
WITH walks AS ({TARGET_PATHS})
SELECT row_no, code, status, depth, chapter AS chapter_row, visits - 1 AS n_descendants
FROM ({TARGETS}) JOIN walks ON node = row_no
JOIN (SELECT row_no, count(*) AS visits
      FROM (SELECT unnest(path) AS row_no FROM walks) GROUP BY ALL)
    USING (row_no)
"""

SUBTREE_ACCURACY = f"""
WITH walks AS ({SOURCE_PATHS})
SELECT code, kind, count(*) AS total_source, count(hit) / count(*) AS coverage,
       count(*) FILTER (hit = 1) / count(*) AS exact_match_top1,
       count(*) FILTER (hit <= 10) / count(*) AS exact_match_top10,
       coverage < 0.6 OR exact_match_top10 < 0.7 AS below_gate
FROM (SELECT hit, unnest(path) AS code FROM ({lists(LATEST_RUN)}) JOIN walks ON node = source_code)
JOIN walks ON node = code
WHERE kind IN ('chapter', 'block') GROUP BY code, kind
"""

CHAPTER_CONFUSION = f"""
SELECT coalesce(s.chapter, '') AS source_chapter,
       coalesce(c.title_normalized, '') AS target_chapter, count(*) AS n_sources,
       count(n_targets) AS n_mapped, count(*) FILTER (correct) AS n_correct
FROM ({judged(LATEST_RUN)}) p
LEFT JOIN ({SOURCE_PATHS}) s ON s.node = p.source_code
LEFT JOIN ({_TARGET_PATHS_BY_CODE}) t ON t.code = p.target_code
LEFT JOIN ({TARGETS}) c ON c.row_no = t.chapter
WHERE pos = 1 GROUP BY ALL
"""

NEAR_MISS_DISTANCES = f"""
WITH wrong AS (FROM ({judged(LATEST_RUN)}) WHERE pos = 1 AND NOT correct AND n_targets > 0),
ancestors AS (
    SELECT code, unnest(path) AS ancestor, unnest(range(len(path))) AS links
    FROM ({_TARGET_PATHS_BY_CODE}) WHERE status = 'rooted'
), nearest AS (
    SELECT w.source_code, t.target_code AS nearest_true_code, (a.links + b.links)::INT AS distance
    FROM wrong w JOIN ({TRUE_PAIRS}) t USING (source_code)
    JOIN ancestors a ON a.code = w.target_code
    JOIN ancestors b ON b.code = t.target_code AND b.ancestor = a.ancestor
    QUALIFY row_number() OVER (PARTITION BY w.source_code ORDER BY distance, t.target_code) = 1
)
SELECT source_code, target_code AS predicted_code, nearest_true_code, distance
FROM wrong LEFT JOIN nearest USING (source_code)
"""

INHERIT_MAPPINGS = f"""
WITH mapped AS (
    SELECT source_code AS ancestor_code, list(target_code ORDER BY target_code) AS targets
    FROM ({_COMPLETE_PAIRS}) GROUP BY ALL
), unmapped AS (
    SELECT node AS code, path FROM ({SOURCE_PATHS})
    WHERE kind = 'category' AND node NOT IN (SELECT ancestor_code FROM mapped)
), nearest AS (
    FROM (SELECT code, unnest(path) AS ancestor_code, unnest(range(len(path)))::INT AS n_steps
          FROM unmapped) JOIN mapped USING (ancestor_code)
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY n_steps) = 1
)
SELECT code, ancestor_code, n_steps, coalesce(targets, []) AS target_codes
FROM unmapped LEFT JOIN nearest USING (code)
"""

MAPPING_COMPONENTS = f"""
WITH RECURSIVE pairs AS ({_COMPLETE_PAIRS}), links AS MATERIALIZED (
    SELECT 'source' AS side, source_code AS code, 'target' AS to_side, target_code AS to_code
    FROM pairs
    UNION ALL SELECT 'target', target_code, 'source', source_code FROM pairs
), reach AS (
    SELECT source_code AS origin, 'source' AS side, source_code AS code FROM pairs
    UNION SELECT origin, to_side, to_code FROM reach JOIN links USING (side, code)
)
SELECT *, count(*) FILTER (side = 'source') OVER same AS n_sources,
       count(*) FILTER (side = 'target') OVER same AS n_targets,
       CASE WHEN n_sources = 1 AND n_targets = 1 THEN 'one_to_one' WHEN n_sources = 1 THEN 'split'
            WHEN n_targets = 1 THEN 'merge' ELSE 'many_to_many' END AS shape
FROM (SELECT side, code, min(origin) AS component FROM reach GROUP BY side, code)
WINDOW same AS (PARTITION BY component)
"""

PROPAGATE_SCORES = f"""
WITH RECURSIVE candidates AS MATERIALIZED (
    SELECT source_code, target_code, s.parent_code AS source_parent,
           t.parent_code AS target_parent, max(score) AS base_score
    FROM ({LATEST_RUN})
    LEFT JOIN ({last_rows(SOURCES, "code")}) s ON s.code = source_code
    LEFT JOIN ({last_rows(RESOLVE_PARENT_CODES, "code")}) t ON t.code = target_code
    WHERE source_code <> '' AND target_code <> '' GROUP BY ALL
), blended AS (
    SELECT *, 0 AS step, base_score AS score FROM candidates
    UNION ALL
    SELECT c.* EXCLUDE (step, score), c.step + 1, 0.7 * c.base_score + 0.3 * coalesce(p.score, 0)
    FROM blended c
    LEFT JOIN blended p ON p.source_code = c.source_parent AND p.target_code = c.target_parent
    WHERE c.step < 5
)
SELECT source_code, target_code, base_score, score,
       row_number() OVER (PARTITION BY source_code
                          ORDER BY round(score, 9) DESC, target_code)::INT AS rank
FROM blended WHERE step = 5
"""

AUDIT_CROSSWALK_HIERARCHY = f"""
WITH pairs AS MATERIALIZED (
    SELECT source_code, target_code, origin, path FROM ({PUBLISH_CROSSWALK})
    LEFT JOIN (FROM ({_TARGET_PATHS_BY_CODE}) WHERE status = 'rooted') ON code = target_code
), anchors AS (
    SELECT node AS source_code, arg_min(ancestor, steps) AS anchor_code
    FROM (SELECT node, unnest(path) AS ancestor, generate_subscripts(path, 1) AS steps
          FROM ({SOURCE_PATHS}))
    WHERE steps > 1 AND ancestor IN (SELECT source_code FROM pairs WHERE path IS NOT NULL)
    GROUP BY node
)
SELECT p.source_code, p.target_code, p.origin, anchor_code,
       CASE WHEN p.path IS NULL THEN 'unplaced' WHEN anchor_code IS NULL THEN 'no_anchor'
            WHEN bool_or(list_contains(p.path, e.path[1])) THEN 'consistent'
            WHEN bool_or(list_contains(e.path, p.path[1])) THEN 'inverted'
            WHEN bool_or(p.path[-1] = e.path[-1]) THEN 'other_branch'
            ELSE 'other_tree' END AS status
FROM pairs p LEFT JOIN anchors USING (source_code)
LEFT JOIN pairs e ON e.source_code = anchor_code
GROUP BY p.source_code, p.target_code, p.origin, anchor_code, p.path
"""
