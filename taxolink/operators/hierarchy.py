"""Resolve parent pointers into ancestor paths and run hierarchy-based analyses.

A concept's *path* starts at the concept and follows its parents. Its status is ``rooted`` if it
ends at a concept without a parent, ``orphan`` if it ends at one whose parent is unknown, and
``cycle`` if it would visit a concept twice.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    posexplode,
)

from taxolink.functions.scores import quantize_score
from taxolink.operators import evaluation, truth
from taxolink.operators.concepts import (
    BLOCK,
    CATEGORY,
    CHAPTER,
    get_latest_rows,
    resolve_parent_codes,
    with_target_parent,
)
from taxolink.operators.predictions import candidate_pairs, get_first_predictions
from taxolink.operators.skew import first_per_key, rank_per_group, split_join
from taxolink.runtime import materialize
from taxolink.schemas import CODE_PAIR
from taxolink.settings import DEFAULT_GATES, QualityGates

# Number of joins between checkpoints. Each pass multiplies the path length by this value plus one.
_JUMPS_PER_PASS = 3


def _jump_pointers(paths: DataFrame, known_paths: DataFrame) -> DataFrame:
    """Extend each unresolved path with the known path of its next node."""
    next_paths = known_paths.selectExpr(
        "node AS via", "struct(path, chapter, next, status) AS ahead"
    )
    # Resolved paths join on their own node and ignore the result, which avoids join key skew.
    keyed = paths.withColumn("via", expr("IF(status IS NULL, next, node)"))
    joined = split_join(keyed, next_paths, ["via"], "left")
    return joined.selectExpr(
        "node",
        "IF(status IS NULL, array_union(path, ahead.path), path) AS path",
        "IF(status IS NULL, coalesce(chapter, ahead.chapter), chapter) AS chapter",
        "IF(status IS NULL, ahead.next, next) AS next",
        """coalesce(status, ahead.status,
                    IF(array_contains(path, ahead.next), 'cycle', NULL)) AS status""",
    )


def walk_parents(nodes: DataFrame) -> DataFrame:
    """Resolve ancestor paths of any depth by pointer jumping, in O(log depth) passes.

    ``nodes`` has ``node``, ``is_chapter``, ``is_root`` and ``parent``, which is null unless it
    references an existing node. The result has each node's ``path``, its ``status`` and the first
    ``chapter`` on the path. Only internal nodes are iterated; leaves are resolved in a final step.
    """
    initial_paths = materialize(
        nodes.selectExpr(
            "node",
            "array(node) AS path",
            "IF(is_chapter, node, NULL) AS chapter",
            "parent AS next",
            """CASE WHEN is_root THEN 'rooted' WHEN parent IS NULL THEN 'orphan'
                    WHEN parent = node THEN 'cycle' END AS status""",
        )
    )
    parents = initial_paths.selectExpr("next AS node").distinct()
    active_paths = materialize(initial_paths.join(parents, "node", "semi"))
    resolved = active_paths.limit(0)
    while not (unresolved := active_paths.where("status IS NULL")).isEmpty():
        resolved = resolved.unionByName(active_paths.where("status IS NOT NULL"))
        known_paths = resolved.unionByName(unresolved)
        for _ in range(_JUMPS_PER_PASS):
            unresolved = _jump_pointers(unresolved, known_paths)
        active_paths = materialize(unresolved)
    return _jump_pointers(initial_paths, resolved.unionByName(active_paths)).drop(
        "next"
    )


def build_source_tree(sources: DataFrame) -> DataFrame:
    """Return kind, status, path, depth and chapter for each non-blank source code's latest row."""
    concepts = materialize(get_latest_rows(sources, "code", "kind", "parent_code"))
    parent_lookup = concepts.selectExpr("code AS parent_code", "code AS parent")
    nodes = split_join(concepts, parent_lookup, ["parent_code"], "left").selectExpr(
        "code AS node",
        "parent",
        f"kind = '{CHAPTER}' AS is_chapter",
        "coalesce(parent_code, '') = '' AS is_root",
    )
    paths = walk_parents(nodes).selectExpr(
        "node AS code",
        "status",
        "path",
        "size(path) - 1 AS depth",
        "chapter AS chapter_code",
    )
    return materialize(paths.join(concepts.select("code", "kind"), "code"))


def build_target_tree(targets: DataFrame) -> DataFrame:
    """Return code, status, path of row numbers, depth and chapter row for each target row."""
    nodes = with_target_parent(targets, "row_no", "parent").selectExpr(
        "row_no AS node",
        "parent",
        f"kind = '{CHAPTER}' AS is_chapter",
        "parent_uri = '' AS is_root",
    )
    paths = walk_parents(nodes).selectExpr(
        "node AS row_no",
        "status",
        "path",
        "size(path) - 1 AS depth",
        "chapter AS chapter_row",
    )
    return materialize(paths.join(targets.select("row_no", "code"), "row_no"))


def with_descendant_counts(tree: DataFrame, node_col: str) -> DataFrame:
    """Add ``n_descendants``, the number of other nodes whose paths contain each node."""
    grouped_by_node = tree.select(explode("path").alias(node_col)).groupBy(node_col)
    return tree.join(
        grouped_by_node.agg((count("*") - 1).alias("n_descendants")), node_col
    )


def subtree_accuracy(
    verdicts: DataFrame, tree: DataFrame, gates: QualityGates = DEFAULT_GATES
) -> DataFrame:
    """Compute one run's accuracy for each chapter and block of the source tree."""
    paths = tree.selectExpr("code AS source_code", "path")
    memberships = verdicts.join(paths, "source_code").withColumn(
        "code", explode("path")
    )
    subtree_roots = tree.where(col("kind").isin(CHAPTER, BLOCK)).select("code", "kind")
    subtree_metrics = subtree_roots.join(
        evaluation.metrics(memberships, ["code"]), "code"
    ).select(
        "code",
        "kind",
        "total_source",
        "coverage",
        "exact_match_top1",
        "exact_match_top10",
    )
    return evaluation.with_gate_flag(subtree_metrics, gates)


def chapter_confusion_matrix(
    run: DataFrame,
    mapping: DataFrame,
    source_tree: DataFrame,
    target_tree: DataFrame,
    targets: DataFrame,
) -> DataFrame:
    """Count top-1 predictions by source chapter code and target chapter title."""
    source_chapters = source_tree.selectExpr("code AS source_code", "chapter_code")
    target_chapters = get_latest_rows(target_tree, "code", "chapter_row")
    top1 = evaluation.mark_mapped(
        evaluation.mark_correct(get_first_predictions(run), mapping), mapping
    )
    top1 = top1.join(source_chapters, "source_code", "left")
    top1 = top1.withColumnRenamed("target_code", "code")
    top1 = split_join(top1, target_chapters, ["code"], "left")
    chapter_titles = targets.where(col("kind") == CHAPTER).selectExpr(
        "row_no AS chapter_row", "title_normalized"
    )
    return (
        split_join(top1, chapter_titles, ["chapter_row"], "left")
        .groupBy(
            expr("coalesce(chapter_code, '') AS source_chapter"),
            expr("coalesce(title_normalized, '') AS target_chapter"),
        )
        .agg(
            count("*").alias("n_sources"),
            count_if("is_mapped").alias("n_mapped"),
            count_if("is_correct").alias("n_correct"),
        )
    )


def near_miss_distances(
    run: DataFrame, mapping: DataFrame, tree: DataFrame
) -> DataFrame:
    """Find the nearest true target and its tree distance for each incorrect top-1 prediction.

    For two paths with the same root, the number of edges between the concepts equals the size of
    the paths' symmetric difference.
    """
    rooted_paths = get_latest_rows(tree, "code", "status", "path").where(
        "status = 'rooted'"
    )
    rooted_paths = materialize(rooted_paths.select("code", "path"))
    incorrect = evaluation.mark_correct(get_first_predictions(run), mapping).where(
        "NOT is_correct"
    )
    incorrect = incorrect.selectExpr("source_code", "target_code AS predicted_code")
    incorrect = split_join(
        incorrect,
        rooted_paths.toDF("predicted_code", "start"),
        ["predicted_code"],
        "left",
    )
    path_pairs = split_join(
        truth.distinct_code_pairs(mapping), incorrect, ["source_code"]
    )
    path_pairs = split_join(
        path_pairs, rooted_paths.toDF("target_code", "goal"), ["target_code"], "left"
    )
    nearest_expr = """min(IF(element_at(start, -1) = element_at(goal, -1),
                        struct(size(start) + size(goal) - 2 * size(array_intersect(start, goal))
                               AS distance, target_code),
                        NULL)) AS nearest"""
    return (
        path_pairs.groupBy("source_code", "predicted_code")
        .agg(expr(nearest_expr))
        .selectExpr(
            "source_code",
            "predicted_code",
            "nearest.target_code AS nearest_true_code",
            "nearest.distance",
        )
    )


def inherit_mappings(tree: DataFrame, mapping: DataFrame) -> DataFrame:
    """Assign each unmapped source category the official targets of its nearest mapped ancestor."""
    official_pairs = truth.filter_complete_pairs(mapping)
    mapped_codes = official_pairs.selectExpr(
        "source_code AS ancestor_code", "true AS is_mapped"
    ).distinct()
    path_nodes = (
        tree.where(col("kind") == CATEGORY)
        .join(mapped_codes.selectExpr("ancestor_code AS code"), "code", "anti")
        .select("code", posexplode("path").alias("n_steps", "ancestor_code"))
    )
    nearest_ancestors = materialize(
        split_join(path_nodes, mapped_codes, ["ancestor_code"], "left")
        .groupBy("code")
        .agg(
            expr("min(IF(is_mapped, struct(n_steps, ancestor_code), NULL)) AS nearest")
        )
        .select("code", "nearest.*")
    )
    ancestor_codes = nearest_ancestors.selectExpr(
        "ancestor_code AS source_code"
    ).distinct()
    truth_index = truth.ground_truth_index(
        split_join(official_pairs, ancestor_codes, ["source_code"], "semi")
    )
    truth_index = truth_index.withColumnRenamed("source_code", "ancestor_code")
    return split_join(
        nearest_ancestors, truth_index, ["ancestor_code"], "left"
    ).selectExpr(
        "code",
        "ancestor_code",
        "n_steps",
        "coalesce(target_codes, array()) AS target_codes",
    )


def audit_crosswalk(
    crosswalk: DataFrame, source_tree: DataFrame, target_tree: DataFrame
) -> DataFrame:
    """Classify each pair by its target's position relative to the targets of its source's anchor.

    The *anchor* is the source's nearest ancestor with a rooted target. A pair is ``consistent`` if
    its target is at or below one of the anchor's targets. Otherwise it is ``inverted`` (above one),
    ``other_branch`` (elsewhere in the same tree) or ``other_tree``. Pairs without a rooted target
    are ``unplaced``, and the remaining pairs without an anchor are ``no_anchor``.

    Each pair's path is joined to the deduplicated nodes of the anchor's target paths. This avoids
    a Cartesian product when an anchor has both many targets and many pairs below it.
    """
    rooted_paths = get_latest_rows(target_tree, "code", "status", "path").where(
        "status = 'rooted'"
    )
    rooted_paths = rooted_paths.selectExpr("code AS target_code", "path")
    pairs = crosswalk.select(*CODE_PAIR, "origin")
    pairs = materialize(split_join(pairs, rooted_paths, ["target_code"], "left"))
    path_nodes = pairs.select(*CODE_PAIR, posexplode("path").alias("steps", "node"))
    anchor_nodes = path_nodes.groupBy(
        col("source_code").alias("anchor_code"), "node"
    ).agg(bool_or(col("steps") == 0).alias("is_target"))

    ancestors = source_tree.selectExpr(
        "code AS source_code", "posexplode(path) AS (steps, anchor_code)"
    ).where("steps > 0")
    eligible_anchors = (
        pairs.where("path IS NOT NULL")
        .selectExpr("source_code AS anchor_code")
        .distinct()
    )
    anchors = split_join(ancestors, eligible_anchors, ["anchor_code"], "semi")
    anchors = materialize(
        first_per_key(anchors, ["source_code"], ["steps"]).drop("steps")
    )

    relation_expr = """CASE WHEN bool_or(is_target) THEN 'consistent' WHEN min(steps) = 0 THEN 'inverted'
        ELSE 'other_branch' END AS relation"""
    relations = (
        split_join(
            split_join(path_nodes, anchors, ["source_code"]),
            anchor_nodes,
            ["anchor_code", "node"],
        )
        .groupBy(*CODE_PAIR)
        .agg(expr(relation_expr))
    )
    anchored_pairs = split_join(pairs, anchors, ["source_code"], "left")
    return anchored_pairs.join(relations, CODE_PAIR, "left").selectExpr(
        *CODE_PAIR,
        "origin",
        "anchor_code",
        """CASE WHEN path IS NULL THEN 'unplaced' WHEN anchor_code IS NULL THEN 'no_anchor'
                ELSE coalesce(relation, 'other_tree') END AS status""",
    )


def with_parent_codes(
    pairs: DataFrame, sources: DataFrame, targets: DataFrame
) -> DataFrame:
    """Add ``source_parent`` and ``target_parent``, the parent codes of both sides of each pair."""
    for side, concepts in (
        ("source", sources),
        ("target", resolve_parent_codes(targets)),
    ):
        parents = get_latest_rows(concepts, "code", "parent_code")
        code_col = f"{side}_code"
        pairs = split_join(
            pairs, parents.toDF(code_col, f"{side}_parent"), [code_col], "left"
        )
    return pairs


def propagate_scores(
    run: DataFrame,
    sources: DataFrame,
    targets: DataFrame,
    parent_weight: float = 0.3,
    levels: int = 5,
) -> DataFrame:
    """Re-rank a run, boosting pairs whose parent pair is also a candidate.

    Each of the ``levels`` iterations computes a weighted average of a pair's base score and its
    parent pair's previous score, which is 0 if the parent pair is not a candidate.
    """
    parent_keys = ["source_parent", "target_parent"]
    pairs = materialize(
        with_parent_codes(candidate_pairs(run, "base_score"), sources, targets)
    )

    def blend_scores(children: DataFrame, previous_scores: DataFrame) -> DataFrame:
        parent_scores = previous_scores.select(*CODE_PAIR, "score").toDF(
            *parent_keys, "inherited"
        )
        base_score = col("base_score")
        parent_score = coalesce("inherited", lit(0.0))
        score = (1 - parent_weight) * base_score + parent_weight * parent_score
        joined = split_join(children, parent_scores, parent_keys, "left")
        return joined.select(*CODE_PAIR, "base_score", score.alias("score"))

    # Before the final iteration, only the few pairs that are parents of a candidate need scoring.
    referenced_parents = pairs.select(*parent_keys).distinct().toDF(*CODE_PAIR)
    parent_pairs = materialize(pairs.join(referenced_parents, CODE_PAIR, "semi"))
    scores = pairs.select(*CODE_PAIR, "base_score", col("base_score").alias("score"))
    for remaining in reversed(range(levels)):
        scores = blend_scores(parent_pairs if remaining else pairs, scores)
    order = [quantize_score().desc(), "target_code"]
    ranked = rank_per_group(materialize(scores), ["source_code"], order)
    return ranked.select(*CODE_PAIR, "base_score", "score", "rank")
