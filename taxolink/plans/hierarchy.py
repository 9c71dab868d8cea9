"""Plans that analyze the structure of both taxonomies and the mapping between them."""

from pyspark.sql import DataFrame, SparkSession

from taxolink.operators import components, evaluation, hierarchy
from taxolink.plans.jobs import publish_crosswalk
from taxolink.runtime import run_concurrently
from taxolink.sources.tables import Tables


def source_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source code's path, depth, chapter and status (rooted, orphan or cycle)."""
    tree = hierarchy.build_source_tree(Tables(spark, data_dir).sources)
    return tree.select("code", "status", "path", "depth", "chapter_code")


def target_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each target row's depth, chapter, descendant count and orphan or cycle status."""
    tree = hierarchy.build_target_tree(Tables(spark, data_dir).targets)
    return hierarchy.with_descendant_counts(tree, "row_no").select(
        "row_no", "code", "status", "depth", "chapter_row", "n_descendants"
    )


def subtree_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the latest run's accuracy per source chapter and block against the quality gates."""
    tables = Tables(spark, data_dir)
    evaluated_lists = evaluation.evaluate_lists(tables.latest_run, tables.mapping)
    return hierarchy.subtree_accuracy(
        evaluated_lists, hierarchy.build_source_tree(tables.sources)
    )


def chapter_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the latest run's total and correct top predictions by source and target chapter."""
    tables = Tables(spark, data_dir)
    trees = run_concurrently(
        spark,
        lambda: hierarchy.build_source_tree(tables.sources),
        lambda: hierarchy.build_target_tree(tables.targets),
    )
    return hierarchy.chapter_confusion_matrix(
        tables.latest_run, tables.mapping, *trees, tables.targets
    )


def near_miss_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the tree distance to a true target for the latest run's incorrect top predictions."""
    tables = Tables(spark, data_dir)
    tree = hierarchy.build_target_tree(tables.targets)
    return hierarchy.near_miss_distances(tables.latest_run, tables.mapping, tree)


def inherit_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each unmapped source category the targets of its nearest mapped ancestor."""
    tables = Tables(spark, data_dir)
    return hierarchy.inherit_mappings(
        hierarchy.build_source_tree(tables.sources), tables.mapping
    )


def audit_crosswalk_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each published target is in the subtree that its source's ancestor maps to."""
    tables = Tables(spark, data_dir)
    inputs = run_concurrently(
        spark,
        lambda: publish_crosswalk(spark, data_dir),
        lambda: hierarchy.build_source_tree(tables.sources),
        lambda: hierarchy.build_target_tree(tables.targets),
    )
    return hierarchy.audit_crosswalk(*inputs)


def mapping_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the official mapping's connected components and classify them by cardinality."""
    return components.mapping_components(Tables(spark, data_dir).mapping)


def propagate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-rank the latest run, boosting pairs whose ancestors also match."""
    tables = Tables(spark, data_dir)
    return hierarchy.propagate_scores(tables.latest_run, tables.sources, tables.targets)
