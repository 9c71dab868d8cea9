"""Connected components of codes in the many-to-many official mapping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, least, when

from taxolink.operators import truth
from taxolink.operators.concepts import SOURCE, TARGET, union_taxonomies
from taxolink.operators.skew import split_join
from taxolink.runtime import materialize


def _relabel(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its leader, leaving nodes without one unchanged."""
    joined = split_join(df, leaders.toDF(column, "_leader"), [column], "left")
    return joined.withColumn(column, coalesce("_leader", column)).select(*df.columns)


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Choose a leader (representative) for each node.

    The leader is the node's minimum-hash neighbour or that neighbour's own minimum-hash neighbour,
    whichever has the lower hash.
    """
    neighbour = expr(f"struct(xxhash64({seed}, other) AS lot, other AS node)")
    first_hop = (
        edges.selectExpr("stack(2, a, b, b, a) AS (node, other)")
        .groupBy("node")
        .agg(F.min(neighbour).alias("first"))
    )
    second_hop = first_hop.toDF("via", "second")
    both_hops = split_join(
        first_hop.withColumn("via", col("first.node")), second_hop, ["via"]
    )
    return both_hops.select("node", least("first", "second").node.alias("leader"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node in the ``(a, b)`` edges with its component's ``leader``, ignoring self-loops.

    Applies randomized contraction (based on Bögeholz, Brand and Todor, ICDE 2020) until no
    edges remain. A path shrinks by a constant factor per iteration, a star contracts in a single
    iteration, and adjacency lists are never collected.
    """
    contractions = []
    while not (edges := materialize(edges.where("a != b").distinct())).isEmpty():
        leaders = materialize(_choose_leaders(edges, seed=len(contractions)))
        contractions.append(leaders)
        edges = _relabel(_relabel(edges, "a", leaders), "b", leaders)

    components = contractions.pop() if contractions else edges.toDF("node", "leader")
    for leaders in reversed(contractions):
        components = _relabel(leaders, "leader", components)
    return components


def mapping_components(mapping: DataFrame) -> DataFrame:
    """Return each mapped code's connected component and its cardinality type (``shape``).

    A component is identified by its smallest source code.
    """
    pairs = materialize(truth.distinct_code_pairs(truth.filter_complete_pairs(mapping)))
    # A target is in the same component as its smallest source, so the graph only needs source nodes.
    min_sources = pairs.groupBy("target_code").agg(F.min("source_code").alias("leader"))
    with_min_source = split_join(pairs, min_sources, ["target_code"])
    edges = with_min_source.selectExpr("source_code AS a", "leader AS b")
    nodes = union_taxonomies(
        pairs.selectExpr("source_code AS code", "source_code AS leader").distinct(),
        min_sources.withColumnRenamed("target_code", "code"),
        "code",
        "leader",
    )
    nodes = materialize(_relabel(nodes, "leader", connected_components(edges)))
    side = col("side")
    component_stats = nodes.groupBy("leader").agg(
        F.min(when(side == SOURCE, col("code"))).alias("component"),
        count_if(side == SOURCE).alias("n_sources"),
        count_if(side == TARGET).alias("n_targets"),
    )
    return split_join(nodes, component_stats, ["leader"]).selectExpr(
        "side",
        "code",
        "component",
        "n_sources",
        "n_targets",
        """CASE WHEN n_sources = 1 AND n_targets = 1 THEN 'one_to_one'
                WHEN n_sources = 1 THEN 'split'
                WHEN n_targets = 1 THEN 'merge'
                ELSE 'many_to_many' END AS shape""",
    )
