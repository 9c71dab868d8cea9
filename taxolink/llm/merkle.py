"""Build a Merkle tree (Merkle, CRYPTO 1987) over a corpus and verify a copy row by row.

Each source has its own tree with one leaf per row, and the roots of those trees are the leaves of
a top-level tree. A tree is partitioned into *superblocks*, subtrees of bounded size whose roots are
the nodes of the next *tier*. The bottom-up pass emits only the root of each superblock. The
top-down pass cogroups a superblock's nodes with the single row holding that root's proof (the
outer proof). One task then rebuilds the subtree, concatenates the inner and outer proofs, and
recomputes the root for each leaf being verified.
"""

import hashlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    expr,
    length,
    lit,
    octet_length,
    overlay,
    sha2,
    struct,
    zip_with,
)

from taxolink.llm.columns import quoted_col
from taxolink.operators.skew import row_number_per_group
from taxolink.runtime import materialize, task_count, materialize_as_parquet

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# A block root carries its superblock's key so that its proof can be joined back later.
_BLOCK_ROOTS_SCHEMA = "inner_tree string, inner_block long, digest string"
_PROOF_SCHEMA = "siblings array<string>, places array<int>, subroot string, root string"


def leaf_digest(*fields: Column) -> Column:
    """Return the SHA-256 of the fields, each encoded as ``<byte count>:<text>`` (null as ``-``)."""
    texts = (field.cast("string") for field in fields)
    prefixed = (
        concat(octet_length(text).cast("string"), lit(":"), text) for text in texts
    )
    return sha2(concat(*(coalesce(text, lit("-")) for text in prefixed)), 256)


def folded_root(leaf: Column, siblings: Column | str, places: Column | str) -> Column:
    """Recompute the root from a leaf and its stored proof, without reading any other row."""

    def hash_parent(node: Column, step: Column) -> Column:
        return sha2(
            overlay(step["others"], node, step["place"] * length(node) + 1, 0), 256
        )

    steps = zip_with(
        siblings,
        places,
        lambda digests, index: struct(digests.alias("others"), index.alias("place")),
    )
    return aggregate(steps, leaf, hash_parent)


def _sha256_hex(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _fold_proof(node: str, siblings: Sequence[str], places: Sequence[int]) -> str:
    for digests, index in zip(siblings, places):
        node = _sha256_hex(
            digests[: index * len(node)] + node + digests[index * len(node) :]
        )
    return node


@dataclass(frozen=True)
class TreeShape:
    """Tree layout: ``arity`` consecutive nodes per parent and ``block_levels`` levels per task.

    The superblock size, ``arity ** block_levels``, only controls partitioning: changing
    ``block_levels`` does not affect any digest.
    """

    arity: int = 3
    block_levels: int = 8

    def __post_init__(self):
        if self.arity < 2 or self.block_levels < 1:
            raise ValueError(
                "a node needs at least two children, and a superblock one level"
            )

    def superblocks(self, nodes_df: DataFrame) -> GroupedData:
        """Group nodes by ``tree`` and by the superblock that contains their ``position``."""
        block = expr(f"position div {self.arity**self.block_levels}")
        return _group_by_block(nodes_df.withColumn("block", block))

    def levels(self, nodes_pdf: pd.DataFrame) -> list[list[str]]:
        """Return a superblock's digests level by level, from its sorted nodes up to its root.

        A tree's first superblock is either full or the entire tree. Later superblocks are always
        built to full height, because a trailing group of one node is hashed like any other group.
        """
        levels = [nodes_pdf["digest"].tolist()]
        min_height = self.block_levels * nodes_pdf["block"].any()
        while len(level := levels[-1]) > 1 or len(levels) <= min_height:
            starts = range(0, len(level), self.arity)
            levels.append(
                [_sha256_hex("".join(level[i : i + self.arity])) for i in starts]
            )
        return levels

    def proofs(
        self, nodes_pdf: pd.DataFrame, outer_proof: pd.Series
    ) -> dict[str, list]:
        """Return each node's ``siblings`` and ``places`` in the block, then the outer proof's."""
        siblings, places = [list(outer_proof["siblings"])], [
            outer_proof["places"].tolist()
        ]
        for level in reversed(self.levels(nodes_pdf)[:-1]):
            positions = [divmod(index, self.arity) for index in range(len(level))]
            level_siblings = (
                level[index - offset : index]
                + level[index + 1 : index - offset + self.arity]
                for index, (_, offset) in enumerate(positions)
            )
            siblings = [
                ["".join(digests), *siblings[parent]]
                for digests, (parent, _) in zip(level_siblings, positions)
            ]
            places = [[offset, *places[parent]] for parent, offset in positions]
        return {"siblings": siblings, "places": places}


def _group_by_block(df: DataFrame) -> GroupedData:
    partitioned_df = df.toDF(*df.columns).repartition(
        task_count(df.sparkSession), "tree", "block"
    )
    return partitioned_df.groupBy("tree", "block")


def _with_position(nodes_df: DataFrame, order_cols: list[str]) -> DataFrame:
    numbered_df = row_number_per_group(nodes_df, ["tree"], order_cols, "position")
    return numbered_df.withColumn("position", col("position") - 1)


def _build_tiers(
    nodes_df: DataFrame, shape: TreeShape
) -> tuple[list[DataFrame], DataFrame]:
    """Build the trees bottom-up and return their tiers, lowest first, and each tree's root."""

    def compute_block_root(block_pdf: pd.DataFrame) -> pd.DataFrame:
        (digest,) = shape.levels(block_pdf.sort_values("position"))[-1]
        return (
            block_pdf[["tree", "block"]]
            .head(1)
            .add_prefix("inner_")
            .assign(digest=digest)
        )

    tiers = [nodes_df]
    while True:
        digests_df = tiers[-1].select("tree", "position", "digest")
        block_roots_df = materialize(
            shape.superblocks(digests_df).applyInPandas(
                compute_block_root, _BLOCK_ROOTS_SCHEMA
            )
        )
        if block_roots_df.where("inner_block > 0").isEmpty():
            return tiers, block_roots_df
        tiers.append(
            block_roots_df.selectExpr(
                "inner_tree AS tree", "inner_block AS position", "*"
            )
        )


def _propagate_proofs(
    nodes_df: DataFrame, block_roots_df: DataFrame, shape: TreeShape
) -> DataFrame:
    """Add proofs to the nodes of a tier by extending the proofs of their superblock roots.

    If the nodes have a ``received`` digest, it is replaced by the root recomputed from its proof.
    """

    def add_proofs(block_pdf: pd.DataFrame, root_pdf: pd.DataFrame) -> pd.DataFrame:
        block_pdf = block_pdf.sort_values("position")
        outer_proof = root_pdf.iloc[0]
        block_pdf = block_pdf.assign(
            **shape.proofs(block_pdf, outer_proof),
            subroot=outer_proof["subroot"],
            root=outer_proof["root"],
        )
        if "received" in block_pdf:
            block_pdf["received"] = list(
                map(
                    _fold_proof,
                    block_pdf["received"],
                    block_pdf["siblings"],
                    block_pdf["places"],
                )
            )
        return block_pdf.drop(columns="block")

    outer_proofs_df = block_roots_df.selectExpr(
        "inner_tree AS tree",
        "inner_block AS block",
        "siblings",
        "places",
        "subroot",
        "root",
    )
    schema = f"{nodes_df.schema.toNullable().toDDL()}, {_PROOF_SCHEMA}"
    return (
        shape.superblocks(nodes_df)
        .cogroup(_group_by_block(outer_proofs_df))
        .applyInPandas(add_proofs, schema)
    )


def build_merkle_manifest(
    docs: DataFrame,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    received: Mapping[str, str] | None = None,
    shape: TreeShape = TreeShape(),
) -> DataFrame:
    """Return one row per document with its inclusion proof and whether its received copy verifies.

    ``leaf`` is the :func:`leaf_digest` of a row's ``fields``. Within each ``source``, leaves are
    sorted by ``doc_id``, given a zero-based ``position`` and reduced to a ``subroot``; a single
    leaf is its own subroot. The subroots, sorted bytewise by source, are reduced to the ``root``.
    For each level below the root, ``siblings`` holds the node's sibling digests concatenated from
    left to right, and ``places`` holds the number of siblings that precede the node.

    ``received`` maps any of the fields to the column holding its received value. ``folded_root`` is
    recomputed from the received row's leaf and the proof, and ``verified`` is true if it equals the
    root. Use :func:`folded_root` to run the same check later against a stored manifest.

    Null ids and the null source sort first. Duplicate rows each get a leaf, and rows that share an
    id are ordered by leaf digest. Other columns are ignored, and empty input yields no rows and no
    root. Texts of any length are hashed map-side; only digests are shuffled.
    """
    original_cols = [quoted_col(name) for name in fields]
    received_cols = [quoted_col((received or {}).get(name, name)) for name in fields]
    leaves_df = docs.select(
        coalesce(concat(lit("="), col("source").cast("string")), lit("")).alias("tree"),
        col("doc_id").cast("long"),
        leaf_digest(*original_cols).alias("digest"),
        leaf_digest(*received_cols).alias("received"),
    )
    leaves_df = _with_position(
        materialize_as_parquet(leaves_df, "leaves"), ["doc_id", "digest", "received"]
    )
    # Cast ids to strings: pandas converts integer columns with nulls to floats, rounding large ids.
    source_tiers, subroots_df = _build_tiers(
        leaves_df.withColumn("doc_id", col("doc_id").cast("string")), shape
    )
    top_tiers, root_df = _build_tiers(
        _with_position(subroots_df.withColumn("tree", lit("")), ["inner_tree"]), shape
    )

    proofs_df = root_df.selectExpr(
        "*",
        "CAST(array() AS array<string>) AS siblings",
        "CAST(array() AS array<int>) AS places",
        "string(NULL) AS subroot",
        "digest AS root",
    )
    for tier in reversed(top_tiers):
        proofs_df = _propagate_proofs(tier, proofs_df, shape)
    proofs_df = proofs_df.withColumn("subroot", col("digest"))
    for tier in reversed(source_tiers):
        proofs_df = _propagate_proofs(tier, proofs_df, shape)
    return proofs_df.selectExpr(
        "CAST(doc_id AS long) AS doc_id",
        "substring(nullif(tree, ''), 2) AS source",
        "position",
        "digest AS leaf",
        "subroot",
        "root",
        "siblings",
        "places",
        "received AS folded_root",
        "received = root AS verified",
    )
