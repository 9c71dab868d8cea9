"""Tests for the Merkle manifest against an in-memory tree. The tampered texts are synthetic."""

import hashlib
import itertools
import random

import pytest
from pyspark.sql.functions import array_join, col, lit, replace

from taxolink.llm.merkle import (
    DOCUMENT_FIELDS,
    TreeShape,
    folded_root,
    leaf_digest,
    build_merkle_manifest,
)
from tests.llm.corpora import make_df, make_edge_case_rows
from tests.support import sort_rows, collect_tuples

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def tree(nodes, arity):
    """Return the Merkle root and each leaf's left and right sibling digests at every level."""
    paths, indexes = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        groups = list(itertools.batched(nodes, arity))
        for path, index in zip(paths, indexes):
            group, offset = groups[index // arity], index % arity
            path.append((group[:offset], group[offset + 1 :]))
        nodes, indexes = [digest(*group) for group in groups], [
            index // arity for index in indexes
        ]
    return nodes[0], paths


def manifest(rows, get_received_row, arity=3):
    """Yield each row's ID, leaf, subtree root, root, proof, recomputed root and verified flag."""
    sources = sorted(
        {row[1] for row in rows}, key=lambda s: (s is not None, (s or "").encode())
    )
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0], leaf_of(row))
    )
    source_groups = [
        [row for row in sorted_rows if row[1] == source] for source in sources
    ]
    subtrees = [
        tree(list(map(leaf_of, source_rows)), arity) for source_rows in source_groups
    ]
    root, subroot_paths = tree([subroot for subroot, _ in subtrees], arity)
    for source_rows, (subroot, paths), subroot_path in zip(
        source_groups, subtrees, subroot_paths
    ):
        for row, path in zip(source_rows, paths):
            node = leaf_of(get_received_row(row))
            for left, right in path + subroot_path:
                node = digest(*left, node, *right)
            proof = "".join(
                "".join(left + right) for left, right in path + subroot_path
            )
            yield row[0], leaf_of(row), subroot, root, proof, node, node == root


def make_skewed_rows():
    """Build edge-case rows, a skewed source, and sources below, at and above superblock sizes."""
    rng = random.Random(3)
    rows = [
        (i, rng.choice([None, "", "\uffff", "😀"]), None, 7, text)
        for i, text in make_edge_case_rows()
    ]
    for size in (1, 2, 3, 4, 8, 9, 10, 27, 28, 81, 82, 250):
        rows += [
            (rng.randrange(10**6), f"s{size}", "é", None, f"a\n{n}")
            for n in range(size)
        ]
    return rows


@pytest.mark.parametrize("shape", [TreeShape(), TreeShape(3, 2), TreeShape(2, 3)])
def test_manifest_matches_brute_force_for_any_superblock_size(spark, shape):
    def tamper(row):
        return *row[:4], row[4] and row[4].replace("\n1", "")

    rows = make_skewed_rows()
    docs_df = make_df(spark, rows, SCHEMA).withColumn(
        "digest", replace("text", lit("\n1"))
    )
    manifest_df = build_merkle_manifest(
        docs_df, received={"text": "digest"}, shape=shape
    )
    manifest_df = manifest_df.withColumn("siblings", array_join("siblings", ""))
    columns = "doc_id", "leaf", "subroot", "root", "siblings", "folded_root", "verified"
    expected = sort_rows(manifest(rows, tamper, shape.arity))
    assert collect_tuples(manifest_df, *columns) == expected
    assert {row[-1] for row in expected} == {False, True}


def test_stored_proofs_verify_original_rows_and_reject_tampered_row(spark, tmp_path):
    docs_df = make_df(
        spark, [(n, f"s{n % 4}", "en", 1, str(n)) for n in range(50)], SCHEMA
    )
    build_merkle_manifest(docs_df).write.parquet(str(tmp_path / "manifest"))
    proofs_df = spark.read.parquet(str(tmp_path / "manifest"))
    last_proof_df = proofs_df.where("doc_id = 49")
    assert collect_tuples(last_proof_df, "source", "position", "verified") == [
        ("s1", 12, True)
    ]

    tampered_df = docs_df.replace("17", "17 ", "text").select(*DOCUMENT_FIELDS)
    recomputed_root = folded_root(
        leaf_digest(*map(col, DOCUMENT_FIELDS)), "siblings", "places"
    )
    failed_df = tampered_df.join(proofs_df.drop("source"), "doc_id").where(
        recomputed_root != col("root")
    )
    assert collect_tuples(failed_df, "doc_id") == [(17,)]


def test_single_leaf_is_root_and_empty_input_produces_empty_manifest(spark):
    row = (None,) * 5
    actual = collect_tuples(
        build_merkle_manifest(make_df(spark, [row], SCHEMA)),
        "root",
        "siblings",
        "verified",
    )
    assert actual == [(digest("-----"), [], True)]
    assert build_merkle_manifest(make_df(spark, [], SCHEMA)).collect() == []
