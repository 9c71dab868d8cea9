"""Tests that stored blocks round-trip all rows in order and compress their titles."""

from taxolink.operators import stored_blocks, tfidf
from tests.support import bytes_kept


def test_titles_with_shared_prefix_are_stored_compressed(spark):
    parent_title = "diseases of the circulatory system and of the blood-forming organs"
    titles_df = spark.range(4000).selectExpr(
        "id % 2 AS block",
        "id AS row_no",
        f"concat('{parent_title} ', id) AS title_normalized",
    )
    with bytes_kept(spark) as sizes:
        block_uris = stored_blocks.store_blocks(
            tfidf.with_packed_vectors(titles_df), ["block"]
        ).collect()
    assert sorted(block for block, _ in block_uris) == [0, 1]
    for block, uri in block_uris:
        vectors = stored_blocks.read_block(uri)["vector"].to_pylist()
        assert [vector["title"] for vector in vectors] == [
            f"{parent_title} {n}" for n in range(block, 4000, 2)
        ]
    assert sum(sizes) < 4000 * len(parent_title) / 4
