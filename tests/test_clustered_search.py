"""Check that a source is shuffled as one row, regardless of how many clusters it searches."""

from unittest import mock

import numpy as np
import pyarrow as pa

from taxolink.operators import clustered_search
from tests.support import collect_tuples


def test_source_is_not_replicated_per_searched_cluster(spark):
    embeddings = np.random.default_rng(2).normal(size=(120, 4))
    embeddings /= np.linalg.norm(embeddings, axis=1, keepdims=True)
    columns = {
        "side": ["source"] * 20 + ["target"] * 100,
        "code": [f"{n:03}" for n in range(120)],
        "vector": [{"weights": row} for row in embeddings],
    }
    vectors_df = spark.createDataFrame(pa.table(columns))
    with mock.patch.object(
        clustered_search, "nearest", wraps=clustered_search.nearest
    ) as nearest_spy:
        matches_df = clustered_search.approx_embedding_match(
            vectors_df, 3, breadth=4, refinements=0
        )
    assert nearest_spy.call_args.args[0].count() == 20
    expected = 20 + np.argsort(-embeddings[:20] @ embeddings[20:].T)[:, :3]
    actual = [
        int(row[2])
        for row in collect_tuples(matches_df, "source_code", "rank", "target_code")
    ]
    assert actual == expected.ravel().tolist()
