"""Check the in-task TF-IDF vectorizer against naive n-gram counting."""

from collections import Counter
from unittest import mock

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from taxolink.functions import grams

ALPHABET = "ab \0\né😀"


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.none() | st.text(ALPHABET, max_size=30), max_size=8),
    st.lists(st.text(ALPHABET, min_size=1, max_size=4), unique=True, max_size=60),
    st.sampled_from([(1, 1), (1, 2), (2, 4), (3, 5)]),
)
def test_vectorizer_matches_naive_ngram_counts(titles, vocab_grams, ngram_range):
    ids = np.arange(1, len(vocab_grams) + 1, dtype=np.int32)
    vocabulary = pa.table(
        {"gram": pa.array(vocab_grams, pa.string()), "gram_id": ids, "idf": ids + 0.5}
    )
    with mock.patch.object(grams, "_PART_BYTES", 40):
        vectors = grams.Vectorizer(vocabulary, *ngram_range)(
            pa.array(titles, pa.string())
        )
    for title, vector in zip(titles, vectors.to_pylist(), strict=True):
        text, sizes = title or "", range(ngram_range[0], ngram_range[1] + 1)
        counts = Counter(
            text[i : i + n] for n in sizes for i in range(len(text) - n + 1)
        )
        weights = np.array([counts[gram] for gram in vocab_grams]) * (ids + 0.5)
        assert vector["grams"] == ids[weights > 0].tolist()
        assert np.allclose(
            vector["weights"], weights[weights > 0] / np.linalg.norm(weights)
        )
