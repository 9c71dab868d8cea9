"""Tests that sequence packing preserves token ids and follows the sum-of-squares bin-packing rule."""

import random
from collections import Counter, defaultdict
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from taxolink.llm import tokens
from taxolink.llm.packing import Piece, SumOfSquaresPacker, pack_documents
from taxolink.llm.plans import default_tokenizer_path
from tests.llm.corpora import make_df, make_edge_case_rows
from tests.support import records

EDGE_CASE_FRAGMENTS = [
    *"aAsStT'’.,!|<>19 \t\n\x1c\x85\xa0̸́éİΣς中😀\x00",
    "<|endoftext|>",
    "'LL",
]


@pytest.fixture(scope="module")
def encoder():
    return tokens.CachingEncoder(default_tokenizer_path().read_text(encoding="utf-8"))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_each_token_is_packed_exactly_once(spark, name):
    path = default_tokenizer_path().with_name(name)
    rows = make_edge_case_rows()
    tokenizer = Tokenizer.from_file(str(path))
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.update(
            (doc_id, len(ids), *indexed_token) for indexed_token in enumerate(ids)
        )

    actual = Counter()
    sequence_lengths = defaultdict(int)
    pieces = records(pack_documents(make_df(spark, rows), path, end_id=2, capacity=512))
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        ids = np.frombuffer(piece["ids"], "<u4").tolist()
        doc_key = piece["doc_id"], piece["doc_tokens"]
        actual.update(
            (*doc_key, *indexed_token)
            for indexed_token in enumerate(ids, piece["start"])
        )
        assert (piece["offset"], piece["length"]) == (
            sequence_lengths[piece["sequence_id"]],
            len(ids),
        )
        assert ids
        sequence_lengths[piece["sequence_id"]] += len(ids)
    assert actual == expected
    assert max(sequence_lengths.values()) == 512
    assert sum(sequence_lengths.values()) > 0.97 * 512 * len(sequence_lengths)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=14).map("".join),
        min_size=1,
    )
)
def test_cached_word_encoding_matches_full_text_encoding(encoder, texts):
    assert encoder.by_word
    with mock.patch.object(tokens, "_CACHED_WORDS", 40):
        ids, counts = encoder.encode(pa.array(texts))
    expected = [
        encoding.ids
        for encoding in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert [
        text_ids.tolist() for text_ids in np.split(ids, np.cumsum(counts)[:-1])
    ] == expected


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 3), min_size=11, max_size=11), st.integers(1, 12))
def test_best_level_minimises_sum_of_squares(counts, length):
    packer = SumOfSquaresPacker(12, 1)
    packer.levels[1:-1] = counts

    def placement_cost(level):
        updated_levels = packer.levels.copy()
        updated_levels[[level, level + length]] += -1, 1
        return (updated_levels[1:-1] ** 2).sum(), -level

    feasible_levels = [
        level for level in range(13 - length) if level == 0 or packer.levels[level]
    ]
    assert packer.best_level(length) == min(feasible_levels, key=placement_cost)


@pytest.mark.parametrize("lengths", [range(1, 300), [70], [100], [1]])
def test_open_sequences_are_bounded_and_utilisation_is_high(lengths):
    packer = SumOfSquaresPacker(100, 4)
    sizes = random.Random(1).choices(lengths, k=5_000)
    sequence_lengths = []
    for sequence in packer.pack(
        Piece(n, size, 0, bytes(4 * size)) for n, size in enumerate(sizes)
    ):
        assert packer.levels.sum() <= 100
        sequence_lengths.append(sum(piece.length for piece in sequence))
    assert sum(sequence_lengths) == sum(sizes) > 0.985 * 100 * len(sequence_lengths)
    assert max(sequence_lengths) == 100


def test_empty_input_returns_no_pieces(spark):
    assert (
        pack_documents(make_df(spark, []), default_tokenizer_path(), end_id=2).collect()
        == []
    )
