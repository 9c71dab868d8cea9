"""Tests that broadcast and joined votes predict the same chapter as an in-memory vote count."""

import random
from collections import Counter
from unittest import mock

import pytest

from taxolink.operators import voting
from tests.support import collect_tuples


@pytest.mark.parametrize("shared_votes", [0, 20, 1000])
def test_predicted_chapter_is_independent_of_broadcast_threshold(spark, shared_votes):
    rng = random.Random(1)
    vocabulary = [f"w{n}" for n in range(16)]
    votes_by_word = {
        w: {c: rng.randint(1, 3) for c in rng.sample(range(9), 4)}
        for w in vocabulary[:12]
    }
    titles = {n: rng.sample(vocabulary, rng.randint(1, 4)) for n in range(80)}
    vote_totals = {
        n: sum((Counter(votes_by_word.get(w)) for w in titles[n]), Counter())
        for n in titles
    }
    expected = {
        n: max(sorted(totals), key=totals.get)
        for n, totals in vote_totals.items()
        if totals
    }

    word_rows = [(n, word) for n, words in titles.items() for word in words]
    vote_rows = [
        (word, *vote) for word, votes in votes_by_word.items() for vote in votes.items()
    ]
    with mock.patch.object(voting, "_SHARED_VOTES", shared_votes):
        predicted_df = voting.predict_chapters_by_vote(
            spark.createDataFrame(word_rows, "title_id long, word string"),
            spark.createDataFrame(
                vote_rows, "word string, chapter_row long, vote long"
            ),
        )
    assert dict(collect_tuples(predicted_df)) == expected
