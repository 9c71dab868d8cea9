"""Check that candidate pairs are not materialized just because they share a blocking key."""

from unittest import mock

import pytest

from taxolink.operators import blocking, similarity, tfidf
from taxolink.operators.concepts import build_joint_corpus
from tests.support import collect_tuples
from tests.test_matching import make_category_concepts

TITLE = "chronic obstructive disease of the lower airways with acute infection"


@pytest.fixture(scope="module")
def fitted(spark):
    titles = [TITLE, *(f"{TITLE} type {n}" for n in range(100, 300))]
    targets_df = make_category_concepts(
        spark, *((f"T{n}", title) for n, title in enumerate(titles))
    )
    return tfidf.fit_corpus(
        build_joint_corpus(make_category_concepts(spark, ("S", TITLE)), targets_df)
    )


def test_tasks_emit_only_top_k_candidate_pairs(fitted):
    with mock.patch.object(
        similarity, "top_per_group", wraps=similarity.top_per_group
    ) as top_k_spy:
        blocking.approx_match(fitted)
    assert top_k_spy.call_args.args[0].count() == 10


def test_tasks_emit_only_pairs_meeting_threshold(fitted):
    emitted_count = fitted.rows.sparkSession.sparkContext.accumulator(0)
    original_pairs = similarity._pairs

    def pairs_spy(left, right, cells):
        emitted_count.add(len(cells.rows))
        return original_pairs(left, right, cells)

    with mock.patch.object(similarity, "_pairs", pairs_spy):
        pairs_df = blocking.find_similar_title_pairs(fitted, 0.99)
    assert collect_tuples(pairs_df, "source_title", "target_title") == [(TITLE, TITLE)]
    assert emitted_count.value == 1


def test_similar_pairs_include_titles_without_join(fitted, capsys):
    pairs_df = blocking.find_similar_title_pairs(fitted, 0.99)
    pairs_df.explain()
    assert "Join" not in capsys.readouterr().out
    assert collect_tuples(pairs_df, "source_title", "source_rows", "target_rows") == [
        (TITLE, 1, 1)
    ]
