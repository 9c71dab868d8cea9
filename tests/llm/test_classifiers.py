"""Tests for the toxicity, language and quality classifiers. All text and insults are synthetic."""

import math
import pickle
import random
import re
import subprocess
import sys
from collections import Counter
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from taxolink.llm import toxicity
from taxolink.llm.decision_list import Condition, learn_rules
from taxolink.llm.language import (
    LanguageModel,
    PhraseParser,
    fit_language_model,
    identify_language,
)
from taxolink.llm.quality_rules import fit_quality_rules, apply_quality_rules
from taxolink.llm.sharing import share
from taxolink.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    assert_extra_columns_preserved,
    make_df,
    make_edge_case_rows,
    generate_text,
    words,
)
from tests.support import records, sort_rows, collect_tuples

LABEL_SCHEMA = "doc_id long, label int"
INSULTS = ["zorblot", "Snurvy", "wüstrop"]


def test_detects_toxic_words_anywhere_in_text(spark):
    rng = random.Random(1)

    def make_text(is_toxic, num_words):
        return " ".join(
            [generate_text(rng, num_words), *rng.sample(INSULTS, 2 * is_toxic)]
        )

    rows = [
        (n, make_text(n % 5 == 0, rng.randrange(5, 300))) for n in range(1000, 1600)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(1000, 1400)]
    labels += [(1001, 0), (1002, 1), (1003, None), (None, 1), (9, 1), (1004, 7)]
    model = fit_toxicity_model(
        make_df(spark, rows + rows[:9]), make_df(spark, labels, LABEL_SCHEMA)
    )

    long_text = " ".join([make_text(False, 200_000), *INSULTS * 3]).upper()
    toxic_rows = [row for row in rows[400:] if row[0] % 5 == 0] + [(1, long_text)]
    clean_rows = [row for row in rows[400:] if row[0] % 5] + make_edge_case_rows()
    scored_df = score_toxicity(make_df(spark, toxic_rows + clean_rows), model)
    assert_extra_columns_preserved(scored_df)
    assert collect_tuples(
        scored_df.where("toxicity >= 0.7"), "doc_id", "text"
    ) == sort_rows(toxic_rows)
    assert scored_df.where("toxicity BETWEEN 0 AND 0.3").count() == len(clean_rows)
    fragments = pa.array(["a zorb", "lot snu", "rvy"])
    unbatched_scores = [model.probabilities(fragments[n : n + 1])[0] for n in range(3)]
    assert model.probabilities(fragments).tolist() == unbatched_scores


def test_learns_many_rare_toxic_words(spark):
    rng = random.Random(9)
    insults = ["".join(rng.choices("abcdefghiklmnoprstuvz", k=7)) for _ in range(300)]
    rows = [
        (
            n,
            " ".join(
                [
                    generate_text(rng, rng.randrange(20, 80)),
                    *rng.sample(insults, n % 5 == 0),
                ]
            ),
        )
        for n in range(14_000)
    ]
    docs_df = make_df(spark, rows)
    labels_df = docs_df.where("doc_id < 12000").selectExpr(
        "doc_id", "int(doc_id % 5 = 0) AS label"
    )
    scored_df = score_toxicity(
        docs_df.where("doc_id >= 12000"), fit_toxicity_model(docs_df, labels_df)
    )
    flagged_by_label = Counter(
        n % 5 == 0
        for (n,) in collect_tuples(scored_df.where("toxicity >= 0.7"), "doc_id")
    )
    assert flagged_by_label[True] >= 0.95 * 400
    assert flagged_by_label[False] <= 2


def gram_presences(text):
    padded = re.sub(r"[\0-\x1f]", " ", f" {text.lower()} ")
    counts = Counter()
    for start in range(len(padded)):
        hash_state = 0
        for length, char in enumerate(padded[start : start + 8], 1):
            hash_state = (
                ((hash_state ^ hash_state >> 15) + ord(char)) * 0x9E3779B1 % 2**32
            )
            counts[hash_state >> 10] += length >= 4
    half_saturation = min(0.5 + len(text) / 1_500, 4)
    return {
        ngram: int(64 * n / (n + half_saturation)) / 64
        for ngram, n in counts.items()
        if n and ngram
    }


def test_toxicity_scores_and_optimal_weights_match_brute_force(spark):
    rng = random.Random(3)
    labels = [int(n % 4 == 0) for n in range(160)]
    texts = [
        f"{generate_text(rng, 25)} {rng.choice(INSULTS) * label}" for label in labels
    ]
    labels[:3] = 0, 1, 1
    docs_df = make_df(spark, list(enumerate(texts)))
    with mock.patch.object(toxicity, "_FIRST_GRAMS", 200):
        model = fit_toxicity_model(
            docs_df, make_df(spark, list(enumerate(labels)), LABEL_SCHEMA)
        )
    weights = Counter(dict(zip(model.grams, model.weights)))
    features = map(gram_presences, texts)

    class_totals = [Counter(), Counter()]
    gradients = Counter()
    positive_rate = sum(labels) / len(labels)
    scores = collect_tuples(score_toxicity(docs_df, model), "doc_id", "toxicity")
    for doc_features, label, (_, score) in zip(features, labels, scores):
        log_odds = model.bias + sum(
            weights[ngram] * value for ngram, value in doc_features.items()
        )
        assert score == pytest.approx(1 / (1 + math.exp(-log_odds)))
        class_totals[label].update(doc_features)
        gradients.update(
            {
                ngram: (1 + 3 * label) * (score - label) * x
                for ngram, x in doc_features.items()
            }
        )
    assert 50 < len(weights) < len(gradients) / 10
    for ngram, gradient in gradients.items():
        log_ratio = math.log(
            (1 + class_totals[1][ngram] / positive_rate)
            / (1 + class_totals[0][ngram] / (1 - positive_rate))
        )
        optimal_weight = (
            -math.copysign(max(abs(log_ratio * gradient) - 1, 0), log_ratio * gradient)
            / 10
        )
        assert weights[ngram] == pytest.approx(optimal_weight * log_ratio, abs=0.02)


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(1, 0), (2, 0)], 0.25)])
def test_toxicity_falls_back_to_prior_without_both_classes(spark, labels, score):
    docs_df = make_df(spark, [(1, "a"), (2, None)])
    model = fit_toxicity_model(docs_df, make_df(spark, labels, LABEL_SCHEMA))
    assert (
        collect_tuples(score_toxicity(docs_df, model), "toxicity")
        == [(pytest.approx(score),)] * 2
    )
    assert score_toxicity(make_df(spark, []), model).collect() == []


def test_toxicity_falls_back_to_prior_without_informative_ngrams(spark):
    docs_df = make_df(spark, [(1, ""), (2, None)])
    model = fit_toxicity_model(docs_df, make_df(spark, [(1, 0), (2, 1)], LABEL_SCHEMA))
    assert collect_tuples(score_toxicity(docs_df, model), "toxicity") == [(0.5,)] * 2


def find_phrase_breaks(reference, text):
    num_breaks, start = 0, 0
    for stop in range(1, len(text) + 1):
        if text[start:stop] not in reference:
            num_breaks, start = num_breaks + 1, stop
    return num_breaks


@settings(deadline=None, database=None)
@given(
    st.text("abc", min_size=1, max_size=40),
    st.integers(1, 20),
    st.lists(
        st.tuples(st.text("abcd", max_size=60), st.integers(1, 40)),
        min_size=1,
        max_size=3,
    ),
)
def test_phrase_parser_matches_naive_substring_search(pattern, repeats, text_specs):
    texts = [text * count for text, count in text_specs]
    parser = PhraseParser(pattern.encode() * repeats)
    phrase_counts = (
        LanguageModel({"": parser}).bits(pa.array(texts))[:, 0] / parser.bits_per_phrase
    )
    assert phrase_counts == pytest.approx(
        [find_phrase_breaks(pattern * repeats, f" {t}") + 1 for t in texts]
    )


def test_language_identification_matches_brute_force(spark):
    rng = random.Random(5)
    references = {
        lang: generate_text(rng, 500, line=500).encode() for lang in ("aa", "bb")
    }
    rows = [
        (n, generate_text(rng, rng.randrange(1, 900))) for n in range(40)
    ] + make_edge_case_rows()
    model = LanguageModel(
        {lang: PhraseParser(reference) for lang, reference in references.items()}
    )
    for row in records(identify_language(make_df(spark, rows), model)):
        text = re.sub(
            rb"[^a-z\x80-\xff]+", b" ", f" {row['text'] or ''}".lower().encode()
        )
        bits = {
            lang: (find_phrase_breaks(reference, text) + 1)
            * (math.log2(len(reference) + 1) + 8)
            for lang, reference in references.items()
        }
        best_lang = min(bits, key=bits.get)
        score = 1 / sum(
            2 ** ((bits[best_lang] - lang_bits) / 4) for lang_bits in bits.values()
        )
        expected = (
            (best_lang, score)
            if any(map(str.isalpha, row["text"] or ""))
            else ("und", 0)
        )
        assert (row["lang_pred"], row["lang_score"]) == pytest.approx(expected)


def test_distinguishes_languages_with_same_alphabet(spark):
    rng = random.Random(2)
    alphabets = {"aa": "abcdefghik", "bb": "kihgfedcba", "el": "αβγδεζηθικ"}
    rows = [
        (n, generate_text(rng, rng.randrange(30, 300), alphabet), lang)
        for n, (lang, alphabet) in enumerate(list(alphabets.items()) * 60)
    ]
    long_text = (
        generate_text(rng, 20_000, alphabets["aa"])
        + " "
        + generate_text(rng, 90_000, alphabets["bb"])
    )
    invalid_rows = [
        (None, None, "xx"),
        (7, "123", "yy"),
        (8, rows[0][1], None),
        rows[1],
    ]
    schema = f"{DOCUMENT_SCHEMA}, lang string"
    model = fit_language_model(make_df(spark, rows[:120] + invalid_rows, schema))
    assert list(model.parsers) == ["aa", "bb", "el"]

    non_alpha_rows = [(None, text, "und") for text in (None, "", " 1 + 2 … 😀")]
    test_rows = [
        *rows[120:],
        *non_alpha_rows,
        (1, long_text, "bb"),
        (1, rows[122][1].upper(), "el"),
    ]
    result_df = identify_language(make_df(spark, test_rows, schema), model)
    assert_extra_columns_preserved(result_df)
    actual = records(result_df)
    assert len(actual) == len(test_rows)
    for row in actual:
        assert row["lang_pred"] == row["lang"]
        assert (
            row["lang_score"] == 0
            if row["lang"] == "und"
            else 0.9 < row["lang_score"] <= 1
        )


def test_tie_resolves_to_first_language():
    model = LanguageModel(dict.fromkeys(["aa", "bb"], PhraseParser(b" the same")))
    assert model.predict(pa.array(["same"])).tolist() == [
        {"lang_pred": "aa", "lang_score": 0.5}
    ]


def test_broadcast_model_works_without_package_installed(tmp_path):
    session = mock.Mock(**{"sparkContext.broadcast": pickle.dumps})
    script = "import pickle, sys; sys.modules['taxolink'] = None\n"
    script += "pickle.load(sys.stdin.buffer).table"
    payload = share(session, PhraseParser(b" words"))
    subprocess.run(
        [sys.executable, "-c", script], input=payload, cwd=tmp_path, check=True
    )


def test_language_is_undetermined_without_training_data(spark):
    empty_df = make_df(spark, [], f"{DOCUMENT_SCHEMA}, lang string")
    model = fit_language_model(empty_df)
    assert identify_language(empty_df, model).collect() == []
    assert collect_tuples(
        identify_language(make_df(spark, [(1, "a")]), model), "lang_pred"
    ) == [("und",)]


def compute_base_statistics(text):
    tokens = words(text)
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    lines = [line for line in (text or "").split("\n") if words(line)]
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(tokens) < 50 or 100 * len(repeated_positions) > 50 * len(tokens)
    return (
        len(tokens),
        len("".join(tokens)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_quality_statistics_match_brute_force(spark):
    repeated_words = [f"w{n}" for n in range(25)]
    rows = make_edge_case_rows() + [
        (n, " ".join([*repeated_words, *(f"u{k}" for k in range(n)), *repeated_words]))
        for n in (49, 50)
    ]
    result_df = apply_quality_rules(make_df(spark, rows), [])
    assert_extra_columns_preserved(result_df)
    columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    expected = sort_rows(
        (doc_id, *compute_base_statistics(text)) for doc_id, text in rows
    )
    assert (
        collect_tuples(result_df.where("kept != base_failed"), "doc_id", *columns)
        == expected
    )


def test_learns_conjunction_and_second_rule_from_noisy_labels():
    rng = np.random.default_rng(3)
    features = dict(zip("xyzn", rng.random((4, 6_000))))
    true_labels = (features["x"] > 0.7) & (features["y"] <= 0.4) | (
        features["z"] > 0.95
    )
    rules = learn_rules(features, true_labels ^ (rng.random(6_000) < 0.02))
    assert (
        np.any([rule.holds(features) for rule in rules], axis=0) == true_labels
    ).mean() > 0.99
    assert len(rules) <= 6


def test_condition_ties_break_by_widest_margin_then_feature_order():
    target = np.arange(60) % 2 == 1
    narrow, wide = (np.arange(60) % 5 + gap * target for gap in (5.0, 50.0))
    (rule,) = learn_rules({"narrow": narrow, "wide": wide, "twin": wide}, target)
    assert rule.conditions == (Condition("wide", True, 27.0),)


def test_learned_rules_reject_held_out_low_quality_docs_without_udfs_or_shuffle(
    spark, tmp_path, capsys
):
    rng = random.Random(4)
    transforms = [str, str, str.upper, lambda text: text.replace(" ", "## ")]
    texts = (" ".join(f"w{rng.random():.4f}x" for _ in range(80)) for _ in range(400))
    rows = [(n, transforms[n % 4](text)) for n, text in enumerate(texts)]
    labels_df = make_df(
        spark, [(n, int(n % 4 < 2)) for n in range(200)] + [(None, None)], LABEL_SCHEMA
    )
    make_df(spark, rows).write.parquet(str(tmp_path / "docs"))
    docs_df = spark.read.parquet(str(tmp_path / "docs"))

    result_df = apply_quality_rules(docs_df, fit_quality_rules(docs_df, labels_df))
    for row in records(result_df):
        assert row["kept"] == (row["doc_id"] % 4 < 2) == (row["rejected_by"] is None)
    result_df.explain()
    plan = capsys.readouterr().out
    assert not any(name in plan for name in ("Python", "Arrow", "Pandas", "Exchange"))


def test_empty_labels_produce_no_rules(spark):
    empty_df = make_df(spark, [])
    assert fit_quality_rules(empty_df, make_df(spark, [], LABEL_SCHEMA)) == []
    assert apply_quality_rules(empty_df, []).collect() == []
