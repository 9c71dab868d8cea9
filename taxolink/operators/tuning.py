"""Run hyperparameter sweeps and compare matchers against the ground truth."""

import functools
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, expr, lit

from taxolink.operators import evaluation
from taxolink.operators.matching import match_corpus
from taxolink.operators.tfidf import FittedCorpus, fit_corpus
from taxolink.runtime import run_concurrently, store_compactly
from taxolink.settings import DEFAULT_GATES, MatchSettings, QualityGates

DEFAULT_SWEEP = (
    MatchSettings(),
    MatchSettings(max_features=5_000),
    MatchSettings(ngram_max=3),
    MatchSettings(ngram_min=3, ngram_max=5),
)


def sweep_settings(
    corpus: DataFrame,
    mapping: DataFrame,
    sweep: Sequence[MatchSettings] = DEFAULT_SWEEP,
) -> DataFrame:
    """Return one row per configuration in ``sweep`` with its vocabulary size and hit rates."""

    def run_trial(fitted: FittedCorpus) -> DataFrame:
        settings = fitted.settings
        predictions = evaluation.round_scores(match_corpus(fitted))
        return evaluation.hit_rates(predictions, mapping, by=()).select(
            lit(settings.ngram_min).alias("ngram_min"),
            lit(settings.ngram_max).alias("ngram_max"),
            lit(settings.max_features).alias("max_features"),
            lit(fitted.vocabulary.count()).cast("bigint").alias("vocabulary_size"),
            "*",
        )

    fit_tasks = (functools.partial(fit_corpus, corpus, settings) for settings in sweep)
    models = run_concurrently(corpus.sparkSession, *fit_tasks)
    # Run trials sequentially so that only one trial's shuffle files are on disk at a time.
    trials = [store_compactly(run_trial(fitted), "trial") for fitted in models]
    return functools.reduce(DataFrame.union, trials)


def compare_matchers(
    predictions: Mapping[str, DataFrame],
    sources: DataFrame,
    mapping: DataFrame,
    gates: QualityGates = DEFAULT_GATES,
) -> DataFrame:
    """Evaluate each method on the same ``sources``, counting those without predictions as misses.

    The first method is the baseline. ``n_gained`` counts the sources whose top prediction a
    method gets right and the baseline gets wrong, and ``n_lost`` counts the reverse.
    """
    columns = "source_code", "target_code", "rank", "score", lit(False).alias("abstain")
    method_col = explode(lit(list(predictions))).alias("method")
    source_codes = sources.select(col("code").alias("source_code")).distinct()

    def evaluate_method(method: str) -> DataFrame:
        rounded = evaluation.round_scores(predictions[method].select(*columns))
        summary = evaluation.summarize_lists(rounded, mapping, by=())
        stored = store_compactly(
            summary.select("source_code", "is_matched", "hit_position"), "judged"
        )
        return stored.withColumn("method", lit(method))

    # Evaluate sequentially so that only one method's shuffle files are on disk at a time.
    evaluated = functools.reduce(DataFrame.union, map(evaluate_method, predictions))
    results = store_compactly(
        source_codes.select("source_code", method_col)
        .join(evaluated, ["method", "source_code"], "left")
        .withColumn("hit", col("hit_position").eqNullSafe(1)),
        "verdicts",
    )
    baseline = results.where(col("method") == next(iter(predictions)))
    comparison = (
        results.join(
            baseline.selectExpr("source_code", "hit AS baseline_hit"), "source_code"
        )
        .groupBy("method")
        .agg(
            count("*").alias("total_source"),
            evaluation.rate("is_matched").alias("coverage"),
            *(evaluation.hit_rate(k).alias(f"exact_match_top{k}") for k in (1, 5, 10)),
            expr("count_if(hit AND NOT baseline_hit) AS n_gained"),
            expr("count_if(baseline_hit AND NOT hit) AS n_lost"),
        )
    )
    methods = sources.sparkSession.range(1).select(method_col)
    return evaluation.with_gate_flag(
        methods.join(comparison, "method", "left").fillna(0), gates
    )
