"""Plans that match the current source release against the target taxonomy."""

from pyspark.sql import DataFrame, SparkSession

from taxolink.operators import (
    blocking,
    clustered_search,
    concepts,
    embeddings,
    hierarchy,
    matching,
    pairs,
    releases,
    tfidf,
    tuning,
)
from taxolink.runtime import (
    run_concurrently,
    materialize,
    store_compactly,
    materialize_as_parquet,
)
from taxolink.sources.tables import Tables

EMBEDDING_DIMENSIONS = 32
_JUDGED = "source_code", "target_code", "rank", "score"


def _fit_corpus(spark: SparkSession, data_dir: str) -> tfidf.FittedCorpus:
    return tfidf.fit_corpus(Tables(spark, data_dir).corpus)


def _build_code_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    concept_vectors = Tables(spark, data_dir).read("concept_vectors")
    return embeddings.code_vectors(concept_vectors, EMBEDDING_DIMENSIONS)


def joint_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corpus used to fit the matcher: the titled categories of both taxonomies."""
    return Tables(spark, data_dir).corpus


def char_ngram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the character n-grams in each matchable title, before vocabulary pruning."""
    return tfidf.count_ngrams(Tables(spark, data_dir).corpus, ["side", "row_no"])


def fit_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the matcher's n-gram vocabulary, with frequencies and inverse document frequencies."""
    return tfidf.fit_vocabulary(Tables(spark, data_dir).corpus).drop("gram_id")


def tfidf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the L2-normalized TF-IDF vector of each matchable title, one row per n-gram."""
    corpus = materialize(Tables(spark, data_dir).corpus)
    return tfidf.compute_term_weights(corpus, tfidf.fit_vocabulary(corpus))


def vocabulary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the out-of-vocabulary n-gram rate of each edited category's title.

    Rising rates indicate that the saved model should be refitted.
    """
    tables = Tables(spark, data_dir)
    edited = releases.edited_concepts(
        releases.deciding_changes(tables.read("concept_changes"))
    )
    vocabulary = tfidf.fit_vocabulary(tables.corpus)
    return tfidf.count_oov_ngrams(
        concepts.filter_matchable(edited), ["change_id", "code"], vocabulary
    )


def match_concepts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most similar target concepts for each source concept."""
    tables = Tables(spark, data_dir)
    return matching.match_concepts(tables.sources, tables.targets)


def match_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the counts recorded in the manifest of a :func:`match_concepts` run."""
    fitted = _fit_corpus(spark, data_dir)
    return matching.compute_match_stats(fitted, matching.match_corpus(fitted))


def approx_match_concepts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the high-scoring rows of :func:`match_concepts` without scoring all pairs."""
    return blocking.approx_match(_fit_corpus(spark, data_dir))


def similar_title_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all source-target title pairs with a similarity of at least 0.8."""
    return blocking.find_similar_title_pairs(_fit_corpus(spark, data_dir))


def cosine_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the cosine similarity of the current titles for every pair in a saved run."""
    tables = Tables(spark, data_dir)
    return pairs.rescore_predictions(
        tfidf.fit_corpus(tables.corpus), tables.predictions
    )


def truth_pair_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each ground truth pair and count the targets that score higher."""
    tables = Tables(spark, data_dir)
    return pairs.truth_pair_scores(tfidf.fit_corpus(tables.corpus), tables.mapping)


def explain_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five n-grams that contribute most to each source's best match."""
    return pairs.explain_matches(_fit_corpus(spark, data_dir))


def exact_title_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each source to the target codes with an identical title, as a simple baseline."""
    return matching.exact_title_matches(Tables(spark, data_dir).corpus)


def mutual_best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return high-confidence pairs whose source and target are each other's best match."""
    return matching.mutual_best_matches(_fit_corpus(spark, data_dir))


def chapter_constrained_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's best targets within the chapters that correspond to its own."""
    tables = Tables(spark, data_dir)
    corpus = tables.corpus
    fitted, source_tree, target_tree = run_concurrently(
        spark,
        lambda: tfidf.fit_corpus(corpus),
        lambda: hierarchy.build_source_tree(tables.sources),
        lambda: hierarchy.build_target_tree(tables.targets),
    )
    return matching.match_within_chapters(fitted, source_tree, target_tree)


def parent_context_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match on each title combined with its parent's to disambiguate titles like "Unspecified"."""
    tables = Tables(spark, data_dir)
    corpus = concepts.corpus_with_parent_titles(tables.sources, tables.targets)
    return matching.match_corpus(tfidf.fit_corpus(corpus))


def embedding_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest target codes for each source code by title embedding."""
    return embeddings.embedding_match(_build_code_vectors(spark, data_dir))


def approx_embedding_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate :func:`embedding_match` by searching only the nearest clusters."""
    return clustered_search.approx_embedding_match(_build_code_vectors(spark, data_dir))


def hybrid_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten target codes per source code by combined lexical and semantic score."""
    fitted, vectors = run_concurrently(
        spark,
        lambda: _fit_corpus(spark, data_dir),
        lambda: _build_code_vectors(spark, data_dir),
    )
    return embeddings.hybrid_match(fitted, vectors)


def compare_matchers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the hierarchy and embedding matchers with the TF-IDF matcher and save the results."""
    tables = Tables(spark, data_dir)
    sources = tables.sources
    targets = tables.targets
    corpus = tables.corpus
    fitted, vectors, parent_context_matches, *trees = run_concurrently(
        spark,
        lambda: tfidf.fit_corpus(corpus),
        lambda: _build_code_vectors(spark, data_dir),
        lambda: parent_context_match(spark, data_dir),
        lambda: hierarchy.build_source_tree(sources),
        lambda: hierarchy.build_target_tree(targets),
    )
    # Run the searches sequentially so that only one has shuffle files on disk at a time.
    lexical_matches = store_compactly(
        matching.match_corpus(fitted).select(*_JUDGED), "by_spelling"
    )
    semantic_matches = store_compactly(
        embeddings.embedding_match(vectors), "by_meaning"
    )
    matches_by_method = {
        "match_concepts": lexical_matches,
        "chapter_constrained_match": matching.match_within_chapters(fitted, *trees),
        "parent_context_match": parent_context_matches,
        "embedding_match": semantic_matches,
        "hybrid_match": embeddings.blend_proposals(
            fitted, vectors, lexical_matches, semantic_matches
        ),
    }
    eval_sources = concepts.filter_by_side(fitted.rows, concepts.SOURCE)
    return materialize_as_parquet(
        tuning.compare_matchers(matches_by_method, eval_sources, tables.mapping),
        "comparison",
    )


def matcher_settings_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the matcher's hit rates for four combinations of n-gram range and vocabulary size."""
    tables = Tables(spark, data_dir)
    return tuning.sweep_settings(tables.corpus, tables.mapping)
