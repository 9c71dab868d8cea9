"""Predefined corpus queries over a directory of Parquet tables.

The queries read ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic) and
``embeddings`` (vec_id, embedding). Rewritten texts and token ids are returned as hashes.
"""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2

from taxolink.llm.columns import in_fold
from taxolink.llm.language import fit_language_model, identify_language
from taxolink.llm.line_dedup import dedup_lines
from taxolink.llm.minhash import NearDuplicateSettings
from taxolink.llm.mixing import MixSettings, mix_sources
from taxolink.llm.near_dedup import find_near_duplicate_groups
from taxolink.llm.neighbours import OneBitIndex
from taxolink.llm.packing import pack_documents
from taxolink.llm.pitman_yor import score_texts
from taxolink.llm.quality_rules import fit_quality_rules, apply_quality_rules
from taxolink.llm.simhash import find_simhash_groups
from taxolink.llm.substring_dedup import dedup_substrings
from taxolink.llm.toxicity import fit_toxicity_model, score_toxicity
from taxolink.sources.tables import Tables

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
EVEN_MIXTURE = MixSettings(target_entropy=1.0, max_epochs=1.25)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).read("documents")


def _read_labels(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return (
        Tables(spark, data_dir)
        .read("labels")
        .select("doc_id", col(name).alias("label"))
    )


def default_tokenizer_path() -> Path:
    """Return the path of ``TOKENIZER_FILE`` under the ``TOKENIZER_DIR`` environment variable."""
    return Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score toxicity with a model trained on labels not ``held_out``, flagging scores >= 0.7."""
    docs = _read_documents(spark, data_dir)
    held_out = in_fold(3, 1)
    model = fit_toxicity_model(
        docs, _read_labels(spark, data_dir, "toxic").where(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= 0.7).cast("int").alias("predicted"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log-probability, training with one of seven folds ``held_out``."""
    held_out = in_fold(7, 2).alias("held_out")
    docs = _read_documents(spark, data_dir).select("doc_id", held_out, "text")
    return score_texts(docs, ~col("held_out")).drop("text")


def temperature_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a corpus-sized training order, balancing sources within a limit of 1.25 epochs."""
    docs = _read_documents(spark, data_dir).select("doc_id", "text", "source")
    return mix_sources(docs, EVEN_MIXTURE).drop("text")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each segment's position."""
    segments = pack_documents(
        _read_documents(spark, data_dir), default_tokenizer_path(), END_ID
    )
    return segments.withColumn("ids", crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training with one of four folds ``held_out``."""
    docs = _read_documents(spark, data_dir)
    held_out = in_fold(4, 2)
    return identify_language(docs, fit_language_model(docs.where(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        col("lang_score").alias("score"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base checks and learned rules."""
    docs = _read_documents(spark, data_dir)
    evaluated = apply_quality_rules(
        docs, fit_quality_rules(docs, _read_labels(spark, data_dir, "quality"))
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "rejected_by")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines seen in earlier documents; return line counts and a hash of the remaining text."""
    return dedup_lines(
        _read_documents(spark, data_dir).select("doc_id", "text")
    ).select("doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256"))


def deduplicated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop 13-grams seen in earlier documents; return word counts and a hash of the remainder."""
    return dedup_substrings(
        _read_documents(spark, data_dir).select("doc_id", "text")
    ).select("doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256"))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours, excluding itself, of each embedding with id % 100 = 0."""
    vectors = Tables(spark, data_dir).read("embeddings")
    return OneBitIndex.build(vectors).search(vectors.where("vec_id % 100 = 0"), k=10)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs with shingle Jaccard similarity >= 0.85."""
    return find_near_duplicate_groups(
        _read_documents(spark, data_dir), NearDuplicateSettings(min_percent=85)
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and group, linking pairs with Hamming distance <= 4."""
    return find_simhash_groups(_read_documents(spark, data_dir))
