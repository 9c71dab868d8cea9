"""Turn raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last return the ``documents`` columns and pass through extra columns of any name. Empty
input produces empty output, and texts are never truncated.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, octet_length, struct

from taxolink.llm.columns import WORD_PATTERN, null_to_empty
from taxolink.llm.language import UNDETERMINED, fit_language_model, identify_language
from taxolink.llm.line_dedup import dedup_lines
from taxolink.llm.mixing import MixSettings, mix_sources
from taxolink.llm.near_dedup import drop_near_duplicates
from taxolink.llm.packing import pack_documents
from taxolink.llm.plans import END_ID, default_tokenizer_path
from taxolink.runtime import materialize_as_parquet
from taxolink.sources.tables import Tables

_log = logging.getLogger(__name__)

MIN_LANGUAGE_SCORE = 0.5
# Once its shared lines are removed, a near-duplicate no longer resembles its original.
MIN_RETENTION_RATIO = 0.2
# Upsampling would undo the deduplication, so large sources are downsampled and none is repeated.
MIX_SETTINGS = MixSettings(max_epochs=1.0, budget=0.8)


def _to_operator_input(docs: DataFrame) -> DataFrame:
    """Select the operator inputs, saving all but ``text`` in ``others`` to avoid overwrites."""
    input_df = docs.select("doc_id", "text", "source", struct("*").alias("others"))
    return input_df.withColumn("others", col("others").dropFields("text"))


def _restore_columns(
    result_df: DataFrame, docs: DataFrame, **overrides: Column
) -> DataFrame:
    """Restore the columns of ``docs`` after running an operator on :func:`_to_operator_input`."""
    overrides["text"] = col("text")
    columns = (
        overrides.get(name, col("others")[name]).alias(name) for name in docs.columns
    )
    return result_df.select(*columns)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose most likely language has a probability below 0.5.

    Null texts and texts without letters are dropped, two-way ties are kept, and duplicate rows get
    the same result. Rows without a ``lang`` are classified but not used for training. If no row
    containing a letter is labelled, no language can be ruled out: a warning is logged and every
    text containing a letter is kept.
    """
    model = fit_language_model(docs)
    if not model.parsers:
        _log.warning(
            "no text is labelled with a language, so only letterless texts are dropped"
        )
        return docs.where(col("text").rlike(r"\p{L}"))
    is_known = (col("lang_pred") != UNDETERMINED) & (
        col("lang_score") >= MIN_LANGUAGE_SCORE
    )
    return _restore_columns(
        identify_language(_to_operator_input(docs), model).where(is_known), docs
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each repeated line only in its first document, and recompute ``n_chars``.

    A document that loses lines is dropped if no words or under 20% of its bytes remain. Null text
    becomes an empty string. Duplicate rows get the same result and are not deduplicated against
    each other. Rows without an id neither lose lines nor cause other rows to lose them.
    """
    deduped_df = dedup_lines(
        _to_operator_input(docs).withColumn("size", octet_length(null_to_empty("text")))
    )
    is_too_short = (octet_length("text") < MIN_RETENTION_RATIO * col("size")) | ~col(
        "text"
    ).rlike(WORD_PATTERN)
    filtered_df = deduped_df.where((col("n_dropped") == 0) | ~is_too_short)
    return _restore_columns(filtered_df, docs, n_chars=length("text").cast("long"))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (five-word shingles, similarity 0.8).

    If several rows share that id, the one with the minimum text is kept. Null texts and texts
    without words never match, and rows without an id are always kept.
    """
    return drop_near_duplicates(docs)


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 80% of the tokens, spread as evenly across sources as their sizes allow.

    Null is treated as its own source, and null or empty text counts as one token. Whole documents
    are sampled in hash order, duplicate rows are sampled together, and each source meets its quota
    to the nearest document.
    """
    return _restore_columns(mix_sources(_to_operator_input(docs), MIX_SETTINGS), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and return their chunks packed into sequences of 4,096 token ids.

    Every row is packed, including duplicates and rows without an id. Null or empty text yields only
    the end token, and a long text is split across as many sequences as it needs.
    """
    return pack_documents(docs, default_tokenizer_path(), END_ID)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", keep_one_of_near_duplicates),
    ("source_mixing", balance_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each as Parquet in the shared directory."""
    docs = Tables(spark, sf_dir).read("documents")
    for name, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir), name)
    return docs
