"""Character n-gram TF-IDF: fit a vocabulary on a corpus and turn titles into unit vectors.

Duplicate titles are tokenized into n-grams only once. Where a function takes ``by``, each
combination of those columns is an independent corpus with its own vocabulary.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    isnull,
    least,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    row_number,
    sha2,
    sort_array,
    sqrt,
    struct,
    to_json,
    unhex,
)

from taxolink.functions.grams import Vectorizer
from taxolink.functions.text import char_ngrams
from taxolink.functions.vectors import Unpack, not_packed, l2_normalize
from taxolink.operators.concepts import SOURCE, TARGET, filter_by_side
from taxolink.operators.skew import (
    BROADCAST_ROWS,
    broadcast_join_if_small,
    split_join,
    top_per_group,
)
from taxolink.runtime import (
    run_concurrently,
    dropping_shuffles,
    materialize,
    spread,
    store_compactly,
    task_count,
)
from taxolink.settings import DEFAULT_SETTINGS, MatchSettings

VECTOR_TYPE = "struct<grams: array<int>, weights: array<double>>"
PACKED_VECTOR_TYPE = "struct<title: string, entries: bigint>"
# Caps the number of partitions sending their top n-grams to the one task selecting the vocabulary.
_MAX_SHORTLISTS = 64
_IDS_PER_PARTITION = 1 << 33


def with_title_id(corpus: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``title_id``, a fixed-length hash of the title used as a join and grouping key."""
    hash_input = (
        to_json(struct(*by, "title_normalized")) if by else col("title_normalized")
    )
    return corpus.withColumn("title_id", unhex(sha2(hash_input, 224)))


def _explode_ngrams(
    titles: DataFrame, keys: Sequence[str], settings: MatchSettings
) -> DataFrame:
    """Explode titles into one row per ``gram``, partitioned so grouping by title needs no shuffle.

    Repartitioning before tokenizing avoids shuffling the far more numerous n-grams.
    """
    grams = char_ngrams("title_normalized", settings.ngram_min, settings.ngram_max)
    partitioned = titles.repartition(task_count(titles.sparkSession), *keys)
    return partitioned.select(*keys, explode(grams).alias("gram"))


def count_ngrams(
    titles: DataFrame, keys: Sequence[str], settings: MatchSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the term frequency (``tf``) of each ``gram`` per title, identified by ``keys``."""
    tf = count("*").cast("int").alias("tf")
    return _explode_ngrams(titles, keys, settings).groupBy(*keys, "gram").agg(tf)


def compute_ngram_frequencies(
    corpus: DataFrame,
    settings: MatchSettings = DEFAULT_SETTINGS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Count each n-gram's occurrences (``corpus_freq``) and rows containing it (``doc_freq``)."""
    titles = corpus.groupBy(*by, "title_normalized").agg(count("*").alias("copies"))
    grams = char_ngrams("title_normalized", settings.ngram_min, settings.ngram_max)
    return (
        spread(titles, *by, "title_normalized")
        .select(*by, "copies", grams.alias("grams"))
        .selectExpr(
            *by,
            "stack(2, grams, copies, 0L, array_distinct(grams), 0L, copies)"
            " AS (counted, occurrences, documents)",
        )
        .select(*by, explode("counted").alias("gram"), "occurrences", "documents")
        .groupBy(*by, "gram")
        .agg(
            F.sum("occurrences").alias("corpus_freq"),
            F.sum("documents").alias("doc_freq"),
        )
    )


def fit_vocabulary(
    corpus: DataFrame,
    settings: MatchSettings = DEFAULT_SETTINGS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Select the most frequent n-grams with their frequency rank (``gram_id``) and ``idf``.

    Ties at the cutoff are broken by ascending gram. With N corpus rows, ``idf`` is
    ``ln((1 + N) / (1 + doc_freq)) + 1``.
    """
    frequencies = compute_ngram_frequencies(corpus, settings, by)
    order = [desc("corpus_freq"), "gram"]
    doc_counts = corpus.groupBy(*by).agg(count("*").alias("n_documents"))
    if by:
        vocab = top_per_group(
            materialize(frequencies), by, order, settings.max_features, "gram_id"
        )
        vocab = split_join(vocab, doc_counts, by)
    else:
        if task_count(corpus.sparkSession) > _MAX_SHORTLISTS:
            row_index = monotonically_increasing_id() % _IDS_PER_PARTITION
            local_top = frequencies.sortWithinPartitions(*order).where(
                row_index < settings.max_features
            )
            frequencies = local_top.repartition(_MAX_SHORTLISTS, "gram")
        vocab = frequencies.orderBy(*order).limit(settings.max_features)
        # The unpartitioned window is safe because at most ``max_features`` rows remain.
        gram_id = row_number().over(Window.orderBy(*order))
        vocab = vocab.withColumns(
            {"gram_id": gram_id, "n_documents": doc_counts.scalar()}
        )
    idf = "ln((1 + n_documents) / (1 + doc_freq)) + 1 AS idf"
    return vocab.selectExpr(*by, "gram", "gram_id", "corpus_freq", "doc_freq", idf)


def compute_term_weights(
    corpus: DataFrame, vocabulary: DataFrame, settings: MatchSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute L2-normalized TF-IDF weights, one row per corpus row and in-vocabulary n-gram."""
    keys = ["side", "row_no"]
    counts = count_ngrams(corpus, keys, settings)
    idfs = vocabulary.select("gram", "idf")
    weight = col("tf") * col("idf")
    norm = sqrt(F.sum(weight * weight).over(Window.partitionBy("row_no", "side")))
    in_vocab = broadcast_join_if_small(counts, idfs, ["gram"], settings.max_features)
    return in_vocab.select(*keys, "gram", "tf", (weight / norm).alias("weight"))


def count_oov_ngrams(
    titles: DataFrame,
    keys: Sequence[str],
    vocabulary: DataFrame,
    settings: MatchSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute the count and share of out-of-vocabulary n-grams for each title that has n-grams."""
    idfs = vocabulary.select("gram", "idf")
    grams = _explode_ngrams(titles, keys, settings)
    return (
        broadcast_join_if_small(grams, idfs, ["gram"], settings.max_features, "left")
        .groupBy(*keys)
        .agg(count("*").alias("n_grams"), count_if(isnull("idf")).alias("n_unknown"))
        .withColumn("unknown_share", col("n_unknown") / col("n_grams"))
    )


def with_serial_id(rows: DataFrame) -> DataFrame:
    """Add a unique ``serial`` ID, the cheapest key for grouping n-grams, and checkpoint."""
    return materialize(rows.withColumn("serial", monotonically_increasing_id()))


def can_pack_vectors(settings: MatchSettings, by: Sequence[str] = ()) -> bool:
    """Return whether there is one vocabulary, small enough to send to every task for unpacking."""
    return not by and settings.max_features <= BROADCAST_ROWS


def with_packed_vectors(
    rows: DataFrame, settings: MatchSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Replace ``title_normalized`` with a packed ``vector`` column."""
    title = make_valid_utf8("title_normalized")
    n_grams = length(title).cast("long") * (settings.ngram_max - settings.ngram_min + 1)
    max_entries = least(n_grams, lit(settings.max_features))
    vector = struct(title.alias("title"), max_entries.alias("entries"))
    return rows.withColumn("vector", vector).drop("title_normalized")


def make_unpacker(
    vocabulary: DataFrame, settings: MatchSettings = DEFAULT_SETTINGS
) -> Unpack:
    """Build a function that unpacks vectors. Requires :func:`can_pack_vectors` to be true."""
    vocab_table = vocabulary.select("gram", "gram_id", "idf").toArrow()
    return Vectorizer(vocab_table, settings.ngram_min, settings.ngram_max).unpack


def unpacked(vector: str, unpack: Unpack) -> Column:
    """Unpack the named column into sparse vectors with ``grams`` and ``weights``."""

    def unpack_batch(vectors: pa.Array) -> pa.Array:
        return unpack(vectors)

    return arrow_udf(unpack_batch, VECTOR_TYPE)(vector)


def with_vectors(
    rows: DataFrame,
    vocabulary: DataFrame,
    settings: MatchSettings = DEFAULT_SETTINGS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Replace each title with a sparse ``vector`` that is either L2-normalized or empty.

    ``rows`` must have the ``serial`` column added by :func:`with_serial_id`.
    """
    if can_pack_vectors(settings, by):
        # Vectorize per title so that no task has to hold or spill one row per n-gram.
        packed = with_packed_vectors(spread(rows, "serial"), settings).drop("serial")
        return packed.withColumn(
            "vector", unpacked("vector", make_unpacker(vocabulary, settings))
        )
    keys = ["serial", *by]
    grams = _explode_ngrams(rows, keys, settings)
    idfs = vocabulary.drop("corpus_freq", "doc_freq")
    if by:
        # Avoid a broadcast: the combined size of the per-group vocabularies is unbounded.
        in_vocab = grams.join(idfs.hint("merge"), ["gram", *by])
    else:
        in_vocab = broadcast_join_if_small(grams, idfs, ["gram"], settings.max_features)
    vector = struct(
        col("terms.gram_id").alias("grams"),
        l2_normalize(col("terms.weight")).alias("weights"),
    )
    vectors = (
        in_vocab.groupBy("serial", "gram_id")
        .agg((count("*") * F.max("idf")).alias("weight"))
        .groupBy("serial")
        .agg(sort_array(collect_list(struct("gram_id", "weight"))).alias("terms"))
        .select("serial", vector.alias("vector"))
    )
    empty_vector = expr(f"CAST(struct(array(), array()) AS {VECTOR_TYPE})")
    # Vectors are many times larger than Spark estimates from the titles: never broadcast them.
    joined = rows.join(vectors.hint("merge"), "serial", "left")
    filled = joined.withColumn("vector", coalesce("vector", empty_vector))
    return filled.drop("serial", "title_normalized")


@dataclass(frozen=True)
class FittedCorpus:
    """A combined source and target corpus with its fitted vocabulary and vectors, all persisted.

    Attributes:
        rows: Every corpus row, with its ``title_id``.
        vocabulary: The result of :func:`fit_vocabulary`.
        leaders: Per side and title, the first ``top_k`` rows by code and row number, with their
            rank (``place``) and ``vector``. Rows with identical titles always tie, so no other
            row can appear in a top-k list.
        unpack: The function tasks must apply to those vectors, which are packed when possible.
    """

    rows: DataFrame
    vocabulary: DataFrame
    leaders: DataFrame
    settings: MatchSettings
    by: Sequence[str] = ()
    unpack: Unpack = not_packed

    def titles(self, side: str) -> DataFrame:
        """Return one row per distinct title on ``side``, with its first concept and its vector."""
        return filter_by_side(self.leaders, side).where("place = 1").drop("place")

    def copies(self, side: str) -> DataFrame:
        """Count the rows (``copies``) per ``title_id`` on ``side``."""
        return (
            filter_by_side(self.rows, side)
            .groupBy("title_id")
            .agg(count("*").alias("copies"))
        )


def fit_corpus(
    corpus: DataFrame,
    settings: MatchSettings = DEFAULT_SETTINGS,
    by: Sequence[str] = (),
    sides: Sequence[str] = (SOURCE, TARGET),
) -> FittedCorpus:
    """Fit the vocabulary on the entire combined corpus and vectorize the titles of ``sides``.

    ``title_id`` takes more disk space than the compressed title, so it is recomputed on read.
    """
    spark = corpus.sparkSession
    can_pack = can_pack_vectors(settings, by)
    rows = store_compactly(corpus, "corpus")
    side_rows = rows.where(col("side").isin(*sides))
    title_keys = ["title_normalized", "side", *by]
    ranked = top_per_group(
        side_rows, title_keys, ["code", "row_no"], settings.top_k, "place"
    )
    with dropping_shuffles(spark):
        vocabulary, top_rows = run_concurrently(
            spark,
            lambda: materialize(fit_vocabulary(rows, settings, by)),
            lambda: store_compactly(ranked, "leaders"),
        )
    rows, top_rows = with_title_id(rows, by), with_title_id(top_rows, by)
    if can_pack:
        leaders = with_packed_vectors(top_rows, settings)
        unpack = make_unpacker(vocabulary, settings)
    else:
        vectors = with_vectors(with_serial_id(top_rows), vocabulary, settings, by)
        leaders, unpack = materialize(vectors), not_packed
    return FittedCorpus(rows, vocabulary, leaders, settings, tuple(by), unpack)
