"""Deduplicate passages across documents using super-k-mer partitioning.

A passage is removed if it also occurs in a document with a smaller id. Each window of words is
bucketed by its minimiser, the smallest hash of its short phrases, so identical windows land in the
same bucket. Adjacent windows usually share a minimiser and are shuffled as one string, a
super-k-mer (Deorowicz et al., "KMC 2", 2015). Each word is therefore shuffled about three times
instead of once per window. Each bucket sorts its windows and compares the actual words.

A passage shared by much of the corpus would skew its buckets, so super-k-mers with a frequent
minimiser are salted across all buckets. Salted windows with no earlier duplicate in their bucket
are resolved afterwards with a partial aggregation and a split join.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    collect_set,
    size,
    sort_array,
    struct,
)

from taxolink.llm import chunks
from taxolink.llm.columns import complement_spans, let, take_runs, total_length, words
from taxolink.llm.corpus import ROW_KEY, Corpus
from taxolink.llm.waves import Wave, plan_waves, checkpoint_to_storage, union_waves
from taxolink.operators.skew import split_join
from taxolink.runtime import task_count

_PHRASE_WORDS = 3
_MAX_WINDOWS = 32
_COMMON_PHRASE_PENALTY = np.uint64(1 << 63)
_SUPER_KMERS_SCHEMA = """bucket int, minimiser int, spread boolean, text binary,
    row_id long, row_tag long, start int, windows int"""
# A span with non-null ``words`` is one unresolved window that may also occur in other buckets.
_SPANS_SCHEMA = "row_id long, row_tag long, start int, stop int, words binary"


def _hash_phrases(tokenized: chunks.TokenizedTexts, window: int) -> np.ndarray:
    return chunks.window_hashes(tokenized.hashes(), min(_PHRASE_WORDS, window))


def _join_word_runs(
    tokenized: chunks.TokenizedTexts, offsets: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Join each run of words into a space-separated string."""
    run_words = tokenized.vocabulary.take(
        tokenized.ids[chunks.concat_ranges(offsets, lengths)]
    )
    return pc.binary_join(
        chunks.to_list_array(run_words.cast(pa.binary()), lengths), b" "
    )


@dataclass(frozen=True)
class _SuperKmerPartitioner:
    """Splits texts into super-k-mers and assigns those in the current wave to buckets.

    Two rules limit bucket skew. A ``common`` phrase is used as a minimiser only if the window has
    no other, and duplicate super-k-mers in a chunk carry their text only for the smallest id.
    """

    window: int
    wave: Wave
    common: np.ndarray

    def _minimisers(self, tokenized: chunks.TokenizedTexts) -> np.ndarray:
        hashes = _hash_phrases(tokenized, self.window)
        ranks = (hashes >> np.uint64(1)) | (
            chunks.is_in(hashes, self.common) * _COMMON_PHRASE_PENALTY
        )
        min_ranks = ranks[: len(tokenized.ids) - self.window + 1].copy()
        for offset in range(1, len(ranks) - len(min_ranks) + 1):
            np.minimum(
                min_ranks, ranks[offset : offset + len(min_ranks)], out=min_ranks
            )
        return min_ranks

    def _super_kmers(self, chunk: pa.RecordBatch) -> list[pa.RecordBatch]:
        tokenized = chunks.split_words(chunk["text"])
        window_counts = np.maximum(tokenized.counts - self.window + 1, 0)
        if not window_counts.any():
            return []
        text_starts = chunks.start_offsets(tokenized.counts)
        offsets = chunks.concat_ranges(text_starts, window_counts)
        rows = np.repeat(np.arange(len(window_counts)), window_counts)
        minimisers = self._minimisers(tokenized)[offsets]

        runs = chunks.find_run_starts(rows, minimisers)
        index_in_run = np.arange(len(offsets)) - np.repeat(
            runs, np.diff(runs, append=len(offsets))
        )
        kmer_starts = np.flatnonzero(index_in_run % _MAX_WINDOWS == 0)
        sizes = np.diff(kmer_starts, append=len(offsets))
        kmer_starts, sizes = np.stack([kmer_starts, sizes])[
            :, self.wave.holds(minimisers[kmer_starts])
        ]
        offsets, rows, minimisers = (
            offsets[kmer_starts],
            rows[kmer_starts],
            minimisers[kmer_starts],
        )
        kmer_texts = _join_word_runs(tokenized, offsets, sizes + self.window - 1)

        ids, tags = (chunk[name].to_numpy()[rows] for name in ROW_KEY)
        starts = offsets - text_starts[rows]
        is_duplicate = _is_later_duplicate(
            kmer_texts.dictionary_encode().indices.to_numpy(), ids
        )
        is_salted = is_duplicate | (minimisers >= _COMMON_PHRASE_PENALTY)
        bucket_keys = np.where(
            is_salted, chunks.splitmix64(ids) + starts.view(np.uint64), minimisers
        )
        buckets = np.arange(
            self.wave.number, self.wave.groups, self.wave.count, np.int32
        )
        columns = {
            "bucket": buckets[chunks.splitmix64(bucket_keys) % len(buckets)],
            "minimiser": minimisers.astype(np.int32),
            "spread": is_salted,
            "text": pc.if_else(is_duplicate, b"", kmer_texts),
            "row_id": ids,
            "row_tag": tags,
            "start": starts.astype(np.int32),
            "windows": sizes.astype(np.int32),
        }
        return [pa.record_batch(columns)]

    def send(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield batches with one row for each of the partition's super-k-mers in this wave."""
        for chunk in chunks.iter_row_chunks(batches):
            yield from self._super_kmers(chunk)


def _is_later_duplicate(groups: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Flag items whose id is greater than the minimum id in their group."""
    min_ids = np.full(groups.max(initial=0) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_ids, groups, ids)
    return ids > min_ids[groups]


def _flag_repeated_windows(
    word_ids: np.ndarray, offsets: np.ndarray, ids: np.ndarray, window: int
) -> np.ndarray:
    """Flag the windows at ``offsets`` that also occur in a document with a smaller id."""
    hashes = chunks.window_hashes(chunks.splitmix64(word_ids), window)[offsets]
    order = np.argsort(hashes)
    hash_counts = np.diff(chunks.find_run_starts(hashes[order]), append=len(order))
    candidates = order[np.repeat(hash_counts > 1, hash_counts)]

    columns = [word_ids[offsets[candidates] + i] for i in range(window)]
    order = np.lexsort(columns)
    group_starts = chunks.find_run_starts(*(column[order] for column in columns))
    groups = np.repeat(
        np.arange(len(group_starts)), np.diff(group_starts, append=len(order))
    )
    is_repeated = np.zeros(len(offsets), bool)
    is_repeated[candidates[order]] = _is_later_duplicate(groups, ids[candidates[order]])
    return is_repeated


def _build_spans_table(
    keys: pa.Table, starts: np.ndarray, stops: np.ndarray, texts: pa.Array
) -> pa.Table:
    bounds = {"start": starts.astype(np.int32), "stop": stops.astype(np.int32)}
    return pa.table({name: keys[name] for name in ROW_KEY} | bounds | {"words": texts})


def _find_bucket_spans(super_kmers: pa.Table, window: int) -> pa.Table:
    """Return the word spans of a bucket's repeated windows and its unresolved salted windows."""
    groups = (
        super_kmers["minimiser"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    shares_minimiser = np.bincount(groups)[groups] > 1
    super_kmers = super_kmers.filter(
        shares_minimiser | super_kmers["spread"].to_numpy()
    )

    texts = super_kmers["text"].combine_chunks()
    keys = super_kmers.select(ROW_KEY)
    ids, tags, starts, sizes = (
        super_kmers[n].to_numpy() for n in (*ROW_KEY, "start", "windows")
    )
    rows = np.repeat(np.arange(len(sizes)), sizes)
    positions = chunks.concat_ranges(starts, sizes)
    tokenized = chunks.split_words(texts.view(pa.string()))
    offsets = chunks.concat_ranges(chunks.start_offsets(tokenized.counts), sizes)
    repeated = (tokenized.counts == 0)[rows]
    repeated[~repeated] = _flag_repeated_windows(
        tokenized.ids, offsets[~repeated], ids[rows[~repeated]], window
    )

    pending = np.flatnonzero(super_kmers["spread"].to_numpy()[rows] & ~repeated)
    pending_texts = _join_word_runs(
        tokenized, offsets[pending], np.full(len(pending), window)
    )
    pending_starts = positions[pending]
    unresolved = _build_spans_table(
        keys.take(rows[pending]), pending_starts, pending_starts + window, pending_texts
    )

    rows = rows[repeated]
    positions = positions[repeated]
    run_starts = chunks.find_run_starts(
        ids[rows], tags[rows], positions - np.arange(len(positions))
    )
    stops = (
        positions[run_starts] + np.diff(run_starts, append=len(positions)) + window - 1
    )
    null_texts = pa.nulls(len(run_starts), pa.binary())
    resolved = _build_spans_table(
        keys.take(rows[run_starts]), positions[run_starts], stops, null_texts
    )
    return pa.concat_tables([resolved, unresolved])


def find_repeated_spans(
    corpus: Corpus, window: int = 13, bucket_bytes: int = 3 << 20, waves: int = 2
) -> DataFrame:
    """Find word spans ``[start, stop)`` whose windows also occur in a document with a smaller id.

    There is one bucket per ``bucket_bytes`` of text, and a task holds one bucket at a time. The
    buckets are processed in at most ``waves`` passes, each of which rereads the texts.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    num_buckets = max(
        task_count(corpus.docs.sparkSession), corpus.text_bytes // bucket_bytes
    )
    common_phrases = corpus.frequent_keys(
        lambda texts: _hash_phrases(chunks.split_words(texts), window),
        num_buckets * window,
    )
    texts_df = corpus.identified_texts().sortWithinPartitions(*ROW_KEY)
    span_dfs = []
    for wave in plan_waves(num_buckets, corpus.text_bytes, waves):
        kmers_df = texts_df.mapInArrow(
            _SuperKmerPartitioner(window, wave, common_phrases).send,
            _SUPER_KMERS_SCHEMA,
        )
        by_bucket = wave.grouped(kmers_df, "bucket")
        spans_df = by_bucket.applyInArrow(
            lambda bucket: _find_bucket_spans(bucket, window), _SPANS_SCHEMA
        )
        span_dfs.append(checkpoint_to_storage(spans_df, "spans"))

    pending_df = union_waves(span_dfs).where("words IS NOT NULL")
    first_ids_df = pending_df.groupBy("words").agg(F.min("row_id").alias("first_id"))
    repeated_df = (
        split_join(pending_df, first_ids_df, ["words"])
        .where("row_id > first_id")
        .drop("first_id")
    )
    return (
        union_waves(span_dfs)
        .where("words IS NULL")
        .unionByName(repeated_df)
        .drop("words")
    )


def _remove_spans(all_words: Column) -> Column:
    empty_array = array().cast("array<int>")
    n_words = size(all_words)
    # With starts and stops sorted independently, the n-th stop precedes the next start exactly
    # where no span covers the words.
    stops = coalesce(sort_array("spans.stop"), empty_array)
    return let(
        complement_spans(coalesce("spans.start", empty_array), stops, n_words),
        lambda runs: struct(
            array_join(take_runs(all_words, runs), " ").alias("text"),
            n_words.cast("long").alias("n_words"),
            (n_words - total_length(runs)).alias("n_removed"),
            runs.alias("kept_runs"),
        ),
    )


def dedup_substrings(
    docs: DataFrame, window: int = 13, bucket_bytes: int = 3 << 20, waves: int = 2
) -> DataFrame:
    """Remove from ``text`` every window of words that also occurs under a smaller ``doc_id``.

    Windows are matched against the original input, and the remaining words are joined by single
    spaces. Adds ``n_words``, ``n_removed`` and ``kept_runs``, the ``(start, length)`` runs of
    remaining words. Null text has no words and becomes an empty string. Rows with the same id are
    not deduplicated against each other, and rows with a null id are excluded from matching. Each
    text is split on a single worker, which needs about 15 times the text's size in memory.
    """
    corpus = Corpus(docs)
    spans_df = (
        find_repeated_spans(corpus, window, bucket_bytes, waves)
        .groupBy(*ROW_KEY)
        .agg(sort_array(collect_set(struct("start", "stop"))).alias("spans"))
    )
    return corpus.with_findings(spans_df, let(words("text"), _remove_spans))
