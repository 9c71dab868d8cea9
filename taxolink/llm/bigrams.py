"""Partition a corpus's bigrams into balanced shards and aggregate their counts per shard.

Bigrams are partitioned by context, so most contexts (restaurants, in Chinese restaurant process
terms) fit entirely in one shard. To avoid skew, a frequent context is partitioned by the next token
instead. For a frequent bigram, only counts go to its shard; its occurrences are partitioned by
document.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from taxolink.llm import chunks
from taxolink.llm.corpus import ROW_KEY
from taxolink.llm.waves import Wave

# Words never contain a space, so it is a safe boundary token. It terminates every text and serves
# as the context of the first word.
BOUNDARY_HASH = np.uint64(xxhash.xxh3_64_intdigest(b" "))
# Both schemas hold distinct bigrams with their training counts (``customers``) and the
# ``occurrences`` to score, stored as bigram indexes in per-document runs of ``lengths``.
# A fragment holds one chunk's data for a shard; a shard row merges all of its fragments.
_OCCURRENCE_FIELDS = "row_id array<long>, row_tag array<long>, lengths array<int>, occurrences array<int>"
_BIGRAM_FIELDS_TEMPLATE = "{0}words array<long>, {0}contexts array<int>, {0}tokens array<int>, {0}customers array<long>"
SHARD_FRAGMENT_SCHEMA = f"shard int, context array<long>, token array<long>, customers array<long>, {_OCCURRENCE_FIELDS}"
SHARD_SCHEMA = f"shard int, {_BIGRAM_FIELDS_TEMPLATE.format('')}, {_BIGRAM_FIELDS_TEMPLATE.format('shared_')}, common array<int>, {_OCCURRENCE_FIELDS}"
_SHARD_FRAGMENT_COLUMNS = [
    "shard",
    "context",
    "token",
    "customers",
    *ROW_KEY,
    "lengths",
    "occurrences",
]
_CHUNK_BYTES = 6 << 20


def tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sorted distinct token hashes, each token's index into them, and token counts per text."""
    words = chunks.split_words(pc.ascii_lower(texts))
    hashes, ranks = np.unique(
        np.append(words.vocabulary_hashes(), BOUNDARY_HASH), return_inverse=True
    )
    token_ids = np.insert(words.ids, np.cumsum(words.counts), len(words.vocabulary))
    return hashes, ranks.astype(np.int32)[token_ids], words.counts + 1


def hash_bigrams(context_hashes: np.ndarray, token_hashes: np.ndarray) -> np.ndarray:
    """Combine context and token hashes into one hash per bigram."""
    return chunks.splitmix64(chunks.splitmix64(context_hashes) ^ token_hashes)


def words_and_pairs(texts: pa.Array) -> np.ndarray:
    """Return the hash of every token and bigram occurrence in the texts."""
    hashes, token_ids, _ = tokenize(texts)
    return np.append(
        hashes[token_ids],
        hash_bigrams(np.roll(hashes[token_ids], 1), hashes[token_ids]),
    )


def _encode_bigrams(
    context_hashes: np.ndarray, token_hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct word hashes and an integer code for each bigram."""
    encoded = pa.array(np.append(context_hashes, token_hashes)).dictionary_encode()
    word_hashes, ranks = np.unique(encoded.dictionary, return_inverse=True)
    context_ids, token_ids = encoded.indices.to_numpy().reshape(2, -1)
    return word_hashes, ranks[context_ids] * len(word_hashes) + ranks[token_ids]


@dataclass(frozen=True, eq=False)
class BigramPartitioner:
    """Partitions bigrams across a wave's shards; ``common`` holds frequent word and bigram hashes."""

    wave: Wave
    common: np.ndarray

    def _shard(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % np.uint64(self.wave.groups)).astype(np.int32)

    def _shares(self, chunk: pa.RecordBatch) -> Iterator[tuple]:
        hashes, tokens, token_counts = tokenize(chunk["text"])
        contexts = np.roll(tokens, 1)
        row_indexes = np.repeat(
            np.arange(len(token_counts), dtype=np.int32), token_counts
        )
        row_ids, row_tags = (chunk[name].to_numpy() for name in ROW_KEY)
        train_counts = chunk["copies"].to_numpy()[row_indexes]

        is_common = chunks.is_in(hashes, self.common)
        shards = self._shard(hashes)[np.where(is_common[contexts], tokens, contexts)]
        both_common = np.flatnonzero(is_common[contexts] & is_common[tokens])
        bigram_hashes = hash_bigrams(
            hashes[contexts[both_common]], hashes[tokens[both_common]]
        )
        shards[both_common] = self._shard(bigram_hashes)

        is_hot = chunks.is_in(bigram_hashes, self.common)
        _, first_indexes, inverse = np.unique(
            bigram_hashes[is_hot], return_index=True, return_inverse=True
        )
        hot_positions = both_common[is_hot]
        first_hot_positions = hot_positions[first_indexes]
        hot_counts = np.bincount(inverse, train_counts[hot_positions]).astype(np.int64)
        shards = np.append(shards, shards[first_hot_positions])
        shards[hot_positions] = self._shard(chunks.splitmix64(row_ids))[
            row_indexes[hot_positions]
        ]
        train_counts[hot_positions] = 0

        train_counts = np.append(train_counts, hot_counts)
        bigram_codes = contexts.astype(np.int64) * len(hashes) + tokens
        bigram_codes = np.append(bigram_codes, bigram_codes[first_hot_positions])
        for shard, positions in chunks.groups(shards):
            if not self.wave.holds(shard):
                continue
            distinct_codes, bigram_indexes = chunks.factorize(bigram_codes[positions])
            is_occurrence = positions < len(tokens)
            doc_indexes, lengths = np.unique(
                row_indexes[positions[is_occurrence]], return_counts=True
            )
            yield (
                shard,
                *(
                    hashes[word_ids].view(np.int64)
                    for word_ids in np.divmod(distinct_codes, len(hashes))
                ),
                np.bincount(bigram_indexes, train_counts[positions]).astype(np.int64),
                row_ids[doc_indexes],
                row_tags[doc_indexes],
                lengths.astype(np.int32),
                bigram_indexes[is_occurrence],
            )

    def send(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield non-empty ``SHARD_FRAGMENT_SCHEMA`` rows; ``copies`` is each text's training weight."""
        for chunk in chunks.iter_row_chunks(batches, _CHUNK_BYTES):
            if fragments := list(self._shares(chunk)):
                shards, *columns = zip(*fragments)
                list_arrays = (
                    chunks.to_list_array(np.concatenate(column), [*map(len, column)])
                    for column in columns
                )
                yield pa.record_batch(
                    [pa.array(shards, pa.int32()), *list_arrays],
                    _SHARD_FRAGMENT_COLUMNS,
                )

    def count(self, fragments: pa.Table) -> pa.Table:
        """Merge a shard's fragments into one ``SHARD_SCHEMA`` row, with a shard-local bigram order."""
        columns = {
            name: chunks.flatten_column(fragments, name)
            for name in _SHARD_FRAGMENT_COLUMNS[1:]
        }
        chunks.release_memory()
        word_hashes, bigram_codes = _encode_bigrams(
            columns.pop("context"), columns.pop("token")
        )
        chunks.release_memory()
        distinct_codes, bigram_indexes = chunks.factorize(bigram_codes)
        train_counts = np.bincount(bigram_indexes, columns.pop("customers")).astype(
            np.int64
        )
        bigrams = Dishes(
            word_hashes,
            *np.int32(np.divmod(distinct_codes, len(word_hashes))),
            train_counts,
        )

        is_common = chunks.is_in(word_hashes.view(np.uint64), self.common)
        both_common = np.flatnonzero(
            is_common[bigrams.contexts] & is_common[bigrams.tokens]
        )
        common_indexes = np.int32(
            both_common[chunks.is_in(bigrams.hashes(both_common), self.common)]
        )
        shared_fields = bigrams.only(bigrams.shared(common_indexes))._asdict()

        num_bigrams, num_occurrences = (
            pc.list_value_length(fragments[name]).to_numpy()
            for name in ("token", "occurrences")
        )
        columns["occurrences"] = bigram_indexes[
            columns["occurrences"]
            + chunks.start_offsets(num_bigrams).repeat(num_occurrences)
        ]
        return build_shard_row(
            fragments,
            **bigrams._asdict(),
            **{f"shared_{name}": values for name, values in shared_fields.items()},
            common=common_indexes,
            **columns,
        )


def build_shard_row(rows: pa.Table, **arrays: np.ndarray) -> pa.Table:
    """Build a single-row table with the ``shard`` of ``rows`` and one list column per array."""
    list_columns = {
        name: chunks.to_list_array(values, [len(values)])
        for name, values in arrays.items()
    }
    return pa.table({"shard": rows["shard"][:1]} | list_columns)


class Dishes(NamedTuple):
    """Distinct bigrams, as indexes into the ``words`` hashes, with training counts in ``customers``."""

    words: np.ndarray
    contexts: np.ndarray
    tokens: np.ndarray
    customers: np.ndarray

    @classmethod
    def read(cls, shard: pa.Table, prefix: str = "") -> "Dishes":
        """Read a stored shard's bigrams, or only the :meth:`shared` ones with prefix ``shared_``."""
        return cls(
            *(chunks.flatten_column(shard, prefix + name) for name in cls._fields)
        )

    def hashes(self, indexes: np.ndarray | slice) -> np.ndarray:
        """Return the hashes of the selected bigrams."""
        word_hashes = self.words.view(np.uint64)
        return hash_bigrams(
            word_hashes[self.contexts[indexes]], word_hashes[self.tokens[indexes]]
        )

    def shared(self, common_indexes: np.ndarray) -> np.ndarray:
        """Return the indexes of bigrams that repeat in training or whose counts other shards need.

        Only these need table assignments in the Chinese restaurant process, since a bigram with a
        count of one always has exactly one table.
        """
        is_shared = self.customers > 1
        is_shared[common_indexes] = self.customers[common_indexes] > 0
        return np.flatnonzero(is_shared)

    def only(self, indexes: np.ndarray) -> "Dishes":
        """Return the selected bigrams, dropping unused words from the vocabulary."""
        used_word_ids, new_word_ids = chunks.factorize(
            np.append(self.contexts[indexes], self.tokens[indexes])
        )
        return Dishes(
            self.words[used_word_ids],
            *new_word_ids.reshape(2, -1),
            self.customers[indexes],
        )
