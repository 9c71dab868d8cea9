"""Pack tokenized documents into training sequences using sum-of-squares bin packing.

A histogram counts the open sequences at each fill level. Each document is placed at the level that
minimizes the sum of squared counts (Csirik et al., JACM 2006). This keeps gaps of all sizes
available, so later documents tend to fill one exactly. Each partition is packed independently,
without a shuffle.
"""

import os
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import batched, chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id

from taxolink.functions.arrow import parse_row_type, to_record_batch
from taxolink.llm import chunks
from taxolink.llm.columns import to_valid_utf8
from taxolink.llm.sharing import share
from taxolink.llm.tokens import CachingEncoder

_PIECES_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long,"
    " sequence_id long, offset long"
)
_ID_BYTES = 4
_SEQUENCE_BITS = 32
_CHUNK_BYTES = 2 << 20
_PIECES_PER_BATCH = 1_000


class Piece(NamedTuple):
    """A contiguous span of a document's token ids, stored as little-endian 32-bit integers."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: bytes

    @property
    def length(self) -> int:
        """The number of tokens in this piece."""
        return len(self.ids) // _ID_BYTES

    def part(self, start: int, length: int) -> "Piece":
        """Return a slice of up to ``length`` tokens beginning at ``start``."""
        ids = self.ids[start * _ID_BYTES : (start + length) * _ID_BYTES]
        return Piece(self.doc_id, self.doc_tokens, self.start + start, ids)


class SumOfSquaresPacker:
    """Online bin packer that tracks the open sequences for one stream of documents."""

    def __init__(self, capacity: int, min_cut: int):
        self.capacity, self.min_cut = capacity, min_cut
        self.levels = np.zeros(capacity + 1, np.int32)
        self._open: dict[int, list[list[Piece]]] = defaultdict(list)

    def best_level(self, length: int) -> int:
        """Return the fill level at which adding ``length`` tokens minimizes the sum of squares.

        Level 0 means opening a new sequence. Empty and full sequences are excluded from the sum,
        and ties are broken in favour of the fuller sequence.
        """
        source_counts = self.levels[: self.capacity - length + 1]
        target_counts = self.levels[length:]
        delta = 2 * (target_counts - source_counts) + 2
        delta[0] -= 1
        delta[-1] -= 1
        delta[1:][source_counts[1:] == 0] = np.iinfo(delta.dtype).max
        return len(delta) - 1 - int(delta[::-1].argmin())

    def _take(self, level: int) -> list[Piece]:
        if not level:
            return []
        self.levels[level] -= 1
        return self._open[level].pop()

    def _place(self, piece: Piece) -> Iterator[list[Piece]]:
        level = self.best_level(piece.length)
        sequence = self._take(level)
        sequence.append(piece)
        level += piece.length
        if level == self.capacity:
            yield sequence
        else:
            self.levels[level] += 1
            self._open[level].append(sequence)

    def _close_all(self) -> Iterator[list[Piece]]:
        """Flush all open sequences, splitting the emptiest to fill gaps of at least ``min_cut``."""
        open_levels = np.repeat(np.arange(len(self.levels)), self.levels).tolist()
        filler_pieces, donor_idx = [], 0
        while filler_pieces or donor_idx < len(open_levels):
            level = open_levels.pop() if donor_idx < len(open_levels) else 0
            sequence = self._take(level)
            gap = self.capacity - level
            while gap >= self.min_cut and (
                filler_pieces or donor_idx < len(open_levels)
            ):
                if not filler_pieces:
                    filler_pieces = self._take(open_levels[donor_idx])
                    donor_idx = donor_idx + 1
                piece = filler_pieces.pop()
                sequence.append(piece.part(0, gap))
                if piece.length > gap:
                    filler_pieces.append(piece.part(gap, piece.length))
                gap -= sequence[-1].length
            yield sequence

    def pack(self, documents: Iterable[Piece]) -> Iterator[list[Piece]]:
        """Yield sequences as they are completed, keeping at most ``capacity`` open at a time."""
        for document in documents:
            for start in range(0, document.length, self.capacity):
                yield from self._place(document.part(start, self.capacity))
            if self.levels.sum() >= self.capacity:
                yield from self._close_all()
        yield from self._close_all()


def _tokenize_documents(
    batches: Iterator[pa.RecordBatch], encoder: CachingEncoder, end_id: int
) -> Iterator[Piece]:
    for chunk in chunks.iter_row_chunks(batches, _CHUNK_BYTES):
        chunks.release_memory()
        ids, counts = encoder.encode(chunk["text"])
        ids_with_eos = np.insert(ids, np.cumsum(counts), end_id).astype("<u4")
        tokens_per_doc = np.split(ids_with_eos, np.cumsum(counts + 1)[:-1])
        for doc_id, token_ids in zip(chunk["doc_id"].to_pylist(), tokens_per_doc):
            yield Piece(doc_id, len(token_ids), 0, token_ids.tobytes())
    chunks.release_memory()


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | os.PathLike,
    end_id: int,
    capacity: int = 4096,
    min_cut: int = 32,
) -> DataFrame:
    """Tokenize each text, append the EOS token ``end_id`` and pack the tokens into sequences.

    Returns one row per piece: ``doc_id``, the piece's ``start`` and ``length`` within the
    document's ``doc_tokens`` tokens, its ``ids`` as little-endian 32-bit integers, its
    ``sequence_id`` and its ``offset`` in that sequence. Pieces in a sequence are contiguous.
    Sequence ids are unique but not consecutive. A document is split only if it exceeds
    ``capacity``, or to fill a gap of at least ``min_cut`` when open sequences are flushed.

    All rows are packed, including duplicates and rows with a null id. Null and empty texts produce
    only the EOS token. Each partition is packed in ``doc_id`` order, so a retried task produces the
    same sequences. ``tokenizer_file`` is read on the submitting machine. Each text is tokenized in
    full by a single worker, which needs about six times the text's size in memory.
    """
    if capacity < 1 or min_cut < 1:
        raise ValueError("capacity and min_cut must be positive")
    encoder = share(
        docs.sparkSession,
        CachingEncoder(Path(tokenizer_file).read_text(encoding="utf-8")),
    )
    output_type = parse_row_type(_PIECES_SCHEMA)

    def iter_piece_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        if (first_batch := next(batches, None)) is None:
            return
        packer = SumOfSquaresPacker(capacity, min(min_cut, capacity))
        sequences = packer.pack(
            _tokenize_documents(chain([first_batch], batches), encoder.value, end_id)
        )
        first_sequence_id = first_batch["partition"][0].as_py() << _SEQUENCE_BITS
        for sequence_id, sequence in enumerate(sequences, first_sequence_id):
            offset = 0
            for doc_id, doc_tokens, start, ids in sequence:
                length = len(ids) // _ID_BYTES
                yield doc_id, start, length, ids, doc_tokens, sequence_id, offset
                offset += length

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(iter_piece_rows(batches), _PIECES_PER_BATCH):
            yield to_record_batch(list(rows), output_type)

    texts = docs.select(col("doc_id").cast("long"), to_valid_utf8("text").alias("text"))
    sorted_texts = texts.sortWithinPartitions("doc_id", "text")
    return sorted_texts.withColumn("partition", spark_partition_id()).mapInArrow(
        pack_partition, _PIECES_SCHEMA
    )
