"""Encode texts with a serialized tokenizer, caching the token ids of each distinct word."""

import itertools
import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from taxolink.llm import chunks

_CACHED_WORDS = 1_000_000
_WORDS_PER_CALL = 256

# Tokenizer steps that process each word independently, and steps that split and drop whitespace.
_WORD_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_LOCAL_STEPS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_WORD_SPLITS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PIECES},
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
]


def _encodes_words_independently(definition: dict) -> bool:
    """Return whether encoding word by word is known to give the same ids as encoding whole texts."""
    steps = []
    for stage, steps_key in (
        ("normalizer", "normalizers"),
        ("pre_tokenizer", "pretokenizers"),
    ):
        if step := definition.get(stage):
            steps += step.get(steps_key, [step])
    added_tokens = (token["content"] for token in definition.get("added_tokens", []))
    return (
        any(step in _WORD_SPLITS for step in steps)
        and all(step in _WORD_SPLITS + _WORD_LOCAL_STEPS for step in steps)
        and all(content.split() == [content] for content in added_tokens)
    )


class CachingEncoder:
    """Wraps a ``tokenizers`` tokenizer with a bounded cache of token ids per word.

    Broadcast the encoder so that workers reuse the loaded tokenizer and the cache across tasks.
    If tokens may span whitespace, the cache is bypassed and whole texts are encoded instead.
    """

    def __init__(self, definition: str):
        self.definition = definition
        self.by_word = _encodes_words_independently(json.loads(definition))
        self._tokenizer = None
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        self._uses = np.zeros(0, np.int64)

    @property
    def tokenizer(self) -> Tokenizer:
        """The lazily loaded tokenizer, with truncation and padding disabled."""
        if self._tokenizer is None:
            self._tokenizer = Tokenizer.from_str(self.definition)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        return self._tokenizer

    def _spell(self, words: pa.Array) -> pa.ListArray:
        ids = [np.zeros(0, np.uint32)]
        lengths = [np.zeros(0, np.int64)]
        for batch in itertools.batched(
            words.to_numpy(zero_copy_only=False), _WORDS_PER_CALL
        ):
            encoding = self.tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, np.uint32))
            lengths.append(
                np.bincount(np.array(encoding.word_ids, np.intp), minlength=len(batch))
            )
        return chunks.to_list_array(np.concatenate(ids), np.concatenate(lengths))

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return token ids for distinct words. A full cache evicts its less frequently used half."""
        if len(self._words) > _CACHED_WORDS:
            most_used = np.argsort(-self._uses, kind="stable")[: _CACHED_WORDS // 2]
            self._words, self._ids = self._words.take(most_used), self._ids.take(
                most_used
            )
            self._uses = self._uses[most_used] // 2
        word_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        slots = np.full(len(words), -1)
        slots[word_indices[word_indices >= 0]] = np.flatnonzero(word_indices >= 0)
        misses = words.filter(slots < 0)
        slots[slots < 0] = len(self._words) + np.arange(len(misses))
        self._words = pa.concat_arrays([self._words, misses])
        self._ids = pa.concat_arrays([self._ids, self._spell(misses)])
        self._uses = np.append(
            self._uses + (word_indices >= 0), np.ones(len(misses), np.int64)
        )
        return self._ids.take(slots)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, without special tokens, and the count per text."""
        if not self.by_word:
            encodings = (
                self.tokenizer.encode(t.as_py(), add_special_tokens=False)
                for t in texts
            )
            ids = [np.array(encoding.ids, np.uint32) for encoding in encodings]
            return np.concatenate(ids), np.array([len(text_ids) for text_ids in ids])
        words = chunks.split_words(texts.cast(pa.string()))
        ids_per_word = self._look_up(words.vocabulary).take(words.ids)
        end_offsets = ids_per_word.offsets.to_numpy()[np.cumsum(words.counts)]
        return ids_per_word.flatten().to_numpy(), np.diff(end_offsets, prepend=0)
