"""Identify languages by cross-parsing entropy (Ziv and Merhav, 1993).

A text is greedily split into the longest phrases that occur in a language's reference text, each
terminated by the first mismatching byte. The phrase count times the log of the reference length
estimates the bits needed to encode the text in that language. The lowest-cost language is chosen.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    col,
    create_map,
    explode,
    lit,
    pmod,
    regexp_extract_all,
    xxhash64,
)

from taxolink.llm import chunks
from taxolink.llm.columns import to_valid_utf8, with_struct_fields
from taxolink.llm.sharing import share
from taxolink.operators.skew import top_per_group

UNDETERMINED = "und"

# Texts are split into segments of this many bytes so that parsing can be vectorized across them.
SEGMENT_BYTES = 256
_SNIPPET_CHARS = 64
_PADDING, _SPACE = 0, ord(" ")
# Phrases are not independent evidence, so a margin of this many bits only doubles the odds.
_BITS_PER_DOUBLING = 4.0


def normalize_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase the texts and collapse each run of non-letter ASCII bytes into a single space.

    Returns the concatenated bytes of all texts, each prefixed with a space, and their lengths.
    """
    prefixed = pc.binary_join_element_wise(
        " ", pc.utf8_lower(texts).cast(pa.string()), ""
    )
    data = np.frombuffer(chunks.concat_text_bytes(prefixed), np.uint8)
    starts = chunks.start_offsets(pc.binary_length(prefixed).to_numpy())
    is_letter = (data >= 128) | ((data >= ord("a")) & (data <= ord("z")))
    mask = is_letter | np.roll(is_letter, 1)
    mask[starts] = True
    return np.where(is_letter, data, _SPACE)[mask], np.add.reduceat(
        mask, starts, dtype=np.int64
    )


def _build_suffix_automaton(reference: bytes) -> list[dict[int, int]]:
    """Return the transitions of the reference's suffix automaton (Blumer et al., 1985)."""
    transitions = [{}]
    links = [-1]
    depths = [0]
    last = 0
    for symbol in reference:
        state, last = last, len(transitions)
        transitions.append({})
        links.append(0)
        depths.append(depths[state] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = links[state]
        if state < 0:
            continue
        links[last] = target = transitions[state][symbol]
        if depths[target] > depths[state] + 1:
            transitions.append(dict(transitions[target]))
            links.append(links[target])
            depths.append(depths[state] + 1)
            links[last] = links[target] = len(transitions) - 1
            while state >= 0 and transitions[state].get(symbol) == target:
                transitions[state][symbol] = links[last]
                state = links[state]
    return transitions


class PhraseParser:
    """Parses texts against one reference text.

    The transition table is built lazily on the workers, so it does not need to be broadcast.
    """

    def __init__(self, reference: bytes):
        self.reference = reference
        alphabet = sorted(set(reference))
        self.bits_per_phrase = float(np.log2(len(reference) + 1)) + 8
        # Column 0 is for padding, which never counts as a phrase, and column 1 for unseen bytes.
        self.columns = np.ones(256, np.uint8)
        self.columns[[_PADDING, *alphabet]] = [0, *range(2, len(alphabet) + 2)]

    @cached_property
    def table(self) -> np.ndarray:
        """The suffix automaton's transition table; missing transitions reset to the start state."""
        transitions = _build_suffix_automaton(self.reference)
        table = np.zeros(
            (len(transitions), int(self.columns.max()) + 1),
            np.min_scalar_type(len(transitions)),
        )
        table[:, 0] = 1
        states = np.repeat(np.arange(len(transitions)), list(map(len, transitions)))
        symbols = np.fromiter(chain.from_iterable(transitions), np.uint8)
        targets = np.fromiter(
            chain.from_iterable(map(dict.values, transitions)), table.dtype
        )
        table[states, self.columns[symbols]] = targets
        return table

    def _run(
        self, segments: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the final state and phrase break count for each column of a byte matrix."""
        table = self.table.ravel()
        width = np.intp(self.table.shape[1])
        breaks = np.zeros(len(states), np.uint16)
        for symbols in segments:
            states = table.take(states * width + self.columns.take(symbols))
            breaks += states == 0
        return states, breaks

    def count_breaks(self, segments: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
        """Count the phrase breaks in each text; ``text_ids`` maps each segment column to its text.

        Every segment is parsed from the start state, then again from the previous segment's final
        state. The two passes nearly always converge within a segment. When they do not, the
        correction is propagated segment by segment, so the result matches a sequential parse.
        """
        is_continuation = np.diff(text_ids, prepend=-1) == 0
        starts = (
            np.roll(self._run(segments, np.zeros(len(text_ids), np.intp))[0], 1)
            * is_continuation
        )
        ends, breaks = self._run(segments, starts)
        while len(
            mismatched := np.flatnonzero(starts != np.roll(ends, 1) * is_continuation)
        ):
            first = mismatched[chunks.find_run_starts(text_ids[mismatched])]
            starts[first] = ends[first - 1]
            ends[first], breaks[first] = self._run(segments[:, first], starts[first])
        return np.bincount(text_ids, breaks)


@dataclass(frozen=True)
class LanguageModel:
    """One phrase parser per language, ordered by language name."""

    parsers: dict[str, PhraseParser]

    def bits(self, texts: pa.Array) -> np.ndarray:
        """Return the encoding cost in bits of each text (rows) in each language (columns)."""
        data, lengths = normalize_letters(texts)
        segment_counts = -(-lengths // SEGMENT_BYTES)
        offsets = chunks.start_offsets(segment_counts)
        segment_lengths = np.full(segment_counts.sum(), SEGMENT_BYTES)
        segment_lengths[offsets + segment_counts - 1] = (
            lengths - (segment_counts - 1) * SEGMENT_BYTES
        )
        padded = np.full((len(segment_lengths), SEGMENT_BYTES), _PADDING, np.uint8)
        padded[np.arange(SEGMENT_BYTES) < segment_lengths[:, None]] = data
        segments = np.ascontiguousarray(padded.T)
        text_ids = np.repeat(np.arange(len(segment_counts)), segment_counts)
        costs = [
            (parser.count_breaks(segments, text_ids) + 1) * parser.bits_per_phrase
            for parser in self.parsers.values()
        ]
        return np.column_stack(costs)

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's lowest-cost language and its score, normalized over all languages."""
        names = np.array([*self.parsers, UNDETERMINED], object)
        best = np.full(len(texts), -1)
        score = np.zeros(len(texts))
        if self.parsers:
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            bits = self.bits(texts)[has_letter]
            odds = np.exp2(
                (bits.min(axis=1, keepdims=True) - bits) / _BITS_PER_DOUBLING
            )
            best[has_letter], score[has_letter] = bits.argmin(axis=1), 1 / odds.sum(
                axis=1
            )
        fields = [pa.array(names[best], pa.string()), pa.array(score)]
        return pa.StructArray.from_arrays(fields, ["lang_pred", "lang_score"])


def fit_language_model(
    labelled_df: DataFrame,
    reference_bytes: int = 32_000,
    docs_per_language: int = 1_000,
    max_languages: int = 512,
) -> LanguageModel:
    """Fit a model by sampling a reference text for each value of ``lang``.

    Each reference is at most ``reference_bytes`` long and consists of distinct short snippets,
    sampled by hash from all parts of about ``docs_per_language`` texts. Rows with a null ``lang``
    or no letters are ignored. The references are broadcast, so more than ``max_languages``
    languages raises a ``ValueError``.
    """
    valid_df = labelled_df.select("lang", to_valid_utf8("text").alias("text")).where(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    sample_key = pmod(xxhash64("text"), 1 << 52) / (1 << 52)
    doc_counts = (
        valid_df.groupBy("lang")
        .agg(approx_count_distinct(sample_key))
        .take(max_languages + 1)
    )
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"lang has more than the {max_languages} values that can be learned"
        )
    if not doc_counts:
        return LanguageModel({})
    count_by_lang = create_map(*(lit(value) for row in doc_counts for value in row))
    sample_df = valid_df.where(
        sample_key * count_by_lang[col("lang")] < docs_per_language
    )
    snippets = regexp_extract_all(
        "text", lit(rf"(?s)\p{{L}}.{{0,{_SNIPPET_CHARS}}}\S{{0,16}}"), 0
    )
    snippets_df = sample_df.select("lang", explode(snippets).alias("piece")).distinct()
    order_by = [xxhash64("piece"), "piece"]
    selected_df = top_per_group(
        snippets_df, ["lang"], order_by, 3 * reference_bytes // (2 * _SNIPPET_CHARS) + 1
    )

    table = selected_df.toArrow().sort_by("rank")
    parsers = {}
    for lang in sorted(table["lang"].unique().to_pylist()):
        reference, _ = normalize_letters(
            table.filter(pc.field("lang") == lang)["piece"].combine_chunks()
        )
        parsers[lang] = PhraseParser(reference[:reference_bytes].tobytes())
    return LanguageModel(parsers)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a confidence ``lang_score`` from 0 to 1, based only on the full text.

    Ties are broken by language name. The result is ``und`` with a score of 0 if the text is null
    or has no letters, or if the model has no languages. Each text is parsed in full by a single
    worker, which needs about fifteen times the text's size in memory.
    """
    broadcast_model = share(docs.sparkSession, model)

    @arrow_udf("lang_pred string, lang_score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.concat_arrays(
                map(broadcast_model.value.predict, chunks.iter_text_chunks(texts))
            )

    return with_struct_fields(docs, predict(to_valid_utf8("text")))
