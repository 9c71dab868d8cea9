"""Score texts with a hierarchical Pitman-Yor bigram model (Teh, ACL 2006).

Each context word is a Chinese restaurant whose customers are the words that follow it. Each of its
tables adds a customer to a parent restaurant shared by all contexts. The parent's base distribution
is uniform over the known words and one unknown word. Several Gibbs chains sample the seating
arrangement, and a token's probability is the mean of their predictive probabilities.

Bigrams are counted once into checkpointed *shards*, and the vocabulary is a DataFrame. All bigrams
are conditionally independent given two values per word: its restaurant's auxiliary variable
(``vigour``) and its probability in the parent. A sweep therefore joins those values to the shards,
resamples each shard, aggregates table counts by word, and resamples the parent. Only a few totals
and the bounded list of frequent bigrams are collected to the driver. All sampling is seeded, so
task retries are deterministic. Words are identified by 64-bit hashes.
"""

import functools
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    expr,
    greatest,
    inline,
    lit,
    pmod,
    posexplode,
    struct,
)

from taxolink.llm import chunks
from taxolink.llm.bigrams import (
    SHARD_SCHEMA,
    SHARD_FRAGMENT_SCHEMA,
    BigramPartitioner,
    Dishes,
    build_shard_row,
    words_and_pairs,
)
from taxolink.llm.corpus import ROW_KEY, Corpus
from taxolink.llm.seating import TableSampler
from taxolink.llm.waves import Wave, plan_waves, checkpoint_to_storage, union_waves

_SUM_COLUMNS = ["tokens", "unknown", "base", "model"]
_SUMS_SCHEMA = ", ".join(f"{name} long" for name in (*ROW_KEY, *_SUM_COLUMNS))
# One shard's partial sums for the documents in one partition of the corpus.
_PARTIAL_SUMS_SCHEMA = ", ".join(
    ["part int", *(f"{name} array<long>" for name in (*ROW_KEY, *_SUM_COLUMNS))]
)
# Log-probabilities are summed in fixed point with these units, so sums are order-independent.
_BASE_UNIT, _SCORE_UNIT = 2.0**-32, 2.0**-20
_MIN_SHARDS = 8


@dataclass(frozen=True)
class PitmanYorSettings:
    """Priors for the two model levels, and sampling and sharding settings.

    Each of the ``chains`` chains runs ``sweeps`` sweeps. One shard is created per ``shard_bytes``
    of text, and the shards are built in at most ``waves`` waves. Scoring shuffles about 50% more
    data and uses one extra wave.
    """

    contexts: TableSampler = field(default_factory=lambda: TableSampler(0.85, 50.0))
    parent: TableSampler = field(default_factory=lambda: TableSampler(0.7, 1.0))
    chains: int = 3
    sweeps: int = 3
    shard_bytes: int = 16 << 20
    waves: int = 2
    seed: int = 0

    def each(self, *templates: str) -> list[str]:
        """Expand each column name or expression per chain, replacing ``#`` with the chain index."""
        return [
            template.replace("#", str(chain))
            for template in templates
            for chain in range(self.chains)
        ]


class _GlobalCounts(NamedTuple):
    """Corpus-wide counts. The parent counts have one row per chain."""

    tokens: int
    words: int
    parent_customers: np.ndarray
    parent_tables: np.ndarray


def _columns_to_matrix(table: pa.Table, columns: list[str]) -> np.ndarray:
    return np.array([table[name].to_numpy() for name in columns])


def _align_lookup_results(
    lookup: pa.Table, columns: list[str], num_words: int
) -> np.ndarray:
    """Align lookup columns with a shard's word order, filling unmatched words with zero."""
    values = np.zeros((len(columns), num_words))
    values[:, lookup["place"].to_numpy()] = _columns_to_matrix(lookup, columns)
    return values


@dataclass(frozen=True, eq=False)
class _Sweep:
    """Executor-side steps of a Gibbs sweep, given the previous totals. Sweep 0 only initializes."""

    settings: PitmanYorSettings
    common: np.ndarray
    parts: int
    number: int
    totals: _GlobalCounts | None

    def _random(self, level: int, group_id: pa.Scalar) -> np.random.Generator:
        return np.random.default_rng(
            [self.settings.seed, self.number, level, group_id.as_py()]
        )

    def _in_parent(self, masses: np.ndarray) -> np.ndarray:
        uniform_prob = 1 / (self.totals.words + 1)
        return self.settings.parent.predictive(
            masses, 0, *self.totals[2:], uniform_prob
        )

    @property
    def seating_schema(self) -> str:
        sum_fields = self.settings.each(
            "as_context# array<long>", "as_token# array<long>"
        )
        mass_fields = "masses array<double>, common_hashes array<long>, common_masses array<double>"
        return f"shard int, words array<long>, {', '.join(sum_fields)}, {mass_fields}"

    def _seating(
        self, shard: pa.Table, bigrams: Dishes, tables: np.ndarray
    ) -> pa.Table:
        """Return customers minus tables per word and role, and mean discounted count per bigram."""
        excess_sums = (
            np.bincount(word_indices, excess_customers, len(bigrams.words)).astype(
                np.int64
            )
            for word_indices in (bigrams.contexts, bigrams.tokens)
            for excess_customers in bigrams.customers - tables
        )
        masses = bigrams.customers - self.settings.contexts.discount * tables.mean(
            axis=0
        )
        hashes = bigrams.hashes(slice(None))
        is_common = chunks.is_in(hashes, self.common)
        return build_shard_row(
            shard,
            words=bigrams.words,
            **dict(zip(self.settings.each("as_context#", "as_token#"), excess_sums)),
            masses=masses,
            common_hashes=hashes[is_common].view(np.int64),
            common_masses=masses[is_common],
        )

    def guess_contexts(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Initialize each shard's bigram table counts to roughly their prior expectation."""
        for shard in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            bigrams = Dishes.read(shard, "shared_")
            tables = np.ceil(bigrams.customers**self.settings.contexts.discount)
            tables_per_chain = np.tile(tables, (self.settings.chains, 1))
            yield from self._seating(shard, bigrams, tables_per_chain).to_batches()

    def reseat_contexts(self, shard: pa.Table, lookup: pa.Table) -> pa.Table:
        """Resample the table counts of a shard's bigrams."""
        bigrams = Dishes.read(shard, "shared_")
        per_chain = self.settings.each
        aux_vars = _align_lookup_results(
            lookup, per_chain("vigour#"), len(bigrams.words)
        )
        parent_probs = self._in_parent(
            _align_lookup_results(lookup, per_chain("drawn_mass#"), len(bigrams.words))
        )
        weights = aux_vars[:, bigrams.contexts] * parent_probs[:, bigrams.tokens]
        rng = self._random(0, shard["shard"][0])
        tables = self.settings.contexts.draw(bigrams.customers, weights, rng)
        return self._seating(shard, bigrams, tables)

    @property
    def vocabulary_schema(self) -> str:
        count_fields = self.settings.each(
            "tables# long", "sent_up# long", "parent_tables# long"
        )
        sample_fields = self.settings.each("vigour# float", "drawn_mass# float")
        return ", ".join(["word long", "count long", *count_fields, *sample_fields])

    def reseat_parent(self, words: pa.Table) -> pa.Table:
        """Resample parent table counts and the next sweep's inputs for one partition of words."""
        settings, per_chain, words = (
            self.settings,
            self.settings.each,
            words.sort_by("word"),
        )
        counts = words["count"].to_numpy()
        rng = self._random(1, words["part"][0])
        tables, parent_customers = (
            counts - _columns_to_matrix(words, per_chain(n))
            for n in ("as_context#", "as_token#")
        )
        parent_tables = np.ones_like(parent_customers)
        if self.number:
            shared_rng = np.random.default_rng([settings.seed, self.number, 2])
            aux_vars = settings.parent.vigour(self.totals.parent_tables, shared_rng)
            for chain_tables, customers, aux_var in zip(
                parent_tables, parent_customers, aux_vars
            ):
                weights = np.full((1, len(words)), aux_var / (self.totals.words + 1))
                (chain_tables[:],) = settings.parent.draw(customers, weights, rng)
        aux_vars = np.float32(settings.contexts.vigour(tables, rng))
        masses = np.float32(
            rng.gamma(parent_customers - settings.parent.discount * parent_tables)
        )
        names = per_chain(
            "tables#", "sent_up#", "parent_tables#", "vigour#", "drawn_mass#"
        )
        columns = [
            words["word"],
            counts,
            *tables,
            *parent_customers,
            *parent_tables,
            *aux_vars,
            *masses,
        ]
        return pa.table(columns, ["word", "count", *names])

    def _own_masses(
        self, shard: pa.Table, bigrams: Dishes, common_masses: pa.Table
    ) -> np.ndarray:
        """Return each bigram's ``customers - discount * tables``, averaged over the chains."""
        common = chunks.flatten_column(shard, "common")
        masses = bigrams.customers * (1 - self.settings.contexts.discount)
        masses[bigrams.shared(common)] = chunks.flatten_column(shard, "masses")
        row_indices = pc.index_in(
            bigrams.hashes(common).view(np.int64), common_masses["common_hashes"]
        )
        masses[common] = common_masses["common_masses"].take(row_indices).fill_null(0)
        return masses

    def score(
        self, common_masses: pa.Table, shard: pa.Table, lookup: pa.Table
    ) -> pa.Table:
        """Compute per-document partial sums over the tokens in one shard."""
        chunks.release_memory()
        bigrams = Dishes.read(shard)
        per_chain = self.settings.each
        totals = self.totals
        (counts,) = _align_lookup_results(lookup, ["count"], len(bigrams.words))
        tables = _align_lookup_results(lookup, per_chain("tables#"), len(counts))
        parent_probs = self._in_parent(
            _align_lookup_results(lookup, per_chain("mass#"), len(counts))
        )
        masses = self._own_masses(shard, bigrams, common_masses)
        customers = counts[bigrams.contexts]
        predictive = functools.partial(
            self.settings.contexts.predictive, masses, 0, customers
        )
        prob_sums = sum(
            predictive(
                chain_tables[bigrams.contexts], chain_parent_probs[bigrams.tokens]
            )
            for chain_tables, chain_parent_probs in zip(tables, parent_probs)
        )
        unigram_log_probs = np.log10((counts + 1) / (totals.tokens + totals.words + 1))
        per_bigram = {
            "unknown": (counts == 0)[bigrams.tokens],
            "base": np.rint(-unigram_log_probs / _BASE_UNIT)[bigrams.tokens],
            "model": np.rint(-np.log10(prob_sums / self.settings.chains) / _SCORE_UNIT),
        }
        occurrences, lengths = (
            chunks.flatten_column(shard, n) for n in ("occurrences", "lengths")
        )
        sums = {
            name: np.add.reduceat(
                values.astype(np.int64)[occurrences], chunks.start_offsets(lengths)
            )
            for name, values in per_bigram.items()
        }
        keys = {name: chunks.flatten_column(shard, name) for name in ROW_KEY}
        partition_ids = np.int32(chunks.splitmix64(keys["row_id"]) % self.parts)
        order = np.argsort(partition_ids, stable=True)
        partitions, sizes = np.unique(partition_ids, return_counts=True)
        columns = keys | {"tokens": np.int64(lengths)} | sums
        list_columns = {
            name: chunks.to_list_array(values[order], sizes)
            for name, values in columns.items()
        }
        return pa.table({"part": partitions} | list_columns)


def _merge_partial_sums(partial_sums: pa.Table) -> pa.Table:
    flat = pa.table(
        {
            name: chunks.flatten_column(partial_sums, name)
            for name in (*ROW_KEY, *_SUM_COLUMNS)
        }
    )
    summed = flat.group_by(ROW_KEY, use_threads=False).aggregate(
        [(n, "sum") for n in _SUM_COLUMNS]
    )
    return summed.rename_columns(flat.column_names)


def _count_training_words(shards: DataFrame) -> DataFrame:
    """Return each training word's ``count``. A word occurs equally often as context and token."""

    def count_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            words, contexts, customers = (
                column.flatten().to_numpy() for column in shard.columns
            )
            counts = np.bincount(contexts, customers, len(words)).astype(np.int64)
            yield pa.record_batch({"word": words, "count": counts}).filter(counts > 0)

    bigrams = shards.select("words", "contexts", "customers")
    partial_counts = bigrams.mapInArrow(count_contexts, "word long, count long")
    return checkpoint_to_storage(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")), "word_counts"
    )


def _cogroup_with_vocabulary(
    wave: Wave, shards: DataFrame, words_col: str, vocabulary: DataFrame
) -> PandasCogroupedOps:
    """Cogroup each shard with its vocabulary rows, indexed by ``place`` in the ``words_col`` array.

    Words are distinct within a shard, so join skew is bounded by one row per word and shard.
    """
    shard_words = shards.select("shard", posexplode(words_col).alias("place", "word"))
    lookup = shard_words.join(vocabulary, "word").drop("word")
    return wave.grouped(shards, "shard").cogroup(wave.grouped(lookup, "shard"))


class _SamplerState:
    """Gibbs sampler state: the shards' ``seating``, the ``vocabulary`` and the next ``sweep``.

    A word that occurs once always has one table at each level, so it is excluded until scoring.
    """

    def __init__(
        self,
        shards: DataFrame,
        count: int,
        common: np.ndarray,
        settings: PitmanYorSettings,
    ):
        self.settings = settings
        self.all_shards = Wave(count)
        self.parts = Wave(-(-count // 4))
        self.shared = shards.select(
            "shard", *(f"shared_{name}" for name in Dishes._fields)
        )
        self.counts = _count_training_words(shards)
        self.tokens, self.words, self.lone_words = self.counts.selectExpr(
            "coalesce(sum(count), 0)", "count(*)", "count_if(count = 1)"
        ).first()
        self.sweep = _Sweep(settings, common, self.parts.groups, 0, None)
        self.seating = self.shared.mapInArrow(
            self.sweep.guess_contexts, self.sweep.seating_schema
        )
        self._reseat_parent()

    def _reseat_parent(self) -> None:
        sweep, role_cols = self.sweep, self.settings.each("as_context#", "as_token#")
        words = (
            self.seating.select(inline(arrays_zip("words", *role_cols)))
            .where(greatest(*role_cols) > 0)
            .withColumnRenamed("words", "word")
            .unionByName(self.counts.where("count > 1"), allowMissingColumns=True)
            .groupBy("word")
            .agg(
                *(
                    expr(f"coalesce(sum({name}), 0) AS {name}")
                    for name in ["count", *role_cols]
                )
            )
            .where("count > 1")
            .withColumn("part", pmod("word", self.parts.groups))
        )
        resampled = self.parts.grouped(words, "part").applyInArrow(
            lambda partition: sweep.reseat_parent(partition), sweep.vocabulary_schema
        )
        self.vocabulary = checkpoint_to_storage(resampled, "vocabulary")
        sum_exprs = self.settings.each(
            "coalesce(sum(sent_up#), 0)", "coalesce(sum(parent_tables#), 0)"
        )
        parent_totals = np.reshape(
            self.vocabulary.selectExpr(*sum_exprs).first()[:], (2, -1, 1)
        )
        totals = _GlobalCounts(
            self.tokens, self.words, *(parent_totals + self.lone_words)
        )
        self.sweep = replace(sweep, number=sweep.number + 1, totals=totals)

    def advance(self, last: bool) -> None:
        """Run one Gibbs sweep. Only the ``last`` seating is reused, so only it is checkpointed."""
        sweep = self.sweep
        samples = self.vocabulary.select(
            "word", *self.settings.each("vigour#", "drawn_mass#")
        )
        cogrouped = _cogroup_with_vocabulary(
            self.all_shards, self.shared, "shared_words", samples
        )
        self.seating = cogrouped.applyInArrow(
            lambda shard, lookup: sweep.reseat_contexts(shard, lookup),
            sweep.seating_schema,
        )
        if last:
            self.seating = checkpoint_to_storage(
                self.seating, "seating", rows_per_file=1
            )
        self._reseat_parent()

    def score(self, wave: Wave, shards: DataFrame) -> DataFrame:
        """Return per-document sums (``_SUMS_SCHEMA``) over the shards of one wave."""
        sweep, per_chain = self.sweep, self.settings.each
        count_cols = per_chain("tables#", "sent_up#", "parent_tables#")
        mass_expr = (
            f"sent_up# - {self.settings.parent.discount}D * parent_tables# AS mass#"
        )
        vocabulary = (
            self.vocabulary.select("word", "count", *count_cols)
            .union(
                self.counts.where("count = 1").selectExpr(
                    "*", *["1L"] * len(count_cols)
                )
            )
            .selectExpr("word", "count", *per_chain("tables#", mass_expr))
        )
        common_masses = self.seating.select(
            inline(arrays_zip("common_hashes", "common_masses"))
        )
        common_masses = common_masses.toArrow()
        masses = self.seating.where(wave.holds(col("shard"))).select("shard", "masses")
        bigrams = shards.where(col("wave") == wave.number).drop(
            *self.shared.columns[1:]
        )
        bigrams_with_masses = bigrams.unionByName(masses, allowMissingColumns=True)
        partial_sums = _cogroup_with_vocabulary(
            wave, bigrams_with_masses, "words", vocabulary
        ).applyInArrow(
            lambda shard, lookup: sweep.score(common_masses, shard, lookup),
            _PARTIAL_SUMS_SCHEMA,
        )
        return checkpoint_to_storage(
            self.parts.grouped(partial_sums, "part").applyInArrow(
                _merge_partial_sums, _SUMS_SCHEMA
            ),
            "scores",
        )


def score_texts(
    docs: DataFrame,
    is_training: Column,
    settings: PitmanYorSettings = PitmanYorSettings(),
) -> DataFrame:
    """Fit the model on the rows where ``is_training`` is true, and score every row.

    A text is tokenized into its words, ASCII-lowercased, plus an end-of-text token. Adds
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (log10
    probability under an add-one smoothed unigram model), ``score`` (log10 probability under this
    model) and ``perplexity``. Scores depend on the rows and settings, not on partitioning or cores.

    Null and empty texts contain only the end-of-text token. Duplicate rows and rows without an id
    are all counted and scored. With no training rows, every token is the unknown word and has
    probability 1. Each text is tokenized whole by one worker, which needs about 15 times the text's
    size in memory.
    """
    corpus = Corpus(docs)
    num_shards = max(_MIN_SHARDS, corpus.text_bytes // settings.shard_bytes)
    common_keys = corpus.frequent_keys(words_and_pairs, 16 * num_shards)
    texts = corpus.counted_texts(is_training).sortWithinPartitions(*ROW_KEY)
    shard_dfs = []
    scoring_waves = plan_waves(num_shards, corpus.text_bytes, settings.waves + 1)
    for wave in plan_waves(num_shards, corpus.text_bytes, settings.waves):
        partitioner = BigramPartitioner(wave, common_keys)
        fragments = wave.grouped(
            texts.mapInArrow(partitioner.send, SHARD_FRAGMENT_SCHEMA), "shard"
        )
        wave_shards = fragments.applyInArrow(
            lambda group: partitioner.count(group), SHARD_SCHEMA
        )
        wave_shards = wave_shards.withColumn("wave", col("shard") % len(scoring_waves))
        shard_dfs.append(checkpoint_to_storage(wave_shards, "shards", rows_per_file=1))

    shards = union_waves(shard_dfs)
    sampler = _SamplerState(shards, num_shards, common_keys, settings)
    for remaining in reversed(range(settings.sweeps)):
        sampler.advance(last=not remaining)

    wave_sums = union_waves([sampler.score(wave, shards) for wave in scoring_waves])
    sums = wave_sums.groupBy(*ROW_KEY).agg(
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
    )
    score = -col("model") * _SCORE_UNIT
    output_fields = struct(
        col("tokens").alias("n_tokens"),
        (col("tokens") - col("unknown")).alias("n_known"),
        lit(sampler.tokens).cast("long").alias("train_tokens"),
        (-col("base") * _BASE_UNIT).alias("base_score"),
        score.alias("score"),
        F.pow(10.0, -score / col("tokens")).alias("perplexity"),
    )
    return corpus.with_findings(sums, output_fields)
