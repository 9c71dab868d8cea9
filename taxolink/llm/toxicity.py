"""Score toxicity with a linear classifier over naive Bayes scaled character n-grams.

Each feature is an n-gram's presence in a text, scaled by its log-count ratio between toxic and
clean texts (Wang and Manning, ACL 2012). Presence is a saturating term frequency between 0 and 1.
It grows more slowly in long texts, where a single match is more likely to be accidental.

The model is a logistic regression over all n-grams with an elastic-net penalty, which leaves most
weights at zero. Spark ML fits it on a working set. A pass over all n-grams then adds those whose
gradient magnitude exceeds the L1 penalty. This repeats until none remain, at which point the fit
is optimal for the full problem (Tibshirani et al., "Strong rules", 2012).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, desc, struct, when
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from taxolink.llm import chunks
from taxolink.llm.columns import to_valid_utf8, with_struct_fields
from taxolink.llm.corpus import sample_labelled_docs
from taxolink.llm.waves import Wave, checkpoint_to_storage

GRAM_LENGTHS = range(4, 9)
_HASH_BITS = 22
_CHUNK_BYTES = 1 << 18
_MULTIPLIER = np.uint32(0x9E3779B1)
_SLICES = Wave(32)
_SUMS = "slice int, clean array<long>, toxic array<long>, error array<long>"
# Presence and errors are quantized to integers so that sums do not depend on summation order.
_STEPS, _ERROR_STEPS = 64, 1_024
# N-grams whose gradient exceeds this fraction of the L1 penalty enter the working set early.
_NEARLY = 0.5
# Maximum initial size of the working set, which then at most doubles on each pass.
_FIRST_GRAMS = 16_384


@dataclass(frozen=True)
class Objective:
    """Parameters of the training objective.

    The objective is the summed log loss, with toxic examples weighted by ``toxic_weight``, plus
    ``lasso`` times the L1 norm of the weights, plus ``ridge / 2`` times their squared L2 norm.
    """

    toxic_weight: float = 4.0
    lasso: float = 1.0
    ridge: float = 10.0

    def __post_init__(self):
        if not min(self.toxic_weight, self.lasso, self.ridge) > 0:
            raise ValueError("the weight and both penalties must be positive")


def _hash_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text index and hash of every n-gram, one pair of arrays per n-gram length.

    Texts are lowercased and padded with spaces, and control characters are treated as spaces.
    N-grams that cross a text boundary get hash 0.
    """
    padded = pc.binary_join_element_wise(
        " ", pc.utf8_lower(texts).cast(pa.string()), " ", ""
    )
    utf32_bytes = str(chunks.concat_text_bytes(padded), "utf-8").encode("utf-32-le")
    code_points = np.maximum(np.frombuffer(utf32_bytes, "<u4"), ord(" "))
    lengths = pc.utf8_length(padded).to_numpy()
    rows = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
    hashes = np.zeros(len(code_points), np.uint32)
    for length in range(1, min(GRAM_LENGTHS[-1], len(code_points)) + 1):
        hashes = hashes[: len(code_points) - length + 1]
        hashes = ((hashes ^ (hashes >> 15)) + code_points[length - 1 :]) * _MULTIPLIER
        if length in GRAM_LENGTHS:
            within_text = rows[: len(hashes)] == rows[length - 1 :]
            yield rows[: len(hashes)], (hashes >> (32 - _HASH_BITS)) * within_text


def _compute_presence_features(
    texts: pa.Array, matches: list[tuple[np.ndarray, np.ndarray]]
) -> tuple:
    """Return the text index, n-gram and quantized presence of each distinct pair in ``matches``.

    Presence reaches 0.5 at a count of 0.5 plus one per 1,500 characters. That count is capped at
    four so that a long, otherwise clean text cannot mask a toxic passage.
    """
    key_arrays = [
        rows.astype(np.int64) << _HASH_BITS | grams for rows, grams in matches
    ]
    keys = np.sort(np.concatenate([np.zeros(0, np.int64), *key_arrays]))
    run_starts = chunks.find_run_starts(keys)
    counts = np.diff(run_starts, append=len(keys))
    keys = keys[run_starts]
    rows = keys >> _HASH_BITS
    grams = keys & ((1 << _HASH_BITS) - 1)
    half_saturation = np.minimum(0.5 + pc.utf8_length(texts).to_numpy() / 1_500, 4)
    return (
        rows,
        grams,
        (_STEPS * counts / (counts + half_saturation[rows])).astype(np.int32),
    )


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """A linear model: hashed n-grams, their log-odds weights at full presence, and a bias."""

    grams: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def constant(cls, odds: float) -> "ToxicityModel":
        """Create an intercept-only model that gives every text the same odds."""
        return cls(np.zeros(0, int), np.zeros(0), float(np.log(odds)))

    @cached_property
    def _columns(self) -> np.ndarray:
        columns = np.zeros(1 << _HASH_BITS, np.min_scalar_type(len(self.grams)))
        columns[self.grams] = np.arange(1, len(self.grams) + 1)
        return columns

    def presences(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse features as text indices, model n-gram indices and quantized presences."""
        matches = []
        for rows, hashes in _hash_ngrams(texts):
            columns = self._columns.take(hashes)
            hits = np.flatnonzero(columns != 0)
            matches.append((rows[hits], columns[hits] - 1))
        return _compute_presence_features(texts, matches)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        rows, columns, presence = self.presences(texts)
        scores = np.bincount(
            rows, self.weights[columns] * presence / _STEPS, len(texts)
        )
        return np.exp(-np.logaddexp(0, -self.bias - scores))


def find_high_gradient_grams(
    examples: DataFrame, model: ToxicityModel, toxic_rate: float, threshold: float
) -> DataFrame:
    """Find each ``gram`` not in the model whose absolute gradient (``slope``) exceeds ``threshold``.

    The log-count ``ratio`` is smoothed with one pseudo-example, split between the classes
    according to ``toxic_rate``.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((3, 1 << _HASH_BITS), np.int64)
        for chunk in chunks.iter_row_chunks(batches, _CHUNK_BYTES):
            texts = chunk["text"]
            labels = chunk["label"].to_numpy()
            errors = (model.probabilities(texts) - labels) * chunk["weight"].to_numpy()
            errors = np.int64(np.rint(errors * _ERROR_STEPS))
            rows, grams, presence = _compute_presence_features(
                texts, list(_hash_ngrams(texts))
            )
            np.add.at(
                sums.ravel(), labels[rows] << _HASH_BITS | grams, np.int64(presence)
            )
            np.add.at(sums[2], grams, errors[rows] * presence)
        sums[:, np.append(model.grams, 0)] = 0
        for slice_id, slice_sums in enumerate(np.split(sums, _SLICES.groups, axis=1)):
            if slice_sums.any():
                arrays = (
                    chunks.to_list_array(values, [len(values)]) for values in slice_sums
                )
                names = ["slice", "clean", "toxic", "error"]
                yield pa.record_batch(
                    [pa.array([slice_id], pa.int32()), *arrays], names
                )

    def select_high_gradients(partials: pa.Table) -> pa.Table:
        clean, toxic, error = (
            chunks.flatten_column(partials, name).reshape(len(partials), -1).sum(axis=0)
            / _STEPS
            for name in ("clean", "toxic", "error")
        )
        ratios = np.log1p(toxic / toxic_rate) - np.log1p(clean / (1 - toxic_rate))
        gradients = np.abs(ratios * error / _ERROR_STEPS)
        grams = partials["slice"][0].as_py() * len(ratios) + np.arange(len(ratios))
        return pa.table({"gram": grams, "ratio": ratios, "slope": gradients}).filter(
            gradients > threshold
        )

    by_slice = _SLICES.grouped(examples.mapInArrow(aggregate_partition, _SUMS), "slice")
    gradients_df = by_slice.applyInArrow(
        select_high_gradients, "gram long, ratio double, slope double"
    )
    return checkpoint_to_storage(gradients_df, "slopes")


def _fit_working_set(
    examples: DataFrame,
    total_weight: float,
    working_set: pa.Table,
    objective: Objective,
) -> ToxicityModel:
    """Fit a logistic regression on the n-grams in the working set."""
    nb_model = ToxicityModel(
        working_set["gram"].to_numpy(), working_set["ratio"].to_numpy(), 0.0
    )
    vector_type = to_arrow_type(VectorUDT.sqlType())

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks.iter_row_chunks(batches, _CHUNK_BYTES):
            rows, columns, presence = nb_model.presences(chunk["text"])
            sizes = np.bincount(rows, minlength=len(chunk))
            fields = [
                np.zeros(len(chunk), np.int8),
                np.full(len(chunk), len(nb_model.grams), np.int32),
                chunks.to_list_array(np.int32(columns), sizes),
                chunks.to_list_array(
                    nb_model.weights[columns] * presence / _STEPS, sizes
                ),
            ]
            vectors = pa.StructArray.from_arrays(fields, vector_type.names).cast(
                vector_type
            )
            yield chunk.select(["label", "weight"]).append_column("features", vectors)

    penalty = objective.lasso + objective.ridge
    regression = LogisticRegression(
        regParam=penalty / total_weight,
        elasticNetParam=objective.lasso / penalty,
        standardization=False,
        weightCol="weight",
        tol=1e-5,
    )
    schema = StructType([*examples.drop("text").schema]).add("features", VectorUDT())
    lr_model = regression.fit(
        checkpoint_to_storage(examples.mapInArrow(vectorize, schema), "features")
    )
    weights = lr_model.coefficients.toArray() * nb_model.weights
    return ToxicityModel(nb_model.grams, weights, lr_model.intercept)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 20_000,
    objective: Objective = Objective(),
) -> ToxicityModel:
    """Train on at most ``sample_rows`` labelled documents, counting duplicate examples once.

    ``labels`` has ``doc_id`` and ``label``, 1 for toxic and 0 for clean; other labels are ignored.
    Only the penalty limits the number of nonzero weights, and n-grams that always co-occur share
    their weight equally. If either class is missing or no n-gram is informative, the model
    predicts the smoothed fraction of toxic examples for every text.
    """
    sample_df = sample_labelled_docs(
        docs, labels.where(col("label").isin(0, 1)), sample_rows
    )
    weight = when(col("label") == 1, float(objective.toxic_weight)).otherwise(1.0)
    examples = sample_df.select(
        col("label").cast("int"),
        weight.alias("weight"),
        to_valid_utf8("text").alias("text"),
    )
    num_tasks = min(docs.sparkSession.sparkContext.defaultParallelism, _SLICES.groups)
    examples = checkpoint_to_storage(
        examples.distinct().repartition(num_tasks), "examples"
    ).coalesce(num_tasks)
    num_clean, num_toxic = examples.selectExpr(
        "count_if(label = 0)", "count_if(label = 1)"
    ).first()
    baseline_model = ToxicityModel.constant((num_toxic + 1) / (num_clean + 1))
    if not (num_clean and num_toxic):
        return baseline_model

    weighted_toxic = objective.toxic_weight * num_toxic
    gram_tables = []
    model = ToxicityModel.constant(weighted_toxic / num_clean)
    while True:
        candidates_df = find_high_gradient_grams(
            examples,
            model,
            num_toxic / (num_clean + num_toxic),
            _NEARLY * objective.lasso,
        )
        max_new_grams = max(_FIRST_GRAMS, len(model.grams))
        gram_tables.append(
            candidates_df.orderBy(desc("slope"), "gram").limit(max_new_grams).toArrow()
        )
        if gram_tables[-1]["slope"].to_numpy().max(initial=0) <= objective.lasso:
            break
        working_set = pa.concat_tables(gram_tables).sort_by("gram")
        model = _fit_working_set(
            examples, num_clean + weighted_toxic, working_set, objective
        )
    if not (nonzero := model.weights != 0).any():
        return baseline_model
    return ToxicityModel(model.grams[nonzero], model.weights[nonzero], model.bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` column with the probability that the text as a whole is toxic.

    Each row is scored on its text alone. Null and empty texts get the same score as a text with
    none of the model's n-grams. Each text is scored on a single worker, which needs about 35 times
    the text's size in memory.
    """

    @arrow_udf("double")
    def score_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            scores = map(
                model.probabilities, chunks.iter_text_chunks(texts, _CHUNK_BYTES)
            )
            yield pa.array(np.concatenate(list(scores)))

    return with_struct_fields(
        docs, struct(score_udf(to_valid_utf8("text")).alias("toxicity"))
    )
