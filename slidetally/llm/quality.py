"""A quality classifier: a factorisation machine over word, structural and metadata features.

Each feature has a weight and a latent vector, and each pair of features adds the dot product of
their vectors to the score (Rendle, "Factorization Machines", 2010). The pairwise interactions sum
to half the difference between the squared sum and the sum of squares, so scoring a document is
linear in its number of features.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    floor,
    lit,
    log2,
    pmod,
    signum,
    struct,
    xxhash64,
)
from pyspark.sql.types import NumericType

from slidetally.llm import arrays
from slidetally.llm.frames import (
    compute_struct,
    iter_chunks,
    named,
    with_computed_columns,
    with_struct_fields,
)
from slidetally.llm.words import Words, window_hashes

_WORD_BUCKETS = 2**13
_METADATA_BUCKETS = 2**10
_NUM_STATISTICS = 13
_NUM_FEATURES = _WORD_BUCKETS + _METADATA_BUCKETS + _NUM_STATISTICS

# Byte classes whose ratios are used as features: uppercase, digits, punctuation, symbols, newlines.
_BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,",
    b"!#$%&*+/<=>@[\\]^_`{|}~",
    b"\n",
)
_MAX_DEVIATION = 6

_BATCH_ROWS = 128
_MIN_STEPS = 300
_EPOCHS = 3
_LEARNING_RATE = 0.05
# Most words are rare, so they get stronger L2 regularisation than the statistics.
_WORD_PENALTY, _STATISTIC_PENALTY = 1e-2, 1e-4


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix: column indices in ``features``, their ``values``, and row ``offsets``."""

    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    """``parameters`` has one row per feature (weight, then latent vector) and a final bias row."""

    parameters: np.ndarray
    means: np.ndarray
    deviations: np.ndarray
    metadata: tuple[str, ...]

    def design(self, features: pa.Table | pa.RecordBatch) -> SparseRows:
        """Build the sparse design matrix. Each document's word features are L2-normalised."""
        n_rows = len(features)
        n_words = arrays.list_lengths(features["words"])
        statistics = arrays.flatten_lists(features["statistics"]).reshape(
            n_rows, _NUM_STATISTICS
        )
        scaled = (statistics - self.means) / self.deviations
        scaled = scaled.clip(-_MAX_DEVIATION, _MAX_DEVIATION)
        tags = arrays.flatten_lists(features["tags"]).reshape(
            n_rows, len(self.metadata)
        )
        statistic_indices = np.tile(
            np.arange(_NUM_FEATURES - _NUM_STATISTICS, _NUM_FEATURES), (n_rows, 1)
        )

        n_extra = _NUM_STATISTICS + len(self.metadata)
        insert_positions = np.repeat(np.cumsum(n_words), n_extra)
        word_values = np.repeat(np.maximum(n_words, 1) ** -0.5, n_words)
        extra_indices = np.hstack([statistic_indices, _WORD_BUCKETS + tags]).ravel()
        extra_values = np.hstack([scaled, np.ones(tags.shape)]).ravel()
        return SparseRows(
            np.insert(
                arrays.flatten_lists(features["words"]), insert_positions, extra_indices
            ),
            np.insert(word_values, insert_positions, extra_values),
            arrays.offsets_of(n_words + n_extra),
        )

    def log_odds(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's log-odds and the weighted sum of its latent vectors."""
        terms = self.parameters.take(rows.features, axis=0) * rows.values[:, None]
        sums = arrays.segment_sums(terms, rows.offsets)
        squares = np.einsum("ij,ij->i", terms[:, 1:], terms[:, 1:])
        sum_of_squares = arrays.segment_sums(squares, rows.offsets)
        interactions = (np.square(sums[:, 1:]).sum(axis=1) - sum_of_squares) / 2
        return self.parameters[-1, 0] + sums[:, 0] + interactions, sums[:, 1:]

    def gradient(self, rows: SparseRows, labels: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean logistic loss with respect to the parameters."""
        log_odds, vector_sums = self.log_odds(rows)
        errors = (_sigmoid(log_odds) - labels) / len(labels)
        lengths = np.diff(rows.offsets)
        weighted_errors = np.repeat(errors, lengths) * rows.values

        def sum_by_feature(factors: np.ndarray | int) -> np.ndarray:
            return np.bincount(
                rows.features, weighted_errors * factors, len(self.parameters)
            )

        latent_gradients = [
            sum_by_feature(np.repeat(sums, lengths)) for sums in vector_sums.T
        ]
        gradient = np.column_stack([sum_by_feature(1), *latent_gradients])
        gradient[:, 1:] -= sum_by_feature(rows.values)[:, None] * self.parameters[:, 1:]
        gradient[-1, 0] = errors.sum()
        return gradient


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    rank: int = 8,
    max_rows: int = 20_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> QualityModel:
    """Train a model with ``rank`` latent factors on the full text of documents labelled 0 or 1.

    At most ``max_rows`` labelled documents are sampled by a hash of the id. Only their features
    are collected to the driver, at most 17 KB each and typically under 1 KB. ``metadata`` lists
    extra feature columns: numbers are binned by power of two, other values are categorical, and
    null is a separate category.

    Other label values, null ids and labels without a document are ignored. Multiple labels for
    one id are averaged. With no labelled documents, every score is 0.5.
    """
    texts = docs.select(
        named(id_col), named(text_col).cast("string"), _hash_metadata(docs, metadata)
    )
    texts = texts.toDF("id", "text", "tags")
    targets = labels.select(named(id_col), named(label_col).cast("double")).toDF(
        "id", "label"
    )
    targets = (
        targets.filter("label IN (0, 1)").groupBy("id").agg(avg("label").alias("label"))
    )
    candidates = targets.join(texts.select("id").distinct(), "id").withColumn(
        "draw", xxhash64("id")
    )
    sampled_docs = texts.join(
        broadcast(candidates.orderBy("draw").limit(max_rows)), "id"
    )

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        return (_extract_text_features(chunk["text"]) for chunk in iter_chunks(batches))

    schema = "words array<smallint>, statistics array<double>"
    features = with_computed_columns(
        sampled_docs, extract_features, schema, text=col("text")
    ).drop("text")
    one_per_id = F.min(struct("words", "statistics", "tags")).alias("row")
    sample = (
        features.groupBy("draw", "label")
        .agg(one_per_id)
        .select("draw", "label", "row.*")
    )
    return _fit(
        sample.toArrow().sort_by("draw").combine_chunks(), tuple(metadata), rank
    )


def score_quality(
    docs: DataFrame, model: QualityModel, text_col: str = "text"
) -> DataFrame:
    """Add ``score`` (the probability of label 1) and the ``predicted`` label to ``docs``.

    Text is never truncated. Null text is treated as empty and scored on its statistics and
    metadata. A score of exactly 0.5 predicts 1. Rows are scored independently, so duplicates are
    preserved and empty input gives empty output. Other columns pass through, unless an output
    column has the same name.
    """
    return with_struct_fields(docs, _predict_quality(docs, model, text_col))


def remove_low_quality(
    docs: DataFrame, model: QualityModel, text_col: str = "text"
) -> DataFrame:
    """Keep the rows for which ``score_quality`` predicts 1, leaving all columns unchanged."""
    return docs.filter(_predict_quality(docs, model, text_col)["predicted"] == 1)


def _predict_quality(docs: DataFrame, model: QualityModel, text_col: str) -> Column:
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for chunk in iter_chunks(batches):
            columns = [*_extract_text_features(chunk["text"]), chunk["tags"]]
            rows = model.design(
                pa.record_batch(columns, names=["words", "statistics", "tags"])
            )
            score = _sigmoid(model.log_odds(rows)[0])
            yield [pa.array(score), pa.array((score >= 0.5).astype(np.int32))]

    inputs = {
        "text": named(text_col).cast("string"),
        "tags": _hash_metadata(docs, model.metadata),
    }
    return compute_struct(predict, "score double, predicted int", **inputs)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _hash_metadata(docs: DataFrame, metadata: Sequence[str]) -> Column:
    """Hash the value of each ``metadata`` column to a feature bucket."""

    def hash_column(name: str) -> Column:
        value = named(name)
        if isinstance(docs.select(value).schema[0].dataType, NumericType):
            value = signum(value) * floor(log2(F.abs(value.cast("double")) + 1))
        return pmod(F.hash(lit(name), value.cast("string")), lit(_METADATA_BUCKETS))

    return array(*map(hash_column, metadata)).cast("array<int>")


def _extract_text_features(texts: pa.Array) -> list[pa.Array]:
    """Return the distinct word hash buckets and the structural statistics of each text."""
    words = Words(pc.ascii_lower(texts))
    hashes = words.hashes()
    text_idx = words.text_of.astype(np.int64)
    n_texts = len(texts)
    n_words = np.maximum(words.counts, 1)
    lengths = words.ends - words.starts

    def mean_over_words(values: np.ndarray) -> np.ndarray:
        return arrays.segment_sums(values, words.offsets) / n_words

    def duplicate_ngram_ratio(width: int) -> np.ndarray:
        starts = words.window_starts(width)
        keys = text_idx[starts] << 40 | (
            window_hashes(hashes, width)[starts] >> 24
        ).view(np.int64)
        distinct, counts = arrays.value_counts(keys)
        return np.bincount(distinct >> 40, counts - 1, n_texts) / n_words

    def byte_class_ratio(byte_class: bytes) -> np.ndarray:
        is_member = np.isin(np.arange(256), list(byte_class))
        return arrays.segment_sums(is_member[cased_bytes], words.borders) / np.diff(
            words.borders
        )

    cased_bytes = Words(texts).data
    repeats_previous = np.zeros(len(words), bool)
    repeats_previous[1:] = (hashes[1:] == hashes[:-1]) & (text_idx[1:] == text_idx[:-1])
    ratios = [
        *map(byte_class_ratio, _BYTE_CLASSES),
        *map(
            mean_over_words,
            (
                lengths == 1,
                (lengths == 2) | (lengths == 3),
                lengths > 15,
                repeats_previous,
            ),
        ),
        *map(duplicate_ngram_ratio, (1, 3)),
    ]
    statistics = np.column_stack(
        [*np.log1p([words.counts, mean_over_words(lengths)]), *np.sqrt(ratios)]
    )

    bucket = (hashes % np.uint64(_WORD_BUCKETS)).view(np.int64)
    text_bucket_keys, _ = arrays.value_counts(text_idx * _WORD_BUCKETS + bucket)
    offsets = np.searchsorted(text_bucket_keys, np.arange(n_texts + 1) * _WORD_BUCKETS)
    return [
        arrays.list_array((text_bucket_keys % _WORD_BUCKETS).astype(np.int16), offsets),
        arrays.list_array(statistics.ravel(), np.arange(n_texts + 1) * _NUM_STATISTICS),
    ]


def _fit(sample: pa.Table, metadata: tuple[str, ...], rank: int) -> QualityModel:
    """Minimise L2-regularised logistic loss with Adam, on minibatches shuffled with a fixed seed."""
    parameters = np.zeros((_NUM_FEATURES + 1, 1 + rank))
    if not len(sample):
        return QualityModel(
            parameters, np.zeros(_NUM_STATISTICS), np.ones(_NUM_STATISTICS), metadata
        )

    rng = np.random.default_rng(0)
    labels = sample["label"].to_numpy()
    parameters[:-1, 1:] = rng.normal(0, 0.01, (_NUM_FEATURES, rank))
    parameters[-1, 0] = np.log((labels.sum() + 1) / ((1 - labels).sum() + 1))
    statistics = arrays.flatten_lists(sample["statistics"]).reshape(-1, _NUM_STATISTICS)
    model = QualityModel(
        parameters, statistics.mean(0), statistics.std(0) + 0.05, metadata
    )

    penalty = np.full((len(parameters), 1), _WORD_PENALTY)
    penalty[-1 - _NUM_STATISTICS :] = _STATISTIC_PENALTY
    n_steps = max(_MIN_STEPS, _EPOCHS * len(sample) // _BATCH_ROWS)
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    minibatches = np.resize(rng.permutation(len(sample)), (n_steps, _BATCH_ROWS))
    for step, row_indices in enumerate(minibatches, 1):
        gradient = model.gradient(
            model.design(sample.take(row_indices)), labels[row_indices]
        )
        gradient += penalty * parameters
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-3)
        )
        parameters -= _LEARNING_RATE * (1 - step / n_steps) * direction
    return model
