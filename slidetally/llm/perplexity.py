"""Score texts with a log-bilinear language model trained on a full corpus.

A text is tokenized into ASCII-lower-cased words followed by an end token. The network predicts a
*symbol*: either one of the most frequent tokens or a suffix bucket that groups the other words.
Within a bucket, words are weighted with add-one smoothing, so unseen words have a weight of one.
The model is thus normalised over the full vocabulary, which stays in a DataFrame and is joined.
"""

import copy
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)

from slidetally.llm import arrays
from slidetally.llm.frames import (
    PassthroughColumns,
    iter_chunks,
    named,
    with_computed_columns,
)
from slidetally.llm.log_bilinear import LogBilinear
from slidetally.llm.words import Words, mix64
from slidetally.operators.skew import split_join
from slidetally.sources.scratch import Workspace, materialize

# The end-of-text token is the empty string, which cannot collide with a word.
_END_TOKEN = ""
_SUFFIX_BUCKETS = 256
# Tasks keep counts in memory for short tokens with a frequency of at least 1 / _HELD_SHARE, which
# bounds the lexicon to _HELD_SHARE entries. All other counts are looked up with a join.
_HELD_SHARE = 2**20
_MAX_LEXICON_TOKEN_BYTES = 32

_COUNT_CHUNK_BYTES = 8 * 2**20
_STEPS_PER_CHUNK = 128
_LEARNING_RATE = 0.2
# Parameters and weights use fixed-point integers, so summation order cannot affect the model.
_PARAMETER_UNIT, _WEIGHT_UNIT = 2**-12, 2**-8


class _Lexicon:
    """The in-memory subset of the vocabulary, and the mapping from any token to its symbol."""

    def __init__(self, frequent: pa.Table, suffix_masses: np.ndarray, symbols: int):
        self.tokens = frequent["token"].combine_chunks()
        self.counts = frequent["count"].to_numpy()
        n_top = min(symbols - _SUFFIX_BUCKETS, len(frequent))
        buckets = _hash_suffixes(self.tokens)
        top_masses = self.counts[:n_top] + 1
        bucket_masses = (
            1
            + suffix_masses
            - np.bincount(buckets[:n_top], top_masses, _SUFFIX_BUCKETS)
        )
        masses = np.concatenate([top_masses, bucket_masses])
        frequency_order = np.argsort(-masses, kind="stable")
        symbol_ids = np.argsort(frequency_order)
        self.log_masses = np.log(masses[frequency_order])
        self.log_unigram = self.log_masses - np.log(masses.sum())
        self._ending_symbols = symbol_ids[n_top:]
        self._symbols = np.concatenate(
            [symbol_ids[:n_top], self._ending_symbols[buckets[n_top:]]]
        )

    def read(self, texts: pa.Array) -> "_Stream":
        """Tokenize ``texts`` and encode the tokens as symbols."""
        tokens, offsets = _tokenize(texts)
        indices = arrays.lookup_indices(tokens, self.tokens)
        in_lexicon = indices >= 0
        unmatched = tokens.filter(~in_lexicon)
        symbols = np.empty(len(indices), np.int64)
        counts = np.zeros(len(indices), np.int64)
        symbols[in_lexicon], counts[in_lexicon] = (
            self._symbols[indices[in_lexicon]],
            self.counts[indices[in_lexicon]],
        )
        symbols[~in_lexicon] = self._ending_symbols[_hash_suffixes(unmatched)]
        unmatched_offsets = arrays.offsets_of(arrays.segment_sums(~in_lexicon, offsets))
        return _Stream(
            offsets, symbols, counts, arrays.list_array(unmatched, unmatched_offsets)
        )


@dataclass(frozen=True)
class _Stream:
    """Encoded texts: symbols, counts of lexicon tokens, and each text's out-of-lexicon tokens."""

    offsets: np.ndarray
    symbols: np.ndarray
    counts: np.ndarray
    others: pa.ListArray

    def contexts(self, network: LogBilinear) -> np.ndarray:
        """Return the context id of each token, left-padding each text with end tokens."""
        prev1 = np.roll(self.symbols, 1)
        prev2 = np.roll(self.symbols, 2)
        prev2[self.offsets[:-1]] = self.symbols[-1]
        return network.context_of(prev1, prev2)


@dataclass(frozen=True)
class TextModel:
    """A trained model: per-token ``counts``, total and distinct token counts, and the network."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    lexicon: _Lexicon
    network: LogBilinear
    log_normalisers: np.ndarray


def train_text_model(
    docs: DataFrame,
    symbols: int = 4096,
    dimensions: int = 16,
    stages: int = 4,
    text_col: str = "text",
) -> TextModel:
    """Count the tokens in ``docs`` and train the network on all of them.

    Texts are split by hash into ``stages`` shards. In each stage, every task trains a replica of
    the network on its partition, and Spark averages the replicas to initialise the next stage.
    Each parameter's average is weighted by the magnitude of the replicas' gradients, so tasks that
    never saw a word do not dilute its updates. The model stores a four-byte normaliser for each
    pair of ``symbols``, regardless of corpus size.

    A null text is treated as empty and yields only the end token. Rows are not deduplicated.
    Empty input gives a model that is uniform over its symbols.
    """
    if symbols <= _SUFFIX_BUCKETS:
        raise ValueError(f"A model needs more than {_SUFFIX_BUCKETS} symbols")
    texts = docs.select(named(text_col).cast("string").alias("text"))
    partial_counts = texts.mapInArrow(
        _count_tokens, "token string, ending int, count bigint"
    )
    with Workspace(docs.sparkSession, "text-model"):
        counts = partial_counts.groupBy("token", "ending").agg(
            F.sum("count").alias("count")
        )
        counts = materialize(counts, "token-counts")

    totals = np.zeros((_SUFFIX_BUCKETS, 2), np.int64)
    for bucket, *sums in (
        counts.groupBy("ending").agg(F.sum("count"), count("*")).collect()
    ):
        totals[bucket] = sums
    n_tokens, n_distinct = totals.sum(axis=0).tolist()
    is_short = octet_length("token") <= _MAX_LEXICON_TOKEN_BYTES
    frequent = counts.filter(
        is_short & (col("count") >= n_tokens / _HELD_SHARE)
    ).toArrow()
    frequent = frequent.sort_by([("count", "descending"), ("token", "ascending")])
    lexicon = _Lexicon(frequent, totals.sum(axis=1), symbols)

    network = LogBilinear(lexicon.log_unigram, dimensions)
    for stage in range(stages):
        shard = texts.filter(pmod(xxhash64("text"), lit(stages)) == stage)
        train_fn = partial(
            _train_partition, lexicon, network, _LEARNING_RATE / (1 + stage)
        )
        replica_params = shard.mapInArrow(
            train_fn, "place bigint, weighted bigint, weight bigint"
        )
        mean = (F.sum("weighted") / F.sum("weight") * _PARAMETER_UNIT).alias("mean")
        means = replica_params.groupBy("place").agg(mean).toArrow()
        network.parameters[means["place"].to_numpy()] = means["mean"].to_numpy()
    return TextModel(
        counts, n_tokens, n_distinct, lexicon, network, network.log_normalisers()
    )


def score_texts(docs: DataFrame, model: TextModel, text_col: str = "text") -> DataFrame:
    """Score each text in ``docs`` without truncation, replacing the text column with the scores.

    ``score`` is the model's log10 probability of the text and ``base_score`` that of a unigram
    model with add-one smoothing. ``n_tokens`` counts the text's tokens, ``n_known`` those seen in
    training, and ``train_tokens`` all training tokens.

    A null or empty text is scored as a single end token. Rows are scored independently, so
    duplicates are preserved and empty input gives empty output. Other columns pass through unless
    their names collide with an output column.
    """
    lexicon, network = model.lexicon, model.network
    log_normalisers = docs.sparkSession.sparkContext.broadcast(model.log_normalisers)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for chunk in iter_chunks(batches):
            stream = lexicon.read(chunk["text"])
            contexts = stream.contexts(network)
            log_probs = (
                network.scores(contexts, stream.symbols)
                - log_normalisers.value[contexts]
            )
            log_prob_per_count = (
                log_probs - lexicon.log_masses[stream.symbols]
            ) / np.log(10)
            terms = (stream.counts > 0, np.log10(stream.counts + 1), log_prob_per_count)
            sums = [
                pa.array(arrays.segment_sums(values, stream.offsets))
                for values in terms
            ]
            yield [pa.array(np.diff(stream.offsets)), *sums, stream.others]

    output_cols = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    passthrough = PassthroughColumns(docs, text_col, *output_cols)
    df = passthrough.beside(text=named(text_col).cast("string"))
    schema = "n_tokens long, known long, log_counts double, per_count double, others array<string>"
    df = with_computed_columns(df, score_batches, schema, text=col("text")).drop("text")

    with Workspace(docs.sparkSession, "text-scores") as workspace:
        df = workspace.store(df.withColumn("row", monotonically_increasing_id()))
        log_normalisers.destroy()
        unmatched_tokens = df.select("row", explode("others").alias("token"))
        joined = split_join(unmatched_tokens, model.counts, "token").groupBy("row")
        joined_totals = joined.agg(count("*"), F.sum(log10(col("count") + 1)))
        joined_totals = joined_totals.toDF("row", "more_known", "more_logs")
        log_counts = col("log_counts") + zeroifnull("more_logs")
        log_total = log10(lit(model.n_tokens + model.n_distinct + 1))
        scored = df.join(joined_totals, "row", "left").select(
            *passthrough.aliases,
            "n_tokens",
            col("known") + zeroifnull("more_known"),
            lit(model.n_tokens).cast("long"),
            log_counts - col("n_tokens") * log_total,
            log_counts + col("per_count"),
        )
        scored = materialize(
            scored.toDF(*passthrough.aliases, *output_cols), "text-scores"
        )
    return passthrough.restore(scored, *output_cols)


def _tokenize(texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
    """Return a flat array of each text's words and end token, and the per-text offsets."""
    words = Words(pc.ascii_lower(texts))
    lengths = np.insert(words.ends - words.starts, words.offsets[1:], len(_END_TOKEN))
    tokens = arrays.bytes_array(
        words.letters(), arrays.offsets_of(lengths), pa.string()
    )
    return tokens, arrays.offsets_of(words.counts + 1)


def _hash_suffixes(tokens: pa.StringArray) -> np.ndarray:
    """Assign each token to a suffix bucket by hashing its last three bytes."""
    padded = pc.binary_join_element_wise("", tokens, "   ")
    data = np.frombuffer(padded.buffers()[2] or b"", np.uint8)
    ends = np.cumsum(pc.binary_length(padded).to_numpy())
    suffixes = sum(
        data[ends - i].astype(np.uint64) << np.uint64(8 * i) for i in (1, 2, 3)
    )
    return (mix64(suffixes) % np.uint64(_SUFFIX_BUCKETS)).astype(np.int32)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, limit=_COUNT_CHUNK_BYTES):
        tokens, counts = pc.value_counts(_tokenize(chunk["text"])[0]).flatten()
        yield pa.record_batch(
            {"token": tokens, "ending": _hash_suffixes(tokens), "count": counts}
        )


def _train_partition(
    lexicon: _Lexicon,
    start: LogBilinear,
    rate: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Train a network replica on one partition and yield its updated parameters for averaging."""
    network = copy.deepcopy(start)
    grad_sq_sum = np.ones_like(start.parameters)
    for chunk in iter_chunks(batches):
        stream = lexicon.read(chunk["text"])
        network.learn(
            stream.contexts(network),
            stream.symbols,
            _STEPS_PER_CHUNK,
            rate,
            grad_sq_sum,
        )
    weights = np.rint(np.sqrt(grad_sq_sum - 1) / _WEIGHT_UNIT).astype(np.int64)
    weighted = np.rint(network.parameters / _PARAMETER_UNIT).astype(np.int64) * weights
    updated = np.flatnonzero(weights)
    yield pa.record_batch(
        {"place": updated, "weighted": weighted[updated], "weight": weights[updated]}
    )
