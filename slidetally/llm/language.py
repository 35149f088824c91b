"""Language identification with unigram models that marginalise over all segmentations.

All languages share one fixed public subword vocabulary, and each has its own piece probabilities.
The likelihood of a word is the sum, over all its segmentations, of the product of the piece
probabilities, computed with the forward algorithm. The probabilities are trained by expectation
maximisation (Kudo, "Subword Regularization", 2018).

Pieces never cross word boundaries, so the likelihood of a text is the product of its word
likelihoods. Training therefore counts the words of all labelled texts once and iterates on those
counts, and prediction scores each distinct word of a batch once.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slidetally.llm import arrays
from slidetally.llm.frames import iter_chunks, named, with_computed_columns
from slidetally.llm.words import Words
from slidetally.sources.scratch import Workspace

UNDETERMINED = "und"

# Larger chunks have a lower ratio of distinct words to total words.
_TEXT_BYTES = 8 * 2**20
_LATTICE_BYTES = 2**17
_PSEUDO_COUNT = 0.05
# Fixed-point unit for expected counts. Integer sums make the model independent of summation order.
_COUNT_UNIT = 2**-10


class _WordNormalizer(Words):
    """Lower-cased words without ASCII digits and punctuation, which are weak language signals."""

    def __init__(self, texts: pa.Array):
        super().__init__(pc.utf8_lower(texts))

    @staticmethod
    def word_bytes(data: np.ndarray) -> np.ndarray:
        return (data >= 0x80) | ((data >= ord("a")) & (data <= ord("z")))


class PieceVocabulary:
    """A byte trie of subword pieces, including all single bytes. A space marks a word start."""

    def __init__(self, pieces: Iterable[str]):
        single_bytes = {bytes([byte]) for byte in range(256)}
        self.pieces = sorted(single_bytes.union(piece.encode() for piece in pieces))
        transitions, piece_by_node = {}, {}
        for piece_id, piece in enumerate(self.pieces):
            node = 0
            for byte in piece:
                node = transitions.setdefault(node * 256 + byte, len(transitions) + 1)
            piece_by_node[node] = piece_id
        self._steps = pd.Index(list(transitions))
        self.piece_at = np.array(
            [piece_by_node.get(node, -1) for node in range(len(transitions) + 1)]
        )

    @classmethod
    def from_sentencepiece(cls, path: str) -> "PieceVocabulary":
        """Load the vocabulary of a SentencePiece model, ignoring its scores."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return cls(model.id_to_piece(n).replace("▁", " ") for n in range(len(model)))

    def step(self, nodes: np.ndarray, data: np.ndarray) -> np.ndarray:
        """Return the child node for each (node, byte) pair, or 0 (the root) if there is none."""
        return self._steps.get_indexer(nodes * 256 + data) + 1


class Lattice:
    """A segmentation lattice for a batch of words, with one edge per occurrence of a piece."""

    def __init__(self, vocabulary: PieceVocabulary, words: pa.StringArray):
        prefixed = pc.binary_join_element_wise("", words, " ")
        self._lengths = pc.binary_length(prefixed).to_numpy()
        data = np.frombuffer(prefixed.buffers()[2], np.uint8)
        word_ids, positions = arrays.segment_indices(self._lengths)
        remaining = self._lengths[word_ids] - positions

        edges = []
        start = np.arange(len(positions))
        node = np.zeros(len(positions), np.int64)
        for length in count(1):
            node = vocabulary.step(node, data[start + (length - 1)])
            piece = vocabulary.piece_at[node]
            is_match = piece >= 0
            edges.append(
                (start[is_match], np.full(is_match.sum(), length), piece[is_match])
            )
            can_extend = (node > 0) & (remaining[start] > length)
            start, node = start[can_extend], node[can_extend]
            if not len(start):
                break
        start, self._span, self.piece = map(np.concatenate, zip(*edges))
        self.word = word_ids[start]
        self._place = positions[start]
        self._source = start + self.word
        self._target = self._source + self._span
        self._first = arrays.offsets_of(self._lengths + 1)[:-1]
        self._last = self._first + self._lengths

    def _sweep(self, origins, source, target, distance, log_probs, rows) -> np.ndarray:
        """Return the log of the total weight of all paths from ``origins`` to each position.

        Edges are processed in order of their target's ``distance``, vectorised across words.
        """
        total = np.full((self._last[-1] + 1, *log_probs.shape[1:]), -np.inf)
        total[origins] = 0
        order = np.argsort(
            distance.astype(np.min_scalar_type(distance.max())), kind="stable"
        )
        source = source[order]
        target = target[order]
        rows = rows[order]
        boundaries = arrays.run_offsets(distance[order], self._span[order]).tolist()
        for run in map(slice, boundaries, boundaries[1:]):
            incoming = total.take(source[run], axis=0) + log_probs.take(
                rows[run], axis=0
            )
            total[target[run]] = np.logaddexp(total.take(target[run], axis=0), incoming)
        return total

    def _forward(self, log_probs: np.ndarray, rows: np.ndarray) -> np.ndarray:
        distance = self._place + self._span
        return self._sweep(
            self._first, self._source, self._target, distance, log_probs, rows
        )

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return log-likelihoods by (word, language), given ``log_probs`` by (piece, language)."""
        return self._forward(log_probs, self.piece)[self._last]

    def expected_counts(
        self, log_probs: np.ndarray, lang_ids: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return expected counts by (piece, language), given each word's language and count."""
        flat_log_probs = log_probs.ravel()
        indices = self.piece * log_probs.shape[1] + lang_ids[self.word]
        forward = self._forward(flat_log_probs, indices)
        distance = self._lengths[self.word] - self._place
        backward = self._sweep(
            self._last, self._target, self._source, distance, flat_log_probs, indices
        )
        edge_scores = (
            forward[self._source] + flat_log_probs[indices] + backward[self._target]
        )
        edge_counts = (
            np.exp(edge_scores - forward[self._last][self.word])
            * word_counts[self.word]
        )
        return np.bincount(indices, edge_counts, flat_log_probs.size).reshape(
            log_probs.shape
        )


@dataclass(frozen=True)
class LanguageModel:
    """The sorted ``languages``, their log priors, and log-probabilities by piece and language."""

    vocabulary: PieceVocabulary
    languages: list[str]
    log_priors: np.ndarray
    log_probs: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return the log-likelihood of each text in each language."""
        words = _WordNormalizer(texts)
        encoded = pc.dictionary_encode(words.strings())
        distinct = encoded.dictionary
        word_scores = np.empty((len(self.languages), len(distinct)))
        for chunk in arrays.split_by_weight(
            pc.binary_length(distinct).to_numpy(), _LATTICE_BYTES
        ):
            lattice = Lattice(self.vocabulary, distinct[chunk])
            word_scores[:, chunk] = lattice.log_likelihoods(self.log_probs).T
        word_ids = encoded.indices.to_numpy()
        return np.stack(
            [arrays.segment_sums(row[word_ids], words.offsets) for row in word_scores],
            axis=1,
        )


def train_language_model(
    docs: DataFrame,
    vocabulary: PieceVocabulary,
    iterations: int = 3,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Train a model on the full text of every row with a non-null text and language.

    Rows are not deduplicated. If no rows qualify, the model has no languages. Only aggregates by
    piece and language are collected to the driver.
    """
    labelled = docs.select(
        named(text_col).cast("string"), named(lang_col).cast("string")
    )
    labelled = labelled.toDF("text", "lang").dropna()
    with Workspace(docs.sparkSession, "languages") as workspace:
        partial_counts = labelled.mapInArrow(
            _count_words, "lang string, word string, count bigint"
        )
        counts = partial_counts.groupBy("lang", "word").agg(
            F.sum("count").alias("count")
        )
        counts = workspace.store(counts)
        doc_counts = dict(
            sorted(counts.where("word IS NULL").select("lang", "count").collect())
        )
        shape = len(vocabulary.pieces), len(doc_counts)
        log_priors = np.log(
            np.array(list(doc_counts.values())) / sum(doc_counts.values())
        )
        uniform = np.full(shape, -np.log(len(vocabulary.pieces)))
        model = LanguageModel(vocabulary, list(doc_counts), log_priors, uniform)

        for _ in range(iterations):
            e_step = partial(_expectation_step, model)
            partial_sums = counts.dropna().mapInArrow(
                e_step, "cell bigint, uses bigint"
            )
            sums = (
                partial_sums.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
            )
            piece_counts = np.full(shape, _PSEUDO_COUNT)
            piece_counts.ravel()[sums["cell"].to_numpy()] += (
                sums["uses"].to_numpy() * _COUNT_UNIT
            )
            model = replace(
                model, log_probs=np.log(piece_counts / piece_counts.sum(axis=0))
            )
    return model


def identify_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add the most likely language of each full text, ``lang_pred``, and its ``score``.

    The score is the posterior probability. The result is ``und`` with score 0 if the text is null
    or has no letters, or if the model has no languages. Ties go to the language that sorts first.
    Rows are scored independently, so duplicates are preserved and empty input gives empty output.
    Other columns pass through unless their names collide with an output column.
    """

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        labels = pa.array([*model.languages, UNDETERMINED])
        for chunk in iter_chunks(batches, limit=_TEXT_BYTES):
            label_ids = np.full(len(chunk), len(model.languages))
            scores = np.zeros(len(chunk))
            if model.languages:
                has_letter = pc.match_substring_regex(
                    chunk["text"], r"\p{L}"
                ).fill_null(False)
                joint = (
                    model.log_likelihoods(chunk["text"].filter(has_letter))
                    + model.log_priors
                )
                mask = has_letter.to_numpy(zero_copy_only=False)
                label_ids[mask] = joint.argmax(axis=1)
                scores[mask] = 1 / np.exp(joint - joint.max(axis=1, keepdims=True)).sum(
                    axis=1
                )
            yield [labels.take(label_ids), pa.array(scores)]

    schema = "lang_pred string, score double"
    return with_computed_columns(
        docs, predict_batches, schema, text=named(text_col).cast("string")
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield word counts by language for each chunk. Rows with a null word hold document counts."""
    for batch in batches:
        for lang in pc.unique(batch["lang"]):
            lang_batch = batch.filter(pc.equal(batch["lang"], lang))
            for chunk in iter_chunks([lang_batch], limit=_TEXT_BYTES):
                words, counts = pc.value_counts(
                    _WordNormalizer(chunk["text"]).strings()
                ).flatten()
                for part in ((words, counts), (pa.nulls(1, pa.string()), [len(chunk)])):
                    columns = [pa.repeat(lang, len(part[0])), *part]
                    yield pa.record_batch(columns, names=["lang", "word", "count"])


def _expectation_step(
    model: LanguageModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Run the E-step on one partition's word counts."""
    piece_counts = np.zeros(model.log_probs.shape)
    for chunk in iter_chunks(batches, "word", _LATTICE_BYTES):
        lang_ids = arrays.lookup_indices(chunk["lang"], model.languages)
        lattice = Lattice(model.vocabulary, chunk["word"])
        piece_counts += lattice.expected_counts(
            model.log_probs, lang_ids, chunk["count"].to_numpy()
        )
    quantised = np.rint(piece_counts.ravel() / _COUNT_UNIT).astype(np.int64)
    yield pa.record_batch(
        {"cell": np.flatnonzero(quantised), "uses": quantised[quantised > 0]}
    )
