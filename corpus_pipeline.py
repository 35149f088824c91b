"""Five-stage pipeline that turns raw documents into training tokens.

Each stage takes the output of the previous stage and the directory containing ``labels`` and
``benchmark``. Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from slidetally.llm.bpe import BytePairVocabulary, encode_texts
from slidetally.llm.corpus import read
from slidetally.llm.decontamination import remove_contaminated
from slidetally.llm.frames import CHUNK_BYTES
from slidetally.llm.jaccard import remove_near_duplicates
from slidetally.llm.quality import remove_low_quality, train_quality_model
from slidetally.llm.substrings import remove_duplicate_substrings
from slidetally.llm.vocabularies import WORD_TOKENIZER, resolve_vocabulary_path
from slidetally.sources.scratch import Workspace, materialize

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def _configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to the Python worker's chunk size, unless the session sets a limit.

    Both the JVM and the worker hold several copies of each batch outside the executor heap.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, CHUNK_BYTES)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop the documents it rejects."""
    _configure_arrow_batch_size(spark)
    model = train_quality_model(
        docs, read(spark, sf_dir, "labels"), metadata=["n_chars"]
    )
    return remove_low_quality(docs, model)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id per cluster."""
    return remove_near_duplicates(docs, threshold=0.75, shingle_words=5)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated 20-word spans, keeping the first occurrence, and recompute ``n_chars``."""
    deduped_df = remove_duplicate_substrings(docs, min_words=20, report=False)
    return deduped_df.withColumn("n_chars", length("text").cast("long"))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share 10 consecutive words with a benchmark item."""
    return remove_contaminated(docs, read(spark, sf_dir, "benchmark"), window_words=10)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's ``token_ids``, token count and decoded text."""
    _configure_arrow_batch_size(spark)
    return encode_texts(
        docs, BytePairVocabulary(resolve_vocabulary_path(WORD_TOKENIZER)), decoded=True
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("jaccard_join", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output as Parquet for the next stage."""
    (_, first_stage), *middle_stages, (last_stage_name, last_stage) = STAGES
    with Workspace(spark, "corpus") as workspace:
        docs = workspace.store(
            first_stage(spark, read(spark, sf_dir, "documents"), sf_dir)
        )
        for _, stage in middle_stages:
            previous_docs, docs = docs, workspace.store(stage(spark, docs, sf_dir))
            workspace.release(previous_docs)
        return materialize(last_stage(spark, docs, sf_dir), last_stage_name)
