"""Read corpus tables, each stored as a ``<name>.parquet`` file or directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from slidetally.sources.tables import read_table

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int",
    "benchmark": "item_id string, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<double>",
}


def read(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read the named corpus table using its schema from ``SCHEMAS``."""
    return read_table(
        spark, f"{str(corpus_dir).rstrip('/')}/{name}.parquet", SCHEMAS[name]
    )


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the ``doc_id`` string modulo ``num_folds`` equals ``fold``."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
