"""Detect benchmark contamination in training documents using a positional inverted index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    collect_set,
    count_distinct,
    explode,
    explode_outer,
    greatest,
    isnotnull,
    lit,
    md5,
    sequence,
    size,
    transform,
    xxhash64,
)

from slidetally.llm.frames import PassthroughColumns, ascii_lower, named
from slidetally.llm.postings import (
    ENDS_DOC,
    build_index,
    find_phrases,
    indexed_documents,
    split_terms,
)
from slidetally.operators.skew import broadcast_if_small, split_join
from slidetally.sources.scratch import Workspace, materialize


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    slop: int = 0,
    id_col: str = "doc_id",
    item_col: str = "item_id",
    text_col: str = "text",
) -> DataFrame:
    """Report the overlap between each row of ``docs`` and the ``benchmark`` items.

    A *window* is ``window_words`` consecutive words of an item, or the whole item if it is shorter.
    Words are runs of letters, digits and non-ASCII characters, with ASCII letters lowercased.
    ``slop`` allows the words of a matching window to be up to that many positions out of place.

    The result contains the id, ``n_words``, ``n_hit`` (the number of words covered by any match),
    ``items`` (the sorted distinct ids of the matching items) and ``contaminated``.

    Texts are never truncated. Null or empty texts produce no words or windows. Rows with a null or
    duplicate id each get their own result. Duplicate items count once; an item with a null id
    contributes to ``n_hit`` but is not listed in ``items``. Exact matches do not depend on how ties
    between equally rare anchor terms are broken. An empty benchmark produces no matches, and empty
    ``docs`` produce an empty result. Other columns are ignored.
    """
    if window_words < 1 or slop < 0:
        raise ValueError("A window needs a word, and the slop cannot be negative")
    with Workspace(docs.sparkSession, "decontamination") as workspace:
        # Terms in document order compress poorly with the default codec.
        index = workspace.store(
            build_index(docs, id_col, text_col), apart=ENDS_DOC, compression="zstd"
        )
        windows = workspace.store(
            _build_benchmark_windows(benchmark, window_words, item_col, text_col)
        )
        phrases = windows.select("phrase", "terms").distinct()
        matches = workspace.store(find_phrases(index, phrases, workspace, slop))

        hit_words = matches.select(
            "doc", explode(sequence("first", "last")).alias("word")
        )
        hit_counts = hit_words.groupBy("doc").agg(count_distinct("word").alias("n_hit"))
        matches_by_doc = split_join(
            matches, windows.select("phrase", "item"), "phrase"
        ).groupBy("doc")
        items = matches_by_doc.agg(array_sort(collect_set("item")).alias("items"))
        doc_stats = (
            indexed_documents(index)
            .join(hit_counts, "doc", "left")
            .join(items, "doc", "left")
        )
        report = doc_stats.select(
            "id",
            "n_words",
            coalesce("n_hit", lit(0)).alias("n_hit"),
            coalesce("items", array()).alias("items"),
            isnotnull("n_hit").alias("contaminated"),
        )
        return materialize(report, "contamination").withColumnRenamed("id", id_col)


def remove_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    slop: int = 0,
    item_col: str = "item_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows of ``docs`` flagged by ``find_contamination``, preserving all columns.

    The join key is a digest of the text, so ids may be null or duplicated.
    """
    passthrough = PassthroughColumns(docs)
    keyed_docs = passthrough.beside(digest=md5(named(text_col)), text=named(text_col))
    items = benchmark.select(named(item_col), named(text_col)).toDF("item_id", "text")
    report = find_contamination(keyed_docs, items, window_words, slop, id_col="digest")
    contaminated = materialize(
        report.filter("contaminated").select("digest").distinct(), "leaks"
    )
    return passthrough.restore(
        split_join(keyed_docs, broadcast_if_small(contaminated), "digest", "left_anti")
    )


def _build_benchmark_windows(
    benchmark: DataFrame, width: int, item_col: str, text_col: str
) -> DataFrame:
    """Return the distinct windows of each ``item`` as ``terms``, with their hash as ``phrase``."""
    words = transform(split_terms(named(text_col)), ascii_lower)
    items = (
        benchmark.select(named(item_col), words)
        .toDF("item", "words")
        .filter("size(words) > 0")
    )
    starts = sequence(lit(1), greatest(size("words") - (width - 1), lit(1)))
    slices = transform(starts, lambda start: F.slice("words", start, width))
    windows = items.select("item", explode_outer(slices).alias("terms"))
    return windows.distinct().withColumn("phrase", xxhash64("terms"))
