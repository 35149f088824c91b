"""A positional inverted index and phrase search, using only DataFrame operations.

The index has one posting per word, with its ``term``, ``doc`` number and ``position``. It is
partitioned by document and posting lists are looked up with a join, so building it needs no
shuffle or sort, and even the most frequent term's posting list is spread across all files.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_remove,
    asc_nulls_first,
    bool_and,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
    row_number,
    sequence,
    size,
    split,
    when,
)

from slidetally.llm.frames import ascii_lower, named
from slidetally.operators.skew import broadcast_if_small, split_join
from slidetally.sources.scratch import Workspace

ENDS_DOC = "ends_doc"

# Terms are split at every ASCII character that is neither a letter nor a digit.
_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def split_terms(text: Column) -> Column:
    """Split ``text`` into terms, preserving case. Null text gives an empty array."""
    return array_remove(split(coalesce(text, lit("")), _SEPARATORS), "")


def build_index(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Build the postings for ``docs``, lowercasing ASCII letters. Materialise before searching.

    Each row of ``docs`` is a separate document, regardless of its id. It ends with a sentinel
    posting that has a null term and the word count as its ``position``. Only the sentinel carries
    the row's ``id``. Sentinels are flagged by ``ENDS_DOC``; storing them separately lets documents
    be listed without scanning the other postings.
    """
    terms = array_append(split_terms(named(text_col)), lit(None).cast("string"))
    numbered = docs.select(monotonically_increasing_id(), named(id_col), terms)
    exploded = numbered.toDF("doc", "id", "terms").select(
        "doc", "id", posexplode_outer("terms").alias("position", "term")
    )
    return exploded.select(
        ascii_lower(col("term")).alias("term"),
        "doc",
        "position",
        when(isnull("term"), col("id")).alias("id"),
        isnull("term").alias(ENDS_DOC),
    )


def indexed_documents(index: DataFrame) -> DataFrame:
    """Return each ``doc`` in a materialised index, with its ``id`` and ``n_words``."""
    sentinels = index.filter(ENDS_DOC)
    return sentinels.select("doc", "id", col("position").cast("long").alias("n_words"))


def find_phrases(
    index: DataFrame, phrases: DataFrame, workspace: Workspace, slop: int = 0
) -> DataFrame:
    """Find all matches for the ``terms`` of each distinct ``phrase`` in a materialised ``index``.

    A match is an occurrence of the phrase's rarest term with every other term within ``slop``
    words of its expected position. Each result has the ``phrase``, the ``doc``, the ``first`` and
    ``last`` matched positions, and an ``exact`` flag, which is always true when ``slop`` is 0.

    Candidate starts are the rarest term's positions minus its offset in the phrase. They are
    pruned against the second rarest term's posting list, so the postings of frequent terms are
    joined only for the few remaining documents.
    """
    index = index.filter(~col(ENDS_DOC))
    ranked_terms = workspace.store(_rank_terms_by_rarity(index, phrases, workspace))
    rarest = broadcast_if_small(
        ranked_terms.filter("rarity = 1").select("term", "phrase", "offset")
    )
    anchors = split_join(index, rarest, "term")
    starts = anchors.selectExpr("phrase", "doc", "position - offset AS start")

    second_rarest = ranked_terms.filter("rarity = least(2, length)")
    starts = _intersect_postings(starts, second_rarest, index, slop, workspace).select(
        "phrase", "doc", "start"
    )
    starts = workspace.store(starts.distinct())

    candidate_docs = broadcast_if_small(
        workspace.store(starts.select("doc").distinct())
    )
    hits = _intersect_postings(
        starts,
        ranked_terms,
        index.join(candidate_docs, "doc", "left_semi"),
        slop,
        workspace,
    )
    match_keys = ["phrase", "doc", "start", "length"]
    hits_by_term = hits.repartition(*match_keys).groupBy(*match_keys, "offset")
    nearest_hits = hits_by_term.agg(
        min_by("drift", F.abs(4 * col("drift") + 1)).alias("drift")
    )
    position = col("start") + col("offset") + col("drift")
    matches = nearest_hits.groupBy(*match_keys).agg(
        count("*").alias("found"),
        F.min(position).alias("first"),
        F.max(position).alias("last"),
        bool_and(col("drift") == 0).alias("exact"),
    )
    return matches.filter("found = length").select(
        "phrase", "doc", "first", "last", "exact"
    )


def _lookup_postings(
    index: DataFrame, phrase_terms: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return the postings for the terms in ``phrase_terms``."""
    terms = broadcast_if_small(workspace.store(phrase_terms.select("term").distinct()))
    return split_join(
        index.select("term", "doc", "position"), terms, "term", "left_semi"
    )


def _rank_terms_by_rarity(
    index: DataFrame, phrases: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return each ``term`` of each ``phrase``, with its ``offset`` and ``rarity`` rank."""
    phrase_terms = phrases.select(
        "phrase",
        size("terms").alias("length"),
        posexplode("terms").alias("offset", "term"),
    )
    term_counts = (
        _lookup_postings(index, phrase_terms, workspace).groupBy("term").count()
    )
    with_counts = split_join(phrase_terms, term_counts, "term", "left")
    by_rarity = Window.partitionBy("phrase").orderBy(asc_nulls_first("count"), "offset")
    return with_counts.withColumn("rarity", row_number().over(by_rarity)).drop("count")


def _intersect_postings(
    starts: DataFrame,
    phrase_terms: DataFrame,
    index: DataFrame,
    slop: int,
    workspace: Workspace,
) -> DataFrame:
    """Join each start to the phrase terms found ``drift`` words from their expected position."""
    expected = (
        split_join(starts, broadcast_if_small(phrase_terms), "phrase")
        .withColumn("drift", explode(sequence(lit(-slop), lit(slop))))
        .withColumn("position", expr("start + offset + drift"))
    )
    return expected.join(
        _lookup_postings(index, phrase_terms, workspace),
        ["doc", "position", "term"],
        "left_semi",
    )
