"""Queries that run each operator on its full table in a corpus folder, with production settings.

Long outputs are returned as SHA-256 digests, so that two runs can be compared row by row.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
    zeroifnull,
)

from slidetally.llm.bpe import BytePairVocabulary, encode_texts
from slidetally.llm.corpus import in_fold, read
from slidetally.llm.decontamination import find_contamination
from slidetally.llm.jaccard import jaccard_components
from slidetally.llm.language import (
    PieceVocabulary,
    identify_language,
    train_language_model,
)
from slidetally.llm.neighbours import nearest_neighbours
from slidetally.llm.perplexity import score_texts, train_text_model
from slidetally.llm.quality import score_quality, train_quality_model
from slidetally.llm.substrings import remove_duplicate_substrings
from slidetally.llm.templates import extract_main_text
from slidetally.llm.urls import ALLOW, BLOCK, Rule, classify_urls, label_by_keywords
from slidetally.llm.vocabularies import (
    PIECE_VOCABULARY,
    WORD_TOKENIZER,
    resolve_vocabulary_path,
)
from slidetally.llm.words import WHITE_SPACE

URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)
# Keywords that label a URL as gambling, adult content or spam.
SPAM_WORDS = (
    "adult bets betting casino escort pills poker porn spam viagra warez xxx".split()
)


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate 20-word spans. Return word counts and a digest of each remaining text."""
    deduplicated = remove_duplicate_substrings(
        read(spark, folder, "documents").select("doc_id", "text"), min_words=20
    )
    normalised_text = trim(
        regexp_replace(coalesce("text", lit("")), f"{WHITE_SPACE}+", " ")
    )
    digest = sha2(normalised_text, 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components of documents with 5-word shingle Jaccard similarity >= 0.75."""
    return jaccard_components(
        read(spark, folder, "documents"), threshold=0.75, shingle_words=5
    )


def language_id(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict each document's language. A fifth of the documents are held out of training."""
    docs = read(spark, folder, "documents").withColumn("held_out", in_fold(5, 0))
    vocabulary = PieceVocabulary.from_sentencepiece(
        resolve_vocabulary_path(PIECE_VOCABULARY, tokenizer_dir)
    )
    model = train_language_model(docs.filter("NOT held_out"), vocabulary)
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    vocabulary = BytePairVocabulary(
        resolve_vocabulary_path(WORD_TOKENIZER, tokenizer_dir)
    )
    encoded = encode_texts(
        read(spark, folder, "documents"), vocabulary, packed=True, decoded=True
    )
    return encoded.select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's 10-gram overlap with the benchmark: word counts and matched items."""
    docs = read(spark, folder, "documents")
    benchmark = read(spark, folder, "benchmark")
    return find_contamination(docs, benchmark, window_words=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality. Labels for a third of the documents are held out.

    Length is the only metadata feature. It is recomputed so identical texts get identical scores.
    """
    columns = {"held_out": in_fold(3, 1), "n_chars": zeroifnull(length("text"))}
    docs = read(spark, folder, "documents").withColumns(columns)
    labels = read(spark, folder, "labels").filter(~in_fold(3, 1))
    model = train_quality_model(docs, labels, metadata=["n_chars"])
    return score_quality(docs, model).select("doc_id", "held_out", "score", "predicted")


def lm_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's log10 probability, holding a seventh of them out of training."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    docs = docs.withColumn("held_out", in_fold(7, 2))
    return score_texts(docs, train_text_model(docs.filter("NOT held_out")))


def url_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page by ``URL_RULES``, falling back to its URL template.

    Templates are labelled by the rules and spam keywords. A URL matching neither counts as good,
    so purity is computed over all of a template's URLs.
    """
    pages = read(spark, folder, "pages").select("page_id", "url")
    is_spam = coalesce(label_by_keywords(col("url"), SPAM_WORDS), lit(False))
    classified = classify_urls(pages, URL_RULES, bad=is_spam)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five nearest neighbours of every fiftieth id among all other embeddings."""
    vectors = read(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 50 = 0"), k=5)


def html_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Return the main text of each page and its length."""
    extracted = extract_main_text(read(spark, folder, "pages"))
    return extracted.select("page_id", "url", "text", "n_chars")
