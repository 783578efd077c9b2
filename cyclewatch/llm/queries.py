"""Predefined queries built on the corpus operators. Each takes a SparkSession and the corpus folder."""

from __future__ import annotations

import html

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclewatch.llm.boilerplate import remove_boilerplate
from cyclewatch.llm.contamination import find_contamination
from cyclewatch.llm.jaccard import JaccardJoin
from cyclewatch.llm.language import identify_languages, train_languages
from cyclewatch.llm.mixing import assign_cyclic_weights, plan_mix
from cyclewatch.llm.neighbours import nearest_neighbours
from cyclewatch.llm.quality import score_quality, train_quality
from cyclewatch.llm.substrings import remove_repeated_substrings
from cyclewatch.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from cyclewatch.llm.urls import extract_host
from cyclewatch.sources.tables import table_path

SOURCE_WEIGHTS = (5, 2, 1)
TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.7

# Markup with no visible text, and block-level tags that start a new line.
_HIDDEN_HTML_PATTERN = (
    r"(?is)<(?:script\b.*?(?:</script>|$)|style\b.*?(?:</style>|$)|!--.*?(?:-->|$))"
)
_BLOCK_TAG_PATTERN = r"(?i)</?(?:title|p|div|br|li|ul|ol|nav|h[1-6]|header|footer|article|section|aside|table|tr|pre)\b[^<>]*>"

# Common HTML entities. `&amp;` must come last to avoid double decoding.
_HTML_ENTITIES = (
    "&lt;",
    "&gt;",
    "&quot;",
    "&#39;",
    "&nbsp;",
    "&middot;",
    "&copy;",
    "&amp;",
)


def read_corpus(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read all columns of a corpus table: `documents`, `labels`, `benchmark`, `pages` or `embeddings`."""
    return spark.read.parquet(table_path(folder, table_name))


def in_fold(fold: int, num_folds: int) -> Column:
    """Return a predicate for rows assigned to `fold` by the CRC32 of `doc_id`."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def _predict_labels(
    scored: DataFrame, score_col: str, held_out: Column, threshold: float
) -> DataFrame:
    """Convert scores to binary labels, predicting 1 at or above `threshold`."""
    predicted = (F.col(score_col) >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id", held_out.alias("held_out"), F.col(score_col).alias("score"), predicted
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose `vec_id` is a multiple of 50."""
    embeddings = read_corpus(spark, folder, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.where(F.col("vec_id") % 50 == 0), k=5
    )


def pages_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each web page's text, one line per HTML block, and remove per-host boilerplate."""
    lines = F.regexp_replace(
        F.regexp_replace("html", _HIDDEN_HTML_PATTERN, ""), _BLOCK_TAG_PATTERN, "\n"
    )
    text = F.array_join(
        F.array_remove(F.split(F.regexp_replace(lines, "<[^<>]*>", ""), "\n"), ""), "\n"
    )
    for entity in _HTML_ENTITIES:
        text = F.replace(text, F.lit(entity), F.lit(html.unescape(entity)))
    pages = read_corpus(spark, folder, "pages").select(
        "page_id", extract_host("url").alias("host"), text.alias("text")
    )
    return remove_boilerplate(pages, host="host", page_id="page_id")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how many words each document contributes to a corpus-sized mix with round-robin source weights."""
    documents = read_corpus(spark, folder, "documents")
    plan = plan_mix(documents, assign_cyclic_weights(documents, SOURCE_WEIGHTS))
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag benchmark contamination in each document and locate the leaked passages."""
    with_leaks = find_contamination(
        read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "benchmark")
    )
    return with_leaks.select(
        "doc_id", (F.size("leaks") > 0).alias("contaminated"), "leaks"
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality using a model trained with 25% of the labels held out."""
    documents = read_corpus(spark, folder, "documents")
    held_out = in_fold(2, 4)
    model = train_quality(
        documents, read_corpus(spark, folder, "labels").where(~held_out)
    )
    return _predict_labels(
        score_quality(documents, model), "quality_score", held_out, QUALITY_THRESHOLD
    )


def toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train a toxicity model on the corpus with 20% of the labels held out."""
    labels = read_corpus(spark, folder, "labels").where(~in_fold(0, 5))
    return train_toxicity(read_corpus(spark, folder, "documents"), labels)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity using `toxicity_model`."""
    scored = score_toxicity(
        read_corpus(spark, folder, "documents"), toxicity_model(spark, folder)
    )
    return _predict_labels(scored, "toxicity", in_fold(0, 5), TOXICITY_THRESHOLD)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group and shingle count."""
    return JaccardJoin(read_corpus(spark, folder, "documents")).components()


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify each document's primary language and language spans, holding out 25% of documents from training."""
    documents = read_corpus(spark, folder, "documents")
    held_out = in_fold(2, 4)
    return identify_languages(
        documents, train_languages(documents.where(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("language").alias("lang_pred"),
        F.col("language_score").alias("score"),
        F.col("language_spans").alias("spans"),
    )


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate substrings of at least 50 bytes, returning per-document counts and a hash of the remaining bytes."""
    deduplicated = remove_repeated_substrings(
        read_corpus(spark, folder, "documents").select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )
