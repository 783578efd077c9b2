"""Pipeline that turns raw documents into a training data mix.

Each stage takes a SparkSession, the previous stage's output, and the directory containing the corpus
tables. Texts are never truncated, all columns are nullable, and empty input produces empty output. Every
stage except the last preserves its input columns, regardless of their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclewatch.llm.boilerplate import remove_boilerplate
from cyclewatch.llm.contamination import find_contamination
from cyclewatch.llm.frames import pack_row, store, unpack_row
from cyclewatch.llm.jaccard import drop_near_duplicates
from cyclewatch.llm.mixing import assign_cyclic_weights, mix_sources
from cyclewatch.llm.queries import (
    SOURCE_WEIGHTS,
    TOXICITY_THRESHOLD,
    read_corpus,
    toxicity_model,
)
from cyclewatch.llm.toxicity import score_toxicity


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a model trained on the corpus labels.

    Documents scoring exactly at the threshold are dropped. Null and empty texts score as non-toxic, and
    duplicate rows are preserved.
    """
    scored_df = score_toxicity(
        pack_row(docs, text=F.col("text")), toxicity_model(spark, sf_dir)
    )
    return unpack_row(scored_df.where(F.col("toxicity") < TOXICITY_THRESHOLD))


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines, recompute `n_chars`, and drop boilerplate-only documents.

    Lines exactly at the frequency threshold are kept, as are null and empty texts. Null sources are treated
    as a single source, and duplicate rows count as separate documents.
    """
    pages_df = pack_row(docs, text=F.col("text")).withColumn(
        "row", F.col("row").withField("text", F.lit(""))
    )
    stripped_df = remove_boilerplate(pages_df, host="row.source", page_id="row.doc_id")
    is_modified = F.col("removed_lines") > 0
    n_chars = F.when(is_modified, F.length("text")).otherwise(F.col("row.n_chars"))
    return unpack_row(
        stripped_df.where(~is_modified | F.col("text").rlike(r"\S")),
        text=F.col("text"),
        n_chars=n_chars,
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each cluster of exact and near duplicates.

    Texts with no words are never treated as duplicates. For rows sharing an id, a single row with the
    greatest text is kept. All rows with a null id are kept.
    """
    return drop_near_duplicates(docs)


def reject_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that contain a benchmark passage.

    A passage exactly at the maximum edit distance counts as a match. Null and empty texts are kept, and
    duplicate rows are preserved.
    """
    checked_df = find_contamination(
        pack_row(docs, text=F.col("text")), read_corpus(spark, sf_dir, "benchmark")
    )
    return unpack_row(checked_df.where(F.size("leaks") == 0))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents so each source gets its weighted share of the input word count.

    Copies are numbered in `copy`, overwriting any existing column of that name; duplicate rows share one
    sequence. The null source is assigned its weight last, null and empty texts count as zero words, and
    ties are broken by a hash of the id.
    """
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


STAGES = [
    ("toxicity", reject_toxic),
    ("line_dedup", strip_boilerplate),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", reject_contaminated),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result to shared storage for the next stage."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
