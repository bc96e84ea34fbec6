"""Pipeline from raw documents to token ids: filter toxicity, deduplicate, decontaminate, tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of Parquet tables that
also contains ``labels`` and ``benchmark``. Every stage except the last returns the ``documents``
schema and drops any extra columns. Null and empty texts pass every filter and produce documents
with no tokens, and an empty input produces an empty output. No stage truncates long texts. See each
operator's docstring for how it handles null and duplicate ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from shardwright.llm import bpe, queries
from shardwright.llm.decontamination import decontaminate
from shardwright.llm.jaccard_join import drop_near_duplicates
from shardwright.llm.line_dedup import remove_repeated_runs, find_original_texts
from shardwright.llm.toxicity import score_toxicity
from shardwright.scratch import (
    process_scoped_folder,
    materialize,
    save_table,
    scratch_scope,
)

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop those predicted toxic."""
    scored_df = score_toxicity(
        docs.select(COLUMNS), queries.train_toxicity_model(spark, docs, sf_dir)
    )
    return scored_df.where("predicted = 0").select(COLUMNS)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate runs of lines, and drop documents that are left blank as a result."""
    is_blank_after_dedup = (col("n_removed_lines") > 0) & ~col("text").rlike(r"\S")
    deduped_df = remove_repeated_runs(docs.select(COLUMNS)).where(~is_blank_after_dedup)
    n_chars = when(col("n_removed_lines") > 0, length("text")).otherwise(col("n_chars"))
    return deduped_df.withColumn("n_chars", n_chars).select(COLUMNS)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ``doc_id`` in each group of exact and near-duplicates.

    Line deduplication removes exactly the lines that a near-duplicate shares with its original, so
    the remaining documents are compared on both their current and their original text.
    """
    original_texts_df = materialize(
        find_original_texts(docs, queries.load_table(spark, sf_dir, "documents"))
    )
    return drop_near_duplicates(
        docs.select(COLUMNS), shingle_words=5, threshold=0.8, also=original_texts_df
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontaminate(
        docs.select(COLUMNS), queries.load_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ``ids``, token count, and digests of the ids and decoded text."""
    tokenizer = bpe.ByteBpe(queries.get_tokenizer_path(queries.BYTE_TOKENIZER))
    encoded_df = bpe.round_trip_texts(docs.select("doc_id", "text"), tokenizer)
    return encoded_df.select("doc_id", *queries.token_digest_columns(), "ids")


STAGES = [
    ("toxicity", filter_toxic_documents),
    ("line_dedup", deduplicate_lines),
    ("jaccard_join", deduplicate_documents),
    ("decontamination", drop_contaminated),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each output to shared storage for the next stage."""
    docs = queries.load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope():
            docs = save_table(
                stage(spark, docs, sf_dir), process_scoped_folder(spark, name)
            )
    return docs
