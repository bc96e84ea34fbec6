"""Predefined queries that run each text operator on a folder of Parquet tables."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from shardwright.llm import bpe, chat, decontamination, jaccard_join, secret_scan, top_k
from shardwright.llm.licenses import scan_licenses
from shardwright.llm.line_dedup import remove_repeated_runs
from shardwright.llm.sequence_packing import pack_sequences
from shardwright.llm.text_encoder import TextEncoder
from shardwright.llm.token_store import write_token_store
from shardwright.llm.toxicity import ToxicityModel, score_toxicity
from shardwright.llm.toxicity_training import train_toxicity
from shardwright.queries.tables import resolve_output_folder
from shardwright.scratch import read_parquet
from shardwright.session import apply_wide_row_settings
from shardwright.storage import Folder, Location

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 1


def load_table(spark: SparkSession, tables: Location, name: str) -> DataFrame:
    return read_parquet(
        apply_wide_row_settings(spark),
        SCHEMAS[name],
        Folder(tables) / f"{name}.parquet",
    )


def get_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def license_scan(spark: SparkSession, tables: Location) -> DataFrame:
    """Return each document's licenses, license category and matching sentences."""
    return scan_licenses(load_table(spark, tables, "documents")).select(
        "doc_id",
        size("licenses").cast("long").alias("n_licenses"),
        array_join("licenses", ",").alias("licenses"),
        col("license_category").alias("category"),
        array_join("license_sentences", ",").alias("sentences"),
    )


def token_store(
    spark: SparkSession,
    tables: Location,
    output: Location | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to a token store and read each one back through the index."""
    docs = load_table(spark, tables, "documents")
    encoder = TextEncoder(
        get_tokenizer_path(WORD_TOKENIZER, tokenizer_dir), by_word=True
    )
    store = write_token_store(
        docs, resolve_output_folder(spark, output), encoder, END_ID
    )
    return store.fetch(docs, packed=True).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def packed_sequences(
    spark: SparkSession, tables: Location, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences. Return one row per piece, with a checksum."""
    encoder = TextEncoder(
        get_tokenizer_path(WORD_TOKENIZER, tokenizer_dir), by_word=True
    )
    packed = pack_sequences(load_table(spark, tables, "documents"), encoder, END_ID)
    checksum = crc32("ids").alias("ids_crc32")
    return packed.pieces().select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def is_holdout() -> Column:
    """Return a predicate for the deterministic third of documents held out for evaluation."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, tables: Location
) -> ToxicityModel:
    """Train a toxicity model on the labeled ``docs`` that are not in the holdout set."""
    return train_toxicity(
        docs, load_table(spark, tables, "labels").where(~is_holdout())
    )


def toxicity_scores(spark: SparkSession, tables: Location) -> DataFrame:
    """Return each document's toxicity score and whether it was held out of training."""
    docs = load_table(spark, tables, "documents").select("doc_id", "text")
    return score_toxicity(docs, train_toxicity_model(spark, docs, tables)).select(
        "doc_id", is_holdout().alias("held_out"), "score", "predicted"
    )


def bpe_round_trip(
    spark: SparkSession, tables: Location, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded text."""
    docs = load_table(spark, tables, "documents").select("doc_id", "text")
    tokenizer = bpe.ByteBpe(get_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir))
    return bpe.round_trip_texts(docs, tokenizer).select(
        "doc_id", *token_digest_columns()
    )


def token_digest_columns() -> list[Column]:
    """Return columns for the token count and the SHA-256 digests of ``ids`` and ``decoded``."""
    return [
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id
    WHERE q.vec_id % 100 = 0)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scores QUALIFY rank <= 10
"""


def nearest_vectors(spark: SparkSession, tables: Location) -> DataFrame:
    """Return the top 10 neighbours by inner product for every hundredth embedding."""
    vector = top_k.quantize("embedding", 1024).alias("vector")
    vectors = load_table(spark, tables, "embeddings").select("vec_id", vector)
    return top_k.top_k_search(vectors.where(col("vec_id") % 100 == 0), vectors, k=10)


def benchmark_leaks(spark: SparkSession, tables: Location) -> DataFrame:
    """Flag documents that contain benchmark items, listing each match as ``item_id@first_word``.

    Each row is checked independently, even if its ``doc_id`` is null or duplicated.
    """
    docs = load_table(spark, tables, "documents")
    locations = transform(
        "leaks", lambda leak: concat_ws("@", leak.item_id, leak.first_word)
    )
    return decontamination.flag_leaks(
        docs, load_table(spark, tables, "benchmark")
    ).select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").cast("long").alias("n_items"),
        coalesce(array_max("leaks.similarity"), lit(0.0)).alias("similarity"),
        array_join(locations, ",").alias("leaks"),
    )


def line_dedup(spark: SparkSession, tables: Location) -> DataFrame:
    """Return each document's text with previously seen runs of lines removed."""
    docs = load_table(spark, tables, "documents").select("doc_id", "text")
    return remove_repeated_runs(docs)


JACCARD_COMPONENTS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[n + 1:n + 4], ' ')
                   FOR n IN range(greatest(len(words) - 3, least(len(words), 1)))]) AS shingle
    FROM split),
sizes AS (
    SELECT doc_id, count(shingle) AS n FROM split LEFT JOIN shingles USING (doc_id) GROUP BY 1),
common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY 1, 2),
links AS (
    SELECT one, other FROM common c JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * c.n >= 85 * (a.n + b.n - c.n)),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION SELECT r.doc_id, l.other FROM reached r JOIN links l ON l.one = r.other)
SELECT doc_id, n AS n_shingles, min(other) AS component_id
FROM reached JOIN sizes USING (doc_id) GROUP BY 1, 2
"""


def jaccard_components(spark: SparkSession, tables: Location) -> DataFrame:
    """Cluster near-duplicate documents at 85% Jaccard similarity of four-word shingles."""
    docs = load_table(spark, tables, "documents")
    return jaccard_join.jaccard_components(docs, shingle_words=4, threshold=0.85)


def chat_transcripts(spark: SparkSession, tables: Location) -> DataFrame:
    """Format the maximal conversations as ChatML, with assistant spans as ``start:end``."""
    chats = chat.format_chats(load_table(spark, tables, "conversations"))
    return chats.withColumn(
        "trained_spans", _format_struct_array(col("trained_spans"), "start", "end")
    )


def secret_ownership(spark: SparkSession, tables: Location) -> DataFrame:
    """Summarize secrets per document, with ``doc_id`` as repository and ``source`` as owner."""
    docs = load_table(spark, tables, "documents")
    certain_kinds = [
        pattern.name for pattern in secret_scan.SECRET_PATTERNS if pattern.certain
    ]

    def filter_secrets(field: str, *values: str) -> Column:
        return F.filter("secrets", lambda secret: secret[field].isin(*values))

    def count_secrets(field: str, value: str) -> Column:
        return size(filter_secrets(field, value)).cast("long").alias(f"n_{value}")

    return secret_scan.secrets_by_document(
        docs, repository="doc_id", owner="source"
    ).select(
        "doc_id",
        *(count_secrets("kind", kind) for kind in certain_kinds),
        sha2(
            _format_struct_array(
                filter_secrets("kind", *certain_kinds), "kind", "start", "end"
            ),
            256,
        ).alias("base_sha256"),
        _format_struct_array(col("secrets"), "kind", "start", "end").alias("spans"),
        *(count_secrets("verdict", verdict) for verdict in ("live", "example")),
        _format_struct_array(col("secrets"), "verdict").alias("verdicts"),
    )


def _format_struct_array(items: Column, *fields: str) -> Column:
    """Format an array of structs as a string, joining fields with colons and items with commas."""
    formatted = transform(
        items, lambda item: concat_ws(":", *(item[name] for name in fields))
    )
    return array_join(formatted, ",")
