"""Test that every corpus pipeline stage takes effect and clean documents are unchanged."""

import random

import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from shardwright.llm.queries import BYTE_TOKENIZER, SCHEMAS, get_tokenizer_path
from shardwright.scratch import materialize
from tests.llm.corpus import random_text


def write_tables(spark, directory, **rows_by_table):
    for name in ("documents", "labels", "benchmark"):
        df = spark.createDataFrame(rows_by_table.get(name, []), SCHEMAS[name])
        df.write.parquet(str(directory / f"{name}.parquet"))


def test_filters_dirty_documents_and_preserves_clean_ones(spark, tmp_path):
    rng = random.Random(15)
    original, passage, benchmark_item, unique_text = (
        random_text(rng, size) for size in (300, 60, 25, 40)
    )
    clean_docs = {
        0: original,
        1: f"first\n{passage}",
        2: None,
        3: "",
        4: random_text(rng, 50_000),
    }
    lines = [random_text(rng, 40) for _ in range(30)]
    clean_docs[5], clean_docs[6] = (
        "\n".join(lines),
        "A short line that is too short to count as a run.",
    )
    dirty_docs = {
        10: original,
        11: f"{original} and more",
        12: f"{unique_text}\n{passage}",
        13: f"{random_text(rng, 50)} {benchmark_item} {random_text(rng, 50)}",
        14: "you stupid, worthless idiot",  # This insult and those below are synthetic test data.
        15: "\n".join(f"{line} too" if n % 3 else line for n, line in enumerate(lines)),
        16: f"{clean_docs[6]}\n{passage}",
        17: benchmark_item.rpartition(" ")[0],
        18: f"{random_text(rng, 30)} grobnik plonkart grobnick",
    }
    labels = [(key, 1, int(key % 5 == 0)) for key in range(100, 200)]
    for key, _, toxic in labels:
        (dirty_docs if toxic else clean_docs)[key] = (
            random_text(rng, 30) + " grobnik plonkart" * toxic
        )
    documents = [
        (key, text, None, None, None) for key, text in (clean_docs | dirty_docs).items()
    ]
    write_tables(
        spark,
        tmp_path,
        documents=documents,
        labels=labels,
        benchmark=[(0, benchmark_item)],
    )

    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(BYTE_TOKENIZER)))
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    expected = {key: text or "" for key, text in clean_docs.items()} | {12: unique_text}
    assert {row.doc_id: tokenizer.decode(row.ids) for row in rows} == expected


@pytest.mark.parametrize("rows", [[], [(None,) * 5, *[(1, "twice", "en", "a", 5)] * 2]])
def test_stages_handle_empty_input_edge_case_rows_and_column_name_collisions(
    spark, tmp_path, rows
):
    write_tables(spark, tmp_path)
    docs = spark.createDataFrame(rows, SCHEMAS["documents"])
    schema = docs.schema
    for _, stage in corpus_pipeline.STAGES:
        assert docs.schema == schema
        extra_cols = {
            name: lit("x")
            for name in ("score", "n_removed_lines", "component_id", "ids")
        }
        docs = materialize(stage(spark, docs.withColumns(extra_cols), str(tmp_path)))
        assert docs.count() == len(rows)
