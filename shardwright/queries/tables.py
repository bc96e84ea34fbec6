"""Input tables and output folders for queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shardwright.functions.features import FEATURES_TYPE
from shardwright.plans.convert import UPLOADS_SCHEMA
from shardwright.plans.run_tables import MERGE_RUNS_SCHEMA, PACK_RUNS_SCHEMA
from shardwright.scratch import new_scratch_folder, read_parquet
from shardwright.session import apply_wide_row_settings
from shardwright.sources.trees import FILE_TABLE_SCHEMA, TableTree
from shardwright.storage import Folder, Location

SHARD_SIZE = 128

SCHEMAS = {
    "hdr_files": FILE_TABLE_SCHEMA,
    "image_files": FILE_TABLE_SCHEMA,
    "shard_files": FILE_TABLE_SCHEMA,
    "class_files": FILE_TABLE_SCHEMA,
    "converted_files": FILE_TABLE_SCHEMA,
    "hdr_uploads": UPLOADS_SCHEMA,
    "example_rows": f"example_id bigint, features {FEATURES_TYPE}",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pack_runs": PACK_RUNS_SCHEMA,
    "merge_runs": MERGE_RUNS_SCHEMA,
}


def load_table(spark: SparkSession, tables: Location, name: str) -> DataFrame:
    return read_parquet(
        apply_wide_row_settings(spark),
        SCHEMAS[name],
        Folder(tables) / f"{name}.parquet",
    )


def load_tree(spark: SparkSession, tables: Location, name: str) -> TableTree:
    return TableTree(load_table(spark, tables, name))


def resolve_output_folder(spark: SparkSession, output: Location | None) -> Folder:
    """Return ``output`` as a folder, defaulting to a new location in the shared folder.

    Output files are retained, except in a local session without ``spark.checkpoint.dir``, where
    the shared folder is temporary and is deleted with its contents on process exit.
    """
    return new_scratch_folder(spark, "output") if output is None else Folder(output)
