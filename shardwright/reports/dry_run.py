"""Dry-run reports for the four main jobs. No output is written."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from shardwright.operators import inspection
from shardwright.sources.trees import FileTree

INSPECTIONS = {
    "convert": inspection.inspect_hdr,
    "pack": inspection.inspect_images,
    "split": inspection.inspect_shards,
    "merge": inspection.inspect_class_files,
}


def count_outcomes(job: str, tree: FileTree) -> DataFrame:
    """Count the inputs that a job would accept, ignore or reject with default options.

    A split is counted per frame, so empty shards are excluded. Other jobs are counted per file.
    """
    outcomes = INSPECTIONS[job](tree).where("outcome != 'empty'")
    return outcomes.groupBy(lit(job).alias("job"), "outcome").agg(count("*").alias("n"))


def run_report(**inputs: FileTree) -> DataFrame:
    """Run :func:`count_outcomes` for several jobs, e.g. ``run_report(convert=hdr, split=shards)``."""
    return reduce(
        DataFrame.union, (count_outcomes(job, tree) for job, tree in inputs.items())
    )
