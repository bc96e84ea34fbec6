"""Tests for job execution: column pruning, shuffles and task failure handling."""

import os
import re

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException

from shardwright.plans import convert, merge, pack, split
from shardwright.queries import merging
from shardwright.sinks.shards import partition_and_sort_by_shard, write_sorted_shards
from shardwright.tasks import BatchStep, map_steps, row_step
from tests import plain, samples
from tests.samples import read_tree, write_tree


@pytest.mark.parametrize(
    ("job", "files", "arguments"),
    [
        (convert.hdr_to_jpeg, samples.hdr_files, []),
        (
            pack.images_to_tfrecords,
            samples.image_files,
            [pack.PackOptions(include_background=True)],
        ),
        (split.split_by_class, samples.shard_files, []),
        (
            merge.balanced_merge,
            samples.class_files,
            [merge.MergeOptions(shard_size=500)],
        ),
    ],
)
def test_jobs_on_folders_do_not_shuffle_payload_columns(
    spark, tmp_path, plans, job, files, arguments
):
    job(spark, write_tree(tmp_path / "in", files()), tmp_path / "out", *arguments)

    plan_text = "".join(plans)
    exchange_inputs = re.findall(
        r"\) (?:Broadcast)?Exchange\nInput \[\d+\]: (.*)", plan_text
    )
    assert exchange_inputs
    assert not re.search(
        r"\b(content|bg_content|frame|record|features)#", "".join(exchange_inputs)
    )
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoop|BatchEvalPython", plan_text
    )


def test_class_inventory_prunes_content_column(spark, awkward, plan_of):
    plan = plan_of(merging.class_inventory(spark, awkward.path))

    assert re.findall("ReadSchema: (.*)", plan) == [
        "struct<rel_path:string,size_bytes:bigint>"
    ]
    assert "MapInArrow" not in plan


def test_step_batch_size_does_not_grow_with_input_size(spark):
    def expand_row(row_id):
        yield from ((3 * row_id + n,) for n in range(3))

    def add_batch_size(batches):
        return ((batch, [[len(batch)] * len(batch)]) for batch in batches)

    steps = (
        BatchStep(add_batch_size, "before long"),
        row_step(expand_row, ["id"], "serial long"),
        BatchStep(add_batch_size, "after long"),
    )
    max_batch_sizes = []
    for size in (900, 9000):
        rows = map_steps(spark.range(size, numPartitions=1), *steps).collect()
        assert [(row.id, row.serial) for row in rows] == [
            (n // 3, n) for n in range(3 * size)
        ]
        max_batch_sizes.append(
            (max(row.before for row in rows), max(row.after for row in rows))
        )

    assert max_batch_sizes[0] == max_batch_sizes[1]


def test_task_crash_mid_shard_is_retried_without_partial_output(spark, tmp_path):
    def crash_on_first_attempt(batches):
        for batch in batches:
            yield batch[: len(batch) // 2 + 1]
            if TaskContext.get().attemptNumber() == 0:
                os._exit(1)
            yield batch[len(batch) // 2 + 1 :]

    df = spark.range(400).selectExpr(
        "string(id div 10) AS shard",
        "id % 10 AS pos",
        "binary(repeat(id, 1000)) AS record",
    )
    flaky_df = partition_and_sort_by_shard(df).mapInArrow(
        crash_on_first_attempt, df.schema
    )

    assert write_sorted_shards(flaky_df, tmp_path / "out").count() == 400

    records = [b"%d" % row_id * 1000 for row_id in range(400)]
    expected = {
        f"out/{n}": b"".join(map(plain.frame, records[10 * n :][:10]))
        for n in range(40)
    }
    assert read_tree(tmp_path) == expected


def test_task_does_not_publish_last_shard_on_end_of_input_alone(
    spark, output, monkeypatch
):
    def run_tasks_then_fail(df, _):
        df.collect()
        raise InterruptedError

    monkeypatch.setattr(
        "shardwright.sinks.shards.materialize_measured", run_tasks_then_fail
    )
    df = spark.range(6, numPartitions=1).selectExpr(
        "string(id div 2) AS shard", "id AS pos", "X'00' AS record", "'a' AS source"
    )

    with pytest.raises(InterruptedError):
        write_sorted_shards(df, output)

    assert sorted(read_tree(output)) == ["0", "0.metadata", "1", "1.metadata"]


@pytest.mark.parametrize(
    ("planned", "complaint"),
    [
        ("1", "more than 1 planned"),
        ("3", "'0' has 2 of 3"),
        ("2 + id div 2", "'1' has 2 of 3"),
    ],
)
def test_shard_record_count_mismatch_fails_task(spark, output, planned, complaint):
    df = spark.range(4, numPartitions=1).selectExpr(
        "string(id div 2) AS shard",
        "id AS pos",
        "X'00' AS record",
        f"{planned} AS shard_records",
    )

    with pytest.raises(PySparkException, match=complaint):
        write_sorted_shards(df, output)

    assert list(read_tree(output)) == ["0"] * complaint.startswith("'1'")


def test_shards_too_large_to_buffer_are_written_completely(spark, output):
    df = spark.range(6, numPartitions=1).selectExpr(
        "string(id div 3) AS shard", "id AS pos", "binary(repeat(id, 6 << 20)) AS frame"
    )

    write_sorted_shards(df, output)

    frames = [b"%d" % row_id * (6 << 20) for row_id in range(6)]
    digests = {name: plain.md5(content) for name, content in read_tree(output).items()}
    assert digests == {
        "0": plain.md5(b"".join(frames[:3])),
        "1": plain.md5(b"".join(frames[3:])),
    }
