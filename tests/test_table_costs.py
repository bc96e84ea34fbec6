"""Resource usage of jobs on file tables: shuffle bytes, sorts, Spark job counts and memory."""

import random
import re
import uuid
from contextlib import suppress
from dataclasses import replace
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import explode, lit, sequence

from shardwright import scratch
from shardwright.formats.tfrecord import frame_records
from shardwright.functions import features as feat
from shardwright.operators import images
from shardwright.plans import merge, pack, rewrite, split
from shardwright.queries import merging
from shardwright.session import WIDE_ROW_SETTINGS
from tests import plain, samples
from tests.model import assert_rows
from tests.samples import read_tree

N_FILES = 500
TWO_PERCENT_OPTIONS = merge.MergeOptions(shard_size=4, max_count=N_FILES // 50)


def make_incompressible_jpeg(seed, size=40_000):
    """Build a JPEG header followed by random bytes, so shuffle compression cannot shrink it."""
    return samples.jpeg(scan=random.Random(seed).randbytes(size))


def record(seed, label=1):
    return samples.record(
        label, changes={"image/encoded": ("bytes", [make_incompressible_jpeg(seed)])}
    )


def stored(spark, base_dir, files):
    pq.write_table(samples.file_table(files), path := base_dir / uuid.uuid4().hex)
    return spark.read.parquet(str(path))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("random")
    frames = frame_records([record(n, 1 if n % 50 else 2) for n in range(N_FILES)])
    files_by_table = {
        "classes": {f"class_1/{n}": frame for n, frame in enumerate(frames)},
        "shards": {str(n): b"".join(frames[n : n + 50]) for n in range(0, N_FILES, 50)},
        "images": {
            f"{n}_empty_rgb.jpg": make_incompressible_jpeg(n) for n in range(N_FILES)
        },
        "bare": {
            "shard": samples.shard(
                *(samples.record(1, f"{n}_rgb.jpg") for n in range(10))
            )
        },
    }
    return {
        name: stored(spark, base_dir, files) for name, files in files_by_table.items()
    }


@pytest.fixture(params=["small", "large"])
def route(request, spark):
    if request.param == "large":
        request.getfixturevalue("as_if_large")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def shuffled(spark, monkeypatch):
    """Provide a function that runs a job and returns the shuffle bytes it wrote."""
    disk_block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dir = Path(disk_block_manager.localDirs()[0].getPath())
    save_table = scratch.save_table

    def get_shuffle_file_sizes():
        sizes = {}
        for path in local_dir.glob("*/shuffle_*.data"):
            with suppress(FileNotFoundError):
                sizes[path] = path.stat().st_size
        return sizes

    def run(job, *job_args):
        initial_sizes = get_shuffle_file_sizes()
        observed_sizes = {}

        def save_and_measure(*args):
            table = save_table(*args)
            observed_sizes.update(get_shuffle_file_sizes())
            return table

        monkeypatch.setattr(scratch, "save_table", save_and_measure)
        job(spark, *job_args)
        return sum(
            size for path, size in observed_sizes.items() if path not in initial_sizes
        )

    return run


@pytest.mark.parametrize(
    ("job", "source", "setting"),
    [
        (merge.balanced_merge, "classes", TWO_PERCENT_OPTIONS),
        (
            merge.rebalance_shards,
            "shards",
            replace(TWO_PERCENT_OPTIONS, class_filter="1"),
        ),
        (split.split_by_class, "shards", "2"),
        (rewrite.add_backgrounds_to_shards, "bare", "images"),
    ],
)
def test_two_percent_selection_bounds_shuffle_by_output_size(
    tables, output, route, shuffled, job, source, setting
):
    shuffle_bytes = shuffled(job, tables[source], output, tables.get(setting, setting))

    output_bytes = sum(map(len, read_tree(output).values()))
    assert output_bytes == pytest.approx(N_FILES // 50 * 40_000, rel=0.02)
    assert 0 < shuffle_bytes <= 4 * output_bytes


@pytest.mark.parametrize("n_copies", [1, 200])
def test_images_are_shuffled_once_with_or_without_broadcast(
    spark, tmp_path, output, route, shuffled, n_copies
):
    names = [f"{n}_rgb.jpg" for n in range(100)] + [
        f"{n}_empty_rgb.jpg" for n in range(20, 140)
    ]
    files = {name: make_incompressible_jpeg(seed) for seed, name in enumerate(names)}
    image_pair_df = stored(
        spark, tmp_path, {name: files[name] for name in names if name[:3] == "50_"}
    )
    duplicates_df = image_pair_df.withColumn(
        "n", explode(sequence(lit(1), lit(n_copies)))
    ).drop("n")
    input_df = scratch.materialize(stored(spark, tmp_path, files).distinct()).union(
        duplicates_df
    )
    options = pack.PackOptions(shard_size=8, include_background=True)

    shuffle_bytes = shuffled(pack.images_to_tfrecords, input_df, output, options)

    shards = [data for path, data in read_tree(output).items() if plain.is_shard(path)]
    records = [
        plain.parse_features(record)
        for data in shards
        for *_, record in plain.frames(data)
    ]
    actual_pairs = [
        [plain.value(features, name, "bytes") for name in feat.IMAGE_DATA_FEATURES]
        for features in records
    ]
    expected_pairs = [
        (files[f"{n}_rgb.jpg"], files.get(f"{n}_empty_rgb.jpg")) for n in range(100)
    ]
    assert_rows(actual_pairs, expected_pairs)
    assert shuffle_bytes == pytest.approx(180 * 40_000, rel=0.2)


def test_resumed_pack_shuffles_only_rewritten_shards(spark, tables, output, shuffled):
    options = pack.PackOptions(shard_size=10, file_blacklist=None)
    pack.images_to_tfrecords(spark, tables["images"], output, options)
    (output / "00007.tfrecord").write_bytes(b"")

    shuffle_bytes = shuffled(
        pack.images_to_tfrecords, tables["images"], output, options, True
    )

    assert 0 < shuffle_bytes <= 4 * (output / "00007.tfrecord").stat().st_size


@pytest.mark.parametrize(
    ("job", "source", "setting"),
    [
        (
            pack.images_to_tfrecords,
            "images",
            pack.PackOptions(shard_size=99, file_blacklist=None),
        ),
        (rewrite.compact_shards, "shards", 99),
        (merge.balanced_merge, "classes", TWO_PERCENT_OPTIONS),
    ],
)
def test_aggregate_inputs_exclude_payload_columns(
    spark, tables, output, plans, job, source, setting
):
    job(spark, tables[source], output, setting)

    aggregate_inputs = re.findall(
        r"\) \w+Aggregate.*\nInput \[\d+\]: (.*)", "".join(plans)
    )
    assert aggregate_inputs and not re.search(
        r"\b(content|frame)#", "".join(aggregate_inputs)
    )


def test_merge_spark_job_count_is_bounded(spark, awkward, output):
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setJobGroup(job_group_id, "merge")
    merging.balanced_merge(spark, awkward.path, output).collect()
    sc.setLocalProperty("spark.jobGroup.id", None)

    assert 0 < len(sc.statusTracker().getJobIdsForGroup(job_group_id)) <= 20


def test_default_session_reads_large_files_in_small_batches(spark, tmp_path, output):
    default_session = spark.newSession()
    assert all(default_session.conf.get(key, None) is None for key in WIDE_ROW_SETTINGS)
    files_df = stored(
        default_session,
        tmp_path,
        {f"{n}.jpg": make_incompressible_jpeg(n, 1 << 20) for n in range(30)},
    )

    result = pack.images_to_tfrecords(
        default_session, files_df, output, pack.PackOptions(shard_size=8)
    )

    def get_batch_sizes(batches):
        return (pa.record_batch({"n": [len(batch)]}) for batch in batches)

    assert result.written.count() == 30
    assert (
        max(row.n for row in files_df.mapInArrow(get_batch_sizes, "n long").collect())
        <= 5
    )
    assert (
        default_session.conf.get("spark.sql.parquet.columnarReaderBatchSize") == "256"
    )


@pytest.mark.parametrize(
    "step",
    [
        images.probe_hdr,
        images.convert_hdr,
        images.compute_luminance_histograms,
        lambda files_df: images.transform_images(files_df, "-flip"),
    ],
)
def test_hdr_steps_return_one_row_per_input_regardless_of_partitioning(spark, step):
    uploads_df = spark.createDataFrame(samples.uploads_table(samples.hdr_uploads()))

    rows = step(uploads_df.coalesce(1)).collect()

    assert_rows(uploads_df.drop("content"), [row[:3] for row in rows])
    assert_rows(step(uploads_df.repartition(8)), rows)
