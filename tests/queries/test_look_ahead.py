"""Test reports and repair jobs on small synthetic inputs against hard-coded expected results."""

from datetime import datetime

from shardwright.plans.run_tables import MERGE_RUNS_SCHEMA, PACK_RUNS_SCHEMA
from shardwright.plans.split import refile_class_dirs
from shardwright.reports import captures, classes, runs
from shardwright.sources.trees import TableTree
from tests import samples
from tests.model import assert_rows
from tests.samples import read_tree


def make_tree(spark, files):
    return TableTree(spark.createDataFrame(samples.file_table(files)))


def test_pack_overlaps_skips_unreadable_files_and_compares_effective_labels(spark):
    def make_run(run_id, folder, label, extra_args=None, shard_size=None):
        return (
            run_id,
            folder,
            None,
            shard_size,
            label,
            None,
            None,
            None,
            None,
            None,
            extra_args,
        )

    run_rows = [
        make_run(1, "agreed", 7),
        make_run(2, "agreed", 7, ["note=x"]),
        make_run(3, "overridden", 7),
        make_run(4, "overridden", 7, ["image/class/label=7"]),
        make_run(5, "both", 1, ["image/class/label=van"]),
        make_run(6, "both", 2, ["image/class/label=cone", "image/class/label=van"]),
        make_run(7, "alone", 1),
        make_run(8, "alone", 2, shard_size=0),
        make_run(9, "agreed/deep", 8),
    ]
    paths = [
        "agreed/a.jpg",
        "agreed/deep/a.jpg",
        "overridden/a.jpg",
        "both/a.jpg",
        "alone/a.jpg",
    ]
    files = dict.fromkeys([*paths, "agreed/a_empty_.jpg"], samples.jpeg())
    files |= {"agreed/cut.jpg": samples.jpeg()[:-1], "agreed/null.jpg": None}

    assert_rows(
        runs.pack_overlaps(
            spark.createDataFrame(run_rows, PACK_RUNS_SCHEMA), make_tree(spark, files)
        ),
        [
            ("agreed/a.jpg", 2, 1, 2, True),
            ("agreed/deep/a.jpg", 3, 1, 9, False),
            ("overridden/a.jpg", 2, 3, 4, False),
            ("both/a.jpg", 2, 5, 6, True),
        ],
    )


def test_refile_class_dirs_reads_class_files_with_any_name(spark, output):
    shard_1, shard_2, shard_3 = (
        samples.shard(samples.record(label)) for label in (1, 2, 3)
    )
    files = {
        "class_00001/00001.rec": shard_1 + shard_2,
        "class_00001/old/a": shard_1,
        "misc/a.rec": shard_3,
    }

    refile_class_dirs(spark, make_tree(spark, files), output)

    assert read_tree(output) == {
        "class_00001/00000.tfrecord": shard_1,
        "class_00001/00001.tfrecord": shard_1,
        "class_00002/00000.tfrecord": shard_2,
    }


def test_numbering_gaps_handles_all_class_folder_name_formats(spark):
    paths = ["12/00000.tfrecord", "12/00009.tfrecord", "class_00012/00002.tfrecord"]
    paths += [
        "class_6/0",
        "class_6/00001.rec",
        "class_6/3.TFRECORD",
        "class_6/notes",
        "misc/5",
    ]

    assert_rows(
        classes.numbering_gaps(make_tree(spark, dict.fromkeys(paths, b""))),
        [("12", 12, 1, 8, 8), ("class_00012", 12, 0, 1, 2), ("class_6", 6, 2, 2, 1)],
    )


def test_conversion_backlog_lists_missing_stale_and_orphaned_jpegs(spark):
    def make_timestamp(day):
        return datetime(2024, 3, day)

    def make_timestamped_tree(days_by_path):
        rows = [(path, make_timestamp(day)) for path, day in days_by_path.items()]
        return TableTree(
            spark.createDataFrame(rows, "rel_path string, modified_at timestamp_ntz")
        )

    hdr_tree = make_timestamped_tree(
        {
            "new.hdr": 1,
            "done.hdr": 1,
            "tie.hdr": 2,
            "two.hdr": 1,
            "two.HDR": 3,
            "a.txt": 1,
        }
    )
    jpeg_tree = make_timestamped_tree(
        {"new.jpg": 2, "done.jpeg": 2, "tie.jpeg": 2, "two.jpeg": 2, "a.jpeg": 2}
    )

    assert_rows(
        captures.find_conversion_backlog(hdr_tree, jpeg_tree),
        [
            ("new.jpeg", "missing", make_timestamp(1), None),
            ("two.jpeg", "stale", make_timestamp(3), make_timestamp(2)),
            ("a.jpeg", "orphan", None, make_timestamp(2)),
        ],
    )


def test_merge_forecast_returns_one_row_per_run(spark):
    files = {
        "1/a": samples.shard(bytes(84)),
        "1/b": b"",
        "2/a": samples.shard(bytes(4)),
    }
    run_rows = [(1, None, None, 4, 10), (2, "5-9", None, 4, 10), (3, "1-", None, 4, 10)]

    assert_rows(
        runs.merge_forecast(
            spark.createDataFrame(run_rows, MERGE_RUNS_SCHEMA), make_tree(spark, files)
        ),
        [
            (1, "ok", 2, 20, 15, 700, 4),
            (2, "no_classes", 0, 0, 0, 0, 0),
            (3, "refused_class_filter", 0, 0, 0, 0, 0),
        ],
    )
