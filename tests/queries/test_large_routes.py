"""Test that results are unchanged with broadcast joins disabled and all keys treated as skewed."""

import pytest

from tests.queries import (
    test_manifests,
    test_merging,
    test_packing,
    test_shards,
    test_splitting,
)

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.mark.parametrize(
    "check",
    [
        test_packing.test_pack_all_runs,
        test_merging.test_merge_all_runs,
        test_merging.test_replay_merge_manifests,
        test_shards.test_repack_changed_images,
        test_splitting.test_append_to_class_dirs,
        test_shards.test_add_backgrounds_to_shards,
        test_manifests.test_restore_manifests,
    ],
)
def test_jobs(spark, data, output, check):
    check(spark, data, output)


@pytest.mark.parametrize(
    "check",
    [
        test_manifests.test_read_manifests,
        test_manifests.test_trace_record_origins,
        test_shards.test_audit_packed_sources,
    ],
)
def test_reports(spark, data, check):
    check(spark, data)
