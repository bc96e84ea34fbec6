"""Exact Jaccard verification of candidate groups, in tiles of bounded size.

Within a group, each probe-side set (``probes``) is compared with each build-side set (``holds``).
Candidate pairs are never materialized as rows: each tile computes its intersection sizes as a
matrix product.

When only connected components are needed, each tile returns a spanning forest, and members already
known to be connected are not compared with one another. A multi-tile group is first compared with
its anchor alone, which resolves a cluster of close duplicates. In a loosely connected cluster, such
as pages from one template, the unresolved members are then compared with samples of doubling size
until they join the group's largest component. Only those that never do are compared exhaustively.

Each of these optimizations costs several waves of tasks, so they run only while the eligible groups
have more tiles than there are tasks. Otherwise all tiles are compared directly.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    col,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from shardwright.llm.batches import (
    prepare_python_workers,
    get_list_lengths,
    lengths_to_parent_indices,
    find_run_offsets,
    iter_runs,
)
from shardwright.llm.components import connected_components
from shardwright.llm.skew import skew_join
from shardwright.scratch import materialize, materialize_measured
from shardwright.session import task_count

# Shingle budget for each side of a tile. A fixed overhead per set also bounds the number of sets.
TILE_SHINGLES = 1 << 18

_SHINGLES_PER_SET = 256
_COLUMNS_PER_CHUNK = 2048
# A single row of tiles with few probes is split by up to this factor to increase parallelism.
_MAX_SPLITS = 16


def find_verified_pairs(
    members: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the distinct probe/build pairs that meet ``threshold``, with the smaller id first.

    ``members`` has ``anchor``, ``doc_id``, ``probes`` and ``holds``, and ``sets`` has ``doc_id``,
    ``n_shingles`` and ``shingles``.
    """
    members = _with_member_weights(members, sets)
    output_schema = "doc_id long, other_id long, n_common long, n_union long"
    tiles = _tiles(members, _compute_group_shapes(members), sets)
    return tiles.applyInArrow(
        lambda tile: _find_all_links(tile, threshold), output_schema
    ).distinct()


def find_verified_links(
    members: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return far fewer links than :func:`find_verified_pairs`, with identical components."""

    def build_spanning_forest(members: DataFrame, shapes: DataFrame) -> DataFrame:
        return _tiles(members, shapes, sets).applyInArrow(
            lambda tile: _find_spanning_links(tile, threshold),
            "anchor long, doc_id long, least long",
        )

    members = _with_member_weights(members, sets)
    n_tiles = col("rows") * col("columns")
    n_tasks = task_count(sets.sparkSession)
    is_large = n_tiles > 1
    shapes, large_group_tiles = materialize_measured(
        _compute_group_shapes(members), F.sum(when(is_large, n_tiles))
    )
    if large_group_tiles <= n_tasks:
        return build_spanning_forest(members, shapes).drop("anchor")

    large_groups = shapes.where(is_large)
    anchor_probe_roles = {"probes": expr("doc_id = anchor"), "holds": lit(True)}
    single_row_shape = {
        "rows": lit(1),
        "columns": expr("rows + columns"),
        "probing": lit(1),
    }
    anchor_candidates = (
        _filter_to_groups(members, large_groups)
        .drop("columns")
        .withColumns(anchor_probe_roles)
    )
    anchor_links = materialize(
        build_spanning_forest(
            anchor_candidates, large_groups.withColumns(single_row_shape)
        )
    )
    endpoints = explode(array("doc_id", "least")).alias("doc_id")
    links = anchor_links.drop("anchor")
    resolved = anchor_links.select("anchor", endpoints).distinct()
    sample_blocks = 1
    while True:
        remaining = materialize(_build_unresolved_groups(members, resolved))
        # Start sampling when unresolved members exceed one block, and continue until few remain.
        has_many_unresolved = col("probing") > TILE_SHINGLES // _MAX_SPLITS
        should_sample = (
            (col("rows") * sample_blocks > 1)
            & has_many_unresolved
            & (col("columns") > 2 * sample_blocks)
        )
        shapes, eligible_tiles = materialize_measured(
            _compute_group_shapes(remaining), F.sum(when(should_sample, n_tiles))
        )
        if eligible_tiles <= n_tasks:
            return links.unionAll(
                build_spanning_forest(remaining, shapes).drop("anchor")
            )
        eligible_groups = shapes.where(should_sample)
        is_sampled = (
            pmod(xxhash64("doc_id", lit(sample_blocks)), col("columns")) < sample_blocks
        )
        sample = (
            _filter_to_groups(remaining, eligible_groups)
            .withColumn("holds", col("holds") & is_sampled)
            .drop("columns")
        )
        new_links = build_spanning_forest(
            sample, eligible_groups.withColumn("columns", lit(sample_blocks))
        ).drop("anchor")
        links = connected_components(links.unionAll(new_links)).toDF("doc_id", "least")
        resolved = _largest_component_members(members, links)
        sample_blocks = 2 * sample_blocks


def _filter_to_groups(members: DataFrame, shapes: DataFrame) -> DataFrame:
    """Keep the members of the groups in ``shapes`` and add each group's ``columns`` count."""
    sizes = shapes.select("group", "size")
    return skew_join(members, shapes.select("group", "columns"), "group", sizes)


def _build_unresolved_groups(members: DataFrame, resolved: DataFrame) -> DataFrame:
    """Split each group in two, covering all its pairs except those between ``resolved`` members.

    The first compares unresolved probes with the build side and the resolved probes. The second
    compares the other unresolved members with the resolved probes.
    """
    flagged = members.join(
        resolved.withColumn("settled", lit(True)), ["anchor", "doc_id"], "left"
    )
    is_unresolved = isnull("settled")
    probes = col("probes")
    first_group_cols = {
        "probes": probes & is_unresolved,
        "holds": col("holds") | probes & ~is_unresolved,
    }
    second_group_cols = {
        "group": col("group").withField("side", lit(1)),
        "probes": ~probes & is_unresolved,
        "holds": probes & ~is_unresolved,
    }
    combined = flagged.withColumns(first_group_cols).unionAll(
        flagged.withColumns(second_group_cols)
    )
    return combined.where("probes or holds")


def _largest_component_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return each ``anchor``'s member ids in the component that contains most of its members."""
    labelled = materialize(
        members.join(components, "doc_id", "left").selectExpr(
            "anchor", "doc_id", "struct(anchor, coalesce(least, doc_id)) AS component"
        )
    )
    sizes = labelled.groupBy("anchor", "component").count()
    max_by_size = F.max(struct("count", "component")).alias("most")
    largest = materialize(
        sizes.groupBy("anchor").agg(max_by_size).select("most.component", "most.count")
    )
    return skew_join(labelled, largest, "component", largest).select("anchor", "doc_id")


def _with_member_weights(members: DataFrame, sets: DataFrame) -> DataFrame:
    with_sizes = members.join(sets.select("doc_id", "n_shingles"), "doc_id")
    return materialize(
        with_sizes.withColumn("group", struct("anchor", lit(0).alias("side")))
    )


def _compute_group_shapes(members: DataFrame) -> DataFrame:
    """Compute each group's size and its counts of probe (``rows``) and build (``columns``) blocks.

    ``probing`` is the total weight of the probe side; one block holds :data:`TILE_SHINGLES`.
    """

    def sum_weights(role: str) -> Column:
        return F.sum(
            when(col(role), col("n_shingles") + _SHINGLES_PER_SET).otherwise(0)
        )

    def count_blocks(role: str) -> Column:
        return least(ceil(sum_weights(role) / TILE_SHINGLES), count_if(role))

    return members.groupBy("group").agg(
        F.count("*").alias("size"),
        count_blocks("probes").alias("rows"),
        count_blocks("holds").alias("columns"),
        sum_weights("probes").alias("probing"),
    )


def _tiles(members: DataFrame, shapes: DataFrame, sets: DataFrame) -> GroupedData:
    """Group the shingle sets into tiles, each pairing a probe block with a build block."""
    rows, columns = col("rows"), col("columns")
    tasks_per_column = ceil(task_count(sets.sparkSession) / columns)
    splits = least(
        floor(TILE_SHINGLES / col("probing")), tasks_per_column, lit(_MAX_SPLITS)
    )
    split_columns = when((rows == 1) & (columns > 1), columns * splits)
    shapes = shapes.withColumn("columns", greatest(split_columns, columns))
    row, column = (pmod(xxhash64("doc_id"), count) for count in (rows, columns))
    row_tile_ids = sequence(row * columns, row * columns + columns - 1)
    column_tile_ids = sequence(column, rows * columns - 1, columns.cast("long"))
    tile_ids = array_union(
        when(col("probes"), row_tile_ids).otherwise(array()),
        when(col("holds"), column_tile_ids).otherwise(array()),
    )
    sizes = shapes.select("group", "size")
    assignments = (
        skew_join(members, shapes.where(rows * columns > 0), "group", sizes)
        .withColumn("tile", explode(tile_ids))
        .select(
            "group.*",
            "tile",
            "doc_id",
            (col("probes") & (expr("tile div columns") == row)).alias("probes"),
            (col("holds") & (col("tile") % columns == column)).alias("holds"),
        )
    )
    with_shingles = sets.select("doc_id", "shingles").join(
        assignments.hint("shuffle_hash"), "doc_id"
    )
    return prepare_python_workers(with_shingles).groupBy("anchor", "side", "tile")


def _find_similar_pairs(tile: pa.Table, threshold: Fraction) -> tuple[np.ndarray, ...]:
    """Return the probe row, build row, intersection size and union size of each similar pair."""
    probes = tile["probes"].to_numpy()
    holds = tile["holds"].to_numpy()
    sizes = get_list_lengths(tile["shingles"])
    n_common = _count_intersections(
        pc.list_flatten(tile["shingles"]).to_numpy(), sizes, probes, holds
    )
    n_union = sizes[probes, None] + sizes[holds] - n_common
    row, column = matches = np.nonzero(
        n_common * threshold.denominator >= n_union * threshold.numerator
    )
    return (
        np.flatnonzero(probes)[row],
        np.flatnonzero(holds)[column],
        n_common[matches],
        n_union[matches],
    )


def _find_all_links(tile: pa.Table, threshold: Fraction) -> pa.Table:
    probe_rows, build_rows, *sizes = _find_similar_pairs(tile, threshold)
    endpoints = np.sort(tile["doc_id"].to_numpy()[[probe_rows, build_rows]], axis=0)
    pairs = pa.table(
        [*endpoints, *sizes], ["doc_id", "other_id", "n_common", "n_union"]
    )
    return pairs.filter(probe_rows != build_rows)


def _find_spanning_links(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Link each ``doc_id`` to the smallest id (``least``) in its component within the tile."""
    tile = tile.sort_by("doc_id")
    labels = _connected_component_labels(
        len(tile), *_find_similar_pairs(tile, threshold)[:2]
    )
    links = tile.select(["anchor", "doc_id"]).append_column(
        "least", tile["doc_id"].take(labels)
    )
    return links.filter(labels != np.arange(len(tile)))


def _count_intersections(
    shingles: np.ndarray, sizes: np.ndarray, probes: np.ndarray, holds: np.ndarray
) -> np.ndarray:
    """Count the shingles shared by each probe-side set and each build-side set."""
    order = np.argsort(shingles)
    set_ids = lengths_to_parent_indices(sizes)[order]
    doc_freq = np.diff(find_run_offsets(shingles[order]))
    set_ids = set_ids[np.repeat(doc_freq > 1, doc_freq)]
    shingle_ids = lengths_to_parent_indices(doc_freq[doc_freq > 1])
    n_common = np.zeros((probes.sum(), holds.sum()), np.int64)
    for start, end in iter_runs(shingle_ids // _COLUMNS_PER_CHUNK):
        columns = shingle_ids[start:end] - shingle_ids[start]
        incidence = np.zeros((len(sizes), columns[-1] + 1), np.float32)
        incidence[set_ids[start:end], columns] = 1
        n_common += (incidence[probes] @ incidence[holds].T).astype(np.int64)
    return n_common


def _connected_component_labels(
    size: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    labels = np.arange(size)
    while (labels[src] != labels[dst]).any():
        roots = labels[src], labels[dst]
        np.minimum.at(labels, np.maximum(*roots), np.minimum(*roots))
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels
