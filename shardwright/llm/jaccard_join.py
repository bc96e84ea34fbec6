"""Exact Jaccard self-join on word shingles, using pigeonhole filtering over hash-space segments.

1. Group documents with identical shingle sets into equivalence classes, each represented by its
   smallest ``doc_id``.
2. Count the subsets in all :mod:`segments <shardwright.llm.segments>`. A set that shares too few
   subsets with other sets cannot have a match, which prunes most documents.
3. Index the remaining sets by their subsets and by each subset with one shingle deleted.
4. Allocate probes so that each set rules out ``tolerance + 1`` differences. Probing a segment's
   subset rules out one, and also probing its one-deletion neighbours rules out two. The steps with
   the shortest posting lists are allocated first, which skips shared boilerplate.
5. :mod:`Verify <shardwright.llm.verification>` the candidates in the selected lists exactly.

Signatures are pre-aggregated within each batch and packed into arrays, which limits both shuffle
volume and skew from hot signatures. Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    dense_rank,
    desc,
    expr,
    first,
    greatest,
    inline,
    least,
    lit,
    mode,
    monotonically_increasing_id,
    row_number,
    struct,
    when,
)
from xxhash import xxh3_128_digest

from shardwright.llm.batches import (
    lengths_to_offsets,
    get_list_lengths,
    build_list_array,
    map_arrow_batches,
    find_run_offsets,
    text_or_empty,
)
from shardwright.llm.components import connected_components
from shardwright.llm.segments import SizeBands, Segments
from shardwright.llm.skew import skew_join
from shardwright.llm.verification import find_verified_links, find_verified_pairs
from shardwright.llm.words import Words, mix
from shardwright.operators.joins import fits_broadcast, bloom_prefilter
from shardwright.operators.numbering import require_positive
from shardwright.scratch import (
    materialize,
    materialize_measured,
    save_table,
    scoped_folder,
    scratch_scope,
)
from shardwright.session import session_defaults, task_count

# Target number of packed signatures to unpack in one call.
SIGNATURES_PER_BUCKET = 500_000

# Every step is materialized, so shuffle files can be removed without waiting for garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Index entries are narrow and cheap to shuffle, so only a small Bloom filter pays off.
_BLOOM_WORDS = 1 << 19
_FAMILY_REACH = 128
_BAND_BITS, _IS_SHARED = 0x3F, 0x40
_POSTING_AGGREGATIONS = {
    "n_whole": "sum",
    "n_cut": "sum",
    "first_whole": "min",
    "first_cut": "min",
}


def jaccard_components(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each document.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least
    ``threshold``, with no false negatives. ``component_id`` is the smallest id in the connected
    component. Text is split on ASCII whitespace and A-Z is lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle.

    Null, empty or blank texts have no shingles and are never linked. Rows with a null ``doc_id``
    are dropped. A duplicate ``doc_id`` yields one row, for its largest set. Other columns are
    ignored. Long texts are not truncated, and empty input returns no rows.
    """
    with session_defaults(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        candidates = _Candidates(docs, shingle_words, bands := SizeBands(threshold))
        components = _find_components(
            candidates.sets, bands, candidates.n_indexed
        ).toDF("first", "least")
    labelled = candidates.classes.join(components, "first", "left")
    return candidates.by_document(labelled, coalesce("least", "first"), "component_id")


def find_jaccard_pairs(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and a document-to-set mapping.

    Pairs have ``doc_id``, ``other_id``, ``n_common`` and ``n_union``, with each set represented by
    its smallest document id. The second DataFrame gives that id as each document's ``class_id``.
    Edge cases are handled as in :func:`jaccard_components`, which is much cheaper for large
    clusters of near-duplicates.
    """
    with session_defaults(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        candidates = _Candidates(docs, shingle_words, bands := SizeBands(threshold))
        groups = _build_candidate_groups(candidates.sets, bands, candidates.n_indexed)
    pairs = find_verified_pairs(groups, candidates.sets, bands.threshold)
    return pairs, candidates.by_document(candidates.classes, col("first"), "class_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    also: DataFrame | None = None,
) -> DataFrame:
    """Keep the rows with the smallest ``doc_id`` in each component, preserving all columns.

    Components are defined as in :func:`jaccard_components`. ``also`` may hold another version of
    the same documents, such as their texts before cleaning; a document is dropped if it duplicates
    one with a smaller id in either version. Rows with the same ``doc_id`` are kept or dropped
    together, and rows with a null ``doc_id`` are kept.
    """
    versions = [docs] if also is None else [docs, also]
    output_dir = scoped_folder(docs.sparkSession, "copies")
    with scratch_scope(), session_defaults(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        duplicate_ids = save_table(
            _find_duplicate_ids(versions, shingle_words, SizeBands(threshold)),
            output_dir,
        )
    duplicate_ids = (
        broadcast(duplicate_ids)
        if fits_broadcast(duplicate_ids)
        else duplicate_ids.hint("shuffle_hash")
    )
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def _find_duplicate_ids(
    versions: list[DataFrame], shingle_words: int, bands: SizeBands
) -> DataFrame:
    """Return each ``doc_id`` that is not its component's minimum, once per version where it is not.

    Both versions share the indexing, verification and connected components passes, because each of
    their many stages costs a wave of tasks regardless of input size. Classes get surrogate node
    ids, because the versions have the same document ids and those may use all 64 bits.
    """
    base_node_id = monotonically_increasing_id() * len(versions)
    candidates = [
        _Candidates(docs, shingle_words, bands, base_node_id + n)
        for n, docs in enumerate(versions)
    ]

    def union_versions(dfs: Iterable[DataFrame]) -> DataFrame:
        versioned_dfs = (df.withColumn("version", lit(n)) for n, df in enumerate(dfs))
        return reduce(DataFrame.unionAll, versioned_dfs)

    sets = union_versions(c.sets for c in candidates)
    n_indexed = sum(c.n_indexed for c in candidates)
    canonical_ids = (
        union_versions(c.classes for c in candidates)
        .join(_find_components(sets, bands, n_indexed), "node", "left")
        .groupBy("version", coalesce("component", "node"))
        .agg(F.min("first").alias("doc_id"))
    )
    non_empty_docs = union_versions(c.sketches for c in candidates).where(
        "n_shingles > 0"
    )
    return non_empty_docs.join(
        canonical_ids, ["version", "doc_id"], "left_anti"
    ).select("doc_id")


def _find_components(sets: DataFrame, bands: SizeBands, n_indexed: int) -> DataFrame:
    groups = _build_candidate_groups(sets, bands, n_indexed)
    return connected_components(find_verified_links(groups, sets, bands.threshold))


class _Candidates:
    """Equivalence ``classes`` of identical shingle sets, and the ``sets`` that may have a match.

    In ``sets``, ``doc_id`` holds the class's ``node``: its smallest document id, unless ``node_id``
    is given. ``version`` is always 0.
    """

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int,
        bands: SizeBands,
        node_id: Column | None = None,
    ):
        require_positive(shingle_words=shingle_words)
        texts = docs.select(col("doc_id").cast("long"), text_or_empty()).dropna(
            subset="doc_id"
        )
        self.sketches, n_shingles = _compute_sketches(texts, shingle_words, bands)
        self.classes = materialize(
            self.sketches.groupBy("set")
            .agg(
                F.min("doc_id").alias("first"),
                count("*").alias("size"),
                first("needs").alias("needs"),
            )
            .withColumn("node", col("first") if node_id is None else node_id)
        )
        shared_counts = _count_shared_segments(texts, shingle_words, bands, n_shingles)
        has_enough_shared = expr(
            "set.digest = digest AND n_shared >= try_element_at(needs, band)"
        )
        candidate_classes = self.classes.join(
            shared_counts, has_enough_shared, "left_semi"
        )
        representatives = materialize(
            candidate_classes.select(col("first").alias("doc_id"), "set.digest", "node")
        )
        sets, self.n_indexed = _build_shingle_sets(
            texts, representatives, shingle_words
        )
        self.sets = sets.withColumn("version", lit(0))

    def by_document(
        self, classes: DataFrame, label: Column, output_col: str
    ) -> DataFrame:
        """Assign each class's ``label`` to its documents. Empty documents keep their own id."""
        labels = classes.select("set", label.alias(output_col))
        sizes = self.classes.select("set", "size")
        members = skew_join(self.sketches.drop("needs"), labels, "set", sizes)
        doc_label = when(col("n_shingles") > 0, col(output_col)).otherwise(
            col("doc_id")
        )
        return members.select("doc_id", "n_shingles", doc_label.alias(output_col))


def _compute_set_digests(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the 128-bit digest of each set as an int64 array of shape ``(2, n_sets)``."""
    digests = (
        xxh3_128_digest(hashes[start:end]) for start, end in zip(offsets, offsets[1:])
    )
    return np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T


def _compute_sketches(
    texts: DataFrame, shingle_words: int, bands: SizeBands
) -> tuple[DataFrame, int]:
    """Return one sketch per document, and the total number of shingles.

    ``set`` is the digest of the document's shingle set, and ``needs`` maps each band to the number
    of equal segments required for a match.
    """

    def sketch_batch(batch: pa.RecordBatch) -> list:
        hashes, offsets = Words.between_spaces(batch["text"]).shingle_sets(
            shingle_words
        )
        sizes = np.diff(offsets)
        rows, band = bands.entries(sizes)
        map_offsets = np.searchsorted(rows, np.arange(len(offsets)))
        required_segments = pa.MapArray.from_arrays(
            map_offsets, band, bands.equal_segments(sizes[rows], band)
        )
        return [
            batch["doc_id"],
            sizes,
            *_compute_set_digests(hashes, offsets),
            required_segments,
        ]

    output_schema = (
        "doc_id long, n_shingles long, digest long, check long, needs map<long, long>"
    )
    dedup_window = Window.partitionBy("doc_id").orderBy(desc("n_shingles"), "digest")
    return materialize_measured(
        map_arrow_batches(texts, "text", sketch_batch, output_schema)
        .withColumn("nth", row_number().over(dedup_window))
        .where("nth = 1")
        .select(
            "doc_id", "n_shingles", struct("digest", "check").alias("set"), "needs"
        ),
        F.sum("n_shingles"),
    )


def _group_by_signature(
    df: DataFrame,
    map_fn: Callable[[pa.RecordBatch], pa.Table],
    columns: list[str],
    expected_signatures: int,
    reduce_fn: Callable[[pa.Table], pa.Table],
    output_schema: str,
) -> DataFrame:
    """Bucket the output of ``map_fn`` by ``signature`` and apply ``reduce_fn`` to each bucket.

    Rows are shuffled as a few long arrays per batch, and ``reduce_fn`` receives each bucket as one
    table. Buckets are assigned to tasks round-robin, which balances better than hash partitioning.
    """
    n_tasks = task_count(df.sparkSession)
    n_buckets = n_tasks * (expected_signatures // (n_tasks * SIGNATURES_PER_BUCKET) + 1)

    def pack(batch: pa.RecordBatch) -> list:
        table = map_fn(batch)
        bucket = (table["signature"].to_numpy() >> 8) % n_buckets
        order = np.argsort(bucket.astype(np.min_scalar_type(n_buckets)), kind="stable")
        offsets, table = find_run_offsets(bucket[order]), table.take(order)
        packed = [
            build_list_array(table[name].combine_chunks(), offsets) for name in columns
        ]
        return [bucket[order[offsets[:-1]]], *packed]

    def unpack_and_reduce(packed: pa.Table) -> pa.Table:
        return reduce_fn(
            pa.table({name: pc.list_flatten(packed[name]) for name in columns})
        )

    packed_schema = ", ".join(
        ["bucket int", *(f"{name} array<long>" for name in columns)]
    )
    packed = map_arrow_batches(df, df.columns[-1], pack, packed_schema).repartitionById(
        n_tasks, "bucket"
    )
    return packed.groupBy("bucket").applyInArrow(unpack_and_reduce, output_schema)


def _count_shared_segments(
    texts: DataFrame, shingle_words: int, bands: SizeBands, n_shingles: int
) -> DataFrame:
    """Return an upper bound, per set and band, on the segments shared with any other set."""

    def emit_signatures(batch: pa.RecordBatch) -> pa.Table:
        hashes, offsets = Words.between_spaces(batch["text"]).shingle_sets(
            shingle_words
        )
        segments = Segments(hashes, offsets, bands)
        digests = _compute_set_digests(hashes, offsets)[0]
        is_first_occurrence = np.isin(
            segments.row, np.unique(digests, return_index=True)[1]
        )
        digest = digests[segments.row[is_first_occurrence]]
        band = segments.band[is_first_occurrence]
        signature = segments.signatures[is_first_occurrence] << 8 | band
        # To avoid skew, emit a signature shared within the batch only once, with a placeholder digest.
        # The sets that contain it get salted signatures, flagged as shared and spread over all buckets.
        is_shared = _is_shared(signature, digest)
        shared_signatures = np.unique(signature[is_shared])
        salted_signatures = mix(signature[is_shared] ^ digest[is_shared]).view(np.int64)
        signature[is_shared] = salted_signatures << 8 | _IS_SHARED | band[is_shared]
        return pa.table(
            {
                "signature": np.append(signature, shared_signatures),
                "digest": np.pad(digest, (0, len(shared_signatures))),
            }
        )

    def count_shared(postings: pa.Table) -> pa.Table:
        signature = postings["signature"].to_numpy()
        digest = postings["digest"].to_numpy()
        is_shared = _is_shared(signature, digest) | (signature & _IS_SHARED > 0)
        shared = postings.append_column(
            "band", pa.array(signature & _BAND_BITS)
        ).filter(is_shared)
        by_set = shared.group_by(["digest", "band"], use_threads=False)
        counts = by_set.aggregate([("signature", "count_distinct")])
        return counts.rename_columns(["digest", "band", "n"])

    expected_signatures = 2 * bands.tolerance(n_shingles) + n_shingles // 10
    output_schema = "digest long, band long, n long"
    # The output depends on batch boundaries, so sort to give a retried task the same batches.
    sorted_texts = texts.sortWithinPartitions("doc_id", "text")
    bucket_counts = _group_by_signature(
        sorted_texts,
        emit_signatures,
        ["signature", "digest"],
        expected_signatures,
        count_shared,
        output_schema,
    )
    return bucket_counts.groupBy("digest", "band").agg(F.sum("n").alias("n_shared"))


def _is_shared(signatures: np.ndarray, set_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the signatures that also occur in a different set."""
    order = np.argsort(signatures)
    offsets = find_run_offsets(signatures[order])
    set_ids = set_ids[order]
    has_multiple_sets = np.minimum.reduceat(
        set_ids, offsets[:-1]
    ) != np.maximum.reduceat(set_ids, offsets[:-1])
    is_shared = np.empty(len(order), bool)
    is_shared[order] = np.repeat(has_multiple_sets, np.diff(offsets))
    return is_shared


def _build_shingle_sets(
    texts: DataFrame, representatives: DataFrame, shingle_words: int
) -> tuple[DataFrame, int]:
    """Return the ``shingles`` of ``representatives`` keyed by ``node``, and the total shingle count."""

    def shingle_batch(batch: pa.RecordBatch) -> list:
        hashes, offsets = Words.between_spaces(batch["text"]).shingle_sets(
            shingle_words
        )
        digest_matches = (
            _compute_set_digests(hashes, offsets)[0] == batch["digest"].to_numpy()
        )
        shingles = build_list_array(hashes.view(np.int64), offsets)
        return [batch["node"], digest_matches, np.diff(offsets), shingles]

    prefiltered = (
        bloom_prefilter(texts, representatives, ["doc_id"])
        .repartition("doc_id")
        .distinct()
    )
    output_schema = (
        "doc_id long, is_wanted boolean, n_shingles long, shingles array<long>"
    )
    sets = map_arrow_batches(
        prefiltered.join(representatives.hint("shuffle_hash"), "doc_id"),
        "text",
        shingle_batch,
        output_schema,
    )
    return materialize_measured(
        sets.where("is_wanted").drop("is_wanted"), F.sum("n_shingles")
    )


def _index(bands: SizeBands, batch: pa.RecordBatch) -> pa.RecordBatch:
    """Build index entries for a batch of sets: whole subsets and one-deletion (``cut``) variants.

    Entries in a set's own band also act as its probes. Only these have ``spare``, the number of
    lookup steps (two per segment) that the set can skip. A signature's lowest bit is the set's
    ``version``, 0 or 1, so sets of different versions never match.
    """
    sizes = get_list_lengths(batch["shingles"])
    hashes = batch["shingles"].flatten().to_numpy().view(np.uint64)
    segments = Segments(hashes, lengths_to_offsets(sizes), bands)
    deletion_segments, deletion_signatures = segments.deletions()
    segment = np.append(np.arange(len(segments.row)), deletion_segments)
    row = segments.row[segment]
    own_band = bands.band_of(sizes)
    skippable_steps = 2 * bands.segments[own_band] - (bands.tolerance(sizes) + 1)
    version = batch["version"].to_numpy()[row]
    return pa.record_batch(
        {
            "signature": np.append(segments.signatures, deletion_signatures) & ~1
            | version,
            "cut": np.arange(len(segment)) >= len(segments.row),
            "doc_id": batch["doc_id"].to_numpy()[row],
            "segment": segments.number[segment],
            "spare": pa.array(
                skippable_steps[row], mask=segments.band[segment] != own_band[row]
            ),
        }
    )


def _aggregate_posting_stats(stats: pa.Table) -> pa.Table:
    totals = stats.group_by("signature", use_threads=False).aggregate(
        list(_POSTING_AGGREGATIONS.items())
    )
    return totals.rename_columns(["signature", *_POSTING_AGGREGATIONS])


def _compute_posting_list_lengths(
    sets: DataFrame, bands: SizeBands, n_indexed: int
) -> DataFrame:
    """Return the length and smallest ``doc_id`` of each signature's whole and cut posting lists.

    Only signatures that can produce a candidate pair are included.
    """

    def compute_partial_stats(batch: pa.RecordBatch) -> pa.Table:
        index = _index(bands, batch)
        is_deletion = np.asarray(index["cut"])
        doc_id = np.asarray(index["doc_id"])
        counts = [(~is_deletion).astype(np.int64), is_deletion.astype(np.int64)]
        masked_ids = [
            pa.array(doc_id, mask=is_deletion),
            pa.array(doc_id, mask=~is_deletion),
        ]
        return _aggregate_posting_stats(
            pa.table(
                [index["signature"], *counts, *masked_ids],
                ["signature", *_POSTING_AGGREGATIONS],
            )
        )

    def merge_stats(partial_stats: pa.Table) -> pa.Table:
        n_whole = pc.field("n_whole")
        n_cut = pc.field("n_cut")
        return _aggregate_posting_stats(partial_stats).filter(
            (n_whole > 0) & (n_whole + n_cut > 1)
        )

    columns = ["signature", *_POSTING_AGGREGATIONS]
    output_schema = ", ".join(f"{name} long" for name in columns)
    return _group_by_signature(
        sets, compute_partial_stats, columns, 4 * n_indexed, merge_stats, output_schema
    )


def _build_candidate_groups(
    sets: DataFrame, bands: SizeBands, n_indexed: int
) -> DataFrame:
    """Return candidate groups as ``anchor``, ``doc_id``, ``probes`` and ``holds``, instead of pairs.

    ``probes`` is true for a set only in the group of its anchor. ``holds`` is true if the set is in
    a posting list selected by any probe of the group, so a cluster of near-duplicates shares work.
    """
    sets = sets.select("doc_id", "version", "shingles")
    posting_stats = materialize(_compute_posting_list_lengths(sets, bands, n_indexed))
    index_schema = "signature long, cut boolean, doc_id long, segment long, spare long"
    index = map_arrow_batches(
        sets, "shingles", lambda batch: _index(bands, batch).columns, index_schema
    )
    key_counts = posting_stats.select("signature", col("n_whole") + col("n_cut"))
    prefiltered_index = bloom_prefilter(
        index, posting_stats, ["signature"], _BLOOM_WORDS
    )
    matched_entries = materialize(
        skew_join(prefiltered_index, posting_stats, "signature", key_counts)
    )

    probes = materialize(_allocate_probes(matched_entries))
    probe_keys = probes.select(
        "signature", col("cut").alias("wants_cut"), "anchor"
    ).distinct()
    entries = matched_entries.select("signature", "cut", "doc_id")
    prefiltered_entries = bloom_prefilter(
        entries, probes, ["signature", "cut"], _BLOOM_WORDS
    )
    probe_hits = skew_join(
        prefiltered_entries, probe_keys, "signature", key_counts
    ).where("cut = wants_cut")
    return (
        probes.select("anchor", "doc_id", lit(True).alias("probes"))
        .unionAll(probe_hits.select("anchor", "doc_id", lit(False)))
        .groupBy("anchor", "doc_id")
        .agg(bool_or("probes").alias("probes"), bool_or(~col("probes")).alias("holds"))
    )


def _allocate_probes(matched_entries: DataFrame) -> DataFrame:
    """Select the posting lists that each set probes, skipping its ``spare`` most expensive steps.

    Step 1 of a segment finds equal subsets. Step 2 requires step 1 and finds subsets with one
    shingle added or removed. If step 2 is cheaper, both get their mean cost so they rank together.
    Even a zero-cost step 2 is ranked, because skipping step 1 also forfeits it.

    A set's ``anchor`` is the most frequent minimum ``doc_id`` across its posting lists, which is
    the same for a whole cluster. Lists far longer than the selected ones are treated as boilerplate
    and excluded when choosing the anchor.
    """

    def build_lookup(
        step: int, is_deletion: bool, length: Column, condition: Column
    ) -> Column:
        return struct(
            lit(step).alias("step"),
            lit(is_deletion).alias("cut"),
            when(condition, length).alias("length"),
            col("first_cut" if is_deletion else "first_whole").alias("first"),
        )

    is_deletion_entry = col("cut")
    lookups = array(
        build_lookup(1, False, col("n_whole") - 1, ~is_deletion_entry),
        build_lookup(2, True, col("n_cut"), ~is_deletion_entry),
        build_lookup(2, False, col("n_whole"), is_deletion_entry),
    )
    set_window = Window.partitionBy("doc_id")
    segment_window = Window.partitionBy("doc_id", "segment")
    is_step1 = col("step") == 1
    step1_cost = F.sum(when(is_step1, col("length")).otherwise(0)).over(segment_window)
    mean_cost = F.sum("length").over(segment_window) / 2
    step2_cost = greatest(2 * mean_cost - step1_cost, mean_cost)
    cost = when(is_step1, least(step1_cost, mean_cost)).otherwise(step2_cost)
    cost_desc_window = set_window.orderBy(desc("cost"), "segment", desc("step"))
    is_selected = expr("rank > spare")
    max_selected_length = F.max(when(is_selected, col("length"))).over(set_window)
    return (
        matched_entries.where(col("spare").isNotNull())
        .select("doc_id", "segment", "spare", "signature", inline(lookups))
        .where("length > 0 or (length = 0 and step = 2)")
        .repartition("doc_id")
        .withColumn("cost", cost)
        .withColumn("rank", dense_rank().over(cost_desc_window))
        .withColumn("longest", max_selected_length)
        .where(col("length").between(1, _FAMILY_REACH * col("longest")))
        .withColumn("anchor", mode("first", deterministic=True).over(set_window))
        .where(is_selected)
        .select("doc_id", "signature", "cut", "anchor")
    )
