"""Store token ids in raw binary shards, with a perfect-hash index for constant-time lookups.

A store is a folder of little-endian files:

``tokens-<task>-<n>.bin``
    Raw 16- or 32-bit token ids. In filename order, the shards hold all documents by ascending
    ``doc_id``, each followed by the end id, so a trainer can memory-map them directly.
``index-<part>.mph``
    A 64-bit key count, the pilots of a minimal perfect hash, and one :data:`INDEX_ENTRY_DTYPE`
    entry per key. The index is hash-partitioned by key, and partition size stays bounded as the
    store grows.
``store.json``
    The id type, the end id and the number of index partitions. Written last as the commit marker.

An entry's fingerprint is a bijective hash of its key, so lookups never return false positives.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, shiftright

from shardwright.llm import perfect_hash
from shardwright.llm.batches import (
    lengths_to_offsets,
    prepare_python_workers,
    pieces,
    iter_runs,
    text_or_empty,
)
from shardwright.llm.text_encoder import TextEncoder
from shardwright.llm.words import mix
from shardwright.operators.numbering import require_positive
from shardwright.scratch import materialize, get_shared_folder
from shardwright.session import task_count
from shardwright.sources.trees import repartition_evenly
from shardwright.storage import Folder, Location, Publisher, publishing
from shardwright.tasks import Batches, BatchStep, map_steps, row_step, batch_by_size

# ``offset`` is relative to the shard and ``start`` to the whole store. Both are in tokens.
INDEX_ENTRY_DTYPE = np.dtype(
    [(name, "<i8") for name in ("fingerprint", "shard", "offset", "start", "n_tokens")]
)

_METADATA_FILENAME = "store.json"
_HEADER_BYTES = 8
_SHARDS_PER_TASK = 100_000
_LOCATION_FIELDS = INDEX_ENTRY_DTYPE.names[1:]
_LOCATION_SCHEMA = ", ".join(f"{name} long" for name in ("doc_id", *_LOCATION_FIELDS))


@dataclass(frozen=True)
class TokenStore:
    """Reader for a committed token store.

    Use :meth:`fetch` for bulk reads with Spark and :meth:`get` for point lookups without it.
    """

    folder: Folder
    id_type: str
    end_id: int
    index_parts: int

    @classmethod
    def open(cls, location: Location) -> TokenStore:
        metadata = Folder(location).read(_METADATA_FILENAME)
        if metadata is None:
            raise FileNotFoundError(f"{location} holds no finished token store")
        return cls(Folder(location), **json.loads(metadata))

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or None. Takes four small reads regardless of store size."""
        fingerprint = _fingerprints([doc_id])
        read_index = partial(
            self.folder.read, _index_filename(fingerprint[0] % self.index_parts)
        )
        n_keys = int.from_bytes(read_index(0, _HEADER_BYTES) or b"", "little")
        if not n_keys:
            return None
        pilot_size = perfect_hash.PILOT_DTYPE.itemsize
        bucket = int(perfect_hash.compute_buckets(fingerprint, n_keys)[0])
        pilot = np.frombuffer(
            read_index(_HEADER_BYTES + bucket * pilot_size, pilot_size),
            perfect_hash.PILOT_DTYPE,
        )
        slot = int(perfect_hash.compute_slots(fingerprint, pilot, n_keys)[0])
        entry_bytes = read_index(
            _entries_offset(n_keys) + slot * INDEX_ENTRY_DTYPE.itemsize,
            INDEX_ENTRY_DTYPE.itemsize,
        )
        stored_fingerprint, shard, offset, _, n_tokens = np.frombuffer(
            entry_bytes, INDEX_ENTRY_DTYPE
        )[0].tolist()
        if stored_fingerprint != fingerprint[0]:
            return None
        with self._open_shard(shard) as file:
            return self._read_ids(file, offset, n_tokens)

    def locate(self, keys: DataFrame) -> DataFrame:
        """Look up ``shard``, ``offset``, ``start`` and ``n_tokens`` for each ``doc_id`` in ``keys``.

        Keys are deduplicated. Null keys and keys missing from the store produce no rows.
        """
        distinct_keys_df = keys.select(col("doc_id").cast("long")).dropna().distinct()
        by_partition = _with_index_partition(
            distinct_keys_df, self.index_parts
        ).groupBy("part")
        return by_partition.applyInArrow(
            lambda lookup_keys: self._probe(lookup_keys), _LOCATION_SCHEMA
        )

    def fetch(self, keys: DataFrame, packed: bool = False) -> DataFrame:
        """Return the :meth:`locate` result with an added ``ids`` column.

        ``ids`` is an array, or 32-bit little-endian bytes if ``packed`` is set.
        """

        def iter_documents(batch: pa.RecordBatch) -> Iterator[tuple[int, int, tuple]]:
            shard, offset, _, n_tokens = (
                batch[name].to_pylist() for name in _LOCATION_FIELDS
            )
            for start, end in iter_runs(np.array(shard)):
                with self._open_shard(shard[start]) as file:
                    for row in range(start, end):
                        ids = self._read_ids(file, offset[row], n_tokens[row]).astype(
                            "<i4"
                        )
                        yield row, ids.nbytes, (ids.tobytes() if packed else ids,)

        def read_batches(batches: Batches):
            for batch in batches:
                yield from batch_by_size(batch, iter_documents(batch))

        offset_bucket = shiftright("offset", 16)
        locations_df = self.locate(keys).repartition(
            task_count(keys.sparkSession), "shard", offset_bucket
        )
        step = BatchStep(read_batches, "ids binary" if packed else "ids array<int>")
        return map_steps(locations_df.sortWithinPartitions("start"), step)

    def _probe(self, lookup_keys: pa.Table) -> pa.Table:
        index = self.folder.read(_index_filename(lookup_keys["part"][0].as_py()))
        fingerprints = _fingerprints(lookup_keys["doc_id"])
        if index is None:
            entries, is_stored = np.zeros(
                len(lookup_keys), INDEX_ENTRY_DTYPE
            ), np.zeros(len(lookup_keys), bool)
        else:
            n_keys = int.from_bytes(index[:_HEADER_BYTES], "little")
            pilots = np.frombuffer(
                index[_HEADER_BYTES : _entries_offset(n_keys)], perfect_hash.PILOT_DTYPE
            )
            key_pilots = pilots[perfect_hash.compute_buckets(fingerprints, n_keys)]
            slots = perfect_hash.compute_slots(fingerprints, key_pilots, n_keys)
            entries = np.frombuffer(
                index, INDEX_ENTRY_DTYPE, offset=_entries_offset(n_keys)
            )[slots]
            is_stored = entries["fingerprint"] == fingerprints
        locations = {name: entries[name] for name in _LOCATION_FIELDS}
        return pa.table({"doc_id": lookup_keys["doc_id"], **locations}).filter(
            is_stored
        )

    def _open_shard(self, shard: int):
        if (file := self.folder.open(_shard_filename(shard))) is None:
            raise FileNotFoundError(f"{self.folder} has lost {_shard_filename(shard)}")
        return file

    def _read_ids(self, file, offset: int, n_tokens: int) -> np.ndarray:
        itemsize = np.dtype(self.id_type).itemsize
        file.seek(offset * itemsize)
        return np.frombuffer(file.read(n_tokens * itemsize), self.id_type, n_tokens)


def write_token_store(
    docs: DataFrame,
    output: Location,
    encoder: TextEncoder,
    end_id: int,
    shard_tokens: int = 1 << 28,
    keys_per_index: int = 100_000,
) -> TokenStore:
    """Tokenize each ``text`` in full, append ``end_id``, and store the ids keyed by ``doc_id``.

    Shards roll over after about ``shard_tokens`` tokens, always at a document boundary. A null or
    empty text is stored as just ``end_id``. Rows with a null ``doc_id`` are dropped, and the rest
    are deduplicated by ``doc_id``, keeping the text that sorts first. Other columns are ignored,
    and empty input produces an empty store. ``output`` must be new or empty.

    The texts are shuffled once, by range partitioning on the key. Shards are staged as drafts until
    their task succeeds, so executor loss and task retries leave no orphaned files.
    """
    require_positive(shard_tokens=shard_tokens, keys_per_index=keys_per_index)
    spark, folder = docs.sparkSession, Folder(output)
    if not folder.is_empty():
        raise FileExistsError(f"{folder} is not empty")
    id_type = "<u2" if max(encoder.largest_id, end_id) < 1 << 16 else "<u4"
    keyed_df = docs.select(col("doc_id").cast("long"), "text").dropna(subset="doc_id")
    sorted_df = keyed_df.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    broadcast_encoder = spark.sparkContext.broadcast(encoder)

    with publishing(folder, get_shared_folder(spark)) as publisher:
        write_drafts = partial(
            _draft_shards, broadcast_encoder, publisher, id_type, end_id, shard_tokens
        )
        texts_df = prepare_python_workers(sorted_df).select("doc_id", text_or_empty())
        locations_df = materialize(
            texts_df.mapInArrow(
                write_drafts, f"{_LOCATION_SCHEMA}, task long, draft string"
            )
        )
        publish_step = row_step(partial(_publish_shard, publisher), ["draft", "shard"])
        map_steps(
            repartition_evenly(locations_df.select("draft", "shard").distinct()),
            publish_step,
        ).count()

        agg_exprs = F.sum("n_tokens").alias("tokens"), count("*").alias("keys")
        task_stats = (
            locations_df.groupBy("task").agg(*agg_exprs).toArrow().sort_by("task")
        )
        task_offsets = pa.table(
            {
                "task": task_stats["task"],
                "before": lengths_to_offsets(task_stats["tokens"])[:-1],
            }
        )
        entries_df = (
            locations_df.join(broadcast(spark.createDataFrame(task_offsets)), "task")
            .withColumn("start", col("start") + col("before"))
            .select("doc_id", *_LOCATION_FIELDS)
        )
        n_partitions = max(
            task_count(spark), sum(task_stats["keys"].to_pylist()) // keys_per_index + 1
        )
        by_partition = _with_index_partition(entries_df, n_partitions).groupBy("part")
        by_partition.applyInArrow(
            lambda part: _write_index(publisher, part), "part long"
        ).count()

        metadata = {"id_type": id_type, "end_id": end_id, "index_parts": n_partitions}
        publisher.put(_METADATA_FILENAME, json.dumps(metadata).encode())
    return TokenStore.open(folder)


def _draft_shards(
    encoder: Broadcast,
    publisher: Publisher,
    id_type: str,
    end_id: int,
    shard_tokens: int,
    batches: Batches,
) -> Batches:
    """Write a task's documents to draft shards and yield their locations.

    ``start`` is relative to the task's first token.
    """
    partition_id = TaskContext.get().partitionId()

    def iter_shard_segments() -> Iterator[tuple]:
        tokens_written = 0
        for chunk in pieces(_deduplicate_sorted_batches(batches), "text"):
            ids, offsets = encoder.value.encode(chunk["text"])
            ids = np.insert(ids.astype(id_type), offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            shard_keys = (tokens_written + offsets[:-1]) // shard_tokens
            for start, end in iter_runs(shard_keys):
                payload = ids[offsets[start] : offsets[end]]
                doc_offsets = tokens_written + offsets[start : end + 1]
                yield shard_keys[start], chunk["doc_id"][
                    start:end
                ], doc_offsets, payload
            tokens_written += len(ids)

    for shard_index, (_, segments) in enumerate(
        groupby(iter_shard_segments(), itemgetter(0))
    ):
        if shard_index == _SHARDS_PER_TASK:
            raise ValueError("too many shards for one task; raise shard_tokens")
        (draft, stream), shard_start = publisher.new_draft(), None
        with stream:
            for _, doc_ids, doc_offsets, payload in segments:
                shard_start = doc_offsets[0] if shard_start is None else shard_start
                stream.write(payload.tobytes())
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "shard": pa.repeat(
                            partition_id * _SHARDS_PER_TASK + shard_index, len(doc_ids)
                        ),
                        "offset": doc_offsets[:-1] - shard_start,
                        "start": doc_offsets[:-1],
                        "n_tokens": np.diff(doc_offsets),
                        "task": pa.repeat(partition_id, len(doc_ids)),
                        "draft": pa.repeat(draft, len(doc_ids)),
                    }
                )


def _deduplicate_sorted_batches(batches: Batches) -> Batches:
    previous_key = None
    for batch in filter(len, batches):
        keys = batch["doc_id"].to_numpy()
        yield batch.filter(
            np.concatenate([[keys[0] != previous_key], keys[1:] != keys[:-1]])
        )
        previous_key = keys[-1]


def _publish_shard(publisher: Publisher, draft: str, shard: int) -> Iterator[tuple]:
    if not publisher.is_published(draft, _shard_filename(shard)):
        publisher.publish(draft, _shard_filename(shard))
    yield ()


def _with_index_partition(rows: DataFrame, n_partitions: int) -> DataFrame:
    def assign_partitions(batches: Batches):
        return (
            (batch, [_fingerprints(batch["doc_id"]) % n_partitions])
            for batch in batches
        )

    return map_steps(rows, BatchStep(assign_partitions, "part long"))


def _write_index(publisher: Publisher, locations: pa.Table) -> pa.Table:
    fingerprints = _fingerprints(locations["doc_id"])
    n_keys = len(locations)
    pilots = perfect_hash.find_pilots(fingerprints)
    key_pilots = pilots[perfect_hash.compute_buckets(fingerprints, n_keys)]
    slots = perfect_hash.compute_slots(fingerprints, key_pilots, n_keys)
    entries = np.empty(n_keys, INDEX_ENTRY_DTYPE)
    entries["fingerprint"][slots] = fingerprints
    for name in _LOCATION_FIELDS:
        entries[name][slots] = locations[name].to_numpy()
    content = (
        n_keys.to_bytes(_HEADER_BYTES, "little") + pilots.tobytes() + entries.tobytes()
    )
    publisher.put(_index_filename(locations["part"][0].as_py()), content)
    return locations.select(["part"]).slice(0, 1)


def _fingerprints(doc_ids) -> np.ndarray:
    return mix(np.asarray(doc_ids, np.int64)).view(np.int64)


def _entries_offset(n_keys: int) -> int:
    return (
        _HEADER_BYTES
        + perfect_hash.get_pilot_count(n_keys) * perfect_hash.PILOT_DTYPE.itemsize
    )


def _shard_filename(shard: int) -> str:
    return "tokens-{:07d}-{:05d}.bin".format(*divmod(shard, _SHARDS_PER_TASK))


def _index_filename(part: int) -> str:
    return f"index-{part:07d}.mph"
