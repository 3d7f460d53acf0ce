"""Seed matching that shuffles packed blocks of records, as one row per seed would be too costly.

A block holds one task's records for one bucket. Spark groups the blocks first by seed bucket and
then by document bucket, and a task processes each bucket with a few vectorised operations.

To handle skew, a seed that is hot within a task is not sent to its own bucket. Its occurrences are
deferred to a salted ``relay`` bucket chosen by that task. Only the first and last are sent to the
seed's bucket, as probes that look up the first occurrence in the corpus. ``relay`` is positive for
a probe, negative for a deferred occurrence, and 0 otherwise.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from patronage.frames import union_all
from patronage.llm.arrays import group_start_mask, groups, mix_hashes
from patronage.llm.steps import map_groups, map_texts, materialise
from patronage.session import session_setting
from patronage.sources.scratch import scratch_folder, scratch_scope

PACKED_RECORDS_SCHEMA = "bucket int, records binary"
SEED_DTYPE = np.dtype(
    {
        "names": ["seed", "doc_id", "start", "length", "word", "long", "relay"],
        "formats": ["<u8", "<i8", "<i4", "<i4", "<i4", "?", "<i4"],
    }
)
SHARED_SEED_DTYPE = np.dtype(
    [
        *SEED_DTYPE.descr,
        ("source_id", "<i8"),
        ("source_start", "<i4"),
        ("source_word", "<i4"),
    ]
)

RECORDS_PER_BATCH = 1 << 19
BUCKET_TEXT_BYTES, MIN_BUCKETS = 4 << 20, 1024
MIN_HOT_SEED_ROWS = 8
# Tasks emit blocks in batches of about this size, because each batch is copied off-heap.
OUTPUT_BYTES = 1 << 20
# Spark's default batch size of 4096 rows would decode about 100 MB of stored blocks at once.
READ_SETTING = "spark.sql.parquet.columnarReaderBatchSize"
PARCELS_PER_READ = 64


def estimate_num_buckets(corpus_bytes: int) -> int:
    """Return a bucket count that keeps the seed buckets small for a corpus of this size."""
    return max(MIN_BUCKETS, corpus_bytes // BUCKET_TEXT_BYTES)


def _as_byte_matrix(records: np.ndarray) -> np.ndarray:
    return records.view(np.uint8).reshape(-1, records.itemsize)


def _rebatch_records(parts: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Yield batches of up to ``RECORDS_PER_BATCH`` records. Each overwrites the previous one."""
    buffer, size = None, 0
    for part in parts:
        if buffer is None:
            buffer = np.empty(RECORDS_PER_BATCH, part.dtype)
        while len(part):
            chunk, part = np.split(part, [len(buffer) - size])
            _as_byte_matrix(buffer)[size : size + len(chunk)] = _as_byte_matrix(chunk)
            size += len(chunk)
            if size == len(buffer):
                yield buffer
                size = 0
    if size:
        yield buffer[:size]


def _pack_records(records: np.ndarray, buckets: np.ndarray) -> Iterator[list]:
    """Pack records into ``PACKED_RECORDS_SCHEMA`` blocks, byte-transposed for better compression.

    Each block starts with one flag per byte position and omits positions that are always 0.
    """
    order = np.sort(buckets << 32 | np.arange(len(buckets))) & 0xFFFFFFFF
    offsets = range(0, len(order), OUTPUT_BYTES // records.itemsize)
    for indices in (
        order[start:end] for start, end in pairwise([*offsets, len(order)])
    ):
        byte_matrix, bucket_ids = (
            _as_byte_matrix(records.take(indices)).T.copy(),
            buckets[indices],
        )
        is_used = np.append(True, byte_matrix[1:].max(axis=1) > 0)
        flags, byte_matrix = is_used.tobytes(), byte_matrix[is_used]
        starts, ends = groups(group_start_mask(bucket_ids))
        parts = (byte_matrix[:, start:end].copy() for start, end in zip(starts, ends))
        yield [bucket_ids[starts], [flags + part.tobytes() for part in parts]]


def _unpack_records(batch: pa.RecordBatch, dtype: np.dtype) -> np.ndarray:
    parts = []
    for block in batch["records"].to_pylist():
        flags = block[: dtype.itemsize]
        payload = np.frombuffer(block, np.uint8)[dtype.itemsize :]
        parts.append((flags, payload.reshape(flags.count(1), -1)))
    records = np.zeros(sum(part.shape[1] for _, part in parts), dtype)
    pos = 0
    for flags, part in parts:
        _as_byte_matrix(records)[
            pos : pos + part.shape[1], np.frombuffer(flags, bool)
        ] = part.T
        pos += part.shape[1]
    return records


def _hash_to_bucket(keys: np.ndarray, buckets: int) -> np.ndarray:
    return ((mix_hashes(keys.astype(np.uint64)) >> 32) * buckets >> 32).astype(np.int64)


def _partition_by_seed(
    parts: Iterable[np.ndarray], buckets: int, part_rows: int
) -> Iterator[list]:
    """Partition by seed, deferring hot seeds that exceed a typical block size to relay buckets."""
    for seeds in _rebatch_records(parts):
        threshold = min(part_rows, max(MIN_HOT_SEED_ROWS, len(seeds) // buckets))
        hashes = np.sort(seeds["seed"])
        hot_hashes = np.unique(
            hashes[threshold:][hashes[threshold:] == hashes[:-threshold]]
        )
        if len(hot_hashes):
            nearest = hot_hashes.take(
                np.searchsorted(hot_hashes, seeds["seed"]), mode="clip"
            )
            idx = np.flatnonzero(nearest == seeds["seed"])
            idx = idx[
                np.lexsort([seeds[name][idx] for name in ("start", "doc_id", "seed")])
            ]
            starts, ends = groups(group_start_mask(seeds["seed"][idx]))
            salts = seeds["doc_id"][idx[starts]].astype(np.uint64)
            relays = 1 + _hash_to_bucket(hot_hashes + mix_hashes(salts), buckets)
            probes = seeds.take(idx[np.append(starts, ends - 1)])
            probes["relay"] = np.tile(relays, 2)
            seeds["relay"][idx] = -np.repeat(relays, ends - starts)
            yield from _pack_records(probes, _hash_to_bucket(probes["seed"], buckets))
        relay = seeds["relay"]
        yield from _pack_records(
            seeds, np.where(relay < 0, relay, _hash_to_bucket(seeds["seed"], buckets))
        )


def _partition_by_document(parts: Iterable[np.ndarray], buckets: int) -> Iterator[list]:
    """Partition by document, routing probes and deferred records to negative relay buckets."""
    for shared in _rebatch_records(parts):
        relay = np.abs(shared["relay"])
        shared["seed"] *= relay > 0
        yield from _pack_records(
            shared,
            np.where(relay > 0, -relay, _hash_to_bucket(shared["doc_id"], buckets)),
        )


def _to_shared_records(seeds: np.ndarray) -> np.ndarray:
    shared = np.zeros(len(seeds), SHARED_SEED_DTYPE)
    _as_byte_matrix(shared)[:, : SEED_DTYPE.itemsize] = _as_byte_matrix(seeds)
    return shared


def _find_duplicate_candidates(hashes: np.ndarray) -> np.ndarray:
    """Return the indices of hashes whose high bits are not unique, sorted by those bits.

    Most seeds occur once, and a plain sort filters them out several times faster than ``argsort``.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    keys = np.sort(hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64))
    is_start = group_start_mask(keys & ~index_mask)
    return (keys.compress(~(is_start & np.roll(is_start, -1))) & index_mask).view(
        np.int64
    )


def _attach_sources(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Yield deferred records, then seeds shared across documents with their first occurrence."""
    seeds = _unpack_records(batch, SEED_DTYPE)
    yield _to_shared_records(seeds.compress(seeds["relay"] < 0))
    indices = np.flatnonzero(seeds["relay"] >= 0)
    indices = indices.take(_find_duplicate_candidates(seeds["seed"][indices]))
    hashes = seeds["seed"][indices]
    order = np.argsort(hashes, kind="stable")
    is_start = group_start_mask(hashes.take(order))
    duplicates = np.flatnonzero(~(is_start & np.roll(is_start, -1)))
    indices = indices.take(order.take(duplicates))
    starts, ends = groups(is_start.take(duplicates))
    doc_ids = seeds["doc_id"][indices]
    min_doc_ids = np.minimum.reduceat(doc_ids, starts)
    is_shared = min_doc_ids < np.maximum.reduceat(doc_ids, starts)
    shared = _to_shared_records(
        seeds.take(indices[np.repeat(is_shared, ends - starts)])
    )
    sizes = (ends - starts)[is_shared]
    shared["source_id"] = np.repeat(min_doc_ids[is_shared], sizes)
    positions = shared["start"].astype(np.int64) << 32 | shared["word"]
    positions[shared["doc_id"] != shared["source_id"]] = np.iinfo(np.int64).max
    positions = np.repeat(
        np.minimum.reduceat(positions, np.cumsum(sizes) - sizes), sizes
    )
    shared["source_start"], shared["source_word"] = (
        positions >> 32,
        positions & 0xFFFFFFFF,
    )
    yield shared


def _resolve_deferred_sources(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Attach the sources found by probes to deferred records, dropping those without a source."""
    records = _unpack_records(batch, SHARED_SEED_DTYPE)
    probes = records.compress(records["relay"] > 0)
    hashes, first_indices = np.unique(probes["seed"], return_index=True)
    shared = records.compress((records["relay"] < 0) & np.isin(records["seed"], hashes))
    probe_indices = first_indices[np.searchsorted(hashes, shared["seed"])]
    for name in ("source_id", "source_start", "source_word"):
        shared[name] = probes[name][probe_indices]
    shared["relay"] = 0
    yield shared


def map_shared_seeds(
    texts: DataFrame,
    seed_extractors: Sequence[Callable[[pa.RecordBatch], Iterable[np.ndarray]]],
    task: Callable[[np.ndarray], Iterable[list]],
    returns: str,
    buckets: int,
    part_rows: int,
) -> DataFrame:
    """Apply ``task`` to the seeds that documents share, as ``SHARED_SEED_DTYPE`` records.

    All records of a document are passed together. Each of the ``seed_extractors`` yields
    ``SEED_DTYPE`` records for a batch of texts, and no two may yield the same seed. They run in
    separate passes, so only one extractor's seeds are on disk at a time.
    """
    by_seed = partial(_partition_by_seed, buckets=buckets, part_rows=part_rows)
    by_document = partial(_partition_by_document, buckets=buckets)
    seed_dfs = (
        map_texts(texts, fn, PACKED_RECORDS_SCHEMA, by_seed) for fn in seed_extractors
    )
    folder = scratch_folder(texts.sparkSession, "result")
    with scratch_scope():
        shared = union_all(
            materialise(
                map_groups(
                    seeds,
                    ["bucket"],
                    _attach_sources,
                    PACKED_RECORDS_SCHEMA,
                    by_document,
                )
            )
            for seeds in seed_dfs
        )
        relayed = map_groups(
            shared.filter("bucket < 0"),
            ["bucket"],
            _resolve_deferred_sources,
            PACKED_RECORDS_SCHEMA,
            by_document,
        )
        resolved = shared.filter("bucket >= 0").unionByName(relayed)
        result = map_groups(
            resolved,
            ["bucket"],
            lambda batch: task(_unpack_records(batch, SHARED_SEED_DTYPE)),
            returns,
        )
        with session_setting(texts.sparkSession, READ_SETTING, PARCELS_PER_READ):
            return materialise(result, folder)
