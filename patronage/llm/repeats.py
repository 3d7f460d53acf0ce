"""Exact substring deduplication using sorted suffixes and longest common prefixes (LCP).

Column-wise BWT construction takes one round per symbol of the longest string, and an index of the
whole corpus would not fit in a single task. The corpus is therefore partitioned into small shards
of short pieces, such that identical windows are always compared in some shard:

1. A window's seed is its minimizer (the smallest hash of its half-length substrings), so identical
   windows share a seed. Windows whose seed occurs in only one document are filtered out.
2. The remaining windows are sharded by the position of their seed's first occurrence. Adjacent
   windows usually map to the same shard and are shuffled as a single piece.
3. Each task builds the BWT and LCP array of its shards' pieces. Adjacent suffixes with an LCP of
   at least one window form an equivalence class, in which only the earliest document is retained.
4. Hot seeds are salted across many shards. The windows retained by each of these shards are
   regrouped by content and deduplicated in a second pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    floor,
    length,
    lit,
    sequence,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from patronage.llm.arrays import (
    PackedTexts,
    SpanHasher,
    group_start_mask,
    columns,
    groups,
    ragged_indices,
    sliding_extremum,
)
from patronage.llm.bwt import build_suffix_index
from patronage.llm.seeds import PART_ROWS, find_shared_seeds
from patronage.llm.spans import remove_spans, merge_spans
from patronage.llm.steps import (
    select_texts_with_id,
    map_groups,
    map_texts,
    materialise,
    settled,
)
from patronage.sources.scratch import scratch_folder

WINDOWS_PER_SHARD = 64
MAX_PIECE_WINDOWS = 128

SEED_SCHEMA = "seed long, doc_id long, start int, windows int"
PIECE_SCHEMA = (
    "shard long, doc_id long, text_hash long, start int, split boolean, piece binary"
)
REPEAT_RANGE_SCHEMA = "doc_id long, text_hash long, start int, end int, spared binary"


def _split_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split window ranges into bounded pieces; return each piece's range index, start and size."""
    rows, piece_idx = ragged_indices(
        np.maximum(-((starts - ends) // MAX_PIECE_WINDOWS), 0)
    )
    starts = starts[rows] + piece_idx * MAX_PIECE_WINDOWS
    return rows, starts, np.minimum(ends[rows] - starts, MAX_PIECE_WINDOWS)


def _extract_seed_runs(batch: pa.RecordBatch, min_bytes: int) -> Iterator[list]:
    """Yield the runs of consecutive windows that share a seed."""
    packed = PackedTexts.of_bytes(batch["text"].to_pylist())
    seed_bytes = (min_bytes + 1) // 2
    hashes = SpanHasher(packed.symbols).windows(seed_bytes)
    seeds = sliding_extremum(np.minimum, hashes, min_bytes - seed_bytes + 1)
    is_run_start = group_start_mask(seeds)
    is_run_start[packed.bounds[packed.bounds < len(seeds)]] = True
    starts, ends = groups(is_run_start)
    doc_idx = packed.owners(starts)
    ends = np.minimum(ends, packed.bounds[doc_idx + 1] - min_bytes)
    rows, starts, window_counts = _split_ranges(starts, ends)
    doc_idx = doc_idx[rows]
    doc_ids = batch["doc_id"].take(doc_idx)
    yield [
        seeds[starts].view(np.int64),
        doc_ids,
        starts - packed.bounds[doc_idx],
        window_counts,
    ]


def _extract_pieces(batch: pa.RecordBatch, min_bytes: int) -> Iterator[list]:
    """Yield the text of each contiguous group of a document's ``runs`` that maps to one shard."""
    doc_idx = pc.list_parent_indices(batch["runs"]).to_numpy()
    runs = pa.RecordBatch.from_struct_array(batch["runs"].flatten())
    starts, window_counts, shards, is_salted = columns(
        runs, "start", "windows", "shard", "split"
    )
    ends = starts + window_counts
    is_group_start = group_start_mask(doc_idx, shards, is_salted)
    is_group_start[1:] |= starts[1:] != ends[:-1]
    group_starts, group_ends = groups(is_group_start)
    max_ends = (
        pc.binary_length(batch["text"]).to_numpy()[doc_idx[group_starts]]
        - min_bytes
        + 1
    )
    rows, starts, window_counts = _split_ranges(
        starts[group_starts], np.minimum(ends[group_ends - 1], max_ends)
    )

    texts, rows = batch["text"].to_pylist(), group_starts[rows]
    ranges = np.column_stack(
        [doc_idx[rows], starts, starts + window_counts + min_bytes - 1]
    ).tolist()
    pieces = [texts[i][start:end] for i, start, end in ranges]
    doc_ids, text_hashes = (
        batch[name].take(doc_idx[rows]) for name in ("doc_id", "text_hash")
    )
    yield [shards[rows], doc_ids, text_hashes, starts, is_salted[rows], pieces]


def _find_repeated_ranges(
    batch: pa.RecordBatch, min_bytes: int, folder: str
) -> Iterator[list]:
    """Yield whole shards' duplicate ranges, plus salted pieces' retained text as ``spared``."""
    doc_ids, starts, is_salted = columns(batch, "doc_id", "start", "split")
    encoded = batch["piece"].dictionary_encode()
    dict_idx = encoded.indices.to_numpy()
    lengths = pc.binary_length(encoded.dictionary).to_numpy()
    index = build_suffix_index(encoded.dictionary.to_pylist(), folder)

    min_id_by_piece = np.full(len(lengths), doc_ids.max())
    np.minimum.at(min_id_by_piece, dict_idx, doc_ids)
    class_ids = np.cumsum(index.lcp < min_bytes, dtype=np.int32)[index.rows]
    min_id_by_class = np.full(len(index.lcp) + 1, doc_ids.max())
    np.minimum.at(min_id_by_class, class_ids, np.repeat(min_id_by_piece, lengths))

    rows, window_offsets = ragged_indices(lengths[dict_idx] - min_bytes + 1)
    positions = (np.cumsum(lengths) - lengths)[dict_idx][rows] + window_offsets
    is_duplicate = min_id_by_class[class_ids[positions]] < doc_ids[rows]
    run_starts, run_ends = groups(group_start_mask(rows, is_duplicate))
    should_emit = is_duplicate[run_starts] | is_salted[rows[run_starts]]
    run_starts = run_starts[should_emit]
    run_ends = run_ends[should_emit]
    rows = rows[run_starts]
    span_starts = window_offsets[run_starts]
    span_ends = window_offsets[run_ends - 1] + min_bytes
    pieces = (
        batch["piece"].take(pa.array(rows, mask=is_duplicate[run_starts])).to_pylist()
    )
    retained = [
        piece and piece[start:end]
        for piece, start, end in zip(pieces, span_starts, span_ends)
    ]
    offsets = starts[rows]
    yield [
        doc_ids[rows],
        batch["text_hash"].take(rows),
        offsets + span_starts,
        offsets + span_ends,
        retained,
    ]


@settled
def find_repeats(
    docs: DataFrame, min_bytes: int = 50, part_rows: int = PART_ROWS
) -> DataFrame:
    """Find byte ranges covered by ``min_bytes``-long substrings of a document with a smaller id.

    Returns the output of ``merge_spans`` for the texts that contain repeats. Rows without an id are
    ignored, and rows that share an id do not count as duplicates of each other.
    """
    texts = select_texts_with_id(docs)
    extract_seeds = partial(
        map_texts,
        task=partial(_extract_seed_runs, min_bytes=min_bytes),
        returns=SEED_SCHEMA,
    )
    shard = xxhash64("first_id", floor(col("first_start") / WINDOWS_PER_SHARD)).alias(
        "shard"
    )
    run = struct("start", "windows", shard, "split").alias("run")
    shared_runs = materialise(
        find_shared_seeds(texts, extract_seeds, part_rows).select("doc_id", run)
    )
    runs_by_doc = shared_runs.groupBy("doc_id").agg(
        sort_array(collect_set("run")).alias("runs")
    )
    texts_with_runs = texts.join(runs_by_doc, "doc_id").withColumn(
        "text_hash", xxhash64("text")
    )
    pieces = map_texts(
        texts_with_runs, partial(_extract_pieces, min_bytes=min_bytes), PIECE_SCHEMA
    )

    folder = scratch_folder(docs.sparkSession, "suffixes")
    find_ranges = partial(_find_repeated_ranges, min_bytes=min_bytes, folder=folder)
    first_pass = materialise(
        map_groups(pieces, ["shard"], find_ranges, REPEAT_RANGE_SCHEMA)
    )

    window = substring("spared", col("step") + 1, min_bytes)
    retained_windows = (
        first_pass.filter("spared IS NOT NULL")
        .withColumn("step", explode(sequence(lit(0), length("spared") - min_bytes)))
        .select(
            xxhash64(window).alias("shard"),
            "doc_id",
            "text_hash",
            (col("start") + col("step")).alias("start"),
            lit(False).alias("split"),
            window.alias("piece"),
        )
    )
    second_pass = map_groups(
        retained_windows, ["shard"], find_ranges, REPEAT_RANGE_SCHEMA
    )
    return merge_spans(first_pass.filter("spared IS NULL").unionByName(second_pass))


def remove_repeats(
    docs: DataFrame, min_bytes: int = 50, part_rows: int = PART_ROWS
) -> DataFrame:
    """Return every row with the ranges from ``find_repeats`` removed from its UTF-8 ``text``.

    Adds or replaces ``kept`` (binary, since a range can split a character), ``n_removed`` and
    ``removed`` (the merged ranges). Repeats are detected on the original input only. A null text
    is treated as empty.
    """
    return remove_spans(
        docs,
        find_repeats(docs, min_bytes, part_rows),
        lambda cut: {
            "kept": cut.kept,
            "n_removed": cut.n_removed,
            "removed": cut.removed,
        },
    )
