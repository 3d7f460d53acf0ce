"""Detect benchmark contamination, including copies with changed numbers, names and units.

Documents and benchmark items are split into token windows with typed placeholders (slots) and
joined on the window hash. A match is valid if its slots are consistent: wherever the item repeats
a value, the document repeats its corresponding value. Windows are also joined on their original
slot values to catch copies in a different case, where names look like any other word.

Passages with enough matching windows, from any items, become candidates. Slot consistency is
checked only for candidates, against every item that shares a window with them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    col,
    collect_set,
    count_if,
    exists,
    expr,
    flatten,
    greatest,
    inline,
    least,
    lit,
    make_valid_utf8,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    zip_with,
)

from patronage.llm.arrays import SpanHasher, columns, ragged_indices
from patronage.llm.steps import with_broadcast_hint, map_texts, materialise, text_hash
from patronage.llm.templates import LITERAL, tokenise

MIN_SIEVE_BITS, MAX_SIEVE_BITS = 16, 27

WINDOW_SCHEMA = (
    "id long, text_hash long, text_tokens int, position int, width int, "
    "window long, slots array<long>"
)


@dataclass(frozen=True)
class OverlapConfig:
    """Thresholds for deciding that a document leaks a benchmark item.

    Matching windows of ``window_tokens``, at most ``max_gap`` tokens apart, must cover
    ``min_tokens`` or all of a shorter item. Items shorter than ``min_item_tokens`` and template
    windows with fewer than ``min_literals`` literal tokens are skipped to avoid chance matches.
    """

    window_tokens: int = 8
    min_tokens: int = 13
    max_gap: int = 4
    min_item_tokens: int = 5
    min_literals: int = 3


class _BitmapFilter:
    """A map-side prefilter, with one bit per hash range, for windows that match no benchmark item.

    It has no false negatives and uses at most 16 MB regardless of the benchmark size.
    """

    def __init__(self, index: DataFrame):
        prefix_bits = (1024 * index.count()).bit_length()
        self._shift = 64 - min(max(prefix_bits, MIN_SIEVE_BITS), MAX_SIEVE_BITS)
        bitmap_df = (
            index.select(shiftrightunsigned("window", self._shift).alias("bit"))
            .groupBy(shiftright("bit", 6).alias("cell"))
            .agg(expr("bit_or(shiftleft(1L, int(bit & 63)))").alias("bits"))
        )
        word_idx, bits = columns(bitmap_df.toArrow(), "cell", "bits")
        bitmap = np.zeros(1 << (64 - self._shift - 6), "<i8")
        bitmap[word_idx] = bits
        self._bytes = bitmap.view(np.uint8)

    def passed(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that pass the filter."""
        bits = (hashes >> self._shift).view(np.int64)
        candidates = np.flatnonzero(self._bytes[bits >> 3])
        return candidates[
            self._bytes[bits[candidates] >> 3] >> (bits[candidates] & 7) & 1 == 1
        ]


def _hash_windows(
    batch: pa.RecordBatch,
    widths: Sequence[int],
    min_literals: int,
    sieve: _BitmapFilter | None,
) -> Iterator[list]:
    tokens = tokenise(batch["text"].to_pylist())
    token_rows = tokens.owners
    bounds = np.searchsorted(token_rows, np.arange(batch.num_rows + 1))
    slots = np.flatnonzero(tokens.types != LITERAL)
    for templated, sequence in ((False, tokens.values), (True, tokens.template())):
        hasher = SpanHasher(sequence)
        for width in widths:
            hashes = hasher.windows(width)
            starts = sieve.passed(hashes) if sieve else np.arange(len(hashes))
            first_slot = np.searchsorted(slots, starts)
            slot_counts = (
                np.searchsorted(slots, starts + width) - first_slot
            ) * templated
            valid = token_rows[starts] == token_rows[starts + width - 1]
            if templated:
                valid &= (slot_counts > 0) & (width - slot_counts >= min_literals)
            starts = starts[valid]
            first_slot = first_slot[valid]
            slot_counts = slot_counts[valid]
            rows, offsets = ragged_indices(slot_counts)
            values = tokens.values[slots[first_slot[rows] + offsets]].view(np.int64)
            yield [
                batch["id"].take(token_rows[starts]),
                batch["text_hash"].take(token_rows[starts]),
                np.diff(bounds)[token_rows[starts]],
                starts - bounds[token_rows[starts]],
                np.full(len(starts), width),
                hashes[starts].view(np.int64),
                pa.ListArray.from_arrays(np.append(0, np.cumsum(slot_counts)), values),
            ]


def _extract_windows(
    df: DataFrame,
    id_col: str,
    widths: Sequence[int],
    overlap: OverlapConfig,
    sieve: _BitmapFilter | None = None,
) -> DataFrame:
    texts = df.filter(col("text").isNotNull()).select(
        col(id_col).cast("long").alias("id"),
        text_hash(col("text")).alias("text_hash"),
        make_valid_utf8("text").alias("text"),
    )
    hash_batch = partial(
        _hash_windows, widths=widths, min_literals=overlap.min_literals, sieve=sieve
    )
    return map_texts(texts, hash_batch, WINDOW_SCHEMA)


def _hash_item_templates(batch: pa.RecordBatch) -> Iterator[list]:
    """Yield each item with a digest of its full template and its pattern of repeated slot values."""
    tokens = tokenise(batch["text"].to_pylist())
    template, digests = tokens.template(), []
    for start, end in pairwise(
        np.searchsorted(tokens.owners, np.arange(batch.num_rows + 1))
    ):
        values = tokens.values[start:end][tokens.types[start:end] != LITERAL]
        _, first_idx, inverse = np.unique(
            values, return_index=True, return_inverse=True
        )
        digests.append(
            sha256(
                template[start:end].tobytes() + first_idx[inverse].tobytes()
            ).digest()
        )
    yield [batch["item_id"], batch["text"], digests]


def _build_benchmark_index(benchmark: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """Map each window to every ``item`` that may impose different slot constraints.

    Items with the same template digest (``shape``) match the same documents, so only the first is
    kept. A verbatim window has no slots to check and needs only its shortest item.
    """
    widths = range(
        min(overlap.min_item_tokens, overlap.window_tokens), overlap.window_tokens + 1
    )
    item = struct("text_tokens", "id", "text_hash", "position", "slots")

    def extract_item_windows(items: DataFrame) -> DataFrame:
        is_widest = col("width") == least("text_tokens", lit(overlap.window_tokens))
        return _extract_windows(items, "item_id", widths, overlap).filter(is_widest)

    texts = benchmark.filter(col("text").isNotNull()).select(
        col("item_id").cast("long"), make_valid_utf8("text").alias("text")
    )
    deduplicated_items = (
        map_texts(
            texts, _hash_item_templates, "item_id long, text string, shape binary"
        )
        .groupBy("shape")
        .agg(F.min(struct("item_id", "text")).alias("first"))
        .select("first.*")
    )
    templated = extract_item_windows(deduplicated_items).filter("size(slots) > 0")
    return materialise(
        extract_item_windows(texts)
        .filter("size(slots) = 0")
        .groupBy("window", "width")
        .agg(F.min(item).alias("item"))
        .unionByName(templated.select("window", "width", item.alias("item")))
    )


def _assign_passages(
    spans: DataFrame, id_col: str, overlap: OverlapConfig
) -> DataFrame:
    """Add each span's ``passage`` number and the count of ``new_tokens`` it contributes."""
    doc_window = Window.partitionBy(id_col, "text_hash").orderBy("start", "end")
    preceding_rows = doc_window.rowsBetween(Window.unboundedPreceding, -1)
    start = col("start")
    end = col("end")
    prev_max_end = col("reached")
    return (
        spans.withColumn("reached", F.max(end).over(preceding_rows))
        .withColumn(
            "passage", count_if(start > prev_max_end + overlap.max_gap).over(doc_window)
        )
        .withColumn("new_tokens", greatest(end - greatest(start, prev_max_end), lit(0)))
    )


def _find_candidate_windows(
    windows: DataFrame, index: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    """Return the windows of passages that would be leaks if all their slots were consistent.

    This avoids joining an isolated common phrase to the many items that contain it.
    """
    benchmark_windows = index.groupBy("window", "width").agg(
        F.min("item.text_tokens").alias("shortest")
    )
    spans = windows.join(
        with_broadcast_hint(materialise(benchmark_windows)), ["window", "width"]
    ).withColumns({"start": col("position"), "end": expr("position + width")})
    passage_window = Window.partitionBy("id", "text_hash", "passage")
    required_tokens = least(
        F.min("shortest").over(passage_window), lit(overlap.min_tokens)
    )
    return (
        _assign_passages(spans, "id", overlap)
        .withColumn(
            "enough", F.sum("new_tokens").over(passage_window) >= required_tokens
        )
        .filter("enough")
        .select(*windows.columns)
    )


def _filter_consistent_matches(matches: DataFrame) -> DataFrame:
    """Keep the windows of alignments in which each item value maps to a single document value."""
    shift = (col("position") - col("item.position")).alias("shift")
    is_verbatim = (size("slots") == 0).alias("as_written")
    slot_pairs = zip_with(
        "item.slots",
        "slots",
        lambda item_value, doc_value: array(item_value, doc_value),
    )
    item_values = array_distinct(transform("fills", lambda pair: pair[0]))
    item = struct("item.id", "item.text_hash", "item.text_tokens").alias("item")
    span = struct(col("position").alias("start"), expr("position + width").alias("end"))
    return (
        matches.groupBy("id", "text_hash", item, shift, is_verbatim)
        .agg(
            array_distinct(flatten(collect_set(slot_pairs))).alias("fills"),
            collect_set(span).alias("spans"),
        )
        .filter(size("fills") == size(item_values))
        .select(
            col("id").alias("doc_id"),
            "text_hash",
            "item",
            exists("fills", lambda pair: pair[0] != pair[1]).alias("changed"),
            inline("spans"),
        )
    )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Scan each full ``text`` for passages that leak a benchmark item (``item_id``, ``text``).

    Returns one row per passage: ``doc_id``, ``text_hash``, ``first_token``, the number of matched
    ``tokens``, the ``item_ids`` and a ``reparameterised`` flag. A window that matches several items
    is attributed to the shortest, with unchanged items taking precedence. Null and empty texts on
    either side match nothing, null ids are preserved, and duplicate rows are reported once.
    """
    index = _build_benchmark_index(benchmark, overlap)
    widths = sorted(row.width for row in index.select("width").distinct().collect())
    windows = _extract_windows(docs, "doc_id", widths, overlap, _BitmapFilter(index))
    candidates = _find_candidate_windows(windows, index, overlap)
    matches = candidates.join(
        with_broadcast_hint(index, row_bytes=160), ["window", "width"]
    )
    spans = (
        _filter_consistent_matches(matches)
        .groupBy("doc_id", "text_hash", "start", "end")
        .agg(
            F.min(struct("changed", "item.text_tokens", "item.id")).alias("item"),
            F.min("item.text_tokens").alias("shortest"),
        )
    )
    return materialise(
        _assign_passages(spans, "doc_id", overlap)
        .groupBy("doc_id", "text_hash", "passage")
        .agg(
            F.min("start").alias("first_token"),
            F.sum("new_tokens").alias("tokens"),
            sort_array(collect_set("item.id")).alias("item_ids"),
            bool_or("item.changed").alias("reparameterised"),
            least(F.min("shortest"), lit(overlap.min_tokens)).alias("needed"),
        )
        .filter("tokens >= needed")
        .drop("passage", "needed")
    )


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the rows flagged by ``find_leaks``, leaving the columns unchanged."""
    leaks = with_broadcast_hint(
        find_leaks(docs, benchmark, overlap).select("doc_id", "text_hash")
    )
    same_text = text_hash(docs["text"]) == leaks["text_hash"]
    return docs.join(
        leaks, docs["doc_id"].eqNullSafe(leaks["doc_id"]) & same_text, "left_anti"
    )
