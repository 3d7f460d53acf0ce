"""Prune candidate sources that cannot extend a document's existing passage coverage.

An alignment starts and ends on a word present in the source, and every word missing from the source
costs one edit, so the source vocabulary bounds where a passage can occur. Equal words hash to equal
symbols, so the filter allows false positives but never misses duplicated text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from patronage.llm.arrays import (
    PackedTexts,
    SpanHasher,
    group_start_mask,
    columns,
    groups,
)
from patronage.llm.steps import map_batches, map_texts, materialise, settled

OUTLINE_SCHEMA = "doc_id long, vocabulary binary, segments binary"
SYMBOL_DTYPE = np.dtype("<u2")
# A run-length encoded word. `words` is the repeat count, and `known` is the number of segments
# from this one to the end of its already covered run (0 if the segment is not covered).
SEGMENT_DTYPE = np.dtype([("symbol", SYMBOL_DTYPE), ("words", "<i4"), ("known", "<i4")])
# Similarities are rounded down to multiples of 1 / STEPS so that scores are integers.
STEPS = 1024
# Texts with at most this many segments, such as highly repetitive ones, also get a per-range check.
FEW_SEGMENTS = 256


def _build_outlines(batch: pa.RecordBatch) -> Iterator[list]:
    """Build ``OUTLINE_SCHEMA`` rows for texts with covered runs from ``starts`` to ``ends``."""
    packed = PackedTexts.of_bytes([text.lower() for text in batch["text"].to_pylist()])
    starts, ends = packed.words()
    symbols = SpanHasher(packed.symbols).between(starts, ends).astype(SYMBOL_DTYPE)
    offsets = np.repeat(
        packed.bounds[:-1], batch["starts"].value_lengths().fill_null(0)
    )
    run_starts, run_ends = (
        offsets + batch[name].flatten().to_numpy() for name in ("starts", "ends")
    )
    runs_started = np.searchsorted(run_starts, starts, "right")
    run_ids = runs_started * (ends <= np.append(0, run_ends)[runs_started])
    seg_starts, seg_ends = groups(
        group_start_mask(packed.owners(starts), symbols, run_ids)
    )
    segments = np.zeros(len(seg_starts), SEGMENT_DTYPE)
    run_ids = run_ids[seg_starts]
    group_starts, group_ends = groups(group_start_mask(run_ids))
    segments["symbol"], segments["words"] = symbols[seg_starts], seg_ends - seg_starts
    segments["known"] = (
        np.repeat(group_ends, group_ends - group_starts) - np.arange(len(run_ids))
    ) * (run_ids > 0)
    text_bounds = np.searchsorted(starts[seg_starts], packed.bounds)
    outlines = [segments[start:end] for start, end in pairwise(text_bounds)]
    yield [
        batch["doc_id"],
        [np.unique(outline["symbol"]).tobytes() for outline in outlines],
        [outline.tobytes() for outline in outlines],
    ]


def _find_outlines_with_new_range(
    outlines: list[np.ndarray], shared_idx: np.ndarray, threshold: int, least: int
) -> list[int]:
    """Return the indices of outlines that have a candidate range that is not fully covered.

    A candidate range has ``least`` or more words shared with the source, making up at least
    ``threshold / STEPS`` of its length. ``shared_idx`` indexes the concatenated outlines.
    """
    segments = np.frombuffer(b"".join(outlines), SEGMENT_DTYPE)
    rows = np.searchsorted(
        np.cumsum([len(outline) for outline in outlines]), shared_idx, "right"
    )
    sizes = segments["words"][shared_idx].astype(int)
    cum_matched = np.cumsum(sizes)
    cum_words = np.cumsum(segments["words"])[shared_idx]
    # Offset each outline's scores below all earlier ones so that no range spans two outlines.
    scores = (
        STEPS * (cum_matched - 3 * rows * cum_words.max(initial=0))
        - threshold * cum_words
    )
    suffix_max = np.append(
        np.maximum.accumulate(scores[::-1])[::-1], np.iinfo(np.int64).min
    )
    earliest_end = np.maximum(
        np.searchsorted(cum_matched, cum_matched - sizes + least),
        np.searchsorted(shared_idx, shared_idx + segments["known"][shared_idx]),
    )
    return np.unique(
        rows[suffix_max[earliest_end] >= scores - (STEPS - threshold) * sizes]
    ).tolist()


def _range_endpoint_symbols(
    segments: np.ndarray, shared: np.ndarray, threshold: int, least: int
) -> np.ndarray:
    """Pack the symbols of each pair of ``shared`` segments; use -1 if no passage can span them."""
    sizes, symbols = (
        segments[name][shared].astype(int) for name in ("words", "symbol")
    )
    matched_words, total_words = (
        prefix_sum - (prefix_sum - sizes)[:, None]
        for prefix_sum in (sizes.cumsum(), segments["words"].cumsum()[shared])
    )
    is_candidate = (matched_words >= least) & (
        STEPS * matched_words >= threshold * total_words
    )
    return np.where(is_candidate, symbols[:, None] << 32 | symbols, -1)


def _filter_uncovered_pairs(
    batch: pa.RecordBatch, min_words: int, min_similarity: float
) -> Iterator[list]:
    """Keep the pairs whose outlines may share a passage that is not fully covered."""
    threshold = math.floor((min_similarity - 1e-6) * STEPS)
    min_matches = max(1, math.ceil(threshold * min_words / STEPS))
    lookup = np.zeros(1 << 8 * SYMBOL_DTYPE.itemsize, bool)

    def in_vocabulary(segments: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
        lookup[vocabulary] = True
        mask = lookup.take(segments["symbol"])
        lookup[vocabulary] = False
        return mask

    def endpoints_may_match(outline: np.ndarray, source_bytes: bytes | None) -> bool:
        if source_bytes is None or len(outline) > FEW_SEGMENTS:
            return True
        source = np.frombuffer(source_bytes, SEGMENT_DTYPE)
        (shared,) = in_vocabulary(outline, source["symbol"]).nonzero()
        doc_keys = _range_endpoint_symbols(outline, shared, threshold, min_matches)[
            shared >= (shared + outline["known"][shared])[:, None]
        ]
        source_keys = _range_endpoint_symbols(
            source, in_vocabulary(source, outline["symbol"]), threshold, min_matches
        )
        return not set(doc_keys[doc_keys >= 0].tolist()).isdisjoint(
            source_keys[source_keys >= 0].tolist()
        )

    outlines = [
        np.frombuffer(data, SEGMENT_DTYPE) for data in batch["segments"].to_pylist()
    ]
    vocabularies = (
        np.frombuffer(data, SYMBOL_DTYPE) for data in batch["vocabulary"].to_pylist()
    )
    shared_idx = np.flatnonzero(
        np.concatenate(list(map(in_vocabulary, outlines, vocabularies)))
    )
    rows = _find_outlines_with_new_range(outlines, shared_idx, threshold, min_matches)
    sources = batch["source_segments"]
    candidate_rows = [
        row for row in rows if endpoints_may_match(outlines[row], sources[row].as_py())
    ]
    yield [column[candidate_rows] for column in columns(batch, "doc_id", "source_id")]


@settled
def adding(
    pairs: DataFrame,
    texts: DataFrame,
    runs: DataFrame,
    min_words: int,
    min_similarity: float,
) -> DataFrame:
    """Keep materialised (``doc_id``, ``source_id``) pairs that may add coverage beyond ``runs``."""
    outlines = materialise(
        map_texts(texts.join(runs, "doc_id", "left"), _build_outlines, OUTLINE_SCHEMA)
    )
    short_outline_sql = f"if(length(segments) <= {FEW_SEGMENTS * SEGMENT_DTYPE.itemsize}, segments, NULL)"
    sources = outlines.selectExpr(
        "doc_id AS source_id", "vocabulary", f"{short_outline_sql} AS source_segments"
    )
    docs = outlines.select("doc_id", "segments")
    filter_batch = partial(
        _filter_uncovered_pairs, min_words=min_words, min_similarity=min_similarity
    )
    joined = pairs.join(sources.hint("merge"), "source_id").join(
        docs.hint("merge"), "doc_id"
    )
    candidates = map_batches(joined, filter_batch, "doc_id long, source_id long")
    # Never prune duplicate ids: one row can be aligned from another's seeds, on arbitrary words.
    duplicate_ids = texts.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    for id_col in candidates.columns:
        candidates = candidates.unionByName(
            pairs.join(duplicate_ids.toDF(id_col), id_col, "left_semi")
        )
    return candidates.distinct()
