"""Prefilter that drops chains that cannot extend into a passage, before their text is fetched.

Most chains are a single short match, such as a stock phrase or a coincidental overlap. A one-byte
hash of each surrounding word gives an upper bound on how far an alignment can extend. Equal words
have equal hashes, so the bound can only overestimate and there are no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, expr

from patronage.llm.arrays import PackedTexts, SpanHasher, columns
from patronage.llm.chaining import (
    X_DROP_EDITS,
    edit_cost_for_similarity,
    max_source_words,
)
from patronage.llm.steps import map_batches, map_texts, materialise, settled

# Number of words compared on each side of a match, and the length at which a match skips screening.
FLANK_WORDS = 16
LONG_MATCH_BYTES = 400
# ``place`` packs a match's start into the high 32 bits, and its length and this flag into the rest.
SOURCE_SIDE_FLAG = 1 << 30

SKETCH_SCHEMA = "doc_id long, symbols binary, openings binary"
FLANK_SCHEMA = "doc_id long, place long, words int, digest long, flanks binary"


def _source_flank_width(edit_cost: float) -> int:
    """Return the maximum number of source words an alignment can reach within one flank."""
    return max_source_words(FLANK_WORDS, edit_cost)


def max_extension_words(
    flanks: np.ndarray, source_flanks: np.ndarray, edit_cost: float
) -> np.ndarray:
    """Return an upper bound per flank on the words an alignment can gain, or infinity if unknown.

    Optimistically, a word matches if it occurs anywhere in the source flank, and any other word
    costs one edit. Extension stops at a mismatch once the score is below the X-drop threshold.
    A value of 0 is padding.
    """
    is_match = (flanks[:, :, None] == source_flanks[:, None, :]).any(axis=2) & (
        flanks > 0
    )
    gains = np.where(is_match, 1, 1 - edit_cost)
    scores = np.cumsum(gains, axis=1) - gains + 1e-6 * edit_cost
    is_stopped = np.logical_or.accumulate(
        ~is_match & (scores < -X_DROP_EDITS * (edit_cost - 1)), axis=1
    )
    extensions = np.arange(flanks.shape[1]) + scores / (edit_cost - 0.5)
    return np.where(
        is_stopped[:, -1],
        (extensions * (~is_stopped & (scores >= 0))).max(axis=1),
        np.inf,
    )


def _build_sketches(batch: pa.RecordBatch) -> Iterator[list]:
    """Build the sketch shuffled in place of a text: one-byte word hashes and a word-start bitmap."""
    packed = PackedTexts.of_bytes([text.lower() for text in batch["text"].to_pylist()])
    starts, ends = packed.words()
    hashes = SpanHasher(packed.symbols).between(starts, ends)
    symbols = (hashes - hashes // 255 * 255 + 1).astype(np.uint8).tobytes()
    is_word_start = np.zeros(len(packed.symbols), bool)
    is_word_start[starts] = True
    yield [
        batch["doc_id"],
        [
            symbols[start:end]
            for start, end in pairwise(np.searchsorted(starts, packed.bounds))
        ],
        [
            np.packbits(is_word_start[start:end]).tobytes()
            for start, end in pairwise(packed.bounds)
        ],
    ]


def _extract_flanks(batch: pa.RecordBatch, width: int) -> Iterator[list]:
    """Yield ``FLANK_SCHEMA`` columns for the matches in each sketch's ``places``.

    ``flanks`` holds the words before the match, nearest first, followed by the words after it.
    """
    word_hashes, bitmaps = (batch[name].to_pylist() for name in ("symbols", "openings"))
    word_bounds, bitmap_bounds = (
        np.cumsum([0, *map(len, values)]) for values in (word_hashes, bitmaps)
    )
    symbols = np.frombuffer(bytes(width).join([b"", *word_hashes, b""]), np.uint8)
    word_starts = np.flatnonzero(
        np.unpackbits(np.frombuffer(b"".join(bitmaps), np.uint8)).view(bool)
    )
    doc_idx = pc.list_parent_indices(batch["places"]).to_numpy()
    packed_spans = batch["places"].flatten().to_numpy()
    offsets = 8 * bitmap_bounds[doc_idx] + (packed_spans >> 32)
    match_starts, match_ends = (
        np.minimum(np.searchsorted(word_starts, byte_offsets), word_bounds[doc_idx + 1])
        + width * (doc_idx + 1)
        for byte_offsets in (offsets, offsets + (packed_spans & SOURCE_SIDE_FLAG - 1))
    )
    windows = np.lib.stride_tricks.sliding_window_view(symbols, width)
    flanks = np.hstack([windows[match_starts - width, ::-1], windows[match_ends]])
    yield [
        batch["doc_id"].take(doc_idx),
        packed_spans,
        match_ends - match_starts,
        SpanHasher(symbols).between(match_starts, match_ends).view(np.int64),
        np.frombuffer(flanks.tobytes(), f"V{2 * width}").tolist(),
    ]


def _filter_extendable_matches(
    batch: pa.RecordBatch, names: list[str], min_words: int, edit_cost: float
) -> Iterator[list]:
    doc_flanks, source_flanks = (
        np.frombuffer(b"".join(batch[name].to_pylist()), np.uint8).reshape(
            2 * len(batch), -1
        )
        for name in ("flanks", "source_flanks")
    )
    max_extension = (
        max_extension_words(doc_flanks[:, :FLANK_WORDS], source_flanks, edit_cost)
        .reshape(-1, 2)
        .sum(axis=1)
    )
    word_counts, same_words = columns(batch, "words", "same_words")
    yield batch.filter(~same_words | (word_counts + max_extension >= min_words)).select(
        names
    ).columns


@settled
def promising(
    chained: DataFrame, texts: DataFrame, min_words: int, min_similarity: float
) -> DataFrame:
    """Filter materialised chains, dropping single matches that cannot reach ``min_words``."""
    edit_cost = edit_cost_for_similarity(min_similarity)
    is_short_singleton = expr(f"size(starts) = 1 AND lengths[0] < {LONG_MATCH_BYTES}")
    key_cols = ["doc_id", "source_id", "chain_no"]
    singletons = chained.filter(is_short_singleton).selectExpr(
        *key_cols,
        "shiftleft(bigint(starts[0]), 32) + lengths[0] AS place",
        f"shiftleft(bigint(source_starts[0]), 32) + lengths[0] + {SOURCE_SIDE_FLAG} AS source_place",
    )
    match_spans = singletons.selectExpr(
        "stack(2, doc_id, place, source_id, source_place) AS (doc_id, place)"
    )
    spans_by_doc = materialise(
        match_spans.groupBy("doc_id").agg(collect_set("place").alias("places"))
    )
    sketches = map_texts(texts, _build_sketches, SKETCH_SCHEMA).join(
        spans_by_doc.hint("merge"), "doc_id"
    )
    extract_flanks = partial(_extract_flanks, width=_source_flank_width(edit_cost))
    flanks = materialise(
        map_texts(sketches, extract_flanks, FLANK_SCHEMA, column="symbols")
    )
    doc_flanks, source_flanks = (
        flanks.filter(f"place & {SOURCE_SIDE_FLAG} = {side}")
        for side in (0, SOURCE_SIDE_FLAG)
    )
    source_flanks = source_flanks.toDF(
        "source_id", *(f"source_{name}" for name in doc_flanks.columns[1:])
    )
    # If whitespace differs or rows share an id, the same byte range may contain different words.
    matches_with_flanks = (
        singletons.join(source_flanks, ["source_id", "source_place"])
        .join(doc_flanks, ["doc_id", "place"])
        .withColumn("same_words", col("digest") == col("source_digest"))
        .select(*singletons.columns, "words", "same_words", "flanks", "source_flanks")
    )
    filter_matches = partial(
        _filter_extendable_matches,
        names=singletons.columns,
        min_words=min_words,
        edit_cost=edit_cost,
    )
    extendable_matches = map_batches(
        matches_with_flanks, filter_matches, singletons.schema.toDDL()
    ).distinct()
    extendable_chains = extendable_matches.selectExpr(
        *key_cols,
        "array(int(shiftright(place, 32))) AS starts",
        "array(int(shiftright(source_place, 32))) AS source_starts",
        f"array(int(place % {SOURCE_SIDE_FLAG})) AS lengths",
    )
    return chained.filter(~is_short_singleton).unionByName(extendable_chains)
