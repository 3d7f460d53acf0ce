"""Find sources of passages whose seeds first occur elsewhere, such as quotes or boilerplate.

A piece is a run of consecutive seeds whose first occurrences are also consecutive. Two documents
share seeds wherever their pieces overlap in the origin document, where those seeds first occur.
Nearby pieces form a stretch, and a span connects two pieces of a stretch that are about one passage
apart. Spans are joined on both ends, so a single boilerplate line does not produce a document pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    exists,
    expr,
    greatest,
    struct,
    xxhash64,
)

from patronage.frames import union_all
from patronage.llm.arrays import (
    SpanHasher,
    group_start_mask,
    columns,
    groups,
    ragged_indices,
    mix_hashes,
)
from patronage.llm.steps import (
    BatchTask,
    with_broadcast_hint,
    map_groups,
    materialise,
    settled,
)

PAIR = ["doc_id", "source_id"]
ENDS = ("head", "tail")
SPAN_KEY = ["doc_id", "head_id", "tail_id"]
PIECE_SCHEMA = (
    "doc_id long, source_id long, start int, source_start int, length int, "
    "word int, source_word int, seeds int"
)
SPAN_SCHEMA = "doc_id long, content long, open boolean, " + ", ".join(
    f"{end}_id long, {end}_start int, {end}_source_start int, {end}_length int, "
    f"{end}_word int, {end}_source_word int, {end}_seeds int"
    for end in ENDS
)
HEADS_PER_BATCH = 2048


def seeds_to_pieces(seeds: np.ndarray) -> list:
    """Merge consecutive shared seeds into pieces, returned as ``PIECE_SCHEMA`` columns.

    All seeds must have the same word count and include their first occurrence.
    """
    names = (
        "doc_id",
        "word",
        "source_id",
        "source_word",
        "start",
        "source_start",
        "length",
    )
    order = np.lexsort((seeds["word"], seeds["doc_id"]))
    doc_ids, words, source_ids, source_words, starts, source_starts, lengths = (
        seeds[name][order] for name in names
    )
    diagonals = source_words - words, source_starts - starts
    run_starts, run_ends = groups(
        group_start_mask(doc_ids, source_ids, *diagonals, words - np.arange(len(words)))
    )
    return [
        *(
            column[run_starts]
            for column in (doc_ids, source_ids, starts, source_starts)
        ),
        (starts + lengths)[run_ends - 1] - starts[run_starts],
        words[run_starts],
        source_words[run_starts],
        run_ends - run_starts,
    ]


def _build_spans(
    batch: pa.RecordBatch, seed_words: int, least: int, min_words: int
) -> Iterator[list]:
    """Yield spans of ``least`` words or more. Identical spans share a ``content`` hash."""
    batch = batch.take(np.lexsort(columns(batch, "word", "doc_id")))
    doc_ids, is_open = columns(batch, "doc_id", "open")
    names = (
        "source_id",
        "start",
        "source_start",
        "length",
        "word",
        "source_word",
        "seeds",
    )
    piece_columns = columns(batch, *names)
    source_ids, *_, words, source_words, seeds = piece_columns
    starts = (np.cumsum(group_start_mask(doc_ids)) << 32) + words
    ends = np.maximum.accumulate(starts + seeds + seed_words - 1)
    gaps = starts - np.append(0, ends[:-1])
    max_gap = min_words // 2
    stretch_ids = np.cumsum(gaps > max_gap)
    tail_starts = np.maximum(
        np.searchsorted(ends, starts + least), np.arange(len(doc_ids))
    )
    tail_stops = np.minimum(
        np.searchsorted(starts, ends + min_words + max_gap, "right"),
        np.searchsorted(stretch_ids, stretch_ids, "right"),
    )
    tail_counts = np.maximum(tail_stops - tail_starts, 0)

    def hash_columns(*arrays: np.ndarray) -> np.ndarray:
        hashes = np.ones(len(arrays[0]), np.uint64)
        for array in arrays:
            hashes = mix_hashes(hashes + array.astype(np.uint64))
        return hashes

    # The words in a gap are unknown here, so a span with a gap gets a document-specific hash.
    piece_hashes = hash_columns(source_ids, source_words, seeds)
    hasher = SpanHasher(
        hash_columns(piece_hashes, gaps, doc_ids * (gaps > 0), words * (gaps > 0))
    )
    for batch_start in range(0, len(doc_ids), HEADS_PER_BATCH):
        heads, offsets = ragged_indices(
            tail_counts[batch_start : batch_start + HEADS_PER_BATCH]
        )
        heads += batch_start
        tails = tail_starts[heads] + offsets
        yield [
            doc_ids[heads],
            hash_columns(
                piece_hashes[heads], hasher.between(heads + 1, tails + 1)
            ).view(np.int64),
            (is_open[heads] | is_open[tails]) & (heads < tails),
            *(
                column[indices]
                for indices in (heads, tails)
                for column in piece_columns
            ),
        ]


def _piece_fields(end: str, *names: str) -> Column:
    """Return a struct of the named fields of a span's head or tail piece."""
    return struct(*(col(f"{end}_{name}").alias(name) for name in names))


def _first_shared_position(piece: Column, other: Column, unit: str = "word") -> Column:
    """Return the ``start`` or ``word`` of the first seed that ``piece`` shares with ``other``."""
    overlap_start = greatest(piece[f"source_{unit}"], other[f"source_{unit}"])
    return overlap_start + (piece[unit] - piece[f"source_{unit}"])


def _overlap_size(*pieces: Column, unit: str = "word", size: str = "seeds") -> Column:
    """Return the size of the overlap between two pieces, in seeds or bytes."""
    starts = [piece[f"source_{unit}"] for piece in pieces]
    ends = (start + piece[size] for piece, start in zip(pieces, starts))
    return F.least(*ends) - greatest(*starts)


def _column_pair(name: str) -> tuple[Column, Column]:
    return col(f"own.{name}"), col(f"other.{name}")


@settled
def _join_partner_spans(pieces: DataFrame, spans_of: BatchTask) -> DataFrame:
    """Materialise the spans and filter them to join candidates.

    A span is kept if its ``(head_id, tail_id)`` key occurs both in an open span and in a document
    earlier than that open span's.
    """
    spans = materialise(map_groups(pieces, ["doc_id"], spans_of, SPAN_SCHEMA))
    join_key = xxhash64("head_id", "tail_id").alias("ends")
    is_paired = expr("min(doc_id) < max(if(open, doc_id, NULL))").alias("paired")
    paired_keys = materialise(
        spans.groupBy(join_key).agg(is_paired).filter("paired").select("ends")
    )
    return (
        spans.select("*", join_key)
        .join(with_broadcast_hint(paired_keys, 16), "ends", "left_semi")
        .drop("ends")
    )


class SpanLinks(NamedTuple):
    """Links from open spans to candidate source spans in earlier documents.

    ``own`` holds the open spans, which have an end outside the passages found so far, and ``other``
    holds the deduplicated candidates. ``shared`` lists the document pairs whose spans share seeds
    at both ends, once per ``(head_id, tail_id)``, however often either document repeats the span.
    """

    own: DataFrame
    other: DataFrame
    shared: DataFrame
    seed_words: int
    least: int

    @classmethod
    def of(
        cls,
        pieces: DataFrame,
        runs: DataFrame,
        seed_words: int,
        least: int,
        min_words: int,
    ) -> SpanLinks:
        """Link spans not covered by ``runs``. Among duplicate spans, the earliest is the source."""
        within_run = "r.starts <= start AND start + length <= r.ends"
        is_covered = f"exists(arrays_zip(starts, ends), r -> {within_run})"
        flagged_pieces = pieces.join(runs, "doc_id", "left").select(
            *pieces.columns, expr(f"NOT coalesce({is_covered}, false)").alias("open")
        )
        task = partial(
            _build_spans, seed_words=seed_words, least=least, min_words=min_words
        )
        spans = _join_partner_spans(flagged_pieces, task)
        deduplicated = spans.groupBy("content").agg(
            F.min(struct(*spans.columns)).alias("first")
        )
        open_spans = spans.filter("open")
        source_spans = materialise(deduplicated.select("first.*"))
        end_columns = [
            _piece_fields(end, "source_word", "seeds").alias(end) for end in ENDS
        ]
        open_ends, source_ends = (
            side.select(*SPAN_KEY, *end_columns).distinct()
            for side in (open_spans, source_spans)
        )
        links = (
            open_ends.alias("own")
            .join(source_ends.alias("other"), ["head_id", "tail_id"])
            .filter("other.doc_id < own.doc_id")
            .filter(F.least(*(_overlap_size(*_column_pair(end)) for end in ENDS)) > 0)
            .selectExpr("own.doc_id", "other.doc_id AS source_id", "head_id", "tail_id")
        )
        return cls(
            open_spans, source_spans, materialise(links.distinct()), seed_words, least
        )

    def pairs(self) -> DataFrame:
        """Return the distinct linked ``(doc_id, source_id)`` pairs."""
        return self.shared.select(PAIR).distinct()

    def matches(self, pairs: DataFrame) -> DataFrame:
        """Return seed matches for ``pairs`` at both ends of spans of ``least`` words or more."""
        links = self.shared.join(pairs, PAIR, "left_semi")
        return union_all(
            self._matches_at(links, *ends) for ends in (ENDS, ENDS[::-1])
        ).distinct()

    def _matches_at(self, links: DataFrame, near_end: str, far_end: str) -> DataFrame:
        """Return the matches at ``near_end``.

        The far ends of a piece's spans are collected into an array so the piece is joined once.
        """
        near_pieces = _column_pair("near")
        word_fields = ("word", "source_word", "seeds")

        def group_by_piece(spans: DataFrame, id_column: str) -> DataFrame:
            linked_keys = links.select(
                col(id_column).alias("doc_id"), "head_id", "tail_id"
            )
            piece = _piece_fields(
                near_end, "start", "source_start", "length", *word_fields
            )
            grouped = spans.join(linked_keys, SPAN_KEY, "left_semi").groupBy(
                *SPAN_KEY, piece
            )
            aggregated = grouped.agg(collect_list(_piece_fields(far_end, *word_fields)))
            return aggregated.toDF(id_column, "head_id", "tail_id", "near", "far")

        def is_span_match(*far_pieces: Column) -> Column:
            heads, tails = (
                (near_pieces, far_pieces)
                if near_end == "head"
                else (far_pieces, near_pieces)
            )
            distances = (
                _first_shared_position(*tails[::step])
                - _first_shared_position(*heads[::step])
                for step in (1, -1)
            )
            word_count = (
                F.least(*distances) + _overlap_size(*tails) + self.seed_words - 1
            )
            return (_overlap_size(*far_pieces) > 0) & (word_count >= self.least)

        own_far_pieces, other_far_pieces = _column_pair("far")
        return (
            links.join(group_by_piece(self.own, "doc_id").alias("own"), SPAN_KEY)
            .join(
                group_by_piece(self.other, "source_id").alias("other"),
                ["source_id", *SPAN_KEY[1:]],
            )
            .filter(_overlap_size(*near_pieces) > 0)
            .filter(
                exists(
                    own_far_pieces,
                    lambda own: exists(
                        other_far_pieces, lambda other: is_span_match(own, other)
                    ),
                )
            )
            .select(
                *PAIR,
                _first_shared_position(*near_pieces, "start").alias("start"),
                _first_shared_position(*near_pieces[::-1], "start").alias(
                    "source_start"
                ),
                _overlap_size(*near_pieces, unit="start", size="length").alias(
                    "length"
                ),
            )
        )
