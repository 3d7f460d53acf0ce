"""Cutting byte spans out of documents, in SQL expressions."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    collect_set,
    get,
    lit,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from patronage.frames import broadcast_if_small
from patronage.llm.steps import text_bytes, text_hash


class TextCut(NamedTuple):
    """A text's bytes and the maximal runs to remove from them, each up to before its end."""

    text: Column
    starts: Column
    ends: Column

    @property
    def removed(self) -> Column:
        """The runs, each with its ``start`` and ``end``."""
        return arrays_zip(self.starts.alias("start"), self.ends.alias("end"))

    @property
    def n_removed(self) -> Column:
        """The bytes in all runs."""
        lengths = zip_with(self.starts, self.ends, lambda start, end: end - start)
        return aggregate(
            lengths, lit(0).cast("long"), lambda total, length: total + length
        )

    @property
    def kept(self) -> Column:
        """The bytes outside the runs."""

        def outside(text: Column) -> Column:
            pieces = zip_with(
                array_prepend(self.ends, 0),
                array_append(self.starts, F.length(text)),
                lambda start, end: substring(text, start + 1, end - start).cast(
                    "string"
                ),
            )
            return array_join(pieces, "").cast("binary")

        # As the argument of a function, the text is turned into bytes once and not once per piece.
        cut = transform(array(self.text), outside)[0]
        return when(F.size(self.starts) > 0, cut).otherwise(self.text)


def merge_spans(spans: DataFrame) -> DataFrame:
    """For each ``doc_id`` and ``text_hash``, the ``starts`` and ``ends`` of what its spans cover.

    A span reaches from ``start`` to before ``end``. Those that overlap or touch become one run.
    """
    ranges = collect_set(struct("start", "end"))
    lows, highs = (sort_array(ranges[edge]) for edge in ("start", "end"))
    per_text = spans.groupBy("doc_id", "text_hash").agg(
        lows.alias("lows"), highs.alias("highs")
    )
    # With starts and ends sorted apart, a gap lies wherever an end precedes the next start.
    starts = F.filter(
        "lows", lambda at, i: coalesce(at > get("highs", i - 1), lit(True))
    )
    ends = F.filter("highs", lambda at, i: coalesce(at < get("lows", i + 1), lit(True)))
    return per_text.select(
        "doc_id", "text_hash", starts.alias("starts"), ends.alias("ends")
    )


def remove_spans(
    docs: DataFrame, runs: DataFrame, outputs: Callable[[TextCut], dict[str, Column]]
) -> DataFrame:
    """Add or replace the columns that ``outputs`` derives from the stored ``maximal_runs``."""
    (size,) = runs.agg(F.sum(80 + 8 * F.size("starts"))).first()
    runs = broadcast_if_small(runs, size or 0)
    same = (docs["doc_id"] == runs["doc_id"]) & (
        text_hash(docs["text"]) == runs["text_hash"]
    )
    edges = (coalesce(runs[name], array()) for name in ("starts", "ends"))
    derived = outputs(TextCut(text_bytes(docs["text"]), *edges))

    def column(name: str) -> Column:
        own = docs["`{}`".format(name.replace("`", "``"))]
        return derived.pop(name.lower(), own).alias(name)

    present = [column(name) for name in docs.columns]
    added = [value.alias(name) for name, value in derived.items()]
    return docs.join(runs, same, "left").select(*present, *added)
