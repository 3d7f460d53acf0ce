"""Near-duplicate passage detection using seeding, collinear chaining and alignment.

1. Extract word k-mers of two lengths from each document. All short k-mers are used, so any
   unedited one is a seed. Long k-mers still identify the right source in a corpus so large that
   most short ones have occurred before, and every exact duplicate passage contains one.
2. Join each seed to its first occurrence in the corpus, so a passage in a million documents
   produces a million matches per seed rather than one per document pair.
3. The first occurrence may be in just a fragment of the passage. To avoid missing exact
   duplicates, also join all passage-length k-mers around every shared long seed.
4. Chain the matches of each document pair. Discard single matches that provably cannot be
   extended to a passage (``screening``).
5. Fetch only the excerpts around each chain and align them word by word. If an alignment reaches
   an excerpt boundary, retry it on the full documents.
6. Fragments can also mask the source of a near-duplicate passage, so join the remaining spans of
   shared seeds to all distinct earlier ones (``stretches``), then chain and align them. Process
   each document's candidate sources in batches until none can add to its passages
   (``coverage``).
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    collect_list,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    row_number,
    size,
    struct,
    substring,
    when,
    xxhash64,
    zip_with,
)

from patronage.frames import broadcast_if_small, union_all
from patronage.llm.arrays import (
    PackedTexts,
    SpanHasher,
    group_start_mask,
    columns,
    groups,
    mix_hashes,
    sliding_extremum,
)
from patronage.llm.chaining import Match, align, build_chains
from patronage.llm.coverage import adding
from patronage.llm.parcels import SEED_DTYPE, estimate_num_buckets, map_shared_seeds
from patronage.llm.screening import promising
from patronage.llm.seeds import PART_ROWS
from patronage.llm.spans import TextCut, remove_spans, merge_spans
from patronage.llm.steps import (
    WORD_PATTERN,
    select_texts_with_id,
    with_broadcast_hint,
    map_groups,
    map_texts,
    materialise,
    settled,
)
from patronage.llm.stretches import PAIR, PIECE_SCHEMA, SpanLinks, seeds_to_pieces

# Seeds are much larger than the texts, so shuffle them in several passes to limit disk usage.
SEED_PASSES = 3
# Excerpts are also fetched in passes, each the size of the corpus or this many bytes if larger.
MIN_TURN_BYTES = 256 << 20
# Indirect sources aligned per document in the first pass, and the growth factor for later passes.
SOURCES_AT_ONCE = 16

MATCH_SCHEMA = f"{PIECE_SCHEMA}, marks array<int>"
MATCH_COLUMNS = ["doc_id", "source_id", "start", "source_start", "length"]
CHAIN_KEY = ["doc_id", "source_id", "chain_no"]
CHAIN_SCHEMA = (
    "doc_id long, source_id long, chain_no int, "
    "starts array<int>, source_starts array<int>, lengths array<int>"
)
PASSAGE_SCHEMA = (
    "doc_id long, text_hash long, source_id long, start int, end int, "
    "source_start int, source_end int, words int, similarity double"
)


@dataclass(frozen=True)
class MatchingConfig:
    """Thresholds and search parameters for duplicate passage detection.

    Similarity is one minus the word edit rate. Any run of ``seed_words`` unchanged words is a short
    seed. ``gap_cost`` is a chain's penalty per skipped byte, where a matched byte scores 1.
    """

    min_words: int = 50
    min_similarity: float = 0.8
    seed_words: int = 5
    gap_cost: float = 0.05
    part_rows: int = PART_ROWS

    @property
    def long_seed_words(self) -> int:
        return (self.min_words + 1) // 2

    @property
    def long_seed_window(self) -> int:
        return self.min_words - self.long_seed_words + 1

    @property
    def min_unchanged_words(self) -> int:
        return math.floor(self.min_words * self.min_similarity)


class _WordBatch:
    """Tokenised texts for k-mer seed selection, with words indexed across the whole batch."""

    def __init__(self, batch: pa.RecordBatch):
        self.ids = batch["doc_id"].to_numpy()
        self.packed = PackedTexts.of_bytes(
            [text.lower() for text in batch["text"].to_pylist()]
        )
        self.starts, self.ends = self.packed.words()
        self.owners = self.packed.owners(self.starts)
        self.hashes = SpanHasher(self.packed.symbols).between(self.starts, self.ends)
        self.hasher = SpanHasher(self.hashes)

    def in_one_text(self, k: int) -> np.ndarray:
        """Return a mask of the k-mers that do not cross a text boundary."""
        return self.owners[: max(0, len(self.owners) - k + 1)] == self.owners[k - 1 :]

    def winnowed(self, k: int, window: int) -> np.ndarray:
        """Return the indices of k-mers with the minimum hash in any ``window`` consecutive ones."""
        hashes = self.hasher.windows(k)
        minima = sliding_extremum(np.minimum, hashes, window) * self.in_one_text(
            k + window - 1
        )
        if not len(minima):
            return np.zeros(0, np.int64)
        return np.flatnonzero(
            sliding_extremum(np.maximum, np.pad(minima, window - 1), window) == hashes
        )

    def seeds(
        self, word_idx: np.ndarray, k: int, stride: int, turn: int | None = None
    ) -> np.ndarray:
        """Build ``SEED_DTYPE`` records for the given k-mers, limited to pass ``turn`` if set.

        In repetitive text, k-mers are downsampled to one per ``stride`` words.
        """
        hashes = mix_hashes(self.hasher.windows(k).take(word_idx))
        if turn is None:
            candidates = np.arange(len(word_idx))
        else:
            candidates = np.flatnonzero(
                hashes - hashes // SEED_PASSES * SEED_PASSES == turn
            )
        doc_starts = np.searchsorted(self.starts, self.packed.bounds)
        doc_offsets = (np.arange(len(doc_starts)) * stride << 32) - doc_starts

        def get_positions(indices: np.ndarray) -> np.ndarray:
            return doc_offsets[self.owners[word_idx[indices]]] + word_idx[indices]

        # Store each k-mer's index in the low bits so a plain sort groups equal k-mers in order.
        index_mask = np.uint64((1 << len(word_idx).bit_length()) - 1)
        keys = np.sort(
            hashes.take(candidates) & ~index_mask | candidates.view(np.uint64)
        )
        ties = np.flatnonzero(keys[1:] ^ keys[:-1] <= index_mask)
        earlier, later = (
            (keys[ties + step] & index_mask).view(np.int64) for step in (0, 1)
        )
        is_near = get_positions(later) - get_positions(earlier) <= stride
        repeats = later[
            is_near & (hashes[later] == hashes[earlier]) & (later < len(word_idx) - 1)
        ]
        prev_pos, pos, next_pos = (get_positions(repeats + step) for step in (-1, 0, 1))
        keep_mask = np.ones(len(word_idx), bool)
        keep_mask[repeats] = (next_pos - pos > stride) | (
            pos // stride != prev_pos // stride
        )
        selected = candidates.compress(keep_mask.take(candidates))
        word_idx = word_idx.take(selected)
        doc_idx = self.owners.take(word_idx)
        seeds = np.zeros(len(word_idx), SEED_DTYPE)
        seeds["seed"], seeds["doc_id"] = hashes[selected], self.ids[doc_idx]
        seeds["start"] = self.starts[word_idx] - self.packed.bounds[doc_idx]
        seeds["length"] = self.ends[word_idx + k - 1] - self.starts[word_idx]
        seeds["word"] = word_idx - doc_starts[doc_idx]
        return seeds


def _select_seeds(
    batch: pa.RecordBatch, matching: MatchingConfig, turn: int
) -> Iterator[np.ndarray]:
    """Yield the short and long seeds for one pass."""
    words = _WordBatch(batch)
    short_k = matching.seed_words
    long_k = matching.long_seed_words
    yield words.seeds(np.flatnonzero(words.in_one_text(short_k)), short_k, long_k, turn)
    seeds = words.seeds(
        words.winnowed(long_k, matching.long_seed_window), long_k, long_k, turn
    )
    seeds["long"] = True
    yield seeds


def _extract_full_length_seeds(
    batch: pa.RecordBatch, matching: MatchingConfig
) -> Iterator[np.ndarray]:
    """Yield the passage-length k-mers that contain one of the long seeds at ``marks``."""
    words = _WordBatch(batch)
    doc_idx = pc.list_parent_indices(batch["marks"]).to_numpy()
    offsets = words.packed.bounds[doc_idx] + batch["marks"].flatten().to_numpy()
    within_text = words.in_one_text(matching.min_words)
    has_seed = sliding_extremum(
        np.maximum, np.isin(words.starts, offsets), matching.long_seed_window
    )
    word_idx = np.flatnonzero(within_text & has_seed[: len(within_text)])
    yield words.seeds(word_idx, matching.min_words, matching.min_words // 2)


def _merge_overlapping_matches(*match: np.ndarray) -> list[np.ndarray]:
    """Merge overlapping seeds on each diagonal and return ``MATCH_COLUMNS`` by document pair."""
    doc_ids, source_ids, starts, source_starts, lengths = match
    shifts, ends = source_starts - starts, starts + lengths
    order = np.lexsort((starts, shifts, source_ids, doc_ids))
    doc_ids, source_ids, starts, shifts, ends = (
        column[order] for column in (doc_ids, source_ids, starts, shifts, ends)
    )
    diagonal = np.cumsum(group_start_mask(doc_ids, source_ids, shifts)) << 32
    running_max_end = np.maximum.accumulate(diagonal + ends)
    run_idx = np.flatnonzero(diagonal + starts > np.append(0, running_max_end)[:-1])
    starts, ends = starts[run_idx], np.maximum.reduceat(ends, run_idx)
    return [
        doc_ids[run_idx],
        source_ids[run_idx],
        starts,
        starts + shifts[run_idx],
        ends - starts,
    ]


def _build_long_matches(shared: np.ndarray) -> Iterator[list]:
    """Yield ``MATCH_SCHEMA`` columns for the seeds that match an earlier document."""
    duplicates = shared.compress(shared["source_id"] < shared["doc_id"])
    merged = _merge_overlapping_matches(*(duplicates[name] for name in MATCH_COLUMNS))
    yield [*merged, *[pa.nulls(len(merged[0]))] * 4]


def _build_selected_matches(shared: np.ndarray) -> Iterator[list]:
    """Yield short and long seed matches and per-document long seed offsets as ``MATCH_SCHEMA``."""
    pieces = seeds_to_pieces(shared.compress(~shared["long"]))
    long_seeds = shared.compress(shared["long"])
    yield [*pieces, pa.nulls(len(pieces[0]))]
    yield from _build_long_matches(long_seeds)
    order = np.argsort(long_seeds["doc_id"])
    doc_ids, starts = np.unique(long_seeds["doc_id"][order], return_index=True)
    marks = pa.ListArray.from_arrays(
        np.append(starts, len(long_seeds)), long_seeds["start"][order]
    )
    yield [doc_ids, *[pa.nulls(len(doc_ids))] * 7, marks]


def _find_seed_matches(
    texts: DataFrame, matching: MatchingConfig, corpus_bytes: int
) -> DataFrame:
    """Match shared seeds to their first occurrence.

    Short seeds are merged into pieces, with their count in the ``seeds`` column.
    """
    common_args = MATCH_SCHEMA, estimate_num_buckets(corpus_bytes), matching.part_rows
    extractors = [
        partial(_select_seeds, matching=matching, turn=i) for i in range(SEED_PASSES)
    ]
    matches = map_shared_seeds(texts, extractors, _build_selected_matches, *common_args)
    marks = matches.filter("source_id IS NULL").select("doc_id", "marks")
    (size_bytes,) = marks.agg(F.sum(32 + 4 * size("marks"))).first()
    marked_texts = texts.join(broadcast_if_small(marks, size_bytes or 0), "doc_id")
    extractor = partial(_extract_full_length_seeds, matching=matching)
    full_matches = map_shared_seeds(
        marked_texts, [extractor], _build_long_matches, *common_args
    )
    return (
        matches.filter("source_id IS NOT NULL").unionByName(full_matches).drop("marks")
    )


def _chain_matches(batch: pa.RecordBatch, matching: MatchingConfig) -> Iterator[list]:
    """Yield the chains of each document pair. Even a single-seed chain may extend to a passage."""
    doc_ids, source_ids, *spans = _merge_overlapping_matches(
        *columns(batch, *MATCH_COLUMNS)
    )
    starts, ends = groups(group_start_mask(doc_ids, source_ids))
    has_multiple = ends - starts > 1
    singles = starts[~has_multiple]
    arrays = (
        pa.ListArray.from_arrays(np.arange(len(singles) + 1), col[singles])
        for col in spans
    )
    yield [
        doc_ids[singles],
        source_ids[singles],
        np.zeros(len(singles), np.int32),
        *arrays,
    ]

    span_matrix = np.column_stack(spans)
    chain_rows = []
    for start, end in zip(starts[has_multiple], ends[has_multiple]):
        matches = sorted(map(Match._make, span_matrix[start:end].tolist()))
        for chain_no, chain in enumerate(build_chains(matches, matching.gap_cost)):
            chain_rows.append(
                (doc_ids[start], source_ids[start], chain_no, *zip(*chain))
            )
    if chain_rows:
        yield list(zip(*chain_rows))


def _build_excerpt_requests(chained: DataFrame, matching: MatchingConfig) -> DataFrame:
    """Return the byte range to fetch around each chain in each of its two documents."""

    def build_request(is_target: bool, id_col: str, starts_col: str) -> Column:
        start = F.col(starts_col)[0]
        end = array_max(
            zip_with(starts_col, "lengths", lambda pos, length: pos + length)
        )
        margin = 8 * matching.min_words + least(end - start, lit(1024))
        offset = greatest(start - margin, lit(0))
        return struct(
            lit(is_target).alias("own"),
            F.col(id_col).alias("holder"),
            offset.alias("offset"),
            (end + margin - offset).alias("size"),
        )

    requests = array(
        build_request(True, "doc_id", "starts"),
        build_request(False, "source_id", "source_starts"),
    )
    return chained.select(*CHAIN_KEY, inline(requests))


def _with_excerpts(
    chained: DataFrame, texts: DataFrame, matching: MatchingConfig
) -> DataFrame:
    """Join each chain to its excerpts from both documents, fetched in one scan of the texts."""
    join_keys = CHAIN_KEY
    docs = texts.selectExpr("doc_id AS holder", "xxhash64(text) AS text_hash", "text")
    excerpts = materialise(
        docs.join(
            with_broadcast_hint(_build_excerpt_requests(chained, matching)), "holder"
        ).select(
            *join_keys,
            "own",
            "offset",
            "text_hash",
            expr("offset + size < length(text)").alias("more"),
            substring("text", F.col("offset") + 1, F.col("size")).alias("text"),
        )
    )
    source_excerpts = excerpts.filter("NOT own").select(
        *join_keys,
        *(F.col(name).alias(f"source_{name}") for name in ("offset", "more", "text")),
    )
    return chained.join(excerpts.filter("own"), join_keys).join(
        source_excerpts, join_keys
    )


class _BoundarySentinel:
    """Placeholder for a word at an excerpt boundary that records whether alignment reached it."""

    reached = False

    def __eq__(self, other: object) -> bool:
        self.reached = True
        return False


class _Excerpt:
    """A tokenised, lower-cased excerpt whose full document would start at byte ``origin``."""

    def __init__(self, text: bytes, starts: memoryview, ends: memoryview, origin: int):
        self.words = text.split()
        self.edge = _BoundarySentinel()
        self._starts = starts
        self._ends = ends
        self._origin = origin

    def words_before(self, byte_offset: int) -> int:
        return bisect_left(self._starts, self._origin + byte_offset)

    def byte_range(self, start: int, end: int) -> tuple[int, int]:
        return self._starts[start] - self._origin, self._ends[end - 1] - self._origin


def _iter_excerpts(rows: list[dict], prefix: str) -> Iterator[_Excerpt]:
    """Yield each row's excerpt from the ``prefix`` columns. No ``offset`` means a full document."""
    texts = [row[f"{prefix}text"].lower() for row in rows]
    packed = PackedTexts.of_bytes(texts)
    starts, ends = packed.words()
    word_ranges = pairwise(np.searchsorted(starts, packed.bounds).tolist())
    starts = memoryview(starts)
    ends = memoryview(ends)
    for row, text, bound, (start, end) in zip(
        rows, texts, packed.bounds.tolist(), word_ranges
    ):
        offset = row.get(f"{prefix}offset", 0)
        excerpt = _Excerpt(text, starts[start:end], ends[start:end], bound - offset)
        for index, is_truncated in ((0, offset), (-1, row.get(f"{prefix}more"))):
            if is_truncated and excerpt.words:
                excerpt.words[index] = excerpt.edge
        yield excerpt


def _iter_excerpt_pairs(
    batch: pa.RecordBatch,
) -> Iterator[tuple[dict, _Excerpt, _Excerpt]]:
    rows = batch.to_pylist()
    return zip(rows, _iter_excerpts(rows, ""), _iter_excerpts(rows, "source_"))


def _align_chain(
    row: dict, chain: dict, target: _Excerpt, source: _Excerpt, matching: MatchingConfig
) -> list[tuple]:
    anchors = []
    for start, source_start, length in zip(
        chain["starts"], chain["source_starts"], chain["lengths"]
    ):
        pos = target.words_before(start)
        anchors.append(
            Match(
                pos,
                source.words_before(source_start),
                target.words_before(start + length) - pos,
            )
        )
    return [
        (
            *(row[name] for name in ("doc_id", "text_hash", "source_id")),
            *target.byte_range(alignment.start, alignment.end),
            *source.byte_range(alignment.source_start, alignment.source_end),
            alignment.words,
            alignment.similarity,
        )
        for alignment in align(
            target.words, source.words, anchors, matching.min_similarity
        )
        if alignment.words >= matching.min_words
    ]


def _align_excerpts(batch: pa.RecordBatch, matching: MatchingConfig) -> Iterator[list]:
    """Yield each chain's passages, or a row with its ``chain_no`` if its excerpts are too short."""
    results = []
    for row, target, source in _iter_excerpt_pairs(batch):
        passages = _align_chain(row, row, target, source, matching)
        if target.edge.reached or source.edge.reached:
            results.append(
                (row["doc_id"], None, row["source_id"], *[None] * 6, row["chain_no"])
            )
        else:
            results += ((*passage, None) for passage in passages)
    if results:
        yield list(zip(*results))


def _align_documents(batch: pa.RecordBatch, matching: MatchingConfig) -> Iterator[list]:
    passages = []
    for row, target, source in _iter_excerpt_pairs(batch):
        for chain in row["chains"]:
            passages += _align_chain(row, chain, target, source, matching)
    if passages:
        yield list(zip(*passages))


def _get_pair_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Materialise the texts referenced by either side of the already materialised ``pairs``."""
    doc_ids = pairs.select(
        explode(array("doc_id", "source_id")).alias("doc_id")
    ).distinct()
    return materialise(
        texts.join(with_broadcast_hint(doc_ids, row_bytes=16), "doc_id", "left_semi")
    )


def _join_documents(chained: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each document pair with its ``chains`` and both full texts."""
    chains_agg = collect_list(struct("starts", "source_starts", "lengths")).alias(
        "chains"
    )
    pairs = materialise(chained.groupBy("doc_id", "source_id").agg(chains_agg))
    pair_texts = _get_pair_texts(pairs, texts)
    sources = pair_texts.selectExpr("doc_id AS source_id", "text AS source_text")
    targets = pair_texts.withColumn("text_hash", xxhash64("text"))
    return pairs.join(sources.hint("merge"), "source_id").join(
        targets.hint("merge"), "doc_id"
    )


def _chained(matches: DataFrame, matching: MatchingConfig) -> DataFrame:
    """Chain the matches and materialise the result as ``CHAIN_SCHEMA`` rows."""
    task = partial(_chain_matches, matching=matching)
    return materialise(
        map_groups(
            matches.select(MATCH_COLUMNS), ["doc_id", "source_id"], task, CHAIN_SCHEMA
        )
    )


@settled
def _extend_chains(
    texts: DataFrame, chained: DataFrame, matching: MatchingConfig
) -> DataFrame:
    """Extend materialised chains into passages, returned as ``PASSAGE_SCHEMA`` rows."""
    candidates = _with_excerpts(chained, texts, matching)
    task = partial(_align_excerpts, matching=matching)
    aligned = materialise(
        map_texts(candidates, task, f"{PASSAGE_SCHEMA}, chain_no int")
    )
    passages = aligned.filter("chain_no IS NULL").drop("chain_no")
    truncated = aligned.filter("chain_no IS NOT NULL")
    if truncated.isEmpty():
        return passages
    retry_pairs = _join_documents(
        chained.join(truncated, CHAIN_KEY, "left_semi"), texts
    )
    return passages.unionByName(
        map_texts(
            retry_pairs, partial(_align_documents, matching=matching), PASSAGE_SCHEMA
        )
    )


def _extend_chains_in_batches(
    texts: DataFrame, chained: DataFrame, matching: MatchingConfig, corpus_bytes: int
) -> DataFrame:
    """Extend all chains into passages, in batches to bound the disk space used by excerpts."""
    (excerpt_bytes,) = (
        _build_excerpt_requests(chained, matching).agg(F.sum("size")).first()
    )
    num_batches = math.ceil((excerpt_bytes or 1) / max(corpus_bytes, MIN_TURN_BYTES))
    batch_id = pmod(xxhash64("doc_id", "source_id"), lit(num_batches))
    return union_all(
        _extend_chains(texts, chained.filter(batch_id == i), matching)
        for i in range(num_batches)
    )


def _add_indirect_passages(
    passages: DataFrame,
    texts: DataFrame,
    pieces: DataFrame,
    matching: MatchingConfig,
    corpus_bytes: int,
) -> DataFrame:
    """Add to ``passages`` those whose sources were masked by earlier fragments."""
    # Pieces cannot distinguish rows with the same id, so treat all of their pieces as uncovered.
    duplicate_ids = materialise(texts.groupBy("doc_id").count().filter("count > 1"))

    def get_covered_spans(df: DataFrame) -> DataFrame:
        return merge_spans(df).join(duplicate_ids, "doc_id", "left_anti")

    word_counts = matching.seed_words, matching.min_unchanged_words, matching.min_words
    links = SpanLinks.of(pieces, get_covered_spans(passages), *word_counts)
    pairs = links.pairs()
    max_sources = SOURCES_AT_ONCE
    rank = row_number().over(Window.partitionBy("doc_id").orderBy("source_id"))
    while not pairs.isEmpty():
        # The pairs are concentrated in a few documents, so filter out the rest before joining.
        texts = _get_pair_texts(pairs, texts)
        covered = get_covered_spans(
            passages.join(texts.select("doc_id"), "doc_id", "left_semi")
        )
        pairs = adding(
            pairs, texts, covered, matching.min_words, matching.min_similarity
        )
        if pairs.isEmpty():
            break
        batch = materialise(
            pairs.withColumn("place", rank).filter(F.col("place") <= max_sources)
        )
        chained = _chained(links.matches(batch), matching)
        passages = passages.unionByName(
            _extend_chains_in_batches(texts, chained, matching, corpus_bytes)
        )
        pairs = pairs.join(batch, PAIR, "left_anti")
        max_sources = max_sources * SOURCES_AT_ONCE
    return passages


@settled
def find_passages(
    docs: DataFrame, matching: MatchingConfig = MatchingConfig()
) -> DataFrame:
    """Find passages that exactly or nearly duplicate text in a document with a smaller id.

    Returns ``PASSAGE_SCHEMA`` rows. Ranges are UTF-8 byte offsets and may overlap; not every source
    of a range is listed. Words are split on ASCII whitespace and compared with A-Z lower-cased.
    Null texts, short texts and rows without an id produce no passages, and rows with the same id
    are not matched against each other.
    """
    texts = select_texts_with_id(docs)
    corpus_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    matches = _find_seed_matches(texts, matching, corpus_bytes)
    chained = _chained(matches.filter("source_id < doc_id"), matching)
    chained = promising(chained, texts, matching.min_words, matching.min_similarity)
    passages = _extend_chains_in_batches(texts, chained, matching, corpus_bytes)
    pieces = matches.filter("seeds IS NOT NULL")
    return _add_indirect_passages(
        passages, texts, pieces, matching, corpus_bytes
    ).distinct()


def remove_passages(
    docs: DataFrame, matching: MatchingConfig = MatchingConfig()
) -> DataFrame:
    """Remove the passages detected by ``find_passages`` from ``text``, keeping every row.

    The first occurrence is kept, and a null text stays null. ``n_removed`` (bytes) and ``n_spans``
    are added or replaced; other columns are unchanged.
    """
    return remove_spans(
        docs,
        materialise(merge_spans(find_passages(docs, matching))),
        lambda cut: {
            "text": _remaining_text(docs, cut),
            "n_removed": cut.n_removed,
            "n_spans": size(cut.starts).cast("long"),
        },
    )


def drop_passages(
    docs: DataFrame, matching: MatchingConfig = MatchingConfig()
) -> DataFrame:
    """Like ``remove_passages``, but add no columns and drop rows whose words are all removed."""
    emptied_col = "_" + max(docs.columns, key=len)
    cleaned = remove_spans(
        docs,
        materialise(merge_spans(find_passages(docs, matching))),
        lambda cut: {
            "text": _remaining_text(docs, cut),
            emptied_col: (size(cut.starts) > 0)
            & ~_remaining_text(docs, cut).rlike(WORD_PATTERN),
        },
    )
    return cleaned.filter(~cleaned[-1]).drop(emptied_col)


def _remaining_text(docs: DataFrame, cut: TextCut) -> Column:
    return when(docs["text"].isNotNull(), cut.kept.cast("string"))
