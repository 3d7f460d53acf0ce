"""Collinear chaining of seed matches between two texts, and alignment of the resulting chains."""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

# X-drop threshold: stop extending once the score falls this many edits below the best score.
X_DROP_EDITS = 6
# Words compared per block while the texts match, and words of lookahead at a mismatch.
STRIDE_WORDS, LOOK_AHEAD_WORDS = 32, 20


class Match(NamedTuple):
    """A seed match of ``length`` at ``start`` in a text and at ``source_start`` in its source."""

    start: int
    source_start: int
    length: int


class Alignment(NamedTuple):
    """Aligned word ranges in a text and its source, with the number of edits between them."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int

    @property
    def words(self) -> int:
        return max(self.end - self.start, self.source_end - self.source_start)

    @property
    def similarity(self) -> float:
        return (self.words - self.edits) / self.words


class _MaxFenwickTree:
    """Fenwick tree for exclusive prefix-maximum queries over (score, match index) entries."""

    def __init__(self, size: int):
        self._nodes = [(-math.inf, -1)] * (size + 1)

    def enter(self, position: int, entry: tuple[float, int]) -> None:
        node = position + 1
        while node < len(self._nodes):
            self._nodes[node] = max(self._nodes[node], entry)
            node += node & -node

    def below(self, position: int) -> tuple[float, int]:
        best = self._nodes[0]
        while position:
            best = max(best, self._nodes[position])
            position &= position - 1
        return best


def compute_chain_scores(
    matches: Sequence[Match], gap_cost: float
) -> tuple[list[float], list[int]]:
    """Return the score of the best chain ending at each match, and each match's predecessor.

    Matches must be sorted by start. A chain advances in both texts and scores its total match
    length minus ``gap_cost`` per position skipped in either text. The gap penalty separates into
    one term per match, so the best predecessor is a prefix maximum, found in logarithmic time.
    """
    source_starts = sorted({match.source_start for match in matches})
    tree = _MaxFenwickTree(len(source_starts))
    scores = [0.0] * len(matches)
    predecessors = [-1] * len(matches)
    for _, group in groupby(enumerate(matches), key=lambda item: item[1].start):
        entries = []
        for idx, (start, source_start, length) in group:
            rank = bisect_left(source_starts, source_start)
            adjusted_score, prev_idx = tree.below(rank)
            gain = adjusted_score - gap_cost * (start + source_start)
            scores[idx], predecessors[idx] = (
                (length + gain, prev_idx) if gain > 0 else (length, -1)
            )
            adjusted_score = scores[idx] + gap_cost * (
                start + source_start + 2 * length
            )
            entries.append((rank, (adjusted_score, idx)))
        for rank, entry in entries:
            tree.enter(rank, entry)
    return scores, predecessors


def build_chains(matches: Sequence[Match], gap_cost: float) -> Iterator[list[Match]]:
    """Partition matches, sorted by start, into chains, yielding the highest-scoring chain first."""
    scores, predecessors = compute_chain_scores(matches, gap_cost)
    unassigned = set(range(len(matches)))
    for idx in sorted(unassigned, key=lambda idx: -scores[idx]):
        chain = []
        while idx in unassigned:
            unassigned.remove(idx)
            chain.append(matches[idx])
            idx = predecessors[idx]
        if chain:
            yield chain[::-1]


def max_source_words(num_words: int, edit_cost: float) -> int:
    """Return how many source words an extension can read within ``num_words`` words of text."""
    return (
        num_words
        + int((num_words + X_DROP_EDITS * (edit_cost - 1)) / (edit_cost - 0.5))
        + 1
    )


def _parted(
    words: Sequence, source: Sequence, pos: int, source_pos: int, edit_cost: float
) -> bool:
    """Check whether an extension must terminate before recovering from the mismatch at ``pos``.

    The upper bound on the score assumes that every later word found in the source window matches.
    """
    end = pos + LOOK_AHEAD_WORDS
    source_end = source_pos + max_source_words(LOOK_AHEAD_WORDS, edit_cost)
    if end >= len(words) or source_end >= len(source) or not (pos and source_pos):
        return False
    source_words = set(source[source_pos:source_end])
    min_score = -X_DROP_EDITS * (edit_cost - 1)
    score = 1.5 - edit_cost + 1e-6 * edit_cost
    for word in words[pos + 1 : end]:
        if score >= 0:
            break
        if word in source_words:
            score += 1
        elif score < min_score:
            return True
        else:
            score += 1 - edit_cost
    return False


def _extend_alignment(
    words: Sequence, source: Sequence, start: int, source_start: int, edit_cost: float
) -> tuple[int, int, int]:
    """Return the text length, source length and edit count of the best X-drop extension.

    The score is 1 per word minus ``edit_cost`` per edit. For each edit count, only the
    furthest-reaching point on each diagonal is kept (Zhang et al., 2000).
    """
    remaining = len(words) - start
    source_remaining = len(source) - source_start
    best_score, best = 0.0, (0, 0, 0)
    pos = 0
    for end in range(STRIDE_WORDS, min(remaining, source_remaining), STRIDE_WORDS):
        if (
            words[start + pos : start + end]
            != source[source_start + pos : source_start + end]
        ):
            break
        pos = end
    frontier = {0: pos}
    edits = 0
    x_drop = X_DROP_EDITS * (edit_cost - 1)
    while frontier:
        candidates, penalty = [], edit_cost * edits
        for diagonal, pos in frontier.items():
            max_pos = (
                remaining
                if remaining + diagonal < source_remaining
                else source_remaining - diagonal
            )
            offset = source_start + diagonal
            while pos < max_pos and words[start + pos] == source[offset + pos]:
                pos += 1
            score = pos + diagonal / 2 - penalty
            if score >= best_score:
                best_score = score
                best = (pos, pos + diagonal, edits)
            candidates.append((score, diagonal, pos))
        if not edits and _parted(
            words, source, start + best[0], source_start + best[1], edit_cost
        ):
            break
        frontier = {}
        edits = edits + 1
        min_score = best_score - x_drop
        for score, diagonal, pos in candidates:
            if score <= min_score:
                continue
            source_has_next = pos + diagonal < source_remaining
            if pos < remaining:
                if source_has_next and frontier.get(diagonal, -1) <= pos:
                    frontier[diagonal] = pos + 1
                if frontier.get(diagonal - 1, -1) <= pos:
                    frontier[diagonal - 1] = pos + 1
            if source_has_next and frontier.get(diagonal + 1, -1) < pos:
                frontier[diagonal + 1] = pos
    return best


def edit_cost_for_similarity(min_similarity: float) -> float:
    """Return the edit cost at which an alignment with exactly ``min_similarity`` scores zero."""
    return round(1 / max(1 - min_similarity, 1e-9), 6)


def align(
    words: Sequence, source: Sequence, anchors: Iterable[Match], min_similarity: float
) -> list[Alignment]:
    """Find local alignments with at least ``min_similarity`` around a chain's anchors.

    Each uncovered anchor is extended in both directions. Adjacent alignments are merged if the
    gap is no longer than either of them and the result still meets the similarity threshold.
    """
    edit_cost = edit_cost_for_similarity(min_similarity)
    reversed_texts = words[::-1], source[::-1]
    alignments: list[Alignment] = []
    for pos, source_pos, length in anchors:
        if alignments and pos + length <= alignments[-1].end:
            continue
        backward = _extend_alignment(
            *reversed_texts, len(words) - pos, len(source) - source_pos, edit_cost
        )
        forward = _extend_alignment(words, source, pos, source_pos, edit_cost)
        bounds = (
            pos - backward[0],
            pos + forward[0],
            source_pos - backward[1],
            source_pos + forward[1],
        )
        candidate = Alignment(*bounds, edits=backward[2] + forward[2])
        if not candidate.words:
            continue
        if (
            alignments
            and (merged := _merge_alignments(alignments[-1], candidate))
            and merged.similarity >= min_similarity
        ):
            alignments[-1] = merged
        else:
            alignments.append(candidate)
    return alignments


def _merge_alignments(left: Alignment, right: Alignment) -> Alignment | None:
    gaps = right.start - left.end, right.source_start - left.source_end
    gap_edits = max(*gaps, abs(gaps[0] - gaps[1]))
    in_order = all(
        left_pos <= right_pos for left_pos, right_pos in zip(left[:4], right[:4])
    )
    if not in_order or gap_edits > min(left.words, right.words):
        return None
    return right._replace(
        start=left.start,
        source_start=left.source_start,
        edits=left.edits + gap_edits + right.edits,
    )
