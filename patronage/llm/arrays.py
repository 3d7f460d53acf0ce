"""Array steps that the corpus operators share inside their tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> list[slice]:
    """Row ranges of about ``limit`` bytes, which bound a task's working arrays. No text is cut."""
    ends = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, dtype=np.int64
    )
    cuts = (np.flatnonzero(np.diff(ends // limit)) + 1).tolist()
    return [slice(*rows) for rows in pairwise([0, *cuts, len(texts)])]


class PackedTexts(NamedTuple):
    """Texts end to end, each followed by a line break. Text ``i`` starts at ``bounds[i]``."""

    symbols: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_bytes(cls, texts: Sequence[bytes]) -> PackedTexts:
        return cls(
            np.frombuffer(b"\n".join([*texts, b""]), np.uint8), cls._bounds(texts)
        )

    @classmethod
    def of_code_points(cls, texts: Sequence[str]) -> PackedTexts:
        joined = "\n".join([*texts, ""]).encode("utf-32-le")
        return cls(np.frombuffer(joined, "<u4"), cls._bounds(texts))

    @staticmethod
    def _bounds(texts: Sequence[bytes | str]) -> np.ndarray:
        return np.cumsum([0, *(len(text) + 1 for text in texts)])

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """The number of the text at each of some ascending positions."""
        counts = np.diff(np.searchsorted(positions, self.bounds))
        return np.repeat(np.arange(len(counts)), counts)

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the runs between ASCII white space."""
        symbols = self.symbols
        return find_runs((symbols != 0x20) & ((symbols < 0x09) | (symbols > 0x0D)))


def find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def group_start_mask(*columns: np.ndarray) -> np.ndarray:
    """True for the first row and for each row that differs from the one before."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def groups(opens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the groups of rows that begin where ``opens`` is true."""
    edges = np.append(np.flatnonzero(opens), len(opens))
    return edges[:-1], edges[1:]


def ragged_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's number ``counts`` times, and beside it the steps 0, 1, ... within that row."""
    rows = np.repeat(np.arange(len(counts)), counts)
    return rows, np.arange(len(rows)) - (np.cumsum(counts) - counts)[rows]


def sliding_extremum(extreme: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The ``np.minimum`` or ``np.maximum`` of every ``width`` consecutive values."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = extreme(values[:-step], values[step:])
        reach += step
    return values


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit values, after which any of their bits serve as a hash."""
    hashes = (hashes ^ (hashes >> 32)) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> 32)


@lru_cache(maxsize=2)
def _hash_powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    factors = _BASE, pow(_BASE, -1, 1 << 64)
    rising, falling = (
        np.cumprod(np.full(size, factor, np.uint64)) for factor in factors
    )
    return rising, falling * np.uint64(_BASE)


class SpanHasher:
    """Polynomial hashes of any spans of a sequence, each in constant time."""

    def __init__(self, values: np.ndarray):
        size = len(values)
        rising, self._falling = _hash_powers(max(4 * SLICE_BYTES, size + 1))
        self._sums = np.zeros(size + 1, np.uint64)
        np.cumsum(values * rising[:size], out=self._sums[1:])

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Well-mixed hashes of the given spans."""
        return mix_hashes(
            (self._sums[ends] - self._sums[starts]) * self._falling[starts]
        )

    def windows(self, width: int) -> np.ndarray:
        """Hashes of all spans of one width, in order. Only their high bits are well mixed."""
        sums = self._sums[width:] - self._sums[:-width]
        return np.multiply(sums, self._falling[: len(sums)], out=sums)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows that are sorted by non-null keys, so that no key spans two batches.

    A task can then work on thousands of small groups in one array operation.
    """
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        last = int(np.flatnonzero(group_start_mask(*columns(batch, *keys)))[-1])
        if last:
            yield pa.concat_batches([*pending, batch[:last]])
            pending = []
        elif pending and any(pending[-1][key][-1] != batch[key][0] for key in keys):
            yield pa.concat_batches(pending)
            pending = []
        pending.append(batch[last:])
    if pending:
        yield pa.concat_batches(pending)


def columns(batch: pa.RecordBatch | pa.Table, *names: str) -> list[np.ndarray]:
    """Columns without nulls as NumPy arrays."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]
