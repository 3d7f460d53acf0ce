"""Multi-string Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array.

Both are built column by column: each round prepends one symbol to every string and inserts the new
suffixes (Bauer, Cox and Rosone, 2013; Cox et al., 2016). Between rounds, the partial BWT and LCP
arrays are spilled to a file using sequential I/O.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyarrow.fs import FileSystem


class SuffixIndex(NamedTuple):
    """Index of a string collection's sorted suffixes, with the empty suffixes in the first rows.

    ``rows`` maps each position in the concatenated strings to its suffix's row. ``lcp`` holds each
    row's common prefix length with the previous row. Prefixes never cross string boundaries.
    """

    rows: np.ndarray
    lcp: np.ndarray


class _ArraySpillStore:
    """Spills arrays to a temporary file between rounds and deletes the file after reading it."""

    def __init__(self, folder: str):
        self._system, base_path = FileSystem.from_uri(re.sub("^s3[an]:", "s3:", folder))
        self._path = f"{base_path}/{uuid.uuid4().hex}"
        self._layout: list[tuple[int, np.dtype]] = []

    def write(self, *arrays: np.ndarray) -> None:
        self._layout = [(array.nbytes, array.dtype) for array in arrays]
        with self._system.open_output_stream(self._path, compression=None) as file:
            for array in arrays:
                file.write(array)

    def read(self) -> list[np.ndarray]:
        with self._system.open_input_stream(self._path, compression=None) as file:
            arrays = [
                np.frombuffer(file.read(nbytes), dtype).copy()
                for nbytes, dtype in self._layout
            ]
        self._system.delete_file(self._path)
        return arrays


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of each inclusive range ``[start, end]``."""
    # Sort by descending start so that ``reduceat`` does no work between consecutive ranges.
    desc_order = np.argsort(starts)[::-1]
    minima = np.empty(len(starts), values.dtype)
    boundaries = np.column_stack([starts, ends])[desc_order].ravel()
    minima[desc_order] = np.minimum.reduceat(values, boundaries)[::2]
    return np.minimum(minima, values[ends])


def _insert_column(
    bwt: np.ndarray, lcp: np.ndarray, suffix_rows: np.ndarray, symbols: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Prepend a symbol to each suffix in ``suffix_rows`` and return the new BWT and LCP arrays.

    Updates ``suffix_rows`` in place. Symbol 0 marks a suffix with no preceding symbol yet.
    """
    size, num_added = len(bwt), len(suffix_rows)
    bwt[suffix_rows] = symbols
    # Last-to-first (LF) mapping: suffixes sort by first symbol, then by the remaining suffix.
    order = np.argsort(bwt, kind="stable")
    is_active = np.zeros(size, bool)
    string_ids = np.empty(size, np.int32)
    is_active[suffix_rows], string_ids[suffix_rows] = True, np.arange(num_added)
    ranks = np.flatnonzero(is_active[order])
    suffix_rows[string_ids[order[ranks]]] = ranks + num_added

    is_existing = np.ones(size + num_added, bool)
    is_existing[suffix_rows] = False
    new_bwt = np.zeros(size + num_added, bwt.dtype)
    new_lcp = np.zeros(size + num_added, lcp.dtype)
    new_bwt[is_existing], new_lcp[is_existing] = bwt, lcp

    # Each inserted row and its successor get a new predecessor. If a row and its predecessor start
    # with the same symbol, their LCP is 1 + the minimum LCP between their remaining suffixes.
    affected = np.concatenate([ranks[ranks > 0], ranks[ranks < size - 1] + 1])
    affected = affected[bwt[order[affected - 1]] == bwt[order[affected]]]
    new_lcp[affected + num_added] = 1 + _range_minima(
        lcp, order[affected - 1] + 1, order[affected]
    )
    return new_bwt, new_lcp


def build_suffix_index(strings: Sequence[bytes], folder: str) -> SuffixIndex:
    """Build a suffix index for one or more strings, writing spill files to ``folder``.

    Runtime scales with total length times mean length, so the strings should be short.
    """
    lengths = np.array([len(string) for string in strings])
    longest_first = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[longest_first]
    data = np.frombuffer(b"".join(strings), np.uint8)
    alphabet = np.cumsum(np.bincount(data, minlength=256) > 0)
    symbols = alphabet.astype(np.min_scalar_type(alphabet[-1]))[data]
    # Each string becomes active at its last symbol, so all strings finish in the same round.
    rounds = [
        (pos, np.count_nonzero(lengths > pos)) for pos in reversed(range(lengths.max()))
    ]

    spill_store = _ArraySpillStore(folder)
    dtypes = symbols.dtype, np.min_scalar_type(len(rounds))
    spill_store.write(*(np.zeros(len(strings), dtype) for dtype in dtypes))
    suffix_rows = np.arange(len(strings))
    for pos, num_active in rounds:
        spill_store.write(
            *_insert_column(
                *spill_store.read(),
                suffix_rows[:num_active],
                symbols[starts[:num_active] + pos],
            )
        )
    bwt, lcp = spill_store.read()

    # Follow the LF mapping backwards from the end of each string to find the row of every suffix.
    lf_mapping = np.empty(len(bwt), np.int32)
    rows = np.empty(len(data), np.int32)
    lf_mapping[np.argsort(bwt, kind="stable")] = np.arange(len(bwt))
    suffix_rows = np.arange(len(strings))
    for pos, num_active in rounds:
        rows[starts[:num_active] + pos] = suffix_rows[:num_active] = lf_mapping[
            suffix_rows[:num_active]
        ]
    return SuffixIndex(rows, lcp)
