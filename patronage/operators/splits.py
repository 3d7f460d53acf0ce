"""Deterministic train, validation and test splits that depend only on the seed and the keys.

Every key is hashed to 64 bits, and each split is a range of hash values. For exact sizes the ranges
must end at exact ranks. These boundaries are found by radix selection, counting twelve bits of the
hash per pass, so input rows are never sorted or shuffled and the result is an expression on the key.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, shiftright, try_element_at, when, xxhash64

MAX_STRATA = 2000

# Right shift of the hash in each counting pass; a pass divides a range into at most 4096 prefixes.
_SHIFTS = (52, 40, 28, 16, 4, 0)
_MAX_PREFIXES_PER_PASS = 4096


def _get_split_fractions(test_share: float) -> tuple[Fraction, Fraction]:
    """Return the test fraction of all rows and the validation fraction (test + 0.1) of the rest."""
    test_frac = Fraction(str(test_share))
    if not 0 < test_frac < Fraction(9, 10):
        raise ValueError(
            f"the test share lies strictly between 0 and 0.9, not at {test_share}"
        )
    return test_frac, test_frac + Fraction(1, 10)


def _apportion(fraction: Fraction, class_sizes: Sequence[int]) -> list[int]:
    """Allocate ``fraction`` of all rows, rounded up, across classes by largest remainder."""
    total = sum(class_sizes)
    if not total:
        return [0] * len(class_sizes)
    sample_size = math.ceil(fraction * total)
    quotas = [sample_size * size // total for size in class_sizes]
    by_remainder = sorted(
        range(len(class_sizes)), key=lambda i: -(sample_size * class_sizes[i] % total)
    )
    for i in by_remainder[: sample_size - sum(quotas)]:
        quotas[i] += 1
    return quotas


def compute_split_sizes(
    class_sizes: Sequence[int], test_share: float = 0.3
) -> list[tuple[int, int]]:
    """Return the test and validation row counts per class. Ties go to the earlier class."""
    test_frac, val_frac = _get_split_fractions(test_share)
    test_sizes = _apportion(test_frac, class_sizes)
    val_sizes = _apportion(
        val_frac, [size - test_size for size, test_size in zip(class_sizes, test_sizes)]
    )
    return list(zip(test_sizes, val_sizes))


@dataclass
class _SplitBoundary:
    """Search state for the upper hash bound of a split within a stratum."""

    stratum: int
    split: str
    rank: int
    prefix: int = 0
    last_draw: int | None = None

    def narrow(self, counts: pd.DataFrame, shift: int) -> None:
        """Narrow to the prefix containing the target rank, finishing if the rank is its last row."""
        counts = counts.sort_values("prefix")
        cumulative_counts = counts["count"].cumsum().to_numpy()
        index = int(cumulative_counts.searchsorted(self.rank))
        self.prefix = int(counts["prefix"].iloc[index])
        if cumulative_counts[index] == self.rank or shift == 0:
            self.last_draw = ((self.prefix + 1) << shift) - 1
        self.rank -= int(cumulative_counts[index - 1]) if index else 0


def _count_hash_prefixes(
    hashed_df: DataFrame, keys: Sequence[str | Column], shift: int
) -> pd.DataFrame:
    max_rows = MAX_STRATA * _MAX_PREFIXES_PER_PASS
    counts_df = hashed_df.groupBy(
        *keys, shiftright("draw", shift).alias("prefix")
    ).count()
    table = counts_df.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise ValueError("too many groups and classes to split")
    return table.to_pandas()


def _find_split_boundaries(
    hashed_df: DataFrame, test_share: float
) -> list[_SplitBoundary]:
    boundaries = []
    counts = _count_hash_prefixes(hashed_df, ["group", "class", "stratum"], _SHIFTS[0])
    for _, group_counts in counts.groupby("group"):
        strata = [
            stratum_counts
            for _, stratum_counts in group_counts.groupby("class", dropna=False)
        ]
        split_sizes = compute_split_sizes(
            [int(stratum_counts["count"].sum()) for stratum_counts in strata],
            test_share,
        )
        for stratum_counts, (test_size, val_size) in zip(strata, split_sizes):
            for split, rank in (("test", test_size), ("val", test_size + val_size)):
                if rank:
                    boundaries.append(
                        _SplitBoundary(
                            int(stratum_counts["stratum"].iloc[0]), split, rank
                        )
                    )
                    boundaries[-1].narrow(stratum_counts, _SHIFTS[0])

    for prev_shift, shift in zip(_SHIFTS, _SHIFTS[1:]):
        pending = [boundary for boundary in boundaries if boundary.last_draw is None]
        if not pending:
            break
        prefixes_sql = ", ".join(
            f"array({boundary.stratum}L, {boundary.prefix}L)" for boundary in pending
        )
        candidates_df = hashed_df.withColumn(
            "parent", shiftright("draw", prev_shift)
        ).where(f"array(stratum, parent) IN ({prefixes_sql})")
        counts_by_parent = _count_hash_prefixes(
            candidates_df, ["stratum", "parent"], shift
        ).groupby(["stratum", "parent"])
        for boundary in pending:
            boundary.narrow(
                counts_by_parent.get_group((boundary.stratum, boundary.prefix)), shift
            )
    return boundaries


def _hash_key(key: str, seed: int) -> Column:
    return xxhash64(lit(seed), key)


def _lookup(mapping: Mapping[int, int], key: Column) -> Column:
    entries = ", ".join(f"{k}L, {v}L" for k, v in mapping.items())
    return try_element_at(expr(f"cast(map({entries}) AS map<bigint, bigint>)"), key)


def _assign_split_name(
    key_hash: Column, max_test_hash: Column | int, max_val_hash: Column | int
) -> Column:
    return (
        when(key_hash <= max_test_hash, "test")
        .when(key_hash <= max_val_hash, "val")
        .otherwise("train")
    )


def assign_exact_split(
    df: DataFrame,
    key: str,
    by: Sequence[str] = (),
    stratify: Column | None = None,
    test_share: float = 0.3,
    seed: int = 1,
) -> Column:
    """Return an expression that assigns each row of ``df`` to a split of exact size.

    Of n rows, ``ceil(test_share * n)`` go to ``test``, a fraction ``test_share + 0.1`` of the rest,
    rounded up, to ``val`` and the others to ``train``. Each ``by`` group is split independently,
    preserving the class proportions of ``stratify``. Keys must be unique within a group.
    """
    group = xxhash64(lit(0), *by)
    label = lit(0) if stratify is None else stratify
    stratum = xxhash64(group, label)
    key_hash = _hash_key(key, seed)
    hashed_df = df.select(
        group.alias("group"),
        label.alias("class"),
        stratum.alias("stratum"),
        key_hash.alias("draw"),
    )
    boundaries = _find_split_boundaries(hashed_df, test_share)
    max_test_hash, max_val_hash = (
        _lookup(
            {
                boundary.stratum: boundary.last_draw
                for boundary in boundaries
                if boundary.split == split
            },
            stratum,
        )
        for split in ("test", "val")
    )
    return _assign_split_name(key_hash, max_test_hash, max_val_hash)


def assign_stable_split(key: str, test_share: float = 0.3, seed: int = 1) -> Column:
    """Approximate the ``assign_exact_split`` proportions without reassigning keys as data grows."""
    test_frac, val_frac = _get_split_fractions(test_share)
    max_test_hash, max_val_hash = (
        int(frac * 2**64) - 2**63
        for frac in (test_frac, test_frac + val_frac * (1 - test_frac))
    )
    return _assign_split_name(_hash_key(key, seed), max_test_hash, max_val_hash)
