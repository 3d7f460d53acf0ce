"""Pairs of a lapsed and an active customer, used to train and evaluate the ranker.

With p lapsed and n active customers there are p * n pairs. Pair i takes the lapsed customer at
position i mod p and the active one at i mod n. If g is the greatest common divisor of p and n, two
customers are paired g times if their positions are congruent modulo g, and never otherwise. The
pair list is therefore fully described by each customer's ``pair_group``. This module works on that
representation, so the cost grows with p + n rather than p * n.

That is the ``cyclic`` pairing. With classes of equal size it gives each customer a single partner.
The ``all`` pairing uses one group, pairing each customer once with every member of the other class.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from numpy.polynomial import Chebyshev, Polynomial
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, lit

from patronage.frames import (
    aggregate,
    broadcast_if_small,
    collect_bounded,
    create_local_df,
)
from patronage.functions.numeric import sql_double
from patronage.operators.metrics import pair_order
from patronage.operators.ordering import GroupStrategy, choose_group_strategy
from patronage.operators.passes import partitions_for

MAX_SPLITS = 100
PAIRINGS = ("all", "cyclic")


class ClassSizes(NamedTuple):
    """A split's counts of lapsed (label 0) and active (label 1) customers, and of pair groups.

    Each distinct pair occurs ``groups`` times.
    """

    lapsed: int
    active: int
    groups: int

    @property
    def customers(self) -> int:
        """The total number of customers in both classes."""
        return self.lapsed + self.active


def count_class_sizes(
    examples: DataFrame, pairing: str = "cyclic"
) -> dict[str, ClassSizes]:
    """Return the class sizes of each split that has both classes and can therefore form pairs."""
    if pairing not in PAIRINGS:
        raise ValueError(f"the pairing is one of {PAIRINGS}, not {pairing!r}")
    counts_df = aggregate(
        examples,
        ["split_name"],
        lapsed="count_if(label_value = 0)",
        active="count_if(label_value = 1)",
    )
    return {
        split: ClassSizes(
            lapsed, active, math.gcd(lapsed, active) if pairing == "cyclic" else 1
        )
        for split, lapsed, active in sorted(
            collect_bounded(counts_df, MAX_SPLITS, "splits")
        )
        if lapsed and active
    }


def choose_split_group_strategy(
    examples: DataFrame, sizes: Mapping[str, ClassSizes]
) -> GroupStrategy:
    """Choose the group strategy for splits of the given sizes."""
    return choose_group_strategy(
        examples.sparkSession, [size.customers for size in sizes.values()]
    )


def build_class_pairs(
    examples: DataFrame, sizes: Mapping[str, ClassSizes]
) -> DataFrame:
    """Build the full pair list in compact form, with one row per customer.

    Adds ``class_position`` (by ascending customer number), ``pair_group``, ``partners`` (the number
    of distinct partners) and ``weight`` (the number of times each pair occurs).
    """
    sizes_df = create_local_df(
        examples.sparkSession,
        [(split, *size) for split, size in sizes.items()],
        "split_name string, _lapsed bigint, _active bigint, weight bigint",
    )
    numbered_df = choose_split_group_strategy(examples, sizes).running(
        examples.withColumn("_class", col("label_value").cast("int")),
        ["split_name", "_class"],
        ["customer_no"],
        {"_number": lit(1)},
    )
    return numbered_df.join(
        broadcast_if_small(sizes_df, 64 * len(sizes)), "split_name"
    ).selectExpr(
        *examples.columns,
        "_number - 1 AS class_position",
        "(_number - 1) % weight AS pair_group",
        "if(_class = 0, _active, _lapsed) div weight AS partners",
        "weight",
    )


def build_pairs_within_budget(
    examples: DataFrame, pairs_per_customer: int = 20
) -> DataFrame:
    """Expand a prefix of one split's pair list into rows with both feature vectors.

    It is capped at ``pairs_per_customer`` times the larger class size, so every customer appears.
    """
    sizes = count_class_sizes(examples)
    if len(sizes) > 1:
        raise ValueError(
            f"pairs are listed for one split at a time, not for {list(sizes)}"
        )
    size = next(iter(sizes.values()), ClassSizes(0, 0, 0))
    num_pairs = min(
        size.lapsed * size.active, pairs_per_customer * max(size.lapsed, size.active)
    )
    class_pairs_df = build_class_pairs(examples, sizes)
    num_features = len(examples.select("features").first().features) if num_pairs else 0

    def select_class(label: int) -> DataFrame:
        side = "ab"[label]
        return class_pairs_df.filter(f"label_value = {label}").selectExpr(
            "class_position",
            f"customer_no AS key_{side}",
            f"features AS features_{side}",
        )

    minority, majority = sorted((0, 1), key=size.__getitem__)
    pair_no_sql = f"explode(sequence(class_position, {num_pairs - 1}L, {size[majority]}L)) AS pair_no"
    majority_df = select_class(majority).repartition(
        partitions_for(num_pairs), "class_position"
    )
    # Broadcast a small class, whose rows recur in many pairs; a large one partitions evenly.
    minority_df = broadcast_if_small(
        select_class(minority), size[minority] * 8 * (num_features + 8)
    )
    pairs_df = (
        majority_df.selectExpr("*", pair_no_sql)
        .withColumn("class_position", expr(f"pair_no % {max(size[minority], 1)}"))
        .join(minority_df, "class_position")
    )
    return pairs_df.select(
        "pair_no",
        "key_a",
        "features_a",
        "key_b",
        "features_b",
        lit(1).alias("pair_label"),
    )


def compute_loss_coefficients(degree: int) -> np.ndarray:
    """Return the matrix C with ln(1 + exp(b - a)) = sum of C[j, k] * (a - 1/2)^j * (b - 1/2)^k.

    Scores lie in [0, 1], where the pairwise loss is smooth enough that the Chebyshev interpolation
    error is 1e-8 at degree 8 and 1e-13 at degree 14. Summed over all pairs of a group, each term
    factors into a power sum of the lapsed scores times a power sum of the active scores.
    """
    interpolant = Chebyshev.interpolate(
        lambda score_diff: np.logaddexp(0, score_diff), degree
    )
    expansion = np.zeros((degree + 1, degree + 1))
    for power, coefficient in enumerate(interpolant.convert(kind=Polynomial).coef):
        for j in range(power + 1):
            expansion[j, power - j] = coefficient * math.comb(power, j) * (-1) ** j
    return expansion


def explode_pairings(
    scored_df: DataFrame, pairings: Sequence[str] = PAIRINGS
) -> DataFrame:
    """Repeat each ``build_class_pairs`` row per ``pairing``, using a single group for ``all``."""
    exploded_df = scored_df.withColumn("pairing", explode(lit(list(pairings))))
    return exploded_df.withColumn(
        "pair_group", expr("if(pairing = 'all', 0, pair_group)")
    )


def _mean_over_pairs(
    totals_df: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Convert group totals to a mean per pair. All pairs occur equally often, so weights cancel."""
    mean_sql = "sum(total) / sum(double(lapsed) * active)"
    return aggregate(
        totals_df, keys, pairs="sum(lapsed) * sum(active)", **{output_col: mean_sql}
    )


def compute_pair_accuracy(
    scored_df: DataFrame, keys: Sequence[str], strategy: GroupStrategy
) -> DataFrame:
    """Compute the exact fraction of pairs whose lapsed customer has a strictly higher ``score``."""
    outcomes_df = scored_df.withColumn("outcome", 1 - col("label_value"))
    totals_df = pair_order(outcomes_df, [*keys, "pair_group"], strategy).selectExpr(
        *keys, "positives AS lapsed", "negatives AS active", "above AS total"
    )
    return _mean_over_pairs(totals_df, keys, "accuracy")


def compute_pair_log_loss(
    scored_df: DataFrame, keys: Sequence[str], degree: int = 8
) -> DataFrame:
    """Average ln(1 + exp(active score - lapsed score)) over all pairs, using power sums."""
    sum_exprs = {
        f"{side}{power}": f"sum(if(label_value = {label}, 1D{' * centred' * power}, 0))"
        for label, side in enumerate("ab")
        for power in range(degree + 1)
    }
    centred_df = scored_df.selectExpr("*", "score - 0.5 AS centred")
    power_sums_df = aggregate(centred_df, [*keys, "pair_group"], **sum_exprs)
    terms = (
        f"{sql_double(coefficient)} * a{j} * b{k}"
        for (j, k), coefficient in np.ndenumerate(compute_loss_coefficients(degree))
        if coefficient
    )
    totals_df = power_sums_df.selectExpr(
        *keys,
        "bigint(a0) AS lapsed",
        "bigint(b0) AS active",
        f"{' + '.join(terms)} AS total",
    )
    return _mean_over_pairs(totals_df, keys, "pair_loss")
