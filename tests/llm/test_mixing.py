"""Tests for source mixing: target sizes and resampling."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from patronage.frames import create_local_df
from patronage.llm import queries
from patronage.llm.mixing import (
    add_cyclic_weights,
    mix_sources,
    source_sizes,
    compute_source_targets,
    word_count,
)
from tests.helpers import physical_plan
from tests.llm.corpus import load_sample_texts, with_clashing_columns


@pytest.mark.parametrize(
    ("sizes", "weights", "scale", "expected"),
    [
        ([100, 100], [1, 2], 1.5, [100, 200]),
        # Redistributing the first source's excess pushes the second over its cap too.
        ([10, 60, 130], [3, 2, 1], 1.5, [20, 120, 160]),
        ([0, 50, 50], [3, 1, 1], 1.5, [0, 75, 75]),
        ([10, 20], [1, 1], 5, [20, 40]),
        ([10, 20, 30, 40], [None, 0, -1, 1], 0.5, [0, 0, 0, 50]),
        ([], [], 1.5, []),
    ],
)
def test_computes_source_targets(spark, sizes, weights, scale, expected):
    rows = zip("abcd", sizes, weights)
    sources = create_local_df(
        spark, rows, "source string, source_size long, weight int"
    )
    targets = (
        compute_source_targets(sources, scale, max_rate=2).orderBy("source").collect()
    )
    assert [row.target for row in targets] == pytest.approx(expected)


def test_cyclic_weights_use_code_point_order_with_nulls_last_for_many_sources(
    spark, sliced
):
    names = ["B", "a", *(f"s{i:02d}" for i in range(40)), "é", "￿", "😀", None]
    sources = create_local_df(
        spark, [(name,) for name in reversed(names)], "source string"
    )
    weights = dict(add_cyclic_weights(sources, (3, 1, 2)).collect())
    assert weights == {name: (3, 1, 2)[i % 3] for i, name in enumerate(names)}


def test_copy_counts_match_sampling_rates_regardless_of_partitioning(spark):
    rates = {"a": 0.25, "b": 2.0, "c": 0.0, None: 1.5}
    rows = [(doc_id, list(rates)[doc_id % 4]) for doc_id in range(8000)]
    docs = with_clashing_columns(
        create_local_df(spark, rows, "doc_id long, source string")
    )
    targets = create_local_df(spark, rates.items(), "source string, rate double")
    mixed_df = mix_sources(docs, targets)
    copies = sorted(mixed_df.select("doc_id", "copy_no", "source", "rate").collect())
    copy_counts = Counter(row[1:] for row in copies)
    assert copy_counts == {
        (1, "a", "mine"): pytest.approx(500, abs=70),
        (1, "b", "mine"): 2000,
        (2, "b", "mine"): 2000,
        (1, None, "mine"): 2000,
        (2, None, "mine"): pytest.approx(1000, abs=80),
    }
    repartitioned_df = mix_sources(docs.repartition(7), targets).select(
        "doc_id", "copy_no"
    )
    assert sorted(repartitioned_df.collect()) == [row[:2] for row in copies]
    assert "hashpartitioning" not in physical_plan(mixed_df)


def test_mixing_handles_edge_cases(spark):
    rows = [(1, None, "a"), (2, "", "a"), (None, "x\xa0y\vz", None)]
    rows += [(3, "w " * 200_000, "b")] * 2
    docs = create_local_df(spark, rows, "doc_id long, text string, source string")
    assert dict(source_sizes(docs, word_count()).collect()) == {
        "a": 0,
        None: 2,
        "b": 400_000,
    }
    targets = queries.standard_targets(docs, word_count())
    copy_counts = Counter(
        row.doc_id for row in mix_sources(docs, targets).select("doc_id").collect()
    )
    assert copy_counts in ({None: 2, 3: 2}, {None: 2, 3: 4})


def test_source_mix_query_meets_targets_without_udfs(spark, data_dir):
    mixed_df = queries.source_mix(spark, data_dir)
    assert "Python" not in physical_plan(mixed_df)
    result = mixed_df.toPandas()
    sizes = {
        i: len(text.encode().split()) for i, text in load_sample_texts(data_dir).items()
    }
    assert sorted(zip(result.doc_id, result["size"])) == sorted(sizes.items())
    assert (
        (result.taken / result["size"] - result.target / result.source_size).abs() < 1
    ).all()
    assert result.groupby("source").target.first().sum() == pytest.approx(
        1.5 * sum(sizes.values())
    )
    assert result.taken.sum() == pytest.approx(1.5 * sum(sizes.values()), rel=0.05)
