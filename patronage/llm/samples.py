"""Size-limited stratified sampling of labelled texts for classifier training."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    make_valid_utf8,
    map_from_arrays,
    octet_length,
    row_number,
)

from patronage.frames import collect_bounded
from patronage.llm.steps import with_broadcast_hint, materialise, uniform

MAX_LABELS = 256


class Stratum(NamedTuple):
    """The sampled texts for one label, with that label's total row count."""

    label: int | str
    population: int
    texts: list[str]


def stratified_sample(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_label: int,
    bytes_per_label: int,
    seed: int,
) -> list[Stratum]:
    """Sample whole, non-empty texts for each ``label`` in ``labels``, most frequent label first.

    Texts are selected by a hash of ``doc_id`` up to the row or byte limit, so the sample does not
    depend on row order or partitioning. Duplicates and rows with a null id or label are skipped.
    """
    labels = labels.select("doc_id", "label").dropna()
    label_counts = dict(
        collect_bounded(labels.groupBy("label").count(), MAX_LABELS, "labels")
    )
    if not label_counts:
        return []
    fractions = map_from_arrays(
        lit(list(label_counts)),
        lit([rows_per_label / count for count in label_counts.values()]),
    )
    sample_key = uniform(seed, "doc_id")
    sampled_labels = with_broadcast_hint(
        materialise(labels.filter(sample_key < fractions[col("label")]).distinct())
    )

    text_size = octet_length("text")
    window = Window.partitionBy("label").orderBy(sample_key, "text")
    sampled_docs = (
        docs.select("doc_id", make_valid_utf8("text").alias("text"))
        .join(sampled_labels, "doc_id")
        .distinct()
        .filter(text_size.between(1, bytes_per_label))
        .withColumns(
            {"rows": row_number().over(window), "bytes": F.sum(text_size).over(window)}
        )
        .filter((col("rows") <= rows_per_label) & (col("bytes") <= bytes_per_label))
        .select("label", "rows", "text")
    )
    texts_by_label: dict[int | str, list[str]] = {}
    for label, _, text in sorted(sampled_docs.collect()):
        texts_by_label.setdefault(label, []).append(text)
    strata = (
        Stratum(label, label_counts[label], texts)
        for label, texts in texts_by_label.items()
    )
    return sorted(strata, key=lambda stratum: (-stratum.population, stratum.label))
