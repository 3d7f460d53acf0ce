"""Tests that large ensembles are serialized in columnar form rather than node by node."""

import tracemalloc
from datetime import date

import numpy as np

from patronage.config import CLV_BOOSTING
from patronage.models.boosting import BoostedModel
from patronage.models.trees import Ensemble, RoundLoss, Tree
from patronage.sources.saved_models import load_boosted, save_boosted


def test_saving_large_ensemble_limits_peak_memory_and_preserves_all_nodes(
    spark, tmp_path
):
    nodes = np.arange(1, 512)
    trees = [Tree(i, nodes, 1 * (nodes < 256), nodes / (1 + i)) for i in range(400)]
    model = BoostedModel(
        Ensemble(trees), [RoundLoss(n, 1.0, 1.0) for n in range(400)], CLV_BOOSTING
    )
    tracemalloc.start()
    try:
        save_boosted(spark, str(tmp_path), date(2020, 1, 1), model)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < 150 * len(trees) * len(nodes)
    loaded_model = load_boosted(spark, str(tmp_path))
    assert list(loaded_model.ensemble.node_rows()) == list(model.ensemble.node_rows())
