"""Tests that shuffling packed seed records gives the same first occurrences as a direct lookup."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from patronage.llm import parcels
from patronage.llm.steps import select_texts_with_id
from tests.llm.corpus import make_documents


@pytest.mark.parametrize("part_rows", [2, 4096])
def test_maps_every_shared_seed_to_its_first_occurrence(spark, part_rows):
    rng = np.random.default_rng(0)
    seeds_by_doc = {doc_id: rng.zipf(1.3, 40).tolist() for doc_id in range(30, -30, -1)}
    seeds_by_doc[99] = [0] * 50
    occurrences_by_seed = defaultdict(list)
    for doc_id, doc_seeds in seeds_by_doc.items():
        for start, seed in enumerate(doc_seeds):
            occurrences_by_seed[seed].append((doc_id, start))

    def extract_seeds(batch):
        for row in batch.to_pylist():
            seeds = np.zeros(len(row["text"].split()), parcels.SEED_DTYPE)
            seeds["seed"] = [int(word) for word in row["text"].split()]
            seeds["doc_id"], seeds["start"] = row["doc_id"], np.arange(len(seeds))
            yield seeds

    def to_columns(records):
        yield [
            records[name].tolist()
            for name in ("doc_id", "start", "source_id", "source_start")
        ]

    docs = make_documents(
        spark,
        [
            (doc_id, " ".join(map(str, doc_seeds)))
            for doc_id, doc_seeds in seeds_by_doc.items()
        ],
    )
    schema = "doc_id long, start int, source_id long, source_start int"
    texts = select_texts_with_id(docs)
    result = parcels.map_shared_seeds(
        texts, [extract_seeds], to_columns, schema, 7, part_rows
    )
    shared_groups = [
        group for group in occurrences_by_seed.values() if min(group)[0] < max(group)[0]
    ]
    assert sorted(result.collect()) == sorted(
        occurrence + min(group) for group in shared_groups for occurrence in group
    )


def test_hot_seed_sends_only_two_records_to_its_primary_bucket():
    seeds = np.zeros(10_000, parcels.SEED_DTYPE)
    seeds["doc_id"] = np.arange(len(seeds))
    outputs = parcels._partition_by_seed([seeds], buckets=64, part_rows=4096)
    (primary_batch,) = (
        pa.record_batch(out, ["bucket", "records"]) for out in outputs if out[0][0] >= 0
    )
    assert parcels._unpack_records(primary_batch, parcels.SEED_DTYPE)[
        "doc_id"
    ].tolist() == [0, 9_999]


@pytest.mark.parametrize(
    "distinct", [1, 1 << 40], ids=["one crowded seed", "rare seeds"]
)
def test_partitioning_bounds_batch_size_and_preserves_all_seeds(distinct):
    seeds = np.zeros(700_000, parcels.SEED_DTYPE)
    seeds["doc_id"] = np.arange(len(seeds))
    seeds["seed"] = np.random.default_rng(0).integers(distinct, size=len(seeds))
    outputs = parcels._partition_by_seed(
        np.array_split(seeds, 9), buckets=1024, part_rows=4096
    )
    batches = [pa.record_batch(out, ["bucket", "records"]) for out in outputs]
    assert max(batch.nbytes for batch in batches) < 2 << 20
    records = np.concatenate(
        [parcels._unpack_records(batch, parcels.SEED_DTYPE) for batch in batches]
    )
    records = records[records["relay"] <= 0]
    assert np.array_equal(records["seed"][np.argsort(records["doc_id"])], seeds["seed"])


def test_packing_omits_unused_bytes_and_round_trips():
    seeds = np.zeros(1000, parcels.SEED_DTYPE)
    seeds["seed"] = np.random.default_rng(0).integers(1 << 63, size=len(seeds))
    seeds["doc_id"] = np.arange(len(seeds))
    (output,) = parcels._pack_records(seeds, np.zeros(len(seeds), np.int64))
    batch = pa.record_batch(output, ["bucket", "records"])
    assert batch.nbytes < 11 * len(seeds)
    assert np.array_equal(parcels._unpack_records(batch, parcels.SEED_DTYPE), seeds)
