"""Tests for SimHash fingerprints, anchors and clustering against an all-pairs reference."""

import random
import re
import string

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from patronage.frames import create_local_df
from patronage.llm import queries
from patronage.llm.components import connected_components, union_components
from patronage.llm.simhash import (
    drop_near_duplicates,
    cluster_fingerprints,
    anchor_flip_masks,
    near_duplicate_groups,
)
from tests.llm.corpus import (
    make_documents,
    generate_text,
    load_sample_texts,
    with_clashing_columns,
)

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
    )
    shingles = [words[start : start + 3] for start in range(max(1, len(words) - 2))]
    hashes = [xxh64_intdigest(" ".join(shingle), 42) for shingle in shingles if shingle]
    votes = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0" + "".join(str(int(2 * bits.count("1") > len(bits))) for bits in votes), 2
    )


def components(nodes, has_edge):
    component_ids = {}
    for start in sorted(nodes):
        queue = [] if start in component_ids else [start]
        component_ids.setdefault(start, start)
        for node in queue:
            unvisited = [
                other
                for other in nodes
                if other not in component_ids and has_edge(node, other)
            ]
            component_ids |= dict.fromkeys(unvisited, start)
            queue += unvisited
    return component_ids


def groups(fingerprints, max_distance=3):
    return components(
        fingerprints,
        lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance,
    )


def test_anchor_code_has_covering_radius_one():
    assert all(masks and masks[0].bit_count() <= 1 for masks in anchor_flip_masks(1))
    assert max(map(len, anchor_flip_masks(2))) == 17


@given(st.sets(st.tuples(st.integers(0, 19), st.integers(0, 19))))
def test_union_components_matches_brute_force(edges):
    left, right = np.array(sorted(edges), int).reshape(-1, 2).T
    expected = components(range(20), lambda a, b: (a, b) in edges or (b, a) in edges)
    assert dict(enumerate(union_components(np.arange(20), left, right))) == expected


def test_connected_components_on_long_chain_and_star_graphs(spark):
    chain = random.Random(1).sample(range(100, 164), 64)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])]
    edges += [(50, leaf) for leaf in range(20)]
    actual = dict(
        connected_components(
            create_local_df(spark, edges, "node long, root long")
        ).collect()
    )
    assert actual == dict.fromkeys(range(101, 164), 100) | dict.fromkeys(
        [*range(1, 20), 50], 0
    )


@pytest.mark.parametrize(("distance", "tile_rows"), [(3, 64), (4, 4096)])
def test_clustering_finds_all_edges_even_when_skewed_anchors_are_tiled(
    spark, distance, tile_rows
):
    rng, values = random.Random(distance), []
    for i in range(300):
        # Half of the pairs have the same low 32 bits, so they share an anchor.
        base = rng.getrandbits(64) if i % 2 else rng.getrandbits(32) << 32
        flipped_bits = rng.sample(range(64), rng.randint(distance - 1, distance + 1))
        values += [base, base ^ sum(1 << bit for bit in flipped_bits)]
    fingerprints = dict(zip(rng.sample(range(-300, 300), 600), values))
    signed_rows = [
        (doc_id, value - (value >> 63 << 64)) for doc_id, value in fingerprints.items()
    ]
    df = create_local_df(spark, signed_rows, "doc_id long, fingerprint long")
    result_df = cluster_fingerprints(df, distance, tile_rows).select(
        "doc_id", "component_id"
    )
    assert dict(result_df.collect()) == groups(fingerprints, distance)


def test_deduplication_handles_edge_case_rows(spark):
    long_text = generate_text(1, 70_000)
    texts = [None, "", " \t\n", "One", "oNE", "one two", "É a b", "é a b", "a\xa0b c"]
    texts.append("la " * 70_000)
    rows = [
        *enumerate([*texts, long_text, f"{long_text} more"]),
        (3, "One"),
        (5, "other"),
        (None, "one"),
    ]
    docs_df = with_clashing_columns(make_documents(spark, rows))
    result_rows = near_duplicate_groups(docs_df).collect()
    fingerprints = [(row.doc_id, row.fingerprint % 2**64) for row in result_rows]
    expected = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    assert sorted(fingerprints, key=repr) == sorted(expected, key=repr)
    duplicates = {
        row.doc_id: row.component_id
        for row in result_rows
        if row.doc_id != row.component_id
    }
    assert duplicates == {1: 0, 2: 0, 4: 3, 11: 10}

    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    ids = [row.doc_id for row in deduplicated_df.orderBy("doc_id").collect()]
    assert ids == [None, 0, 3, 5, 6, 7, 8, 9, 10]


def test_deduplication_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents(spark, [])).collect() == []


def test_simhash_groups_query_matches_brute_force(spark, data_dir):
    fingerprints = {
        doc_id: fingerprint(text)
        for doc_id, text in load_sample_texts(data_dir).items()
    }
    expected = [
        (i, f"{fingerprints[i]:016x}", group)
        for i, group in sorted(groups(fingerprints).items())
    ]
    assert sorted(queries.simhash_groups(spark, data_dir).collect()) == expected
