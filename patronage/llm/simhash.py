"""Near-duplicate detection using SimHash fingerprints and an anchor-point similarity join.

The anchors are the codewords of a covering code (Afrati et al., 2014). Each fingerprint is assigned
to its nearest anchor (``home``) and probes every anchor within the covering radius plus the
threshold, so two close fingerprints always probe each other's home anchor. On 64 bits this would
replicate each row thousands of times. However, close fingerprints are within half the threshold in
at least one half, so each half is covered separately by the Hamming code, whose 2^27 codewords
cover 32 bits with radius 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, islice, pairwise, repeat
from operator import add, xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    from_json,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from patronage.llm.arrays import group_start_mask, columns, groups, ragged_indices
from patronage.llm.components import connected_components, union_components
from patronage.llm.steps import (
    make_arrow_udf,
    with_broadcast_hint,
    map_groups,
    materialise,
    text_bytes,
    with_salt_counts,
)

HASH_SEED = 42
HALF_BITS = 32
COVERING_RADIUS = 1
TILE_ROWS = 4096
COMPARISONS_PER_BATCH = 1 << 19
VOTES_PER_BATCH = (1 << 16) - 1


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), VOTES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + VOTES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash: the bits set in more than half of its word shingles' XXH64 hashes.

    A-Z is lowercased and every occurrence of a shingle counts. A text shorter than
    ``shingle_words`` is a single shingle, and a text that is null or has no words hashes to 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(value.as_py(), shingle_words) for value in texts],
            pa.int64(),
        )

    return make_arrow_udf(compute_fingerprints, "long")(text_bytes(text))


def anchor_flip_masks(radius: int) -> list[list[int]]:
    """Return each syndrome's XOR masks to the anchors within ``radius``, nearest first.

    A word's syndrome is the XOR of the positions of its set bits, and is 0 for an anchor.
    """
    masks: list[list[int]] = [[] for _ in range(HALF_BITS)]
    for weight in range(radius + 1):
        for bits in combinations(range(HALF_BITS), weight):
            masks[reduce(xor, bits, 0)].append(sum(1 << bit for bit in bits))
    return masks


def _syndrome(word: Column) -> Column:
    def compute_parity(syndrome_bit: int) -> Column:
        parity_mask = sum(1 << bit for bit in range(HALF_BITS) if bit & syndrome_bit)
        return bit_count(word.bitwiseAND(parity_mask)) % 2 * syndrome_bit

    return reduce(add, map(compute_parity, (1, 2, 4, 8, 16)))


def _explode_to_anchors(prints: DataFrame, max_distance: int) -> DataFrame:
    """Explode each fingerprint half into one ``home`` row and one row per ``anchor`` it probes."""
    flip_masks = [
        masks[:1] + masks
        for masks in anchor_flip_masks(COVERING_RADIUS + max_distance // 2)
    ]
    mask_lookup = from_json(lit(str(flip_masks)), "array<array<long>>")
    bits, half = col("fingerprint"), col("half")
    low = bits.bitwiseAND((1 << HALF_BITS) - 1)
    high = shiftrightunsigned(bits, HALF_BITS)
    return (
        prints.select("*", explode(array(low, high + (1 << HALF_BITS))).alias("half"))
        .select("*", posexplode(mask_lookup[_syndrome(half)]).alias("trip", "flips"))
        .select(
            "doc_id",
            "fingerprint",
            half.bitwiseXOR(col("flips")).alias("anchor"),
            (col("trip") == 0).alias("home"),
        )
    )


def _find_spanning_edges(batch: pa.RecordBatch, max_distance: int) -> Iterator[list]:
    """Compare each cell's ``home`` rows with its other rows; link matches to a component root."""
    cells, is_home, fingerprints, doc_ids = columns(
        batch, "cell", "home", "fingerprint", "doc_id"
    )
    fingerprints = fingerprints.view(np.uint64)
    nodes, node_idx = np.unique(doc_ids, return_inverse=True)
    roots = np.arange(len(nodes))
    is_cell_start = group_start_mask(cells)
    starts, ends = groups(is_cell_start)
    home_rows = np.flatnonzero(is_home)
    cell_idx = (np.cumsum(is_cell_start) - 1)[home_rows]
    starts, sizes = starts[cell_idx], (ends - starts)[cell_idx]

    chunk_starts = np.flatnonzero(
        group_start_mask(np.cumsum(sizes) // COMPARISONS_PER_BATCH)
    )
    for start, end in pairwise([*chunk_starts, len(home_rows)]):
        rows, offsets = ragged_indices(sizes[start:end])
        left = home_rows[start:end][rows]
        right = starts[start:end][rows] + offsets
        is_match = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
        )
        roots = union_components(
            roots, node_idx[left[is_match]], node_idx[right[is_match]]
        )
    is_non_root = roots != np.arange(len(nodes))
    yield [nodes[is_non_root], nodes[roots[is_non_root]]]


def cluster_fingerprints(
    prints: DataFrame, max_distance: int = 3, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Add ``component_id`` to a materialised DataFrame of ``doc_id`` and ``fingerprint``.

    Identical fingerprints are deduplicated before the join. A hot anchor is split into a grid of
    tiles of about ``tile_rows`` rows that still covers every pair. Each tile emits one edge per
    matched row instead of all matching pairs.
    """
    unique_fingerprints = materialise(
        prints.dropna(subset="doc_id")
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    expand = partial(_explode_to_anchors, max_distance=max_distance)
    num_salts = col("parts")
    other_salt = col("other")
    salt = pmod(F.hash("fingerprint"), num_salts)
    tile = when(col("home"), array(salt, other_salt)).otherwise(array(other_salt, salt))
    cells = (
        with_salt_counts(unique_fingerprints, expand, "anchor", tile_rows)
        .withColumn("other", explode(sequence(lit(0), num_salts - 1)))
        .select(xxhash64("anchor", tile).alias("cell"), "home", "fingerprint", "doc_id")
    )
    find_edges = partial(_find_spanning_edges, max_distance=max_distance)
    roots = connected_components(
        map_groups(cells, ["cell"], find_edges, "node long, root long")
    )

    components = unique_fingerprints.join(
        roots, col("doc_id") == col("node"), "left"
    ).select("fingerprint", coalesce("root", "doc_id").alias("component_id"))
    component_id = when(col("doc_id").isNotNull(), col("component_id"))
    return prints.join(components, "fingerprint", "left").select(
        "doc_id", "fingerprint", component_id.alias("component_id")
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row, including duplicates.

    Fingerprints within a Hamming distance of ``max_distance`` are linked, and ``component_id`` is
    the smallest id in the connected component. Texts without words are linked like any other. Rows
    without an id are never linked and have a null component.
    """
    fingerprints = docs.select(
        col("doc_id").cast("long"),
        fingerprint(col("text"), shingle_words).alias("fingerprint"),
    )
    return cluster_fingerprints(materialise(fingerprints), max_distance)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep one row per group, with the smallest id and all columns. Rows without an id are kept."""
    clusters = near_duplicate_groups(docs, shingle_words, max_distance).dropna(
        subset="doc_id"
    )
    is_canonical = bool_or(col("doc_id") == col("component_id")).alias("leads")
    stats_by_id = clusters.groupBy("doc_id").agg(is_canonical, count("*").alias("rows"))
    duplicate_ids = materialise(stats_by_id.filter("NOT leads OR rows > 1"))

    def filter_docs_by_id(ids: DataFrame, how: str) -> DataFrame:
        return docs.join(with_broadcast_hint(ids), docs["doc_id"] == ids["doc_id"], how)

    unique_docs = filter_docs_by_id(duplicate_ids, "left_anti")
    repeated_canonical_ids = duplicate_ids.filter("leads")
    if repeated_canonical_ids.isEmpty():
        return unique_docs
    # If several rows share a canonical id, keep the one whose text sorts first.
    first_row = min_by(struct("*"), struct("text")).alias("first")
    return unique_docs.union(
        filter_docs_by_id(repeated_canonical_ids, "left_semi")
        .groupBy("doc_id")
        .agg(first_row)
        .select("first.*")
    )
