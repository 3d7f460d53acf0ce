"""Tests for exact substring deduplication against a brute-force index of all byte windows."""

import hashlib
import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from patronage.llm import queries
from patronage.llm.bwt import build_suffix_index
from patronage.llm.repeats import remove_repeats
from tests.llm.corpus import (
    make_documents,
    generate_text,
    load_sample_texts,
    with_clashing_columns,
)


def brute_force(rows, width):
    """Yield (doc_id, retained bytes, removed byte count, removed span count) for each row."""
    rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, text in sorted(row for row in rows if row[0] is not None):
        for start in range(len(text) - width + 1):
            first_doc_by_window.setdefault(text[start : start + width], doc_id)
    for doc_id, text in rows:
        removal_mask = bytearray(len(text))
        for start in range(len(text) - width + 1):
            if (
                doc_id is not None
                and first_doc_by_window[text[start : start + width]] < doc_id
            ):
                removal_mask[start : start + width] = b"\1" * width
        retained = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        yield doc_id, retained, sum(removal_mask), (b"\0" + removal_mask).count(b"\0\1")


def assert_matches_brute_force(spark, rows, width=50, **options):
    result = remove_repeats(make_documents(spark, rows), width, **options).collect()
    actual = [
        (row.doc_id, bytes(row.kept), row.n_removed, len(row.removed)) for row in result
    ]
    assert sorted(actual, key=repr) == sorted(brute_force(rows, width), key=repr)


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.text("abé", max_size=12).map(str.encode) | st.binary(),
        min_size=1,
        max_size=8,
    )
)
def test_suffix_index_matches_sorted_suffixes(tmp_path_factory, strings):
    index = build_suffix_index(strings, str(tmp_path_factory.getbasetemp()))
    suffixes = [string[start:] for string in strings for start in range(len(string))]
    ranked_suffixes = [b""] * len(strings) + [
        suffix for _, suffix in sorted(zip(index.rows, suffixes))
    ]
    assert sorted(index.rows) == list(range(len(strings), len(ranked_suffixes)))
    assert ranked_suffixes == sorted(ranked_suffixes)
    expected_lcp = [
        len(os.path.commonprefix(pair))
        for pair in zip([b"", *ranked_suffixes], ranked_suffixes)
    ]
    assert index.lcp.tolist() == expected_lcp


def test_suffix_index_handles_all_byte_values_and_long_prefixes_and_removes_temp_files(
    tmp_path,
):
    string = bytes(range(256)) + b"tail"
    assert build_suffix_index([string, string], str(tmp_path)).lcp.max() == len(string)
    assert not list(tmp_path.iterdir())


def test_edge_cases_match_brute_force(spark):
    shared = generate_text(1, 40, "ru")
    rows = [
        (7, f"{generate_text(2, 30)} {shared}"),
        (3, f"{shared} {generate_text(3, 30)} {shared}"),
        (9, f"{generate_text(4, 9)}x{shared}y{generate_text(5, 9)}z{shared}"),
        (-4, "a" * 49),
        (10, "a" * 50),
        (11, "a" * 49),
        (12, "b" + "a" * 3000),
        (13, None),
        (14, ""),
        (None, shared),
        (15, shared),
        (15, shared),
        (16, shared),
        (16, generate_text(6, 60)),
        (17, generate_text(7, 20)),
        (17, generate_text(7, 20)),
        # Matches must not span document boundaries.
        (20, "p" * 30),
        (21, "q" * 30),
        (22, "p" * 30 + "\n" + "q" * 30),
        (30, generate_text(8, 150_000)),
        (31, generate_text(8, 100_000) + " fin"),
    ]
    assert_matches_brute_force(spark, rows)


@pytest.mark.parametrize(("width", "part_rows"), [(9, 4096), (12, 64)])
def test_dense_overlaps_match_brute_force_with_and_without_salting(
    spark, width, part_rows
):
    rng = random.Random(width)
    texts = ("".join(rng.choices("ab", k=rng.randint(0, 60))) for _ in range(400))
    rows = [
        (7 * i % 401, f"{text}the common line{text[::-1]}")
        for i, text in enumerate(texts)
    ]
    assert_matches_brute_force(spark, rows, width, part_rows=part_rows)


def test_handles_column_name_collisions_and_empty_input(spark):
    docs = with_clashing_columns(make_documents(spark, [generate_text(1, 20)] * 2))
    first, second = remove_repeats(docs).orderBy("doc_id").collect()
    assert (first.n_removed, second.kept, second.start, second["a.b"]) == (
        0,
        b"",
        "mine",
        "mine",
    )
    assert remove_repeats(docs.limit(0)).collect() == []


def test_without_repeated_bytes_query_matches_brute_force(spark, data_dir):
    texts = load_sample_texts(data_dir)
    expected = [
        (
            doc_id,
            len(retained) + n_removed,
            n_removed,
            n_spans,
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, retained, n_removed, n_spans in brute_force(texts.items(), 50)
    ]
    assert sorted(queries.without_repeated_bytes(spark, data_dir).collect()) == sorted(
        expected
    )
