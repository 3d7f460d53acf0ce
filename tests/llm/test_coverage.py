"""Tests that sources are pruned before alignment only if they cannot add passage coverage.

The highly repetitive texts in these tests are synthetic.
"""

import random
from itertools import product
from unittest.mock import patch

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from patronage.llm import coverage, passages
from patronage.llm.chaining import Match, align
from tests.llm.corpus import make_documents, replace_words, generate_text


def expand_runs(*runs):
    return [word for word, run_length in runs for _ in range(run_length)]


def is_source_kept(words, source, covered_ranges, similarity):
    """Return whether a source passes pruning, given one-letter words and covered word ranges."""
    bounds = [[2 * start for start, _ in covered_ranges], None], [
        [2 * end - 1 for _, end in covered_ranges],
        None,
    ]
    texts = [" ".join(text).encode() for text in (words, source)]
    columns = [
        [1, 0],
        texts,
        *(pa.array(offsets, pa.list_(pa.int32())) for offsets in bounds),
    ]
    batch = pa.record_batch(columns, ["doc_id", "text", "starts", "ends"])
    ((_, vocabularies, segments),) = coverage._build_outlines(batch)
    pair = {"doc_id": 1, "source_id": 0, "segments": segments[0]}
    pair |= {"vocabulary": vocabularies[1], "source_segments": segments[1]}
    ((retained_ids, _),) = coverage._filter_uncovered_pairs(
        pa.RecordBatch.from_pylist([pair] * 3), 50, similarity
    )
    assert len(retained_ids) in (0, 3)
    return bool(len(retained_ids))


@settings(deadline=None, max_examples=300)
@given(st.integers(), st.sampled_from([3, 15, 60]), st.sampled_from([0.5, 0.7, 0.8, 1]))
def test_keeps_source_if_any_alignment_adds_coverage(seed, max_run_length, similarity):
    rng = random.Random(seed)
    runs = [
        (rng.choice("abcdefgh"), rng.randint(1, max_run_length))
        for _ in range(240 // max_run_length)
    ]
    mutated_runs = [
        (rng.choice("axyz"), run[1] + 2) if rng.random() < 0.1 else run for run in runs
    ]
    words = expand_runs(*runs)
    source = expand_runs(*mutated_runs)
    position_pairs = product(range(len(words)), range(len(source)))
    anchors = [Match(i, j, 1) for i, j in position_pairs if words[i] == source[j]]
    anchors = sorted(rng.sample(anchors, min(len(anchors), 20)))
    for alignment in align(words, source, anchors, similarity):
        if alignment.words >= 50:
            split = rng.randrange(alignment.start + 1, alignment.end)
            for covered_ranges in (
                [],
                [(0, split), (split, len(words))],
                [(alignment.start + 1, len(words))],
            ):
                assert is_source_kept(words, source, covered_ranges, similarity)


def test_prunes_source_that_cannot_align_with_uncovered_words():
    words = expand_runs(("a", 60), ("b", 20))
    assert is_source_kept(words, expand_runs(("a", 40), ("b", 10)), [(0, 60)], 0.8)
    assert not is_source_kept(words, words, [(0, 80)], 0.8)
    assert not is_source_kept(words, expand_runs(("a", 90)), [(0, 60)], 0.8)
    assert not is_source_kept(words, expand_runs(("b", 60), ("a", 60)), [(0, 60)], 0.8)
    assert not is_source_kept(
        words, expand_runs(("a", 60), ("x", 60), ("b", 60)), [(0, 60)], 0.8
    )
    assert not is_source_kept(words, [], [], 0.8)


def test_repetitive_texts_do_not_trigger_all_pairs_chaining(spark):
    texts = [
        " ".join(expand_runs(("la", 30), (f"own{n}", 20), ("na", 15)))
        for n in range(40)
    ]
    original_chained = passages._chained
    pair_counts = []

    def chained_spy(matches, config):
        chains_df = original_chained(matches, config)
        pair_counts.append(chains_df.select("doc_id", "source_id").distinct().count())
        return chains_df

    with patch.object(passages, "_chained", chained_spy):
        assert passages.find_passages(make_documents(spark, texts)).isEmpty()
    assert sum(pair_counts) < len(texts)


def test_processes_sources_in_batches_until_all_masked_passages_are_found(
    spark, monkeypatch
):
    monkeypatch.setattr(passages, "SOURCES_AT_ONCE", 2)
    originals = [generate_text(seed, 80) for seed in range(3)]
    fragments = [
        text.split()[start : start + 30] for text in originals for start in (0, 25, 50)
    ]
    edited_copy = f" {generate_text(9, 90)} ".join(
        replace_words(text, 40) for text in originals
    )
    docs = make_documents(spark, [*map(" ".join, fragments), *originals, edited_copy])
    actual = (
        passages.find_passages(docs).select("doc_id", "source_id", "words").collect()
    )
    assert sorted(actual) == [(12, 9, 80), (12, 10, 80), (12, 11, 80)]
