"""Tests for match chaining, alignment and near-duplicate passage removal."""

import random
from collections import Counter
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from patronage.llm import passages, queries
from patronage.llm.chaining import Match, align, compute_chain_scores, build_chains
from patronage.llm.passages import (
    MatchingConfig,
    drop_passages,
    find_passages,
    remove_passages,
)
from tests.helpers import collect_by_key
from tests.llm.corpus import (
    make_documents,
    replace_words,
    generate_text,
    load_sample_texts,
    with_clashing_columns,
)

PASSAGE = generate_text(0, 80)


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_word in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_word != right_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def pad_with_random_text(seed, body):
    return f"{generate_text(2 * seed + 100, 30)} {body} {generate_text(2 * seed + 101, 30)}"


@given(
    st.lists(
        st.builds(Match, st.integers(0, 60), st.integers(0, 60), st.integers(1, 9))
    )
)
def test_chain_scores_match_brute_force(matches):
    matches, expected = sorted(matches), []
    for match in matches:
        gains = (
            score
            - 0.25 * (sum(match[:2]) - sum(predecessor[:2]) - 2 * predecessor.length)
            for predecessor, score in zip(matches, expected)
            if predecessor.start < match.start
            and predecessor.source_start < match.source_start
        )
        expected.append(match.length + max([0, *gains]))
    assert compute_chain_scores(matches, 0.25)[0] == expected
    assert sorted(sum(build_chains(matches, 0.25), [])) == matches


def test_crossing_and_distant_matches_form_separate_chains():
    matches = [
        Match(0, 0, 10),
        Match(15, 500, 10),
        Match(20, 22, 10),
        Match(900, 900, 10),
    ]
    assert list(build_chains(matches, 0.1)) == [
        matches[::2],
        [matches[1]],
        [matches[3]],
    ]


@settings(deadline=None)
@given(st.integers(), st.floats(0, 0.4))
def test_alignments_bound_edit_distance_and_meet_similarity_threshold(seed, noise):
    rng = random.Random(seed)
    source = rng.choices(range(30), k=120)
    words, anchors = [], []
    for position, word in enumerate(source):
        if rng.random() < noise:
            words += rng.choices(range(30), k=rng.randint(0, 2))
        else:
            anchors.append(Match(len(words), position, 1))
            words.append(word)
    for alignment in align(words, source, anchors[::7], 0.8):
        pair = (
            words[alignment.start : alignment.end],
            source[alignment.source_start : alignment.source_end],
        )
        assert edit_distance(*pair) <= alignment.edits
        assert alignment.similarity >= 0.8


@settings(deadline=None, max_examples=300)
@given(st.integers(), st.integers(3, 300), st.sampled_from([0.5, 0.7, 0.8, 1]))
def test_early_termination_on_divergence_does_not_change_alignments(
    seed, vocab_size, similarity
):
    rng = random.Random(seed)
    prefix, suffix = (rng.choices(range(vocab_size), k=40) for _ in range(2))
    words, source = (
        prefix + rng.choices(range(vocab_size), k=rng.randint(0, 10)) + suffix
        for _ in range(2)
    )
    with patch("patronage.llm.chaining._parted", return_value=False):
        expected = align(words, source, [Match(10, 10, 5)], similarity)
    assert align(words, source, [Match(10, 10, 5)], similarity) == expected


def test_removes_only_exact_and_near_duplicate_passages(spark):
    words = PASSAGE.split()
    duplicates = [
        PASSAGE,
        PASSAGE.upper(),
        "\n".join(words),
        replace_words(PASSAGE, 12),
        " ".join(words[:30] + words[33:]),
        " ".join([*words[:40], generate_text(1, 12), *words[40:]]),
        " ".join(words[10:60]),
    ]
    non_duplicates = [
        " ".join(words[:49]),
        replace_words(PASSAGE, 3),
        " ".join(reversed(words)),
    ]
    texts = [
        pad_with_random_text(seed, body)
        for seed, body in enumerate([PASSAGE, *duplicates, *non_duplicates])
    ]
    result = collect_by_key(remove_passages(make_documents(spark, texts)), "doc_id")
    for doc_id, text in enumerate(texts):
        is_duplicate = 1 <= doc_id <= len(duplicates)
        assert result[doc_id].text == (
            pad_with_random_text(doc_id, "") if is_duplicate else text
        )
        assert result[doc_id].n_spans == is_duplicate


def test_densely_edited_passages_are_found(spark):
    min_matches_by_interval = {6: 40, 7: 40, 8: 40, 9: 40}
    cases = [
        (interval, generate_text(100 * interval + case, 60))
        for interval in min_matches_by_interval
        for case in range(40)
    ]
    bodies = [passage for _, passage in cases] + [
        replace_words(text, interval) for interval, text in cases
    ]
    docs = make_documents(
        spark,
        [pad_with_random_text(1000 + seed, body) for seed, body in enumerate(bodies)],
    )
    matches = dict(find_passages(docs).select("source_id", "doc_id").collect())
    assert all(
        doc_id == source_id + len(cases) for source_id, doc_id in matches.items()
    )
    assert Counter(cases[source_id][0] for source_id in matches) >= Counter(
        min_matches_by_interval
    )


def test_extends_single_seed_to_full_passage(spark):
    passage = generate_text(7, 50)
    words = passage.split()
    words[5::5] = ["changed"] * 9
    docs = make_documents(
        spark,
        [pad_with_random_text(0, passage), pad_with_random_text(1, " ".join(words))],
    )
    assert find_passages(docs).select("doc_id", "source_id", "words").collect() == [
        (1, 0, 50)
    ]


def test_passage_removal_handles_edge_cases(spark):
    cyrillic_text = generate_text(2, 60, "ru")
    long_text = generate_text(3, 120_000)
    rows = [
        (1, f"{PASSAGE} {generate_text(4, 20)} {PASSAGE}", None),
        (
            2,
            f"é {PASSAGE} {generate_text(5, 20)} {PASSAGE}",
            f"é  {generate_text(5, 20)} ",
        ),
        (3, None, None),
        (4, "", None),
        (None, PASSAGE, None),
        (5, PASSAGE, ""),
        (5, PASSAGE, ""),
        (5, generate_text(6, 90), None),
        (-6, cyrillic_text, None),
        (7, f"да {cyrillic_text} нет", "да  нет"),
        (8, long_text, None),
        (9, replace_words(long_text, 40), ""),
        (10, " ".join(["la"] * 300), None),
        (11, " ".join(["la"] * 900), ""),
    ]
    docs = with_clashing_columns(make_documents(spark, [row[:2] for row in rows]))
    expected = [
        (doc_id, text if remaining is None else remaining)
        for doc_id, text, remaining in rows
    ]
    actual = remove_passages(docs).select("doc_id", "text").collect()
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)

    deduplicated_df = drop_passages(docs.filter("doc_id < 8"))
    assert deduplicated_df.columns == docs.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [
        -6,
        1,
        2,
        3,
        4,
        5,
        7,
    ]


def test_frequent_passage_is_attributed_to_its_first_occurrence(spark):
    docs = make_documents(
        spark, [pad_with_random_text(seed, PASSAGE) for seed in range(400)]
    )
    result = collect_by_key(
        find_passages(docs, MatchingConfig(part_rows=64)).filter("source_id = 0"),
        "doc_id",
    )
    assert set(result) == set(range(1, 400))
    assert {(row.words, row.similarity) for row in result.values()} == {(80, 1)}


@pytest.mark.parametrize("every", [100, 40, 6], ids=["exact", "one edit", "many edits"])
def test_earlier_fragments_do_not_mask_a_passage(spark, every):
    words = PASSAGE.split()
    fragments = [" ".join(words[start : start + 45]) for start in range(0, 40, 5)]
    bodies = [*fragments, PASSAGE, replace_words(PASSAGE, every)]
    texts = [pad_with_random_text(seed, body) for seed, body in enumerate(bodies)]
    result = find_passages(make_documents(spark, texts)).select(
        "doc_id", "source_id", "words"
    )
    assert result.collect() == [(9, 8, 80)]


def test_masked_passage_search_joins_only_texts_needed_for_alignment(spark):
    words = PASSAGE.split()
    fragments = [" ".join(words[start : start + 45]) for start in range(0, 40, 5)]
    bodies = [*fragments, PASSAGE, replace_words(PASSAGE, 40), *[""] * 20]
    docs = make_documents(
        spark, [pad_with_random_text(seed, body) for seed, body in enumerate(bodies)]
    )
    original_with_excerpts = passages._with_excerpts
    text_counts = []

    def with_excerpts_spy(chains_df, texts, config):
        text_counts.append(texts.count())
        return original_with_excerpts(chains_df, texts, config)

    with patch.object(passages, "_with_excerpts", with_excerpts_spy):
        assert find_passages(docs).select("doc_id", "source_id").collect() == [(9, 8)]
    assert text_counts[0] == 30 and 2 <= text_counts[1] <= 10


def test_finds_source_when_all_its_seeds_occur_in_earlier_documents(spark):
    words = PASSAGE.split()
    fragments = [" ".join(words[start : start + 30]) for start in (50, 25, 0)]
    reordered = [
        f" {generate_text(seed, 3)} ".join(fragments) for seed in range(10, 14)
    ]
    bodies = [*reordered, PASSAGE, replace_words(PASSAGE, 40)]
    docs = make_documents(
        spark, [pad_with_random_text(seed, body) for seed, body in enumerate(bodies)]
    )
    result = (
        find_passages(docs).filter("doc_id >= 4").select("doc_id", "source_id", "words")
    )
    assert result.collect() == [(5, 4, 80)]


def test_alignment_extends_beyond_its_excerpt(spark):
    passage = generate_text(8, 400)
    words = passage.split()
    words[30::5] = ["changed"] * 74
    docs = make_documents(
        spark,
        [pad_with_random_text(0, passage), pad_with_random_text(1, " ".join(words))],
    )
    assert find_passages(docs).select("doc_id", "source_id", "words").collect() == [
        (1, 0, 400)
    ]


@pytest.mark.parametrize("texts", [[], [None, "too short"]])
def test_handles_empty_input_and_null_or_short_texts(spark, texts):
    assert remove_passages(make_documents(spark, texts)).count() == len(texts)


def test_query_removes_exact_duplicate_passages_and_preserves_unrelated_documents(
    spark, data_dir
):
    def extract_ngrams(text, n):
        words = text.lower().split()
        return set(zip(*(words[offset:] for offset in range(n))))

    result = collect_by_key(
        queries.without_repeated_passages(spark, data_dir), "doc_id"
    )
    seen_long_ngrams, seen_short_ngrams = set(), set()
    for doc_id, text in sorted(load_sample_texts(data_dir).items()):
        assert not extract_ngrams(result[doc_id].text, 50) & seen_long_ngrams
        assert (
            result[doc_id].text == text or extract_ngrams(text, 10) & seen_short_ngrams
        )
        seen_long_ngrams |= extract_ngrams(text, 50)
        seen_short_ngrams |= extract_ngrams(text, 10)
    assert 0 < sum(row.n_spans > 0 for row in result.values()) < len(result) / 3
