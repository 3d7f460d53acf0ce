"""Tests for token counting against a greedy longest-match reference."""

import base64
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from patronage.llm import queries
from patronage.llm.token_counts import PieceAutomaton, Vocabulary, count_tokens
from tests.llm.corpus import make_documents, load_sample_texts, with_clashing_columns

VOCABULARY_STRATEGY = st.frozensets(
    st.text("abc", max_size=4).map(str.encode), max_size=14
)


def count_greedy_tokens(word, vocabulary):
    count = 0
    while word:
        pieces = vocabulary.continuing if count else vocabulary.opening
        match_lengths = [
            length
            for length in range(bool(count), len(word) + 1)
            if word[:length] in pieces
        ]
        if not match_lengths:
            return 0
        word, count = word[match_lengths[-1] :], count + 1
    return count


@settings(max_examples=500, deadline=None)
@given(
    VOCABULARY_STRATEGY,
    VOCABULARY_STRATEGY,
    st.booleans(),
    st.lists(st.text("abc", min_size=1, max_size=12)),
)
def test_automaton_matches_greedy_token_count(
    initial_pieces, continuation_pieces, include_alphabet, words
):
    alphabet = {b"a", b"b", b"c"} if include_alphabet else set()
    vocabulary = Vocabulary(initial_pieces, continuation_pieces | alphabet)
    automaton = PieceAutomaton(vocabulary)
    for word in map(str.encode, words):
        assert automaton.pieces(word) == count_greedy_tokens(word, vocabulary)


def test_reads_wordpiece_and_tiktoken_vocabularies(tmp_path):
    (tmp_path / "vocab.txt").write_text("un\n##able\n##\n\né\n", encoding="utf-8")
    assert Vocabulary.read(f"{tmp_path}/vocab.txt") == (
        {b"un", b"##", "é".encode()},
        {b"able"},
    )
    rank_lines = (
        base64.b64encode(piece) + b" 1\n" for piece in (b" ", b" un", b"able")
    )
    (tmp_path / "v.tiktoken").write_bytes(b"".join(rank_lines))
    assert Vocabulary.read(f"{tmp_path}/v.tiktoken") == ({b"", b"un"}, {b"able"})


def test_count_tokens_handles_edge_case_rows(spark):
    vocabulary = Vocabulary.of_word_pieces(
        ["a", "abcdx", "##b", "##c", "##cdy", "##dz"]
    )
    cases = [
        ((1, "abcdz"), (1, 4, 0)),
        ((1, "abcdz"), (1, 4, 0)),
        ((2, " abcdx\tabcd\n##b "), (3, 3, 2)),
        ((3, None), (0, 0, 0)),
        ((None, ""), (0, 0, 0)),
        ((4, "a" + "b" * 1_000_000), (1, 1_000_001, 0)),
    ]
    docs_df = with_clashing_columns(make_documents(spark, [row for row, _ in cases]))
    counts_df = count_tokens(docs_df.withColumn("n_words", docs_df.size), vocabulary)
    actual = counts_df.select("n_words", "n_tokens", "n_unknown").collect()
    assert actual == [counts for _, counts in cases]
    assert count_tokens(docs_df.limit(0), vocabulary).collect() == []


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a vocabulary file")
def test_token_counts_query_matches_greedy_reference(spark, data_dir):
    vocabulary = Vocabulary.read(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE)
    )
    words_by_doc = {
        doc_id: text.encode().split()
        for doc_id, text in load_sample_texts(data_dir).items()
    }
    tokens_per_word = {
        word: count_greedy_tokens(word, vocabulary)
        for word in set().union(*words_by_doc.values())
    }
    expected = [
        (i, len(words), sum(map(tokens_per_word.get, words)), 0)
        for i, words in sorted(words_by_doc.items())
    ]
    assert sorted(queries.token_counts(spark, data_dir).collect()) == expected
