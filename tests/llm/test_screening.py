"""Screening drops only chains that cannot form a passage, before their text is fetched."""

import random
from unittest.mock import patch

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from patronage.llm import chaining, passages, screening
from patronage.llm.chaining import Match, align, edit_cost_for_similarity
from tests.llm.corpus import make_documents, replace_words, generate_text


@settings(deadline=None, max_examples=1000)
@given(
    st.integers(),
    st.floats(0, 1),
    st.integers(0, 20),
    st.sampled_from([0.5, 0.7, 0.8, 1]),
)
def test_alignment_never_exceeds_extension_bound(
    seed, edit_rate, prefix_length, similarity
):
    rng = random.Random(seed)
    edit_cost = edit_cost_for_similarity(similarity)
    source = rng.choices(range(1, 200), k=60)
    words = []
    for word in source[:prefix_length]:
        replacement = rng.choices(range(1, 200), k=rng.randint(0, 2))
        words += replacement if rng.random() < edit_rate else [word]
    words += rng.choices(range(1, 200), k=60)
    flanks = (
        words[: screening.FLANK_WORDS],
        source[: screening._source_flank_width(edit_cost)],
    )
    (bound,) = screening.max_extension_words(
        *(np.array([flank]) for flank in flanks), edit_cost
    )
    (alignment,) = align(
        [255] * 5 + words, [255] * 5 + source, [Match(0, 0, 5)], similarity
    )
    assert alignment.words <= 5 + bound


def test_excerpt_fetch_skips_boilerplate_and_runs_in_batches(spark, monkeypatch):
    monkeypatch.setattr(passages, "MIN_TURN_BYTES", 1)
    boilerplate_texts = [
        f"{generate_text(10 + n, 20)} {generate_text(1, 8)} {generate_text(50 + n, 20)}"
        for n in range(20)
    ]
    originals = [generate_text(100 + n, 60) for n in range(8)]
    docs_df = make_documents(
        spark,
        [
            *originals,
            *(replace_words(text, 9) for text in originals),
            *boilerplate_texts,
        ],
    )
    original_fetch = passages._with_excerpts
    batch_sizes = []

    def fetch_spy(chains_df, *args):
        batch_sizes.append(chains_df.count())
        return original_fetch(chains_df, *args)

    with patch.object(passages, "_with_excerpts", fetch_spy):
        actual = (
            passages.find_passages(docs_df)
            .select("source_id", "doc_id", "words")
            .collect()
        )
    assert sorted(actual) == [(n, n + 8, 60) for n in range(8)]
    assert max(batch_sizes) < sum(batch_sizes) == 8


def test_extracts_flanks_from_sketches_under_a_third_of_text_size():
    words = generate_text(0, 200).split()
    texts = [
        " ".join(words).encode(),
        b"",
        ("\n " + "\t".join(words[7:18])).upper().encode(),
    ]
    (sketches,) = screening._build_sketches(
        pa.record_batch([[0, 1, 2], texts], ["doc_id", "text"])
    )
    assert 3 * sum(map(len, sketches[1] + sketches[2])) < sum(map(len, texts))

    span_length = len(" ".join(words[10:15]))
    offsets = len(" ".join(words[:10])) + 1, 900, len(" ".join(words[7:10])) + 3
    packed_spans = [[offset << 32 | span_length] for offset in offsets]
    batch = pa.record_batch(
        [*sketches, packed_spans], ["doc_id", "symbols", "openings", "places"]
    )
    ((_, _, counts, digests, flanks),) = screening._extract_flanks(batch, 4)
    symbols = sketches[1][0]
    assert counts.tolist() == [5, 0, 5] and digests[0] == digests[2] != digests[1]
    assert flanks[:2] == [symbols[9:5:-1] + symbols[15:19], bytes(8)]
    assert flanks[2] == symbols[9:6:-1] + bytes(1) + symbols[15:18] + bytes(1)


def test_detects_divergence_despite_single_shared_word():
    words, source = ([*range(10), *range(start, start + 40)] for start in (100, 200))
    words[13] = source[15] = 0
    assert chaining._parted(words, source, 10, 10, edit_cost_for_similarity(0.8))
    words[11:16] = source[11:16]
    assert not chaining._parted(words, source, 10, 10, edit_cost_for_similarity(0.8))
