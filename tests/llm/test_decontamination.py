"""Tests for benchmark decontamination. All questions and names are fictional."""

import pandas as pd
import pytest

from patronage.frames import create_local_df
from patronage.llm import queries
from patronage.llm.decontamination import drop_leaks, find_leaks
from patronage.llm.templates import LITERAL, NAME, NUMBER, UNIT, tokenise
from tests.helpers import collect_by_key
from tests.llm.corpus import (
    make_documents,
    generate_text,
    load_sample_texts,
    with_clashing_columns,
)

QUESTION_TEMPLATE = (
    "{} buys {} {} of flour at the market and gives {} {} of it to {}. "
    "How much flour does {} carry home after meeting {}?"
).format
BENCHMARK_ITEM = QUESTION_TEMPLATE(
    "Tamsin", "12", "kg", "3.5", "kg", "Orrin", "Tamsin", "Orrin"
)
SHORT_ITEM = "Why does warm bread go stale?"


def items(spark, rows):
    return with_clashing_columns(
        create_local_df(spark, rows, "item_id long, text string")
    )


def test_tokenise_assigns_slot_types():
    tokens = tokenise(["The baker Élodie paid $1,200.50 for two 5kg SACKS", "", "小麦"])
    expected_types = [
        LITERAL,
        LITERAL,
        NAME,
        LITERAL,
        UNIT,
        NUMBER,
        LITERAL,
        NUMBER,
        NUMBER,
        UNIT,
        LITERAL,
    ]
    assert tokens.types.tolist() == [*expected_types, LITERAL, LITERAL]
    assert tokens.owners.tolist() == [0] * 11 + [2] * 2
    assert len(set(tokenise(["Straße", "STRASSE"]).values)) == 1


def test_detects_copies_and_consistently_reparameterised_variants(spark):
    copies = [
        BENCHMARK_ITEM,
        BENCHMARK_ITEM.upper(),
        BENCHMARK_ITEM.lower(),
        BENCHMARK_ITEM.replace("of it", "of that"),
        SHORT_ITEM,
    ]
    variants = [
        QUESTION_TEMPLATE(
            "Bexley", "forty", "pounds", "7", "pounds", "Ula", "Bexley", "Ula"
        ),
        QUESTION_TEMPLATE("Tamsin", "9", "kg", "9", "kg", "Orrin", "Tamsin", "Orrin"),
    ]
    clean = [
        QUESTION_TEMPLATE("Bexley", "40", "g", "7", "g", "Ula", "Ula", "Bexley"),
        QUESTION_TEMPLATE("Bexley", "40", "g", "7", "miles", "Ula", "Bexley", "Ula"),
        "of flour at the market and gives 3.5 kg of",
        "too short",
        "",
    ]
    texts = [
        f"{generate_text(1, 20)} {text} {generate_text(2, 20)}"
        for text in copies + variants + clean
    ]
    benchmark = items(spark, [(1, BENCHMARK_ITEM), (2, SHORT_ITEM), (3, "too short")])
    leaks = collect_by_key(
        find_leaks(make_documents(spark, texts), benchmark), "doc_id"
    )
    assert {i: (row.item_ids, row.reparameterised) for i, row in leaks.items()} == {
        **dict.fromkeys(range(4), ([1], False)),
        4: ([2], False),
        **dict.fromkeys((5, 6), ([1], True)),
    }
    assert (leaks[0].first_token, leaks[0].tokens) == (20, len(BENCHMARK_ITEM.split()))


def test_items_sharing_a_template_are_matched_independently(spark, either_join):
    format_item = "{} buys {} {unit} of flour at the market and gives {} {unit} of it to {}".format
    rows = [
        (0, format_item("Tamsin", 12, 12, "Orrin", unit="kg")),
        (1, format_item("Tamsin", 12, 3, "Orrin", unit="kg")),
        (2, format_item("Wren", 9, 4, "Ilo", unit="cups")),
    ]
    texts = [
        format_item("Bexley", 40, 7, "Ula", unit="pounds"),
        format_item("Bexley", 40, 40, "Ula", unit="pounds"),
        rows[2][1],
        format_item("Bexley", 40, 7, "Ula", unit="pounds").replace(
            "7 pounds", "7 miles"
        ),
    ]
    leaks_df = find_leaks(make_documents(spark, texts), items(spark, rows))
    assert sorted(
        leaks_df.select("doc_id", "item_ids", "reparameterised").collect()
    ) == [
        (0, [1], True),
        (1, [0], True),
        (2, [2], False),
    ]


def test_drop_leaks_handles_edge_cases(spark):
    head, tail = SHORT_ITEM[:13], SHORT_ITEM[13:]
    contaminated = [
        (1, BENCHMARK_ITEM),
        (1, BENCHMARK_ITEM),
        (None, SHORT_ITEM),
        (2, f"{generate_text(3, 200_000)} {BENCHMARK_ITEM}"),
    ]
    clean = [
        (1, "another text"),
        (None, "no id"),
        (3, None),
        (4, ""),
        (5, head),
        (6, tail),
    ]
    docs = with_clashing_columns(make_documents(spark, contaminated + clean)).coalesce(
        1
    )
    clean_df = drop_leaks(
        docs,
        items(
            spark,
            [
                (1, BENCHMARK_ITEM),
                (1, BENCHMARK_ITEM),
                (None, SHORT_ITEM),
                (2, None),
                (3, ""),
            ],
        ),
    )
    assert clean_df.columns == docs.columns
    assert sorted((row[:2] for row in clean_df.collect()), key=repr) == sorted(
        clean, key=repr
    )


@pytest.mark.parametrize(
    ("texts", "rows"), [([], [(1, BENCHMARK_ITEM)]), ([BENCHMARK_ITEM], [])]
)
def test_drop_leaks_handles_empty_tables(spark, texts, rows):
    assert drop_leaks(make_documents(spark, texts), items(spark, rows)).count() == len(
        texts
    )


def test_benchmark_leaks_query_matches_substring_search(spark, data_dir):
    passages = (
        pd.read_parquet(f"{data_dir}/benchmark.parquet").text.str.casefold().tolist()
    )
    casefolded = {
        doc_id: text.casefold() for doc_id, text in load_sample_texts(data_dir).items()
    }
    expected = {
        i: any(passage in text for passage in passages)
        for i, text in casefolded.items()
    }
    result = queries.benchmark_leaks(spark, data_dir).select("doc_id", "contaminated")
    assert dict(result.collect()) == expected
    assert any(expected.values())
