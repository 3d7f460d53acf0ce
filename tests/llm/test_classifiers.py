"""Tests for the quality classifier and language identification, evaluated on held-out rows."""

import zlib

import pandas as pd
import pytest
from pyspark.sql.functions import col

from patronage.frames import create_local_df
from patronage.llm import queries
from patronage.llm.language import LanguageModel
from patronage.llm.quality import QualityModel, TrainingConfig, bag_of_features
from patronage.llm.samples import Stratum, stratified_sample
from tests.llm.corpus import (
    SYLLABLES,
    make_documents,
    generate_text,
    with_clashing_columns,
)

LABELLED_SCHEMA = "doc_id long, text string, lang string"


def make_low_quality_text(seed):
    """Generate low-quality text: uppercase with exclamation marks, or a single repeated word."""
    words = generate_text(seed, 40).split()
    return "!! ".join(words).upper() if seed % 2 else " ".join(words[:1] * 40)


def assign_folds(doc_ids, num_folds):
    return doc_ids.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % num_folds)


def test_stratified_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = make_documents(
        spark, [generate_text(seed, 10 if seed % 10 else 100) for seed in range(600)]
    )
    labels = docs.select("doc_id", (col("doc_id") % 10 > 0).cast("int").alias("label"))
    majority, minority = sample = stratified_sample(docs, labels, 30, 5000, seed=1)
    assert (
        majority.label,
        majority.population,
        minority.label,
        minority.population,
    ) == (1, 540, 0, 60)
    assert 15 <= len(majority.texts) <= 30
    assert 4000 < len("".join(minority.texts)) <= 5000
    assert (
        stratified_sample(docs.union(docs).repartition(5), labels, 30, 5000, seed=1)
        == sample
    )


def test_quality_model_scores_unseen_texts_and_edge_cases(spark):
    good = [generate_text(seed, 40) for seed in range(60)]
    bad = [make_low_quality_text(seed) for seed in range(60)]
    sample = [Stratum(1, 3, good), Stratum(0, 1, bad)]
    model = QualityModel.from_sample(sample, TrainingConfig(steps=2000))
    texts = [
        generate_text(100, 40),
        generate_text(101, 200_000),
        make_low_quality_text(102),
        make_low_quality_text(103),
        "x",
        "",
        None,
    ]
    docs = with_clashing_columns(
        make_documents(spark, [*texts, (None, texts[0]), (0, texts[0])])
    )
    scores = [row.score for row in model.score(docs).collect()]
    assert min(scores[:2]) > 0.9 and max(scores[2:4]) < 0.3
    assert scores[5] == scores[6] and scores[0] == scores[7] == scores[8]
    for text, score in zip(texts, scores):
        buckets, weights = bag_of_features(text or "")
        exp_logits = 2.718281828 ** (
            model.output @ (weights @ model.embeddings[buckets]) + model.bias
        )
        assert score == pytest.approx(exp_logits[1] / exp_logits.sum(), abs=1e-4)


def test_quality_model_handles_invalid_labels_and_empty_input(spark):
    docs = make_documents(spark, ["some text", None])
    labels = create_local_df(
        spark, [(0, None), (0, 7), (1, 1), (None, 0)], "doc_id long, quality int"
    )
    model = QualityModel.fit(with_clashing_columns(docs), labels)
    assert [row.score for row in model.score(docs).collect()] == [0.5, 0.5]
    assert (
        QualityModel.fit(docs.limit(0), labels.limit(0)).score(docs.limit(0)).collect()
        == []
    )


def test_quality_scores_query_has_high_held_out_recall(spark, data_dir):
    result = queries.quality_scores(spark, data_dir).toPandas()
    assert (result.held_out == (assign_folds(result.doc_id, 4) == 2)).all()
    assert (result.predicted == (result.score >= 0.7)).all()
    held_out = result.query("held_out").merge(
        pd.read_parquet(f"{data_dir}/labels.parquet")
    )
    recall = (held_out.predicted == held_out.quality).groupby(held_out.quality).mean()
    assert recall.min() >= 0.9


def test_language_model_handles_unseen_texts_and_edge_cases(spark):
    languages = list(SYLLABLES)
    rows = [
        (seed, generate_text(seed, 150, languages[seed % 3]), languages[seed % 3])
        for seed in range(60)
    ]
    rows += [
        (60, None, "xx"),
        (61, "12 34", "yy"),
        (62, generate_text(62, 50), None),
        (None, "a", "zz"),
    ]
    model = LanguageModel.fit(
        with_clashing_columns(create_local_df(spark, rows, LABELLED_SCHEMA))
    )
    assert set(model.dictionaries) == set(languages)

    identifiable = [
        (generate_text(100, num_words, lang), lang)
        for lang in languages
        for num_words in (12, 60_000)
    ]
    identifiable.append(
        (generate_text(101, 30, "ru").upper().replace(" ", "!! "), "ru")
    )
    # Text in an unseen script compresses equally well with every dictionary.
    ambiguous = ["γλώσσα που κανείς δεν ξέρει εδώ", "", None, "12 + 7 = 19 …"]
    docs = with_clashing_columns(
        make_documents(spark, [text for text, _ in identifiable] + ambiguous)
    )
    predictions = (
        model.identify(docs).select("lang_pred", "rejected", "score").collect()
    )
    assert [row[:2] for row in predictions[: len(identifiable)]] == [
        (lang, False) for _, lang in identifiable
    ]
    assert predictions[len(identifiable)][:2] == (next(iter(model.dictionaries)), True)
    assert predictions[len(identifiable) + 1 :] == [("und", True, 0)] * 3

    accepted_df = model.drop_rejected(docs.union(docs))
    assert (accepted_df.columns, accepted_df.count()) == (
        docs.columns,
        2 * len(identifiable),
    )


@pytest.mark.parametrize(
    ("lang", "verdict"), [("ka", ("ka", 1, False)), (None, ("und", 0, True))]
)
def test_language_model_handles_zero_or_one_language(spark, lang, verdict):
    docs = create_local_df(spark, [(1, "ka", lang)], LABELLED_SCHEMA)
    model = LanguageModel.fit(docs)
    assert model.identify(docs).first()[3:] == verdict
    assert model.identify(docs.limit(0)).collect() == []


def test_document_languages_query_has_high_held_out_accuracy(spark, data_dir):
    result = queries.document_languages(spark, data_dir).toPandas()
    assert (result.held_out == (assign_folds(result.doc_id, 5) == 0)).all()
    held_out = result.query("held_out").merge(
        pd.read_parquet(f"{data_dir}/documents.parquet")
    )
    assert (held_out.lang_pred == held_out.lang).mean() >= 0.98
    assert result.rejected.mean() <= 0.005
