"""Predefined queries that apply each corpus operator to the tables in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
)

from patronage.llm.decontamination import find_leaks
from patronage.llm.language import LanguageModel
from patronage.llm.licences import scan_licences
from patronage.llm.mixing import (
    add_cyclic_weights,
    mix_sources,
    source_sizes,
    compute_source_targets,
    word_count,
)
from patronage.llm.passages import remove_passages
from patronage.llm.quality import QualityModel
from patronage.llm.repeats import remove_repeats
from patronage.llm.search import quantise, top_k
from patronage.llm.simhash import near_duplicate_groups
from patronage.llm.steps import with_broadcast_hint, materialise, text_bytes
from patronage.llm.token_counts import Vocabulary, count_tokens
from patronage.sources.tables import table_path

QUALITY_THRESHOLD = 0.7
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
MIX_WEIGHTS = (3, 1, 2)
MIX_SCALE = 1.5
MIX_MAX_RATE = 2
VECTOR_SCALE, QUERY_EVERY, NEIGHBOURS = 64, 20, 20


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(table_path(data_dir, table))


def standard_targets(docs: DataFrame, size: Column) -> DataFrame:
    """Compute source targets for the standard mix: 150% of the corpus, at most 2x per source."""
    sources = add_cyclic_weights(source_sizes(docs, size), MIX_WEIGHTS)
    return compute_source_targets(sources, MIX_SCALE, MIX_MAX_RATE)


def _in_fold(fold: int, num_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, holding out one of four folds from training."""
    docs = read(spark, data_dir, "documents")
    held_out = _in_fold(2, 4)
    model = QualityModel.fit(docs, read(spark, data_dir, "labels").filter(~held_out))
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def token_counts(
    spark: SparkSession, data_dir: str, vocab_path: str | None = None
) -> DataFrame:
    """Count subword tokens per document, by default using the vocabulary in ``TOKENIZER_DIR``."""
    path = vocab_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    counts = count_tokens(read(spark, data_dir, "documents"), Vocabulary.read(path))
    return counts.select("doc_id", "n_words", "n_tokens", "n_unknown")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix samples from each document."""
    docs = read(spark, data_dir, "documents")
    sizes = materialise(docs.select("doc_id", "source", word_count().alias("size")))
    targets = standard_targets(sizes, col("size"))
    # Add a placeholder copy 0 so that unsampled documents still appear in the output.
    copies = mix_sources(sizes, targets).unionByName(
        sizes.withColumn("copy_no", lit(0))
    )
    sampled = copies.groupBy(*sizes.columns).agg(
        (F.max("copy_no") * col("size")).alias("taken")
    )
    lookup = with_broadcast_hint(
        targets.withColumnRenamed("source", "origin"), row_bytes=256
    )
    return sampled.join(lookup, col("source").eqNullSafe(col("origin"))).select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of at least 50 words that have a near duplicate in an earlier document."""
    cleaned = remove_passages(read(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_spans", "n_removed", "text")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    groups = near_duplicate_groups(read(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", fingerprint_hex)


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences declared in each document."""
    return scan_licences(read(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out one of five folds from training."""
    docs = read(spark, data_dir, "documents")
    held_out = _in_fold(0, 5)
    predictions = LanguageModel.fit(docs.filter(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item, verbatim or with different values."""
    docs = read(spark, data_dir, "documents")
    leaks = find_leaks(docs, read(spark, data_dir, "benchmark"))
    leak_stats = leaks.groupBy("doc_id").agg(
        lit(True).alias("contaminated"),
        count("*").alias("n_passages"),
        F.sum("tokens").alias("matched_tokens"),
        bool_or("reparameterised").alias("reparameterised"),
    )
    return (
        docs.select("doc_id").join(leak_stats, "doc_id", "left").fillna(0).fillna(False)
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding, excluding itself."""
    vector = quantise(col("embedding"), VECTOR_SCALE).alias("vector")
    vectors = read(spark, data_dir, "embeddings").select("vec_id", vector)
    return top_k(vectors, vectors.filter(col("vec_id") % QUERY_EVERY == 0), NEIGHBOURS)


def without_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash each document after removing the 50-byte substrings found in earlier documents."""
    return remove_repeats(read(spark, data_dir, "documents")).select(
        "doc_id",
        length(text_bytes(col("text"))).cast("long").alias("n_bytes"),
        "n_removed",
        F.size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
