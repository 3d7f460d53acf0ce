"""Helpers for building small test corpora from synthetic words."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from patronage.frames import create_local_df

SYLLABLES = {
    "ka": "ka ki ko ru ma mi no shi tsu wa ya zen".split(),
    "el": "el lo ción que ña ar mente do es ú ga ier".split(),
    "ru": "ст ов на при ель ка жи ние то лю вы ом".split(),
}

# Column names that the operators use internally.
CLASHING_COLUMNS = """
    seed start end parts salt rate weight label size fingerprint text_hash ranges first rows kept
    score copy_no id window lowered n_removed component_id a.b
""".split()


def generate_text(seed: int, num_words: int, language: str = "ka") -> str:
    """Generate synthetic text. Texts generated from different seeds share no passage."""
    rng = random.Random(f"{language}{seed}")
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def replace_words(text: str, interval: int) -> str:
    """Replace one word in every ``interval`` words, leaving both ends of the text unchanged."""
    words = text.split()
    for position in range(interval - 1, len(words) - 5, interval):
        words[position] = f"changed{position}"
    return " ".join(words)


def make_documents(spark, texts) -> DataFrame:
    """Build a documents DataFrame from (id, text) pairs or plain texts, numbered from 0."""
    rows = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(texts)
    ]
    return create_local_df(spark, rows, "doc_id long, text string").coalesce(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("mine").alias(name) for name in CLASHING_COLUMNS))


def load_sample_texts(data_dir: str) -> dict[int, str]:
    table = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    return dict(zip(table["doc_id"], table["text"]))
