"""Tests that corpus queries match their reference SQL, including on edge cases."""

import math

import pyarrow as pa
import pytest

from patronage.llm import queries, queries_sql
from tests.awkward import write_tables
from tests.helpers import assert_same_table, run_sql
from tests.llm.corpus import generate_text

STATEMENTS = {
    queries.nearest_vectors: queries_sql.NEAREST_VECTORS_SQL,
    queries.without_repeated_bytes: queries_sql.WITHOUT_REPEATED_BYTES_SQL,
}


@pytest.fixture(scope="module")
def awkward_corpus(tmp_path_factory):
    shared = generate_text(1, 20, "ru")
    texts = [
        None,
        "",
        "a" * 49,
        "a" * 50,
        "a" * 120,
        f"é{shared}д",
        f"©{shared}б и {shared}",
    ]
    invalid_vectors = [None, [1.0, None], [math.nan, 1.0], [math.inf, 0.0]]
    vectors = invalid_vectors + [[i % 3 / 7, -0.3] for i in range(45)]
    tables = {
        "documents": pa.table({"doc_id": range(len(texts)), "text": texts}),
        "embeddings": pa.table({"vec_id": range(len(vectors)), "embedding": vectors}),
    }
    return write_tables(tmp_path_factory.mktemp("corpus"), tables)


@pytest.mark.usefixtures("either_join")
@pytest.mark.parametrize("query", STATEMENTS)
def test_query_matches_sql_on_edge_case_rows(spark, awkward_corpus, query):
    assert_same_table(
        query(spark, awkward_corpus), run_sql(awkward_corpus, STATEMENTS[query])
    )


@pytest.mark.parametrize("query", STATEMENTS)
def test_query_matches_sql_on_sample_tables(spark, data_dir, query):
    assert_same_table(query(spark, data_dir), run_sql(data_dir, STATEMENTS[query]))
