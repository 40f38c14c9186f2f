"""Shared table fixtures for the corpus operator tests."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    make_edge_case_documents,
    write_documents,
)


def _write_side_tables(corpus_dir, labels: list[tuple], pages: list[tuple]) -> None:
    schemas = {
        "labels": pa.schema([("doc_id", "int64"), ("quality", "int32")]),
        "pages": pa.schema(
            [("page_id", "int64"), ("url", "string"), ("html", "string")]
        ),
    }
    for (name, schema), rows in zip(schemas.items(), (labels, pages)):
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(table, corpus_dir / f"{name}.parquet")


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("odd-corpus")
    labels = [
        *((doc_id, 1) for doc_id in range(0, 36, 2)),
        (0, 1),
        (3, None),
        (None, 1),
        (999, 1),
        (105, 0),
    ]
    page = (
        3,
        "https://example.org/",
        "<nav><a href=/>Home</a></nav><article><p>Fish &amp; 😀</article>",
    )
    _write_side_tables(
        corpus_dir, labels, [(1, None, None), (None, "", ""), page, page]
    )
    return write_documents(corpus_dir, make_edge_case_documents())


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("empty-corpus")
    _write_side_tables(corpus_dir, [], [])
    return write_documents(corpus_dir, [])


@pytest.fixture(scope="session")
def documents(spark):
    """Return a factory that builds a DataFrame from ``(doc_id, text)`` tuples, or from texts with sequential ids."""

    def make_documents_df(texts):
        rows = [
            text if isinstance(text, tuple) else (doc_id, text)
            for doc_id, text in enumerate(texts)
        ]
        columns = [
            pa.array([row[i] for row in rows], DOCUMENTS_SCHEMA[i].type)
            for i in range(len(rows[0]) if rows else 2)
        ]
        return spark.createDataFrame(
            pa.table(columns, DOCUMENTS_SCHEMA.names[: len(columns)])
        ).coalesce(2)

    return make_documents_df
