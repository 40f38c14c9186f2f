"""End-to-end pipeline tests, plus job and operator tests on edge-case and empty tables."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

import corpus_pipeline
from cohortstats.llm import byte_bpe, jobs
from cohortstats.llm.extraction import extract_main_text
from cohortstats.llm.language import LanguageModel, identify_language
from cohortstats.llm.licences import find_notices
from cohortstats.llm.quality import LikelihoodRatio, evaluate_quality
from cohortstats.llm.sanitisation import sanitise
from cohortstats.llm.sharding import record_size, shard_records
from cohortstats.sources.tables import read_table
from cohortstats.sources.workspace import stage
from tests.llm.corpora import make_edge_case_documents, generate_text, write_documents

JOBS = [
    jobs.document_languages,
    jobs.page_texts,
    jobs.personal_data,
    jobs.licence_notices,
    jobs.exact_copies,
    jobs.document_shards,
    jobs.token_round_trip,
    jobs.packed_pieces,
    jobs.near_copies,
    jobs.quality_verdicts,
]
CONFLICTING_COLUMNS = """row id key slot digest winner place count fingerprint text_hash group pieces ids start length score
    n_words spans sanitised shard kept notices _fields _blocks _salt _salts _text_key _revealing a.b""".split()


def with_conflicting_columns(docs):
    return docs.select("*", *[lit("mine").alias(name) for name in CONFLICTING_COLUMNS])


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    long_text = generate_text("pl", 3000, "long")
    # The email address is synthetic.
    extra_rows = [
        (400, long_text, "pl"),
        (401, f"{long_text} nie", "pl"),
        (402, f"{generate_text('fi', 60, 'mail')} ann@example.org", "fi"),
    ]
    data_dir = write_documents(tmp_path, [*make_edge_case_documents(), *extra_rows])
    source_df = docs = with_conflicting_columns(
        read_table(spark, data_dir, "documents")
    )
    outputs = {}
    for name, stage_fn in corpus_pipeline.PIPELINE_STAGES:
        docs = stage(stage_fn(spark, docs, data_dir))
        outputs[name] = docs.collect()
        assert name == "packing" or (
            docs.dtypes == source_df.dtypes and set(outputs[name][0][5:]) == {"mine"}
        )
    ids = {name: Counter(row.doc_id for row in rows) for name, rows in outputs.items()}

    assert {100, 101, 102, 103}.isdisjoint(ids["language_id"]) and ids[
        "language_id"
    ].keys() >= set(range(36))
    assert ids["language_id"] - ids["exact_dedup"] >= Counter(
        [1, 2, 2, *range(300, 325)]
    )
    assert 401 in ids["exact_dedup"] - ids["simhash_near_dedup"]
    assert (
        ids["pii"]
        == ids["simhash_near_dedup"]
        >= Counter([-5, 0, *range(2, 36), 200, 400, 402, None, None])
    )
    (redacted_row,) = set(outputs["pii"]) - set(outputs["simhash_near_dedup"])
    assert redacted_row.text.endswith(" [EMAIL]") and redacted_row.n_chars == len(
        redacted_row.text
    )

    assert (
        Counter(row.doc_id for row in outputs["packing"] if row.start == 0)
        == ids["pii"]
    )
    (tokens,) = (
        np.frombuffer(row.ids, "<u4").tolist()
        for row in outputs["packing"]
        if row.doc_id == 402
    )
    assert (
        Tokenizer.from_file(jobs.tokenizer_file(jobs.PACKING_TOKENIZER)).decode(
            tokens[:-1]
        )
        == redacted_row.text
    )


@pytest.mark.parametrize("job", [*JOBS, corpus_pipeline.run])
def test_empty_input_returns_no_rows(spark, job, empty_corpus):
    assert job(spark, empty_corpus).collect() == []


@pytest.mark.parametrize(
    "job", [jobs.document_languages, jobs.personal_data, jobs.token_round_trip]
)
def test_returns_one_row_per_edge_case_document(spark, job, odd_corpus):
    rows = job(spark, odd_corpus).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        doc_id for doc_id, *_ in make_edge_case_documents()
    )
    assert all(value is not None for row in rows for value in row[1:])


def test_extracts_text_from_edge_case_pages(spark, odd_corpus):
    actual = [
        (row.page_id, row.text, row.n_chars)
        for row in jobs.page_texts(spark, odd_corpus).collect()
    ]
    assert actual == [
        (1, "", 0),
        (None, "", 0),
        (3, "Fish & 😀", 8),
        (3, "Fish & 😀", 8),
    ]


def test_operators_overwrite_only_their_output_columns(documents, tmp_path):
    docs = with_conflicting_columns(documents(["some text", None]))
    model = byte_bpe.build_sentencepiece_model([bytes([byte]) for byte in range(256)])
    results = {
        "score n_words": identify_language(docs, LanguageModel((), {}, None)),
        "": extract_main_text(docs, True, html="text"),
        "sanitised spans": sanitise(docs),
        "n_words notices": find_notices(docs),
        "shard": shard_records(docs, col("doc_id"), record_size(), 2, str(tmp_path)),
        "ids": byte_bpe.encode(docs, model),
        "n_words kept": evaluate_quality(docs, LikelihoodRatio((0.0,))),
    }
    for output_columns, result_df in results.items():
        row, _ = result_df.collect()
        assert len(set(result_df.columns)) == len(result_df.columns)
        assert {name for name in CONFLICTING_COLUMNS if row[name] != "mine"} == set(
            output_columns.split()
        )


@pytest.mark.parametrize(
    "job, absent",
    [
        (jobs.exact_copies, "Python|Arrow|Pandas"),
        (jobs.quality_verdicts, "Python|Arrow|Pandas|Exchange"),
        (jobs.page_texts, "Exchange"),
        (jobs.licence_notices, "Exchange"),
        (jobs.token_round_trip, "Exchange"),
    ],
)
def test_physical_plans_have_no_unexpected_python_udfs_or_shuffles(
    spark, job, absent, odd_corpus, capsys
):
    job(spark, odd_corpus).explain()
    assert not re.search(absent, capsys.readouterr().out)
