"""Tests for exact deduplication against reference SQL, and for heavy-hitter digest detection."""

import pytest
from pyspark.sql.functions import col

from cohortstats.llm import jobs, statements
from cohortstats.llm.exact_dedup import drop_copies, find_heavy_hitters, mark_copies
from cohortstats.sources.tables import read_table
from tests.support import assert_same_rows, run_sql


def test_job_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        jobs.exact_copies(spark, sample_dir),
        run_sql(statements.EXACT_DUPLICATES_SQL, sample_dir),
    )


@pytest.mark.parametrize("counters", [8, None])
def test_deduplicates_edge_cases_with_small_and_default_counter_limits(
    spark, odd_corpus, counters
):
    docs = read_table(spark, odd_corpus, "documents")
    assert_same_rows(
        mark_copies(docs, counters=counters),
        run_sql(statements.EXACT_DUPLICATES_SQL, odd_corpus),
    )
    expected_ids = run_sql(
        f"SELECT doc_id FROM ({statements.EXACT_DUPLICATES_SQL}) WHERE kept", odd_corpus
    )
    assert_same_rows(
        drop_copies(docs, counters=counters).select("doc_id"), expected_ids
    )


def test_finds_heavy_hitters_with_exact_counts_using_few_counters(spark):
    digest_expr = "CASE WHEN id % 3 = 1 THEN 'third' WHEN id % 6 = 2 THEN 'sixth' ELSE string(id) END AS digest"
    heavy_hitters_df = find_heavy_hitters(
        spark.range(0, 30_000, 1, 5).selectExpr("id", digest_expr),
        col("id"),
        counters=64,
    )
    assert sorted(map(tuple, heavy_hitters_df.collect())) == [
        ("sixth", 5000, 2),
        ("third", 10_000, 1),
    ]
