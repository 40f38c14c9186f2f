"""Tests for text counts against SQL and likelihood ratios against hand-computed values. Junk text is synthetic."""

import math

import pytest
from pyspark.sql import functions as F

from cohortstats.llm import jobs, statements
from cohortstats.llm.quality import LikelihoodRatio, evaluate_quality
from tests.llm.corpora import generate_text
from tests.support import assert_same_rows, run_sql, values


@pytest.mark.parametrize("tables", ["odd_corpus", "sample_dir"])
def test_counts_match_reference_sql(spark, tables, request):
    data_dir = request.getfixturevalue(tables)
    expected = run_sql(statements.TEXT_COUNTS_SQL, data_dir)
    assert_same_rows(
        jobs.quality_verdicts(spark, data_dir).select(expected.column_names), expected
    )


def test_score_is_mean_log_ratio_of_smoothed_counts(documents):
    ratio = LikelihoodRatio.fit(
        documents(["a b"]), documents(["a b", "a !", None]), smoothing=1
    )
    # "a" and its suffix have the same relative frequency in both corpora. The other four n-grams
    # occur only in the raw corpus, which is twice as large.
    expected = 4 * math.log((0 + 1) / (1 / 2 + 1)) / 6
    assert values(
        evaluate_quality(documents(["a !", ""]), ratio), "log_ratio"
    ) == pytest.approx([expected, 0])


def test_ngram_hash_collisions_are_not_counted_as_repeats(spark, documents):
    words_df = spark.range(300_000).selectExpr("concat('w', hex(xxhash64(id))) AS word")
    by_hash_df = words_df.groupBy(F.hash("word")).agg(
        F.min("word").alias("a"), F.max("word").alias("b")
    )
    _, a, b = by_hash_df.filter("a < b").first()
    docs = documents([f"{a} x y {b} x y", f"{a} x y {b} x y {a} x y"])
    assert values(
        evaluate_quality(docs, LikelihoodRatio((0.0,))), "n_repeat_words"
    ) == [0, 6]


def test_keeps_unseen_prose_and_rejects_junk(documents):
    def generate_junk(seed: object) -> str:
        return generate_text("fi", 80, seed).replace(" ", "!! ")

    clean_texts = [generate_text("fi", 80, seed) for seed in range(60)]
    raw_df = documents([*clean_texts, *map(generate_junk, range(100, 110))])
    test_df = documents(
        [
            generate_text("fi", 80, "new"),
            generate_text("fi", 8000, "new"),
            generate_junk("new"),
            generate_text("fi", 49),
            "a b c " * 20,
        ]
    )
    assert values(
        evaluate_quality(
            test_df, LikelihoodRatio.fit(documents(clean_texts[:25]), raw_df)
        ),
        "kept",
    ) == [1, 1, 0, 0, 0]
    assert values(
        evaluate_quality(test_df, LikelihoodRatio.fit(documents([]), raw_df)), "kept"
    ) == [1, 1, 1, 0, 0]


def test_quality_filter_tokenizes_each_text_only_once(spark, odd_corpus, capsys):
    scored_df = evaluate_quality(
        spark.read.parquet(f"{odd_corpus}/documents.parquet"), LikelihoodRatio((0.0,))
    )
    scored_df.filter("kept").explain()
    # One of the two split() calls splits the text into lines.
    assert capsys.readouterr().out.count("split(") == 2
