"""Quality filters: heuristics for short or repetitive text, and a likelihood ratio against trusted text.

The ratio follows Xie et al., "Data selection for language models via importance resampling" (2023).
Unigrams, bigrams and two-character word suffixes, which capture punctuation, are hashed into buckets.
One multinomial over the buckets is fitted on trusted text and another on the raw corpus. A document's
score is the mean log ratio of its n-grams.

This module uses only built-in functions. Spark interprets the lambdas of higher-order array functions,
so each word is hashed once and later passes operate on the numeric hashes.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_remove,
    bitwise_not,
    col,
    concat,
    concat_ws,
    explode_outer,
    flatten,
    forall,
    greatest,
    least,
    lit,
    regexp_count,
    regexp_replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from cohortstats.functions.columns import nested_literal
from cohortstats.llm.texts import (
    evaluate_once,
    text_or_empty,
    unique_column_name,
    with_struct_fields,
)

_WINDOW_WORDS = 3


def _words(text: Column) -> Column:
    """Split text on ASCII whitespace. Splitting on a literal character is much cheaper than on a regex."""
    return array_remove(split(regexp_replace(text, r"[\t-\r]", " "), " "), "")


def _slice_from(items: Column, offset: int) -> Column:
    return F.slice(items, offset + 1, size(items))


def _hashes(words: Column) -> Column:
    return transform(words, lambda word: F.hash(word))


def _extend_ngram_hashes(ngrams: Column, hashes: Column, length: int) -> Column:
    """Extend the hash of each n-gram of the given length with the next word, if there is one."""
    return zip_with(
        ngrams, _slice_from(hashes, length), lambda ngram, word: F.hash(ngram, word)
    )


def _ngrams(words: Column, hashes: Column, bigrams: Column) -> Column:
    return concat(
        hashes,
        bigrams,
        transform(words, lambda word: bitwise_not(F.hash(substring(word, -2, 2)))),
    )


def _adjacent_equal_pairs(
    items: Column, is_equal: Callable[[Column, Column], Column]
) -> Column:
    """Return the adjacent pairs in a sorted array that satisfy ``is_equal``, as two-element arrays."""
    return array_compact(
        zip_with(
            items,
            _slice_from(items, 1),
            lambda a, b: when(is_equal(a, b), F.array(a, b)),
        )
    )


def _window_codes(hashes: Column, bigrams: Column) -> Column:
    """Return sorted trigram codes, each with the hash in the high 32 bits and the position in the low 32 bits."""
    trigrams = F.slice(
        _extend_ngram_hashes(bigrams, hashes, 2), 1, greatest(size(hashes) - 2, lit(0))
    )
    return sort_array(
        transform(
            trigrams, lambda code, pos: shiftleft(code.cast("long"), 32).bitwiseOR(pos)
        )
    )


def _count_repeated_words(words: Column, candidates: Column) -> Column:
    """Count the words covered by repeated trigrams, given the adjacent trigram codes with equal hashes.

    Candidates are compared by text, so the count is exact. They are sorted by text only on a hash collision.
    """

    def get_position(code: Column) -> Column:
        return code.bitwiseAND(2**31 - 1).cast("int")

    def get_trigram(code: Column) -> Column:
        return F.slice(words, get_position(code) + 1, _WINDOW_WORDS)

    def attach_words(code: Column) -> Column:
        return struct(get_trigram(code).alias("words"), code.alias("code"))

    def count_covered_words(starts: Column) -> Column:
        lengths = zip_with(
            starts,
            _slice_from(starts, 1),
            lambda pos, next_pos: least(next_pos - pos, lit(_WINDOW_WORDS)),
        )
        return aggregate(lengths, lit(0), lambda acc, length: acc + length)

    codes = array_distinct(flatten(candidates))
    text_matches = evaluate_once(
        sort_array(transform(codes, attach_words)),
        lambda trigrams: flatten(
            _adjacent_equal_pairs(trigrams, lambda a, b: a["words"] == b["words"])
        )["code"],
    )
    duplicates = when(
        forall(candidates, lambda pair: get_trigram(pair[0]) == get_trigram(pair[1])),
        codes,
    ).otherwise(text_matches)
    return evaluate_once(
        sort_array(transform(duplicates, get_position)), count_covered_words
    )


def bucket_counts(docs: DataFrame, bits: int, text: str = "text") -> list[int]:
    """Count the corpus n-grams in each of 2 ** ``bits`` hash buckets. Each task shuffles one row per bucket."""
    words, hashes = col("words"), col("hashes")
    counts_df = (
        docs.select(_words(text_or_empty(text)).alias("words"))
        .withColumn("hashes", _hashes(words))
        .select(
            _ngrams(words, hashes, _extend_ngram_hashes(hashes, hashes, 1)).alias(
                "ngrams"
            )
        )
        # A plain explode would make the optimiser compute the array a second time, to filter out empty ones.
        .select(explode_outer("ngrams").alias("ngram"))
        .groupBy(col("ngram").bitwiseAND(2**bits - 1))
        .count()
    )
    counts = dict(counts_df.collect())
    return [counts.get(bucket, 0) for bucket in range(2**bits)]


@dataclass(frozen=True)
class LikelihoodRatio:
    """Per-bucket log-likelihood ratios of trusted text to the raw corpus."""

    weights: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        trusted: DataFrame,
        raw: DataFrame,
        text: str = "text",
        bits: int = 13,
        smoothing: float = 5.0,
    ) -> "LikelihoodRatio":
        """Fit both multinomials over 2 ** ``bits`` buckets, using all rows.

        ``smoothing`` is a pseudocount added to each trusted bucket, and proportionally to each raw one,
        so buckets that are rare in both get near-zero weight. If either input has no text, all weights are 0.
        """
        trusted_counts, raw_counts = (
            bucket_counts(docs, bits, text) for docs in (trusted, raw)
        )
        if not any(trusted_counts) or not any(raw_counts):
            return cls((0.0,) * 2**bits)
        scale = sum(trusted_counts) / sum(raw_counts)
        return cls(
            tuple(
                math.log((t + smoothing) / (r * scale + smoothing))
                for t, r in zip(trusted_counts, raw_counts)
            )
        )

    def score(self, ngrams: Column) -> Column:
        """Return the mean weight of an array of hashed n-grams in nats, or 0 if it is empty."""
        weights = nested_literal(self.weights, "array<double>")
        mask = len(self.weights) - 1
        total = aggregate(
            ngrams, lit(0.0), lambda acc, ngram: acc + weights[ngram.bitwiseAND(mask)]
        )
        return total / greatest(size(ngrams), lit(1))


def evaluate_quality(
    docs: DataFrame,
    ratio: LikelihoodRatio,
    text: str = "text",
    min_words: int = 50,
    max_repeated_percent: int = 50,
    min_log_ratio: float = -0.2,
) -> DataFrame:
    """Add text metrics, ``log_ratio``, and the ``base_failed`` and ``kept`` flags, without a shuffle.

    Words are delimited by ASCII whitespace. The metrics are ``n_words``, ``word_chars`` (code points in
    words), ``n_symbols`` (characters in ``#*$%&|<>``), ``n_dup_lines`` (non-blank lines that duplicate an
    earlier line) and ``n_repeat_words`` (words covered by trigrams that occur more than once).

    A text fails the base rules if it has fewer than ``min_words`` words, as null and empty texts do, or
    if more than ``max_repeated_percent`` of its words are in repeated trigrams. Otherwise it is kept if
    its log ratio is at least ``min_log_ratio``. Typical text scores about 0, and the default drops text
    whose n-grams are on average a fifth less likely in trusted text. Scoring is deterministic, so
    identical texts get identical results.
    """
    prefixes = (
        "_words",
        "_lines",
        "_hashes",
        "_pairs",
        "_ngrams",
        "_codes",
        "_suspects",
    )
    temp_cols = [unique_column_name(docs, prefix) for prefix in prefixes]
    words, lines, hashes, bigrams, ngrams, codes, candidates = map(col, temp_cols)
    # Each array is used more than once, so the optimiser computes it once per row instead of inlining it.
    arrays = [
        _words(text_or_empty(text)),
        F.filter(split(text_or_empty(text), "\n"), lambda line: line.rlike(r"\S")),
        _hashes(words),
        _extend_ngram_hashes(hashes, hashes, 1),
        _ngrams(words, hashes, bigrams),
        _window_codes(hashes, bigrams),
        _adjacent_equal_pairs(codes, lambda a, b: shiftright(a.bitwiseXOR(b), 32) == 0),
    ]
    for name, array in zip(temp_cols, arrays):
        docs = docs.withColumn(name, array)
    counts = {
        "n_words": size(words),
        "word_chars": F.length(concat_ws("", words)),
        "n_symbols": regexp_count(text_or_empty(text), lit("[#*$%&|<>]")),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words, candidates),
    }
    metrics = [count.cast("long").alias(name) for name, count in counts.items()]
    metrics.append(ratio.score(ngrams).alias("log_ratio"))
    # The explode blocks predicate pushdown, which would inline every array above into the filter's lambdas.
    scored = with_struct_fields(docs, explode_outer(F.array(struct(*metrics)))).drop(
        *temp_cols
    )
    failed = (col("n_words") < min_words) | (
        100 * col("n_repeat_words") > max_repeated_percent * col("n_words")
    )
    return scored.withColumns(
        {"base_failed": failed, "kept": ~failed & (col("log_ratio") >= min_log_ratio)}
    )
