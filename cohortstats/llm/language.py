"""Word-level language identification, with span labels for code-switched text.

A conditional random field (CRF) scores each word by its affixes, character n-grams and lexicon
membership, and learns language transition weights between adjacent words. A word is a run of
letters and combining marks, compared case-insensitively.
"""

import unicodedata
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    explode_outer,
    greatest,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    struct,
    substring,
    xxhash64,
)

from cohortstats.functions.columns import column
from cohortstats.llm.crf import FEATURE_BITS, SequenceBatch, Crf, fit_crf
from cohortstats.llm.texts import map_in_batches, text_or_empty, with_struct_fields
from cohortstats.llm.words import Words
from cohortstats.operators.lookup import Lookup
from cohortstats.sources.workspace import stage

UNDETERMINED = "und"

_RESULT_SCHEMA = "lang_pred string, score double, n_words long, lang_spans array<struct<lang: string, start: int, end: int>>"
_LONGEST_NGRAM, _LONGEST_AFFIX = 3, 4
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Synthetic code-switched training data: mean words per run, runs per sequence and runs per batch.
_RUN_WORDS, _CHAIN_RUNS, _BATCH_RUNS = 20, 4, 1000


def _folded(character: str) -> str:
    return character.lower()[0] if unicodedata.category(character)[0] in "LM" else ""


def _words(texts: Sequence[str]) -> Words:
    """Tokenise texts into words. A text with no letters produces no words."""
    return Words.of(
        [text if any(map(str.isalpha, text)) else "" for text in texts], _folded
    )


def _build_sequence_batch(
    words: Words, lexicon: Mapping[str, int], rows_per_sequence: int = 1
) -> SequenceBatch:
    """Build CRF input sequences, with hashed features for each distinct word."""
    word_ids, hashes = zip(
        *_spelling_features(*words.letters()),
        *_lexicon_features(words.spelling.dictionary, lexicon)
    )
    buckets = [
        ((values + np.uint32(template)) * _HASH_MULTIPLIER)
        >> np.uint32(32 - FEATURE_BITS)
        for template, values in enumerate(hashes)
    ]
    return SequenceBatch(
        kind=words.spelling.indices.to_numpy(),
        ends_chain=np.diff(words.row // rows_per_sequence, append=-1) != 0,
        kinds=len(words.spelling.dictionary),
        feature_kind=np.concatenate(word_ids),
        feature=np.concatenate(buckets, dtype=np.intp),
    )


def _spelling_features(
    letters: np.ndarray, offsets: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return (word ids, feature hashes) for each n-gram, prefix and suffix length."""
    lengths = np.diff(offsets)
    word_ids = np.repeat(np.arange(len(lengths)), lengths)
    remaining = offsets[word_ids + 1] - np.arange(len(letters))

    features = []
    hashes = np.zeros(len(letters), np.uint32)
    for size in range(1, _LONGEST_AFFIX + 1):
        hashes = (
            (hashes ^ (hashes >> np.uint32(15))) + np.roll(letters, 1 - size)
        ) * _HASH_MULTIPLIER
        if size <= _LONGEST_NGRAM:
            features.append((word_ids[remaining >= size], hashes[remaining >= size]))
        eligible_ids = np.flatnonzero(lengths >= size)
        features.append((eligible_ids, hashes[offsets[eligible_ids]]))
        features.append((eligible_ids, hashes[offsets[eligible_ids + 1] - size]))
    return features


def _lexicon_features(
    words: pa.Array, lexicon: Mapping[str, int]
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return hashed entry-index and language-set features for the words found in the lexicon."""
    entries = pa.array(
        [word.encode("utf-32-le") for word in lexicon], pa.large_binary()
    )
    entry_ids = pc.index_in(words, entries).fill_null(-1).to_numpy()
    word_ids = np.flatnonzero(entry_ids >= 0)
    language_sets = np.array(list(lexicon.values()), np.uint32)
    codes = entry_ids[word_ids].astype(np.uint32), language_sets[entry_ids[word_ids]]
    return [(word_ids, code * _HASH_MULTIPLIER) for code in codes]


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: its ``languages``, a ``lexicon`` mapping each word to a language-set id, and the CRF.

    A model fitted on empty training data has no languages and no CRF.
    """

    languages: tuple[str, ...]
    lexicon: Mapping[str, int]
    crf: Crf | None

    def label(self, texts: pa.Array) -> list[tuple]:
        """Return the ``identify_language`` output fields for each text."""
        words = _words(texts.to_pylist())
        counts = np.bincount(words.row, minlength=len(texts)).tolist()
        if not self.languages or not any(counts):
            return [(UNDETERMINED, 0.0, count, []) for count in counts]
        batch = _build_sequence_batch(words, self.lexicon)
        marginals = self.crf.marginals(batch)
        expected = np.array(
            [
                np.bincount(words.row, probabilities, len(texts))
                for probabilities in marginals
            ]
        )

        word_labels = marginals.argmax(axis=0)
        span_ends = np.flatnonzero(
            batch.ends_chain | (word_labels != np.roll(word_labels, -1))
        )
        spans = [[] for _ in counts]
        for first, last in zip([0, *(span_ends + 1)], span_ends):
            spans[words.row[last]].append(
                (self.languages[word_labels[last]], words.start[first], words.end[last])
            )
        return [
            (
                (
                    self.languages[lang_id],
                    min(1.0, lang_count / count),
                    count,
                    row_spans,
                )
                if count
                else (UNDETERMINED, 0.0, 0, [])
            )
            for lang_id, lang_count, count, row_spans in zip(
                expected.argmax(axis=0), expected.max(axis=0), counts, spans
            )
        ]


def fit_language_model(
    docs: DataFrame,
    text_col: str = "text",
    label_col: str = "lang",
    sample_rows: int = 2000,
    excerpt_chars: int = 1000,
    min_word_frequency: float = 1e-4,
) -> LanguageModel:
    """Fit a model on labelled rows whose text contains a letter. Only ``text_col`` and ``label_col`` are read.

    Each language's lexicon contains the words with a relative frequency of at least ``min_word_frequency``
    over all of its rows, which also bounds the lexicon size. The CRF is fitted on at most ``sample_rows``
    distinct excerpts of ``excerpt_chars`` characters, balanced across languages, split into runs and
    concatenated into synthetic code-switched text.
    """
    labelled = docs.select(
        column(label_col).alias("lang"), column(text_col).alias("text")
    ).filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    sample = _sample_balanced_excerpts(labelled, sample_rows, excerpt_chars).collect()
    languages = tuple(sorted({row.lang for row in sample}))
    if not languages:
        return LanguageModel((), {}, None)

    entries = sorted(
        _common_words(
            labelled.filter(col("lang").isin(*languages)), min_word_frequency
        ).collect()
    )
    language_sets = {}
    lexicon = {
        word: language_sets.setdefault(tuple(word_langs), len(language_sets))
        for word, word_langs in entries
    }
    return LanguageModel(
        languages,
        lexicon,
        fit_crf(
            _make_code_switched_batches(sample, languages, lexicon), len(languages)
        ),
    )


def _sample_balanced_excerpts(
    labelled: DataFrame, sample_rows: int, excerpt_chars: int
) -> DataFrame:
    """Take a deterministic, language-balanced sample, ordered by ``turn`` (a row's expected rank in its language)."""
    sample_key = pmod(xxhash64("text"), lit(2**53)) / 2**53
    lang_stats = Lookup.computed(
        labelled.groupBy("lang").agg(
            F.count("*").alias("rows"), F.min(sample_key).alias("first_draw")
        )
    )
    start = 1 + pmod(F.hash("text"), greatest(F.length("text") - excerpt_chars, lit(1)))
    excerpt = substring("text", start, excerpt_chars)
    return (
        lang_stats.join(labelled, ["lang"])
        .withColumn("turn", (sample_key - col("first_draw")) * col("rows"))
        .filter(col("turn") < 2 * sample_rows)
        .select("turn", "lang", excerpt.alias("excerpt"))
        .distinct()
        .orderBy("turn", "lang", "excerpt")
        .limit(sample_rows)
    )


def _common_words(labelled: DataFrame, min_frequency: float) -> DataFrame:
    """Return each common word with the sorted languages where its relative frequency is at least ``min_frequency``."""
    # Split on ASCII delimiters first, which is cheap, so the Unicode regex runs only once per distinct token.
    tokens = explode_outer(split(regexp_replace("text", r"[\x00-\x1F!-@]", " "), " "))
    words = explode(regexp_extract_all(lower("run"), lit(r"[\p{L}\p{M}]+"), 0))
    counts = stage(
        labelled.select("lang", tokens.alias("run"))
        .groupBy("lang", "run")
        .count()
        .select("lang", words.alias("word"), "count")
        .groupBy("lang", "word")
        .agg(F.sum("count").alias("count"))
    )
    totals = Lookup.computed(counts.groupBy("lang").agg(F.sum("count").alias("total")))
    common = totals.join(counts, ["lang"]).filter(
        col("count") >= min_frequency * col("total")
    )
    return common.groupBy("word").agg(sort_array(collect_list("lang")))


def _make_code_switched_batches(
    sample: Sequence[Row], languages: Sequence[str], lexicon: Mapping[str, int]
) -> list[tuple[SequenceBatch, np.ndarray]]:
    """Build training batches from shuffled runs of words, labelling each word with its document's language."""
    rng, runs = np.random.default_rng(0), []
    for row in sample:
        words = row.excerpt.split()
        while words:
            length = rng.geometric(1 / _RUN_WORDS)
            runs.append((" ".join(words[:length]), languages.index(row.lang)))
            words = words[length:]
    rng.shuffle(runs)

    batches = []
    for start in range(0, len(runs), _BATCH_RUNS):
        texts, labels = zip(*runs[start : start + _BATCH_RUNS])
        words = _words(texts)
        if len(words.row):
            batches.append(
                (
                    _build_sequence_batch(words, lexicon, _CHAIN_RUNS),
                    np.array(labels)[words.row],
                )
            )
    return batches


def identify_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Predict the language of every word using the forward-backward algorithm, without a shuffle.

    Adds ``lang_pred``, the language with the highest expected word count (ties broken alphabetically);
    ``score``, that count as a fraction of ``n_words``; and ``lang_spans``, the runs of words with the same
    most likely language, as code point offsets with exclusive ends. If the text is null or has no letters,
    or the model has no languages, the result is ``und`` with score 0 and no spans. Predictions depend
    only on the row's text, so duplicate rows get the same result.
    """
    return with_struct_fields(
        docs,
        map_in_batches(text_or_empty(text_col), _RESULT_SCHEMA, lambda: model.label),
    )


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Return the input rows, unchanged, whose dominant language scores at least ``min_score``.

    A model with no languages cannot score text, so it filters out only the rows with no words.
    """
    scored = identify_language(
        docs.select(struct("*").alias("row"), column(text_col).alias("text")), model
    )
    meets_threshold = col("score") >= (min_score if model.languages else 0)
    return scored.filter((col("n_words") > 0) & meets_threshold).select("row.*")
