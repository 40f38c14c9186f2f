"""Redact personal data and the terms that could disclose it.

Based on Sánchez and Batet, "C-sanitized: a privacy model for document redaction and sanitization" (2016).
A protected entity c has information content IC(c) = -log p(c), of which a term t discloses
PMI(c; t) = log(p(c, t) / (p(c) p(t))). A term is considered revealing when PMI(c; t) >= IC(c) / alpha.
Probabilities are relative document frequencies over the whole corpus.
"""

import math
import re
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    explode,
    expr,
    greatest,
    inline,
    lit,
    log2,
    pmod,
    sha2,
    size,
    struct,
    unhex,
    when,
    xxhash64,
)

from cohortstats.llm.identifiers import Span, normalise_identifier, find_identifiers
from cohortstats.llm.texts import map_in_batches, text_or_empty
from cohortstats.llm.words import Words
from cohortstats.operators.lookup import salted_join
from cohortstats.session import rows_per_task
from cohortstats.sources.workspace import releasing, stage

PROTECTED, REVEALING = "protected", "term"

_TERM_RE = re.compile(r"\w+")
_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"
_RESULT_SCHEMA = f"sanitised string, spans {_SPANS_SCHEMA}"


@dataclass(frozen=True)
class SanitisationPolicy:
    """Configuration for which entities to protect and how strictly.

    Entities are all direct identifiers plus the lowercase terms in ``protected``. An ``alpha`` of 1
    redacts only terms that fully disclose an entity, and larger values redact more. A term co-occurs with
    an entity if it appears anywhere in the same document. Every such pair is evaluated, even if seen
    only once: counts cannot distinguish a unique name from another rare word, so both are redacted.
    ``broader`` maps a term to a more general one.
    """

    alpha: float = 1.5
    protected: frozenset[str] = frozenset()
    broader: Mapping[str, str] = field(default_factory=dict)

    def generalisations(self, term: str) -> list[str]:
        """Return increasingly general replacements for a term. Numbers such as years have trailing digits masked."""
        if term not in self.broader and term.isdecimal():
            return [
                term[:-num_masked] + "*" * num_masked
                for num_masked in range(1, min(len(term), 4))
            ]
        chain = [term]
        while chain[-1] in self.broader and self.broader[chain[-1]] not in chain:
            chain.append(self.broader[chain[-1]])
        return chain[1:]

    def implied(self, words: Iterable[str]) -> set[str]:
        """Return the distinct lowercased words and all their generalisations."""
        terms = set(map(str.lower, words))
        generalisable = [*filter(str.isdecimal, terms), *(self.broader.keys() & terms)]
        return (
            terms.union(*map(self.generalisations, generalisable))
            if generalisable
            else terms
        )

    def mentions(self, text: str) -> list[Span]:
        """Return the spans of all entity mentions in a text."""
        spans = find_identifiers(text)
        if self.protected:
            protected_words = [
                word
                for word in _words(text, spans)
                if word[0].lower() in self.protected
            ]
            spans += [Span(PROTECTED, *word.span()) for word in protected_words]
        return spans

    def context(self, text: str) -> tuple[list[str], list[str]]:
        """Return the distinct entities in a text and the distinct terms outside their mentions."""
        mentions = self.mentions(text)
        entities = {normalise_identifier(text, mention) for mention in mentions}
        return sorted(entities), sorted(
            self.implied(word[0] for word in _words(text, mentions))
        )

    def document_counts(self, texts: pa.Array) -> pa.Array:
        """Compute each term's document frequency. The first row holds the counts for the whole batch."""
        words = Words.of(
            texts.to_pylist(),
            lambda character: character if _TERM_RE.match(character) else "",
        )
        expanded_terms = pa.array(
            [
                (
                    [term, *self.generalisations(term)]
                    if term.isdecimal() or term in self.broader
                    else (term,)
                )
                for term in map(str.lower, words.vocabulary())
            ],
            pa.list_(pa.string()),
        )
        terms = expanded_terms.values.dictionary_encode()
        term_ids = pa.ListArray.from_arrays(expanded_terms.offsets, terms.indices).take(
            words.spelling.indices
        )
        pairs = np.sort(
            term_ids.values.to_numpy().astype(np.int64) * len(texts)
            + words.row[term_ids.value_parent_indices()]
        )
        counts = np.bincount(pairs[np.diff(pairs, prepend=-1) > 0] // len(texts))
        entries = pa.StructArray.from_arrays(
            [terms.dictionary, counts], ["term", "docs"]
        )
        return pa.ListArray.from_arrays([0] + [len(entries)] * len(texts), entries)

    def rewrite(
        self, text: str, revealing_terms: Collection[str]
    ) -> tuple[str, list[Span]]:
        """Redact entities and revealing terms, returning the new text and the replaced spans of the original."""
        replacements = {span: f"[{span.kind.upper()}]" for span in self.mentions(text)}
        for word in _words(text, replacements) if revealing_terms else []:
            if (term := word[0].lower()) in revealing_terms:
                safe_terms = (
                    t
                    for t in self.generalisations(term)
                    if t not in revealing_terms and t not in self.protected
                )
                replacements[Span(REVEALING, *word.span())] = next(
                    safe_terms, "[REDACTED]"
                )
        spans = sorted(replacements, key=lambda span: span.start)
        parts = []
        position = 0
        for span in spans:
            if span.start >= position:
                parts += [text[position : span.start], replacements[span]]
            position = max(position, span.end)
        return "".join([*parts, text[position:]]), spans


def _words(text: str, excluded_spans: Iterable[Span]) -> list[re.Match]:
    """Return the term matches in a text that fall outside ``excluded_spans``."""
    words, position = [], 0
    for span in sorted(excluded_spans, key=lambda span: span.start):
        words += _TERM_RE.finditer(text, position, span.start)
        position = max(position, span.end)
    return [*words, *_TERM_RE.finditer(text, position)]


def _contains_entity(text: Column, policy: SanitisationPolicy) -> Column:
    def has_mentions(texts: pa.Array) -> list:
        return [bool(policy.mentions(content)) for content in texts.to_pylist()]

    return map_in_batches(text, "boolean", lambda: has_mentions)


def _text_key(text: Column) -> Column:
    return unhex(sha2(text, 256)).alias("text_key")


def entity_contexts(
    docs: DataFrame, policy: SanitisationPolicy, text: str = "text"
) -> DataFrame:
    """Return ``text_key``, ``copies``, ``entities`` and ``terms`` for each distinct text containing an entity."""

    def extract_contexts(texts: pa.Array) -> list:
        return list(map(policy.context, texts.to_pylist()))

    context = map_in_batches(
        col("text"),
        "entities array<string>, terms array<string>",
        lambda: extract_contexts,
    )
    return (
        docs.select(text_or_empty(text).alias("text"))
        .filter(_contains_entity(col("text"), policy))
        .groupBy("text")
        .agg(count("*").alias("copies"))
        .select(_text_key(col("text")), "copies", context.alias("found"))
        .select("text_key", "copies", "found.*")
    )


def _entity_groups(texts: DataFrame) -> DataFrame:
    """Group the ``entities`` of each text that can be evaluated together, with their ``entity_docs`` count.

    Entities unique to one text have identical co-occurrence counts, so a list of addresses costs no
    more than a single address. Every other entity forms its own group and is identified in ``shared``.
    """
    mentions = texts.select(
        "text_key", "copies", "parts", explode("entities").alias("entity")
    )
    entity_counts = mentions.groupBy("entity").agg(F.sum("copies").alias("entity_docs"))
    return (
        salted_join(mentions, entity_counts, ["entity"])
        .withColumn("shared", when(col("entity_docs") > col("copies"), col("entity")))
        .groupBy("text_key", "copies", "parts", "entity_docs", "shared")
        .agg(collect_list("entity").alias("entities"))
    )


def _term_counts(docs: DataFrame, policy: SanitisationPolicy, text: str) -> DataFrame:
    counts = map_in_batches(
        text_or_empty(text),
        "array<struct<term: string, docs: long>>",
        lambda: policy.document_counts,
    )
    return (
        docs.select(counts.alias("counts"))
        .select(inline("counts"))
        .groupBy("term")
        .agg(F.sum("docs").alias("term_docs"))
    )


def _disclosures_by_text(
    docs: DataFrame, contexts: DataFrame, policy: SanitisationPolicy, text: str
) -> DataFrame:
    """Find each ``term`` that reveals ``entities`` in the same text, with the ``pmi`` and entity ``information``."""
    num_docs = docs.count()
    information = log2(lit(float(num_docs)) / col("entity_docs"))

    def pmi(joint_col: str) -> Column:
        return information + log2(col(joint_col) / greatest("term_docs", joint_col))

    def is_revealing(joint_col: str) -> Column:
        return (pmi(joint_col) > 0) & (pmi(joint_col) >= information / policy.alpha)

    # Split a text's terms into parts if it would produce too many entity-term pairs for one task.
    num_parts = ceil(
        size("entities").cast("long") * size("terms") / rows_per_task(docs.sparkSession)
    )
    texts = contexts.withColumn("parts", greatest(num_parts, lit(1)))
    groups = stage(_entity_groups(texts))

    # A pair's joint count cannot exceed entity_docs, so it can reach the threshold only if term_docs is at most
    # entity_docs * 2 ** (IC * (1 - 1 / alpha)). This bound is largest for the most frequent entity.
    max_entity_docs = groups.agg(F.max("entity_docs")).first()[0] or 1
    max_term_docs = math.ceil(
        max_entity_docs * (max(num_docs, 1) / max_entity_docs) ** (1 - 1 / policy.alpha)
    )
    terms = texts.select("text_key", "parts", explode("terms").alias("term"))
    rare_terms = stage(
        salted_join(terms, _term_counts(docs, policy, text), ["term"])
        .filter(coalesce("term_docs", lit(0)) <= max_term_docs)
        .groupBy("text_key", pmod(xxhash64("term"), "parts").alias("part"))
        .agg(collect_list(struct("term", "term_docs")).alias("terms"))
    )

    def get_candidate_pairs(condition: Column) -> DataFrame:
        exploded = groups.filter(condition).withColumn(
            "part", expr("explode(sequence(0L, parts - 1))")
        )
        pairs = exploded.join(rare_terms.hint("merge"), ["text_key", "part"]).select(
            *groups.columns, inline("terms")
        )
        return pairs.filter(is_revealing("entity_docs"))

    unshared_pairs = get_candidate_pairs(col("shared").isNull()).withColumn(
        "joint_docs", col("copies")
    )
    shared_pairs = stage(get_candidate_pairs(col("shared").isNotNull()))
    joint_counts = shared_pairs.groupBy("shared", "term").agg(
        F.sum("copies").alias("joint_docs")
    )
    return (
        unshared_pairs.unionByName(
            salted_join(shared_pairs, joint_counts, ["shared", "term"])
        )
        .filter(is_revealing("joint_docs"))
        .select(
            "text_key",
            "entities",
            "term",
            pmi("joint_docs").alias("pmi"),
            information.alias("information"),
        )
    )


def find_disclosures(
    docs: DataFrame, contexts: DataFrame, policy: SanitisationPolicy, text: str = "text"
) -> DataFrame:
    """Return the (``entity``, ``term``) pairs that reach the threshold, with ``pmi`` and entity ``information``.

    Both values are in bits. ``contexts`` is the materialised ``entity_contexts`` of ``docs``. All counts are
    document frequencies. A term is pruned only if it is too common to reach the threshold at any joint count.
    """
    disclosures = _disclosures_by_text(docs, contexts, policy, text)
    return disclosures.select(
        explode("entities").alias("entity"), "term", "pmi", "information"
    ).distinct()


@releasing
def sanitise(
    docs: DataFrame,
    policy: SanitisationPolicy = SanitisationPolicy(),
    text: str = "text",
) -> DataFrame:
    """Add ``sanitised``, the text with personal data redacted, and the replaced ``spans`` of the original.

    Entities become placeholders such as ``[EMAIL]``; overlapping entities share the first placeholder.
    A revealing term is replaced throughout every document containing the entity, by its closest
    generalisation below the threshold or else by ``[REDACTED]``. Documents without entities are
    unchanged, and null text becomes empty. Every row counts as a document, and identical texts get
    identical results. An entity present in every document carries no information, so no term reveals it.
    """
    contexts = stage(entity_contexts(docs, policy, text))
    revealing_terms = stage(
        _disclosures_by_text(docs, contexts, policy, text)
        .groupBy("text_key")
        .agg(concat_ws("\n", collect_set("term")).alias("revealing"))
    )

    def redact_batch(rows: pa.Array) -> list:
        pairs = zip(rows.field(0).to_pylist(), rows.field(1).to_pylist())
        return [
            policy.rewrite(original, set(terms.split("\n")) if terms else ())
            for original, terms in pairs
        ]

    # The revealing terms grow with the corpus and cannot be broadcast, so only documents with an entity are joined.
    rows = docs.select(struct(docs.drop("sanitised", "spans")["*"]).alias("row"))
    original = coalesce(col("row")[text], lit(""))
    entity_rows = stage(
        rows.filter(_contains_entity(original, policy)).select(
            "row", _text_key(original)
        )
    )
    redacted = map_in_batches(
        struct(original, "revealing"), _RESULT_SCHEMA, lambda: redact_batch
    )
    unchanged = struct(
        original.alias("sanitised"), array().cast(_SPANS_SCHEMA).alias("spans")
    )
    return (
        rows.filter(~_contains_entity(original, policy))
        .select("row", unchanged.alias("result"))
        .union(
            salted_join(entity_rows, revealing_terms, ["text_key"]).select(
                "row", redacted.alias("result")
            )
        )
        .select("row.*", "result.*")
    )
