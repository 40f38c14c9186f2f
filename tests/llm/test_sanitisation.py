"""Tests for PII detection against reference regexes and disclosure against hand-computed values. All PII is synthetic."""

import hashlib
import math
import random
from collections import Counter

import pytest
from hypothesis import given, strategies

from cohortstats.llm import jobs
from cohortstats.llm.identifiers import KINDS, find_identifiers
from cohortstats.llm.sanitisation import (
    SanitisationPolicy,
    find_disclosures,
    entity_contexts,
    sanitise,
)
from tests.llm import plain
from tests.llm.corpora import write_documents
from tests.support import collect_by_key

TEXT_FRAGMENTS = [
    "a",
    "Z_",
    "@",
    ".",
    "-",
    "+",
    " ",
    "(",
    ")",
    "1",
    "0255",
    "256",
    "4111 1111",
    "11111111",
    "b.org",
    "é",
    "٣",
]


@given(
    strategies.lists(strategies.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join)
)
def test_identifiers_match_reference_regexes(text):
    assert [
        span for span in find_identifiers(text) if span.kind in KINDS
    ] == plain.identifiers(text)


def test_long_character_runs_are_scanned_in_linear_time():
    assert (
        find_identifiers("a" * 300_000 + " @ " + "7" * 300_000 + " +1" + " " * 300_000)
        == []
    )
    assert find_identifiers("0" * 5000 + ".1.1.1") == [("ip", 0, 5006)]


def test_redacts_adjacent_numbers_and_overlapping_spans():
    text = "4111111111111111 5500005555555559; +1 (555) 555-0100 10.20.30.40; 10.0.0.1@example.org"
    assert (
        SanitisationPolicy().rewrite(text, ())[0]
        == "[NUMBER] [NUMBER]; [NUMBER] [IP]; [EMAIL]"
    )


CORPUS = [
    *(f"the Zorbton office{n} 1984 writes from Ada@example.org" for n in range(4)),
    "the zorbton weather",
    *["the copied footnote of bob@example.org"] * 5,
    *(f"the ward{n} gives tenofovir for HIV" for n in range(3)),
    *(f"the town{n} office in a village in 198{n % 3}" for n in range(51)),
]
POLICY = SanitisationPolicy(
    protected=frozenset({"hiv"}),
    broader={"zorbton": "zorbshire", "zorbshire": "village"},
)


def test_disclosure_equals_pointwise_mutual_information(documents):
    docs = documents(CORPUS)
    disclosures = collect_by_key(
        find_disclosures(docs, entity_contexts(docs, POLICY), POLICY), "term"
    )

    multi_text_terms = {
        "zorbton",
        "zorbshire",
        "1984",
        "writes",
        "from",
        "gives",
        "tenofovir",
        "for",
    }
    single_text_terms = {
        "copied",
        "footnote",
        "of",
        *(f"office{n}" for n in range(4)),
        *(f"ward{n}" for n in range(3)),
    }
    assert set(disclosures) == multi_text_terms | single_text_terms
    assert disclosures["zorbton"].information == pytest.approx(math.log2(64 / 4))
    assert disclosures["zorbton"].pmi == pytest.approx(
        math.log2((4 / 64) / (4 / 64 * 5 / 64))
    )


@pytest.mark.parametrize("plan", ["spark", "as_if_large"])
def test_generalises_or_redacts_disclosing_terms_and_preserves_other_documents(
    documents, plan, request
):
    request.getfixturevalue(plan)
    texts = [
        row.sanitised
        for row in sorted(sanitise(documents([*CORPUS, None]), POLICY).collect())
    ]

    assert texts[0] == "the village [REDACTED] 198* [REDACTED] [REDACTED] [EMAIL]"
    assert texts[5] == "the [REDACTED] [REDACTED] [REDACTED] [EMAIL]"
    assert texts[10] == "the [REDACTED] [REDACTED] [REDACTED] [REDACTED] [PROTECTED]"
    assert texts[4] == CORPUS[4] and texts[13:] == [*CORPUS[13:], ""]


FILLER = " ".join(f"word{n}" for n in range(120))


def test_term_is_counted_and_redacted_regardless_of_distance_from_entity(documents):
    far_texts = [f"Quillfeather {FILLER} word{n} ada@example.org" for n in range(3)]
    mostly_near_texts = [
        *(f"word{n} Marwick bob@example.org" for n in range(3)),
        f"Marwick {FILLER} bob@example.org",
    ]
    texts = [
        row.sanitised
        for row in sorted(
            sanitise(
                documents([*far_texts, *mostly_near_texts, *[FILLER] * 57])
            ).collect()
        )
    ]

    assert texts[:3] == [f"[REDACTED] {FILLER} word{n} [EMAIL]" for n in range(3)]
    assert texts[6:] == [f"[REDACTED] {FILLER} [EMAIL]", *[FILLER] * 57]


def test_entity_in_one_or_two_documents_is_protected(documents):
    pii_texts = [
        "the Quillfeather ada@example.org",
        "the Marwick bob@example.org",
        "Marwick wrote bob@example.org",
    ]
    texts = [
        row.sanitised
        for row in sorted(
            sanitise(documents([*pii_texts, *["the clerk wrote"] * 29])).collect()
        )
    ]
    assert texts[:3] == [
        "the [REDACTED] [EMAIL]",
        "the [REDACTED] [EMAIL]",
        "[REDACTED] wrote [EMAIL]",
    ]


def test_pruning_grouping_and_splitting_preserve_all_disclosure_pairs(
    documents, as_if_large
):
    rng = random.Random(0)
    names = [f"name{n}" for n in range(60)]
    words = [f"word{n}" for n in range(300)]
    corpus = [
        (rng.sample(names, rng.choice([0, 0, 1, 6])), rng.sample(words, 25))
        for _ in range(55)
    ]
    corpus += corpus[:6]
    counts = Counter(item for entities, terms in corpus for item in entities + terms)
    pair_counts = Counter(
        (entity, term)
        for entities, terms in corpus
        for entity in entities
        for term in terms
    )
    pmi = {
        pair: math.log2(len(corpus) * n / counts[pair[0]] / counts[pair[1]])
        for pair, n in pair_counts.items()
    }
    expected = {
        pair: bits
        for pair, bits in pmi.items()
        if bits >= math.log2(len(corpus) / counts[pair[0]]) / 1.5
    }

    docs = documents([" ".join(entities + terms) for entities, terms in corpus])
    policy = SanitisationPolicy(protected=frozenset(names))
    disclosures = find_disclosures(
        docs, entity_contexts(docs, policy), policy
    ).collect()
    assert 0 < len(disclosures) == len(expected) < len(pair_counts)
    assert {(row.entity, row.term): row.pmi for row in disclosures} == pytest.approx(
        expected
    )


def test_job_reports_spans_in_code_points(spark, tmp_path):
    text = "😀 a@b.org, 1.2.3.4 or 1.2.3.400; 4111-1111-1111-1111, 4111111111111112, +44 20 7946 0000"
    (row,) = jobs.personal_data(
        spark, write_documents(tmp_path, [(1, text, None)])
    ).collect()
    assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == (1, 1, 1, 1)
    assert row.spans == ",".join(
        f"{kind}:{start}:{end}" for kind, start, end in plain.identifiers(text)
    )
    assert row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest()
