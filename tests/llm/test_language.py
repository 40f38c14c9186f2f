"""Tests for the CRF against brute-force enumeration, and for language identification on held-out text."""

import zlib
from itertools import product

import numpy as np
import pytest

from cohortstats.llm import crf, jobs
from cohortstats.llm.language import (
    fit_language_model,
    identify_language,
    filter_by_language_score,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, SYLLABLES, generate_text, write_documents
from tests.support import values


def random_field(lengths: list[int], num_labels: int = 3, strength: float = 1.0):
    rng = np.random.default_rng(0)
    num_items = sum(lengths)
    end_mask = np.isin(np.arange(num_items), np.cumsum(lengths) - 1)
    batch = crf.SequenceBatch(
        rng.integers(5, size=num_items), end_mask, 5, np.arange(5), np.arange(5)
    )
    crf_model = crf.Crf(
        rng.normal(size=(num_labels, 2**crf.FEATURE_BITS)) * strength,
        rng.normal(size=(num_labels, num_labels)),
    )
    return crf_model, batch


def test_marginals_and_likelihood_match_brute_force():
    crf_model, batch = random_field([1, 4, 2])
    paths = np.array(list(product(range(3), repeat=7)))
    transition_scores = (
        crf_model.transitions[paths[:, :-1], paths[:, 1:]] * ~batch.ends_chain[:-1]
    )
    path_probs = np.exp(
        crf_model.weights[paths, batch.kind].sum(axis=1) + transition_scores.sum(axis=1)
    )
    path_probs /= path_probs.sum()

    assert np.allclose(
        crf_model.marginals(batch),
        [path_probs @ (paths == label) for label in range(3)],
        atol=1e-5,
    )
    assert crf_model.loss_and_gradient(batch, paths[1234])[0] == pytest.approx(
        -np.log(path_probs[1234]), rel=1e-5
    )


def test_long_slow_mixing_chain_matches_forward_backward_across_lanes():
    crf_model, batch = random_field([1500], strength=0.01)
    crf_model.transitions[:] = 9 * np.eye(3)
    transitions = np.exp(crf_model.transitions)
    emissions = np.exp(crf_model.weights[:, batch.kind]).T
    forward, backward = [np.ones(3)], [np.ones(3)]
    for forward_emission, backward_emission in zip(emissions[:-1], emissions[:0:-1]):
        forward.append(
            (forward[-1] * forward_emission) @ transitions / forward[-1].sum()
        )
        backward.append(
            transitions @ (backward[-1] * backward_emission) / backward[-1].sum()
        )
    joint = np.array(forward) * emissions * backward[::-1]
    assert np.allclose(
        crf_model.marginals(batch).T,
        joint / joint.sum(axis=1, keepdims=True),
        atol=1e-3,
    )


@pytest.mark.parametrize("part", ["weights", "transitions"])
def test_gradient_matches_finite_difference(part):
    (crf_model, batch), labels = random_field([5, 4]), np.arange(9) % 3
    loss, gradient = crf_model.loss_and_gradient(batch, labels)
    getattr(crf_model, part)[1, 2] += 0.01
    numerical_gradient = (crf_model.loss_and_gradient(batch, labels)[0] - loss) / 0.01
    assert getattr(gradient, part)[1, 2] == pytest.approx(numerical_gradient, abs=0.02)


@pytest.fixture(scope="module")
def model(documents):
    # Imbalanced training data: one language dominates, and another has only duplicates of a single text.
    rows = [(n, generate_text("fi", 60, n), "fi") for n in range(300)] + [
        (0, generate_text("ru", 150), "ru")
    ] * 200
    rows += [(n, generate_text("pl", 60, n), "pl") for n in range(10)] + [
        (1, None, "xx"),
        (2, "123", "yy"),
        (3, "abc", None),
    ]
    return fit_language_model(documents(rows), sample_rows=40)


def test_identifies_unseen_text_and_detects_language_switches(documents, model):
    segments = [
        generate_text("pl", 40, "new"),
        generate_text("fi", 15, "new").upper(),
        generate_text("ru", 20, "new"),
    ]
    texts = [
        *(generate_text(language, 12, "new") for language in SYLLABLES),
        "😀 " + ", ".join(segments),
        generate_text("fi", 50_000),
    ]
    *monolingual_rows, mixed_row, long_row = identify_language(
        documents(texts), model
    ).collect()

    assert (
        [row.lang_pred for row in monolingual_rows]
        == list(model.languages)
        == list(SYLLABLES)
    )
    assert [
        (span.lang, mixed_row.text[span.start : span.end])
        for span in mixed_row.lang_spans
    ] == list(zip(["pl", "fi", "ru"], segments))
    assert (mixed_row.lang_pred, mixed_row.score) == (
        "pl",
        pytest.approx(40 / 75, abs=0.03),
    )
    assert (long_row.lang_pred, long_row.n_words) == (
        "fi",
        50_000,
    ) and long_row.score > 0.95


def test_only_texts_without_letters_are_undetermined(documents, model):
    for row in identify_language(
        documents([*EDGE_CASE_TEXTS, "́", "²½"]), model
    ).collect():
        assert (
            (row.lang_pred == "und")
            == (not any(map(str.isalpha, row.text or "")))
            == (row.score == 0)
        )
        assert 0 <= row.score <= 1


def test_filter_drops_empty_text_and_keeps_evenly_mixed_text_only_if_untrained(
    documents, model
):
    docs = documents(
        [
            generate_text("pl", 3),
            None,
            " ".join(generate_text(language, 30) for language in SYLLABLES),
        ]
    )
    assert values(filter_by_language_score(docs, model), "doc_id") == [0]
    assert values(
        filter_by_language_score(
            docs, fit_language_model(documents([(1, "text", None)]))
        ),
        "doc_id",
    ) == [0, 2]


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    held_out_pdf = (
        jobs.document_languages(spark, sample_dir)
        .join(labels_df, "doc_id")
        .where("held_out")
        .toPandas()
    )
    assert (
        len(held_out_pdf) > 30
        and (held_out_pdf.lang_pred == held_out_pdf.lang).mean() > 0.97
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    languages = {
        n: "ru" if zlib.crc32(str(n).encode()) % 4 == 2 else "fi" for n in range(-5, 30)
    }
    data_dir = write_documents(
        tmp_path,
        [
            (n, generate_text(language, 20, n), language)
            for n, language in languages.items()
        ],
    )
    for row in jobs.document_languages(spark, data_dir).collect():
        assert (row.held_out, row.lang_pred) == (languages[row.doc_id] == "ru", "fi")
