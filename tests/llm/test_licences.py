"""Tests for licence notice matching against a reference edit distance. The misspelt texts are synthetic."""

from hypothesis import given, settings, strategies

from cohortstats.llm import jobs
from cohortstats.llm.licences import Notice, NoticeFinder, find_notices
from tests.llm import plain
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, write_documents
from tests.support import collect_by_key

RESERVED_NOTICE = Notice.of("reserved", "All rights reserved", edits=2)
EDITS = strategies.tuples(
    strategies.integers(0, 40),
    strategies.integers(0, 1),
    strategies.text("xé s", max_size=1),
)


@settings(max_examples=300, deadline=None)
@given(strategies.lists(EDITS, max_size=5))
def test_misspelt_notice_matches_iff_within_max_edit_distance(edits):
    text = "so all rights reserved it is"
    for position, num_deleted, inserted in edits:
        text = text[:position] + inserted + text[position + num_deleted :]
    words = plain.tokenize_licence_text(text)
    ngrams = [
        " ".join(words[start:end])
        for end in range(len(words) + 1)
        for start in range(end)
    ]
    min_distance = min(
        plain.edit_distance(ngram, RESERVED_NOTICE.phrase) for ngram in ngrams
    )
    _, matches = NoticeFinder([RESERVED_NOTICE]).scan(text)
    assert min((notice[2] for notice in matches), default=None) == (
        min_distance if min_distance <= 2 else None
    )


def test_span_offsets_index_original_text(documents):
    text = (
        generate_text("ru", 40_000)
        + " 😀 (GNU Generel\nPublic   Licence), MIT license; submit license, cc byte"
    )
    (row,) = find_notices(documents([text])).collect()
    assert [
        (notice.label, notice.edits, notice.word, text[notice.start : notice.end])
        for notice in row.notices
    ] == [
        ("gpl", 2, 40_002, "Generel\nPublic   Licence"),
        ("mit", 0, 40_005, "MIT license"),
    ]


def test_job_counts_exact_matches_and_reports_additional_labels(spark, tmp_path):
    texts = [
        "CC-BY cc_by, CC BY-NC. All rights reserved",
        "all rigts reserved",
        "cc by",
        *EDGE_CASE_TEXTS,
    ]
    data_dir = write_documents(
        tmp_path, [(doc_id, text, None) for doc_id, text in enumerate(texts)]
    )
    rows = collect_by_key(jobs.licence_notices(spark, data_dir), "doc_id")

    assert rows[0][1:] == (
        10,
        4,
        0,
        7,
        "cc-by,reserved",
        "cc-by,cc-by-nc,reserved",
        1.0,
    )
    assert rows[1][1:] == (3, 0, None, None, "", "reserved", 1 - 1 / 19)
    for doc_id, text in list(enumerate(texts))[2:]:
        assert rows[doc_id][1:] == (
            len(plain.tokenize_licence_text(text)),
            0,
            None,
            None,
            "",
            "",
            0.0,
        )
