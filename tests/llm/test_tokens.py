"""Tests for encoding and sequence packing against the tokenizer libraries and a naive first-fit implementation."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer

from cohortstats.llm import byte_bpe, jobs
from cohortstats.llm.packing import (
    assemble_sequences,
    cut_pieces,
    first_fit,
    pack_pieces,
)
from tests.llm import plain
from tests.llm.corpora import EDGE_CASE_TEXTS, make_edge_case_documents, generate_text

TEXT_FRAGMENTS = [
    *" \n\t  \x1c'sé1.!漢😀à",
    "  ",
    "'ll",
    "the",
    "aaaa",
    " ",
    "<unk>",
    "▁",
]
TEXTS = strategies.lists(
    strategies.lists(strategies.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
    min_size=1,
)


@pytest.fixture(scope="module")
def ranks() -> str:
    return jobs.tokenizer_file(jobs.MULTILINGUAL_RANKS)


@pytest.fixture(scope="module")
def model(ranks) -> bytes:
    return byte_bpe.build_sentencepiece_model(byte_bpe.read_ranks(ranks))


def test_token_ids_match_tiktoken_and_decode_to_original_text(model, ranks):
    encode = byte_bpe.make_encoder(model)
    decode = byte_bpe.make_decoder(model)
    reference = plain.load_tiktoken_encoding(ranks)
    encode.capacity = 20

    @settings(max_examples=300, deadline=None)
    @given(TEXTS)
    def check_round_trip(texts):
        ids = encode(pa.array(["skipped", *texts])[1:])
        assert ids.to_pylist() == list(map(reference.encode_ordinary, texts))
        assert decode(ids).to_pylist() == [text.encode() for text in texts]

    check_round_trip()
    vocabulary = [token.decode(errors="ignore") for token in byte_bpe.read_ranks(ranks)]
    assert encode(pa.array(vocabulary)).to_pylist() == list(
        map(reference.encode_ordinary, vocabulary)
    )


def test_token_unreachable_by_merges_is_used_on_exact_match():
    single_bytes = [bytes([byte]) for byte in range(256)]
    encode = byte_bpe.make_encoder(
        byte_bpe.build_sentencepiece_model([*single_bytes, b"abc"])
    )
    assert encode(pa.array(["abc", "abcd"])).to_pylist() == [[256], list(b"abcd")]
    with pytest.raises(ValueError, match="every byte"):
        byte_bpe.build_sentencepiece_model(single_bytes[1:])


def test_round_trip_of_edge_case_and_very_long_texts(documents, model, ranks):
    texts = [*EDGE_CASE_TEXTS, generate_text("ru", 200_000), "end"]
    reference = plain.load_tiktoken_encoding(ranks)
    result = byte_bpe.decode(byte_bpe.encode(documents(texts), model), model).toArrow()
    assert result["ids"].to_pylist() == [
        reference.encode_ordinary(text or "") for text in texts
    ]
    assert result["decoded"].to_pylist() == [(text or "").encode() for text in texts]
    assert byte_bpe.round_trip(documents(texts), model).toArrow().equals(result)


@given(strategies.lists(strategies.integers(1, 16), max_size=80))
def test_tournament_tree_first_fit_matches_linear_scan(lengths):
    bin_loads, placements = [0] * len(lengths), []
    for length in lengths:
        bin_index = next(
            bin_index for bin_index, load in enumerate(bin_loads) if load + length <= 16
        )
        placements.append((bin_index, bin_loads[bin_index]))
        bin_loads[bin_index] += length
    assert first_fit(lengths, 16) == placements


@pytest.mark.parametrize("name", [jobs.PACKING_TOKENIZER, "word_bpe_49k.json"])
def test_sequences_are_densely_packed_and_contain_each_token_once(documents, name):
    path = jobs.tokenizer_file(name)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text("fi", n % 50, n % 150) for n in range(600)),
    ]
    pieces_df = cut_pieces(documents(texts), path, 128, end_id=1, group_bytes=30_000)
    sequences = assemble_sequences(pack_pieces(pieces_df, 128), 128, pad_id=7).collect()

    ids_by_piece = {}
    for sequence in sequences:
        ids, lengths = np.frombuffer(sequence.ids, "<u4").tolist(), [
            piece.length for piece in sequence.pieces
        ]
        assert [piece.offset for piece in sequence.pieces] == np.cumsum(
            [0, *lengths[:-1]]
        ).tolist()
        assert ids[sum(lengths) :] == [7] * (128 - sum(lengths))
        ids_by_piece |= {
            (piece.doc_id, piece.start): ids[piece.offset : piece.offset + piece.length]
            for piece in sequence.pieces
        }
    encodings = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    expected = [token for encoding in encodings for token in [*encoding.ids, 1]]
    assert [
        token for piece_key in sorted(ids_by_piece) for token in ids_by_piece[piece_key]
    ] == expected
    assert len(expected) > 0.95 * 128 * len(sequences)
    assert len({sequence.sequence_id >> 32 for sequence in sequences}) > 2


@pytest.mark.parametrize("large", [False, True])
def test_duplicate_rows_are_distributed_across_groups(request, documents, large):
    if large:
        request.getfixturevalue("as_if_large")
    text = generate_text("fi", 20)
    rows = [(n, text) for n in range(200)] + [(7, text), (None, text)] * 200
    path = jobs.tokenizer_file(jobs.PACKING_TOKENIZER)
    pieces = cut_pieces(
        documents(rows), path, 2048, end_id=1, group_bytes=30 * len(text.encode())
    ).collect()
    assert Counter(piece.doc_id for piece in pieces) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert max(Counter(piece.group for piece in pieces).values()) < 60


def test_job_packs_every_edge_case_row(spark, odd_corpus):
    tokenizer = Tokenizer.from_file(jobs.tokenizer_file(jobs.PACKING_TOKENIZER))
    expected = Counter()
    for doc_id, text, _ in make_edge_case_documents():
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        pieces = {
            start: ids[start : start + 2048] for start in range(0, len(ids), 2048)
        }
        expected.update(
            (doc_id, start, len(piece), zlib.crc32(piece), len(ids))
            for start, piece in pieces.items()
        )
    assert (
        Counter(row[:5] for row in jobs.packed_pieces(spark, odd_corpus).collect())
        == expected
    )
