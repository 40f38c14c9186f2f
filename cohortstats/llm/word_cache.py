"""Byte-level BPE tokenization with a cache, so each distinct word is encoded only once."""

from collections.abc import Callable, Iterable
from itertools import chain

import numpy as np
import pyarrow as pa

# Pre-tokenization regex that byte-level BPE tokenizers apply before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_WORDS_PER_PASSAGE, _PASSAGES_PER_CALL = 128, 256


def _build_boundary_table() -> np.ndarray:
    """Build a lookup table of the byte pairs between which text can be split safely.

    A split is safe if no ``SPLIT_PATTERN`` match spans the pair or looks ahead past its first byte. This holds
    for non-whitespace followed by ASCII whitespace, and for an ASCII letter followed by an ASCII non-letter.
    """
    codes = np.arange(256)
    may_end_space = np.isin(
        codes,
        [space.encode()[-1] for space in map(chr, range(0x3001)) if space.isspace()],
    )
    is_space, is_letter = (
        np.array([test(bytes([code])) for code in codes])
        for test in (bytes.isspace, bytes.isalpha)
    )
    return (
        np.outer(~may_end_space, is_space)
        | np.outer(is_letter, (codes < 128) & ~is_letter)
    ).ravel()


_BOUNDARY_TABLE = _build_boundary_table()


def _flatten_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated bytes, offsets and safe-split mask of ``texts``, which must not contain nulls."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    can_split = np.zeros(len(data) + 1, bool)
    can_split[1:-1] = _BOUNDARY_TABLE.take(data[:-1].astype(np.uint16) << 8 | data[1:])
    return data, offsets - offsets[0], can_split


def _strings_from_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)


class WordCache:
    """Tokenizer cache that returns the same IDs as ``encode`` on whole texts, but encodes only uncached words.

    ``token_bytes`` holds the byte length of each token. Once the cache exceeds ``capacity`` words, it
    evicts all but the earliest ``capacity // 2`` entries, which tend to be the most frequent words.
    """

    def __init__(
        self,
        encode: Callable[[list[str]], Iterable[list[int]]],
        token_bytes: list[int],
        capacity: int = 500_000,
    ) -> None:
        self.encode = encode
        self.token_bytes = np.array(token_bytes)
        self.capacity = capacity
        self.words = pa.array([], pa.large_string())
        self.ids = pa.array([], pa.list_(pa.int32()))

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        if len(self.words) > self.capacity:
            self.words, self.ids = (
                self.words[: self.capacity // 2],
                self.ids[: self.capacity // 2],
            )
        data, offsets, is_boundary = _flatten_texts(texts)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        num_cached = len(self.words)
        dict_encoded = pa.concat_arrays(
            [self.words, _strings_from_buffers(data, word_offsets)]
        ).dictionary_encode()
        self.words = dict_encoded.dictionary
        if len(self.words) > num_cached:
            self.ids = pa.concat_arrays(
                [self.ids, self._encoded(self.words[num_cached:])]
            )
        token_ids = self.ids.take(dict_encoded.indices[num_cached:])
        return pa.ListArray.from_arrays(
            token_ids.offsets.take(np.searchsorted(word_offsets, offsets)),
            token_ids.values,
        )

    def _encoded(self, words: pa.Array) -> pa.ListArray:
        """Concatenate words into passages at safe boundaries, encode them, and split the IDs by token byte length."""
        data, offsets, can_split = _flatten_texts(words)
        is_passage_start = ~can_split[offsets]
        is_passage_start[::_WORDS_PER_PASSAGE] = True
        passages = _strings_from_buffers(data, offsets[is_passage_start]).to_pylist()
        batches = (
            passages[i : i + _PASSAGES_PER_CALL]
            for i in range(0, len(passages), _PASSAGES_PER_CALL)
        )
        ids = np.fromiter(
            chain.from_iterable(chain.from_iterable(map(self.encode, batches))),
            np.int32,
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(np.cumsum(self.token_bytes[ids]), offsets, "right"), ids
        )
