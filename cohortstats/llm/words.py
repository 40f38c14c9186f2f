"""Vectorized word tokenization, dictionary-encoded so downstream steps run once per distinct word."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class Words:
    """Words in a batch of texts, each with its source row, code point offsets and UTF-32 ``spelling``."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    spelling: pa.DictionaryArray

    @classmethod
    def of(cls, texts: Sequence[str], normalize_char: Callable[[str], str]) -> "Words":
        """Split texts into words. ``normalize_char`` normalizes word characters and returns "" for all others."""
        code_points = np.frombuffer(
            f" {' '.join(texts)} ".encode("utf-32-le"), np.uint32
        )
        char_map = np.zeros(code_points.max() + 1, np.uint32)
        char_map[code_points] = 1
        char_map[char_map > 0] = [
            ord(normalize_char(chr(code)) or "\0") for code in np.flatnonzero(char_map)
        ]
        code_points = char_map.take(code_points)

        is_word_char = code_points > 0
        start, end = (
            np.flatnonzero(is_word_char[1:] != is_word_char[:-1]).reshape(-1, 2).T
        )
        offsets = 4 * np.concatenate([[0], np.cumsum(end - start)])
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(code_points[is_word_char])]
        spelling = pa.Array.from_buffers(
            pa.large_binary(), len(start), buffers
        ).dictionary_encode()
        text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
        row = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(start, text_starts))
        )
        return cls(row, start - text_starts[row], end - text_starts[row], spelling)

    def letters(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated code points of the distinct words and their offsets, including the end offset."""
        distinct_words = self.spelling.dictionary
        offsets = (
            np.frombuffer(
                distinct_words.buffers()[1], np.int64, len(distinct_words) + 1
            )
            // 4
        )
        return (
            np.frombuffer(distinct_words.buffers()[2], np.uint32, offsets[-1]),
            offsets,
        )

    def vocabulary(self) -> list[str]:
        """Return the distinct words."""
        code_points, offsets = self.letters()
        return (
            np.insert(code_points, offsets[1:], 0)
            .tobytes()
            .decode("utf-32-le")
            .split("\0")[:-1]
        )
