"""Detect short licence notices with fuzzy matching, tolerating typos and corrupted text.

A notice that allows k edits is split into k + 1 seeds, so every match contains at least one seed exactly.
An Aho-Corasick automaton finds the seeds of all notices in a single pass, and only those candidate positions
are verified with a bounded edit distance. Texts and notices are normalised to words joined by single spaces,
with A-Z lowercased. A word is a run of ASCII letters, digits and non-ASCII characters.
"""

import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from cohortstats.llm.texts import map_in_batches, text_or_empty, with_struct_fields

_WORD_RE = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_LOWER_OR_SPACE = bytes(
    byte if _WORD_RE.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()
_RESULT_SCHEMA = (
    "n_words long, notices array<struct<"
    "label: string, phrase: string, edits: int, score: double, word: long, start: int, end: int>>"
)


def _words(text: str) -> list[bytes]:
    return text.encode().translate(_LOWER_OR_SPACE).split()


@dataclass(frozen=True)
class Notice:
    """A ``phrase`` that identifies a licence, and the maximum number of character ``edits`` allowed in a match."""

    label: str
    phrase: str
    edits: int

    @classmethod
    def of(cls, label: str, raw_phrase: str, edits: int | None = None) -> "Notice":
        """Create a notice with a normalised phrase. ``edits`` defaults to one per ten characters, capped at three."""
        phrase = b" ".join(_words(raw_phrase)).decode()
        edits = min(len(phrase) // 10, 3) if edits is None else edits
        if not 0 <= 2 * edits < len(phrase):
            raise ValueError(f"{raw_phrase!r} is too short for {edits} edits")
        return cls(label, phrase, edits)

    def seeds(self) -> list[tuple[str, int]]:
        """Split the phrase into ``edits + 1`` seeds and return each with its end offset."""
        offsets = [
            len(self.phrase) * i // (self.edits + 1) for i in range(self.edits + 2)
        ]
        return [
            (self.phrase[start:end], end) for start, end in zip(offsets, offsets[1:])
        ]


# Standard short phrases for common licences. Those that differ by only a letter or two must match exactly.
NOTICES = (
    Notice.of("agpl", "Affero General Public License"),
    Notice.of("apache", "Apache License"),
    Notice.of("bsd", "BSD License", edits=0),
    Notice.of("bsd", "Redistribution and use in source and binary forms"),
    Notice.of("cc-by", "CC BY"),
    Notice.of("cc-by", "Creative Commons Attribution"),
    Notice.of("cc-by-nc", "CC BY-NC"),
    Notice.of("cc-by-nc", "Attribution-NonCommercial"),
    Notice.of("cc-by-nd", "CC BY-ND"),
    Notice.of("cc-by-sa", "CC BY-SA"),
    Notice.of("cc-by-sa", "Attribution-ShareAlike"),
    Notice.of("cc0", "CC0"),
    Notice.of("gpl", "General Public License"),
    Notice.of("lgpl", "Lesser General Public License"),
    Notice.of("mit", "MIT License"),
    Notice.of("mit", "Permission is hereby granted, free of charge"),
    Notice.of("mpl", "Mozilla Public License"),
    Notice.of("public-domain", "released into the public domain"),
    Notice.of("reserved", "All rights reserved"),
)


class NoticeFinder:
    """Matches notices using an Aho-Corasick automaton over all seeds and per-notice verification regexes."""

    def __init__(self, notices: Sequence[Notice]) -> None:
        self.patterns = {}
        self.seeds = ahocorasick.Automaton()
        for notice in dict.fromkeys(notices):
            phrase = regex.escape(notice.phrase)
            self.patterns[notice] = [
                regex.compile(f"(?:{phrase}){{e<={edits}}}")
                for edits in range(notice.edits + 1)
            ]
            for seed, end in notice.seeds():
                self.seeds.add_word(seed, [*self.seeds.get(seed, []), (notice, end)])
        self.seeds.make_automaton()

    def __call__(self, texts: pa.Array) -> list[tuple]:
        return list(map(self.scan, texts.to_pylist()))

    def scan(self, text: str) -> tuple[int, list[tuple]]:
        """Return the text's word count and its notice matches, sorted by position."""
        words = _words(text)
        normalised = b" ".join([b"", *words, b""]).decode()
        anchors = defaultdict(set)
        for last_index, seed_entries in (
            self.seeds.iter(normalised) if self.patterns else ()
        ):
            for notice, seed_end in seed_entries:
                anchors[notice].add(last_index + 1 - seed_end)
        matches = [
            (*match, notice)
            for notice, starts in anchors.items()
            for match in self._verified(notice, normalised, starts)
        ]
        if not matches:
            return len(words), []

        word_spans = [match.span() for match in _WORD_RE.finditer(text)]
        results = []
        word_index = 0
        position = 1
        for start, end, edits, notice in sorted(
            matches, key=lambda match: (*match[:3], match[3].label)
        ):
            word_index = word_index + normalised.count(" ", position, start)
            position = start
            span = (
                word_spans[word_index][0],
                word_spans[word_index + normalised.count(" ", start, end)][1],
            )
            results.append(
                (
                    notice.label,
                    notice.phrase,
                    edits,
                    1 - edits / len(notice.phrase),
                    word_index,
                    *span,
                )
            )
        return len(words), results

    def _verified(
        self, notice: Notice, normalised: str, anchors: set[int]
    ) -> list[tuple[int, int, int]]:
        """Return (start, end, edits) for each word-aligned span near the anchors that matches the notice.

        All exact matches are returned. A fuzzy match is dropped if it overlaps a better or earlier match.
        """

        def find_nearby_spaces(position: int) -> list[int]:
            window = range(
                max(position - notice.edits, 0),
                min(position + notice.edits + 1, len(normalised)),
            )
            return [i for i in window if normalised[i] == " "]

        candidates = {
            (left_space + 1, right_space)
            for anchor in anchors
            for left_space in find_nearby_spaces(anchor - 1)
            for right_space in find_nearby_spaces(anchor + len(notice.phrase))
        }
        matches, covered = [], set()
        for edits, pattern in enumerate(self.patterns[notice]):
            for start, end in sorted(candidates):
                if (
                    not edits or covered.isdisjoint(range(start, end))
                ) and pattern.fullmatch(normalised[start:end]):
                    matches.append((start, end, edits))
                    covered.update(range(start, end))
        return matches


def find_notices(
    docs: DataFrame, notices: Sequence[Notice] = NOTICES, text_col: str = "text"
) -> DataFrame:
    """Scan each full text and add ``n_words`` and ``notices`` (sorted by position), without a shuffle.

    Each match has the notice's ``label`` and ``phrase``, the edit distance ``edits``, a ``score`` of
    ``1 - edits / len(phrase)``, the zero-based index of its first ``word``, and its ``start`` and
    exclusive ``end`` as code point offsets in the original text. Different notices may overlap. Null and
    empty texts have no words and no notices, and duplicate rows get the same result.
    """
    return with_struct_fields(
        docs,
        map_in_batches(
            text_or_empty(text_col), _RESULT_SCHEMA, lambda: NoticeFinder(notices)
        ),
    )
