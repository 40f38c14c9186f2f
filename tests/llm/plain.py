"""Simple, unoptimised reference implementations to test the operators against."""

import base64
import re
from itertools import combinations
from pathlib import Path

import tiktoken
import xxhash

from cohortstats.llm.word_cache import SPLIT_PATTERN

IDENTIFIER_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def identifiers(text: str | None) -> list[tuple[str, int, int]]:
    def is_valid(kind: str, candidate: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", candidate)]
        if kind == "ip":
            return all(float(octet) <= 255 for octet in candidate.split("."))
        if kind == "card":
            luhn_terms = [
                digit * (1 + i % 2) for i, digit in enumerate(reversed(digits))
            ]
            return (
                12 <= len(digits) <= 19
                and sum(n - 9 if n > 9 else n for n in luhn_terms) % 10 == 0
            )
        return kind == "email" or 9 <= len(digits) <= 15

    spans = [
        (match.start(), priority, kind, match.end())
        for priority, (kind, pattern) in enumerate(IDENTIFIER_PATTERNS.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def tokenize_licence_text(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def edit_distance(source: str, target: str) -> int:
    costs = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        prev_costs, costs = costs, [i]
        for j, target_char in enumerate(target):
            costs.append(
                min(
                    prev_costs[j] + (source_char != target_char),
                    prev_costs[j + 1] + 1,
                    costs[j] + 1,
                )
            )
    return costs[-1]


def simhash(text: str | None, shingle_words: int = 4) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))
    shingles = [
        " ".join(words[start : start + shingle_words])
        for start in range(max(len(words) - shingle_words + 1, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}


def near_duplicate_components(
    fingerprints: dict[int, int], max_distance: int = 4
) -> dict[int, int]:
    pairs = combinations(fingerprints, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]
    return connected_components(fingerprints, edges)


def load_tiktoken_encoding(path: str) -> tiktoken.Encoding:
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
