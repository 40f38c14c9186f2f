"""Blocking keys for 64-bit fingerprints. Any two within Hamming distance 4 share at least one key.

The (23, 12) Golay code is perfect: every 23-bit word is within distance 3 of exactly one codeword,
its nearest. Words at distance 1 decode to that codeword or to five others, and these one or six
codeword indices are the word's fuzzy keys. Two words within distance 2 share a fuzzy key: the index
decoded from a word at distance 1 from both.

Each fingerprint is split into three segments, so four bit errors fall into one of two cases:

- One segment has no errors. Another then has at most two, and the key combines the exact value of the
  first with a fuzzy key of the second.
- The errors split 1, 1 and 2. A word halfway between the fingerprints differs from each by one bit in
  each of two segments, and the key is its three indices. At least one is that segment's nearest codeword.

This yields about a hundred keys of 33 to 36 bits, so buckets stay small even with billions of fingerprints.
"""

from itertools import combinations, permutations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    flatten,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    transform,
)

from cohortstats.functions.columns import nested_literal
from cohortstats.llm.texts import evaluate_once

MAX_DISTANCE = 4

# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1. A codeword is its 12-bit index followed by 11 check bits.
_GENERATOR = 0b110001110101
_INDEX_BITS, _CHECK_BITS = 12, 11
# Bit offset and width of each segment. Segments are zero-padded to 23 bits.
_BIT_SEGMENTS = ((0, 22), (22, 21), (43, 21))


def _syndrome(word: int) -> int:
    while (shift := word.bit_length() - _GENERATOR.bit_length()) >= 0:
        word ^= _GENERATOR << shift
    return word


def bit_patterns(width: int, max_set_bits: int) -> list[int]:
    """Return all ``width``-bit integers with at most ``max_set_bits`` bits set, by ascending Hamming weight."""
    return [
        sum(1 << bit for bit in bits)
        for n in range(max_set_bits + 1)
        for bits in combinations(range(width), n)
    ]


def nearby_indices(word: Column) -> Column:
    """Return a 23-bit word's fuzzy keys: the indices of codewords within Hamming distance 4, nearest first."""
    corrections = [[] for _ in range(2**_CHECK_BITS)]
    for error in bit_patterns(_INDEX_BITS + _CHECK_BITS, 4):
        corrections[_syndrome(error)].append(error >> _CHECK_BITS)
    check_bits = nested_literal(
        [_syndrome(index << _CHECK_BITS) for index in range(2**_INDEX_BITS)],
        "array<int>",
    )
    index = shiftright(word, _CHECK_BITS)
    syndrome = check_bits[index.cast("int")].bitwiseXOR(
        word.bitwiseAND(2**_CHECK_BITS - 1).cast("int")
    )
    return transform(
        nested_literal(corrections, "array<array<long>>")[syndrome],
        lambda mask: mask.bitwiseXOR(index),
    )


def _extend_keys(keys: Column, indices: Column) -> Column:
    """Return the Cartesian product of keys and indices, appending each index as the low bits of the key."""
    return flatten(
        transform(
            keys,
            lambda key: transform(
                indices, lambda index: shiftleft(key, _INDEX_BITS) + index
            ),
        )
    )


def golay_keys(fingerprint: Column) -> Column:
    """Return an array of the fingerprint's distinct blocking keys."""
    segments = [
        shiftrightunsigned(fingerprint, offset).bitwiseAND(2**width - 1)
        for offset, width in _BIT_SEGMENTS
    ]

    def build_keys(fuzzy_keys: Column) -> Column:
        nearest, others = (
            [F.slice(fuzzy_keys[i], *slice_args) for i in range(3)]
            for slice_args in ((1, 1), (2, 5))
        )
        # A tag in the high bits prevents key collisions among the six permutations and with the triples.
        exact_segment_keys = [
            _extend_keys(
                array(segments[exact_index] + (tag << 24)), fuzzy_keys[fuzzy_index]
            )
            for tag, (exact_index, fuzzy_index) in enumerate(
                permutations(range(3), 2), start=1
            )
        ]
        triples = [
            (nearest[0], fuzzy_keys[1], fuzzy_keys[2]),
            (others[0], nearest[1], fuzzy_keys[2]),
            (others[0], others[1], nearest[2]),
        ]
        return concat(
            *exact_segment_keys,
            *(
                _extend_keys(_extend_keys(first, second), third)
                for first, second, third in triples
            ),
        )

    return evaluate_once(transform(array(*segments), nearby_indices), build_keys)
