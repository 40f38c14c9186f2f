"""Tests for SimHash fingerprints, Golay keys and connected components against brute-force references."""

import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_overlap, col, count_if, size

from cohortstats.llm import jobs
from cohortstats.llm.components import component_roots
from cohortstats.llm.golay import golay_keys
from cohortstats.llm.hamming_join import assign_buckets, find_near_duplicate_edges
from cohortstats.llm.simhash import drop_near_duplicates
from cohortstats.operators.reshape import create_literal_df
from cohortstats.session import ROWS_PER_TASK_KEY, settings
from tests.llm import plain
from tests.llm.corpora import make_edge_case_documents, generate_text


def flip_bits(fingerprint: int, bits) -> int:
    """Flip the given bit positions and return the fingerprint as a signed 64-bit integer."""
    return ((fingerprint ^ sum(1 << bit for bit in bits)) + 2**63) % 2**64 - 2**63


def test_fingerprints_within_four_bits_share_a_key_and_distant_ones_do_not(spark):
    rng = random.Random(0)
    pairs = []
    segments = (range(22), range(22, 43), range(43, 64))
    for flip_counts in [
        *(split for split in product(range(5), repeat=3) if sum(split) <= 4),
        (11, 10, 11),
    ] * 150:
        fingerprint = flip_bits(rng.getrandbits(64), [])
        bits = [
            bit
            for segment, count in zip(segments, flip_counts)
            for bit in rng.sample(segment, count)
        ]
        pairs.append((fingerprint, flip_bits(fingerprint, bits), len(bits)))
    keys = [golay_keys(col(name)) for name in "ab"]
    summary_df = create_literal_df(spark, pairs, "a long, b long, errors int").select(
        count_if(arrays_overlap(*keys) != (col("errors") <= 4)), F.max(size(keys[0]))
    )
    assert tuple(summary_df.first()) == (0, 127)


@pytest.fixture(scope="module")
def crowd() -> list[int]:
    """Return fingerprints: dense and sparse clusters, a chain of 4-bit steps with one 5-bit gap, and random values."""
    rng = random.Random(1)
    dense = [
        flip_bits(-77, rng.sample(range(12), rng.randint(0, 6))) for _ in range(150)
    ]
    sparse = [flip_bits(2**40, rng.sample(range(64), 3)) for _ in range(100)]
    chain = [
        flip_bits(0x5A5A5A5A5A5A5A5A, range(length))
        for length in [*range(0, 32, 4), *range(33, 64, 4)]
    ]
    return sorted(
        {
            *dense,
            *sparse,
            *chain,
            *(flip_bits(rng.getrandbits(64), []) for _ in range(100)),
        }
    )


@pytest.mark.parametrize("distance, bucket_limit", [(4, 4096), (4, 40), (1, 40)])
def test_edges_yield_same_components_as_all_pairs_comparison(
    spark, crowd, distance, bucket_limit
):
    nodes_df = create_literal_df(spark, zip(crowd), "fingerprint long")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "97"}):
        edges = (
            find_near_duplicate_edges(nodes_df, distance, bucket_limit)
            .distinct()
            .collect()
        )
    assert plain.connected_components(crowd, edges) == plain.near_duplicate_components(
        dict(zip(crowd, crowd)), distance
    )


def test_dense_cluster_is_split_to_respect_bucket_limit(spark):
    nodes_df = spark.range(600).selectExpr("pmod(xxhash64(id), 4194304) AS fingerprint")
    bucket_counts = (
        assign_buckets(nodes_df, 4, limit).groupBy("key").count()
        for limit in (10**6, 50)
    )
    max_sizes = [
        counts_df.agg(F.max("count")).first()[0] for counts_df in bucket_counts
    ]
    assert max_sizes[0] == 600 and max_sizes[1] <= 50


def test_connected_components_of_long_path_and_star_graphs(spark):
    path = random.Random(2).sample(range(1000), 200)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])]
    edges += [*((5000, 2000 + n) for n in range(300)), (-1, -2)]
    expected = plain.connected_components(
        {node for edge in edges for node in edge}, edges
    )
    with settings(spark, {ROWS_PER_TASK_KEY: "100"}):
        roots_df = component_roots(
            create_literal_df(spark, edges, "node long, parent long")
        )
    assert sorted(roots_df.collect()) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_job_matches_reference_on_edge_case_rows(spark, odd_corpus):
    rows = make_edge_case_documents()
    fingerprints = {
        index: plain.simhash(text) for index, (_, text, _) in enumerate(rows)
    }
    components = plain.near_duplicate_components(fingerprints)

    def get_component_min_id(index: int) -> int | None:
        ids = [
            rows[other][0]
            for other in components
            if components[other] == components[index]
        ]
        return min((doc_id for doc_id in ids if doc_id is not None), default=None)

    expected = Counter(
        (rows[index][0], f"{value:016x}", get_component_min_id(index))
        for index, value in fingerprints.items()
    )
    assert (
        Counter(row[:3] for row in jobs.near_copies(spark, odd_corpus).collect())
        == expected
    )


def test_keeps_exactly_one_row_per_near_duplicate_group(documents):
    text_a, text_b, text_c, text_d = (
        generate_text("pl", 3000, seed) for seed in range(4)
    )
    rows = [
        (5, text_a),
        (3, text_a + " more"),
        (None, text_a),
        (7, text_b),
        (7, text_b),
        (None, text_c),
        (None, text_d),
    ]
    deduplicated_df = drop_near_duplicates(documents([*rows, (9, None), (8, " ")]))
    assert Counter(map(tuple, deduplicated_df.collect())) == Counter(
        [rows[1], rows[3], rows[5], rows[6], (8, " ")]
    )
