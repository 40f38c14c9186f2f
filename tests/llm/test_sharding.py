"""Tests for slot map balancing, versioning and shard assignment."""

import zlib
from urllib.parse import urlparse

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from cohortstats.llm import jobs
from cohortstats.llm.sharding import (
    NUM_VIRTUAL_SLOTS,
    SlotLoads,
    SlotMap,
    records_to_move,
    shard_records,
    virtual_slot,
    with_unique_key,
    write_shards,
)
from cohortstats.session import ROWS_PER_TASK_KEY, settings
from tests.llm.corpora import make_edge_case_documents, write_documents

SIZES = np.random.default_rng(0).lognormal(8, 1, 4096).astype(np.int64)
LOADS = SlotLoads(np.ones_like(SIZES), SIZES)


def shard_imbalance(slot_map: SlotMap, sizes: np.ndarray) -> float:
    shard_sizes = np.bincount(slot_map.owners, sizes, slot_map.shards)
    return np.ptp(shard_sizes) / shard_sizes.mean()


@pytest.mark.parametrize("shards, least_share", [(24, 0), (25, 1 / 25), (23, 1 / 24)])
def test_rebalancing_keeps_data_movement_near_minimum(shards, least_share):
    old_map = SlotMap.balanced(LOADS, 24)
    new_map = old_map.rebalanced(LOADS, shards)
    moved_fraction = (
        SIZES[np.not_equal(old_map.owners, new_map.owners)].sum() / SIZES.sum()
    )
    assert (old_map.version, new_map.version, max(new_map.owners)) == (1, 2, shards - 1)
    assert (
        shard_imbalance(new_map, SIZES) <= 0.005 and moved_fraction <= 1.1 * least_share
    )


def test_oversized_slot_gets_dedicated_shard():
    sizes = np.append(SIZES, SIZES.sum())
    owners = SlotMap.balanced(SlotLoads(sizes, sizes), 5).owners
    assert owners.count(owners[-1]) == 1


def test_versions_are_persisted_and_only_moved_slots_change_shard(spark, tmp_path):
    records_df = spark.range(3000).selectExpr("id", "id % 97 AS size")
    key = col("id")
    map_dir = (tmp_path / "map").as_uri()
    sharded_dfs = [
        shard_records(records_df, key, col("size"), num_shards, map_dir, slots=512)
        for num_shards in (4, 4, 5)
    ]
    old_map = SlotMap.load(spark, map_dir, 1)
    new_map = SlotMap.load(spark, map_dir)
    before, after = (
        df.toPandas().set_index("id").shard.sort_index() for df in sharded_dfs[1:]
    )

    moved_ids = {
        row.id for row in records_to_move(records_df, key, old_map, new_map).collect()
    }
    assert new_map.version == 2 and moved_ids == set(after.index[before != after])
    with pytest.raises(FileExistsError):
        old_map.save(spark, map_dir)
    write_shards(sharded_dfs[2], str(tmp_path / "shards"))
    assert list(pd.read_parquet(tmp_path / "shards" / "shard=4").position) == list(
        range((after == 4).sum())
    )


def test_first_record_per_key_keeps_its_slot(spark):
    records_df = spark.range(60).selectExpr(
        "nullif(id % 20, 0) AS _key", "id AS _number"
    )
    keyed_df = with_unique_key(records_df, col("_key"), ["_number"])
    same_slot = virtual_slot(col("unique_key"), NUM_VIRTUAL_SLOTS) == virtual_slot(
        col("_key"), NUM_VIRTUAL_SLOTS
    )
    assert (
        keyed_df.columns == [*records_df.columns, "unique_key"]
        and keyed_df.select("unique_key").distinct().count() == 60
    )
    assert sorted(
        row["_number"] for row in keyed_df.where(same_slot).collect()
    ) == list(range(20))


def test_job_assigns_each_edge_case_row_exactly_once(spark, odd_corpus):
    result_pdf = jobs.document_shards(spark, odd_corpus).toPandas()
    texts = [(text or "").encode() for _, text, _ in make_edge_case_documents()]
    assert sorted(zip(result_pdf["size"], result_pdf.text_crc32)) == sorted(
        (len(text) + 8, zlib.crc32(text)) for text in texts
    )
    assert set(result_pdf.shard) == set(range(24))
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in result_pdf.groupby("shard").slot
    )


@pytest.mark.parametrize("rows_per_task", [500_000, 1])
def test_job_reads_result_from_ordered_shards_containing_input_texts(
    spark, tmp_path, rows_per_task
):
    rows = [(n, f"text {n}", "en") for n in range(600)]
    with settings(
        spark,
        {
            ROWS_PER_TASK_KEY: str(rows_per_task),
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        result_df = jobs.document_shards(spark, write_documents(tmp_path, rows))
    (output_dir,) = {
        urlparse(path).path.partition("/shard=")[0] for path in result_df.inputFiles()
    }
    written_pdf = pd.read_parquet(output_dir)
    assert sorted(zip(written_pdf.doc_id, written_pdf.text)) == [
        row[:2] for row in rows
    ]
    assert all(
        list(positions) == list(range(len(positions)))
        for _, positions in written_pdf.groupby("shard", observed=True).position
    )


@pytest.mark.parametrize("hot_id, rows_per_task", [(7, 100), (None, 500_000)])
def test_shards_stay_balanced_under_key_skew(spark, tmp_path, hot_id, rows_per_task):
    rows = [(n, "x" * (n % 90), "en") for n in range(2000)] + [
        (hot_id, "y" * 45, "en")
    ] * 1000
    with settings(spark, {ROWS_PER_TASK_KEY: str(rows_per_task)}):
        result_pdf = jobs.document_shards(
            spark, write_documents(tmp_path, rows)
        ).toPandas()
    shard_sizes = result_pdf.groupby("shard")["size"].sum()
    assert (
        len(result_pdf) == 3000
        and len(shard_sizes) == 24
        and np.ptp(shard_sizes) < 0.02 * shard_sizes.mean()
    )
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in result_pdf.groupby("shard").slot
    )
