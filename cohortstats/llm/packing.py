"""Pack tokenised documents into fixed-length training sequences with little padding.

A document is split into chunks only if it exceeds the sequence length. Chunks are randomly assigned
to fixed-size groups, and each group is packed independently using first-fit decreasing. Groups are
large enough to represent the length distribution, so each wastes little more than its last sequence.
"""

import json
import math
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    rpad,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from cohortstats.functions.columns import column
from cohortstats.llm.texts import BatchFunction, map_in_batches, text_or_empty
from cohortstats.llm.word_cache import WordCache
from cohortstats.operators.lookup import Lookup
from cohortstats.sources.workspace import releasing, stage

_PIECES_SCHEMA = (
    "array<struct<start: long, length: long, doc_tokens: long, ids: binary>>"
)
# A sequence id is the group number, left-shifted by this many bits, plus the sequence's index in the group.
_GROUP_SHIFT = 32


def first_fit(lengths: list[int], capacity: int) -> list[tuple[int, int]]:
    """Assign each length to the first bin with enough space and return its (bin index, offset).

    A tournament tree tracks the maximum free space per subtree of bins, so each placement takes logarithmic time.
    """
    if not all(0 <= length <= capacity for length in lengths):
        raise ValueError(f"a piece does not fit a sequence of {capacity}")
    # First fit leaves at most one bin half empty.
    num_leaves = 1 << (2 * sum(lengths) // capacity).bit_length()
    free_space = [capacity] * (2 * num_leaves)
    placements = []
    for length in lengths:
        node = 1
        while node < num_leaves:
            node = 2 * node + (free_space[2 * node] < length)
        placements.append((node - num_leaves, capacity - free_space[node]))
        free_space[node] -= length
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
    return placements


def _supports_word_cache(config: dict) -> bool:
    """Return whether the tokenizer is plain byte-level BPE, whose output ``WordCache`` can reproduce."""
    splitter = config["pre_tokenizer"] or {}
    is_plain = (
        splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter["add_prefix_space"]
    )
    return is_plain and not config["normalizer"] and not config["model"].get("dropout")


def _make_chunker(
    tokenizer_json: str, supports_cache: bool, length: int, end_id: int
) -> BatchFunction:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    cache = WordCache(
        encode,
        [
            len(tokenizer.id_to_token(n) or "")
            for n in range(tokenizer.get_vocab_size())
        ],
    )
    # Added tokens are matched before pre-tokenisation, so batches containing one bypass the word cache.
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]

    def chunk_document(document: pa.ListScalar) -> list[tuple]:
        ids = np.append(document.values.to_numpy(), end_id).astype("<u4")
        chunks = (
            (start, ids[start : start + length]) for start in range(0, len(ids), length)
        )
        return [
            (start, len(chunk), len(ids), chunk.tobytes()) for start, chunk in chunks
        ]

    def chunk_batch(texts: pa.Array) -> list:
        strings = texts.to_pylist()
        use_cache = supports_cache and not any(
            token in string for token in added_tokens for string in strings
        )
        return list(
            map(
                chunk_document,
                (
                    cache(texts)
                    if use_cache
                    else pa.array(encode(strings), pa.list_(pa.int32()))
                ),
            )
        )

    return chunk_batch


def _assign_random_groups(df: DataFrame, group_bytes: int, seed: int) -> DataFrame:
    """Assign each ``id`` and ``text`` a random ``group``. Only hashes and sizes are shuffled to find duplicates."""
    hashed = df.withColumn("draw", xxhash64(lit(seed), "id", "text"))
    size = octet_length("text").cast("long") + 1
    sizes = stage(
        hashed.groupBy("draw").agg(count("*").alias("rows"), F.sum(size).alias("bytes"))
    )
    num_groups = math.ceil((sizes.agg(F.sum("bytes")).first()[0] or 1) / group_bytes)
    hot_keys = sizes.filter((col("rows") > 1) & (col("bytes") > group_bytes)).select(
        "draw"
    )
    if not hot_keys.isEmpty():
        hot_key_lookup = Lookup.computed(hot_keys)
        # Sort so that a partition's duplicates get the same salts regardless of read order on a task retry.
        duplicates = hot_key_lookup.join(
            hashed, ["draw"], "left_semi"
        ).sortWithinPartitions("draw")
        salted = duplicates.withColumn(
            "draw", xxhash64("draw", monotonically_increasing_id())
        )
        hashed = hot_key_lookup.join(hashed, ["draw"], "left_anti").unionByName(salted)
    return hashed.select("id", "text", pmod("draw", lit(num_groups)).alias("group"))


@releasing
def cut_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    length: int,
    end_id: int,
    key: str = "doc_id",
    text: str = "text",
    group_bytes: int = 2**22,
    seed: int = 0,
) -> DataFrame:
    """Tokenise each full text, append ``end_id``, and split it into chunks of at most ``length`` tokens.

    Each chunk has its document id, its ``start`` and ``length`` within ``doc_tokens``, its token ``ids``
    as little-endian uint32 values, and a ``group``. Each group holds about ``group_bytes`` of text,
    regardless of corpus size. Groups are assigned by hashing the id, text and ``seed``, which spreads
    out copies with different ids and distinct texts with null ids, and is deterministic across retries.
    Null or empty text yields only ``end_id``. Duplicate rows are kept, and are assigned to groups
    independently if their combined size exceeds one group.
    """
    tokenizer_json = Path(tokenizer_path).read_text("utf-8")
    supports_cache = _supports_word_cache(json.loads(tokenizer_json))
    df = _assign_random_groups(
        docs.select(column(key).alias("id"), text_or_empty(text).alias("text")),
        group_bytes,
        seed,
    )
    chunks = map_in_batches(
        col("text"),
        _PIECES_SCHEMA,
        lambda: _make_chunker(tokenizer_json, supports_cache, length, end_id),
    )
    return df.withColumn("pieces", chunks).select(
        col("id").alias(key), "group", inline("pieces")
    )


def pack_pieces(chunks: DataFrame, length: int, key: str = "doc_id") -> DataFrame:
    """Assign each chunk from ``cut_pieces`` a ``sequence_id`` and an ``offset``, contiguous from 0.

    Chunks of equal length are ordered by id and start. Sequence ids are unique but not consecutive.
    Other columns are passed through, so drop ``ids`` first if only the layout is needed.
    """
    chunks = chunks.drop("sequence_id", "offset")
    sort_keys = [
        ("length", "descending"),
        (key, "ascending"),
        ("start", "ascending"),
        ("doc_tokens", "ascending"),
    ]

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by(sort_keys)
        bins, offsets = np.array(first_fit(group["length"].to_pylist(), length)).T
        sequence_ids = bins + (group["group"][0].as_py() << _GROUP_SHIFT)
        return group.append_column("sequence_id", pa.array(sequence_ids)).append_column(
            "offset", pa.array(offsets)
        )

    schema = (
        StructType(list(chunks.schema.toNullable()))
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    return chunks.groupBy("group").applyInArrow(pack_group, schema).drop("group")


def assemble_sequences(
    packed: DataFrame, length: int, pad_id: int, key: str = "doc_id"
) -> DataFrame:
    """Return one row per sequence, with ``ids`` padded to ``length`` and chunk offsets and sources in ``pieces``."""
    chunks = sort_array(
        collect_list(struct("offset", column(key), "start", "length", "ids"))
    )
    token_bytes = aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return (
        packed.groupBy("sequence_id")
        .agg(chunks.alias("parts"))
        .select(
            "sequence_id",
            rpad(token_bytes, 4 * length, lit(pad_id.to_bytes(4, "little"))).alias(
                "ids"
            ),
            transform("parts", lambda chunk: chunk.dropFields("ids")).alias("pieces"),
        )
    )
