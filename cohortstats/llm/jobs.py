"""Jobs that run the corpus operators on a directory of tables with production parameters.

Each job returns one compact row per document, page or chunk, containing the operator's decisions and
hashes of its output text or ids so that runs can be compared.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    broadcast,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    sort_array,
    transform,
    xxhash64,
)

from cohortstats.llm import byte_bpe
from cohortstats.llm.exact_dedup import mark_copies
from cohortstats.llm.extraction import (
    extract_main_text,
    fit_block_tree,
    labelled_blocks,
)
from cohortstats.llm.identifiers import KINDS
from cohortstats.llm.language import fit_language_model, identify_language
from cohortstats.llm.licences import find_notices
from cohortstats.llm.packing import cut_pieces, pack_pieces
from cohortstats.llm.quality import LikelihoodRatio, evaluate_quality
from cohortstats.llm.sanitisation import sanitise
from cohortstats.llm.sharding import (
    record_size,
    shard_records,
    with_unique_key,
    write_shards,
)
from cohortstats.llm.simhash import near_duplicate_groups
from cohortstats.llm.texts import text_or_empty
from cohortstats.sources.tables import read_table
from cohortstats.sources.workspace import checkpoint, new_output_path, releasing, stage

NUM_SHARDS = 24
SEQUENCE_LENGTH, END_ID = 2048, 1
PACKING_TOKENIZER = "byte_bpe_50k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
# Notice phrases whose exact matches are counted separately.
BASE_PHRASES = ("cc by", "general public license", "all rights reserved")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: the TOKENIZER_DIR environment variable)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


@releasing
def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The 25% of documents marked ``held_out`` are excluded from training."""
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    model = fit_language_model(docs.filter(~col("held_out")))
    return identify_language(docs, model).select(
        "doc_id",
        "held_out",
        "lang_pred",
        "score",
        "n_words",
        F.size("lang_spans").alias("n_spans"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in code points."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    extracted = extract_main_text(pages, fit_block_tree(labelled_blocks(spark)))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


@releasing
def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's direct identifiers by kind and list all spans replaced during sanitisation."""

    def serialise_spans(spans: Column) -> Column:
        return concat_ws(
            ",",
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return sanitise(_read_documents(spark, data_dir)).select(
        "doc_id",
        *[F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS],
        sha2(serialise_spans(filter_spans(*KINDS)), 256).alias("base_sha256"),
        serialise_spans(col("spans")).alias("spans"),
        sha2("sanitised", 256).alias("sanitised_sha256"),
    )


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document, with the count and positions of exact ``BASE_PHRASES`` matches."""

    def format_labels(notices: Column) -> Column:
        return concat_ws(",", sort_array(array_distinct(notices["label"])))

    base_matches = F.filter(
        "notices",
        lambda notice: (notice["edits"] == 0) & notice["phrase"].isin(*BASE_PHRASES),
    )
    return find_notices(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["word"]).alias("first_word"),
        array_max(base_matches["word"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(col("notices")).alias("labels"),
        coalesce(array_max("notices.score"), lit(0.0)).alias("score"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates."""
    return mark_copies(_read_documents(spark, data_dir))


@releasing
def document_shards(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign each document a ``shard``, balanced by byte size, and a ``slot`` (its position in the shard).

    Shards are written to a new directory in the shared workspace, and the result is read back from them.
    The slot map is persisted in ``output`` and rebalanced by later runs on the same directory. Rows with
    a duplicate id, or with a null id and duplicate text, are distributed like any other rows.
    """
    size = record_size().alias("size")
    checksum = crc32(text_or_empty("text")).alias("text_crc32")
    records = _read_documents(spark, data_dir).select("doc_id", "text", size, checksum)
    keyed = with_unique_key(
        records, coalesce("doc_id", "text_crc32"), ["doc_id", "size", "text_crc32"]
    )
    slot_map_dir = output or new_output_path(spark, "slot-map")
    shard_dir = new_output_path(spark, "shards")
    sharded = shard_records(
        keyed, col("unique_key"), col("size"), NUM_SHARDS, slot_map_dir
    )
    output_rows = sharded.select("doc_id", "text", "virtual_slot", "position", "shard")
    write_shards(output_rows, shard_dir)
    written = spark.read.schema(output_rows.schema).parquet(shard_dir)
    return written.select(
        "doc_id",
        size,
        checksum,
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with hashes of its token ids and of the decoded bytes."""
    model = byte_bpe.build_sentencepiece_model(
        byte_bpe.read_ranks(tokenizer_file(MULTILINGUAL_RANKS, tokenizer_dir))
    )
    return byte_bpe.round_trip(_read_documents(spark, data_dir), model).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack tokenised document chunks into training sequences and return each chunk's sequence id and offset."""
    tokenizer_path = tokenizer_file(PACKING_TOKENIZER, tokenizer_dir)
    chunks = cut_pieces(
        _read_documents(spark, data_dir), tokenizer_path, SEQUENCE_LENGTH, END_ID
    )
    return pack_pieces(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    ).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


@releasing
def quality_verdicts(
    spark: SparkSession, data_dir: str, sample_rows: int = 200_000
) -> DataFrame:
    """Return each document's quality metrics and verdict.

    The likelihood ratio's trusted distribution is fitted on at most ``sample_rows`` documents labelled
    as high quality, whose ids take about 22 MB to broadcast. The raw distribution uses all documents.
    """
    docs = _read_documents(spark, data_dir)
    good_ids = (
        read_table(spark, data_dir, "labels")
        .filter(col("quality") == 1)
        .select("doc_id")
        .dropna()
        .distinct()
    )
    sampled_ids = checkpoint(
        good_ids.orderBy(xxhash64("doc_id"), "doc_id").limit(sample_rows)
    )
    trusted_docs = docs.join(broadcast(sampled_ids), "doc_id", "left_semi")
    scored = evaluate_quality(docs, LikelihoodRatio.fit(trusted_docs, docs))
    return scored.select(*scored.drop("text", "log_ratio").columns, "log_ratio")
