"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but
the last preserve their input columns. Null text is treated as empty, null ids sort last, duplicate
rows are reduced to one, and every stage accepts an empty table.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, size, struct, when

from cohortstats.llm.exact_dedup import drop_copies
from cohortstats.llm.jobs import (
    END_ID,
    PACKING_TOKENIZER,
    SEQUENCE_LENGTH,
    tokenizer_file,
)
from cohortstats.llm.language import fit_language_model, filter_by_language_score
from cohortstats.llm.packing import cut_pieces, pack_pieces
from cohortstats.llm.sanitisation import sanitise
from cohortstats.llm.simhash import drop_near_duplicates
from cohortstats.session import build_session
from cohortstats.sources.tables import read_table
from cohortstats.sources.workspace import releasing, stage


@releasing
def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters, or in which no language accounts for half of the words.

    The language model is fitted on the documents with a ``lang`` label. If there are none, only the first rule applies.
    """
    return filter_by_language_score(docs, fit_language_model(docs))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that differ only in whitespace, keeping the one with the lowest id."""
    return drop_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (SimHash of four-word shingles, Hamming distance <= 4)."""
    return drop_near_duplicates(docs, shingle_words=4, distance=4)


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact PII and the terms that reveal it, and update ``n_chars``. Documents without matches are unchanged."""
    redacted_row = col("row").withField("text", col("sanitised"))
    if "n_chars" in docs.columns:
        redacted_row = redacted_row.withField(
            "n_chars", length("sanitised").cast(docs.schema["n_chars"].dataType)
        )
    sanitised_df = sanitise(docs.select(struct("*").alias("row"), "text"))
    return sanitised_df.select(
        when(size("spans") > 0, redacted_row).otherwise(col("row")).alias("row")
    ).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids`` and its position in a training sequence."""
    chunks_df = cut_pieces(
        docs, tokenizer_file(PACKING_TOKENIZER), SEQUENCE_LENGTH, END_ID
    )
    return pack_pieces(chunks_df, SEQUENCE_LENGTH).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("pii", remove_personal_data),
    ("packing", pack_sequences),
]


@releasing
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materialising each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in PIPELINE_STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs


@releasing
def main() -> None:
    """Run the pipeline from the command line, write its output and delete the intermediate results."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
