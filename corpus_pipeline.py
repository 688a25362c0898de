"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the columns of ``docs``. See each stage's operator for how it handles null
ids, null texts, duplicate rows, extra columns and empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermark.llm.near_duplicates import drop_near_duplicates
from quartermark.llm.packing import pack_documents
from quartermark.llm.quality_rules import filter_documents
from quartermark.llm.queries import piece_checksums
from quartermark.llm.repeats import remove_repeats
from quartermark.llm.rows import read_table
from quartermark.llm.scratch import Scratch, store
from quartermark.llm.secret_scan import redact_secrets

# Minimum length of a duplicate passage: 50 words at a conservative five bytes per word.
PASSAGE_BYTES = 250


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the adaptive quality rules, including null and empty ones."""
    return filter_documents(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (80% overlap in five-word shingles)."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long duplicated passages and drop documents that end up blank."""
    return _with_text_length(
        remove_repeats(docs, PASSAGE_BYTES).where(F.col("text").rlike(r"\S"))
    )


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a redaction marker, without dropping any documents."""
    return _with_text_length(redact_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into 2,048-token sequences, returning chunk ids and positions."""
    return piece_checksums(pack_documents(docs))


PIPELINE_STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, staging results as Parquet in shared storage."""
    *cleaning_stages, (_, final_stage) = PIPELINE_STAGES
    docs = read_table(spark, sf_dir, "documents")
    with Scratch(spark, "corpus-stages") as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return store(final_stage(spark, docs, sf_dir), "packed-corpus")


def _with_text_length(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))
