"""Queries that run each corpus operator on a full table in a corpus folder and summarize each row.

They return digests and counts that are cheap to store and compare between runs. Use the operators
directly to get the texts, spans, token ids and files.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermark.llm.near_duplicates import near_duplicate_groups
from quartermark.llm.neighbours import nearest_neighbours
from quartermark.llm.packing import pack_documents
from quartermark.llm.pieces import encode_pieces
from quartermark.llm.quality_rules import COUNT_COLUMNS, evaluate_documents
from quartermark.llm.ranker import (
    extract_document_features,
    fit_on_labels,
    rank_documents,
)
from quartermark.llm.repeats import (
    bytes_outside_spans,
    text_outside_spans,
    mark_repeats,
)
from quartermark.llm.rows import read_table, text_or_empty
from quartermark.llm.secret_scan import BASE_RULES, find_secrets
from quartermark.llm.sharding import DIMENSIONS, assign_shards
from quartermark.llm.shingles import Similarity


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicated 400-byte substrings and return each document's counts and remaining text.

    The counts and ``kept_sha256`` are byte-exact. ``text`` is the remainder as valid UTF-8, so
    partially removed characters are dropped. Null text is treated as empty.
    """
    with_spans = mark_repeats(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    removed_bytes = F.aggregate(
        "spans", F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return with_spans.select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2(bytes_outside_spans(text_or_empty(), F.col("spans")), 256).alias(
            "kept_sha256"
        ),
        text_outside_spans(text_or_empty(), F.col("spans")).alias("text"),
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group, at 85% similarity on three-word shingles."""
    documents = read_table(spark, folder, "documents")
    return near_duplicate_groups(documents, Similarity(words=3, percent=85)).drop("key")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts and its quality rule results."""
    evaluated = evaluate_documents(read_table(spark, folder, "documents"))
    return evaluated.select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "outliers"
    ).withColumn("outliers", F.array_join("outliers", ","))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of a good label, holding out 20% of ids from training.

    ``predicted`` is 1 for scores of at least 0.3. ``selected`` flags all but the bottom 10%.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    features = extract_document_features(read_table(spark, folder, "documents"))
    ranker = fit_on_labels(
        features, read_table(spark, folder, "labels").where(~held_out)
    )
    predicted = (F.col("score") >= 0.3).cast("int").alias("predicted")
    return rank_documents(features, ranker).select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "strength", "selected"
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five nearest other embeddings for each embedding whose id is divisible by 50."""
    embeddings = read_table(spark, folder, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.where(F.col("vec_id") % 50 == 0), k=5
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and checksum."""
    return piece_checksums(pack_documents(read_table(spark, folder, "documents"))).drop(
        "ids"
    )


def piece_checksums(pieces: DataFrame) -> DataFrame:
    """Return the position and token ids of each packed piece, with the CRC-32 of those ids."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def hilbert_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to eight shards along a Hilbert curve over language, source and length.

    ``law`` records the balancing strategy, which is equal row counts. Shards are recomputed when
    the shard count changes, so ``grown_shard`` is always null.
    """
    metadata = read_table(spark, folder, "documents").select(
        "doc_id",
        *DIMENSIONS,
        (F.octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
    )
    strategy = F.lit("rows").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assign_shards(metadata, shards=8).select(
        "doc_id",
        "size",
        "text_crc32",
        strategy,
        "shard",
        "slot",
        grown_shard,
        "curve_index",
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's counts and digest of base rule findings, and the spans of all findings."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(*kinds))

    def format_findings(findings: Column) -> Column:
        formatted = F.transform(
            findings,
            lambda finding: F.concat_ws(":", finding.kind, finding.start, finding.end),
        )
        return F.array_join(formatted, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(
        read_table(spark, folder, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_findings(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_findings(F.col("findings")).alias("spans"),
    )


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its ids and decoded text."""
    return encode_pieces(
        read_table(spark, folder, "documents"), round_trip=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
