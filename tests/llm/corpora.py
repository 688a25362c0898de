"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Callable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quartermark.definitions import duckdb_sql

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    """row key data spans size set node blob findings start end count value group
    counts block bucket slice place before content pool section window id vector ids features
    score kept Shard slot a.b""".split()
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r",
    "x",
    "a\x00b",
    "é😀 ▁ 字\u00a0\u2028",
    "  a  b ",
]


def table(spark: SparkSession, ddl: str, rows: Sequence[tuple]) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def documents(
    spark: SparkSession, texts: Sequence, ids: Sequence | None = None
) -> DataFrame:
    pairs = zip(range(len(texts)) if ids is None else ids, texts, strict=True)
    rows = [
        (doc_id, text, "en", "web", None if text is None else len(text))
        for doc_id, text in pairs
    ]
    return table(spark, DOCUMENTS_SCHEMA, rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def generate_text(seed: int, num_words: int) -> str:
    """Generate random words of three to seven letters, twelve per line."""
    rng = random.Random(seed)
    letters = "abcdefghijklmnopqrstuvwxyzäé"
    words = (
        "".join(rng.choices(letters, k=rng.randint(3, 7))) for _ in range(num_words)
    )
    return "".join(
        word + ("\n" if i % 12 == 11 else " ") for i, word in enumerate(words)
    ).strip()


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def read_sample_rows(source_dir: Path, name: str) -> list[dict]:
    return pq.read_table(source_dir / f"{name}.parquet").to_pylist()


def run_reference_query_on_documents(query: Callable, source_dir: Path) -> pa.Table:
    """Run a query's reference SQL against the documents table in DuckDB."""
    with duckdb.connect() as connection:
        connection.register(
            "documents", pq.read_table(source_dir / "documents.parquet")
        )
        return connection.sql(duckdb_sql(query)).to_arrow_table()


def sort_rows(rows) -> list:
    return sorted(map(tuple, rows), key=repr)
