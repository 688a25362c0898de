"""Quality rules with adaptive thresholds per language and source, using only Spark built-ins.

Each metric is summarized per language and source in a quantile sketch of counts in logarithmic
buckets (Masson, Rim and Lee, "DDSketch", 2019). Sketches are plain rows merged by summing, so they
support map-side aggregation, do not depend on partitioning and can be reused across batches.

Thresholds are set a multiple of the interquartile range (IQR) beyond a quartile. Unlike a fixed
percentile cutoff, this rejects nothing from a uniformly clean source.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quartermark.llm.rows import (
    evaluate_once,
    nest_columns,
    fingerprint,
    unnest_columns,
    text_or_empty,
)
from quartermark.llm.scratch import store
from quartermark.operators.lineage import broadcast_if_small

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Word and symbol patterns, and the n-gram size used to detect repetition.
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_NGRAM_SIZE = 5

# Base rules for all sources: minimum word count and maximum percentage of repeated words.
_MIN_WORDS = 10
_MAX_REPEATED_PERCENT = 20

# This bucket growth factor gives quantiles 1% relative accuracy. Values below the minimum count as 0.
_BUCKET_GROWTH_FACTOR = 1.02
_MIN_SKETCH_VALUE = 1e-6


@dataclass(frozen=True)
class QualityMetric:
    """A ratio of two counts. ``min_spread`` floors the IQR to avoid overly tight thresholds."""

    numerator: str
    denominator: str
    min_spread: float
    two_sided: bool = False

    def of(self, counts: Column) -> Column:
        """Return the metric value for a document, or null if it has no words."""
        return F.try_divide(counts[self.numerator], counts[self.denominator])


QUALITY_METRICS = {
    "word_length": QualityMetric("word_chars", "n_words", 0.75, two_sided=True),
    "symbols": QualityMetric("n_symbols", "word_chars", 0.01),
    "capitals": QualityMetric("n_capitals", "word_chars", 0.05),
    "repeated_lines": QualityMetric("n_dup_lines", "n_lines", 0.15),
    "repeated_phrases": QualityMetric("n_repeat_words", "n_words", 0.07),
}


@dataclass(frozen=True)
class QualityRules:
    """Settings for deriving outlier thresholds from the sketches.

    A metric may be up to ``fence`` IQRs beyond its group's quartile. Documents shorter than
    ``steady_words`` get a wider margin, proportional to their sampling error. A source with fewer
    than ``min_documents`` documents in a language falls back to that language's merged sketch, and
    a rare language falls back to the corpus-wide sketch.
    """

    fence: float = 3.0
    steady_words: int = 50
    min_documents: int = 100
    measures: Mapping[str, QualityMetric] = field(default_factory=QUALITY_METRICS.copy)


DEFAULT_RULES = QualityRules()


def compute_document_counts(documents: DataFrame) -> DataFrame:
    """Return ``key``, ``doc_id``, ``group`` and ``counts`` for each row of ``documents``."""
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    tokenized = documents.select(
        _row_key().alias("key"),
        "doc_id",
        F.struct("lang", "source").alias("group"),
        text_or_empty().alias("text"),
        F.regexp_extract_all(text_or_empty(), F.lit(_WORD_PATTERN), 0).alias("words"),
        F.filter(
            F.split(text_or_empty(), "\n"), lambda line: line.rlike(_WORD_PATTERN)
        ).alias("lines"),
    ).withColumn("phrases", _word_ngrams(words))
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(F.col("phrases")),
    }
    counts_struct = F.struct(
        *(value.cast("long").alias(name) for name, value in counts.items())
    )
    return tokenized.select("key", "doc_id", "group", counts_struct.alias("counts"))


def build_metric_sketches(
    document_counts: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Build (group, measure, bucket, count) sketches from documents that pass the base rules."""
    counts = F.col("counts")
    values = document_counts.where(~_fails_base_rules(counts)).select(
        "group",
        *(metric.of(counts).alias(name) for name, metric in rules.measures.items()),
    )
    bucket = F.ceil(
        F.log(F.greatest(F.col("value") / _MIN_SKETCH_VALUE, F.lit(1.0)))
        / math.log(_BUCKET_GROWTH_FACTOR)
    )
    unpivoted = values.unpivot("group", list(rules.measures), "measure", "value")
    return unpivoted.groupBy("group", "measure", bucket.alias("bucket")).count()


def merge_sketches(*sketches: DataFrame) -> DataFrame:
    """Merge sketches from multiple corpora by summing their bucket counts."""
    buckets = reduce(DataFrame.unionByName, sketches).groupBy(
        "group", "measure", "bucket"
    )
    return buckets.agg(F.sum("count").alias("count"))


def compute_group_quartiles(
    sketches: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Return a ``quartiles`` map per ``group``, from metric name to ``low`` (Q1) and ``high`` (Q3)."""
    scopes = [F.col("group"), F.struct("group.lang"), F.lit("corpus")]
    resolved = (
        sketches.select("group", "measure")
        .distinct()
        .withColumn("quartiles", F.lit(None))
    )
    for scope, min_documents in zip(
        scopes, [rules.min_documents, rules.min_documents, 1], strict=True
    ):
        scope_quartiles = _compute_quartiles(
            sketches.withColumn("scope", scope), min_documents
        )
        resolved = (
            resolved.withColumn("scope", scope)
            .join(scope_quartiles, ["scope", "measure"], "left")
            .select(
                "group", "measure", F.coalesce("quartiles", "found").alias("quartiles")
            )
        )
    entries = F.collect_list(F.struct("measure", "quartiles"))
    return resolved.groupBy("group").agg(F.map_from_entries(entries).alias("quartiles"))


def evaluate_documents(
    documents: DataFrame,
    rules: QualityRules = DEFAULT_RULES,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Apply the rules to each row of ``documents`` (``doc_id``, ``text``, ``lang``, ``source``).

    Returns ``key``, ``doc_id``, the ``COUNT_COLUMNS``, ``base_failed``, ``outliers`` (the failed
    metrics, for documents that pass the base rules) and ``kept``. ``earlier`` holds sketches from
    previous batches to merge in.

    Metrics cover the full text; null text is treated as empty and fails the base rules. A null
    language or source forms its own group. Values equal to a threshold pass. Ids may be null or
    non-unique, duplicate rows are each counted and evaluated, other columns are ignored, and empty
    input gives empty output.
    """
    document_counts = store(compute_document_counts(documents), "measures")
    sketches = build_metric_sketches(document_counts, rules)
    sketches = store(
        sketches if earlier is None else merge_sketches(sketches, earlier), "sketches"
    )
    with_quartiles = document_counts.join(
        broadcast_if_small(compute_group_quartiles(sketches, rules)), "group", "left"
    )
    base_failed = _fails_base_rules(F.col("counts"))
    outliers = (
        F.when(~base_failed & _is_outlier(name, rules), F.lit(name))
        for name in rules.measures
    )
    return with_quartiles.select(
        "key",
        "doc_id",
        *(f"counts.{name}" for name in COUNT_COLUMNS),
        base_failed.alias("base_failed"),
        F.array_compact(F.array(*outliers)).alias("outliers"),
    ).withColumn("kept", ~F.col("base_failed") & (F.size("outliers") == 0))


def filter_documents(
    documents: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Return the rows that pass ``evaluate_documents``, with all columns unchanged."""
    rejected = evaluate_documents(documents, rules).where(~F.col("kept")).select("key")
    return unnest_columns(
        nest_columns(documents, key=_row_key()).join(rejected, "key", "left_anti")
    )


def _row_key() -> Column:
    return fingerprint("doc_id", "text", "lang", "source")


def _word_ngrams(words: Column) -> Column:
    starts = F.slice(words, 1, F.greatest(F.size(words) - _NGRAM_SIZE + 1, F.lit(0)))
    return F.transform(
        starts, lambda _, i: F.concat_ws(" ", F.slice(words, i + 1, _NGRAM_SIZE))
    )


def _count_repeated_words(ngrams: Column) -> Column:
    """Count the words covered by n-grams that occur more than once in the document."""

    def find_duplicate_positions(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram.phrase.isin(
                F.get(sorted_ngrams, i - 1).phrase, F.get(sorted_ngrams, i + 1).phrase
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate).place)

    def count_covered_words(positions: Column) -> Column:
        size = F.lit(_NGRAM_SIZE)
        increments = F.transform(
            positions, lambda pos, i: F.least(pos - F.get(positions, i - 1), size)
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    indexed = F.transform(
        ngrams, lambda text, i: F.struct(text.alias("phrase"), i.alias("place"))
    )
    count = evaluate_once(
        evaluate_once(F.sort_array(indexed), find_duplicate_positions),
        count_covered_words,
    )
    return F.when(F.size(F.array_distinct(ngrams)) < F.size(ngrams), count).otherwise(0)


def _fails_base_rules(counts: Column) -> Column:
    is_repetitive = 100 * counts.n_repeat_words > _MAX_REPEATED_PERCENT * counts.n_words
    return (counts.n_words < _MIN_WORDS) | is_repetitive


def _compute_quartiles(sketches: DataFrame, min_documents: int) -> DataFrame:
    """Merge sketches by scope and compute quartiles for scopes with at least ``min_documents``."""
    buckets = sketches.groupBy("scope", "measure", "bucket").agg(
        F.sum("count").alias("count")
    )
    sketch_window = Window.partitionBy("scope", "measure")
    cumulative_counts = buckets.withColumns(
        {
            "through": F.sum("count").over(sketch_window.orderBy("bucket")),
            "size": F.sum("count").over(sketch_window),
        }
    )

    def quantile(probability: float) -> Column:
        bucket = F.min(
            F.when(F.col("through") >= probability * F.col("size"), F.col("bucket"))
        )
        estimate = (
            _MIN_SKETCH_VALUE
            * F.pow(_BUCKET_GROWTH_FACTOR, bucket)
            * 2
            / (1 + _BUCKET_GROWTH_FACTOR)
        )
        return F.when(bucket > 0, estimate).otherwise(0.0)

    quartiles = F.struct(quantile(0.25).alias("low"), quantile(0.75).alias("high"))
    eligible = cumulative_counts.where(F.col("size") >= min_documents)
    return eligible.groupBy("scope", "measure").agg(quartiles.alias("found"))


def _is_outlier(metric_name: str, rules: QualityRules) -> Column:
    metric = rules.measures[metric_name]
    counts = F.col("counts")
    quartiles = F.col("quartiles")[metric_name]
    iqr = F.greatest(quartiles.high - quartiles.low, F.lit(metric.min_spread))
    noise_factor = F.sqrt(
        F.greatest(F.try_divide(F.lit(rules.steady_words), counts.n_words), F.lit(1.0))
    )
    value = metric.of(counts)
    margin = rules.fence * iqr * noise_factor
    too_high = value > quartiles.high + margin
    return too_high | (value < quartiles.low - margin) if metric.two_sided else too_high
