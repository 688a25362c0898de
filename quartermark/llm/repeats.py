"""Find and remove long repeated substrings using run-length indexes.

A corpus does not fit in one index, so Spark partitions the work without losing any matches:

1. Texts are split into segments by anchor. Equal windows have equal anchors, so only segments whose
   anchor occurs more than once are kept, and identical segments are aggregated into a count.
2. Segments are partitioned by anchor. Each task builds a run-length Burrows-Wheeler transform of
   its segments, streams their matching statistics through it and marks the long matches.
3. Segments of a hot anchor, whose group is too large for one index, are treated as a separate
   corpus and split recursively with longer, more selective anchors.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartermark.llm.anchors import Segmenter
from quartermark.llm.batches import Rows, map_rows, map_sorted_rows
from quartermark.llm.rows import (
    evaluate_once,
    digest,
    nest_columns,
    fingerprint,
    unnest_columns,
    text_or_empty,
)
from quartermark.llm.run_length_index import RunLengthIndex
from quartermark.llm.scratch import Scratch, disable_broadcast, store
from quartermark.llm.spans import between, slice_bytes, merge_spans, span
from quartermark.operators.lineage import broadcast_if_small

MIN_LENGTH = 400

# Maximum total bytes of one anchor's distinct segments in a single index.
GROUP_BYTES = 2 << 20

# Small groups are batched into one index until it reaches this many bytes.
_INDEX_BYTES = 512 << 10


def mark_repeats(
    documents: DataFrame, min_length: int = MIN_LENGTH, group_bytes: int = GROUP_BYTES
) -> DataFrame:
    """Add ``spans``: the maximal UTF-8 byte ranges of each text covered by repeated substrings.

    A substring of ``min_length`` bytes is repeated if it also starts anywhere else, in the same text
    or another. Every occurrence is marked, including overlapping ones, and no match crosses
    documents. ``group_bytes`` bounds task memory and does not affect the result.

    Every row of ``documents`` (``doc_id``, ``text``) is returned with all its columns; an existing
    ``spans`` column is replaced. Null, empty and short texts have no spans, and long texts are not
    truncated. Ids may be null or non-unique. Duplicate rows count as repeats of each other.
    """
    if min_length < 1:
        raise ValueError("min_length must be positive")
    nested = nest_columns(
        documents,
        key=fingerprint("doc_id", "text"),
        data=text_or_empty().cast("binary"),
    )
    with Scratch(documents.sparkSession, "repeats") as scratch:
        finder = _RepeatFinder(scratch, min_length, group_bytes)
        repeats = finder.spans(
            nested.select("key", "data"), reach=max(1, min_length * 3 // 4)
        )
        spans = store(repeats, "repeated-spans")
    marked = nested.join(disable_broadcast(spans), "key", "left")
    return unnest_columns(marked, spans=F.coalesce("spans", F.array()))


def remove_repeats(documents: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Remove the spans found by ``mark_repeats`` from ``text``, keeping all rows and other columns.

    Partially covered characters are also removed, so texts stay valid UTF-8. Null text stays null.
    """
    nested = nest_columns(documents, doc_id=F.col("doc_id"), text=F.col("text"))
    return unnest_columns(
        mark_repeats(nested, min_length),
        text=text_outside_spans(F.col("text"), F.col("spans")),
    )


def text_outside_spans(text: Column, spans: Column) -> Column:
    """Return the characters of ``text`` that lie entirely outside ``spans``."""

    def remove_spans(data: Column) -> Column:
        def align_gap(gap: Column) -> Column:
            return span(
                _align_to_char_boundary(data, gap.start, 1),
                _align_to_char_boundary(data, gap.end, -1),
            )

        return _concat_byte_spans(
            data, F.transform(between(spans, F.length(data)), align_gap)
        )

    remaining_text = evaluate_once(text.cast("binary"), remove_spans)
    return F.when(F.size(spans) > 0, remaining_text).otherwise(text)


def bytes_outside_spans(text: Column, spans: Column) -> Column:
    """Return the exact bytes of ``text`` outside ``spans``. The result may not be valid UTF-8."""
    data = text.cast("binary")
    return _concat_byte_spans(data, between(spans, F.octet_length(data))).cast("binary")


class _RepeatFinder:
    def __init__(self, scratch: Scratch, min_length: int, group_bytes: int):
        self._scratch = scratch
        self._min_length = min_length
        self._group_bytes = group_bytes

    def spans(self, texts: DataFrame, reach: int) -> DataFrame:
        """Return the maximal repeated ranges (key, spans) for each text (key, data) that has any."""
        segments = self._scratch.store(self._shared_segments(texts, reach))
        distinct_segments = segments.groupBy("anchor", "segment").agg(
            (F.count("*") > 1).alias("copied"), F.any_value("data").alias("data")
        )
        # When reach is 1 the anchor is the whole window, so its group cannot be split further.
        hot_anchors = self._crowded_anchors(segments) if reach > 1 else None
        if hot_anchors is None or hot_anchors.isEmpty():
            matches = self._indexed(distinct_segments)
        else:
            hot_segments = self._scratch.store(
                distinct_segments.join(hot_anchors, "anchor", "left_semi")
            )
            matches = self._indexed(
                distinct_segments.join(hot_anchors, "anchor", "left_anti")
            )
            matches = matches.union(self._cut_again(hot_segments, max(1, reach // 8)))
        offsets = segments.select("key", "segment", F.col("start").alias("origin"))
        absolute_span = span(
            F.col("origin") + F.col("start"), F.col("origin") + F.col("end")
        )
        text_spans = (
            offsets.join(matches, "segment")
            .groupBy("key")
            .agg(F.collect_set(absolute_span).alias("spans"))
        )
        return text_spans.withColumn("spans", merge_spans(F.col("spans")))

    def _shared_segments(self, texts: DataFrame, reach: int) -> DataFrame:
        segment_fn = partial(_segment_texts, window=self._min_length, reach=reach)
        schema = """key binary, anchor array<long>, start array<long>, size array<long>,
            echoes array<boolean>"""
        exploded = F.inline(F.arrays_zip("anchor", "start", "size", "echoes"))
        bounds = self._scratch.store(
            map_rows(texts, segment_fn, schema).select("key", exploded)
        )
        anchor_counts = bounds.groupBy("anchor").agg(
            F.sum(1 + F.col("echoes").cast("int")).alias("uses")
        )
        shared_anchors = self._scratch.store(
            anchor_counts.where(F.col("uses") > 1).select("anchor")
        )
        candidate_bounds = self._scratch.store(
            bounds.join(shared_anchors, "anchor", "left_semi")
            .groupBy("key")
            .agg(F.collect_set(F.struct("anchor", "start", "size")).alias("cuts"))
        )
        spans = F.transform(
            "cuts", lambda segment: span(segment.start, segment.start + segment.size)
        )
        exploded = F.inline(
            F.arrays_zip("cuts", slice_bytes(F.col("data"), spans).alias("data"))
        )
        segments = texts.join(disable_broadcast(candidate_bounds), "key").select(
            "key", exploded
        )
        return segments.select(
            "key", "cuts.*", "data", digest(F.col("data")).alias("segment")
        )

    def _crowded_anchors(self, segments: DataFrame) -> DataFrame:
        distinct_segments = segments.select("anchor", "segment", "size").distinct()
        group_sizes = distinct_segments.groupBy("anchor").agg(
            F.sum("size").alias("size")
        )
        return broadcast_if_small(
            group_sizes.where(F.col("size") > self._group_bytes).select("anchor")
        )

    def _indexed(self, distinct_segments: DataFrame) -> DataFrame:
        match_fn = partial(_match, min_length=self._min_length)
        return map_sorted_rows(
            distinct_segments,
            ["anchor"],
            [],
            match_fn,
            "segment binary, start long, end long",
        )

    def _cut_again(self, distinct_segments: DataFrame, reach: int) -> DataFrame:
        full_matches = distinct_segments.where("copied").select(
            "segment", F.lit(0), F.octet_length("data")
        )
        texts = distinct_segments.select(F.col("segment").alias("key"), "data")
        return (
            self.spans(texts, reach)
            .select("key", F.inline("spans"))
            .union(full_matches)
        )


def _segment_texts(texts: Rows, window: int, reach: int) -> Rows:
    segmenter = Segmenter(window, reach)
    for key, data in texts:
        for block in segmenter.segments(data):
            yield key, *block


def _match(segments: Rows, min_length: int) -> Rows:
    batch, batch_bytes = {}, 0
    for _, rows in groupby(segments, itemgetter(0)):
        group = list(rows)
        full_matches = [
            (segment_id, 0, len(data))
            for _, segment_id, is_duplicate, data in group
            if is_duplicate
        ]
        yield from full_matches
        if len(full_matches) < len(group):
            batch.update((segment_id, data) for _, segment_id, _, data in group)
            batch_bytes += sum(len(data) for *_, data in group)
        if batch_bytes >= _INDEX_BYTES:
            yield from _find_long_matches(batch, min_length)
            batch, batch_bytes = {}, 0
    if batch:
        yield from _find_long_matches(batch, min_length)


def _find_long_matches(
    segments: dict[bytes, bytes], min_length: int
) -> Iterator[tuple]:
    segment_ids = list(segments)
    index = RunLengthIndex.build(list(segments.values()))
    return (
        (segment_ids[string_id], start, end)
        for string_id, start, end in index.long_matches(min_length)
    )


def _concat_byte_spans(data: Column, spans: Column) -> Column:
    return F.array_join(slice_bytes(data, spans).cast("array<string>"), "")


def _align_to_char_boundary(data: Column, position: Column, step: int) -> Column:
    """Return the nearest UTF-8 character boundary from ``position`` in the direction of ``step``."""
    boundary = position + 3 * step
    for distance in (2, 1, 0):
        offset = position + distance * step
        is_continuation = F.substring(data, offset + 1, 1).between(
            F.lit(b"\x80"), F.lit(b"\xbf")
        )
        boundary = F.when(is_continuation, boundary).otherwise(offset)
    return boundary
