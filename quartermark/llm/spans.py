"""Expressions for arrays of spans: structs with a zero-based ``start`` and an exclusive ``end``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quartermark.llm.rows import evaluate_once

_UTF32_BOM = b"\0\0\xfe\xff"


def span(start: Column, end: Column) -> Column:
    """Build a (``start``, ``end``) span struct."""
    return F.struct(start.alias("start"), end.alias("end"))


def between(spans: Column, length: Column) -> Column:
    """Return the gaps before, between and after ``spans``, in order.

    Overlapping or adjacent spans are treated as one. The first and last gaps may be empty.
    """
    # A gap begins at the i-th sorted end if and only if the (i + 1)-th sorted start is greater.
    gap_starts = F.array_prepend(F.sort_array(spans["end"]), 0)
    gap_ends = F.array_append(F.sort_array(spans["start"]), length)
    return F.filter(
        F.zip_with(gap_starts, gap_ends, span),
        lambda gap, index: (gap.start < gap.end)
        | (index == 0)
        | (index == F.size(spans)),
    )


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans in a non-empty array and return them in order."""
    gaps = between(spans, F.array_max(spans["end"]))
    n_merged = F.size(gaps) - 1
    return F.zip_with(
        F.slice(gaps["end"], 1, n_merged), F.slice(gaps["start"], 2, n_merged), span
    )


def slice_bytes(data: Column, spans: Column) -> Column:
    """Extract the bytes covered by each span."""

    def extract_slices(value: Column) -> Column:
        return F.transform(
            spans, lambda s: F.substring(value, s.start + 1, s.end - s.start)
        )

    return evaluate_once(data, extract_slices)


def slice_text(text: Column, spans: Column) -> Column:
    """Extract the substring covered by each span, with offsets in code points.

    Slicing uses fixed-width UTF-32, because in UTF-8 each slice would scan from the start of the text.
    """
    byte_spans = F.transform(spans, lambda s: span(4 * s.start, 4 * s.end))
    parts = slice_bytes(F.encode(text, "UTF-32"), byte_spans)
    return F.transform(
        parts, lambda p: F.decode(F.concat(F.lit(_UTF32_BOM), p), "UTF-32")
    )
