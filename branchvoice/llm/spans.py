"""Spark expressions that find and replace text spans in near-linear time, even on long texts.

A span is a struct of start, end (exclusive), kind and value. Offsets are in code points.
"""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from branchvoice.functions.values import evaluate_once, nested_literal

SPANS_SCHEMA = "array<struct<start int, end int, kind string, value string>>"
BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


def span(start: Column, end: Column, kind: Column, value: Column) -> Column:
    return F.struct(
        start.alias("start"), end.alias("end"), kind.alias("kind"), value.alias("value")
    )


def empty_spans() -> Column:
    return F.array().cast(SPANS_SCHEMA)


def find_spans(text: Column, pattern: str, kind: str) -> Column:
    """Return spans for the leftmost, non-overlapping matches of ``pattern``, which must not match the empty string."""

    def to_spans(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = _prefix_scan(
            F.zip_with(
                gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
            ),
            add,
        )
        return F.zip_with(
            matches,
            ends,
            lambda value, end: span(end - F.length(value), end, F.lit(kind), value),
        )

    return evaluate_once(F.regexp_extract_all(text, F.lit(pattern), 0), to_spans)


def replace(
    text: Column, spans: Column, replacement: Callable[[Column, Column], Column]
) -> Column:
    """Replace ``spans`` in ``text``. The spans must be sorted by start and may overlap.

    ``replacement`` receives a span and the number of its code points not covered by an earlier span. Fully covered
    spans are skipped.
    """

    def rewrite_text(
        slice_text: Callable[[Column, Column], Column], max_ends: Column
    ) -> Column:
        def replace_with_prefix(current_span: Column, index: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, index - 1), F.lit(0))
            uncovered_length = current_span["end"] - F.greatest(
                current_span["start"], prev_end
            )
            return F.when(
                uncovered_length > 0,
                F.concat(
                    slice_text(prev_end, current_span["start"]),
                    replacement(current_span, uncovered_length),
                ),
            )

        suffix = slice_text(F.coalesce(F.array_max(max_ends), F.lit(0)), F.length(text))
        return F.concat(
            F.array_join(F.transform(spans, replace_with_prefix), ""), suffix
        )

    return with_text_slicer(
        text,
        lambda slice_text: evaluate_once(
            _prefix_scan(spans["end"], F.greatest),
            lambda max_ends: rewrite_text(slice_text, max_ends),
        ),
    )


def with_text_slicer(
    text: Column, build_expr: Callable[[Callable[[Column, Column], Column]], Column]
) -> Column:
    """Return ``build_expr(slice_text)``, where ``slice_text(start, end)`` returns a slice of ``text``.

    Slices are read from a fixed-width UTF-32 encoding, which avoids the scan to ``start`` that substring needs on strings.
    """

    def slice_utf32(utf32_bytes: Column, start: Column, end: Column) -> Column:
        encoded = F.substring(
            utf32_bytes, 4 * start + 1, 4 * F.greatest(end - start, F.lit(0))
        )
        return F.decode(F.concat(F.lit(BYTE_ORDER_MARK), encoded), "UTF-32")

    return evaluate_once(
        F.encode(text, "UTF-32"),
        lambda utf32_bytes: build_expr(
            lambda start, end: slice_utf32(utf32_bytes, start, end)
        ),
    )


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sum or maximum of an array of non-negative numbers by stride doubling (Hillis-Steele scan)."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda value, i: combine(
                value, F.coalesce(F.get(acc, i - stride), F.lit(0))
            ),
        )

    strides = nested_literal([1 << bit for bit in range(31)], "array<int>")
    return evaluate_once(
        values,
        lambda arr: F.aggregate(
            F.filter(strides, lambda stride: stride < F.size(arr)), arr, scan_step
        ),
    )
