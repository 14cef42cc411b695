"""Column expressions that find, merge and replace text spans without Python UDFs.

A span is a struct with a ``start`` and an exclusive ``end``, both zero-based code point offsets.
"""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body``. Spark would otherwise recompute it at each use in a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute the prefix sums of an array, or its inclusive scan under another associative operation.

    Each pass doubles the range that an element covers, so n elements take O(n log n) steps. Appending results one at
    a time would copy the array n times.
    """

    def scan_step(totals: Column, exponent: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(
            totals,
            lambda total, i: F.when(
                i >= stride, combine(F.get(totals, i - stride), total)
            ).otherwise(total),
        )

    def stride_exponents(array: Column) -> Column:
        return F.sequence(
            F.lit(0), F.log2(F.greatest(F.size(array), F.lit(1))).cast("int")
        )

    return bind_once(
        values, lambda array: F.aggregate(stride_exponents(array), array, scan_step)
    )


def find(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping regex matches as spans with a ``value``. Matches must never be empty."""

    def make_span(value: Column, end: Column) -> Column:
        return F.struct(
            (end - F.length(value)).alias("start"),
            end.alias("end"),
            value.alias("value"),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = prefix_scan(
            F.zip_with(
                gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
            )
        )
        return F.when(
            F.size(matches) > 0, F.zip_with(matches, ends, make_span)
        ).otherwise(F.array())

    return bind_once(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def merge(spans: Column) -> Column:
    """Merge overlapping spans, which must be sorted by start. A merged span keeps the other fields of its first span."""

    def merge_sorted(sorted_spans: Column, max_ends: Column) -> Column:
        def is_boundary(i: Column) -> Column:
            return (
                (i == 0)
                | (i == F.size(sorted_spans))
                | (F.get(sorted_spans, i)["start"] >= F.get(max_ends, i - 1))
            )

        def merge_groups(boundaries: Column) -> Column:
            return F.transform(
                F.slice(boundaries, 2, F.size(boundaries)),
                lambda stop, i: F.get(sorted_spans, F.get(boundaries, i)).withField(
                    "end", F.get(max_ends, stop - 1)
                ),
            )

        return bind_once(
            F.filter(F.sequence(F.lit(0), F.size(sorted_spans)), is_boundary),
            merge_groups,
        )

    return bind_once(
        spans,
        lambda sorted_spans: bind_once(
            prefix_scan(sorted_spans["end"], F.greatest),
            lambda max_ends: merge_sorted(sorted_spans, max_ends),
        ),
    )


def replace(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace spans, sorted by start, in a text. Overlapping spans are merged and use the first one's replacement."""

    def rewrite(merged_spans: Column, chars: Column) -> Column:
        def build_segment(i: Column) -> Column:
            span = F.get(merged_spans, i)
            start = F.coalesce(F.get(merged_spans, i - 1)["end"], F.lit(0))
            preceding_text = F.array_join(
                F.slice(
                    chars, start + 1, F.coalesce(span["start"], F.size(chars)) - start
                ),
                "",
            )
            return F.concat_ws(
                "", preceding_text, F.when(span.isNotNull(), replacement(span))
            )

        return F.array_join(
            F.transform(F.sequence(F.lit(0), F.size(merged_spans)), build_segment), ""
        )

    # Each substring call scans from the start of the text, so slicing a character array is faster for many spans.
    def rewrite_if_needed(merged_spans: Column) -> Column:
        rewritten = bind_once(
            F.split(text, ""), lambda chars: rewrite(merged_spans, chars)
        )
        return F.when(F.size(merged_spans) > 0, rewritten).otherwise(text)

    return bind_once(merge(spans), rewrite_if_needed)


def placeholder(span: Column) -> Column:
    """Format a span's kind as a redaction placeholder, such as ``[EMAIL]``."""
    return F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
