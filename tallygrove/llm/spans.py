"""Text spans as arrays of ``(start, end, kind, score)``, with zero-based, end-exclusive code point offsets.

All functions operate within a single row, and none rescans the text for each span.
"""

import operator
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    concat,
    concat_ws,
    element_at,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    size,
    split,
    struct,
    transform,
    when,
)

from tallygrove.functions.literals import array_literal
from tallygrove.llm.arrays import let, prefix_scan, sort_array_by

CHARS_BEFORE = 40
CHARS_AFTER = 20

_PIECE_CHARS = max(CHARS_BEFORE, CHARS_AFTER)


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as ``(start, end, value)``.

    Offsets are prefix sums of the lengths of the matches and the gaps between them.
    """

    def with_offsets(values: Column, gaps: Column) -> Column:
        def build_match(value: Column, index: Column, ends: Column) -> Column:
            return struct(
                (ends[index] - length(value)).alias("start"),
                ends[index].alias("end"),
                value.alias("value"),
            )

        lengths = transform(
            values, lambda value, index: length(gaps[index]) + length(value)
        )
        return let(
            prefix_scan(lengths, operator.add),
            lambda ends: transform(
                values, lambda value, index: build_match(value, index, ends)
            ),
        )

    return let(
        regexp_extract_all(text, lit(pattern), 0),
        lambda values: let(
            when(size(values) > 0, split(text, pattern)),
            lambda gaps: with_offsets(values, gaps),
        ),
    )


def with_context(text: Column, matches: Column) -> Column:
    """Return the matches as ``(start, end, before, after)``. The surrounding context may include other matches.

    Spark locates a substring by scanning from the start of the text, so context is sliced from two short chunks.
    """

    def add_context(match: Column, chunks: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            window = array_join(
                F.slice(chunks, (start / _PIECE_CHARS).cast("int") + 1, 2), ""
            )
            return window.substr(start % _PIECE_CHARS + 1, end - start)

        start, end = match["start"], match["end"]
        return struct(
            start.alias("start"),
            end.alias("end"),
            slice_text(greatest(start - CHARS_BEFORE, lit(0)), start).alias("before"),
            slice_text(end, end + CHARS_AFTER).alias("after"),
        )

    def add_context_to_all(bound_matches: Column) -> Column:
        chunked_text = when(
            size(bound_matches) > 0,
            regexp_extract_all(text, lit(f"(?s).{{1,{_PIECE_CHARS}}}"), 0),
        )
        return let(
            chunked_text,
            lambda chunks: transform(
                bound_matches, lambda match: add_context(match, chunks)
            ),
        )

    return let(matches, add_context_to_all)


def span(match: Column, kind: str, score: Column) -> Column:
    return struct(
        match["start"].alias("start"),
        match["end"].alias("end"),
        lit(kind).alias("kind"),
        score.alias("score"),
    )


def kind_rank(text_span: Column, kinds: Sequence[str]) -> Column:
    return array_position(array_literal(kinds), text_span["kind"])


def drop_nested_spans(spans: Column, protected_kinds: Sequence[str]) -> Column:
    """Sort spans by start offset and drop those nested in another, unless their kind is in ``protected_kinds``."""

    def is_protected(text_span: Column) -> Column:
        return text_span["kind"].isin(*protected_kinds)

    def drop_nested(sorted_spans: Column, max_ends: Column) -> Column:
        return F.filter(
            sorted_spans,
            lambda s, index: is_protected(s)
            | (index == 0)
            | (s["end"] > get(max_ends, index - 1)),
        )

    return let(
        sort_array_by(spans, lambda s: [s["start"], -s["end"], ~is_protected(s)]),
        lambda sorted_spans: let(
            prefix_scan(sorted_spans["end"], greatest),
            lambda max_ends: drop_nested(sorted_spans, max_ends),
        ),
    )


def count_spans(spans: Column, kind: str) -> Column:
    return size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def format_spans(spans: Column) -> Column:
    """Format the spans as comma-separated ``kind:start:end`` entries."""
    entries = transform(
        spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return array_join(entries, ",")


def redacted(text: Column, spans: Column) -> Column:
    """Replace each span in the text with ``[kind]``. Spans must be sorted; overlapping spans share a placeholder."""

    def rebuild_text(chars: Column, sorted_spans: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(F.slice(chars, start + 1, end - start), "")

        def build_segment(text_span: Column, index: Column) -> Column:
            prev_end = coalesce(get(max_ends, index - 1), lit(0))
            segment = concat(
                slice_text(prev_end, text_span["start"]),
                lit("["),
                text_span["kind"],
                lit("]"),
            )
            return when(text_span["start"] >= prev_end, segment)

        tail = slice_text(element_at(max_ends, -1), size(chars))
        return concat(array_join(transform(sorted_spans, build_segment), ""), tail)

    def replace_spans(sorted_spans: Column) -> Column:
        redacted_text = let(
            prefix_scan(sorted_spans["end"], greatest),
            lambda max_ends: let(
                split(text, ""),
                lambda chars: rebuild_text(chars, sorted_spans, max_ends),
            ),
        )
        return when(size(sorted_spans) > 0, redacted_text).otherwise(text)

    return let(spans, replace_spans)
