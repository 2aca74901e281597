"""Regex match spans using Spark built-in functions. Offsets are zero-based, in code points, with exclusive ends."""

import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwise.llm.expressions import let, prefix_scan

# Decoding strips one leading byte order mark, so prepend one to each substring to preserve its content.
_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


def find_matches(text: Column, pattern: str, context_chars: int = 0) -> Column:
    """Return the leftmost non-overlapping matches as structs of `start`, `end`, `value`, `before` and `after`.

    `before` and `after` hold up to `context_chars` characters, stopping at a neighbouring match. Offsets are prefix
    sums of match and gap lengths, so the text is scanned at most twice. The pattern must not match the empty string.
    """

    def build_matches(values: Column, gaps: Column) -> Column:
        strides = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(
            prefix_scan(strides, operator.add),
            lambda end, i: F.struct(
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                F.right(gaps[i], F.lit(context_chars)).alias("before"),
                F.left(gaps[i + 1], F.lit(context_chars)).alias("after"),
            ),
        )

    def build_matches_if_any(values: Column) -> Column:
        return F.when(
            F.size(values) > 0,
            let(F.split(text, pattern), lambda gaps: build_matches(values, gaps)),
        )

    return F.coalesce(
        let(F.regexp_extract_all(text, F.lit(pattern), 0), build_matches_if_any),
        F.array(),
    )


def make_span(kind: Column, match: Column) -> Column:
    """Build the span struct of `kind`, `start` and `end` used to report a match."""
    return F.struct(
        kind.alias("kind"), match["start"].alias("start"), match["end"].alias("end")
    )


def find_valid_spans(
    text: Column, kind: str, pattern: str, is_valid: Callable[[Column], Column] | None
) -> Column:
    """Return spans for the matches that pass `is_valid`. Invalid matches are dropped and not rescanned."""
    matches = find_matches(text, pattern)
    valid_matches = (
        matches
        if is_valid is None
        else F.filter(matches, lambda match: is_valid(match["value"]))
    )
    return F.transform(valid_matches, lambda match: make_span(F.lit(kind), match))


def sort_spans(spans: Column, key: Callable[[Column], Sequence[Column]]) -> Column:
    """Sort spans in ascending order of the numeric columns returned by `key`. The sort is stable."""

    def add_sort_key(span: Column, i: Column) -> Column:
        return F.struct(F.array(*key(span), i).alias("key"), span.alias("span"))

    return F.sort_array(F.transform(spans, add_sort_key))["span"]


def kind_rank(span: Column, kinds: Sequence[str]) -> Column:
    """Return the one-based position of the span's kind in `kinds`."""
    return F.array_position(F.lit(list(kinds)), span["kind"])


def drop_nested_spans(spans: Column) -> Column:
    """Drop spans contained in another span and sort by start. For identical ranges, keep the first in the array."""

    def keep_outermost(sorted_spans: Column) -> Column:
        def filter_by_max_end(running_max_ends: Column) -> Column:
            return F.filter(
                sorted_spans,
                lambda span, i: (i == 0)
                | (span["end"] > F.get(running_max_ends, i - 1)),
            )

        return let(prefix_scan(sorted_spans["end"], F.greatest), filter_by_max_end)

    return let(
        sort_spans(spans, lambda span: [span["start"], -span["end"]]), keep_outermost
    )


def redact(text: Column, spans: Column) -> Column:
    """Replace each outermost span with a placeholder for its kind, e.g. `[EMAIL]`. Text with no spans is unchanged."""

    def replace_spans(outer_spans: Column, utf32_bytes: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # UTF-32 is fixed-width, so an offset can be located without scanning from the start of the text.
            byte_slice = F.substring(
                utf32_bytes, 4 * start + 1, 4 * F.greatest(end - start, F.lit(0))
            )
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), byte_slice), "UTF-32")

        def redact_segment(span: Column, i: Column) -> Column:
            start = F.coalesce(F.get(outer_spans, i - 1)["end"], F.lit(0))
            return F.concat(
                slice_text(start, span["start"]),
                F.lit("["),
                F.upper(span["kind"]),
                F.lit("]"),
            )

        suffix = slice_text(F.element_at(outer_spans, -1)["end"], F.length(text))
        return F.concat(
            F.array_join(F.transform(outer_spans, redact_segment), ""), suffix
        )

    def replace_spans_if_any(outer_spans: Column) -> Column:
        redacted = let(
            F.encode(text, "UTF-32"),
            lambda utf32_bytes: replace_spans(outer_spans, utf32_bytes),
        )
        return F.when(F.size(outer_spans) > 0, redacted).otherwise(text)

    return let(drop_nested_spans(spans), replace_spans_if_any)


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of `kind:start:end` entries."""
    return F.array_join(
        F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        ),
        ",",
    )


def count_spans(spans: Column, kind: str) -> Column:
    """Count the spans of the given kind."""
    return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")
