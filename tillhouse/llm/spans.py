"""Column expressions for finding, serializing and masking text spans without Python UDFs.

A span is a struct of kind, start and end. Offsets are zero-based code points and end is exclusive.
Apart from sorting, each expression is linear in the text length, regardless of the number of spans.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_repeat,
    concat,
    concat_ws,
    element_at,
    flatten,
    length,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    upper,
    when,
)


@dataclass(frozen=True)
class SpanRule:
    """A rule that selects the leftmost non-overlapping matches of a Java regex `pattern`.

    Matches that fail `check` are dropped.
    """

    kind: str
    pattern: str
    check: Callable[[Column], Column] = lambda value: lit(True)

    def spans(self, text: Column) -> Column:
        valid_matches = F.filter(
            find_matches(text, self.pattern), lambda match: self.check(match["value"])
        )
        return transform(
            valid_matches, lambda match: span(self.kind, match["start"], match["end"])
        )

    def accepts(self, value: Column) -> Column:
        """Return whether the entire value matches `pattern` and passes `check`."""
        return when(
            value.rlike(rf"\A(?:{self.pattern})\z"), self.check(value)
        ).otherwise(False)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once however often `func` references it."""
    return transform(array(value), func)[0]


def span(kind: str, start: Column, end: Column) -> Column:
    return struct(lit(kind).alias("kind"), start.alias("start"), end.alias("end"))


def find_matches(text: Column, pattern: str) -> Column:
    """Find all matches of `pattern`, which must not match the empty string. A null text has none.

    Each match has its value, start and end, plus the text `before` and `after` it up to the
    adjacent matches. Spark does not return match offsets, so they are computed as a cumulative sum
    of the match and gap lengths.
    """

    def build_matches(values: Column, gaps: Column) -> Column:
        segment_lengths = transform(
            values, lambda value, i: length(gaps[i]) + length(value)
        )
        return transform(
            _cumulative_sums(segment_lengths),
            lambda end, i: struct(
                values[i].alias("value"),
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                gaps[i].alias("before"),
                gaps[i + 1].alias("after"),
            ),
        )

    def build_matches_or_empty(values: Column) -> Column:
        matches = bind_once(
            split(text, pattern), lambda gaps: build_matches(values, gaps)
        )
        return when(size(values) > 0, matches).otherwise(array())

    return bind_once(regexp_extract_all(text, lit(pattern), 0), build_matches_or_empty)


def merge_sorted_spans(*span_lists: Column) -> Column:
    """Merge span arrays into one array sorted by start, breaking ties by input order."""
    keyed_spans = transform(
        concat(*span_lists),
        lambda s, i: struct(s["start"].alias("start"), i.alias("n"), s.alias("span")),
    )
    return sort_array(keyed_spans)["span"]


def filter_spans_by_kind(spans: Column, kinds: Sequence[str]) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def as_text(spans: Column) -> Column:
    """Serialize spans as a comma-separated string of `kind:start:end` entries."""
    serialized_spans = transform(
        spans, lambda s: concat_ws(":", s.kind, s.start, s.end)
    )
    return array_join(serialized_spans, ",")


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span in `text` with `[KIND]`. The spans must be sorted by start.

    Overlapping spans are replaced by a single mask, using the kind of the first.
    """

    def apply_masks(chars: Column, ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(F.slice(chars, start + 1, end - start), "")

        # The ends are sorted too, so span i overlaps no earlier span if i spans end by its start.
        def build_gap_and_mask(s: Column, i: Column) -> Column:
            mask = concat(lit("["), upper(s["kind"]), lit("]"))
            return when(
                ends[i] <= s["start"], concat(slice_text(ends[i], s["start"]), mask)
            )

        suffix = substr(text, element_at(ends, -1) + 1)
        return concat(array_join(transform(spans, build_gap_and_mask), ""), suffix)

    sorted_ends = concat(array(lit(0)), sort_array(spans["end"]))
    masked_text = bind_once(
        split(text, ""),
        lambda chars: bind_once(sorted_ends, lambda ends: apply_masks(chars, ends)),
    )
    return when(size(spans) > 0, masked_text).otherwise(text)


def _cumulative_sums(increments: Column) -> Column:
    """Return the cumulative sums of an array of positive integers.

    Uses unary encoding, because aggregating into a growing array would copy it for every element.
    """
    unary_flags = transform(
        increments,
        lambda increment: concat(
            array_repeat(lit(False), increment - 1), array(lit(True))
        ),
    )
    totals = transform(
        flatten(unary_flags), lambda is_boundary, i: when(is_boundary, i + 1)
    )
    return F.filter(totals, lambda total: total.isNotNull())
