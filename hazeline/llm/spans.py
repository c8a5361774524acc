"""Column expressions for span arrays that scale to texts with a large number of spans.

A span is a struct with ``start`` (zero-based) and ``end`` (exclusive).
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Appending to an array copies it, so prefix sums are computed in blocks of this size.
_SCAN_BLOCK_SIZE = 128


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), body)[0]


def match_spans(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as spans, each with its matched ``value``.

    Offsets are in code points. The pattern must not match the empty string.
    """

    def build_span(value: Column, end: Column) -> Column:
        return F.struct(
            (end - F.length(value)).alias("start"),
            end.alias("end"),
            value.alias("value"),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
        )
        spans = F.zip_with(matches, bind(lengths, _prefix_sums), build_span)
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return bind(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent spans into sorted, disjoint spans."""

    def merge(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]

        def has_gap_before(index: Column) -> Column:
            return F.coalesce(
                F.get(starts, index) > F.get(ends, index - 1), F.lit(True)
            )

        return F.zip_with(
            F.filter(starts, lambda _, index: has_gap_before(index)),
            F.filter(ends, lambda _, index: has_gap_before(index + 1)),
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    starts = F.sort_array(spans["start"])
    ends = F.sort_array(spans["end"])
    return bind(F.struct(starts.alias("starts"), ends.alias("ends")), merge)


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each span in the text with ``replacement``. Spans must be sorted and disjoint."""

    # UTF-32 is fixed-width, which allows random access by code point. Prepending a byte order
    # mark stops the decoder from consuming one that is part of the text.
    def extract_gaps(utf32_text: Column) -> Column:
        def decode_slice(start: Column, end: Column) -> Column:
            code_units = F.substring(utf32_text, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(b"\x00\x00\xfe\xff"), code_units), "UTF-32")

        starts = F.concat(F.array(F.lit(0)), spans["end"])
        return F.zip_with(
            starts, F.concat(spans["start"], F.array(F.length(text))), decode_slice
        )

    replaced = F.array_join(bind(F.encode(text, "UTF-32"), extract_gaps), replacement)
    return F.when(F.size(spans) > 0, replaced).otherwise(text)


def _prefix_sums(numbers: Column) -> Column:
    def scan(values: Column, initial: Column) -> Column:
        return F.aggregate(
            values,
            F.array(initial),
            lambda acc, x: F.array_append(acc, F.element_at(acc, -1) + x),
        )

    def scan_blocks(blocks: Column) -> Column:
        sums = F.transform(
            blocks, lambda block: F.aggregate(block, F.lit(0), lambda acc, x: acc + x)
        )
        return bind(
            scan(sums, F.lit(0)),
            lambda offsets: F.flatten(
                F.transform(
                    blocks,
                    lambda block, i: F.slice(
                        scan(block, offsets[i]), 2, _SCAN_BLOCK_SIZE
                    ),
                )
            ),
        )

    block_starts = F.sequence(F.lit(1), F.size(numbers), F.lit(_SCAN_BLOCK_SIZE))
    return bind(
        F.transform(
            block_starts, lambda start: F.slice(numbers, start, _SCAN_BLOCK_SIZE)
        ),
        scan_blocks,
    )
