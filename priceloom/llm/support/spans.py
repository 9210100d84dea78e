"""Finding and replacing stretches of a text with built-in functions only.

A span is a struct of ``start`` and ``end`` in code points, the end excluded, and its ``kind``.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_prepend,
    concat,
    decode,
    element_at,
    encode,
    greatest,
    isnotnull,
    length,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from priceloom.llm.support.expressions import let, prefix_scan

SPANS_TYPE = "array<struct<start: int, end: int, kind: string>>"


@dataclass(frozen=True)
class RegexRule:
    """A Java regular expression that never matches an empty text, and a test that its matches must pass."""

    kind: str
    pattern: str
    accepts: Callable[[Column], Column] = isnotnull

    def spans(self, text: Column) -> Column:
        """The leftmost, non-overlapping matches. Text inside a rejected match is not searched again."""

        def locate(matches: Column) -> Column:
            gaps = F.slice(split(text, self.pattern, -1), 1, size(matches))
            ends = prefix_scan(
                zip_with(gaps, matches, lambda gap, match: length(gap) + length(match)),
                add,
            )
            spans = zip_with(
                matches,
                ends,
                lambda match, end: when(
                    self.accepts(match), span(end - length(match), end, lit(self.kind))
                ),
            )
            return when(size(matches) > 0, F.filter(spans, isnotnull)).otherwise(
                empty_spans()
            )

        return let(regexp_extract_all(text, lit(self.pattern), 0), locate)


def span(start: Column, end: Column, kind: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"), kind.alias("kind"))


def empty_spans() -> Column:
    return array().cast(SPANS_TYPE)


def sort_spans(spans: Column, kinds: Sequence[str]) -> Column:
    """``spans`` by start, and those that start together in the order of ``kinds``."""
    ranks = array(*map(lit, kinds))
    keyed = transform(
        spans,
        lambda s: struct(s["start"], array_position(ranks, s["kind"]), s.alias("span")),
    )
    return sort_array(keyed)["span"]


def to_fixed_width(text: Column) -> Column:
    """``text`` at four bytes per code point, so that :func:`cut` need not count its way from the beginning."""
    return encode(text, "UTF-32")


def slice_code_points(wide: Column, start: Column, end: Column) -> Column:
    """Code points ``start`` to ``end`` of a :func:`seekable` text, as far as it has them."""
    start = greatest(start, lit(0))
    # The decoder would take a leading U+FEFF for a byte order mark, so it is given a real one first.
    return decode(
        concat(lit(b"\0\0\xfe\xff"), substring(wide, 4 * start + 1, 4 * (end - start))),
        "UTF-32",
    )


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """``text`` with ``replacement(length)`` in place of whatever each span adds to those before it.

    ``spans`` must be sorted by start, and may overlap.
    """

    def rebuild(wide: Column, reaches: Column) -> Column:
        def piece(own: Column, at: Column) -> Column:
            start = greatest(own["start"], reaches[at])
            return when(
                own["end"] > start,
                concat(
                    slice_code_points(wide, reaches[at], start),
                    replacement(own["end"] - start),
                ),
            )

        rest = slice_code_points(wide, element_at(reaches, -1), length(text))
        return concat(array_join(transform(spans, piece), ""), rest)

    covered = prefix_scan(array_prepend(spans["end"], 0), greatest)
    rebuilt = let(
        to_fixed_width(text),
        lambda wide: let(covered, lambda reaches: rebuild(wide, reaches)),
    )
    return when(size(spans) > 0, rebuilt).otherwise(text)
