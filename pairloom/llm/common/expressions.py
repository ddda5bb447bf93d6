"""Column expressions over texts, arrays and spans."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat,
    flatten,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

WHITESPACE = " \t\n\x0b\f\r"


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row.

    Otherwise the optimizer may inline the column into a lambda and evaluate it for every element.
    """
    return transform(F.array(value), lambda x: func(x))[0]


def indices(count: Column) -> Column:
    """Return an array of the integers in ``[0, count)``, empty if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(F.array())


def ascii_lower(text: Column) -> Column:
    """Lowercase only the letters A to Z. Pure ASCII text uses the faster built-in ``lower``."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def find_all_matches(text: Column, pattern: str) -> Column:
    """Return all matches of a regular expression, in order."""
    return regexp_extract_all(text, lit(pattern), 0)


def span(start: Column, end: Column) -> Column:
    """Build a struct for the zero-based, half-open interval ``[start, end)``."""
    return struct(start.alias("start"), end.alias("end"))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent spans into a sorted array of disjoint spans."""

    def merge(sorted_spans: Column) -> Column:
        last = F.size(sorted_spans) - 1
        opening = F.filter(
            sorted_spans,
            lambda s, i: (i == 0) | (s["start"] > sorted_spans[i - 1]["end"]),
        )
        closing = F.filter(
            sorted_spans,
            lambda s, i: (i == last) | (s["end"] < sorted_spans[i + 1]["start"]),
        )
        return zip_with(opening["start"], closing["end"], span)

    # Sorting starts and ends independently preserves the union and eliminates nested spans.
    return bind(
        zip_with(sort_array(spans["start"]), sort_array(spans["end"]), span), merge
    )


def total_span_length(spans: Column) -> Column:
    """Return the total length of merged spans."""
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, s: acc + s["end"] - s["start"]
    )


def complement_spans(spans: Column, size: Column) -> Column:
    """Return the complement of merged spans within ``[0, size)``. It may include empty spans."""
    starts = concat(F.array(lit(0)), spans["end"])
    return zip_with(starts, concat(spans["start"], F.array(size)), span)


def without_spans(items: Column, spans: Column) -> Column:
    """Return the array elements that lie outside the merged spans."""

    def slice_gaps(array: Column) -> Column:
        gaps = complement_spans(spans, F.size(array))
        return transform(
            gaps, lambda s: F.slice(array, s["start"] + 1, s["end"] - s["start"])
        )

    return flatten(bind(items, slice_gaps))
