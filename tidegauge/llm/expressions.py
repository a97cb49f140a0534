"""Column expressions shared by several operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    get,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    transform,
    translate,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words(text: Column | str) -> Column:
    """Split text on ASCII whitespace. Null input returns an empty array."""
    return regexp_extract_all(null_to_empty(text), lit(WORD_PATTERN), 0)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    The optimizer may inline a regular column into a lambda, where it would be re-evaluated for every element.
    """
    return transform(array(value), lambda bound: func(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima over an array of non-negative integers.

    Each pass doubles the range that an element covers. Appending to an accumulator would take quadratic time.
    """

    def scan_step(acc: Column, level: Column) -> Column:
        offset = call_function("shiftleft", lit(1), level)
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - offset), lit(0)))
        )

    def scan(initial: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(initial) + 1).cast("int")), initial, scan_step
        )

    return bind_once(values, scan)
