"""Shared column expressions for text and arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    ceil,
    coalesce,
    element_at,
    flatten,
    lit,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    transform,
    when,
    xxhash64,
    zip_with,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Appending to an array copies it, so prefix scans are computed in blocks of this size.
_SCAN_BLOCK_SIZE = 256


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def extract_matches(text: Column | str, pattern: str, group: int = 0) -> Column:
    """Return the leftmost non-overlapping matches of `pattern`; an empty array for null text."""
    return regexp_extract_all(null_to_empty(text), lit(pattern), group)


def split_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace; an empty array for null text."""
    return extract_matches(text, WORD_PATTERN)


def index_range(count: Column) -> Column:
    """Return the array [0, ..., `count` - 1]; empty unless `count` is positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if `func` references it for every element of an array."""
    return transform(F.array(value), func)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an integer array using `combine`, starting from 0."""

    def scan(elements: Column, initial: Column) -> Column:
        return aggregate(
            elements,
            F.array(initial),
            lambda acc, x: array_append(acc, combine(element_at(acc, -1), x)),
        )

    def split_into_blocks(array: Column) -> Column:
        n_blocks = ceil(size(array) / _SCAN_BLOCK_SIZE).cast("int")
        return transform(
            index_range(n_blocks),
            lambda i: F.slice(array, i * _SCAN_BLOCK_SIZE + 1, _SCAN_BLOCK_SIZE),
        )

    def scan_blocks(blocks: Column) -> Column:
        initial_values = scan(
            transform(blocks, lambda block: aggregate(block, lit(0), combine)), lit(0)
        )
        return flatten(
            zip_with(
                blocks,
                F.slice(initial_values, 1, size(blocks)),
                lambda block, initial: F.slice(
                    scan(block, initial), 2, _SCAN_BLOCK_SIZE
                ),
            )
        )

    return bind_once(bind_once(values, split_into_blocks), scan_blocks)


def uniform(seed: int, *keys: Column | str) -> Column:
    """Return a uniform value in the open interval (0, 1), hashed from `seed` and `keys` to be stable on task retry."""
    return (shiftrightunsigned(xxhash64(lit(seed), *keys), 12) + 0.5) / float(1 << 52)
