"""Many sequences in one flat array, for working on a whole batch of texts inside a task."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Working arrays are a few dozen times the size of the text they come from.
SLICE_BYTES = 2 << 20

# The multipliers of the SplitMix64 generator.
_ODD_A = np.uint64(0xBF58476D1CE4E5B9)
_ODD_B = np.uint64(0x94D049BB133111EB)


class Ragged(NamedTuple):
    """Sequence `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """For each value, the number of its sequence."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def window_starts(self, width: int) -> "Ragged":
        """Per sequence, the places in `values` from which `width` values stay within that sequence."""
        counts = np.maximum(self.lengths - width + 1, 0)
        return Ragged(
            concat_ranges(self.offsets[:-1], counts), lengths_to_offsets(counts)
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """`range(start, start + length)` for each pair, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def flag_run_starts(values: np.ndarray) -> np.ndarray:
    """True at the first of each run of equal neighbours."""
    starts = np.ones(len(values), dtype=bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with about `SLICE_BYTES` in `column`. A longer text stays whole."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        starts = np.flatnonzero(
            flag_run_starts(lengths_to_offsets(sizes)[:-1] // SLICE_BYTES)
        )
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[pa.RecordBatch, list[slice]]]:
    """Batches sorted by `key`, cut anew so that no group is split, each with the rows of its groups."""

    def with_bounds(parts: list[pa.RecordBatch]) -> tuple[pa.RecordBatch, list[slice]]:
        rows = pa.concat_batches(parts)
        starts = np.flatnonzero(flag_run_starts(rows[key].to_numpy())).tolist()
        return rows, [
            slice(start, end)
            for start, end in zip(starts, [*starts[1:], rows.num_rows])
        ]

    waiting = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_group = int(np.searchsorted(keys, keys[-1]))
        if last_group:
            yield with_bounds([*waiting, batch.slice(0, last_group)])
            waiting = []
        waiting.append(batch.slice(last_group))
    if waiting:
        yield with_bounds(waiting)


def map_sliced(function: Callable[[pa.Array], pa.Array], texts: pa.Array) -> pa.Array:
    """`function`, which gives one value per text, applied to `SLICE_BYTES` of text at a time."""
    return pa.concat_arrays(
        [
            function(part["text"])
            for part in slice_batches([pa.record_batch({"text": texts})], "text")
        ]
    )


def hash_words(texts: pa.Array) -> Ragged:
    """A 64-bit hash of each word between ASCII white space, per text. A null text has no words."""
    pieces = pc.ascii_split_whitespace(texts.fill_null(""))
    flat = pieces.flatten()
    is_word = pc.binary_length(flat).to_numpy() > 0
    encoded = flat.filter(is_word).dictionary_encode()
    distinct = encoded.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), dtype=np.uint64, count=len(distinct)
    )
    return Ragged(
        hashes[encoded.indices.to_numpy()],
        lengths_to_offsets(is_word)[pieces.offsets.to_numpy()],
    )


def hash_ngrams(words: Ragged, width: int) -> Ragged:
    """Per sequence, a hash of each `width` consecutive hashes."""
    count = max(len(words.values) - width + 1, 0)
    mixed = np.zeros(count, dtype=np.uint64)
    for shift in range(width):
        mixed += words.values[shift : shift + count]
        mixed *= _ODD_A
    mixed ^= mixed >> np.uint64(31)
    mixed *= _ODD_B
    starts = words.window_starts(width)
    return Ragged(mixed[starts.values], starts.offsets)
