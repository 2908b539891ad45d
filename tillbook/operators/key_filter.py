"""Filter rows by key at scan time, before they are shuffled."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from tillbook.operators.joins import lookup_join
from tillbook.operators.keys import UniqueKey
from tillbook.operators.sizing import get_broadcast_threshold, estimate_size_bytes

# Key sets up to this size are broadcast directly. Larger ones use a Bloom filter.
LISTED_UP_TO_BYTES = 2 << 20

# Maximum number of Bloom filter rows (two longs each), regardless of the number of keys, unless the
# session's broadcast threshold allows more.
BLOOM_WORDS = 1 << 20
_BYTES_PER_ROW = 16


class KeyFilter:
    """Filter rows by whether their key appears in `keys`, matching on all of its columns.

    `exactly` is exact for any number of keys; `roughly` is only a pre-filter that reduces its work. The
    broadcast size is bounded. The `nullable` columns are compared with null-safe equality.
    """

    def __init__(self, keys: DataFrame, nullable: tuple[str, ...] = ()):
        self._with_repeats = keys
        self._keys = keys.distinct()
        self._key = UniqueKey(tuple(keys.columns), nullable)
        self._is_listed = estimate_size_bytes(keys) <= LISTED_UP_TO_BYTES

    def roughly(self, df: DataFrame) -> DataFrame:
        """Pre-filter `df` without shuffling it, allowing false positives. A key that passes keeps all its rows."""
        return self._probe(df, "left_semi")

    def ruled_out(self, df: DataFrame) -> DataFrame:
        """Return the rows that `roughly` drops, also without shuffling `df`."""
        return self._probe(df, "left_anti")

    def refine(self, df: DataFrame) -> DataFrame:
        """Remove false positives from rows derived from the output of `roughly`."""
        return df if self._is_listed else self._key.join(df, self._keys, "left_semi")

    def exactly(self, df: DataFrame, spread_by: str | None = None) -> DataFrame:
        """Return only rows with a matching key. For skewed keys, pass a row id column to salt by as `spread_by`."""
        if spread_by and not self._is_listed:
            return lookup_join(
                self.roughly(df),
                self._keys,
                self._key.columns,
                "left_semi",
                spread_by=spread_by,
            )
        return self.refine(self.roughly(df))

    def without(self, df: DataFrame) -> DataFrame:
        """Anti-join `df` to the keys. It may be scanned twice, and only rows that pass `roughly` are shuffled."""
        if self._is_listed:
            return self.ruled_out(df)
        return self.ruled_out(df).union(
            self._key.join(self.roughly(df), self._with_repeats, "left_anti")
        )

    def _probe(self, df: DataFrame, how: str) -> DataFrame:
        if self._is_listed:
            return self._key.join(df, broadcast(self._keys), how)
        # Blocked Bloom filter: each key sets three bits of one 64-bit word.
        key_hash = f"xxhash64({', '.join(self._key.columns)})"
        word_index = f"pmod({key_hash}, {_get_bloom_word_count(df.sparkSession)})"
        bitmask = " | ".join(
            f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
            for shift in (40, 48, 56)
        )
        bloom = self._with_repeats.groupBy(expr(f"{word_index} AS _word")).agg(
            expr(f"bit_or({bitmask}) AS _bits")
        )
        return df.join(
            broadcast(bloom),
            expr(f"{word_index} = _word AND (({bitmask}) & ~_bits) = 0"),
            how,
        )


def _get_bloom_word_count(spark: SparkSession) -> int:
    return max(BLOOM_WORDS, get_broadcast_threshold(spark) // _BYTES_PER_ROW)
