"""Bloom filter that lets rows bypass the shuffle of a join or deduplication they cannot affect."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, broadcast, expr, inline, struct, xxhash64

# Maximum number of 64-bit words a filter broadcasts. With ten million keys, the false positive rate
# is about 1 in 18. More keys raise that rate, but never cause false negatives.
NUM_WORDS = 2**20

# Beyond this many keys the filter saturates and soon costs more than it saves.
USEFUL_KEYS = 8 * NUM_WORDS

_WORD_INDEX_SQL = f"(_hash & {NUM_WORDS - 1})"
_BIT_MASK_SQL = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {n}) & 63))" for n in (40, 46, 52, 58)
)


@dataclass(frozen=True)
class BloomFilter:
    """A bounded-size Bloom filter that splits rows into possible matches and definite non-matches.

    `suspects` returns every matching row plus a few false positives; `rest` returns the others.
    Rows with equal keys land on the same side, and nulls compare equal. Each use rescans its
    inputs, so pass materialized DataFrames.
    """

    key_types: dict[str, str]
    words: DataFrame

    @classmethod
    def of(cls, keys_df: DataFrame) -> BloomFilter:
        """Build a filter from `keys_df`, using all its columns as the key."""
        return cls._of_hashes(
            keys_df, keys_df.select(xxhash64(*keys_df.columns).alias("_hash"))
        )

    @classmethod
    def of_repeats(cls, df: DataFrame, keys: Sequence[str]) -> BloomFilter:
        """Build a filter of the duplicate keys in `df`, shuffling only the key hashes."""
        hash_counts = df.groupBy(xxhash64(*keys).alias("_hash")).count()
        return cls._of_hashes(df.select(*keys), hash_counts.filter("count > 1"))

    def suspects(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter."""
        # Catalyst pushes a later semi or anti join below this filter, but not below a generator.
        keys = inline(array(struct(*self.key_types)))
        non_key_columns = [name for name in df.columns if name not in self.key_types]
        return (
            self._judged(df)
            .filter("_suspect")
            .select(keys, *non_key_columns)
            .select(*df.columns)
        )

    def rest(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return self._judged(df).filter("NOT _suspect").select(*df.columns)

    @classmethod
    def _of_hashes(cls, keys_df: DataFrame, hashes: DataFrame) -> BloomFilter:
        words = hashes.groupBy(expr(f"{_WORD_INDEX_SQL} AS _word")).agg(
            expr(f"bit_or({_BIT_MASK_SQL}) AS _set")
        )
        return cls(dict(keys_df.dtypes), words)

    def _judged(self, df: DataFrame) -> DataFrame:
        if missing_columns := self.key_types.items() - set(df.dtypes):
            raise ValueError(
                f"the rows must have the columns {sorted(missing_columns)}"
            )
        return (
            df.withColumn("_hash", xxhash64(*self.key_types))
            .join(broadcast(self.words), expr(f"{_WORD_INDEX_SQL} = _word"), "left")
            .withColumn(
                "_suspect", expr(f"(({_BIT_MASK_SQL}) & ~coalesce(_set, 0L)) = 0")
            )
        )


def deduplicate_rows(df: DataFrame) -> DataFrame:
    """Deduplicate a wide, materialized DataFrame like `distinct()`, shuffling only possible duplicates."""
    bloom_filter = BloomFilter.of_repeats(df, df.columns)
    return bloom_filter.rest(df).unionByName(bloom_filter.suspects(df).distinct())
