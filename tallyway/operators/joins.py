"""Lookup joins, skew-resistant joins and null-safe joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr, lit, pmod, xxhash64

# Maximum number of tasks across which `salted_join` distributes the rows of one key.
NUM_SALTS = 256

# Maximum number of hot keys that `join_skewed` broadcasts instead of shuffling.
MAX_HOT_KEYS = 1024


def look_up(
    rows: DataFrame, entries: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to a narrow lookup table that is unique by `keys` but too large to broadcast.

    A shuffle hash join builds on `entries`, so `rows` is not sorted and skewed partitions can be
    split. Without the hint, Spark overestimates the size of a derived `entries` and broadcasts
    `rows` instead whenever its compressed files look small.
    """
    return rows.join(entries.hint("shuffle_hash"), list(keys), how)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like `left.join(right, keys, how)`, but treat null keys as equal.

    `how` must be inner, left, left_semi or left_anti. The result keeps the left side's key
    columns. Spark repartitions both sides for a null-safe join, so adaptive query execution can
    split a hot key even when `right` is an aggregate on the same keys.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type: {how}")
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {right_key}" for key, right_key in right_keys.items())
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def salted_join(
    rows: DataFrame,
    entries: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Perform a null-safe join with salting, for when one key may hold a large share of the rows.

    The salt is a hash of `salt_cols`. Each entry is replicated only to the salts that occur with
    its key, so rare keys add no overhead and hot keys need not be known in advance.
    The keys of `rows` are scanned twice, so pass a materialised DataFrame.
    """
    salted = rows.withColumn("_salt", pmod(xxhash64(*salt_cols), lit(NUM_SALTS)))
    salted_keys = salted.select(*keys, "_salt").distinct()
    replicated_entries = join_null_safe(salted_keys, entries, keys)
    return join_null_safe(salted, replicated_entries, [*keys, "_salt"], how).drop(
        "_salt"
    )


def join_skewed(
    rows: DataFrame,
    entries: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Perform a null-safe join where a few keys hold most rows and `entries` is unique by key.

    Entries for the most frequent keys are broadcast, so their rows are never shuffled, even if
    they are all identical. Any other key holds less than 1 / `MAX_HOT_KEYS` of the rows. `rows` is
    scanned twice, or three times unless `counts` gives each key's `count`, so materialise it first.
    """
    counts = rows.groupBy(*keys).count() if counts is None else counts
    hot_keys = broadcast(
        counts.orderBy(desc("count"), *keys).limit(MAX_HOT_KEYS).select(*keys)
    )
    hot_entries = broadcast(semi_join(entries, hot_keys, keys))
    hot_joined = join_null_safe(semi_join(rows, hot_keys, keys), hot_entries, keys, how)
    return hot_joined.unionByName(
        join_null_safe(anti_join(rows, hot_keys, keys), entries, keys, how)
    )


def semi_join(rows: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys occur in `right`, treating null keys as equal.

    Skew can only be split on the `rows` side, so deduplicate `right` if it may also have hot keys.
    """
    return join_null_safe(rows, right.select(*keys), keys, "left_semi")


def anti_join(rows: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys do not occur in `right`; see `semi_join`."""
    return join_null_safe(rows, right.select(*keys), keys, "left_anti")
