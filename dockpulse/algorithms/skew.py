"""Salted joins and Bloom filters for handling skewed keys."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockpulse.functions.columns import hash_bucket

NUM_SALTS = 1024
# The Bloom filter has at most this many 64-bit words and sets four bits per key.
BLOOM_FILTER_WORDS = 1 << 20
_BLOOM_HASH_SHIFTS = (32, 40, 48, 56)


def split_by_bloom_filter(
    df: DataFrame, wanted: DataFrame, *keys: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``keys`` may occur in ``wanted`` and the rest, without shuffling it.

    The Bloom filter has a fixed size, so the broadcast is bounded. Beyond roughly ten million keys,
    the first output contains a growing share of false positives.
    """
    key_hash = F.xxhash64(*keys)
    word_index = F.pmod(key_hash, F.lit(BLOOM_FILTER_WORDS))
    one = F.lit(1).cast("long")
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in _BLOOM_HASH_SHIFTS
    )
    mask = reduce(
        lambda acc, bit: acc.bitwiseOR(bit),
        (F.call_function("shiftleft", one, position) for position in bit_positions),
    )
    bloom_filter = wanted.groupBy(word_index.alias("filter_word")).agg(
        F.bit_or(mask).alias("filter_bits")
    )
    broadcast_filter = F.broadcast(bloom_filter)
    matches = (word_index == F.col("filter_word")) & (
        F.col("filter_bits").bitwiseAND(mask) == mask
    )
    return df.join(broadcast_filter, matches, "left_semi"), df.join(
        broadcast_filter, matches, "left_anti"
    )


def prefilter_by_keys(df: DataFrame, wanted: DataFrame, *keys: str) -> DataFrame:
    """Keep rows whose ``keys`` may occur in ``wanted``, to shrink the input to an exact join or count."""
    return split_by_bloom_filter(df, wanted, *keys)[0]


def salted_left_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Left-join ``lookup``, which has few rows per key, salting each join key across many tasks.

    Rows are salted by the hash of ``spread_by``. A lookup row is replicated only for the salts that
    occur with its key, so rare keys cost nothing extra. Adaptive query execution cannot handle the
    skew itself when the lookup is the direct output of an aggregation. ``df`` is read twice.
    """
    salted = df.withColumn("salt", hash_bucket(spread_by, NUM_SALTS))
    salted_lookup = salted.select(*keys, "salt").distinct().join(lookup, list(keys))
    lookup_columns = [name for name in lookup.columns if name not in keys]
    return salted.join(salted_lookup, [*keys, "salt"], "left").select(
        *df.columns, *lookup_columns
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], aggregates: Sequence[Column], spread_by: str
) -> DataFrame:
    """Add group-level aggregates to every row. They are null for rows with a null key.

    Uses a salted join because a window would move each group into a single task.
    """
    return salted_left_join(df, df.groupBy(*keys).agg(*aggregates), keys, spread_by)
