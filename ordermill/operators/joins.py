"""An equi-join for skewed keys, and Bloom filters that reduce the number of rows a join shuffles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.errors import SchemaMismatch

_KEY_HASH = "_key_hash"
_BLOOM_FILTER_WORDS = 1 << 20


def splittable_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join so that adaptive query execution (AQE) can always split a skewed key across tasks.

    Spark splits a skewed partition only if both sides come directly from a shuffle and nothing
    downstream relies on the join's partitioning. This fails when a side was just aggregated by the
    join key, or when the result is grouped by a key that contains it, both of which are common here.
    Adding the key's hash to the join keys gives the join its own partitioning. Spark still decides,
    based on measured size, whether to broadcast a side instead.
    """
    require_same_types(left, right, on)
    left, right = (
        side.withColumn(_KEY_HASH, F.xxhash64(*on)) for side in (left, right)
    )
    return left.join(right, [_KEY_HASH, *on], how).drop(_KEY_HASH)


def bloom_split(
    df: DataFrame, other_df: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into rows that may match `other_df` and rows that cannot.

    Rows with the same key end up in the same output. The first output may contain false positives.
    """
    require_same_types(df, other_df, on)
    return _bloom_split_by_hash(
        df, on, other_df.select(F.xxhash64(*on).alias(_KEY_HASH))
    )


def bloom_split_sql(query: str, other_query: str, on: Sequence[str]) -> tuple[str, str]:
    """Return the two SQL queries equivalent to `bloom_split`."""
    word, bit = _word_and_bit_sql(_hash_sql(on))
    bitmap = f"(SELECT {word} AS _word, bit_or({bit}) AS _bits FROM ({other_query}) GROUP BY {word}) b"
    select = f"SELECT /*+ BROADCAST(b) */ r.* FROM ({query}) r"
    condition = f"ON {_might_contain_sql(on)}"
    return (
        f"{select} LEFT SEMI JOIN {bitmap} {condition}",
        f"{select} LEFT ANTI JOIN {bitmap} {condition}",
    )


def bloom_split_duplicates(
    df: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into possible duplicates and rows with a unique key, shuffling only the key hashes."""
    duplicate_hashes = (
        df.groupBy(F.xxhash64(*key).alias(_KEY_HASH)).count().filter("count > 1")
    )
    return _bloom_split_by_hash(df, key, duplicate_hashes)


def _bloom_split_by_hash(
    df: DataFrame, on: Sequence[str], hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df` using a bitmap with one bit set per hash. Its size is bounded, so it can always be broadcast."""
    word, bit = map(F.expr, _word_and_bit_sql(_KEY_HASH))
    bitmap = F.broadcast(
        hashes.groupBy(word.alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    )
    might_contain = F.expr(_might_contain_sql(on))
    return df.join(bitmap, might_contain, "left_semi"), df.join(
        bitmap, might_contain, "left_anti"
    )


def _hash_sql(columns: Sequence[str]) -> str:
    return f"xxhash64({', '.join(f'`{name}`' for name in columns)})"


def _word_and_bit_sql(key_hash: str) -> tuple[str, str]:
    return (
        f"pmod(shiftright({key_hash}, 6), {_BLOOM_FILTER_WORDS})",
        f"shiftleft(1L, int({key_hash} & 63))",
    )


def _might_contain_sql(on: Sequence[str]) -> str:
    word, bit = _word_and_bit_sql(_hash_sql(on))
    return f"{word} = _word AND (_bits & {bit}) != 0"


def require_same_types(left: DataFrame, right: DataFrame, on: Sequence[str]) -> None:
    for name in on:
        dtypes = [side.schema[name].dataType.simpleString() for side in (left, right)]
        if dtypes[0] != dtypes[1]:
            raise SchemaMismatch(
                f"Cannot join on {name}: the types {' and '.join(dtypes)} differ"
            )
