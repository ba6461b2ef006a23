"""Bloom filter pre-filtering for joins in which most of the wide rows are unmatched.

The build side's join keys are hashed into a Bloom filter: a table of 64-bit words in which each key
sets three bits of one word. The word count is fixed, so the table can be broadcast regardless of
key cardinality. Too many keys only increase the false positives passed to the exact join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from touchline.operators.groups import top_n_per_group
from touchline.operators.selection import unique_column_name
from touchline.scratch import materialize

# Config key for the filter size in words. Four keys per word give under 1% false positives.
FILTER_WORDS = "spark.touchline.filterWords"
_DEFAULT_WORDS = str(2**20)


def _bloom_mask(key: str) -> Column:
    one = lit(1).cast("bigint")
    key_hash = F.hash(key)
    a, b, c = (
        call_function("shiftleft", one, shiftright(key_hash, shift))
        for shift in (0, 6, 12)
    )
    return a.bitwiseOR(b).bitwiseOR(c)


def split_by_bloom_filter(
    df: DataFrame, build_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match ``build_df`` and rows that definitely do not.

    ``df`` is not shuffled. ``key`` must have the same type in both DataFrames.
    """
    word_index = pmod(
        xxhash64(key), int(df.sparkSession.conf.get(FILTER_WORDS, _DEFAULT_WORDS))
    )
    index_col = unique_column_name(df, "_word")
    bits_col = unique_column_name(df, "_bits")
    bloom = build_df.groupBy(word_index.alias(index_col)).agg(
        bit_or(_bloom_mask(key)).alias(bits_col)
    )
    probed = df.join(broadcast(bloom), word_index == col(index_col), "left")
    may_match = col(bits_col).bitwiseAND(_bloom_mask(key)).eqNullSafe(_bloom_mask(key))
    return probed.filter(may_match).drop(index_col, bits_col), probed.filter(
        ~may_match
    ).drop(index_col, bits_col)


def first_per_key(
    df: DataFrame, key: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate wide rows, keeping the first per key. Most unique keys skip the sort and shuffle.

    A key-only scan finds the duplicate keys, and ``df`` is then scanned twice more.
    """
    key_counts = df.groupBy(key).agg(count("*").alias("_rows"))
    candidates, unique_rows = split_by_bloom_filter(
        df, materialize(key_counts.filter("_rows > 1").select(key)), key
    )
    return unique_rows.unionByName(top_n_per_group(candidates, [key], order_by, 1))
