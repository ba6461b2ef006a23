"""Training data selection: label filtering and bounded, deterministic sampling."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, col, lit, pmod

from touchline.operators.groups import lookup, top_n_per_group
from touchline.operators.screening import split_by_bloom_filter
from touchline.operators.selection import unique_column_name
from touchline.scratch import materialize

_HASH_RANGE = 2**53


def seeded_sample(
    df: DataFrame, size: int, row_hash: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Sample up to ``size`` rows per ``by`` group, taking the lowest ``row_hash % _HASH_RANGE``.

    Rows with the same hash are deduplicated. The sample is independent of partitioning and row
    order. A pre-filter based on an approximate count limits the shuffle to roughly the requested
    number of rows. Rows with a null in any ``by`` column are dropped.
    """
    key_col, count_col = (unique_column_name(df, name) for name in ("draw", "count"))
    df = df.withColumn(key_col, pmod(row_hash, _HASH_RANGE))
    group_sizes = df.groupBy(*by).agg(
        approx_count_distinct(key_col, 0.02).alias(count_col)
    )
    if by:
        with_counts = lookup(df, group_sizes, by, "inner")
    else:
        with_counts = df.withColumn(
            count_col, lit(max(group_sizes.first()[count_col], 1))
        )
    candidates = with_counts.filter(
        col(key_col) < (1.25 * size + 100) / col(count_col) * _HASH_RANGE
    )
    deduped = candidates.dropDuplicates([*by, key_col])
    sample = (
        top_n_per_group(deduped, by, [key_col], size)
        if by
        else deduped.orderBy(key_col).limit(size)
    )
    return sample.drop(key_col, count_col)


def collect_sample(df: DataFrame, size: int, hash_col: str) -> pa.Table:
    """Collect a ``seeded_sample`` on ``hash_col`` to the driver, sorted by that column."""
    return seeded_sample(df, size, col(hash_col)).toArrow().sort_by(hash_col)


def deduplicate_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one row per document, with ``doc_id`` and a binary ``label`` (0 or 1).

    Rows with a null id or label are dropped, as are documents with conflicting labels.
    """
    binary_labels = labels.select(
        "doc_id", (col(label_col).cast("int") != 0).cast("int").alias("label")
    )
    label_ranges = (
        binary_labels.dropna()
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label"))
    )
    return label_ranges.filter(col("label") == col("max(label)")).select(
        "doc_id", "label"
    )


def filter_positive_docs(
    docs: DataFrame, labels: DataFrame, label_col: str
) -> DataFrame:
    """Return all ``docs`` rows labelled 1 in ``label_col``; a Bloom filter reduces the shuffle."""
    positive_labels = deduplicate_labels(labels, label_col).filter("label = 1")
    positive_ids = materialize(
        positive_labels.select(col("doc_id").cast(docs.schema["doc_id"].dataType))
    )
    candidates, _ = split_by_bloom_filter(docs, positive_ids, "doc_id")
    return lookup(candidates, positive_ids, ["doc_id"], "semi", positive_ids.count())
