"""Helpers for null-safe column access and for adding columns without name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from touchline.functions.expressions import pushdown_barrier
from touchline.operators.selection import unique_column_name


def sanitize_text(column: str = "text") -> Column:
    """Return a text column with nulls converted to empty strings and malformed UTF-8 replaced."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def text_bytes() -> Column:
    """Return the raw bytes of ``text``, or empty bytes if it is null."""
    return coalesce(col("text").cast("string"), lit("")).cast("binary")


def document_key() -> Column:
    """Build a compact join key that distinguishes documents even with null or duplicate ids.

    Keys sort by ``doc_id`` with nulls last. Rows with the same id and text share a key.
    """
    return struct(
        isnull("doc_id").alias("anonymous"),
        col("doc_id"),
        xxhash64("text", isnull("text")).alias("digest"),
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand an expensive struct expression into columns, replacing any with the same names."""
    temp_name = unique_column_name(df, "fields")
    struct_df = df.withColumn(temp_name, pushdown_barrier(struct_col))
    names = struct_df.schema[temp_name].dataType.names
    return struct_df.withColumns({name: col(temp_name)[name] for name in names}).drop(
        temp_name
    )
