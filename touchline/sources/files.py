"""Readers for raw crawler output files, using ``spark.read`` or ``spark.readStream``."""

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql.functions import col, regexp_replace
from pyspark.sql.streaming import DataStreamReader

Reader = DataFrameReader | DataStreamReader

_BYTE_ORDER_MARK = r"\A\x{FEFF}"


def _read_text(reader: Reader, path: str, whole_files: bool) -> DataFrame:
    return reader.text(path, wholetext=whole_files, recursiveFileLookup=True).select(
        "_metadata.file_name",
        col("_metadata.file_path").alias("url"),
        col("_metadata.file_modification_time").alias("modified_at"),
        regexp_replace("value", _BYTE_ORDER_MARK, "").alias("text"),
    )


def read_documents(reader: Reader, path: str) -> DataFrame:
    """Read UTF-8 files such as logs, JSON catalogs or small CSV files, one row per file."""
    return _read_text(reader, path, whole_files=True).selectExpr(
        "file_name", "text AS body"
    )


def read_listing_pages(reader: Reader, path: str) -> DataFrame:
    """Read one row per saved listing page, using file path and mtime as the URL and fetch time."""
    files = _read_text(reader, path, whole_files=True)
    return files.selectExpr(
        "file_name", "url", "modified_at AS fetched_at", "text AS html"
    )


def read_id_lists(reader: Reader, path: str) -> DataFrame:
    """Read a directory of headerless id lists, one row per line."""
    lines = _read_text(reader, path, whole_files=False)
    return lines.selectExpr(
        "file_name", "text AS line_text", "modified_at AS appended_at"
    )
