"""Batch and streaming readers that apply the input tables' declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from touchline import filesystem
from touchline.schema import OPTIONAL_COLUMNS, TABLE_SCHEMAS, table_schema
from touchline.sources import files
from touchline.sources.literals import create_literal_df
from touchline.sources.store import Table

_PLAIN_FILE_READERS = {
    "season_files": files.read_documents,
    "league_catalogs": files.read_documents,
    "scrape_logs": files.read_documents,
    "listing_pages": files.read_listing_pages,
    "id_lists": files.read_id_lists,
}


def _nan_as_null(df: DataFrame, table: str) -> DataFrame:
    optional_columns = {
        name: dtype
        for name, dtype in OPTIONAL_COLUMNS.get(table, {}).items()
        if name in df.columns
    }
    return df.selectExpr(
        *(
            f"nanvl({name}, NULL) AS {name}" if dtype == "double" else name
            for name, dtype in (TABLE_SCHEMAS[table] | optional_columns).items()
        )
    )


def read_table(
    spark: SparkSession, input_dir: str, table: str, missing_ok: bool = False
) -> DataFrame:
    """Read ``<input_dir>/<table>.parquet``, converting NaN to null.

    Falls back to the directory ``<input_dir>/<table>``, which may hold another job's output or, for
    text-based tables, the raw files. With ``missing_ok``, a missing table is returned as an empty
    DataFrame.
    """
    parquet_path = f"{input_dir}/{table}.parquet"
    table_dir = f"{input_dir}/{table}"
    if not filesystem.exists(spark, parquet_path):
        if (job_output := Table(spark, table_dir)).exists():
            return _nan_as_null(job_output.read(), table)
        if table in _PLAIN_FILE_READERS and filesystem.exists(spark, table_dir):
            return _PLAIN_FILE_READERS[table](spark.read, table_dir)
        if missing_ok:
            return create_literal_df(spark, [], table_schema(table))
    return _nan_as_null(
        spark.read.schema(table_schema(table)).parquet(parquet_path), table
    )


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer input splits than there are cores.

    Text compresses well, so even a few splits can be expensive to parse. At most one split per core
    is ever shuffled; larger tables are parsed without a shuffle, even if stored as a single file.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def read_texts(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    """Read a table of pages or files, repartitioning it if needed for parallel parsing."""
    return repartition_small_scan(read_table(spark, input_dir, table))


def stream_table(
    spark: SparkSession, input_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a streaming source of Parquet or raw text files.

    A directory of raw files must exist when the stream starts. Another job's output is rejected: it
    is overwritten in full, and a file stream can't retract the overwritten rows.
    """
    reader = spark.readStream
    table_dir = f"{input_dir}/{table}"
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if not filesystem.exists(spark, f"{table_dir}.parquet") and filesystem.exists(
        spark, table_dir
    ):
        if table not in _PLAIN_FILE_READERS or Table(spark, table_dir).exists():
            raise ValueError(
                f"{table_dir} can't be read as a stream; add files to {table_dir}.parquet"
            )
        return _PLAIN_FILE_READERS[table](reader, table_dir)
    # A file stream requires a directory or a glob; using a glob also supports a single file.
    path_glob = f"{input_dir}/{{{table}.parquet}}"
    return _nan_as_null(reader.schema(table_schema(table)).parquet(path_glob), table)
