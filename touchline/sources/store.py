"""Job outputs stored as plain directories of Parquet, CSV or text files, readable by any tool::

    transformed_seasons/season=2020-2021/part-00000.parquet
    fetch_queue/batch=7/part-00000.parquet
    _layouts/transformed_seasons.json

Spark's built-in writers overwrite a table, selected partitions, or a single batch. The layout file
stores the column order and types that partition paths don't preserve. It also marks a directory as
a job output: a non-empty directory without one is never written to. Concurrent writes to the same
table are not supported.
"""

import hashlib
import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, expr, lit, to_json, url_encode, when
from pyspark.sql.types import StructType

from touchline import filesystem
from touchline.concurrency import run_concurrently
from touchline.functions.expressions import quoted
from touchline.scratch import materialize, new_scratch_path, temporary_steps

# Config key for the maximum rows per row group in a sorted table. A lookup reads a whole row group.
LOOKUP_GROUP_ROWS = "spark.touchline.lookupGroupRows"
_DEFAULT_GROUP_ROWS = "10000"

_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
_FORMAT_OPTIONS = {
    "parquet": {},
    "text": {"lineSep": "\n"},
    "csv": {
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}


def _encode_partition_value(column: str) -> Column:
    """URL-encode and %-prefix values that Spark can't round-trip, e.g. empty or non-ASCII ones."""
    is_safe = col(column).rlike(r"\A(?!%|__HIVE_)[ -~]+\z")
    return when(is_safe, col(column)).otherwise(concat(lit("%"), url_encode(column)))


def _decode_partition_value(column: str) -> Column:
    return expr(
        f"if(startswith({column}, '%'), url_decode(substr({column}, 2)), {column})"
    )


@dataclass(eq=False)
class Folder:
    """A named job output directory with arbitrary contents."""

    spark: SparkSession
    path: str

    def claim(self, **layout) -> str:
        """Record the layout and a new revision before a write, and return the directory path."""
        is_managed = filesystem.exists(self.spark, self._layout_file)
        if not is_managed and filesystem.list_names(self.spark, self.path):
            raise FileExistsError(
                f"{self.path} is no job's output, and will not be replaced"
            )
        layout_json = json.dumps({**layout, "revision": uuid.uuid4().hex})
        filesystem.write_text(self.spark, self._layout_file, layout_json)
        return self.path

    def revision(self) -> str:
        """Return the revision token, which changes on every write."""
        return self._layout()["revision"]

    def stamp(self, source: str) -> None:
        """Record what the completed output was built from in a ``_source`` marker file."""
        filesystem.write_text(self.spark, f"{self.path}/_source", source)

    def source(self) -> str | None:
        path = f"{self.path}/_source"
        has_marker = filesystem.exists(self.spark, path)
        return filesystem.read_text(self.spark, path) if has_marker else None

    @property
    def _layout_file(self) -> str:
        parent, _, name = self.path.rpartition("/")
        return f"{parent}/_layouts/{name}.json"

    def _layout(self) -> dict:
        return json.loads(filesystem.read_text(self.spark, self._layout_file))


@dataclass(eq=False)
class Table(Folder):
    """A directory-backed table. Layout options apply only to writes; reads need just the path.

    With ``sort_by``, data is range-partitioned and sorted on that column and written with Bloom
    filters, so selective filters skip most files and row groups. With ``bucket_by``, data is
    written to one sorted bucket per shuffle partition and read through the session catalog, so
    joins and aggregations on that column avoid a shuffle.
    """

    partition_by: Sequence[str] = ()
    file_format: str = "parquet"
    sort_by: str | None = None
    bucket_by: str | None = None

    def exists(self) -> bool:
        """Return whether the table, or at least one of its batches, has been committed."""
        is_managed = filesystem.exists(self.spark, self._layout_file)
        return is_managed and (self._is_finished(self.path) or self.next_batch() > 0)

    def next_batch(self) -> int:
        """Return the last committed batch id plus one, or 0 if there is none."""
        names = filesystem.list_names(self.spark, self.path)
        batch_ids = [
            int(name.removeprefix("batch="))
            for name in names
            if name.startswith("batch=")
        ]
        committed = (
            n
            for n in sorted(batch_ids)[::-1]
            if self._is_finished(f"{self.path}/batch={n}")
        )
        return next(committed, -1) + 1

    def read(self, batch_ids: range | None = None) -> DataFrame:
        """Read the table as written, or only ``batch_ids`` with an added ``batch`` column."""
        if not self.exists():
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        layout = self._layout()
        schema = StructType.fromJson(layout["schema"])
        paths = [self.path]
        if layout["bucketing"]:
            return self._read_buckets(schema, layout["bucketing"])
        columns = list(map(quoted, schema.names)) + ["bigint(batch) AS batch"] * bool(
            batch_ids
        )
        if layout["batched"]:
            schema.add("batch", "string")
            paths = [
                f"{self.path}/batch={n}" for n in batch_ids or range(self.next_batch())
            ]
        options = {"basePath": self.path, **_FORMAT_OPTIONS[layout["format"]]}
        df = self.spark.read.load(paths, layout["format"], schema, **options)
        if layout["format"] == "text" and not filesystem.count_files(df):
            # Partition columns can't be discovered without files, so the text reader rejects them.
            df = df.limit(0)
        decoded = df.withColumns(
            {name: _decode_partition_value(name) for name in layout["encoded"]}
        )
        return decoded.selectExpr(*columns)

    def replace(self, df: DataFrame, where: Column | None = None) -> "Table":
        """Overwrite the whole table, or only the partitions matching ``where``, with ``df``.

        ``df`` is materialized before an existing table is modified, so it may be derived from that
        table. The table stays readable during the write unless it is unpartitioned or a partition
        is dropped.
        """
        if not self.exists():
            return self._write(df)
        with temporary_steps(self.spark):
            df, existing = materialize(df), self.read()
            if self.partition_by and existing.dtypes == df.dtypes:
                partitions = (
                    existing if where is None else existing.filter(where)
                ).select(*self.partition_by)
                if partitions.subtract(df.select(*self.partition_by)).isEmpty():
                    return self.replace_partitions(df)
            if where is not None:
                df = df.unionByName(materialize(existing.filter(~where)))
            return self._write(df)

    def replace_partitions(self, df: DataFrame) -> "Table":
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        return self._write(df, overwrite="dynamic" if self.exists() else "static")

    def put(self, df: DataFrame, batch_id: int) -> "Table":
        """Write or overwrite a batch, so that replays are idempotent. Batch ids start at 0."""
        return self._write(df, batch_id)

    def _is_finished(self, directory: str) -> bool:
        return filesystem.exists(self.spark, f"{directory}/_SUCCESS")

    def _catalog_name(self, schema: StructType, bucket_spec: str) -> str:
        signature = f"{self.path} {schema.simpleString()} {bucket_spec}"
        return f"touchline_{hashlib.sha256(signature.encode()).hexdigest()[:24]}"

    def _read_buckets(self, schema: StructType, bucket_spec: str) -> DataFrame:
        """Register the table if needed and read it. Only a catalog can supply bucket metadata."""
        name = self._catalog_name(schema, bucket_spec)
        columns = ", ".join(
            f"{quoted(field.name)} {field.dataType.simpleString()}" for field in schema
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet {bucket_spec} LOCATION :at",
            {"at": filesystem.qualify_path(self.spark, self.path)},
        )
        self.spark.catalog.refreshTable(name)
        return self.spark.table(name)

    def _write(
        self, df: DataFrame, batch_id: int | None = None, overwrite="static"
    ) -> "Table":
        options = {**_FORMAT_OPTIONS[self.file_format], **_SUCCESS_MARKER_OPTIONS}
        if key := self.sort_by:
            df = materialize(df).repartitionByRange(key).sortWithinPartitions(key)
            row_group_limit = self.spark.conf.get(
                LOOKUP_GROUP_ROWS, _DEFAULT_GROUP_ROWS
            )
            options |= {
                "parquet.block.row.count.limit": row_group_limit,
                f"parquet.bloom.filter.enabled#{key}": "true",
                f"parquet.bloom.filter.expected.ndv#{key}": row_group_limit,
            }
        num_buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        key = self.bucket_by
        bucket_spec = (
            key and f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {num_buckets} BUCKETS"
        )
        encoded_columns = [
            name for name in self.partition_by if (name, "string") in df.dtypes
        ]
        self.claim(
            format=self.file_format,
            schema=df.schema.jsonValue(),
            encoded=encoded_columns,
            bucketing=bucket_spec,
            batched=batch_id is not None,
        )
        encoded = df.withColumns(
            {name: _encode_partition_value(name) for name in encoded_columns}
        )
        writer = (
            encoded.write.format(self.file_format).mode("overwrite").options(**options)
        )
        if self.partition_by:
            writer.partitionBy(*self.partition_by).option(
                "partitionOverwriteMode", overwrite
            )
        if bucket_spec:
            path = filesystem.qualify_path(self.spark, self.path)
            name = self._catalog_name(df.schema, bucket_spec)
            writer.bucketBy(num_buckets, key).sortBy(key).saveAsTable(name, path=path)
        else:
            writer.save(
                self.path if batch_id is None else f"{self.path}/batch={batch_id}"
            )
        return self


def replace_concurrently(dfs_by_table: Mapping[Table, DataFrame]) -> None:
    """Overwrite independent tables concurrently."""
    writes = [partial(table.replace, df) for table, df in dfs_by_table.items()]
    run_concurrently(next(iter(dfs_by_table)).spark, writes)


class Outputs:
    """A job's output folder. Without a path, a new folder under ``spark.checkpoint.dir``."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = str(path).rstrip("/") if path else new_scratch_path(spark, "output")

    def table(self, name: str, **layout) -> Table:
        return Table(self.spark, f"{self.path}/{name}", **layout)

    def season_table(self, name: str, **layout) -> Table:
        return self.table(name, partition_by=["season"], **layout)

    def id_lists(self, name: str, *partition_by: str) -> Table:
        """Return a table of headerless text files: one id per line, one directory per partition."""
        return self.table(name, partition_by=partition_by, file_format="text")

    def folder(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def save(self, name: str, df: DataFrame, **layout) -> DataFrame:
        """Overwrite a table and read it back."""
        return self.table(name, **layout).replace(df).read()

    def export(self, name: str, df: DataFrame, file_format: str = "parquet") -> str:
        """Write ``df`` for external tools and return the path. CSV stores nested types as JSON."""
        if file_format == "csv":
            nested_columns = [
                column for column, data_type in df.dtypes if "<" in data_type
            ]
            df = df.withColumns({column: to_json(column) for column in nested_columns})
        return self.table(name, file_format=file_format).replace(df).path
