"""Write streams to plain tables with exactly-once semantics.

All streaming state lives in Spark's state store. Each micro-batch writes only its changed rows,
under its batch ID, so a replay overwrites them. Between micro-batches, a regular batch job
*publishes* the changes to the target table that readers query.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from touchline.operators.groups import latest
from touchline.operators.selection import list_seasons
from touchline.sources.literals import create_literal_df
from touchline.sources.store import Table

_STREAM_SETTINGS = {
    # State grows with the number of matches, so store it on disk and checkpoint incrementally.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Spark rejects chained stateful operators because rows could arrive behind the watermark.
    # That cannot happen in these streams.
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false",
}
_SECONDS_BETWEEN_PUBLISHING = 10


@dataclass(frozen=True)
class Pace:
    """Trigger and micro-batch size settings for a streaming query.

    By default the query processes all available data and stops, which suits scheduled runs. With
    an ``interval`` such as ``"1 minute"`` it keeps running.
    """

    files_per_batch: int | None = None
    interval: str | None = None


@contextmanager
def _stream_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset Spark configs, so a query can copy them at startup."""
    unset_keys = [
        name for name in _STREAM_SETTINGS if spark.conf.get(name, None) is None
    ]
    for name in unset_keys:
        spark.conf.set(name, _STREAM_SETTINGS[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)


def run_stream(
    stream_df: DataFrame,
    table: Table,
    write_batch: Callable[[DataFrame, int], object],
    pace: Pace,
    publish: Callable[[], None] = lambda: None,
) -> DataFrame:
    """Call ``write_batch(batch_df, batch_id)`` per micro-batch, then return the target table.

    Each micro-batch contains only new or changed rows. The checkpoint is stored next to the table,
    so the next run resumes where this one stopped.
    """
    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    with _stream_settings(table.spark):
        query = (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(write_batch)
            .option("checkpointLocation", f"{table.path}_progress")
            .trigger(**trigger)
            .start()
        )
    try:
        while pace.interval and not query.awaitTermination(_SECONDS_BETWEEN_PUBLISHING):
            publish()
        query.awaitTermination()
    finally:
        query.stop()
    publish()
    return (
        table.read()
        if table.exists()
        else create_literal_df(table.spark, [], stream_df.schema)
    )


def run_upsert_stream(
    stream_df: DataFrame,
    table: Table,
    key: Sequence[str],
    pace: Pace,
    upsert: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
    keep: str = "true",
) -> DataFrame:
    """Stream updates to ``<table>_changes`` and upsert the latest row per key into ``table``.

    ``upsert(target, updates)`` merges the changes. By default, updates replace existing rows with
    the same key, and keys whose update fails the ``keep`` predicate are deleted. If the table is
    partitioned by season, only the affected partitions are rewritten.
    """
    changelog, key = Table(table.spark, f"{table.path}_changes"), list(key)

    def default_upsert(target: DataFrame, updates: DataFrame) -> DataFrame:
        return target.join(updates, key, "anti").unionByName(updates.filter(keep))

    def publish() -> None:
        start_batch_id = int(table.source() or 0) if table.exists() else 0
        if not (batch_ids := range(start_batch_id, changelog.next_batch())):
            return
        updates = changelog.read(batch_ids)
        updates = (
            latest(updates, key, "batch") if len(batch_ids) > 1 else updates
        ).drop("batch")
        target = table.read() if table.exists() else updates.limit(0)
        predicate = None
        if table.exists() and table.partition_by:
            matched = target.join(updates, key, "semi").select("season")
            predicate = col("season").isin(
                list_seasons(matched.union(updates.select("season")))
            )
            target = target.filter(predicate)
        table.replace(
            (upsert or default_upsert)(target, updates).select(target.columns),
            predicate,
        )
        table.stamp(str(batch_ids.stop))

    return run_stream(stream_df, table, changelog.put, pace, publish)
