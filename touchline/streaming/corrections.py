"""Convert a stream of row versions into inserts and retractions for incremental aggregation."""

from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    from_json,
    inline,
    length,
    lit,
    lpad,
    pmod,
    substr,
    to_json,
    xxhash64,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# Each state row access costs milliseconds in Python, so this many keys share one row.
KEYS_PER_STATE_ROW = 128
_MIN_STATE_ROWS = 256
# Up to this many keys, a single task can handle the whole stream, so key skew is not a concern.
_SMALL_STREAM_KEYS = 10**6
_VERSION_DIGITS = 16


def estimate_state_rows(expected_keys: int) -> int:
    return max(expected_keys // KEYS_PER_STATE_ROW, _MIN_STATE_ROWS)


def to_weighted_changelog(
    stream: DataFrame,
    key_column: str,
    version_column: str,
    value: Column,
    num_state_rows: int,
) -> DataFrame:
    """Emit each key's latest ``value`` fields with ``weight`` 1, and the superseded ones with -1.

    The state stores one version and value per key. Large streams are pre-aggregated to the latest
    row per key before the shuffle. Rows that are no newer than the state are ignored, and a null
    value only retracts the previous one. ``num_state_rows`` must never change for a given stream.
    """

    def keep_latest_per_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            deduplicated = (
                pa.table(batch).group_by("key", False).aggregate([("entry", "max")])
            )
            yield from deduplicated.rename_columns(["key", "entry"]).to_batches()

    def update_state(
        _, pdfs: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        (latest_by_key,), retractions = state.getOption or ({},), {}
        for pdf in pdfs:
            for key, entry in zip(pdf["key"].tolist(), pdf["entry"].tolist()):
                if entry > latest_by_key.get(key, ""):
                    retractions.setdefault(key, latest_by_key.get(key))
                    latest_by_key[key] = entry
        if retractions:
            state.update((latest_by_key,))
            inserts = [latest_by_key[key] for key in retractions]
            yield pd.DataFrame(
                {"arrived": inserts, "ousted": list(retractions.values())}
            )

    # For the shuffle and the state store, serialize each row to one string that sorts by version.
    version_hex = F.hex(col(version_column).bitwiseXOR(lit(-(2**63))))
    entry = concat_ws("", lpad(version_hex, _VERSION_DIGITS, "0"), to_json(value))
    entries = stream.select(col(key_column).alias("key"), entry.alias("entry"))
    if num_state_rows * KEYS_PER_STATE_ROW > _SMALL_STREAM_KEYS:
        entries = entries.mapInArrow(keep_latest_per_key, entries.schema.toNullable())
    changes = (
        entries.withColumn("state_row", pmod(xxhash64("key"), num_state_rows))
        .groupBy("state_row")
        .applyInPandasWithState(
            update_state,
            "arrived string, ousted string",
            "counted map<string, string>",
            "append",
            GroupStateTimeout.NoTimeout,
        )
        .selectExpr("stack(2, arrived, 1, ousted, -1) AS (entry, weight)")
        .where(length("entry") > _VERSION_DIGITS)
    )
    value_json = substr("entry", lit(_VERSION_DIGITS + 1))
    fields = from_json(value_json, stream.select(value).schema[0].dataType)
    return changes.select(inline(array(fields)), "weight")
