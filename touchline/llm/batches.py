"""Utilities for running NumPy code over Arrow batches with bounded memory."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DataType

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SLICE_SIZE = 2**20
# Added to each text's size to bound the row count of slices with very short texts.
_ROW_OVERHEAD = 512


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MB, unless a size is already configured.

    Spark's default batch of documents is tens of megabytes, and both the JVM and Python hold
    off-heap copies. The setting is not restored because plans run lazily; it doesn't affect results.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, "4000000")


def slice_by_size(
    sizes: Sequence[int] | np.ndarray, target_size: int = _SLICE_SIZE
) -> Iterator[slice]:
    """Return contiguous slices whose size, excluding the first item, is below ``target_size``."""
    slice_ids = np.cumsum(sizes, dtype=np.int64) // target_size
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(sizes)]))


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Return slices of about 1 MB without splitting any text. Texts must be non-null."""
    return slice_by_size(
        pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_OVERHEAD
    )


def map_text_slices(
    func: Callable[[pa.Array], pa.Array], texts: Column, data_type: DataType | str
) -> Column:
    """Apply ``func`` to one slice of texts at a time, producing one value per text."""

    @arrow_udf(data_type)
    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for text_slice in text_slices(batch):
                yield func(batch[text_slice])

    return apply_to_slices(texts)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a zero-copy binary array from the values between consecutive offsets."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of the texts and the offsets that delimit each text."""
    points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    return points, lengths_to_offsets([len(text) for text in texts])


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by numeric ``keys`` so that no group spans two batches.

    Yields each batch with its group offsets.
    """
    pending = None
    for batch in batches:
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        key_changed = np.any(
            [np.diff(rows[key].to_numpy()) != 0 for key in keys], axis=0
        )
        starts = np.concatenate([[0], np.flatnonzero(key_changed) + 1])
        if starts[-1]:
            yield rows[: starts[-1]], starts
        pending = rows[starts[-1] :]
    if pending is not None and len(pending):
        yield pending, np.array([0, len(pending)])
