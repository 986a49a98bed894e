"""Vectorized text processing within Spark tasks, using size-bounded batch slices."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from spanmill.llm.corpus import text_or_empty

SLICE_BYTES = 2 << 20
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def sizes_to_offsets(sizes: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert the sizes of contiguous segments to their start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values.astype(np.uint64, copy=False)
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, and the element offsets into that view."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a buffer of any item size and its offsets. Inverse of :func:`to_byte_buffer`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def iter_batch_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices with at most ``max_bytes`` of text each, not counting each slice's last row."""
    bucket_changes = np.diff(
        sizes_to_offsets(pc.binary_length(texts).to_numpy())[:-1] // max_bytes,
        prepend=-1,
    )
    return (
        slice(*bounds)
        for bounds in pairwise([*np.flatnonzero(bucket_changes), len(texts)])
    )


def apply_to_texts(func: Callable, return_type: str, text: Column | str) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, one batch slice at a time.

    Individual texts are never split. Nulls become empty strings and invalid UTF-8 is replaced with U+FFFD.
    ``func`` takes an Arrow array and returns one value per text or, for a struct type, one such sequence per field.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def to_arrow_array(values) -> pa.Array:
        if not pa.types.is_struct(arrow_type):
            return pa.array(values, arrow_type)
        fields = list(arrow_type)
        return pa.StructArray.from_arrays(
            [pa.array(v, f.type) for v, f in zip(values, fields)], fields=fields
        )

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_batch_slices(texts):
                yield to_arrow_array(func(texts[row_slice]))

    return F.arrow_udf(process_batches, spark_type)(
        F.make_valid_utf8(text_or_empty(text))
    )


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to ``SLICE_BYTES``, unless the session already sets a limit.

    Several copies of each batch are held outside the JVM heap, costing about 100 MB per core at Spark's default size.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, SLICE_BYTES)


def cache_per_worker(spark: SparkSession, factory: Callable, *args) -> Callable:
    """Return a getter that calls ``factory(*args)`` once per Python worker and caches the result across tasks."""
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create():
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["arguments"])
        return cache["built"]

    return get_or_create
