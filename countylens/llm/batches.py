"""NumPy and Arrow helpers for processing text batches on executors."""

from __future__ import annotations

import ctypes
import gc
import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Process text in slices of this size, because the derived arrays are about 40 times larger than the input.
SLICE_BYTES = 1 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 3 << 20


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to a few megabytes, unless the session already sets a limit.

    By default, a batch of documents is ten times larger and is buffered several times in off-heap memory.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def with_memory_release(batches: Iterable) -> Iterator:
    """Yield a task's batches, releasing unused memory before the first and after the last.

    Spark reuses Python workers, whose allocators would otherwise retain the peak memory of earlier operators.
    """

    def release_memory() -> None:
        pa.default_memory_pool().release_unused()
        if sys.platform == "linux" and hasattr(
            libc := ctypes.CDLL(None), "malloc_trim"
        ):
            libc.malloc_trim(0)

    gc.collect()
    release_memory()
    yield from batches
    release_memory()


def chunk_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``max_size``. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def chunk_texts(texts: pa.Array, chunk_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return consecutive slices of about ``chunk_bytes`` bytes each, without splitting any text."""
    return chunk_by_size(pc.binary_length(texts).to_numpy(), chunk_bytes)


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into smaller batches with about ``chunk_bytes`` bytes of ``text`` each."""
    for batch in with_memory_release(batches):
        for chunk in chunk_texts(batch["text"], chunk_bytes):
            yield batch[chunk]


def byte_view(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's data buffer, along with its value offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated Unicode code points of ``texts``, along with the offsets of each text."""
    code_points = np.frombuffer(
        byte_view(texts)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    return code_points, lengths_to_offsets(pc.utf8_length(texts).to_numpy())


def pack_arrays(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each segment of ``values`` into a binary value, which Spark transfers far more cheaply than an array."""
    byte_offsets = pa.py_buffer((offsets * values.itemsize).astype(np.int32))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def unpack_arrays(values: pa.Array, dtype: type | str) -> tuple[np.ndarray, np.ndarray]:
    """Unpack binary values into a flat array and its offsets. Inverse of ``pack_arrays``."""
    data, offsets = byte_view(values)
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mixed(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def map_texts_packed(
    func: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
    text: Column,
    chunk_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to non-null texts and pack each result as binary. Output is streamed one chunk at a time."""

    @F.arrow_udf("binary")
    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in with_memory_release(batches):
            yield from (
                pack_arrays(*func(texts[chunk]))
                for chunk in chunk_texts(texts, chunk_bytes)
            )

    return map_batches(text)
