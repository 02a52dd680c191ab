"""What tasks that work on batches of texts share: slices and filters."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def text_slices(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Slices whose last column, a text, has about ``size`` bytes at most.

    A longer text makes a slice of its own. Slices share the batch's memory.
    """
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.columns[-1]), 0).to_numpy(False)
        ends, start = np.cumsum(lengths, dtype=np.int64), 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def handing_back(task: Callable[..., Iterator]) -> Callable[..., Iterator]:
    """The task, which ends by returning freed memory to the system.

    Python workers are used again by later tasks and stages. What the C
    libraries keep for themselves would otherwise add up in each of them.
    """

    def run(batches: Iterable) -> Iterator:
        try:
            yield from task(batches)
        finally:
            pa.default_memory_pool().release_unused()
            trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
            if trim:
                trim(0)

    return run


def bit_filter(places: DataFrame, size: int) -> bytes:
    """``size`` bits, those in the column ``place`` being set: a bounded
    amount for the driver and the tasks, however many rows there are."""
    place = F.col("place") + 1
    parts = (
        places.groupBy(F.bitmap_bucket_number(place).alias("part"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
        .collect()
    )
    bits = np.zeros(size // 8, np.uint8)
    for part in parts:
        own = np.frombuffer(part["bits"], np.uint8)
        start = (part["part"] - 1) * len(own)
        bits[start : start + len(own)] = own[: len(bits) - start]
    return bits.tobytes()
