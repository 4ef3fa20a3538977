"""Helpers for the NumPy and Arrow code that runs inside Spark tasks."""

import ctypes
import io
import sys
import zipfile
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

import ledgerloom
from ledgerloom.runtime.scratch import new_scratch_path
from ledgerloom.sources.files import Location

# The odd integer nearest to 2^64 divided by the golden ratio, the Fibonacci hashing multiplier.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


@cache
def ship_library(spark: SparkSession) -> None:
    """Distribute the library to executors, so it only needs to be installed on the driver."""
    package_dir = Path(ledgerloom.__file__).parent
    if not package_dir.is_dir():
        return  # Loaded from a --py-files archive, which executors already receive.
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    path = f"{new_scratch_path(spark, 'library')}.zip"
    Location(spark, path).create_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(path)


@contextmanager
def releasing_memory() -> Iterator[None]:
    """Release freed memory to the OS on exit. Can also be used as a decorator.

    Spark reuses idle Python workers, which would otherwise each retain their peak memory.
    """
    yield
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def lengths_to_offsets(lengths: Iterable[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive item, followed by the end offset of the last."""
    return np.cumulative_sum(np.asarray(lengths, np.int64), include_initial=True)


def split_balanced_spans(lengths: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split items into spans of similar total length. Only a span's last item can exceed the limit."""
    offsets = lengths_to_offsets(lengths)
    target_offsets = np.linspace(
        0, offsets[-1], offsets[-1] // limit + 1, endpoint=False
    )
    return pairwise(
        sorted({*np.searchsorted(offsets, target_offsets).tolist(), len(lengths)})
    )


def split_text_spans(texts: pa.Array, max_bytes: int) -> Iterator[tuple[int, int]]:
    """Group whole texts into spans, so memory use scales with ``max_bytes`` and not batch size."""
    return split_balanced_spans(pc.binary_length(texts).to_numpy(), max_bytes)


def find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_first = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_first[1:])
    return np.flatnonzero(is_first)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Sorting is faster than the hash table in ``np.unique``."""
    sorted_values = np.sort(values)
    return sorted_values[find_run_starts(sorted_values)]


def find(
    sorted_values: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up targets in a sorted, non-empty array, returning a match mask and the match indices."""
    indices = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    is_found = sorted_values[indices] == targets
    return is_found, indices[is_found]
