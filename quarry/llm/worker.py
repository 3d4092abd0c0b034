"""Helpers for code that runs in Python workers over Arrow batches."""

from __future__ import annotations

import ctypes
import sys
import types
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_STORE = "quarry_worker_store"


def once_per_worker(name: str, build: Callable[[], object]) -> object:
    """The value of ``build()``, made once in each worker process.

    Functions reach workers by value, so their module globals last for one task
    only.  Loaded models and word caches are kept here instead, and later tasks
    of the same worker find them ready.  A worker keeps one value: when a job
    asks for another, the last job's is dropped.
    """
    store = sys.modules.setdefault(_STORE, types.ModuleType(_STORE))
    if getattr(store, "name", None) != name:
        store.name = store.value = None
        release_memory()
        store.name, store.value = name, build()
        release_memory()
    return store.value


def release_memory() -> None:
    """Give back memory that Arrow and the C library keep after use, over 100 MB in a long task."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
    if trim:
        trim(0)


def small_batches(batches: Iterator[pa.RecordBatch], text: str, max_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``max_bytes`` of text (one longer text stays whole).

    Unused memory is given back after each batch.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(lengths.astype(np.int64)) // max_bytes
        starts = np.flatnonzero(np.diff(group, prepend=-1))
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)
        del batch
        release_memory()


def text_codes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """All code points of the texts in one array, and where each text starts (with the end last)."""
    whole = [t or "" for t in texts]
    codes = np.frombuffer("".join(whole).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    bounds = np.zeros(len(whole) + 1, dtype=np.int64)
    np.cumsum([len(t) for t in whole], out=bounds[1:])
    return codes, bounds


def sums_by_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` over each text's code points (rows of ``values`` for 2-D input)."""
    total = np.zeros((len(values) + 1, *values.shape[1:]), dtype=np.float64)
    np.cumsum(values, axis=0, dtype=np.float64, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]
