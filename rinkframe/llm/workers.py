"""Helpers for code that runs inside Python workers."""

from __future__ import annotations

import ctypes
import gc
import sys
import types
from collections.abc import Callable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa

_HOLDER = "_corpus_worker_state"


def release_worker_state(kept: str = "") -> None:
    """Free what other operators have left in this worker process."""
    held = vars(sys.modules.setdefault(_HOLDER, types.ModuleType(_HOLDER)))
    for name in [name for name in held if name != kept and not name.startswith("__")]:
        del held[name]


def return_free_memory() -> None:
    """Give freed memory back to the system, which allocators don't do by themselves."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux":
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
        if trim:
            trim(0)


def tidy(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``run`` for ``mapInArrow`` in a worker that holds nothing before and after: workers that wait for
    their next task keep their memory, and there may be several for each core."""
    def tidied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_worker_state()
        return_free_memory()
        yield from run(batches)
        return_free_memory()

    return tidied


def worker_state(name: str, make: Callable[[], Any]) -> Any:
    """One object per worker process, kept from task to task, so that a
    loaded tokenizer or a cache isn't built anew for each task.

    A process holds the state of one operator at a time: asking for another one frees it."""
    release_worker_state(name)
    holder = sys.modules[_HOLDER]
    if not hasattr(holder, name):
        return_free_memory()
        setattr(holder, name, make())
    return getattr(holder, name)


def batch_parts(batch: pa.RecordBatch, part_bytes: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Slices of a batch of about ``part_bytes``, one row at least."""
    rows = max(1, int(batch.num_rows * part_bytes / max(part_bytes, batch.nbytes)))
    for at in range(0, batch.num_rows, rows):
        yield batch.slice(at, rows)


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """The 64-bit hash of each word.  Hashing a word takes no longer than looking it up, so none are kept."""
    from xxhash import xxh3_64_intdigest

    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
