"""Memory of Python workers, which live on between tasks and share a limit with their executor."""

from __future__ import annotations

import ctypes

import pyarrow as pa


def give_back() -> None:
    """Returns to the system what the allocators of Arrow and of the C library hold unused."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # glibc has it
        trim(0)
