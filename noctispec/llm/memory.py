"""Limit the memory footprint of reused Python workers to what their current task needs."""

import ctypes

import pyarrow as pa


def release_unused_memory() -> None:
    """Return memory freed by Arrow and NumPy to the operating system.

    Each has its own allocator, which caches freed pages for reuse. Without this, a worker would retain
    the sum of both allocators' peak usage, even while idle. ``malloc_trim`` is only available with glibc.
    """
    pa.default_memory_pool().release_unused()
    if malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        malloc_trim(ctypes.c_size_t(0))
