"""Give back what a Python worker no longer needs, since Spark keeps workers for later stages.

A worker that has encoded texts holds hundreds of megabytes of encoded pieces,
and freed memory stays with the process. ``begin(work)`` drops what was kept for
any other kind of work, and hands free memory back to the system.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable

import pyarrow as pa

_current: str | None = None
_forget: list[Callable[[], None]] = []


def release() -> None:
    """Hand memory that is free within the process back to the system, where the C library can."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def begin(work: str) -> None:
    """Say what this worker does now; what it kept for other work is dropped."""
    global _current
    if work != _current:
        _current = work
        while _forget:
            _forget.pop()()
        release()


def keep_until_other_work(forget: Callable[[], None]) -> None:
    """Call ``forget`` once this worker begins other work."""
    _forget.append(forget)
