"""The memory of Python workers, which live on from one task to the next."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa

from gatewaylens.llm.tokens import word_encoder

_remembered: dict[str, Callable[[], object]] = {"packing": word_encoder.cache_clear}


def return_freed_memory() -> None:
    """Give memory that is free but still held by this process back to the system."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it
    if trim:
        trim(0)


def remembers(step: str, forget: Callable[[], object]) -> None:
    """Tell how to drop what a step keeps in its workers from one task to the next."""
    _remembered[step] = forget


def lean(function: Callable[[Iterator], Iterator], step: str = "") -> Callable[[Iterator], Iterator]:
    """Let a function over batches start and end with little memory in its worker.

    An executor has several workers at once, and each keeps the most that any
    step ever took in it.  Words that steps other than ``step`` remember are
    dropped too: they learn them again.
    """
    @wraps(function)
    def run(batches: Iterator) -> Iterator:
        for owner, forget in _remembered.items():
            if owner != step:
                forget()
        return_freed_memory()
        try:
            yield from function(batches)
        finally:
            return_freed_memory()

    return run
