"""What a Python worker keeps from task to task."""

from __future__ import annotations

import gc
from collections.abc import Callable, Hashable
from typing import Any

import pyarrow as pa

_kept: dict[tuple, Any] = {}


def kept(make: Callable[..., Any], *key: Hashable) -> Any:
    """What ``make(*key)`` gives, made once and kept for the worker's next tasks.

    Only one such object is kept.  Spark uses the same workers for all stages of an application, so whatever a stage
    that has ended kept there is let go as soon as another stage starts.
    """
    if (make, *key) not in _kept:
        _kept.clear()
        gc.collect()
        pa.default_memory_pool().release_unused()
        _kept[make, *key] = make(*key)
    return _kept[make, *key]
