"""Objects that a Python worker keeps between tasks."""

from __future__ import annotations

import sys
from collections.abc import Callable
from types import ModuleType


def kept_in_worker(key: tuple, make: Callable[[], object]) -> object:
    """The object ``make()`` returned when this worker process first asked for ``key``.

    Functions of this package are sent to workers by value, so their module
    globals last for one task only; the interpreter's own module table lasts
    as long as the process.
    """
    kept = sys.modules.setdefault("lakegrid_worker", ModuleType("lakegrid_worker")).__dict__.setdefault("kept", {})
    if key not in kept:
        kept[key] = make()
    return kept[key]
