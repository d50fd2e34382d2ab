"""Objects that a Python worker builds once and keeps for all its tasks."""

from __future__ import annotations

import sys
from collections.abc import Callable
from types import ModuleType
from typing import TypeVar

T = TypeVar("T")


def once_per_worker(key: str, build: Callable[[], T]) -> T:
    """What ``build()`` returned on its first call for ``key`` in this process.

    Functions reach the workers by value, each task with new copies of the variables of
    their modules. The store is therefore a module that a process finds by its name.
    """
    name = "quayside_worker_objects"
    store = vars(sys.modules.setdefault(name, ModuleType(name)))
    if key not in store:
        store[key] = build()
    return store[key]
