"""Objects that Python workers keep between tasks."""

from __future__ import annotations

import sys
from collections.abc import Callable
from types import ModuleType
from typing import Any

STORE = "tripleloom_worker_objects"


def per_worker(key: str, build: Callable[[], Any]) -> Any:
    """The object built under ``key`` in this Python process, built on first use.

    Functions shipped to executors get new globals in every task, so objects that are worth
    keeping (vocabularies, caches) hang on a module of the process instead.
    """
    store = sys.modules.setdefault(STORE, ModuleType(STORE)).__dict__
    if key not in store:
        store[key] = build()
    return store[key]
