"""Submitting independent Spark actions together.

Small metadata queries (a count per column, a median, a pair of fences)
each become one Spark job that may occupy only a few executor cores.  When
several of them do not depend on each other, submitting them from driver
threads lets the scheduler run their tasks side by side instead of one job
after another.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any


def run_together(*actions: Callable[[], Any]) -> list[Any]:
    """Run the callables (each triggering its own Spark jobs) concurrently
    and return their results in order; the first error is raised."""
    if len(actions) <= 1:
        return [a() for a in actions]
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [pool.submit(a) for a in actions]
        return [f.result() for f in futures]
