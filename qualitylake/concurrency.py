"""Submitting independent Spark actions together."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor


def in_parallel(tasks: list, workers: int = 8) -> list:
    """Run independent Spark actions from several driver threads, so their
    jobs share the cluster instead of queueing; results keep the task order
    and the first failure is raised."""
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(tasks)))) as pool:
        return [f.result() for f in [pool.submit(t) for t in tasks]]
