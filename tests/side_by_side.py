"""Run the workloads of parametrized tests concurrently.

On small tables, query planning dominates a job's runtime and leaves all but one core idle.
"""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest

WORKERS = 4


@contextmanager
def started_for(
    request: pytest.FixtureRequest, work: Callable
) -> Iterator[dict[str, Future]]:
    """Submit `work(**params)` for each selected test using the fixture; yield futures by test ID."""
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(WORKERS)
    try:
        yield {test.nodeid: pool.submit(work, **test.callspec.params) for test in tests}
    finally:
        pool.shutdown(cancel_futures=True)
