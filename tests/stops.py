"""Fault injection helpers that simulate a job crashing at a chosen step."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch


class Stopped(OSError):
    """Raised to simulate a crash."""


@contextmanager
def stopping(
    owner: object, name: str, after: int = 0, times: int = 1, finish: bool = False
) -> Iterator[None]:
    """Patch a function to run normally for ``after`` calls, then raise ``Stopped`` on the next ``times`` calls.

    If ``finish`` is true, each failing call runs the original function before raising.
    """
    original = getattr(owner, name)
    call_counter = count()

    def failing_wrapper(*args, **kwargs):
        if not after <= next(call_counter) < after + times:
            return original(*args, **kwargs)
        if finish:
            original(*args, **kwargs)
        raise Stopped(name)

    with patch.object(owner, name, failing_wrapper):
        yield


def inject_failure_at_each_call(
    owner: object, name: str, job: Callable[[], object]
) -> Iterator[None]:
    """Rerun ``job`` until it succeeds, injecting a failure one call later each time. Yield after each failure."""
    for after in count():
        try:
            with stopping(owner, name, after, finish=True):
                job()
            return
        except Stopped:
            yield
