"""Test helpers for fault injection and call recording."""

from contextlib import contextmanager
from itertools import count

import pytest


@contextmanager
def stopped_at(owner, method, call, when=lambda *args: True):
    """Raise in place of the ``call``-th matching call (1-based) to a method and expect the block to fail."""
    original = getattr(owner, method)
    call_counter = count(1)

    def inject_failure(*args, **kwargs):
        if when(*args) and next(call_counter) == call:
            raise RuntimeError("stopped by the test")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(owner, method, inject_failure)
        yield


@contextmanager
def calls_of(owner, method):
    """Spy on a method, recording the positional arguments of every call."""
    original, calls = getattr(owner, method), []

    def record_call(*args, **kwargs):
        calls.append(args)
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, method, record_call)
        yield calls
