"""Fault injection for simulating a job crash at a specific call."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest


@contextmanager
def stopped_at(
    owner: object, name: str, when: Callable[..., bool] = lambda *_: True
) -> Iterator:
    """Patch `owner.name` to raise if `when(*args)` is true, and expect the block to fail there."""
    original = getattr(owner, name)

    def inject_failure(*args, **kwargs):
        if when(*args):
            raise RuntimeError("stopped by the test")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, name, inject_failure)
        with pytest.raises(Exception, match="stopped by the test"):
            yield
