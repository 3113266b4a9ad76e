"""Fault injection for simulating crashes."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest


@contextmanager
def crash_in(
    owner: type, method: str, *, on_call: int = 1, after: bool = False
) -> Iterator[None]:
    """Inject a failure into one call of a method and assert that the ``with`` block raises it.

    The call fails before the original method runs, or after it completes if ``after`` is set.
    """
    original = getattr(owner, method)
    call_counter = count(1)

    def inject_fault(*args, **kwargs):
        if next(call_counter) == on_call:
            if after:
                original(*args, **kwargs)
            raise RuntimeError("simulated crash")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, method, inject_fault)
        with pytest.raises(Exception, match="simulated crash"):
            yield
