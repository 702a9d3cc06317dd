"""Inject a failure at a chosen warehouse write to simulate losing a node mid-job."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from starmart.sources.warehouse import Warehouse

_INJECTED_FAILURE_MESSAGE = "stopped by the test"


@contextmanager
def stopping_at(
    method: str, table_name: str, after_writing: bool = False
) -> Iterator[None]:
    """Abort the block when it calls this `Warehouse` method on the table; fail if it never does."""
    original = getattr(Warehouse, method)

    def write_or_fail(warehouse, table, *args, **kwargs):
        is_target = getattr(table, "name", table) == table_name
        if after_writing or not is_target:
            original(warehouse, table, *args, **kwargs)
        if is_target:
            raise RuntimeError(_INJECTED_FAILURE_MESSAGE)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=_INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(Warehouse, method, write_or_fail)
        yield
