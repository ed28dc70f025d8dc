"""Fault injection helpers for failing a job at a chosen step."""

from contextlib import contextmanager
from unittest.mock import patch

import pytest


@contextmanager
def crash_at(owner, method: str, when=lambda *args, **kwargs: True):
    """Inject an error before the first `method` call whose arguments satisfy `when`, and assert the block raises it."""
    original = getattr(owner, method)

    def inject_fault(*args, **kwargs):
        if when(*args, **kwargs):
            raise OSError("planned crash")
        return original(*args, **kwargs)

    with patch.object(owner, method, inject_fault), pytest.raises(
        Exception, match="planned crash"
    ):
        yield


def make_table_predicate(table_name: str):
    return lambda table, *args, **kwargs: table.spec.name == table_name
