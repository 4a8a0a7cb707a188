"""Fault injection that fails a job at a specific write to simulate a node failure."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from ledgerhouse.sources.table import StoredTable


@contextmanager
def stopped_at(table_name: str, written: bool, skip: int = 0) -> Iterator[None]:
    """Inject a failure at a write to the table and assert that the block raises it.

    The first `skip` writes to the table succeed. The failure occurs just after the next write if `written`
    is true, and just before it otherwise.
    """
    original_write = StoredTable._write
    write_attempts = []

    def write_with_failure(table: StoredTable, *args) -> None:
        is_target = table.path.endswith(f"/{table_name}")
        if is_target:
            write_attempts.append(table)
        should_fail = is_target and len(write_attempts) > skip
        if written or not should_fail:
            original_write(table, *args)
        if should_fail:
            raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(StoredTable, "_write", write_with_failure)
        yield
