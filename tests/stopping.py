"""Fault injection for simulating an application crash at a specific commit."""

from contextlib import contextmanager

import pytest

from revspan.sources.warehouse import StoredTable


@contextmanager
def stopped_at(table_name: str, *, committed: bool):
    """Inject and expect a failure on the first write to the table: after the commit if ``committed``, else before."""
    original_commit = StoredTable._commit

    def commit_with_failure(table: StoredTable, *args) -> None:
        is_target = table.path.endswith(f"/{table_name}")
        if committed or not is_target:
            original_commit(table, *args)
        if is_target:
            raise ConnectionError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(StoredTable, "_commit", commit_with_failure)
        yield
