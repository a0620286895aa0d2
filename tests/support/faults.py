"""Fault injection: fail a job after it writes a table's files but before it commits them."""

from contextlib import contextmanager
from unittest.mock import patch

import pytest

from tollbook.sources.files import FileSystemClient


@contextmanager
def stopped_before_commit(table):
    """Inject a failure just before a commit to ``table`` and expect the ``with`` block to raise."""
    original_publish, table = FileSystemClient.publish, getattr(table, "changes", table)

    def publish_or_fail(fs, staging_path, target_path):
        if target_path.startswith(f"{table.path}/"):
            raise RuntimeError("stopped on purpose")
        original_publish(fs, staging_path, target_path)

    with patch.object(FileSystemClient, "publish", publish_or_fail):
        with pytest.raises(Exception, match="stopped on purpose"):
            yield
