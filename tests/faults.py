"""Fault injection for failing a job immediately before or after a commit."""

import itertools
from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from ratingloom.sources import filesystem, versions


@contextmanager
def fail_at_commit(commit_number: int = 1, after: bool = False) -> Iterator[None]:
    """Inject and expect a failure at commit ``commit_number``. That commit is applied only if ``after`` is true."""
    commit_counter = itertools.count(1)

    def write_marker(spark, path: str, text: str) -> None:
        should_fail = next(commit_counter) == commit_number
        if after or not should_fail:
            filesystem.write_text(spark, path, text)
        if should_fail:
            raise InterruptedError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(versions, "write_text", write_marker)
        yield
