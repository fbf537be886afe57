"""Fault injection for interrupting a job immediately before or after a commit."""

from contextlib import contextmanager
from itertools import count

import pytest

from dockpulse.storage.filesystem import Location

STOP_MESSAGE = "stopped by the test"


@contextmanager
def stop_at_commit(number, after=False):
    """Inject a failure at commit ``number`` (1-based) and assert that the block raises it."""
    original_create_text = Location.create_text
    commit_counter = count(1)

    def create_text_with_failure(location, text):
        should_fail = next(commit_counter) == number
        if after or not should_fail:
            original_create_text(location, text)
        if should_fail:
            raise InterruptedError(STOP_MESSAGE)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=STOP_MESSAGE
    ):
        patch.setattr(Location, "create_text", create_text_with_failure)
        yield
