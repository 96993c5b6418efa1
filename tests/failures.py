"""Fault injection that simulates a process crash partway through a job."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest

from weekbook.locations import Location


@contextmanager
def stopped_at(table: str, after_writes: int = 0) -> Iterator[None]:
    """Fail the job after data files are written to ``table`` but before they are committed."""
    original_write_text = Location.write_text
    write_counter = count()

    def failing_write_text(location: Location, name: str, content: str) -> None:
        if location.path.endswith(f"/{table}") and next(write_counter) == after_writes:
            raise InterruptedError("stopped by the test")
        original_write_text(location, name, content)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Location, "write_text", failing_write_text)
        with pytest.raises(Exception, match="stopped by the test"):
            yield
