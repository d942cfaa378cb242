"""Fault injection that crashes a job after its files are written but before they are committed."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

from fieldtally.sinks import commits


class SimulatedCrash(BaseException):
    """Simulates a killed process by bypassing any cleanup in ``except Exception`` handlers."""


@contextmanager
def stop_before_commit(folder: str, after: int = 0) -> Iterator[None]:
    """Allow ``after`` commits under ``folder``, then raise ``SimulatedCrash`` on the next."""
    create_marker = commits.create_marker
    allowed_commits = iter(range(after))

    def create_marker_or_crash(spark, path):
        if path.startswith(folder) and next(allowed_commits, None) is None:
            raise SimulatedCrash
        create_marker(spark, path)

    with mock.patch.object(commits, "create_marker", create_marker_or_crash):
        yield
