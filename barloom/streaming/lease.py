"""Lease-based leader election, so that a second instance of a streaming job waits as a standby."""

from __future__ import annotations

import logging
import threading
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from datetime import timedelta

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from barloom.sources.versioned_table import ConcurrentWriteError
from barloom.storage import Folder

LEASE_SECONDS_SETTING = "spark.barloom.leaseSeconds"

_LOG = logging.getLogger(__name__)
_DEFAULT_LEASE_DURATION = timedelta(minutes=1)
_RENEWALS_PER_LEASE = 12
_STANDBY_POLLS_PER_LEASE = 60
_HELD, _FREE = "held", "free"


class Lease:
    """An exclusive lease on a job, stored as numbered version files and acquired by creating the next one.

    The holder renews the lease periodically and releases it on exit. A standby takes over once it is released, or after
    a full lease duration without a renewal. The standby measures this on its own clock, so clock skew does not matter.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path)
        self._term = float(
            spark.conf.get(
                LEASE_SECONDS_SETTING, str(_DEFAULT_LEASE_DURATION.total_seconds())
            )
        )
        self._own: int | None = None

    def run(self, start_query: Callable[[], StreamingQuery]) -> None:
        """Wait for the lease, then hold it while running the query. The query is stopped if the lease is lost."""
        with self.held() as check_lease:
            query = start_query()
            try:
                while not query.awaitTermination(self._term / _RENEWALS_PER_LEASE):
                    check_lease()
            finally:
                query.stop()

    @contextmanager
    def held(self) -> Iterator[Callable[[], None]]:
        """Wait for the lease, then renew it in the background until the block exits.

        Yields a function that re-raises the error if a renewal has failed.
        """
        self._acquire()
        stop_event = threading.Event()
        executor = ThreadPoolExecutor(1)
        renewal_future = executor.submit(self._renew_until, stop_event)

        def check_lease() -> None:
            if renewal_future.done():
                renewal_future.result()

        try:
            yield check_lease
        finally:
            stop_event.set()
            executor.shutdown()
            with suppress(ConcurrentWriteError, Py4JJavaError, OSError):
                self._write(after=self._own, state=_FREE)

    def _renew_until(self, stop_event: threading.Event) -> None:
        while not stop_event.wait(self._term / _RENEWALS_PER_LEASE):
            self._write(after=self._own, state=_HELD)

    def _acquire(self) -> None:
        last_seen = None
        last_change_time = time.monotonic()
        while True:
            latest = self._newest()
            if latest != last_seen:
                last_change_time = time.monotonic()
            if (
                latest in (0, self._own)
                or self._is_free(latest)
                or time.monotonic() - last_change_time > self._term
            ):
                with suppress(ConcurrentWriteError):
                    self._write(after=latest, state=_HELD)
                    return
            if last_seen is None:
                _LOG.info(
                    "another instance holds %s; waiting as a standby", self._folder.path
                )
            last_seen = latest
            time.sleep(self._term / _STANDBY_POLLS_PER_LEASE)

    def _newest(self) -> int:
        return max(
            (int(name) for name in self._folder.names() if name.isdigit()), default=0
        )

    def _is_free(self, version: int) -> bool:
        try:
            return self._folder.read_text(str(version)) == _FREE
        except Py4JJavaError:
            # The holder has just renewed the lease and deleted this file.
            return False

    def _write(self, after: int, state: str) -> None:
        conflict_error = ConcurrentWriteError(
            f"another instance has taken over {self._folder.path}"
        )
        if self._newest() != after:
            raise conflict_error
        try:
            self._folder.create_text(str(after + 1), state)
        except FileExistsError as error:
            raise conflict_error from error
        previous_version, self._own = self._own, after + 1
        if previous_version is not None:
            self._folder.remove(str(previous_version))
