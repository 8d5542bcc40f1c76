"""Long-running indicator refresh job that polls externally maintained bar tables in a folder."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from barloom.plans.refresh import refresh_rows
from barloom.settings import BAR_KEY, DEFAULT_PERIODS, TIMEFRAMES, Periods, Timeframe
from barloom.sources.keyed_table import KeyedTable
from barloom.sources.schemas import INDICATOR_ROWS
from barloom.sources.versioned_table import ConcurrentWriteError
from barloom.storage import staging_scope
from barloom.streaming.lease import Lease
from barloom.streaming.service import DEFAULT_PAUSE, RETRYABLE_ERRORS, Service

_LOG = logging.getLogger(__name__)


def open_polled_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Open the :class:`PolledRefresh` indicator table under ``folder``. Each row records its last ``writer``."""
    schema = StructType(list(INDICATOR_ROWS)).add("writer", "string")
    return KeyedTable(spark, f"{folder}/polled_indicators", schema, BAR_KEY)


class PolledRefresh:
    """An instance of the polling job. Among instances sharing a ``folder``, one writes and the rest are on standby.

    Cycles are stateless, so a standby can take over at any point, and the first cycle after an outage brings the
    latest rows up to date.

    Args:
        read_bars: reloads the bars as of the given time.

    Attributes:
        completed: number of cycles this instance has published.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        instance: str,
        read_bars: Callable[[datetime], DataFrame],
        periods: Periods = DEFAULT_PERIODS,
        timeframes: Sequence[Timeframe] = TIMEFRAMES,
    ) -> None:
        self.instance = instance
        self.completed = 0
        self._read_bars = read_bars
        self._periods = periods
        self._timeframes = timeframes
        self._table = open_polled_table(spark, folder)
        self._lease = Lease(spark, f"{folder}/lease")

    def run(
        self, pause: timedelta = DEFAULT_PAUSE, clock: Iterable[datetime] | None = None
    ) -> None:
        """Acquire the lease, then run refresh cycles, sleeping for ``pause`` after each success or failure.

        Failed cycles are logged, leave the data unchanged and never terminate the job. An instance whose lease
        expires and is acquired by another returns to standby.

        Args:
            clock: the timestamp of each cycle; the job stops once it is exhausted. Defaults to the wall clock,
                which runs indefinitely.
        """
        cycle_times = _wall_clock() if clock is None else iter(clock)
        while True:
            try:
                with self._lease.held() as confirm_lease:
                    self._table.claim()
                    for as_of in cycle_times:
                        self._try_cycle(as_of)
                        time.sleep(pause.total_seconds())
                        confirm_lease()
                    return
            except RETRYABLE_ERRORS:
                _LOG.exception(
                    "%s cannot write now and waits for its turn again", self.instance
                )
                time.sleep(pause.total_seconds())

    def _try_cycle(self, as_of: datetime) -> None:
        try:
            with staging_scope():
                self._cycle(as_of)
        except ConcurrentWriteError:
            raise
        except Exception:
            _LOG.exception(
                "the cycle of %s at %s failed and changed nothing", self.instance, as_of
            )

    def _cycle(self, as_of: datetime) -> None:
        if (self.completed + 1) % Service.cycles_per_compaction == 0:
            self._table.compact()
        indicators_df = refresh_rows(
            self._read_bars(as_of), as_of, self._periods, self._timeframes
        )
        self._table.upsert(indicators_df.withColumn("writer", lit(self.instance)))
        self.completed += 1


def _wall_clock() -> Iterator[datetime]:
    while True:
        yield datetime.now(timezone.utc)
