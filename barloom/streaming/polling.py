"""Long-running indicator refresh job that polls a database where bars are updated in place with no change feed."""

from __future__ import annotations

import hashlib
import logging
import time
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from barloom.plans.refresh import refresh_database
from barloom.settings import DEFAULT_PERIODS, Periods
from barloom.sources.database import Database
from barloom.storage import make_scratch_path, get_shared_folder
from barloom.streaming.lease import Lease
from barloom.streaming.service import (
    DEFAULT_PAUSE,
    RETRYABLE_ERRORS,
    start_micro_batches,
)

_LOG = logging.getLogger(__name__)


def poll_database(
    database: Database,
    catalog: DataFrame,
    table: str | None = None,
    periods: Periods = DEFAULT_PERIODS,
    pause: timedelta = DEFAULT_PAUSE,
) -> StreamingQuery:
    """Start a query that repeats :func:`barloom.plans.refresh.refresh_database`, with a ``pause`` after each run.

    If the database rejects a cycle, it is rolled back and logged. The next cycle rereads the same bars,
    so it recovers the missed update.
    """

    def refresh_batch(_: DataFrame, batch_id: int) -> None:
        try:
            refresh_database(database, catalog, table, periods=periods)
        except RETRYABLE_ERRORS:
            _LOG.exception("refresh cycle %d failed and changed nothing", batch_id)

    rate_stream = (
        database.spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )
    writer = rate_stream.writeStream.option(
        "checkpointLocation", make_scratch_path(database.spark, "polling")
    )
    return start_micro_batches(writer, refresh_batch, pause)


def run_polling_loop(
    database: Database,
    catalog: DataFrame,
    table: str | None = None,
    periods: Periods = DEFAULT_PERIODS,
    pause: timedelta = DEFAULT_PAUSE,
) -> None:
    """Run :func:`poll_database` until it is stopped, waiting as a standby while another instance runs it.

    Instances take turns if they have the same shared folder, database address and ``table``.
    """
    target_hash = hashlib.sha256(
        repr((database.options["url"], table)).encode()
    ).hexdigest()
    lease = Lease(
        database.spark, f"{get_shared_folder(database.spark)}/lease-{target_hash}"
    )
    while True:
        try:
            return lease.run(
                lambda: poll_database(database, catalog, table, periods, pause)
            )
        except RETRYABLE_ERRORS:
            _LOG.exception("polling stopped and will be started again")
            time.sleep(pause.total_seconds())
