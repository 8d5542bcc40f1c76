"""Message deduplication for exactly-once processing, regardless of how late duplicates arrive."""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, coalesce, col, expr, lit, shiftright

from barloom.streaming.footprint import BatchPruningFilter
from barloom.streaming.service import Service


class ExactlyOnceService(Service):
    """Base class for services that maintain counts and must process each message exactly once.

    Processed message IDs are tracked in a bitmap ledger with 64 IDs per row, whereas a streaming
    ``dropDuplicates`` would keep one state row per ID. Feeds assign IDs sequentially, so each batch
    reads only a narrow range of the ledger.

    Attributes:
        message_number: The message ID column used as the deduplication key.
    """

    message_number: str

    def __init__(self, spark: SparkSession, folder: str, **settings: object) -> None:
        super().__init__(spark, folder, **settings)
        self._ledger = self.log_table(
            "ledger", "word long, bits long", sorted_by="word"
        )

    @abstractmethod
    def footprint(self, batch_df: DataFrame) -> BatchPruningFilter:
        """Return a pruning filter for the state that these messages can affect."""

    @abstractmethod
    def take(
        self, new_messages: DataFrame, pruning_filter: BatchPruningFilter, batch_id: int
    ) -> None:
        """Process a batch's deduplicated messages. Implementations must pass ``batch_id`` to every write."""

    def cycle(self, batch_df: DataFrame, batch_id: int) -> None:
        # The ledger is committed last, so a retry after a partial failure sees the same messages as new.
        if self._ledger.has_applied(batch_id):
            return
        bit_mask = expr(f"shiftleft(1L, int({self.message_number} & 63))")
        indexed_df = batch_df.withColumn("word", shiftright(self.message_number, 6))
        min_word, max_word = indexed_df.agg(F.min("word"), F.max("word")).first()

        ledger_df = self._ledger.read().where(col("word").between(min_word, max_word))
        seen_bitmaps = ledger_df.groupBy("word").agg(bit_or("bits").alias("bits"))
        is_new = coalesce("bits", lit(0)).bitwiseAND(bit_mask) == 0
        new_messages = (
            indexed_df.distinct().join(seen_bitmaps, "word", "left").where(is_new)
        )
        self.take(
            new_messages.select(*batch_df.columns), self.footprint(batch_df), batch_id
        )
        self._ledger.append(
            indexed_df.groupBy("word").agg(bit_or(bit_mask).alias("bits")), batch_id
        )
