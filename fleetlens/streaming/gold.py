"""The alert upsert as a ``foreachBatch`` sink over the window feed.

Parquet cannot be updated in place, and a job must not overwrite the files
it reads.  Each micro-batch therefore writes the whole (one row per
vehicle) alert table to ``<gold>/v=<version>``, built from the newest
committed snapshot, or from the initial state.  Spark's
``_SUCCESS`` marker commits a snapshot; readers take the newest committed
one.  A batch replayed after a crash carries the same clock, and folding it
in a second time changes nothing.  Snapshots this
writer replaced in the same run are removed once a newer one is committed.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlens.operators.alerts import status_counts, upsert_alerts
from fleetlens.schemas import GOLD, SILVER, names
from fleetlens.sources.layers import check_table_files, enforce_schema, locate_table
from fleetlens.sources.snapshots import committed_snapshots, snapshot_dir
from fleetlens.sources.tables import stream_path
from fleetlens.sources.workspace import remove_own

log = logging.getLogger("fleetlens.gold")


def read_gold(spark: SparkSession, gold: str, initial: str | None = None) -> DataFrame:
    """The newest committed alert table."""
    ids = committed_snapshots(spark, gold)
    if ids:
        return spark.read.schema(GOLD).parquet(snapshot_dir(gold, ids[-1]))
    if initial is not None:
        return spark.read.schema(GOLD).parquet(initial).select(*names(GOLD))
    return spark.createDataFrame([], GOLD)


def table_checksum(df: DataFrame) -> tuple[int, int]:
    """(rows, xor of row hashes): equal tables of unique rows give equal checksums."""
    row = df.agg(F.count(F.lit(1)).alias("n"),
                 F.coalesce(F.bit_xor(F.xxhash64(*[F.col(c) for c in df.columns])), F.lit(0)).alias("h")).first()
    return int(row["n"]), int(row["h"])


class ReplayMismatchError(RuntimeError):
    """Applying a micro-batch a second time changed the alert table."""


class AlertUpsert:
    """``foreachBatch`` function folding each feed micro-batch into the alert table.

    ``guarded`` applies the recency test, ``keep_raised`` keeps the first
    opening stamp of a still-open alert, and ``replay_check`` applies every
    micro-batch twice and fails if the second application changes anything.
    Rows without a vehicle_id are set aside under ``<gold>/_rejected``;
    per-batch counts go to ``<gold>/_batch_counts``.  ``table`` names a
    catalogue table that shows the newest snapshot from each commit on.
    """

    def __init__(self, spark: SparkSession, gold: str, initial: str | None = None,
                 guarded: bool = True, keep_raised: bool = False, replay_check: bool = False,
                 table: str | None = None):
        self.spark = spark
        self.gold = gold.rstrip("/")
        self.initial = initial
        self.guarded = guarded
        self.keep_raised = keep_raised
        self.replay_check = replay_check
        self.table = table
        self._written: list[int] = []
        if table:
            locate_table(spark, table, snapshot_dir(self.gold, max(committed_snapshots(spark, self.gold), default=0)))

    def _apply(self, batch: DataFrame) -> str:
        """Fold the batch into the newest table, whichever run wrote it, as the next version.

        Versions do not follow batch numbers, which start again with a new
        checkpoint.  A batch that comes again after a crash meets a table
        that may hold it already, and changes nothing there.
        """
        base = read_gold(self.spark, self.gold, initial=self.initial)
        table = upsert_alerts(base, batch, guarded=self.guarded, keep_raised=self.keep_raised)
        version = max(committed_snapshots(self.spark, self.gold), default=-1) + 1
        target = snapshot_dir(self.gold, version)
        table.write.mode("overwrite").parquet(target)
        self._written.append(version)
        return target

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        # The feed is read once: everything below works on the held rows.
        held = batch_df.persist()
        try:
            batch, rejected = enforce_schema(held, SILVER, key="vehicle_id")
            sizes = held.agg(F.count(F.lit(1)).alias("n"),
                                 F.count_if(F.col("vehicle_id").isNull()).alias("keyless")).first()
            if sizes["n"] == 0:
                return
            if sizes["keyless"]:
                rejected.write.mode("overwrite").parquet(f"{self.gold}/_rejected/batch_id={batch_id}")
            if sizes["n"] == sizes["keyless"]:
                return
            target = self._apply(batch)
            if self.replay_check:
                first = table_checksum(self.spark.read.parquet(target))
                target = self._apply(batch)
                second = table_checksum(self.spark.read.parquet(target))
                if first != second:
                    raise ReplayMismatchError(f"batch {batch_id}: {first} != {second}")
            status_counts(batch).write.mode("overwrite").parquet(f"{self.gold}/_batch_counts/batch_id={batch_id}")
            if self.table:
                locate_table(self.spark, self.table, target)
            log.info("gold batch %s committed to %s", batch_id, target)
        finally:
            held.unpersist()
        # Keep the newest table and the one before it, which readers may still hold.
        for old in self._written[:-2]:
            remove_own(self.spark, snapshot_dir(self.gold, old))
        self._written = self._written[-2:]


def start_gold(spark: SparkSession, feed: str, gold: str, checkpoint: str, trigger: dict,
               initial: str | None = None, guarded: bool = True, keep_raised: bool = False,
               replay_check: bool = False, name: str | None = "gold",
               table: str | None = None, **source_options: str) -> StreamingQuery:
    """Stream the window feed (a folder or file of silver rows) into the alert table.

    The files already in the feed are checked against the silver schema
    first: a stream reads with the declared schema and would drop an
    unexpected column without a word.  ``source_options`` such as ``maxFilesPerTrigger`` bound a micro-batch
    when a long backlog is caught up with.
    """
    check_table_files(spark, feed, SILVER)
    stream = stream_path(spark, feed, SILVER, **source_options)
    sink = AlertUpsert(spark, gold, initial, guarded, keep_raised, replay_check, table)
    w = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint).trigger(**trigger)
    if name:
        w = w.queryName(name)
    return w.start()


def batch_counts(spark: SparkSession, gold: str) -> DataFrame:
    """For each batch of the feed: input rows, vehicles, and how many of them are open and resolved."""
    return spark.read.parquet(f"{gold.rstrip('/')}/_batch_counts")
