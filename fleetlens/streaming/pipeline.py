"""The bronze -> silver -> gold chain, in service or backfill mode.

Service mode starts the streams together on processing-time triggers;
backfill mode runs each to completion (``availableNow``) in pipeline
order, which also emits every window the final watermark closes.  Each
stream has its own checkpoint, so a restart resumes where it stopped and
repeats nothing.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetlens.schemas import BRONZE, REJECTS, SILVER
from fleetlens.sources.layers import BRONZE_TABLE, GOLD_TABLE, SILVER_TABLE, locate_table
from fleetlens.sources.workspace import exists
from fleetlens.streaming.gold import read_gold, start_gold
from fleetlens.streaming.stages import (
    BACKFILL_TRIGGER,
    SERVICE_TRIGGER,
    start_bronze,
    start_rejects,
    start_silver,
)


@dataclass(frozen=True)
class FleetPaths:
    """Table folders and checkpoints of one pipeline under ``root``."""

    root: str

    def _p(self, rel: str) -> str:
        return f"{self.root.rstrip('/')}/{rel}"

    @property
    def bronze(self) -> str:
        return self._p("bronze/raw_telemetry")

    @property
    def rejects(self) -> str:
        return self._p("bronze/rejects")

    @property
    def silver(self) -> str:
        return self._p("silver/vehicle_window_stats")

    @property
    def gold(self) -> str:
        return self._p("gold/fleet_alerts")

    def checkpoint(self, stream: str) -> str:
        return self._p(f"_checkpoints/{stream}")


class FleetChain:
    """Bronze, silver and gold streams linked only through their tables.

    ``messages`` is a folder (or file) of broker envelopes, or with
    ``source_format='kafka'`` the broker given by ``source_options``; ``dim``
    the vehicle dimension; with ``bounds`` the silver labels come from the
    threshold rules.  ``quarantine`` adds the rejected-message stream.  With
    ``catalog`` the streams write the layers' catalogue tables by name, which
    then show this pipeline's folders (``create_layers`` makes the tables).
    """

    ORDER = ("bronze", "bronze_rejects", "silver", "gold")

    def __init__(self, spark: SparkSession, messages: str, dim: DataFrame, root: str,
                 bounds: DataFrame | None = None, quarantine: bool = False,
                 window: str = "1 minute", delay: str = "1 minute",
                 source_format: str = "parquet", source_options: dict[str, str] | None = None,
                 catalog: bool = False):
        self.spark = spark
        self.messages = messages
        self.dim = dim
        self.bounds = bounds
        self.paths = FleetPaths(root)
        self.quarantine = quarantine
        self.window = window
        self.delay = delay
        self.source_format = source_format
        self.source_options = dict(source_options or {})
        self.queries: dict[str, StreamingQuery] = {}
        self.catalog = catalog
        if catalog:
            locate_table(spark, BRONZE_TABLE, self.paths.bronze)
            locate_table(spark, SILVER_TABLE, self.paths.silver)

    def _start(self, stage: str, trigger: dict) -> StreamingQuery:
        p = self.paths
        src = dict(source_format=self.source_format, **self.source_options)
        if stage == "bronze":
            return start_bronze(self.spark, self.messages, BRONZE_TABLE if self.catalog else p.bronze,
                                p.checkpoint("bronze"), trigger, **src)
        if stage == "bronze_rejects":
            return start_rejects(self.spark, self.messages, p.rejects, p.checkpoint("bronze_rejects"), trigger,
                                 **src)
        if stage == "silver":
            return start_silver(self.spark, p.bronze, self.dim, SILVER_TABLE if self.catalog else p.silver,
                                p.checkpoint("silver"), trigger,
                                size=self.window, delay=self.delay, bounds=self.bounds)
        return start_gold(self.spark, p.silver, p.gold, p.checkpoint("gold"), trigger,
                          table=GOLD_TABLE if self.catalog else None)

    def stages(self) -> list[str]:
        return [s for s in self.ORDER if s != "bronze_rejects" or self.quarantine]

    def start(self, trigger: dict = SERVICE_TRIGGER, wait_s: float = 60.0) -> dict[str, StreamingQuery]:
        """Start every stream; each starts once the table it reads has its commit log."""
        for stage in self.stages():
            upstream = {"silver": self.paths.bronze, "gold": self.paths.silver}.get(stage)
            if upstream:
                self._wait_for(f"{upstream}/_spark_metadata", wait_s)
            self.queries[stage] = self._start(stage, trigger)
        return self.queries

    def _wait_for(self, path: str, wait_s: float) -> None:
        deadline = time.monotonic() + wait_s
        while not exists(self.spark, path):
            if time.monotonic() > deadline:
                raise TimeoutError(f"{path} did not appear")
            time.sleep(0.2)

    def run_backfill(self) -> None:
        """Run each stream once to completion, in pipeline order.

        Bronze and its quarantine read the same source and write different
        tables, so they run side by side.
        """
        stages = self.stages()
        if "bronze_rejects" in stages:
            first = [self._start("bronze", BACKFILL_TRIGGER), self._start("bronze_rejects", BACKFILL_TRIGGER)]
            for name, q in zip(("bronze", "bronze_rejects"), first):
                q.awaitTermination()
                self.queries[name] = q
            stages = [s for s in stages if s not in ("bronze", "bronze_rejects")]
        for stage in stages:
            q = self._start(stage, BACKFILL_TRIGGER)
            q.awaitTermination()
            self.queries[stage] = q

    def drain(self) -> None:
        """Wait until each running stream has processed everything its source holds."""
        for stage in self.stages():
            q = self.queries.get(stage)
            if q is not None and q.isActive:
                q.processAllAvailable()

    def stop(self) -> None:
        for q in self.queries.values():
            if q.isActive:
                q.stop()

    def bronze(self) -> DataFrame:
        return self.spark.read.schema(BRONZE).parquet(self.paths.bronze)

    def rejects(self) -> DataFrame:
        return self.spark.read.schema(REJECTS).parquet(self.paths.rejects)

    def silver(self) -> DataFrame:
        return self.spark.read.schema(SILVER).parquet(self.paths.silver)

    def gold(self) -> DataFrame:
        return read_gold(self.spark, self.paths.gold)


def stream_status(spark: SparkSession, queries: dict[str, StreamingQuery]) -> DataFrame:
    """One row per active stream: identity, status text and its latest batch's input rows."""
    rows = []
    for name, q in queries.items():
        if not q.isActive:
            continue
        st = q.status
        last = q.lastProgress
        rows.append((name, str(q.id), str(q.runId), st.get("message"), bool(st.get("isDataAvailable")),
                     bool(st.get("isTriggerActive")), int(last["numInputRows"]) if last else None))
    schema = ("name string, id string, run_id string, message string, is_data_available boolean, "
              "is_trigger_active boolean, last_batch_input_rows bigint")
    return spark.createDataFrame(rows, schema)


def watermark_drops(spark: SparkSession, query: StreamingQuery) -> DataFrame:
    """Per recent micro-batch of a stateful stream: its watermark and rows dropped as late.

    Spark counts the dropped rows after partial aggregation, so the number can
    be below the number of late events; ``plans.audits.late_event_drop`` lists
    the events themselves.
    """
    rows = []
    for p in query.recentProgress:
        dropped = sum(int(op.get("numRowsDroppedByWatermark", 0)) for op in p.get("stateOperators", []))
        rows.append((int(p["batchId"]), p.get("eventTime", {}).get("watermark"), int(p["numInputRows"]), dropped))
    return spark.createDataFrame(rows, "batch_id bigint, watermark string, input_rows bigint, dropped_rows bigint")
