"""Structured Streaming pipelines: bronze ingest, silver windows, gold alerts.

The three streams are linked only through their tables.  Bronze and
silver use the Parquet file sink, whose commit log makes every micro-batch
appear exactly once; gold keeps one row per vehicle and is rewritten per
micro-batch into a snapshot named by the batch id, so a replayed batch
rebuilds the same snapshot from the same base.
"""

from fleetlens.streaming.gold import AlertUpsert, read_gold, start_gold
from fleetlens.streaming.pipeline import FleetChain, FleetPaths, stream_status
from fleetlens.streaming.stages import start_bronze, start_rejects, start_silver

__all__ = [
    "AlertUpsert",
    "FleetChain",
    "FleetPaths",
    "read_gold",
    "start_bronze",
    "start_gold",
    "start_rejects",
    "start_silver",
    "stream_status",
]
