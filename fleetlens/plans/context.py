"""The input tables of a folder and the layers derived from them once.

The bronze layer is what the ingest stream appends.  When the folder holds
only that (``raw_telemetry.parquet``, as the stream writes it) and no raw
messages, jobs read it as it is.  Otherwise a batch job derives it from the raw messages once per session
and source, writes it under the session's checkpoint folder and reads it
back, so every job over bronze reads parsed columns instead of parsing JSON
again, and its lineage starts at that table.  Messages that arrive later
are added before the next job reads; if old files changed, the table is
derived anew.  The layout with one folder per route follows the bronze table
in the same way.
"""

from __future__ import annotations

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators.ingest import bronze_rows
from fleetlens.operators.joins import fits_broadcast
from fleetlens.schemas import BRONZE, DIMENSION, ENVELOPE, GOLD, ROUTE_BOUNDS, SILVER
from fleetlens.sources.sinks import partitioned_write
from fleetlens.sources.tables import read_table, spread, table_path
from fleetlens.sources.workspace import exists, file_states, new_run_dir

_LOCK = threading.Lock()
# Folders of derived tables, with the state of the source files that they hold.
_DERIVED: dict[tuple[str, str, str], tuple[str, dict[str, tuple[int, int]]]] = {}
_SMALL: dict[tuple[str, str, str], tuple[dict[str, tuple[int, int]], bool]] = {}


class FleetTables:
    """Tables of one folder: ``telemetry_messages``, ``vehicle_reference``,
    ``route_bounds``, ``vehicle_window_stats`` and ``fleet_alerts``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir.rstrip("/")

    def messages(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "telemetry_messages", ENVELOPE)

    def dimension(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "vehicle_reference", DIMENSION)

    def bounds(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "route_bounds", ROUTE_BOUNDS)

    def feed(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "vehicle_window_stats", SILVER)

    def alerts(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "fleet_alerts", GOLD)

    def is_small(self, name: str) -> bool:
        """Whether a reference table passes the broadcast size check, counted again when its files change."""
        key = (self.spark.sparkContext.applicationId, self.tables_dir, name)
        state = file_states(self.spark, table_path(self.tables_dir, name))
        if key not in _SMALL or _SMALL[key][0] != state:
            frame = {"vehicle_reference": self.dimension, "route_bounds": self.bounds}[name]()
            _SMALL[key] = state, fits_broadcast(frame)
        return _SMALL[key][1]

    def bronze_path(self) -> str:
        """Folder (or file) of the bronze layer table, holding every message that is there now."""
        with _LOCK:
            now = file_states(self.spark, table_path(self.tables_dir, "telemetry_messages"))
            stored = table_path(self.tables_dir, "raw_telemetry")
            if not now and exists(self.spark, stored):
                return stored

            def add(files: list[str], path: str) -> None:
                new = self.spark.read.schema(ENVELOPE).parquet(*files) if files else self.messages()
                bronze_rows(spread(new)).write.mode("append").parquet(path)

            return self._up_to_date("bronze", now, add)

    def route_layout_path(self) -> str:
        """Folder of the bronze rows with one folder per route; only rows that it lacks are written."""
        source = self.bronze_path()
        with _LOCK:
            def add(files: list[str], path: str) -> None:
                partitioned_write(self.spark.read.schema(BRONZE).parquet(*(files or [source])), path, "route_id",
                                  mode="append")

            return self._up_to_date("bronze_by_route", file_states(self.spark, source), add)

    def _up_to_date(self, name: str, now: dict[str, tuple[int, int]], add: Callable[[list[str], str], None]) -> str:
        """Folder of a derived table, after ``add`` wrote the source files it lacks.

        ``add`` reads just the files it is given, so one that arrives meanwhile is left for the next call.
        """
        key = (self.spark.sparkContext.applicationId, self.tables_dir, name)
        path, held = _DERIVED.get(key, ("", {}))
        if path and held == now:
            return path
        if not held or not held.items() <= now.items():
            path, held = new_run_dir(self.spark, name) + "/raw_telemetry", {}
        add(sorted(now.keys() - held.keys()), path)
        _DERIVED[key] = path, now
        return path

    def bronze(self) -> DataFrame:
        """All bronze rows."""
        return self.spark.read.schema(BRONZE).parquet(self.bronze_path())
