"""Windows enriched with the dimension as it was when they started."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.joins import join_small
from fleetlens.operators.windows import DIMENSION_ENRICHMENT, speed_utilization, window_stats
from fleetlens.schemas import SILVER, names
from fleetlens.sources.dimension_history import held_at


def windows_by_history(bronze: DataFrame, history: DataFrame) -> DataFrame:
    """All one-minute windows of bronze, each with the dimension rows that held at its start.

    A later load therefore changes no window that starts before it.  Windows without such a row keep null enrichment.
    """
    stats = window_stats(bronze)
    held = history.select(*DIMENSION_ENRICHMENT, "valid_from", "valid_to").withColumnsRenamed(
        {"vehicle_id": "_vehicle", "max_speed_kmh": "rated_max_speed"})
    enriched = join_small(stats, held, (F.col("vehicle_id") == F.col("_vehicle")) & held_at(F.col("window_start")), "left")
    return speed_utilization(enriched).withColumn("ingestion_time", F.current_timestamp()).select(*names(SILVER))
