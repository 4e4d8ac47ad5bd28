"""Small tables rewritten whole: each version has its own folder, and readers take the newest complete one.

Parquet can't be updated in place, and a job must not overwrite the files it
reads.  Spark's ``_SUCCESS`` marker commits a version.  A stream that writes
version n for its batch n, from the newest version before n, gives the same
table when a batch is replayed after a crash.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetlens.sources.workspace import exists, list_dirs

_PREFIX = "v="


def snapshot_dir(folder: str, version: int) -> str:
    return f"{folder.rstrip('/')}/{_PREFIX}{version:020d}"


def committed_snapshots(spark: SparkSession, folder: str) -> list[int]:
    """Complete versions, oldest first."""
    names = [n for n in list_dirs(spark, folder) if n.startswith(_PREFIX)]
    return sorted(int(n[len(_PREFIX):]) for n in names if exists(spark, f"{folder.rstrip('/')}/{n}/_SUCCESS"))


def read_snapshot(spark: SparkSession, folder: str, schema: StructType, before: int | None = None) -> DataFrame:
    """The newest version (below ``before``, if given); without one, an empty table."""
    versions = [v for v in committed_snapshots(spark, folder) if before is None or v < before]
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(snapshot_dir(folder, versions[-1]))


def write_snapshot(table: DataFrame, folder: str, version: int) -> None:
    table.write.mode("overwrite").parquet(snapshot_dir(folder, version))
