"""Table writes: layouts by route and by vehicle and time, and compaction of small files."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from fleetlens.sources.workspace import data_files

# Target size of a compacted file.  One task writes a file, so larger ones would leave cores idle for long.
TARGET_FILE_BYTES = 128 * 1024 * 1024
_TIMESTAMP_TYPE = "spark.sql.parquet.outputTimestampType"


def _folder(value: Column) -> Column:
    """Folder name for a partition value: folders cannot tell empty text from null, so text gets a prefix."""
    return F.coalesce(F.concat(F.lit("="), value.cast("string")), F.lit("null"))


def partitioned_write(df: DataFrame, path: str, by: str = "route_id", mode: str = "errorifexists") -> None:
    """Write with one folder per value of ``by`` (null gets its own folder); the column itself stays in the files.

    The ``rebalance`` hint clusters rows by the column, so each task writes
    few folders, and lets adaptive execution split a value holding a large
    share of the rows over several tasks (and files) instead of one.
    """
    (df.withColumn(f"{by}_folder", _folder(F.col(by))).hint("rebalance", f"{by}_folder")
     .write.mode(mode).partitionBy(f"{by}_folder").parquet(path))


def read_partitioned(spark: SparkSession, path: str, schema: StructType, by: str = "route_id",
                     value: str | None = None) -> DataFrame:
    """A partitioned layout with the declared schema; with ``value``, only that value's folder is read."""
    rows = spark.read.schema(StructType([*schema.fields, StructField(f"{by}_folder", StringType())])).parquet(path)
    if value is not None:
        rows = rows.where(F.col(f"{by}_folder") == f"={value}")
    return rows.select(*[f.name for f in schema.fields])


def clustered_write(df: DataFrame, path: str, first: str, second: str, files: int) -> None:
    """Write so that rows close in both columns share a file, in about ``files`` files of like size.

    Rows are cut into strips by the first column, ties by the second, and each strip into files by
    the second.  A value of either column then lies in about the square root of all files, and
    readers skip the others by the smallest and greatest values that Parquet keeps.  It keeps those of
    timestamps only in its own microsecond type, which is therefore written here.
    """
    strips = max(1, round(math.sqrt(files)))
    cut = df.repartitionByRange(strips, first, second).withColumn("_strip", F.spark_partition_id())
    rows = cut.repartitionByRange(files, "_strip", second, first).drop("_strip").sortWithinPartitions(first, second)
    conf = df.sparkSession.conf
    kind = conf.get(_TIMESTAMP_TYPE)
    conf.set(_TIMESTAMP_TYPE, "TIMESTAMP_MICROS")
    try:
        rows.write.mode("errorifexists").parquet(path)
    finally:
        conf.set(_TIMESTAMP_TYPE, kind)


def compact_table(spark: SparkSession, source: str, target: str, schema: StructType,
                  by: str | None = None, target_file_bytes: int = TARGET_FILE_BYTES) -> int:
    """Rewrite ``source``'s files into few large ones at ``target``; returns the file count.

    The source is only read.  The number of output files follows the
    source's total size, so each file is about ``target_file_bytes``.
    """
    if source.rstrip("/") == target.rstrip("/"):
        raise ValueError("compaction writes to a new location, never over its source")
    total = sum(size for _, size in data_files(spark, source))
    files = max(1, math.ceil(total / target_file_bytes))
    df = spark.read.schema(schema).parquet(source)
    if by:
        # Clustered by the column; adaptive execution splits a dominant value.
        out = df.hint("rebalance", by).sortWithinPartitions(by)
    else:
        out = df.repartition(files)
    out.write.mode("errorifexists").parquet(target)
    return files
