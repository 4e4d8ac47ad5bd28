"""Reading tables from a folder of ``<name>.parquet`` files, in batch or as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str,
               schema: StructType | None = None) -> DataFrame:
    """Batch read of ``<tables_dir>/<name>.parquet`` (a file or a folder)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def stream_path(spark: SparkSession, path: str, schema: StructType, **options: str) -> DataFrame:
    """Stream the Parquet files of ``path`` with a declared schema.

    ``path`` may be a folder that files are added to, or a single file; a
    file stream source only lists folders, so a single file is streamed
    from its parent with a glob filter on its name.
    """
    from fleetlens.sources.workspace import _fs

    reader = spark.readStream.schema(schema)
    for k, v in options.items():
        reader = reader.option(k, v)
    fs, p = _fs(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        parent, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)


def table_stream_source(spark: SparkSession, table: str, schema: StructType, **options: str) -> DataFrame:
    """Incremental read of an append-only table, by catalog name or by folder path."""
    if "/" not in table and ":" not in table:
        reader = spark.readStream
        for k, v in options.items():
            reader = reader.option(k, v)
        return reader.table(table)
    return stream_path(spark, table, schema, **options)


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the default parallelism when its scan yields fewer splits.

    A source of few large files (or one row group) would otherwise parse in
    a handful of tasks; a large source already has many more splits than
    cores and is returned unchanged, without a shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
