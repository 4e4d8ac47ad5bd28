"""The four layer databases and their tables, and schema enforcement before writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlens.schemas import BRONZE, DIMENSION, GOLD, SILVER

BRONZE_TABLE, SILVER_TABLE, GOLD_TABLE = "bronze.raw_telemetry", "silver.vehicle_window_stats", "gold.fleet_alerts"

LAYER_TABLES: dict[str, tuple[str, StructType]] = {
    BRONZE_TABLE: ("Raw telemetry, one row per message, with broker lineage", BRONZE),
    SILVER_TABLE: ("One-minute window statistics per vehicle and route", SILVER),
    GOLD_TABLE: ("Current alert per vehicle", GOLD),
    "reference.vehicle_dimension": ("Vehicle dimension", DIMENSION),
}


class SchemaMismatchError(ValueError):
    """A frame has columns or types outside the table's schema."""


def schema_problems(df: DataFrame, schema: StructType) -> list[str]:
    """Columns of ``df`` that are not in ``schema`` or have another type (nullability aside)."""
    expected = {f.name: f.dataType for f in schema.fields}
    problems = []
    for f in df.schema.fields:
        if f.name not in expected:
            problems.append(f"unexpected column {f.name}")
        elif f.dataType != expected[f.name]:
            problems.append(f"column {f.name} is {f.dataType.simpleString()}, "
                            f"expected {expected[f.name].simpleString()}")
    return problems


def enforce_schema(df: DataFrame, schema: StructType, key: str | None = None) -> tuple[DataFrame, DataFrame]:
    """(rows to write, rows rejected for a null key); raises on unexpected columns or types."""
    problems = schema_problems(df, schema)
    if problems:
        raise SchemaMismatchError("; ".join(problems))
    cols = [F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name)
            for f in schema.fields]
    ordered = df.select(*cols)
    if key is None:
        return ordered, ordered.limit(0)
    return ordered.where(F.col(key).isNotNull()), ordered.where(F.col(key).isNull())


def check_table_files(spark: SparkSession, path: str, schema: StructType) -> None:
    """Raise when the files already at ``path`` carry columns or types outside ``schema``.

    Streams read with a declared schema, which would drop an unexpected
    column without a word, so a stream over a layer table checks its files
    once at start.
    """
    from fleetlens.sources.workspace import data_files, exists

    if not exists(spark, path) or not data_files(spark, path):
        return
    problems = schema_problems(spark.read.option("mergeSchema", "true").parquet(path), schema)
    if problems:
        raise SchemaMismatchError("; ".join(problems))


def _ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def create_layers(spark: SparkSession, location: str | None = None) -> None:
    """Create the four databases and tables only if missing (Parquet tables).

    With ``location`` every table lives at ``<location>/<db>.db/<table>`` as
    an external table, so a new session finds the tables an earlier one
    wrote instead of failing on their folders.
    """
    for db in ("bronze", "silver", "gold", "reference"):
        where = f" LOCATION '{location.rstrip('/')}/{db}.db'" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}{where}")
    for table, (comment, schema) in LAYER_TABLES.items():
        db, name = table.split(".")
        where = f" LOCATION '{location.rstrip('/')}/{db}.db/{name}'" if location else ""
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({_ddl(schema)}) USING parquet{where} "
                  f"COMMENT '{comment}'")


def locate_table(spark: SparkSession, table: str, path: str) -> None:
    """Let a catalogue table show the files of ``path``; the files it showed before stay where they are."""
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
    spark.catalog.refreshTable(table)


def load_dimension_table(spark: SparkSession, dim, table: str = "reference.vehicle_dimension",
                         check_key: bool = False) -> None:
    """Replace the dimension table whole with ``dim``'s rows (a DataFrame or a list of tuples).

    With ``check_key`` a dimension with a repeated vehicle_id fails the load
    before anything is written.
    """
    from fleetlens.sources.dimension import check_dimension_key

    if not isinstance(dim, DataFrame):
        dim = spark.createDataFrame(list(dim), DIMENSION)
    ordered, _ = enforce_schema(dim, DIMENSION)
    if check_key:
        check_dimension_key(ordered, fail=True)
    ordered.write.insertInto(table, overwrite=True)


def describe_layers(spark: SparkSession) -> DataFrame:
    """One row per (table, column): database, table_name, position, column_name, data_type."""
    rows = []
    for table in LAYER_TABLES:
        db, name = table.split(".")
        for pos, col in enumerate(spark.catalog.listColumns(f"{db}.{name}"), start=1):
            rows.append((db, name, pos, col.name, col.dataType))
    schema = "database string, table_name string, position int, column_name string, data_type string"
    return spark.createDataFrame(rows, schema)
