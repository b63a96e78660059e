"""Reading the project's stored tables with their declared schemas.

Each table is a Parquet dataset ``<folder>/<name>.parquet``.  Binding the
schema up front skips inference and lets the scan read only the columns and
row groups a query needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ontime import schemas

TABLE_SCHEMAS = {
    "ontime_raw": schemas.RAW,
    "ontime_csv": schemas.CSV_LINES,
    "train_flights": schemas.FLIGHT,
    "test_flights": schemas.FLIGHT,
    "flight_messages": schemas.MESSAGE,
    "scored_messages": schemas.MESSAGE,
    "scored_flights": schemas.SCORED,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the project's tables from ``folder`` with its declared schema."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def register_view(df: DataFrame, name: str, cache: bool = False) -> DataFrame:
    """Expose ``df`` to SQL as a temporary view, optionally cached in memory."""
    df.createOrReplaceTempView(name)
    if cache:
        df.sparkSession.catalog.cacheTable(name)
    return df.sparkSession.table(name)
