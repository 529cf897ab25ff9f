"""Reading and writing warehouse tables.

A *tables folder* holds one Parquet dataset per table, named ``<table>.parquet``. Every
read applies the table's declared schema, so a file written with other types fails
early instead of flowing on silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..schemas import TABLES
from . import versioned


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Scan a Parquet table with its declared schema (no inference)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from a tables folder with its declared schema."""
    return read_table(spark, table_path(tables_dir, name), TABLES.get(name))


def reload_table(df: DataFrame, path: str, schema: T.StructType) -> str:
    """Truncate and reload a table: publish ``df`` as its next complete version.

    The table's content becomes exactly ``df`` (with the declared schema); the previous
    version is superseded, not deleted, so ``df`` may even be computed from it. Read the
    table with :func:`read_current`. Returns the new version's path.
    """
    return versioned.publish(df, path, schema)


def read_current(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The current content of a table maintained with :func:`reload_table`."""
    return versioned.read_latest(spark, path, schema)
