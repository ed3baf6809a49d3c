"""Read input tables from ``<name>.parquet`` or ``<name>.csv`` files, or from a warehouse."""

import string
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.sizing import repartition_if_few_row_groups
from riskloom.schemas import PORTFOLIO_TABLES, SCHEMAS
from riskloom.sources.csv_files import read_csv
from riskloom.sources.files import FileSystemClient
from riskloom.sources.warehouse import Warehouse

# Raw text tables, where parsing a row costs far more than shuffling it.
_RAW_TABLES = ("pages_web", "articles_bruts", "meteo_brute", "lignes_csv")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. Raises ``FileNotFoundError`` if it is missing."""
    fs = FileSystemClient(spark)
    path = f"{data_dir}/{name}"
    if fs.exists(f"{path}.parquet"):
        df = spark.read.schema(SCHEMAS[name]).parquet(f"{path}.parquet")
        return repartition_if_few_row_groups(df) if name in _RAW_TABLES else df
    if fs.exists(f"{path}.csv"):
        return read_csv(spark, f"{path}.csv", name)
    warehouse = Warehouse(spark, str(data_dir))
    if name not in warehouse.tables():
        raise FileNotFoundError(f"There is no table {name} in {data_dir}.")
    return warehouse.read(name)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def open_portfolio(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None, *required_tables: str
) -> Warehouse:
    """Open a warehouse, initializing any missing portfolio tables from ``data_dir``.

    Raises ``FileNotFoundError`` if any of ``required_tables`` is missing from both locations.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    fs = FileSystemClient(spark)
    with warehouse.transaction():
        for name in PORTFOLIO_TABLES:
            path = f"{data_dir}/{name}.parquet"
            if name not in warehouse.tables() and fs.exists(path):
                warehouse.adopt(name, path)
        if missing := [
            name for name in required_tables if name not in warehouse.tables()
        ]:
            raise FileNotFoundError(f"There is no table {missing[0]} in {data_dir}.")
    return warehouse


def run_sql(
    spark: SparkSession,
    data_dir: str,
    statement: str,
    args: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run ad-hoc Spark SQL, binding ``{table}`` to a table and ``:name`` to a value in ``args``."""
    names = {name for _, name, _, _ in string.Formatter().parse(statement) if name}
    tables = {name: read_table(spark, data_dir, name) for name in names}
    return spark.sql(statement, args=dict(args or {}), **tables)
