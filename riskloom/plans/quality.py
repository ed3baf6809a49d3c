"""Data quality jobs for the stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from riskloom.functions.literals import small_table
from riskloom.functions.text import strip
from riskloom.operators.selection import union_by_name
from riskloom.portfolio import quality
from riskloom.schemas import PORTFOLIO_TABLES
from riskloom.sources.tables import read_table
from riskloom.sources.warehouse import Warehouse


def constraint_violations(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    tables: tuple[str, ...] = ("assures", "predictions", "contrats"),
) -> DataFrame:
    """Write and return all values that violate a range, label or date constraint."""
    violations_df = quality.find_constraint_violations(
        _read_tables_by_name(spark, data_dir, tables)
    )
    return Warehouse(spark, warehouse_dir).replace("violations", violations_df).rows


def key_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign keys and article URLs that would violate the unique constraint."""
    articles_df = read_table(spark, data_dir, "articles_bruts")
    url = strip("url_source")
    return quality.find_orphaned_foreign_keys(
        _read_tables_by_name(spark, data_dir, PORTFOLIO_TABLES)
    ).union(
        quality.find_duplicate_values(
            articles_df, "articles_bruts.url_source", url, "brut_id"
        )
    )


def table_row_counts(
    spark: SparkSession, data_dir: str, tables: tuple[str, ...] = PORTFOLIO_TABLES
) -> DataFrame:
    """Count the rows in each table to verify an installation. Missing tables get a null count."""

    def count_rows(name: str) -> DataFrame:
        try:
            df = read_table(spark, data_dir, name)
        except FileNotFoundError:
            return small_table(spark, [(name, None)], "nom_table string, nb bigint")
        return df.agg(lit(name).alias("nom_table"), count("*").alias("nb"))

    return union_by_name(map(count_rows, tables))


def _read_tables_by_name(
    spark: SparkSession, data_dir: str, tables: tuple[str, ...]
) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in tables}
