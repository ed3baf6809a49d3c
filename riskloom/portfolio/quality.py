"""Data quality: validate stored tables against check, foreign key and unique constraints."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_distinct, lit

from riskloom import domain
from riskloom.ingest import regional, weather
from riskloom.operators.selection import union_by_name
from riskloom.operators.validation import one_of, find_violations
from riskloom.portfolio import rules
from riskloom.schemas import FOREIGN_KEYS, PRIMARY_KEYS

TABLE_CONSTRAINTS = {
    "regions": {"nom_region": one_of("nom_region", domain.REGIONS)},
    "assures": rules.CLIENT_CONSTRAINTS,
    "predictions": rules.PREDICTION_CONSTRAINTS,
    "contrats": rules.CONTRACT_CONSTRAINTS,
    weather.HISTORY_TABLE: {
        **weather.MEASURE_RULES,
        "saison": one_of("saison", domain.SEASON_MONTHS),
    },
    regional.STATISTICS: regional.MEASURE_RULES,
}


def find_constraint_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per record and violated range, label or date constraint. Nulls pass."""
    return union_by_name(
        find_violations(
            df, PRIMARY_KEYS[table_name], TABLE_CONSTRAINTS[table_name]
        ).select(lit(table_name).alias("nom_table"), "*")
        for table_name, df in tables.items()
    )


def find_orphaned_foreign_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return orphaned values and their row counts for each foreign key between the given tables."""
    return union_by_name(
        tables[child]
        .groupBy(col(column).alias("valeur"))
        .agg(count("*").alias("nb"))
        .join(
            tables[parent].selectExpr(f"{PRIMARY_KEYS[parent]} AS valeur"),
            "valeur",
            "left_anti",
        )
        .selectExpr(f"'{child}.{column}' AS controle", "string(valeur) AS valeur", "nb")
        for child, column, parent in FOREIGN_KEYS
        if child in tables and parent in tables
    )


def find_duplicate_values(
    df: DataFrame, check_name: str, value: Column, id_column: str
) -> DataFrame:
    """Return non-empty strings shared by more than one distinct id in ``id_column``."""
    return (
        df.select(value.alias("valeur"), id_column)
        .filter(col("valeur") != "")
        .groupBy("valeur")
        .agg(count_distinct(id_column).alias("nb"))
        .filter(col("nb") > 1)
        .select(lit(check_name).alias("controle"), "valeur", "nb")
    )
