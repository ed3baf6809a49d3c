"""Hard deletes that cascade through foreign keys to all dependent rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from riskloom.operators.joins import join_skewed
from riskloom.operators.selection import union_by_name
from riskloom.portfolio.privacy import anonymise_sign_ups
from riskloom.schemas import FOREIGN_KEYS, PRIMARY_KEYS
from riskloom.sources.warehouse import Warehouse

DELETIONS_TABLE = "suppressions"


def delete_cascading(warehouse: Warehouse, table: str, condition: Column) -> DataFrame:
    """Delete the rows that match the condition, and all rows that depend on them.

    Returns one row per deleted row: ``nom_table``, its id ``cle`` and its parent's id
    ``cle_parent``. All tables are updated atomically, so readers never see a partial cascade.
    Rows that were already orphaned are kept.
    """
    with warehouse.transaction():
        df = warehouse.read(table)
        should_delete = condition.eqNullSafe(True)
        deletions = {
            table: _record(warehouse, table, df.filter(should_delete), lit(None))
        }
        warehouse.replace(table, df.filter(~should_delete))

        for child, foreign_key, parent in FOREIGN_KEYS:
            if parent not in deletions or child not in warehouse.tables():
                continue
            parent_keys_df = deletions[parent].selectExpr(
                f"cle AS {foreign_key}", "true AS doomed"
            )
            child_df = warehouse.read(child)
            flagged_df = join_skewed(
                child_df,
                parent_keys_df,
                foreign_key,
                "left",
                spread_by=PRIMARY_KEYS[child],
            )
            deleted_df = warehouse.remove(
                child, flagged_df, "doomed", PRIMARY_KEYS[child], foreign_key
            )
            deletions[child] = _record(warehouse, child, deleted_df, col(foreign_key))
        if "assures" in deletions:
            anonymise_sign_ups(
                warehouse, deletions["assures"].selectExpr("cle AS client_id")
            )
    return union_by_name(deletions.values())


def _record(
    warehouse: Warehouse, table: str, deleted_df: DataFrame, parent_id: Column
) -> DataFrame:
    log_df = deleted_df.select(
        lit(table).alias("nom_table"),
        col(PRIMARY_KEYS[table]).alias("cle"),
        parent_id.cast("bigint").alias("cle_parent"),
    )
    return warehouse.append(DELETIONS_TABLE, log_df).rows
