"""Helpers for the log of write and scoring API calls. Redelivered calls are exact duplicates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

# Calls are applied in event-time order, regardless of arrival order.
CALL_ORDER = ("date_appel", "appel_id")

# Flags a call made before its client or contract existed, or after it stopped accepting such calls.
OUT_OF_WINDOW_COLUMN = "hors_delai"


def deduplicate_calls(
    calls: DataFrame, operations: Sequence[str], *columns: str
) -> DataFrame:
    """Deduplicate ``operations`` calls; keep id, time, ``columns`` and ``OUT_OF_WINDOW_COLUMN``."""
    filtered_df = calls.filter(col("operation").isin(*operations))
    out_of_window = (
        col(OUT_OF_WINDOW_COLUMN)
        if OUT_OF_WINDOW_COLUMN in calls.columns
        else lit(False).alias(OUT_OF_WINDOW_COLUMN)
    )
    return filtered_df.select(
        "appel_id", "date_appel", *columns, out_of_window
    ).dropDuplicates(["appel_id"])
