"""Reproducible train/test and k-fold splits that depend only on ``dossier_id`` and the seed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, when

from riskloom.functions import draws
from riskloom.operators.ordering import with_row_number

SEED = 42
TEST_SHARE = 0.2
NUM_FOLDS = 5


def is_test() -> Column:
    return col("ensemble") == "test"


def with_holdout(
    df: DataFrame, test_fraction: float = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Add the split label ``ensemble``: ``test`` with the given probability, else ``train``."""
    return _with_split_label(
        df, draws.uniform("dossier_id", seed, "holdout") < test_fraction
    )


def with_stratified_holdout(
    df: DataFrame, test_fraction: float = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Add ``ensemble``, holding out ``test_fraction`` of each risk category, to the nearest row."""
    rank = col("place")
    is_holdout = floor(rank * test_fraction + 0.5) > floor(
        (rank - 1) * test_fraction + 0.5
    )
    return _with_split_label(
        _with_random_rank_by_category(df, seed, "holdout"), is_holdout
    ).drop("place")


def random_fold(seed: int = SEED) -> Column:
    """Return a random fold index from 0 to ``NUM_FOLDS - 1``."""
    return draws.random_index("dossier_id", seed, "fold", NUM_FOLDS)


def with_stratified_fold(df: DataFrame, seed: int = SEED) -> DataFrame:
    """Add a zero-based ``fold``, assigned round-robin in random order within each risk category."""
    ranked_df = _with_random_rank_by_category(df, seed, "fold")
    return ranked_df.withColumn("fold", (col("place") % NUM_FOLDS).cast("int")).drop(
        "place"
    )


def _with_random_rank_by_category(df: DataFrame, seed: int, salt: str) -> DataFrame:
    sort_cols = [draws.random_int64("dossier_id", seed, salt), "dossier_id"]
    return with_row_number(df, "place", sort_cols, within="categorie_risque")


def _with_split_label(df: DataFrame, is_holdout: Column) -> DataFrame:
    return df.withColumn("ensemble", when(is_holdout, "test").otherwise("train"))
