"""Queries over stored predictions, which may be heavily skewed by client."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from riskloom.functions.fingerprint import with_decoded_inputs
from riskloom.functions.underwriting import to_monthly_amount
from riskloom.operators.ordering import descending, with_row_number
from riskloom.operators.selection import last_per_key
from riskloom.portfolio.clients import filter_by_client_ids

# Sort keys for selecting the latest prediction. Results differ for late-arriving predictions.
ORDER_BY_ID = ("prediction_id",)
ORDER_BY_DATE = ("date_prediction", "prediction_id")


def get_latest_predictions(
    predictions: DataFrame, *columns: str, order: Sequence[str] = ORDER_BY_ID
) -> DataFrame:
    """Return the sort keys and ``columns`` of each client's latest prediction, preserving nulls."""
    return last_per_key(
        predictions.select("client_id", *order, *columns), ["client_id"], order
    )


def get_latest_results(
    predictions: DataFrame, order: Sequence[str] = ORDER_BY_ID
) -> DataFrame:
    """Return each client's latest risk category and premium with the decoded model inputs."""
    results = get_latest_predictions(
        predictions, "categorie_risque", "prime", "version_modele", order=order
    )
    return with_decoded_inputs(results).select(
        "client_id", *order, "categorie_risque", "prime", "entrees.*"
    )


def get_prediction_history(
    predictions: DataFrame, client_ids: Iterable[int] | None = None
) -> DataFrame:
    """Return predictions with decoded inputs, ranked newest first per client in ``rang``."""
    ranked = with_row_number(
        filter_by_client_ids(predictions, client_ids),
        "rang",
        [descending("prediction_id")],
        "client_id",
    )
    return with_decoded_inputs(ranked).select(
        "prediction_id",
        "client_id",
        "rang",
        "date_prediction",
        "cout_predit",
        "score_risque",
        "categorie_risque",
        "decision",
        "prime",
        to_monthly_amount(col("prime")).alias("prime_mensuelle"),
        "entrees.*",
    )
