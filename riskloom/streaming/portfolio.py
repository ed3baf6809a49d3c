"""Streaming jobs for API calls and predictions. Rows may be late, duplicated or out of order."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, lit
from pyspark.sql.streaming import StreamingQuery

from riskloom.operators.sizing import repartition_evenly
from riskloom.portfolio import changes, overview
from riskloom.portfolio.calls import deduplicate_calls
from riskloom.portfolio.rules import SCORING_RULES
from riskloom.sources.warehouse import Warehouse
from riskloom.streaming.runner import start
from riskloom.underwriting.scoring import RESULT_COLUMNS, Underwriter, validate_inputs

KPI_TABLE = "indicateurs"
SCORING_RESPONSES_TABLE = "reponses_scoring"


def start_client_changes(
    warehouse: Warehouse, calls: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Merge each micro-batch of updates and soft deletes into the clients table."""

    def process_batch(batch_df: DataFrame) -> None:
        changes.apply_client_changes(warehouse, batch_df)

    return start(warehouse, "client_changes", calls, process_batch, interval)


def start_headline_figures(
    warehouse: Warehouse, predictions: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Refresh the portfolio KPIs after each micro-batch of new predictions.

    The aggregation state is a single row. Clients and contracts are counted once, at startup.
    """
    portfolio_size = overview.compute_portfolio_size(
        warehouse.read("assures"), warehouse.read("contrats")
    ).first()
    counts = [
        lit(count).cast("bigint").alias(name)
        for name, count in portfolio_size.asDict().items()
    ]

    def process_batch(kpis: DataFrame) -> None:
        warehouse.replace(KPI_TABLE, kpis.select(*counts, "*"))

    running_kpis = overview.compute_prediction_kpis(predictions)
    return start(
        warehouse, "headline_figures", running_kpis, process_batch, interval, "complete"
    )


def start_scoring_stream(
    warehouse: Warehouse,
    underwriter: Underwriter,
    calls: DataFrame,
    regions: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Append a response for each new scoring request, using the models loaded at startup."""

    def process_batch(batch_df: DataFrame) -> None:
        requests = deduplicate_calls(batch_df, ["scorer"], *SCORING_RULES)
        new_requests = repartition_evenly(
            warehouse.unseen(requests, "appel_id", SCORING_RESPONSES_TABLE), "appel_id"
        )
        responses = underwriter.score(validate_inputs(new_requests, regions)).select(
            "appel_id",
            isnull("motif").alias("valide"),
            "version_modele",
            *RESULT_COLUMNS
        )
        warehouse.append(SCORING_RESPONSES_TABLE, responses)

    return start(warehouse, "scoring", calls, process_batch, interval)
