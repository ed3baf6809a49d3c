"""Client queries and reports. A client is active until ``date_suppression`` is set."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, lower, when

from riskloom.functions.text import capitalize, strip
from riskloom.operators.joins import broadcast_if_small
from riskloom.operators.selection import MAX_PAGE_SIZE, paginate, top_with_ties


def filter_active(clients: DataFrame) -> DataFrame:
    return clients.filter(isnull("date_suppression"))


def filter_by_client_ids(df: DataFrame, client_ids: Iterable[int] | None) -> DataFrame:
    """Filter to the given client ids, or return all rows if ``client_ids`` is None."""
    return (
        df if client_ids is None else df.filter(col("client_id").isin(list(client_ids)))
    )


def with_region(df: DataFrame, regions: DataFrame, how: str = "left") -> DataFrame:
    """Add ``nom_region``. It is null for an unknown region, unless ``how`` drops those rows."""
    return df.join(broadcast_if_small(regions), "region_id", how)


def with_region_or_id(df: DataFrame, regions: DataFrame) -> DataFrame:
    """Add ``nom_region``, falling back to the region id for unmatched rows."""
    region_name = coalesce("nom_region", col("region_id").cast("string"))
    return with_region(df, regions).withColumn("nom_region", region_name)


def paginate_clients(
    clients: DataFrame,
    regions: DataFrame,
    offset: int = 0,
    size: int = MAX_PAGE_SIZE,
    active_only: bool = True,
) -> DataFrame:
    """Return one page of clients ordered by id; consecutive pages have no overlaps or gaps."""
    columns = ("client_id", "age", "sexe", "imc", "enfants", "fumeur")
    selected_df = (filter_active(clients) if active_only else clients).select(
        *columns, "region_id"
    )
    page_df = with_region_or_id(
        paginate(selected_df, ["client_id"], offset, size), regions
    )
    return page_df.select("rang", *columns, "nom_region")


def search_active_clients(clients: DataFrame, text: str) -> DataFrame:
    """Search active clients by case-insensitive substring match on id, last name and first name."""
    searchable_text = expr(
        "lower(concat_ws(' ', string(client_id), nvl(nom, ''), nvl(prenom, '')))"
    )
    matches_df = filter_active(clients).filter(
        searchable_text.contains(lower(strip(lit(text))))
    )
    return matches_df.select("client_id", "nom", "prenom")


def find_unscored_clients(
    clients: DataFrame, predictions: DataFrame, regions: DataFrame
) -> DataFrame:
    """Return active clients in known regions who have no predictions."""
    scored_ids_df = predictions.select("client_id").distinct()
    unscored_df = with_region(filter_active(clients), regions, "inner").join(
        scored_ids_df, "client_id", "left_anti"
    )
    return unscored_df.select("client_id", "age", "sexe", "nom_region")


def get_top_by_bmi(
    clients: DataFrame, regions: DataFrame, max_rank: int = 5
) -> DataFrame:
    """Return active clients ranked up to ``max_rank`` by BMI, including ties.

    Clients in unknown regions count towards the ranking but are excluded from the result.
    """
    ranked_df = with_region(
        top_with_ties(filter_active(clients), "imc", max_rank), regions, "inner"
    )
    return ranked_df.select("client_id", "age", "sexe", "imc", "rang", "nom_region")


def build_client_report(
    clients: DataFrame, regions: DataFrame, client_ids: Iterable[int] | None = None
) -> DataFrame:
    """Format active clients for display. Deleted or unknown ids in ``client_ids`` are ignored."""
    return with_region_or_id(
        filter_by_client_ids(filter_active(clients), client_ids), regions
    ).select(
        "client_id",
        "age",
        capitalize("sexe").alias("sexe"),
        col("imc").cast("decimal(5,1)"),
        "enfants",
        when(col("fumeur"), "Oui").otherwise("Non").alias("fumeur"),
        capitalize("nom_region").alias("region"),
        coalesce("email", lit("")).alias("email"),
    )
