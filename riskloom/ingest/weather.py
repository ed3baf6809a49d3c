"""Parse raw weather API responses into typed readings, store their history and build reports.

A valid reading is a response with HTTP 200, a known region and well-formed JSON whose measures
are numbers, quoted or not, that are in range after rounding to two decimal places.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    expr,
    from_json,
    isnotnull,
    lit,
    struct,
    when,
)

from riskloom.functions import dates
from riskloom.functions.numbers import SCIENTIFIC_PATTERN, parse_number
from riskloom.functions.text import capitalize
from riskloom.ingest.reports import LoadReport, NothingToLoad, report_load
from riskloom.operators.joins import broadcast_if_small
from riskloom.operators.ordering import descending, with_unique_id
from riskloom.operators.selection import MAX_PAGE_SIZE, last_per_key, paginate
from riskloom.operators.sizing import with_pushdown_barrier
from riskloom.operators.validation import filter_accepted, first_failed_rule, rejected
from riskloom.sources.landing import LandingZone
from riskloom.sources.warehouse import Warehouse, WriteResult
from riskloom.sources.workspace import materialize

HISTORY_TABLE = "donnees_meteo"
QUARANTINE = "meteo_rejets"

# Valid ranges in degrees Celsius, percent and millimetres per hour.
MEASURE_RULES = {
    "temperature_moy": "temperature_moy BETWEEN -50 AND 60",
    "humidite_moy": "humidite_moy BETWEEN 0 AND 100",
    "precipitations": "precipitations >= 0",
}
MEASURES = tuple(MEASURE_RULES)
READING_COLUMNS = ("reponse_id", "region_id", *MEASURES, "saison", "date_collecte")

_RESPONSE_RULES = {
    "http": "statut_http = 200",
    "region": "region_id IS NOT NULL",
    # A malformed body could close the envelope itself, but would then fail the array length check.
    "json": "complete AND json_array_length('[' || donnees || ']') = 1",
    **MEASURE_RULES,
}
_ENVELOPE_SCHEMA = """
    body struct<main struct<temp variant, humidity variant>, rain struct<`1h` variant>>,
    complete boolean"""
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def validate_responses(responses_df: DataFrame, regions: DataFrame) -> DataFrame:
    """Add the parsed reading columns and ``motif``, the rejection reason for invalid responses."""
    # The parser stops at the end of the first value. A sentinel field after the body is reached
    # only if the body is not truncated and has no trailing content.
    envelope = concat(lit('{"body":'), "donnees", lit(',"complete":true}'))
    parsed_df = with_pushdown_barrier(
        responses_df,
        "parsed",
        from_json(envelope, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS),
    )
    # The variant type preserves a number's original digits, so it is rounded once, as a decimal.
    raw_measures_df = parsed_df.selectExpr(
        "*",
        "string(parsed.body.main.temp) AS temperature_moy",
        "string(parsed.body.main.humidity) AS humidite_moy",
        "coalesce(string(parsed.body.rain.`1h`), '0') AS precipitations",
    )
    measure_columns = (
        parse_number(col(name), SCIENTIFIC_PATTERN, "decimal(5,2)").alias(name)
        for name in MEASURES
    )
    return (
        with_pushdown_barrier(raw_measures_df, "measures", struct(*measure_columns))
        .select(*responses_df.columns, "parsed.complete", "measures.*")
        .join(broadcast_if_small(regions), "nom_region", "left")
        .withColumns(
            {
                "saison": dates.season(col("date_collecte")),
                "motif": first_failed_rule(_RESPONSE_RULES),
            }
        )
        .drop("complete")
    )


def extract_readings(responses_df: DataFrame, regions: DataFrame) -> DataFrame:
    """Return the valid readings with ``nom_region``, without deduplicating responses."""
    validated_df = validate_responses(
        responses_df.filter(_RESPONSE_RULES["http"]), regions
    )
    return filter_accepted(validated_df).select("nom_region", *READING_COLUMNS)


def store_readings(
    warehouse: Warehouse, responses_df: DataFrame, regions: DataFrame
) -> tuple[WriteResult, WriteResult]:
    """Append new responses to the history or quarantine table and return both write results."""
    # Only quarantined rows need the raw body, so null it for valid readings to avoid shuffling it.
    validated_df = validate_responses(responses_df, regions).withColumn(
        "donnees", when(isnotnull("motif"), col("donnees"))
    )
    with warehouse.transaction():
        deduplicated_df = validated_df.dropDuplicates(["reponse_id"])
        new_df = materialize(
            warehouse.unseen(deduplicated_df, "reponse_id", HISTORY_TABLE, QUARANTINE)
        )
        with_ids_df = with_unique_id(
            filter_accepted(new_df), "meteo_id", start=warehouse.next_id(HISTORY_TABLE)
        )
        return (
            warehouse.append(HISTORY_TABLE, with_ids_df),
            warehouse.append(
                QUARANTINE, rejected(new_df).select(*responses_df.columns, "motif")
            ),
        )


def load_responses(
    warehouse: Warehouse, responses_df: DataFrame, regions: DataFrame
) -> LoadReport:
    """Write a batch of responses to the landing zone and load it, raising if none is valid."""
    landed_df = LandingZone(warehouse.spark, warehouse.root, "meteo_brute").land(
        responses_df
    )
    history_result, quarantine_result = store_readings(warehouse, landed_df, regions)
    if not history_result.count and extract_readings(landed_df, regions).isEmpty():
        raise NothingToLoad(f"No weather answer is usable; see the table {QUARANTINE}.")
    return report_load(
        warehouse, HISTORY_TABLE, history_result.count, quarantine_result.count
    )


def build_run_report(responses_df: DataFrame, regions: DataFrame) -> DataFrame:
    """Count distinct responses per collection run: total, valid, and rejected by reason."""
    reason = col("motif")
    return (
        validate_responses(responses_df, regions)
        .select("collecte_id", "reponse_id", "date_collecte", "motif")
        .distinct()
        .groupBy("collecte_id")
        .agg(
            F.min("date_collecte").alias("debut"),
            count("*").alias("nb_reponses"),
            count_if(reason.isNull()).alias("nb_chargees"),
            count_if(reason == "http").alias("nb_erreurs_http"),
            count_if(reason == "region").alias("nb_regions_inconnues"),
            count_if(~reason.isin("http", "region")).alias("nb_donnees_invalides"),
        )
        .withColumn("echec", col("nb_chargees") == 0)
    )


def get_latest_readings(
    readings_df: DataFrame, region: str | None = None, season: str | None = None
) -> DataFrame:
    """Return the latest reading for each region after applying the filters."""
    filtered_df = _filter_readings(readings_df, region, season)
    latest_df = last_per_key(
        filtered_df, ["region_id"], ["date_collecte", "reponse_id"]
    )
    return latest_df.select(
        "region_id", "nom_region", "reponse_id", *READING_COLUMNS[2:]
    )


def get_history_page(
    readings_df: DataFrame,
    region: str | None = None,
    season: str | None = None,
    offset: int = 0,
    page_size: int = MAX_PAGE_SIZE,
) -> DataFrame:
    """Return one page of distinct readings matching the filters, newest first."""
    filtered_df = (
        _filter_readings(readings_df, region, season)
        .select(*READING_COLUMNS)
        .distinct()
    )
    negated_epoch_seconds = expr(
        "CAST(TIMESTAMP_NTZ '1970-01-01' - date_collecte AS decimal(18,6))"
    )
    page_df = paginate(
        filtered_df,
        [negated_epoch_seconds, descending("reponse_id")],
        offset,
        page_size,
    )
    return page_df.withColumn("rang", col("rang").cast("int"))


def _filter_readings(
    readings_df: DataFrame, region: str | None, season: str | None
) -> DataFrame:
    for column, value in (("nom_region", region), ("saison", season)):
        if value is not None:
            readings_df = readings_df.filter(col(column) == value)
    return readings_df


def build_weather_report(readings_df: DataFrame) -> DataFrame:
    """Format distinct readings with capitalised labels, one decimal and the collection date."""
    return readings_df.distinct().select(
        "reponse_id",
        capitalize("nom_region").alias("region"),
        capitalize("saison").alias("saison"),
        *(col(name).cast("decimal(5,1)") for name in MEASURES),
        col("date_collecte").cast("date").alias("jour_collecte"),
    )
