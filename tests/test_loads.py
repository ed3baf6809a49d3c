"""Tests for inserts, rejected records and reporting in the weather, health and client loads."""

from datetime import datetime, timedelta

import pytest
from riskloom.ingest import weather
from riskloom.plans import weather as weather_jobs
from riskloom.sources.tables import read_tables
from tests.results import values
from tests.rows import (
    REGIONS,
    make_weather_response,
    june_timestamp,
    make_weather_payload,
)

CSV_HEADER = "age,sex,bmi,children,smoker,region,charges"


def load_weather(spark, warehouse, data_dir):
    return weather.load_responses(
        warehouse, *read_tables(spark, data_dir, "meteo_brute", "regions")
    )


def test_json_payload_with_trailing_content_is_quarantined(spark, tables, warehouse):
    # Synthetic malformed responses; only the empty suffix leaves the payload valid.
    suffixes = ["", ',"x":1', ',"complete":true} junk', ",1", "] junk", "{}"]
    responses = [
        make_weather_response(n, donnees=make_weather_payload() + suffix)
        for n, suffix in enumerate(suffixes)
    ]
    assert load_weather(spark, warehouse, tables(meteo_brute=responses)).inserted == 1
    assert values(warehouse.read(weather.QUARANTINE), "motif") == 5 * ["json"]


def test_weather_load_is_idempotent(spark, tables, warehouse):
    data_dir = tables(meteo_brute=[make_weather_response(1)])
    assert [load_weather(spark, warehouse, data_dir).inserted for _ in range(2)] == [
        1,
        0,
    ]


def test_weather_filters_apply_before_selecting_latest_record(spark, tables):
    responses = [
        make_weather_response(1),
        make_weather_response(2, date_collecte=june_timestamp(0)),
        make_weather_response(3, nom_region="northeast"),
    ]
    data_dir = tables(meteo_brute=responses)

    def get_latest_ids(**filters):
        return values(
            weather_jobs.latest_weather(spark, data_dir, **filters), "reponse_id"
        )

    assert (
        get_latest_ids(),
        get_latest_ids(season="hiver"),
        get_latest_ids(region="southeast"),
    ) == ([2, 3], [1, 3], [2])
    unfiltered_df = weather_jobs.weather_history_page(
        spark, data_dir, None, None, offset=1, size=5
    )
    assert values(unfiltered_df, "rang", "reponse_id") == [(2, 3), (3, 1)]


def test_deep_history_pagination_preserves_order_across_dst(spark, tables, as_if_large):
    start_time = datetime(2025, 3, 9, 1)
    responses = [
        make_weather_response(-n, date_collecte=start_time + timedelta(seconds=8.5 * n))
        for n in range(1_900)
    ]
    data_dir = tables(meteo_brute=responses)
    page_df = weather_jobs.weather_history_page(
        spark, data_dir, season=None, offset=1_000
    )
    assert values(page_df, "rang", "reponse_id") == [
        (n, n - 1_900) for n in range(1_001, 1_101)
    ]
