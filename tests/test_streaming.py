"""Tests for streaming jobs under restarts, replayed micro-batches, and late or duplicate records."""

import os
import random
import shutil
import time
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from riskloom.ingest import weather
from riskloom.plans import changes, streams
from riskloom.sources.landing import LandingZone
from riskloom.sources.tables import read_table
from riskloom.streaming import loads
from tests import plain_news
from tests.edge_cases import API_CALLS
from tests.results import assert_same_rows, collect_dicts, values
from tests.rows import (
    make_weather_response,
    make_dataframe,
    june_timestamp,
    make_person_call,
    prediction,
    make_raw_article,
    read_stored_rows,
)


@pytest.fixture
def land(spark, warehouse):
    return lambda table, rows: LandingZone(spark, warehouse.root, table).land(
        make_dataframe(spark, table, rows)
    )


def delete_last_batch_commit(warehouse):
    """Simulate a crash after a batch is written but before Spark commits it to the checkpoint."""
    [commits_dir] = Path(warehouse.root.removeprefix("file:")).glob(
        "checkpoints/*/commits"
    )
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for file in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        file.unlink(missing_ok=True)


def test_article_backfill_recovers_from_failure(
    spark, sample_dir, warehouse, fail_once
):
    fail_once("articles", nth=2)
    with pytest.raises(StreamingQueryException):
        streams.stream_article_load(spark, sample_dir, warehouse.root)
    stored_rows = collect_dicts(
        streams.stream_article_load(spark, sample_dir, warehouse.root)
    )
    assert_same_rows(
        stored_rows,
        plain_news.deduplicate_articles(read_stored_rows(sample_dir, "articles_bruts")),
    )
    assert values(warehouse.read("articles"), "article_id") == list(
        range(1, len(stored_rows) + 1)
    )
    assert (
        len({Path(file).parent for file in warehouse.read("articles").inputFiles()})
        == 3
    )


def test_late_duplicate_does_not_overwrite_article(spark, empty_dir, warehouse, land):
    land(
        "articles_bruts",
        [make_raw_article(1, url_source="u", date_collecte=june_timestamp(0))],
    )
    streams.stream_article_load(spark, empty_dir, warehouse.root)
    delete_last_batch_commit(warehouse)
    land("articles_bruts", [make_raw_article(2, url_source=" u"), make_raw_article(3)])
    articles_df = streams.stream_article_load(spark, empty_dir, warehouse.root)
    assert values(articles_df, "brut_id") == [1, 3]


def test_weather_load_deduplicates_and_tolerates_invalid_batches(
    spark, empty_dir, warehouse, land, caplog
):
    caplog.set_level("INFO", "riskloom")
    for batch in (
        [make_weather_response(5, statut_http=500)],
        [make_weather_response(9)],
        [make_weather_response(9), make_weather_response(1)],
        None,
    ):
        if batch:
            land("meteo_brute", batch)
        history_df = streams.stream_weather_load(spark, empty_dir, warehouse.root)
    assert values(history_df, "reponse_id") == [1, 9]
    assert values(warehouse.read(weather.QUARANTINE), "reponse_id", "motif") == [
        (5, "http")
    ]
    reports = [
        record.args[0]
        for record in caplog.records
        if record.name.startswith("riskloom")
    ]
    assert [(report.inserted, report.rejected) for report in reports] == [
        (0, 1),
        (1, 0),
        (1, 0),
    ]


def test_stale_reading_does_not_overwrite_latest(spark, empty_dir, warehouse, land):
    land("meteo_brute", [make_weather_response(1, date_collecte=june_timestamp(0))])
    streams.stream_latest_weather(spark, empty_dir, warehouse.root)
    delete_last_batch_commit(warehouse)
    land(
        "meteo_brute",
        [make_weather_response(2), make_weather_response(3, nom_region="northeast")],
    )
    latest_df = streams.stream_latest_weather(spark, empty_dir, warehouse.root)
    assert values(latest_df, "reponse_id") == [1, 3]


def test_replayed_prediction_batch_is_not_double_counted(
    spark, empty_dir, warehouse, land
):
    land("predictions", [prediction(1, 1, cout_predit=100)])
    first_df = streams.stream_portfolio_kpis(spark, empty_dir, warehouse.root)
    delete_last_batch_commit(warehouse)
    land("predictions", [prediction(2, 1, cout_predit=200)])
    second_df = streams.stream_portfolio_kpis(spark, empty_dir, warehouse.root)
    assert values(first_df.union(second_df), "nb_moyen", "cout_moyen_predit") == [
        (1, 100),
        (2, 150),
    ]


def test_deleted_checkpoint_causes_no_data_loss(spark, empty_dir, warehouse, land):
    for response_id in (1, 2):
        land("meteo_brute", [make_weather_response(response_id)])
        history_df = streams.stream_weather_load(spark, empty_dir, warehouse.root)
        shutil.rmtree(Path(warehouse.root.removeprefix("file:"), "checkpoints"))
    assert values(history_df, "reponse_id") == [1, 2]


def test_file_with_old_modification_time_is_loaded(spark, empty_dir, warehouse, land):
    for response_id, age_in_days in ((1, 0), (2, 400)):
        written_at = time.time() - age_in_days * 86_400
        for file in land(
            "meteo_brute", [make_weather_response(response_id)]
        ).inputFiles():
            os.utime(file.removeprefix("file:"), (written_at, written_at))
        history_df = streams.stream_weather_load(spark, empty_dir, warehouse.root)
    assert values(history_df, "reponse_id") == [1, 2]


def test_out_of_order_client_changes_match_batch_job(spark, edge_dir, warehouse, land):
    shuffled = random.Random(5).sample(API_CALLS, len(API_CALLS))
    for batch in (shuffled[:40], shuffled[30:70], shuffled[60:] + shuffled[:10]):
        land("appels_api", batch)
        clients_df = streams.stream_client_changes(spark, edge_dir, warehouse.root)
        delete_last_batch_commit(warehouse)
    assert_same_rows(
        collect_dicts(clients_df),
        collect_dicts(changes.apply_client_changes(spark, edge_dir)),
    )


def test_redelivered_call_is_scored_once(
    spark, empty_dir, registry_dir, warehouse, land
):
    for call_ids in ([5, 5], [5, 1]):
        land(
            "appels_api", [make_person_call(call_id, "scorer") for call_id in call_ids]
        )
        responses_df = streams.stream_scoring(
            spark, empty_dir, warehouse.root, registry_dir
        )
    assert values(responses_df, "appel_id") == [1, 5]
    assert responses_df.drop("appel_id").distinct().count() == 1


def test_stream_with_trigger_interval_keeps_running(spark, empty_dir, warehouse, land):
    responses_df = LandingZone(spark, warehouse.root, "meteo_brute").stream(
        max_bytes_per_batch=1 << 20
    )
    regions_df = read_table(spark, empty_dir, "regions")
    query = loads.start_weather_load(
        warehouse, responses_df, regions_df, interval="100 milliseconds"
    )
    try:
        for response_id in (1, 2):
            land("meteo_brute", [make_weather_response(response_id)])
            query.processAllAvailable()
    finally:
        query.stop()
    assert values(warehouse.read(weather.HISTORY_TABLE), "reponse_id") == [1, 2]
