"""Tests for portfolio report options and the data written by portfolio update jobs."""

import pytest

from riskloom.plans import changes, portfolio, quality
from riskloom.plans import weather as weather_jobs
from riskloom.portfolio.changes import QUARANTINE_TABLE
from riskloom.portfolio.quality import find_orphaned_foreign_keys
from riskloom.schemas import PORTFOLIO_TABLES, PRIMARY_KEYS
from tests.edge_cases import EDGE_CASES
from tests.results import assert_same_rows, collect_dicts, values
from tests.rows import (
    make_client,
    make_contract,
    june_timestamp,
    make_person_call,
    prediction,
    read_stored_rows,
    update,
)


@pytest.fixture
def small_portfolio(tables):
    categories = {1: "faible", 2: "critique", 4: "other", 5: "faible"}
    return tables(
        assures=[
            *(
                make_client(client_id, a_un_compte=client_id != 2)
                for client_id in range(1, 6)
            ),
            make_client(6, date_suppression=june_timestamp(0)),
        ],
        predictions=[
            prediction(n, n, categorie_risque=label) for n, label in categories.items()
        ],
        contrats=[
            make_contract(1, 1, statut="expire"),
            make_contract(2, 1),
            make_contract(3, 2),
            make_contract(4, 6),
        ],
    )


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({"order": "risk_desc"}, [2, 1, 5, 4, 3]),
        ({"order": "risk_asc"}, [4, 1, 5, 2, 3]),
        ({"order": "id_desc", "has_account": True}, [5, 4, 3, 1]),
        ({"order": "id_asc", "has_active_contract": False}, [1, 3, 4, 5]),
    ],
)
def test_directory_sorting_and_filtering(spark, small_portfolio, options, expected):
    directory_df = portfolio.client_directory(spark, small_portfolio, **options)
    assert values(directory_df, "rang", "client_id") == list(enumerate(expected, 1))


def test_directory_rejects_unknown_sort_order(spark, small_portfolio):
    with pytest.raises(ValueError, match="risk_desc"):
        portfolio.client_directory(spark, small_portfolio, order="name")


@pytest.mark.parametrize("report", [portfolio.client_files, portfolio.client_report])
def test_reports_exclude_deleted_and_unknown_clients(spark, small_portfolio, report):
    assert set(values(report(spark, small_portfolio, [1, 6, 99]), "client_id")) == {1}
    assert collect_dicts(report(spark, small_portfolio, [])) == []


def test_client_pagination_and_search(spark, small_portfolio):
    def get_client_ids(**options):
        return values(
            portfolio.active_clients_page(spark, small_portfolio, **options),
            "client_id",
        )

    assert (get_client_ids(offset=0, size=3), get_client_ids(offset=3, size=3)) == (
        [1, 2, 3],
        [4, 5],
    )
    assert get_client_ids(offset=3, active_only=False) == [4, 5, 6]
    for query, expected_count in {"": 5, "3 QUILLON b": 1, "%": 0, "q.": 0}.items():
        assert (
            portfolio.search_clients(spark, small_portfolio, query).count()
            == expected_count
        )


def test_contract_report_filtering_and_pagination(spark, small_portfolio):
    def get_contract_ids(**options):
        return values(
            portfolio.contract_report(spark, small_portfolio, **options), "contrat_id"
        )

    assert (get_contract_ids(client_id=1), get_contract_ids(offset=1, size=2)) == (
        [1, 2],
        [2, 3],
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (changes.create_clients, "assures"),
        (changes.create_contracts, "contrats"),
        (changes.apply_client_changes, "assures"),
        (changes.apply_contract_changes, "contrats"),
        (changes.refresh_contract_premiums, "contrats"),
    ],
)
def test_jobs_are_atomic_and_idempotent(
    spark, edge_dir, warehouse, fail_once, job, table
):
    original_rows = read_stored_rows(edge_dir, table)
    fail_once(table)
    with pytest.raises(OSError):
        job(spark, edge_dir, warehouse.root)
    assert set(warehouse.tables()) == set(PORTFOLIO_TABLES)
    assert_same_rows(collect_dicts(warehouse.read(table)), original_rows)

    job(spark, edge_dir, warehouse.root)
    snapshot = {
        name: collect_dicts(warehouse.read(name)) for name in warehouse.tables()
    }
    assert any(row not in original_rows for row in snapshot[table])
    job(spark, edge_dir, warehouse.root)
    for name, rows in snapshot.items():
        assert_same_rows(collect_dicts(warehouse.read(name)), rows)


def test_id_sequence_continues_across_runs(spark, tables, warehouse):
    first_batch_dir = tables(
        assures=[make_client(7)],
        appels_api=[make_person_call(2, "creer_client", nom="a")],
    )
    second_batch = [
        make_person_call(1, "creer_client", nom="b"),
        make_person_call(2, "creer_client", nom="a"),
    ]
    changes.create_clients(spark, first_batch_dir, warehouse.root)
    changes.create_clients(spark, tables(appels_api=second_batch), warehouse.root)
    names = values(warehouse.read("assures"), "client_id", "nom")
    assert names == [(7, "Quillon"), (8, "A"), (9, "B")]


def test_late_arriving_update_sets_only_fields_without_newer_updates(
    spark, tables, warehouse
):
    newer_dir = tables(
        assures=[make_client(1)], appels_api=[update(1, 1, minute=9, nom=None, age=50)]
    )
    older_dir = tables(appels_api=[update(2, 1, minute=3, nom="Late", enfants=4)])
    changes.apply_client_changes(spark, newer_dir, warehouse.root)
    merged_df = changes.apply_client_changes(spark, older_dir, warehouse.root)
    assert values(merged_df, "nom", "age", "enfants", "date_modification") == [
        (None, 50, 4, june_timestamp(9))
    ]


def test_rejected_changes_are_quarantined_with_reason(spark, edge_dir, warehouse):
    changes.apply_client_changes(spark, edge_dir, warehouse.root)
    changes.apply_contract_changes(spark, edge_dir, warehouse.root)
    assert dict(values(warehouse.read(QUARANTINE_TABLE), "appel_id", "motif")) == {
        22: "age",
        25: "region_id",
        27: "client",
        28: "client",
        52: "titulaire",
        53: "titulaire",
        55: "prime_mensuelle",
        57: "type_couverture",
        58: "statut",
        59: "contrat",
    }


def test_refresh_updates_only_premium_and_its_timestamp(spark, tables, warehouse):
    data_dir = tables(
        assures=[make_client(1)],
        predictions=[prediction(1, 1)],
        contrats=[make_contract(1, 1)],
    )
    changes.refresh_contract_premiums(
        spark, data_dir, warehouse.root, run_time=june_timestamp(30)
    )
    [original] = read_stored_rows(data_dir, "contrats")
    expected = {
        **original,
        "prime_mensuelle": 1_125,
        "date_maj_prime": june_timestamp(30),
    }
    assert collect_dicts(warehouse.read("contrats")) == [expected]


def test_cascade_delete_is_atomic_and_matches_its_report(
    spark, edge_dir, warehouse, fail_once
):
    def get_ids_and_orphans():
        table_names = [*PORTFOLIO_TABLES, "donnees_meteo"]
        dfs = {name: warehouse.read(name) for name in table_names}
        ids = {
            (name, key)
            for name in table_names
            for key in values(dfs[name], PRIMARY_KEYS[name])
        }
        return ids, values(find_orphaned_foreign_keys(dfs), "controle", "valeur", "nb")

    weather_jobs.load_weather(spark, edge_dir, warehouse.root)
    fail_once("contrats")
    with pytest.raises(ValueError, match="Name the region"):
        changes.cascade_region_delete(spark, edge_dir, warehouse.root)
    with pytest.raises(OSError):
        changes.cascade_region_delete(spark, edge_dir, warehouse.root, "northwest")
    ids, orphans = get_ids_and_orphans()
    assert warehouse.count("assures") == len(EDGE_CASES["assures"])

    report_df = changes.cascade_region_delete(
        spark, edge_dir, warehouse.root, "northwest"
    )
    deleted_ids = values(report_df, "nom_table", "cle")
    assert {table for table, _ in deleted_ids} == {*PORTFOLIO_TABLES, "donnees_meteo"}
    assert get_ids_and_orphans() == (ids - set(deleted_ids), orphans)


def test_reports_and_audits_read_from_warehouse(spark, edge_dir, warehouse):
    outcomes_df = changes.create_clients(spark, edge_dir, warehouse.root)
    created_count = outcomes_df.filter("motif IS NULL").count()
    weather_jobs.load_weather(spark, edge_dir, warehouse.root)
    counts_df = quality.table_row_counts(spark, warehouse.root, ("articles", "assures"))
    assert values(counts_df, "nb") == [None, len(EDGE_CASES["assures"]) + created_count]

    audited_tables = ("regions", "donnees_meteo")
    assert (
        collect_dicts(
            quality.constraint_violations(spark, warehouse.root, tables=audited_tables)
        )
        == []
    )
    violations_df = quality.constraint_violations(spark, edge_dir, warehouse.root)
    assert warehouse.count("violations") == violations_df.count() > 0
