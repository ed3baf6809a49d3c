"""Tests for purging and exporting personal data. All names and contact details are synthetic."""

import json
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from riskloom.plans import changes, privacy, streams
from riskloom.portfolio import portability
from riskloom.portfolio.privacy import LOGINS_TO_REVOKE_TABLE, list_paths_to_erase
from tests.results import assert_same_rows, collect_dicts, values
from tests.rows import (
    make_api_call,
    make_client,
    make_contract,
    june_timestamp,
    make_person_call,
    read_stored_rows,
    update,
)

A_YEAR_LATER = june_timestamp(365 * 24 * 60)


def get_purged_ids(df):
    return values(df.filter("anonymise"), "client_id")


def test_purge_records_logins_to_revoke_and_is_idempotent(spark, edge_dir, warehouse):
    assert get_purged_ids(
        privacy.purge_deleted_clients(spark, edge_dir, warehouse.root)
    ) == [211, 213]
    assert (
        get_purged_ids(privacy.purge_deleted_clients(spark, edge_dir, warehouse.root))
        == []
    )
    assert values(warehouse.read(LOGINS_TO_REVOKE_TABLE), "client_id") == [211]
    assert "anonymise" not in warehouse.read("assures").columns


def test_dry_run_and_retention_period(spark, edge_dir, warehouse):
    dry_run_df = privacy.purge_deleted_clients(
        spark, edge_dir, warehouse.root, months=1, dry_run=True
    )
    assert get_purged_ids(dry_run_df) == [210, 211, 213]
    assert_same_rows(
        collect_dicts(warehouse.read("assures")), read_stored_rows(edge_dir, "assures")
    )
    assert values(
        privacy.purge_candidates(spark, edge_dir, months=12), "client_id"
    ) == [213]


def test_current_files_contain_no_purged_pii_after_replay(spark, tables, warehouse):
    calls = [
        make_person_call(1, "creer_client", nom="Secretname"),
        update(2, 1, email="secret@mail.example"),
        update(3, 1, prenom="Secretfirst", age=5),
        make_api_call(4, "supprimer_client", client_id=1),
    ]
    data_dir = tables(appels_api=calls)
    jobs = [changes.create_clients, changes.apply_client_changes]
    for job in jobs:
        job(spark, data_dir, warehouse.root)
    assert get_purged_ids(
        privacy.purge_deleted_clients(spark, data_dir, warehouse.root, A_YEAR_LATER)
    )
    for job in jobs:
        job(spark, data_dir, warehouse.root)

    for table in warehouse.tables():
        for file in warehouse.read(table).inputFiles():
            assert "secret" not in str(pq.read_table(file).to_pylist()).lower()


def test_all_files_with_purged_pii_are_listed_for_erasure(spark, tables, warehouse):
    calls = [
        make_person_call(1, "creer_client", nom="Secretname"),
        update(2, 1, email="secret@mail.example"),
        make_api_call(3, "supprimer_client", client_id=1),
    ]
    data_dir = tables(appels_api=calls)
    changes.create_clients(spark, data_dir, warehouse.root)
    streams.stream_client_changes(spark, data_dir, warehouse.root)
    privacy.purge_deleted_clients(spark, data_dir, warehouse.root, A_YEAR_LATER)

    def read_content(file):
        return (
            pq.read_table(file).to_pylist()
            if file.suffix == ".parquet"
            else file.read_bytes()
        )

    paths_to_erase = [
        Path(path.removeprefix("file:")) for path in list_paths_to_erase(warehouse)
    ]
    files = filter(Path.is_file, Path(warehouse.root.removeprefix("file:")).rglob("*"))
    pii_files = [file for file in files if "secret" in str(read_content(file)).lower()]
    assert pii_files and all(
        any(map(file.is_relative_to, paths_to_erase)) for file in pii_files
    )


def test_hard_delete_clears_names_from_signup_records(spark, tables, warehouse):
    calls = [
        make_person_call(n, "creer_client", nom="Quillon", region_id=n) for n in (1, 3)
    ]
    data_dir = tables(appels_api=calls)
    changes.create_clients(spark, data_dir, warehouse.root)
    changes.cascade_region_delete(spark, data_dir, warehouse.root, "northwest")
    outcomes_df = changes.create_clients(spark, data_dir, warehouse.root)
    assert values(outcomes_df, "appel_id", "nom") == [(1, "Quillon"), (3, None)]
    assert warehouse.count("assures") == 1


@pytest.fixture
def exported(spark, tables, tmp_path):
    """Provide a helper that exports rows and returns a reader for a client's document bytes."""

    def read_document(client_id, file_format):
        directories = (
            str(tmp_path / "export"),
            str(tmp_path / f"{file_format}{client_id}"),
        )
        path = portability.export_document(
            spark, directories[0], client_id, file_format, directories[1]
        )
        return Path(path).read_bytes()

    def export(**rows_by_table):
        privacy.export_personal_data(
            spark, tables(**rows_by_table), str(tmp_path / "export")
        )
        return read_document

    return export


def test_exports_are_complete_and_isolated_per_client(exported):
    profile = {"age": 33, "sexe": "femme", "imc": 27.5, "enfants": 2, "fumeur": True}
    contacts = {"email": "", "telephone": ' 0,"1"\n2 '}
    terms = {"type_couverture": "famille", "date_debut": date(2025, 1, 2)}
    other_clients = [make_client(2), make_client(3, a_un_compte=False)]
    read_document = exported(
        assures=[make_client(1, region_id=9, **profile, **contacts), *other_clients],
        contrats=[
            make_contract(9, 1, statut="expire", prime_mensuelle=-120, **terms),
            make_contract(4, 1, statut="actif", prime_mensuelle=10.05, **terms),
            make_contract(5, 3),
        ],
    )

    assert read_document(1, "csv") == (
        b"Mes informations\r\nage,sexe,imc,enfants,fumeur,region,email,telephone\r\n"
        b'33,femme,27.5,2,True,9,," 0,""1""\n2 "\r\n\r\n'
        b"Mon contrat\r\ntype_couverture,statut,prime_mensuelle,prime_annuelle,date_debut\r\n"
        b"famille,actif,10.05,120.6,2025-01-02\r\nfamille,expire,-120.0,-1440.0,2025-01-02\r\n"
    )
    document = json.loads(read_document(1, "json"))
    assert document["mes_informations"] == {**profile, "region": "9", **contacts}
    assert [contract["prime_annuelle"] for contract in document["mon_contrat"]] == [
        120.6,
        -1_440,
    ]
    assert json.loads(read_document(2, "json"))["mon_contrat"] == []
    assert read_document(2, "csv").count(b"\r\n") == 6
    with pytest.raises(LookupError):
        read_document(3, "json")


def test_client_with_many_contracts_exports_as_single_document(exported, as_if_large):
    contracts = [make_contract(n, 1, prime_mensuelle=n) for n in range(50_001, 0, -1)]
    document = json.loads(
        exported(assures=[make_client(1)], contrats=contracts)(1, "json")
    )
    assert [
        contract["prime_mensuelle"] for contract in document["mon_contrat"]
    ] == list(range(1, 50_002))
