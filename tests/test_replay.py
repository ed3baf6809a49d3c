"""Compare a full API call log replay with a sequential pure-Python reference implementation."""

import random

import pytest

from riskloom import domain
from riskloom.plans import scoring
from riskloom.portfolio.rules import CLIENT_FIELD_RULES
from tests.results import assert_same_rows, collect_dicts
from tests.rows import (
    make_api_call,
    make_client,
    make_contract,
    june_timestamp,
    make_person_call,
    prediction,
    read_stored_rows,
    update,
    write_tables,
)
from tests.test_underwriting import compute_fingerprint


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """Write synthetic calls that often target clients and contracts created or deleted by other calls."""
    rng, calls = random.Random(1), []
    for call_id in range(400):
        client_id = rng.choice([1, 1, *range(1, 30)])
        contract_id = rng.randrange(1, 40)
        terms = {"type_couverture": "basique", "date_debut": june_timestamp(0).date()}
        candidates = [
            make_person_call(call_id, "creer_client", age=rng.choice([30, 30, 5])),
            update(call_id, client_id, age=rng.choice([50, 60, 5])),
            make_api_call(call_id, "supprimer_client", client_id=client_id + 1),
            make_api_call(
                call_id,
                "creer_contrat",
                client_id=client_id,
                prime_mensuelle=call_id % 9,
                **terms,
            ),
            make_api_call(
                call_id,
                "modifier_prime",
                contrat_id=contract_id,
                prime_mensuelle=call_id % 7,
            ),
            make_api_call(
                call_id, "modifier_statut", contrat_id=contract_id, statut="suspendu"
            ),
            make_api_call(
                call_id,
                "resilier",
                contrat_id=contract_id,
                client_id=rng.choice([1, client_id]),
            ),
            make_person_call(
                call_id, "scorer", client_id=client_id, age=rng.choice([40, 40, 41, 5])
            ),
        ]
        [call] = rng.choices(candidates, [2, 3, 1, 7, 3, 1, 2, 8])
        calls.append({**call, "date_appel": june_timestamp(rng.randrange(100))})
    return write_tables(
        tmp_path_factory.mktemp("log"),
        assures=[
            make_client(1),
            make_client(2),
            make_client(3, date_suppression=june_timestamp(-9)),
        ],
        contrats=[make_contract(1, 1), make_contract(2, 3)],
        predictions=[prediction(1, 1)],
        appels_api=[*calls, *calls[:50]],
    )


def replay_sequentially(data_dir):
    clients = {row["client_id"]: row for row in read_stored_rows(data_dir, "assures")}
    contracts = {
        row["contrat_id"]: row for row in read_stored_rows(data_dir, "contrats")
    }
    predictions = [
        (r["client_id"], r["version_modele"])
        for r in read_stored_rows(data_dir, "predictions")
    ]
    calls = {
        (r["date_appel"], r["appel_id"]): r
        for r in read_stored_rows(data_dir, "appels_api")
    }
    for (called_at, _), row in sorted(calls.items()):
        client = clients.get(row["client_id"])
        contract = contracts.get(row["contrat_id"])
        is_active = client and not client["date_suppression"]
        match row["operation"]:
            case "creer_client" if compute_fingerprint(row):
                fields = {name: row[name] for name in CLIENT_FIELD_RULES}
                fields |= {
                    "client_id": len(clients) + 1,
                    "a_un_compte": bool(row["a_un_compte"]),
                }
                clients[len(clients) + 1] = dict.fromkeys(clients[1]) | fields
                clients[len(clients)]["date_creation"] = called_at
            case "modifier_client" if client and row["age"] >= 18:
                client.update(age=row["age"], date_modification=called_at)
            case "supprimer_client" if client:
                client["date_suppression"] = called_at
            case "creer_contrat" if is_active and row["prime_mensuelle"] > 0:
                contracts[len(contracts) + 1] = {**row, "statut": "actif"}
            case "modifier_prime" if contract and row["prime_mensuelle"] > 0:
                contract["prime_mensuelle"] = row["prime_mensuelle"]
            case "modifier_statut" if (
                contract and row["statut"] in domain.CONTRACT_STATUSES
            ):
                contract["statut"] = row["statut"]
            case "resilier" if contract and contract["client_id"] == row["client_id"]:
                contract["statut"] = "resilie"
            case "scorer" if is_active and compute_fingerprint(row):
                if dict(predictions).get(row["client_id"]) != compute_fingerprint(row):
                    predictions.append((row["client_id"], compute_fingerprint(row)))

    for client_id, client in clients.items():
        client_contracts = {
            key: row for key, row in contracts.items() if row["client_id"] == client_id
        }
        prediction_ids = [
            key
            for key, (owner_id, _) in enumerate(predictions, 1)
            if owner_id == client_id
        ]
        active_contracts = (
            row for row in client_contracts.values() if row["statut"] == "actif"
        )
        yield client | {
            "nb_contrats": len(client_contracts),
            "dernier_contrat_id": max(client_contracts, default=None),
            "prime_active": sum(row["prime_mensuelle"] for row in active_contracts),
            "nb_predictions": len(prediction_ids),
            "derniere_prediction_id": max(prediction_ids, default=None),
            "version_modele": dict(predictions).get(client_id),
        }


def test_replay_matches_sequential_reference(
    spark, data_dir, registry_dir, warehouse, fail_once
):
    def replay():
        return collect_dicts(
            scoring.replay_call_log(spark, data_dir, warehouse.root, registry_dir)
        )

    fail_once("contrats")
    with pytest.raises(OSError):
        replay()
    assert list(map(warehouse.count, ("assures", "contrats", "predictions"))) == [
        3,
        2,
        1,
    ]

    expected = list(replay_sequentially(data_dir))
    assert sum(row["nb_contrats"] and row["nb_predictions"] > 0 for row in expected) > 5
    for _ in range(2):
        assert_same_rows(replay(), expected)
