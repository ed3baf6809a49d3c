"""Test the scoring jobs against a row-by-row reference implementation in plain Python."""

import random
from decimal import ROUND_HALF_UP, Decimal
from functools import cache
from statistics import fmean

import numpy as np
import pytest

from riskloom import domain
from riskloom.models.registry import ModelNotDeployed, ModelRegistry
from riskloom.plans import portfolio, scoring, streams
from riskloom.sources.tables import read_tables
from riskloom.underwriting import requests
from riskloom.underwriting.scoring import (
    RESULT_COLUMNS,
    SCORING_QUARANTINE_TABLE,
    Underwriter,
    validate_inputs,
)
from tests.edge_cases import EDGE_CASES
from tests.plain_trees import load_saved_model
from tests.results import assert_same_rows, collect_by_key, collect_dicts, values
from tests.rows import (
    REGIONS,
    make_bill,
    make_client,
    june_timestamp,
    make_person_call,
    read_stored_rows,
    write_tables,
)


def round_half_up(number, places=2):
    return Decimal(str(number)).quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP)


def is_within_ranges(row, **ranges):
    return all(
        row[k] is not None and low <= row[k] <= high
        for k, (low, high) in ranges.items()
    )


def compute_fingerprint(person):
    """Return the fingerprint of a person's scoring inputs, or None if they are invalid."""
    valid_categories = person["sexe"] in domain.SEXES and person["region_id"] in REGIONS
    in_range = is_within_ranges(
        person, age=(18, 120), imc=(10, 80), enfants=(0, 10), fumeur=(0, 1)
    )
    if not (valid_categories and in_range):
        return None
    sex = domain.SEXES.index(person["sexe"])
    region = REGIONS[person["region_id"]]
    return "v1|{age}|{}|{imc}|{enfants}|{fumeur:d}|{}".format(sex, region, **person)


def read_sorted_calls(data_dir, operation):
    calls = {
        row["appel_id"]: row for row in read_stored_rows(data_dir, "appels_api")
    }.values()
    matching_calls = (row for row in calls if row["operation"] == operation)
    return sorted(matching_calls, key=lambda row: (row["date_appel"], row["appel_id"]))


@pytest.fixture(scope="module")
def offer(spark, registry_dir):
    """Return a function that computes selected offer fields, all None for a missing fingerprint."""
    registry = ModelRegistry(spark, registry_dir)
    cost_model, risk_model = (
        load_saved_model(registry, name) for name in ("cout", "risque")
    )

    @cache
    def compute_offer(fingerprint):
        _, age, sex, bmi, children, smoker, region = fingerprint.split("|")
        features = [float(field) for field in (age, bmi, children, sex, smoker)]
        region_flags = [
            region == name for name in ("northwest", "southeast", "southwest")
        ]
        cost = round_half_up(*cost_model([*features, *region_flags]))
        probabilities = 1 / (
            1 + np.exp(-2 * np.array(risk_model([*features, *region_flags])))
        )
        probabilities /= probabilities.sum()
        category = domain.RISK_CATEGORIES[probabilities.argmax()]
        premium = round_half_up(cost * domain.PREMIUM_COEFFICIENTS[category])
        return {
            "cout_predit": cost,
            "categorie_risque": category,
            "score_risque": round_half_up(probabilities.max(), 4),
            "coefficient": domain.PREMIUM_COEFFICIENTS[category],
            "decision": domain.DECISIONS[category],
            "prime": premium,
            "cout_mensuel": round_half_up(cost / 12),
            "prime_mensuelle": round_half_up(premium / 12),
            "marge": premium - cost,
        }

    return lambda fingerprint, columns: {
        c: fingerprint and compute_offer(fingerprint)[c] for c in columns
    }


@pytest.fixture(scope="module")
def busy_dir(spark, tmp_path_factory):
    """Write the edge-case tables with API calls skewed to one client and mostly repeated inputs."""
    rng = random.Random(3)
    scoring_calls = [
        make_person_call(
            i,
            "scorer",
            client_id=rng.choice([*10 * [2], 1, 3, 12, 100, 210, 999, None]),
            date_appel=june_timestamp(rng.randrange(40)),
            age=rng.choices([40, 41, 17, None], [80, 2, 2, 1])[0],
        )
        for i in range(300)
    ]
    forms = [
        {"client_id": 1},
        {"client_id": 1, "imc": None, "fumeur": None},
        {"client_id": 1, "poids": None},
        {"client_id": 210, "imc": 5},
        {"poids": 80.1, "taille": 200, "age": 64, "enfants": 5},
        {"poids": 300, "taille": 100},
        {"taille": 0},
        {"age": 65},
        {"enfants": 6},
    ]
    quote_calls = [
        make_person_call(1_000 + i, "simuler", **{"poids": 80, "taille": 175, **form})
        for i, form in enumerate(forms)
    ]
    calls = [*scoring_calls, *scoring_calls[:20], *quote_calls, *quote_calls]
    return write_tables(
        tmp_path_factory.mktemp("busy"), **{**EDGE_CASES, "appels_api": calls}
    )


@pytest.fixture(params=["small_sample_dir", "busy_dir"])
def data_dir(request):
    if request.param == "busy_dir":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)


def test_portfolio_scores_match_reference(
    spark, data_dir, registry_dir, warehouse, offer
):
    scored_df = scoring.score_portfolio(spark, data_dir, warehouse.root, registry_dir)
    active_clients = [
        row
        for row in read_stored_rows(data_dir, "assures")
        if row["date_suppression"] is None
    ]
    expected = [
        {
            "client_id": row["client_id"],
            "version_modele": fingerprint,
            **offer(fingerprint, scored_df.columns[2:]),
        }
        for row in active_clients
        if (fingerprint := compute_fingerprint(row))
    ]
    assert_same_rows(collect_dicts(scored_df), expected)
    assert warehouse.count(SCORING_QUARANTINE_TABLE) == len(active_clients) - len(
        expected
    )


def test_scoring_plan_has_no_python_udfs_or_shuffles(
    spark, edge_dir, registry_dir, capsys
):
    validated_df = validate_inputs(*read_tables(spark, edge_dir, "assures", "regions"))
    Underwriter(ModelRegistry(spark, registry_dir)).score(validated_df).explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "hashpartitioning" not in plan


def test_cost_overflowing_money_columns_is_quarantined(
    spark, tables, warehouse, two_trees
):
    groups = [
        {"smoker": "no", "charges": 2_000},
        {"smoker": "yes", "charges": 90_000_000},
    ]
    data_dir = tables(
        frais_medicaux=[make_bill(i, **groups[i % 2]) for i in range(100)],
        assures=[make_client(1, fumeur=False), make_client(2, fumeur=True)],
    )
    scored_df = scoring.score_portfolio(spark, data_dir, warehouse.root)
    assert values(scored_df, "client_id", "prime") == [(1, 2_400)]
    assert values(warehouse.read(SCORING_QUARANTINE_TABLE), "client_id", "motif") == [
        (2, "cout")
    ]


def test_mean_predicted_cost_is_close_to_mean_charges(spark, sample_dir, usable):
    scores = collect_dicts(scoring.score_portfolio(spark, sample_dir))
    bills = collect_dicts(usable)
    for smoker in (0, 1):
        group = [
            row for row in scores if row["version_modele"].split("|")[5] == str(smoker)
        ]
        predicted = [row["cout_predit"] for row in group]
        billed = [row["charges"] for row in bills if row["fumeur"] == smoker]
        assert fmean(predicted) == pytest.approx(fmean(billed), rel=0.15)


def test_request_scoring_matches_reference_and_is_idempotent(
    spark, data_dir, registry_dir, warehouse, offer
):
    predictions = read_stored_rows(data_dir, "predictions")
    predictions.sort(key=lambda row: (row["date_prediction"], row["prediction_id"]))
    latest_by_client = {
        row["client_id"]: (row["version_modele"], row["prediction_id"])
        for row in predictions
    }
    active_ids = {
        r["client_id"]
        for r in read_stored_rows(data_dir, "assures")
        if not r["date_suppression"]
    }
    last_id = max(row["prediction_id"] for row in predictions)
    expected = []

    for request in read_sorted_calls(data_dir, "scorer"):
        client_id = request["client_id"]
        fingerprint = compute_fingerprint(request)
        if fingerprint is None or client_id not in active_ids:
            outcome = (
                "invalide"
                if fingerprint is None
                else "client_refuse" if client_id else "simule"
            )
        elif (
            client_id in latest_by_client
            and latest_by_client[client_id][0] == fingerprint
        ):
            outcome = "existante"
        else:
            outcome, last_id = "creee", last_id + 1
            latest_by_client[client_id] = fingerprint, last_id
            key_fields = {
                "prediction_id": last_id,
                "client_id": client_id,
                "version_modele": fingerprint,
            }
            new_prediction = {
                **predictions[0],
                **key_fields,
                "date_prediction": request["date_appel"],
            }
            predictions.append({**new_prediction, **offer(fingerprint, RESULT_COLUMNS)})
        expected.append(
            {
                "appel_id": request["appel_id"],
                "client_id": client_id,
                "resultat": outcome,
                "version_modele": fingerprint,
                "prediction_id": (
                    latest_by_client[client_id][1]
                    if fingerprint and client_id in active_ids
                    else None
                ),
                **offer(
                    None if outcome == "client_refuse" else fingerprint, RESULT_COLUMNS
                ),
            }
        )

    for _ in range(2):
        responses_df = scoring.score_requests(
            spark, data_dir, warehouse.root, registry_dir
        )
        assert_same_rows(collect_dicts(responses_df), expected)
        assert_same_rows(collect_dicts(warehouse.read("predictions")), predictions)
    rejected_df = warehouse.read(requests.SCORING_OUTCOMES_TABLE).dropna(
        subset=["motif"]
    )
    assert set(values(rejected_df, "resultat")) == {"invalide", "client_refuse"}


def test_premium_quotes_match_reference(spark, data_dir, registry_dir, offer):
    active_ids = {
        r["client_id"]
        for r in read_stored_rows(data_dir, "assures")
        if not r["date_suppression"]
    }
    expected = []
    for form in read_sorted_calls(data_dir, "simuler"):
        fingerprint = bmi = None
        if is_within_ranges(
            form, age=(18, 64), enfants=(0, 5), poids=(30, 300), taille=(100, 250)
        ):
            use_provided_bmi = (
                form["imc"] is not None and form["client_id"] in active_ids
            )
            bmi = (
                form["imc"]
                if use_provided_bmi
                else round_half_up(form["poids"] * 10_000 / form["taille"] ** 2)
            )
            fingerprint = compute_fingerprint(
                {**form, "imc": bmi, "fumeur": bool(form["fumeur"])}
            )
        expected.append(
            {
                "appel_id": form["appel_id"],
                "valide": fingerprint is not None,
                "imc": fingerprint and bmi,
                "poids_170": fingerprint and round_half_up(bmi * Decimal("2.89"), 1),
                **offer(
                    fingerprint,
                    ["cout_predit", "categorie_risque", "prime", "prime_mensuelle"],
                ),
            }
        )
    assert_same_rows(
        collect_dicts(scoring.quote_premiums(spark, data_dir, registry_dir)), expected
    )


def test_repricing_recovers_from_failure_and_is_idempotent(
    spark, data_dir, registry_dir, warehouse, offer, fail_once
):
    fingerprints = {
        row["client_id"]: compute_fingerprint(row)
        for row in read_stored_rows(data_dir, "assures")
    }
    contracts = {
        row["contrat_id"]: row for row in read_stored_rows(data_dir, "contrats")
    }
    stale_contracts = values(
        portfolio.stale_premiums(spark, data_dir), "contrat_id", "client_id"
    )
    expected = []
    for contract_id, client_id in (
        pair for pair in stale_contracts if fingerprints[pair[1]]
    ):
        fingerprint = fingerprints[client_id]
        old_premium = contracts[contract_id]["prime_mensuelle"]
        [new_premium] = offer(fingerprint, ["prime_mensuelle"]).values()
        if new_premium > 0:
            contracts[contract_id].update(
                prime_mensuelle=new_premium, date_maj_prime=june_timestamp(5)
            )
        expected.append(
            {
                "contrat_id": contract_id,
                "client_id": client_id,
                "version_modele": fingerprint,
                "ancienne_prime": old_premium,
                **offer(fingerprint, ["cout_predit", "categorie_risque", "prime"]),
                "nouvelle_prime": contracts[contract_id]["prime_mensuelle"],
            }
        )

    def reprice():
        dirs = (data_dir, warehouse.root, registry_dir)
        return scoring.reprice_stale_contracts(spark, *dirs, run_time=june_timestamp(5))

    fail_once("contrats")
    with pytest.raises(OSError):
        reprice()
    assert_same_rows(collect_dicts(reprice()), expected)
    assert collect_dicts(reprice()) == []

    assert collect_by_key(warehouse.read("contrats"), "contrat_id") == contracts
    appended_count = warehouse.count("predictions") - len(
        read_stored_rows(data_dir, "predictions")
    )
    assert appended_count == len({row["client_id"] for row in expected})
    still_stale_ids = values(
        portfolio.stale_premiums(spark, warehouse.root), "client_id"
    )
    assert not any(fingerprints[client_id] for client_id in still_stale_ids)


def test_streaming_scores_match_reference(spark, data_dir, registry_dir, offer):
    expected = [
        {
            "appel_id": request["appel_id"],
            "valide": (fingerprint := compute_fingerprint(request)) is not None,
            "version_modele": fingerprint,
            **offer(fingerprint, RESULT_COLUMNS),
        }
        for request in read_sorted_calls(data_dir, "scorer")
    ]
    responses_df = streams.stream_scoring(spark, data_dir, registry_dir=registry_dir)
    assert_same_rows(collect_dicts(responses_df), expected)


def test_scoring_requires_deployed_models(spark, sample_dir, tmp_path):
    with pytest.raises(ModelNotDeployed):
        scoring.score_portfolio(spark, sample_dir, registry_dir=str(tmp_path))
