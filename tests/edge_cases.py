"""Small test tables with boundary values, rule violations and deliberately malformed rows.

All data is synthetic.
"""

from datetime import date, datetime, timedelta

from tests.rows import (
    JANUARY_TIMESTAMP,
    make_weather_response,
    make_bill,
    make_api_call,
    make_client,
    make_contract,
    june_timestamp,
    make_person_call,
    prediction,
    make_profile,
    make_raw_article,
    update,
    make_weather_payload,
)

INT_MAX = 2**31 - 1
PURGE_CUTOFF = datetime(2025, 12, 3)
ONE_MICROSECOND = timedelta(microseconds=1)
NO_BREAK_SPACE = "\xa0"
NULL_PII_FIELDS = {"nom": None, "prenom": None, "email": None}

CLIENTS = [
    *(
        make_client(client_id, region_id=client_id % 3 + 1, fumeur=client_id % 4 == 0)
        for client_id in range(1, 120)
    ),
    make_client(-5, nom="Élan", prenom=None, imc=80),
    make_client(
        200, nom="e\N{COMBINING ACUTE ACCENT}lan", prenom="", imc=80, region_id=9
    ),
    make_client(
        201, nom=f" {NO_BREAK_SPACE}", prenom="\tMÉL ", imc=79.99, a_un_compte=False
    ),
    make_client(
        202, imc=999.99, age=INT_MAX, enfants=INT_MAX, sexe="Homme", **NULL_PII_FIELDS
    ),
    make_client(203, imc=79.99, age=17, enfants=-1, sexe=""),
    make_client(
        204,
        imc=79.99,
        age=120,
        sexe="femme",
        region_id=3,
        email="",
        telephone='0,"1"\n2',
    ),
    make_client(205, imc=9.99, age=121, region_id=3),
    make_client(210, date_suppression=PURGE_CUTOFF, region_id=3),
    make_client(211, date_suppression=PURGE_CUTOFF - ONE_MICROSECOND, region_id=4),
    make_client(
        212, date_suppression=JANUARY_TIMESTAMP, **{**NULL_PII_FIELDS, "nom": ""}
    ),
    make_client(
        213,
        date_suppression=JANUARY_TIMESTAMP,
        telephone=" ",
        a_un_compte=False,
        **NULL_PII_FIELDS,
    ),
]

FINGERPRINTS = [
    None,
    "",
    "1.1.0",
    "v1|40|0|27.500|1|0|southwest",
    "v1|+40|00|27.5|1|-0|southwest",
    "v1|41|1|27.51|2|1|",
    "v1|40|0|27.50|1|0|southwest\n",
    "v1|40|0|27.50|1|0|southwest|",
    "v1|40|0|27,50|1|0|southwest",
    "v1|40|0|2.75e1|1|0|southwest",
    "v1|40|0|NaN|1|0|southwest",
    "v1| 40|0|27.50|1|0|southwest",
    "v1|40.0|0|27.50|1|0|southwest",
    "v1|2147483647|7|-3|1|0|elsewhere",
    "v1|2147483648|0|27.50|1|0|southwest",
    "V1|40|0|27.50|1|0|southwest",
    "v1|40|0|27.50|1|False|southwest",
]

PREDICTIONS = [
    *(
        prediction(n, 3 * n, version_modele=fingerprint)
        for n, fingerprint in enumerate(FINGERPRINTS, start=1)
    ),
    *(
        prediction(n, 2, date_prediction=june_timestamp(-n % 7), prime=n / 4)
        for n in range(100, 180)
    ),
    prediction(-(2**63), 2, cout_predit=99_999_999.99, prime=99_999_999.99),
    prediction(200, 1, categorie_risque="critique", cout_predit=30_000),
    prediction(
        201, 1, categorie_risque=None, prime=None, cout_predit=None, decision=None
    ),
    prediction(
        202, 4, categorie_risque="", prime=0, cout_predit=0, score_risque=1.0001
    ),
    prediction(203, 5, categorie_risque="élevé", prime=0.06, decision="Accepter"),
    prediction(204, 7, categorie_risque="faible", prime=0.05, cout_predit=4_999.99),
    prediction(205, 8, categorie_risque="eleve", prime=-0.18, score_risque=-0.02),
    prediction(
        206, 200, categorie_risque="critique", version_modele="v1|40|0|80|1|0|9"
    ),
    prediction(207, 210, cout_predit=15_000),
    prediction(208, 999),
    prediction(209, 999),
]

CONTRACTS = [
    *(make_contract(n, n) for n in range(1, 60)),
    *(make_contract(n, 2, prime_mensuelle=n % 3 + 250) for n in range(100, 140)),
    make_contract(-1, 3, statut="resilie", date_fin=date(2025, 2, 1)),
    make_contract(200, 200, prime_mensuelle=99_999_999.99, date_fin=date(9999, 12, 31)),
    make_contract(201, 202, prime_mensuelle=-120, type_couverture="éCO PLUS"),
    make_contract(
        202, 204, prime_mensuelle=0, statut=" Actif", date_debut=date(987, 6, 5)
    ),
    make_contract(203, 210, prime_mensuelle=1_000, type_couverture=""),
    make_contract(204, 999, prime_mensuelle=-0.01),
]

CONTRACT_TERMS = {
    "prime_mensuelle": 99.9,
    "type_couverture": "famille",
    "date_debut": date(2026, 7, 1),
}

API_CALLS = [
    *2
    * [
        make_person_call(
            1, "creer_client", nom=f"{NO_BREAK_SPACE}éloi d'Arc ", prenom=" ", email=""
        )
    ],
    make_person_call(
        2,
        "creer_client",
        date_appel=june_timestamp(0),
        nom=" " + "𝔸" * 100,
        a_un_compte=True,
    ),
    make_person_call(
        3,
        "creer_client",
        date_appel=june_timestamp(0),
        age=120,
        imc=80,
        enfants=10,
        telephone=" ",
    ),
    make_person_call(4, "creer_client", prenom="x" * 101, age=17),
    make_person_call(5, "creer_client", age=None),
    make_person_call(6, "creer_client", sexe="Femme"),
    make_person_call(7, "creer_client", imc=80.01),
    make_person_call(8, "creer_client", enfants=11),
    make_person_call(9, "creer_client", fumeur=None),
    make_person_call(10, "creer_client", region_id=None),
    make_person_call(11, "creer_client", email="x" * 256),
    make_person_call(12, "creer_client", telephone="0" * 21),
    *2 * [update(20, 1, nom=" kept as is ", email=None)],
    update(21, 1, minute=0, nom="late", age=41),
    update(22, 1, age=None, nom="rejected"),
    update(23, 3, minute=5, imc=20),
    update(24, 3, minute=5, imc=21, region_id=4, fumeur=True, sexe="femme"),
    update(25, 3, region_id=9),
    update(26, 210, prenom="after deletion"),
    update(27, 999, age=30),
    update(28, None, age=30),
    make_api_call(
        29, "modifier_client", client_id=4, champs=["a_un_compte", None], age=5
    ),
    make_api_call(30, "modifier_client", client_id=5, champs=None, age=50),
    make_api_call(
        31,
        "modifier_client",
        client_id=6,
        champs=[None, "enfants", "enfants"],
        enfants=0,
        age=5,
    ),
    make_api_call(32, "supprimer_client", client_id=211, champs=["age"]),
    make_api_call(33, "supprimer_client", client_id=7),
    make_api_call(34, "supprimer_client", client_id=7, date_appel=june_timestamp(0)),
    *(
        update(call_id, 2, minute=-call_id % 9, age=call_id - 70)
        for call_id in range(100, 140)
    ),
    *2
    * [
        make_api_call(
            40,
            "creer_contrat",
            client_id=1,
            contrat_id=77,
            statut="expire",
            **CONTRACT_TERMS,
        )
    ],
    make_api_call(
        41,
        "creer_contrat",
        client_id=1,
        date_appel=june_timestamp(0),
        date_fin=date(2026, 7, 2),
        **CONTRACT_TERMS,
    ),
    make_api_call(
        42, "creer_contrat", client_id=1, date_fin=date(2026, 7, 1), **CONTRACT_TERMS
    ),
    make_api_call(43, "creer_contrat", client_id=210, **CONTRACT_TERMS),
    make_api_call(44, "creer_contrat", **CONTRACT_TERMS),
    make_api_call(
        45, "creer_contrat", client_id=1, **{**CONTRACT_TERMS, "prime_mensuelle": 0}
    ),
    make_api_call(
        46, "creer_contrat", client_id=1, **{**CONTRACT_TERMS, "type_couverture": None}
    ),
    make_api_call(
        47, "creer_contrat", client_id=999, **{**CONTRACT_TERMS, "date_debut": None}
    ),
    make_api_call(50, "resilier", contrat_id=1, client_id=1, statut="expire"),
    make_api_call(
        51,
        "modifier_statut",
        contrat_id=1,
        statut="suspendu",
        date_appel=june_timestamp(0),
    ),
    make_api_call(52, "resilier", contrat_id=2, client_id=1),
    make_api_call(53, "resilier", contrat_id=2),
    *2
    * [
        make_api_call(
            54, "modifier_prime", contrat_id=2, prime_mensuelle=250, statut="expire"
        )
    ],
    make_api_call(55, "modifier_prime", contrat_id=2, prime_mensuelle=0),
    make_api_call(56, "modifier_type", contrat_id=203, type_couverture="premium"),
    make_api_call(57, "modifier_type", contrat_id=203, type_couverture="PREMIUM"),
    make_api_call(58, "modifier_statut", contrat_id=3),
    make_api_call(59, "modifier_statut", contrat_id=999, statut="actif"),
    make_api_call(60, "Resilier", contrat_id=4, client_id=4),
]

PROFILES = [
    *30 * [make_profile(age=18, cout_predit=1_121.0)],
    *(
        make_profile(age=n, fumeur=True, cout_predit=n * 320.5)
        for n in (30, 31, 45, 46, 55, 56, 65)
    ),
    *(
        make_profile(imc=x, region="northeast")
        for x in (15.95, 15.96, 18.5, 25, 30, 53.13, 53.14, -1)
    ),
    *(
        make_profile(region=" NorthWest", cout_predit=cost, score_risque=None, age=50)
        for cost in (
            -5_000.5,
            -1,
            -0.0,
            0,
            4_999.99,
            5_000,
            5_000.5,
            15_000,
            30_000,
            63_770.01,
        )
    ),
    make_profile(
        region="midwest", cout_predit=None, imc=None, score_risque=1.5, sexe="Homme"
    ),
    make_profile(region="", fumeur=None),
    make_profile(region=None, age=None),
    {},
]

BILLS = [
    *(
        make_bill(
            n,
            age=15 + 7 * n % 55,
            sex=("male", "femme", "female")[n % 3],
            bmi=20 + n * 0.375,
            smoker=("non", "yes", "no", "no", "oui")[n % 5],
            region=("southwest", "northeast")[n % 2],
            charges=n**3 / 4,
        )
        for n in range(40)
    ),
    *(
        make_bill(50 + n, charges=cost)
        for n, cost in enumerate((4_999.99, 5_000, 15_000, 0.06, -0.18))
    ),
    make_bill(60, region="northwest", age=0, charges=99_999_999.99),
    make_bill(61, sex="Male", age=INT_MAX),
    make_bill(62, smoker="yes ", age=-INT_MAX),
    make_bill(63, region="", bmi=999.999),
    *(
        make_bill(70 + n, **{name: None})
        for n, name in enumerate(list(make_bill(0))[1:])
    ),
]

CSV_LINES = [
    "age,sex,bmi,children,smoker,region,charges",
    "AGE,sex,bmi,children,smoker,region,charges",
    "",
    "   ",
    "\t",
    *2 * ["18,male,9.995,0,no,southwest,1.5"],
    ' 120 ,"FEMALE",80.004,2147483647," Yes ",NorthWest,',
    '+30,male,31,-0,no,southeast,"1,5"',
    "30,male,9.994,0,no,southeast,n/a",
    "30,male,80.005,0,no,southeast,1",
    f"30,male,{'9' * 50},0,no,southeast,1",
    '30,male,"27,4",0,no,southeast,1',
    "30,male,2e1,0,no,southeast,1",
    "30,male,NaN,0,no,southeast,1",
    "30.0,male,20,0,no,southeast,1",
    "30,male,20,2147483648,no,southeast,1",
    "30,male,20,0,no,southeast",
    "30,male,20,0,no,southeast,1,",
    "30;male;20;0;no;southeast;1",
    '30,"male,20,0,no,southeast,1',
    "#30,male,20,0,no,southeast,1",
    "17,homme,5,-1,oui,,1",
    "17,homme,5,-1,oui,southeast,1",
    "17,male,5,-1,\tno,southeast,1",
    "17,male,5,-1,no,southeast,1",
    "30,male,20,-1,no,southeast,1",
]

WEATHER_PAYLOADS = [
    make_weather_payload(-50.004, 0),
    make_weather_payload(-50.005, 0),
    make_weather_payload(60.004, 100.004),
    make_weather_payload(2.675, "55.555", rain={"1h": "1.005"}),
    make_weather_payload(-2.675, 1e-07, rain={"1h": 999.994}),
    make_weather_payload(rain={"1h": 999.995}),
    make_weather_payload(rain={"1h": -0.004}),
    make_weather_payload(rain={"1h": -0.005}),
    make_weather_payload(rain={"1h": None}),
    make_weather_payload(rain={"1h": "trace"}),
    make_weather_payload(rain={"3h": 4}),
    make_weather_payload(rain=None),
    make_weather_payload(None),
    make_weather_payload(True),
    make_weather_payload("12,5"),
    make_weather_payload("NaN"),
    make_weather_payload([12]),
    make_weather_payload(humidity=100.005),
    make_weather_payload()[:-1],
    make_weather_payload() + "}",
    make_weather_payload() + " and more",
    make_weather_payload().replace('"', "'"),
    f"[{make_weather_payload()}]",
    f"\n {make_weather_payload()}\n",
    '{"main": {"temp": 12.3449999999999999999, "humidity": 1e1}}',
    '{"hourly": [{"temp": 1, "humidity": 1}]}',
    "",
    None,
]

WEATHER_RESPONSES = [
    *(
        make_weather_response(
            n,
            donnees=payload,
            date_collecte=JANUARY_TIMESTAMP + n % 3 * ONE_MICROSECOND,
        )
        for n, payload in enumerate(WEATHER_PAYLOADS)
    ),
    *(
        make_weather_response(
            40 + month,
            nom_region="northwest",
            date_collecte=datetime(2025, month, 9, 2, 30),
        )
        for month in range(1, 13)
    ),
    *3 * [make_weather_response(60, nom_region="northwest")],
    make_weather_response(
        61, nom_region="northwest", date_collecte=june_timestamp(0), statut_http=429
    ),
    make_weather_response(64, statut_http=None, nom_region="midwest"),
    *2 * [make_weather_response(65, nom_region="Southeast")],
]

HEALTH_STATS = {
    "taux_obesite": 2.675,
    "taux_tabagisme": 100.004,
    "esperance_vie": 0.005,
    "medecins_pour_100k": 9_999.994,
    "taux_non_assures": -0.004,
}

EDGE_CASES = {
    "assures": CLIENTS,
    "predictions": PREDICTIONS,
    "contrats": CONTRACTS,
    "appels_api": API_CALLS,
    "profils": PROFILES,
    "frais_medicaux": BILLS,
    "meteo_brute": WEATHER_RESPONSES,
    "lignes_csv": [
        {"ligne_id": -7 * n, "fichier": "import.csv", "texte": line}
        for n, line in enumerate(CSV_LINES)
    ],
    "stats_externes": [
        {**HEALTH_STATS, "nom_region": "southeast"},
        {**HEALTH_STATS, "nom_region": "Southeast "},
        {**HEALTH_STATS, "nom_region": "northwest", "esperance_vie": 0.004},
        {**HEALTH_STATS, "nom_region": "northeast", "medecins_pour_100k": 9_999.995},
    ],
    "articles_bruts": [
        *2 * [make_raw_article(1)],
        make_raw_article(2, url_source=" https://news.example/3\n"),
        make_raw_article(3),
        make_raw_article(4, url_source="HTTPS://NEWS.EXAMPLE/3"),
        *(
            make_raw_article(5 + n, url_source=url)
            for n, url in enumerate((None, None, "", NO_BREAK_SPACE))
        ),
    ],
}
