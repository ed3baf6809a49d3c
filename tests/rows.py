"""Test row factories with overridable defaults. All people and addresses are synthetic."""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.schemas import SCHEMAS

INPUT_TABLES = (
    "regions",
    "stats_externes",
    "assures",
    "predictions",
    "contrats",
    "appels_api",
    "profils",
    "frais_medicaux",
    "lignes_csv",
    "meteo_brute",
    "pages_web",
    "articles_bruts",
)
REGIONS = {1: "southwest", 2: "southeast", 3: "northwest", 4: "northeast"}
DEFAULT_PERSON = {
    "age": 40,
    "sexe": "homme",
    "imc": 27.5,
    "enfants": 1,
    "fumeur": False,
    "region_id": 1,
}
DEFAULT_FINGERPRINT = "v1|40|0|27.50|1|0|southwest"
JANUARY_TIMESTAMP = datetime(2025, 1, 15, 12)


def june_timestamp(minute):
    return datetime(2026, 6, 1) + timedelta(minutes=minute)


def make_client(client_id, **overrides):
    return {
        "client_id": client_id,
        "nom": "Quillon",
        "prenom": "Bex",
        **DEFAULT_PERSON,
        "a_un_compte": True,
        "email": "bex@mail.example",
        "date_creation": JANUARY_TIMESTAMP,
        **overrides,
    }


def prediction(prediction_id, client_id, **overrides):
    return {
        "prediction_id": prediction_id,
        "client_id": client_id,
        "cout_predit": 10_000,
        "score_risque": 0.8,
        "categorie_risque": "moyen",
        "decision": "accepter",
        "prime": 13_500,
        "version_modele": DEFAULT_FINGERPRINT,
        "date_prediction": JANUARY_TIMESTAMP,
        **overrides,
    }


def make_contract(contrat_id, client_id, **overrides):
    return {
        "contrat_id": contrat_id,
        "client_id": client_id,
        "statut": "actif",
        "prime_mensuelle": 250,
        "date_debut": date(2025, 2, 1),
        "type_couverture": "standard",
        "date_creation": JANUARY_TIMESTAMP,
        "date_maj_prime": JANUARY_TIMESTAMP,
        **overrides,
    }


def make_api_call(appel_id, operation, **fields):
    return {
        "appel_id": appel_id,
        "date_appel": june_timestamp(appel_id),
        "operation": operation,
        **fields,
    }


def make_person_call(appel_id, operation, **overrides):
    return make_api_call(appel_id, operation, **{**DEFAULT_PERSON, **overrides})


def update(appel_id, client_id, minute=None, **fields):
    """Build an API call that updates only the given client fields."""
    api_call = make_api_call(
        appel_id, "modifier_client", client_id=client_id, champs=list(fields), **fields
    )
    return (
        api_call
        if minute is None
        else {**api_call, "date_appel": june_timestamp(minute)}
    )


def make_profile(**overrides):
    pricing_fields = {
        "region": "southwest",
        "cout_predit": 9_000.0,
        "score_risque": 0.375,
    }
    return {**DEFAULT_PERSON, **pricing_fields, **overrides}


def make_bill(dossier_id, **overrides):
    return {
        "dossier_id": dossier_id,
        "age": 40,
        "sex": "male",
        "bmi": 27.5,
        "children": 1,
        "smoker": "no",
        "region": "southwest",
        "charges": 9_000,
        **overrides,
    }


def make_weather_payload(temp=12.5, humidity=60, **extra_fields):
    return json.dumps({"main": {"temp": temp, "humidity": humidity}, **extra_fields})


def make_weather_response(reponse_id, **overrides):
    return {
        "reponse_id": reponse_id,
        "collecte_id": reponse_id // 4,
        "date_collecte": JANUARY_TIMESTAMP,
        "nom_region": "southeast",
        "statut_http": 200,
        "donnees": make_weather_payload(),
        **overrides,
    }


def make_raw_article(brut_id, **overrides):
    return {
        "brut_id": brut_id,
        "date_collecte": JANUARY_TIMESTAMP,
        "titre": f"Title {brut_id}",
        "url_source": f"https://news.example/{brut_id}",
        "nom_source": "news.example",
        **overrides,
    }


def make_web_page(page_id, html, **overrides):
    return {
        "page_id": page_id,
        "visite_id": 1,
        "date_collecte": JANUARY_TIMESTAMP,
        "genre": "article",
        "url": f"https://www.news.example/{page_id}",
        "statut_http": 200,
        "html": html,
        **overrides,
    }


def make_arrow_table(table_name, rows):
    """Build an Arrow table with the declared schema, filling missing columns with nulls."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    decimal_cols = {field.name for field in schema if pa.types.is_decimal(field.type)}
    typed_rows = [
        {
            k: Decimal(str(v)) if k in decimal_cols and v is not None else v
            for k, v in row.items()
        }
        for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, schema)


def make_dataframe(spark, table_name, rows):
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), StructType.fromDDL(SCHEMAS[table_name])
    )


def write_tables(data_dir, **rows):
    """Write all input tables as Parquet. Omitted tables are empty, except for `regions`."""
    data_dir.mkdir(exist_ok=True)
    rows.setdefault(
        "regions", [{"region_id": k, "nom_region": v} for k, v in REGIONS.items()]
    )
    for name in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(name, rows.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_stored_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
