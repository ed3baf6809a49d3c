"""Explicit schemas for the input and business tables. Schema inference is never used."""

from typing import NamedTuple

SCHEMAS = {
    "regions": "region_id bigint, nom_region string",
    "assures": """
        client_id bigint, nom string, prenom string, region_id bigint, age int, sexe string,
        imc decimal(5,2), enfants int, fumeur boolean, a_un_compte boolean, email string,
        telephone string, date_creation timestamp_ntz, date_suppression timestamp_ntz,
        date_modification timestamp_ntz""",
    "assures_origines": """
        client_id bigint, ligne_id bigint, region_id bigint, age int, sexe string,
        imc decimal(5,2), enfants int, fumeur boolean, a_un_compte boolean""",
    "predictions": """
        prediction_id bigint, client_id bigint, cout_predit decimal(10,2),
        score_risque decimal(5,4), categorie_risque string, decision string, prime decimal(10,2),
        version_modele string, date_prediction timestamp_ntz""",
    "contrats": """
        contrat_id bigint, client_id bigint, statut string, prime_mensuelle decimal(10,2),
        date_debut date, date_fin date, type_couverture string, date_creation timestamp_ntz,
        date_maj_prime timestamp_ntz""",
    "donnees_meteo": """
        meteo_id bigint, reponse_id bigint, region_id bigint, temperature_moy decimal(5,2),
        humidite_moy decimal(5,2), precipitations decimal(5,2), saison string,
        date_collecte timestamp_ntz""",
    "stats_regionales": """
        stats_id bigint, region_id bigint, taux_obesite decimal(5,2), taux_tabagisme decimal(5,2),
        esperance_vie decimal(5,2), taux_diabete decimal(5,2), medecins_pour_100k decimal(6,2),
        taux_non_assures decimal(5,2), date_extraction timestamp_ntz""",
    "articles": """
        article_id bigint, url_source string, brut_id bigint, titre string, nom_source string,
        resume string, image_url string, date_publication timestamp_ntz,
        date_scraping timestamp_ntz""",
    "appels_api": """
        appel_id bigint, date_appel timestamp_ntz, operation string, client_id bigint,
        contrat_id bigint, champs array<string>, nom string, prenom string, email string,
        telephone string, age int, sexe string, imc decimal(5,2), enfants int, fumeur boolean,
        region_id bigint, a_un_compte boolean, poids decimal(4,1), taille int, statut string,
        prime_mensuelle decimal(10,2), type_couverture string, date_debut date, date_fin date""",
    "profils": """
        age int, sexe string, imc float, enfants int, fumeur boolean, region string,
        cout_predit float, score_risque float""",
    "frais_medicaux": """
        dossier_id bigint, age int, sex string, bmi decimal(6,3), children int, smoker string,
        region string, charges decimal(10,2)""",
    "features": """
        dossier_id bigint, age int, sexe int, imc decimal(6,3), enfants int, fumeur int,
        region_northwest int, region_southeast int, region_southwest int, charges decimal(10,2),
        categorie_risque string""",
    "lignes_csv": "ligne_id bigint, fichier string, texte string",
    "meteo_brute": """
        reponse_id bigint, collecte_id bigint, date_collecte timestamp_ntz, nom_region string,
        statut_http int, donnees string""",
    "stats_externes": """
        nom_region string, taux_obesite double, taux_tabagisme double, esperance_vie double,
        taux_diabete double, medecins_pour_100k double, taux_non_assures double""",
    "pages_web": """
        page_id bigint, visite_id bigint, date_collecte timestamp_ntz, genre string, url string,
        statut_http int, html string""",
    "articles_bruts": """
        brut_id bigint, date_collecte timestamp_ntz, titre string, url_source string,
        nom_source string, resume string, image_url string, date_publication_str string""",
}

PORTFOLIO_TABLES = ("regions", "assures", "predictions", "contrats")

PRIMARY_KEYS = {
    "regions": "region_id",
    "assures": "client_id",
    "predictions": "prediction_id",
    "contrats": "contrat_id",
    "donnees_meteo": "meteo_id",
    "stats_regionales": "stats_id",
    "articles": "article_id",
}


class ForeignKey(NamedTuple):
    """A ``column`` in the ``child`` table that references the ``parent`` table's primary key."""

    child: str
    column: str
    parent: str


# In dependency order: a table appears as a child before it appears as a parent.
FOREIGN_KEYS = (
    ForeignKey("assures", "region_id", "regions"),
    ForeignKey("donnees_meteo", "region_id", "regions"),
    ForeignKey("stats_regionales", "region_id", "regions"),
    ForeignKey("predictions", "client_id", "assures"),
    ForeignKey("contrats", "client_id", "assures"),
)
