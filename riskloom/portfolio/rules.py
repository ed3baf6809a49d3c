"""Validation rules for stored rows and incoming API calls, keyed by column name."""

from riskloom import domain
from riskloom.operators.validation import one_of

IDENTIFYING_FIELDS = ("nom", "prenom", "email", "telephone")

CLIENT_CONSTRAINTS = {
    "age": "age BETWEEN 18 AND 120",
    "sexe": one_of("sexe", domain.SEXES),
    "imc": "imc BETWEEN 10 AND 80",
    "enfants": "enfants >= 0",
}

PREDICTION_CONSTRAINTS = {
    "score_risque": "score_risque BETWEEN 0 AND 1",
    "categorie_risque": one_of("categorie_risque", domain.RISK_CATEGORIES),
    "decision": one_of("decision", dict.fromkeys(domain.DECISIONS.values())),
}

CONTRACT_CONSTRAINTS = {
    "statut": one_of("statut", domain.CONTRACT_STATUSES),
    "prime_mensuelle": "prime_mensuelle > 0",
    "type_couverture": one_of("type_couverture", domain.COVER_TYPES),
    "date_fin": "date_fin IS NULL OR date_fin > date_debut",
}

# The rules below require ``nom_region``, which is null when ``region_id`` has no matching region.

SCORING_RULES = {
    **CLIENT_CONSTRAINTS,
    "enfants": "enfants BETWEEN 0 AND 10",
    "fumeur": "fumeur IS NOT NULL",
    "region_id": "nom_region IS NOT NULL",
}

CLIENT_FIELD_RULES = {
    "nom": "nom IS NULL OR length(nom) <= 100",
    "prenom": "prenom IS NULL OR length(prenom) <= 100",
    **SCORING_RULES,
    "email": "email IS NULL OR length(email) <= 255",
    "telephone": "telephone IS NULL OR length(telephone) <= 20",
}

# The self-service quote form has stricter limits than staff data entry.
QUOTE_FORM_RULES = {
    **SCORING_RULES,
    "age": "age BETWEEN 18 AND 64",
    "enfants": "enfants BETWEEN 0 AND 5",
    "poids": "poids BETWEEN 30 AND 300",
    "taille": "taille BETWEEN 100 AND 250",
}
