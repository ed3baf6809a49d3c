"""Insurance domain constants and underwriting parameters. Monetary amounts are in dollars."""

from datetime import datetime
from decimal import Decimal

# As-of timestamp of the portfolio extract, used as the default run time for jobs.
EXTRACT_TIME = datetime(2026, 6, 1)

# Region names as stored, with their French display labels.
REGION_LABELS = {
    "northeast": "Nord-Est",
    "northwest": "Nord-Ouest",
    "southeast": "Sud-Est",
    "southwest": "Sud-Ouest",
}
REGIONS = tuple(REGION_LABELS)

# Allowed categorical values in the client and contract tables.
SEXES = ("homme", "femme")
CONTRACT_STATUSES = ("actif", "resilie", "expire", "suspendu")
COVER_TYPES = ("basique", "standard", "premium", "famille")

# Feature encodings for the English and French labels in the billed costs.
SEX_CODES = {"male": 0, "homme": 0, "female": 1, "femme": 1}
SMOKER_CODES = {"no": 0, "non": 0, "yes": 1, "oui": 1}

# Risk categories in ascending order. Each limit is the minimum annual cost of the next category.
RISK_CATEGORIES = ("faible", "moyen", "eleve", "critique")
RISK_COST_LIMITS = (5_000, 15_000, 30_000)

# Underwriting decision for each risk category.
DECISIONS = {
    "faible": "accepter",
    "moyen": "accepter",
    "eleve": "examiner",
    "critique": "refuser",
}

# Multipliers applied to a client's annual cost to calculate the premium.
PREMIUM_COEFFICIENTS = {
    "faible": Decimal("1.20"),
    "moyen": Decimal("1.35"),
    "eleve": Decimal("1.50"),
    "critique": Decimal("1.80"),
}

# The anonymous profile table is priced with its own, lower coefficients.
PROFILE_PREMIUM_COEFFICIENTS = {
    "faible": Decimal("1.00"),
    "moyen": Decimal("1.15"),
    "eleve": Decimal("1.35"),
    "critique": Decimal("1.60"),
}

# Age bands and BMI classes. Each limit is the inclusive lower bound of the next band or class.
AGE_BANDS = ("jeune", "adulte", "senior", "senior+")
AGE_BAND_LIMITS = (31, 46, 56)
BMI_CLASSES = ("sous-poids", "normal", "surpoids", "obese")
BMI_CLASS_LIMITS = (18.5, 25, 30)

# Months of each meteorological season.
SEASON_MONTHS = {
    "hiver": (12, 1, 2),
    "printemps": (3, 4, 5),
    "ete": (6, 7, 8),
    "automne": (9, 10, 11),
}
