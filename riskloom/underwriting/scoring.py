"""Score clients and quotes: cost, risk category, confidence, premium, margin and decision."""

import functools
from concurrent.futures import Future

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when, zeroifnull

from riskloom.functions.fingerprint import encode_fingerprint, build_model_inputs
from riskloom.functions.underwriting import (
    MONEY_TYPE,
    body_mass_index,
    premium,
    pricing_columns,
    weight_at_standard_height,
)
from riskloom.models.features import FEATURES, REGION_FLAGS
from riskloom.models.fitting import COST_SPEC, RISK_SPEC, map_concurrently
from riskloom.models.prediction import sort_for_tree_locality, with_predictions
from riskloom.models.registry import ModelRegistry
from riskloom.operators.joins import join_skewed
from riskloom.operators.validation import (
    Rules,
    filter_accepted,
    first_failed_rule,
    rejected,
)
from riskloom.portfolio.calls import deduplicate_calls
from riskloom.portfolio.clients import filter_active, with_region
from riskloom.portfolio.rules import QUOTE_FORM_RULES, SCORING_RULES
from riskloom.sources.warehouse import Warehouse
from riskloom.sources.workspace import materialize

PORTFOLIO_SCORES_TABLE = "scores_assures"
SCORING_QUARANTINE_TABLE = "scores_rejets"

# Offer columns persisted with a prediction.
RESULT_COLUMNS = (
    "cout_predit",
    "categorie_risque",
    "score_risque",
    "prime",
    "decision",
)

_VALIDATED_COLUMNS = (*SCORING_RULES, "nom_region", "motif", "version_modele")


class Underwriter:
    """Scores rows with a registry's production models, loaded once. Raises if one is missing."""

    def __init__(self, registry: ModelRegistry):
        self._models = map_concurrently(registry.load, [COST_SPEC.name, RISK_SPEC.name])

    def ready(self) -> "Underwriter":
        """Return the underwriter once its models are loaded."""
        return self

    def score(self, validated_df: DataFrame) -> DataFrame:
        """Add offer columns to the output of ``validate_inputs``, null where ``motif`` is set.

        The risk category comes from the classifier, not the rule-based cost thresholds. Rows whose
        cost or premium would overflow ``MONEY_TYPE`` are rejected with ``motif`` set to ``cout``.
        """
        inputs = when(isnull("motif"), build_model_inputs())
        features = (
            (
                inputs["region"] == REGION_FLAGS[name]
                if name in REGION_FLAGS
                else inputs[name]
            )
            for name in FEATURES
        )
        features_df = validated_df.select(
            struct("*").alias("person"),
            *(
                zeroifnull(v.cast("double")).alias(name)
                for name, v in zip(FEATURES, features)
            ),
        )
        predictions_df = functools.reduce(
            with_predictions, self._models, sort_for_tree_locality(features_df)
        ).select(
            "person.*",
            col("cout_predit").try_cast(MONEY_TYPE).alias("cout_predit"),
            col("categorie_predite").alias("categorie_risque"),
            col("score_risque").cast("decimal(5,4)"),
        )
        cost = col("cout_predit")
        category = col("categorie_risque")
        overflow_reason = when(
            isnull(premium(cost, category).try_cast(MONEY_TYPE)), "cout"
        )
        prediction_columns = ("cout_predit", "categorie_risque", "score_risque")
        offer = pricing_columns(cost, category)
        return (
            predictions_df.withColumn("motif", coalesce("motif", overflow_reason))
            .withColumns(
                {name: when(isnull("motif"), col(name)) for name in prediction_columns}
            )
            .withColumns({**offer, "prime": offer["prime"].cast(MONEY_TYPE)})
        )


class DeferredUnderwriter(Underwriter):
    """An underwriter whose models are still training. Scoring blocks until they are ready."""

    def __init__(self, future: Future[Underwriter]):
        self._coming = future

    def ready(self) -> Underwriter:
        return self._coming.result()

    def score(self, validated_df: DataFrame) -> DataFrame:
        return self.ready().score(validated_df)


def validate_inputs(
    df: DataFrame, regions: DataFrame, rules: Rules = SCORING_RULES
) -> DataFrame:
    """Add ``motif`` (the first input to fail validation) and an input fingerprint for valid rows."""
    return (
        with_region(df, regions)
        .withColumn("motif", first_failed_rule(rules))
        .withColumn(
            "version_modele",
            when(isnull("motif"), encode_fingerprint(build_model_inputs())),
        )
    )


def score_clients(warehouse: Warehouse, underwriter: Underwriter) -> DataFrame:
    """Write and return offers for all active clients, quarantining those with invalid inputs."""
    with warehouse.transaction():
        validated_df = validate_inputs(
            filter_active(warehouse.read("assures")), warehouse.read("regions")
        )
        scored_df = materialize(
            underwriter.score(validated_df.select("client_id", *_VALIDATED_COLUMNS))
        )
        rejected_df = rejected(scored_df).select("client_id", *SCORING_RULES, "motif")
        warehouse.replace(SCORING_QUARANTINE_TABLE, rejected_df)
        offers_df = filter_accepted(scored_df).select(
            "client_id",
            "version_modele",
            "cout_predit",
            "categorie_risque",
            "score_risque",
            "coefficient",
            "decision",
            "prime",
            "cout_mensuel",
            "prime_mensuelle",
            "marge",
        )
        return warehouse.replace(PORTFOLIO_SCORES_TABLE, offers_df).rows


def generate_quotes(
    underwriter: Underwriter, calls: DataFrame, clients: DataFrame, regions: DataFrame
) -> DataFrame:
    """Return a quote for each self-service form API call, without persisting predictions.

    BMI is computed from the submitted weight and height. The form's exact BMI is used only when it
    was prefilled from an active client's record. A null smoker flag defaults to false.
    """
    forms_df = deduplicate_calls(calls, ["simuler"], "client_id", *QUOTE_FORM_RULES)
    active_clients_df = filter_active(clients).selectExpr(
        "client_id", "true AS client_actif"
    )
    bmi = coalesce(
        when(col("client_actif"), col("imc")),
        body_mass_index(col("poids"), col("taille")),
    )
    enriched_df = join_skewed(
        forms_df, active_clients_df, "client_id", "left", spread_by="appel_id"
    ).withColumns({"imc": bmi, "fumeur": coalesce("fumeur", lit(False))})
    validated_df = validate_inputs(enriched_df, regions, QUOTE_FORM_RULES).drop(
        "version_modele"
    )
    valid_bmi = when(isnull("motif"), col("imc"))
    return underwriter.score(validated_df).select(
        "appel_id",
        isnull("motif").alias("valide"),
        valid_bmi.alias("imc"),
        weight_at_standard_height(valid_bmi).alias("poids_170"),
        "cout_predit",
        "categorie_risque",
        "prime",
        "prime_mensuelle",
    )
