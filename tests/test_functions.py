"""Boundary and edge case tests for the column functions."""

import sys
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit

from riskloom.functions import dates, draws, labels, numbers, text, underwriting
from riskloom.functions.fingerprint import (
    encode_fingerprint,
    build_model_inputs,
    with_decoded_inputs,
)
from riskloom.functions.literals import small_table
from tests.results import collect_dicts
from tests.rows import make_client, make_dataframe


@pytest.fixture
def check(spark):
    """Assert that a column function maps each key of ``cases`` (scalar or tuple) to its value."""

    def assert_cases(function, types, cases):
        schema = ", ".join(
            f"arg{index} {dtype}" for index, dtype in enumerate(types.split())
        )
        input_df = small_table(
            spark, [k if type(k) is tuple else (k,) for k in cases], schema
        )
        output_df = input_df.select(
            function(*map(col, input_df.columns)).alias("output")
        )
        assert (
            dict(zip(cases, (row["output"] for row in collect_dicts(output_df))))
            == cases
        )

    return assert_cases


def test_risk_category_lower_bounds_are_inclusive(check):
    cases = {
        "-1": "faible",
        "4999.99": "faible",
        "5000": "moyen",
        "14999.99": "moyen",
        "15000": "eleve",
        "29999.99": "eleve",
        "30000": "critique",
    }
    cases = {Decimal(cost): category for cost, category in cases.items()}
    check(underwriting.risk_category, "decimal(10,2)", {**cases, None: None})


def test_risk_category_maps_to_decision(check):
    cases = {
        "faible": "accepter",
        "moyen": "accepter",
        "eleve": "examiner",
        "critique": "refuser",
    }
    check(underwriting.decision, "string", {**cases, "Moyen": None, None: None})


def test_premium_rounds_halves_away_from_zero(check):
    cases = {
        (Decimal(10_000), "faible"): 12_000,
        (Decimal(10_000), "moyen"): 13_500,
        (Decimal(10_000), "eleve"): 15_000,
        (Decimal(10_000), "critique"): 18_000,
        (Decimal("0.03"), "eleve"): Decimal("0.05"),
        (Decimal("-0.03"), "eleve"): Decimal("-0.05"),
        (Decimal(10_000), "unknown"): None,
    }
    check(underwriting.premium, "decimal(10,2) string", cases)


def test_body_mass_index(check):
    cases = {
        (Decimal(80), 175): Decimal("26.12"),
        (Decimal(65), 165): Decimal("23.88"),
        (Decimal("80.1"), 200): Decimal("20.03"),
        (Decimal(80), 0): None,
        (Decimal(80), 1): None,
        (Decimal(80), 2**31 - 1): 0,
        (None, 170): None,
    }
    check(underwriting.body_mass_index, "decimal(4,1) int", cases)
    check(
        underwriting.weight_at_standard_height,
        "decimal(5,2)",
        {Decimal(25): Decimal("72.3")},
    )


def test_ratio_is_rounded_only_once(check):
    def expected_ratio(numerator, denominator):
        cents = int(abs(Fraction(numerator, denominator)) * 100 + Fraction(1, 2))
        return Decimal(cents if numerator > 0 else -cents) / 100

    pairs = [(1, 8), (-1, 8), (2, 3), (4_999_999_999_999, 10**15), (10**18, 10**12 + 1)]
    cases = {pair: expected_ratio(*pair) for pair in pairs}
    check(
        lambda a, b: numbers.rounded_ratio(a, b, 2),
        "bigint bigint",
        {**cases, (1, 0): None},
    )


def test_french_number_formatting(check):
    cases = {
        Decimal(0): "0,00",
        Decimal(-1440): "-1 440,00",
        Decimal("5000000.5"): "5 000 000,50",
    }
    check(lambda number: numbers.format_french(number, 2), "decimal(10,2)", cases)


def test_white_space_pattern_matches_character_set(spark):
    characters = [
        chr(codepoint)
        for codepoint in range(sys.maxunicode)
        if chr(codepoint).isspace()
    ]
    characters.append("\N{ZERO WIDTH SPACE}")
    candidates_df = small_table(
        spark, [(character,) for character in characters], "c string"
    )
    matched_df = candidates_df.filter(col("c").rlike(text.WHITE_SPACE_PATTERN))
    assert {row["c"] for row in collect_dicts(matched_df)} == set(text.WHITE_SPACE)


def test_text_helpers(check):
    check(
        text.collapse_white_space,
        "string",
        {" a \t b\xa0c  d e\n": "a b c d e", None: None},
    )
    check(text.upper_first, "string", {"éLOI d'arc": "ÉLOI d'arc", "": ""})
    check(text.capitalize, "string", {"éCO PLUS": "Éco plus", " ACTIF": " actif"})
    check(
        lambda value: text.truncate_text(value, 2),
        "string",
        {"😀😀": "😀😀", "😀😀a": "😀😀..."},
    )


def test_labels(check):
    check(
        labels.region_label,
        "string",
        {" NorthEast": "Nord-Est", "Mid ": "Mid ", None: None},
    )
    names = {
        (7, " Bex", "Quillon "): "Bex Quillon",
        (7, None, "Q"): "Q",
        (7, " ", ""): "client 7",
    }
    check(labels.client_label, "bigint string string", names)


def test_season_and_week_start(check):
    seasons = (
        2 * ["hiver"] + 3 * ["printemps"] + 3 * ["ete"] + 3 * ["automne"] + ["hiver"]
    )
    months = (datetime(2025, month, 1) for month in range(1, 13))
    check(dates.season, "timestamp_ntz", dict(zip(months, seasons)))
    sunday = datetime(2025, 1, 5, 23, 59)
    monday = datetime(2025, 1, 6)
    weeks = {sunday: date(2024, 12, 30), monday: monday.date()}
    check(dates.week_start, "timestamp_ntz", weeks)


def test_parses_supported_publication_date_formats(check):
    midnight = datetime(2026, 4, 5)
    timestamp = datetime(2026, 4, 5, 1, 2, 3)
    date_strings = ["2026-04-05", "\xa02026-4-5\n", "5/4/2026"]
    date_strings += ["05 AVRIL\t2026", "5 avr 2026", "5 Apr 2026"]
    tz_suffixes = ["", "Z", "z", "+02:00", "-0500"]
    cases = {
        **dict.fromkeys(date_strings, midnight),
        **{f"2026-04-05T01:02:03{suffix}": timestamp for suffix in tz_suffixes},
        "2026-4-5t1:2:3": timestamp,
        "29 FÉVRIER 2024": datetime(2024, 2, 29),
        "7 juil 2025": datetime(2025, 7, 7),
        "2025-03-09T02:30:00": datetime(2025, 3, 9, 2, 30),
        "0001-01-01": datetime(1, 1, 1),
    }
    check(dates.parse_publication_date, "string", cases)


def test_invalid_or_unsupported_publication_dates_parse_to_null(check):
    invalid_dates = [
        "29 février 2025",
        "31/04/2026",
        "0000-01-01",
        "2026-13-01",
        "0 mai 2026",
    ]
    times = [
        "T24:00:00",
        "T23:59:60",
        "T01:02",
        " 01:02:03",
        "T01:02:03.250Z",
        "T01:02:03+02",
        "Z",
    ]
    unsupported = [
        None,
        "",
        "hier",
        "1er mai 2026",
        "3 sept. 2026",
        "3 aout 2026",
        "5/4/26",
        "2026",
    ]
    date_strings = [
        *invalid_dates,
        *(f"2026-04-05{time}" for time in times),
        *unsupported,
    ]
    check(dates.parse_publication_date, "string", dict.fromkeys(date_strings))


def test_fingerprint_round_trip(spark):
    clients_df = make_dataframe(
        spark, "assures", [make_client(1, sexe="femme", imc=30, fumeur=True)]
    )
    encoded_df = clients_df.withColumn("nom_region", lit("northeast")).select(
        encode_fingerprint(build_model_inputs()).alias("version_modele")
    )
    [row] = collect_dicts(with_decoded_inputs(encoded_df))
    assert row["version_modele"] == "v1|40|1|30.00|1|1|northeast"
    assert list(row["entrees"].values()) == [40, 1, 30.0, 1, 1, "northeast"]


def test_draws_follow_their_distributions_and_are_independent(spark):
    samples_df = spark.range(200_000).select(
        draws.uniform("id", 1, "a").alias("uniform"),
        draws.uniform("id", 2, "a").alias("other_seed"),
        draws.standard_normal("id", 1, "b").alias("normal"),
        draws.weighted_choice("id", 1, "c", {"x": 0.2, "y": 0.8}).alias("choice"),
    )
    stats = samples_df.selectExpr(
        "avg(uniform)",
        "avg(normal)",
        "stddev(normal)",
        "avg(int(normal > 1.96))",
        "avg(int(choice = 'x'))",
        "corr(uniform, other_seed)",
        "corr(uniform, normal)",
    ).first()
    assert list(stats) == pytest.approx([0.5, 0, 1, 0.025, 0.2, 0, 0], abs=0.007)
